"""Test helpers for writing input tables, querying them with DuckDB, and comparing results."""

from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from screenpick.queries.shared_sql import GENRES, PROFILES, RATED
from screenpick.sources.stored import StoredTable
from screenpick.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in map(str.split, ddl.split(","))
            }
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, sorted with nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def group_by_first_column(result) -> dict:
    """Group rows by the first column, mapping each key to a list of tuples of the remaining columns."""
    groups = defaultdict(list)
    for key, *values in rows(result):
        groups[key].append(tuple(values))
    return groups


def histories(data_dir: str) -> dict[int, dict[int, float]]:
    """Return the current ratings as {user_id: {movie_id: rating}}."""
    ratings = run_sql(
        f"WITH {RATED} SELECT user_id, movie_id, rating FROM rated", data_dir
    )
    return {
        user: dict(user_ratings)
        for user, user_ratings in group_by_first_column(ratings).items()
    }


def compute_normalized_profiles(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted user IDs and their L2-normalized genre profiles, excluding profiles with a near-zero norm."""
    profiles = run_sql(
        f"WITH {RATED}, {GENRES}, {PROFILES} FROM profiles", data_dir
    ).to_pandas()
    dense = profiles.pivot(index="user_id", columns="genre", values="affinity").fillna(
        0
    )
    norms = np.linalg.norm(dense, axis=1)
    is_nonzero = norms >= 1e-6
    return (
        dense.index.to_numpy()[is_nonzero],
        dense.to_numpy()[is_nonzero] / norms[is_nonzero, None],
    )


@contextmanager
def stopped_at(table: str, *, written: bool = False):
    """Inject a failure just before `table` is written (just after, if `written`) and expect the block to raise it."""
    original_write = StoredTable._write

    def failing_write(self, *args, **kwargs):
        should_fail = self.path.endswith(f"/{table}")
        if written or not should_fail:
            original_write(self, *args, **kwargs)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(StoredTable, "_write", failing_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
