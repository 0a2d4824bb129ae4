"""Test that Python workers process rows in bounded batches, regardless of partition size."""

import pyarrow as pa
import pytest

from screenpick.matrix import pairs, product, scoring, signals
from screenpick.matrix.tiling import rebatch_on_key_boundaries
from screenpick.queries import all_queries
from tests.support import write_tables

RUN_ROWS = 200


@pytest.fixture
def in_short_runs(spark, tmp_path, monkeypatch):
    """Return a function that counts a query's rows, failing if a pair-sum or scoring batch exceeds 2 * RUN_ROWS."""
    session = spark.newSession()
    partial_sums = pairs._partial_sums
    session.conf.set("spark.screenpick.run_rows", RUN_ROWS)

    def with_batch_limit(func):
        def wrapper(batch, *args):
            if len(batch) > 2 * RUN_ROWS:
                raise MemoryError(f"{len(batch)} rows at once")
            return func(batch, *args)

        return wrapper

    def map_tiles(shards, models, func, fields):
        return signals.map_tiles(shards, models, with_batch_limit(func), fields)

    monkeypatch.setattr(pairs, "_partial_sums", with_batch_limit(partial_sums))
    for module in (product, scoring):
        monkeypatch.setattr(module, "map_tiles", map_tiles)
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (user, (user * 7 + n) % 50, 1.0 + (user + n) % 5, None)
            for user in range(60)
            for n in range(20)
        ],
        movies=[
            (movie, "M", "Drama|War" if movie % 3 else "Comedy") for movie in range(50)
        ],
        target_users=[(user,) for user in range(50)],
        offered_movies=[(movie,) for movie in range(30)],
    )
    return lambda query: len(all_queries()[query](session, data_dir).toArrow())


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 20])
def test_rebatch_splits_at_first_key_boundary_after_target_size(batch_rows):
    table = pa.table(
        {
            "a": [1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 5, 6],
            "b": [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 1],
        }
    )
    batches = list(
        rebatch_on_key_boundaries(table.to_batches(batch_rows), ["a", "b"], 3)
    )
    assert [len(batch) for batch in batches] == [4, 4, 3, 1] and pa.Table.from_batches(
        batches
    ) == table
