"""Partial blocks are summed in bounded memory, regardless of how many tasks produced them."""

import inspect
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import GroupedData

from screenpick.matrix.blocks import Block
from screenpick.queries import all_queries
from screenpick.sources import scratch
from tests.support import get_query_plan, write_tables


@pytest.fixture
def streamed_plans(spark, tmp_path, monkeypatch):
    """Provide a query runner that returns all plans and asserts that partial blocks are streamed to Python UDFs."""
    plans = []
    generator_flags = []
    original_save = scratch.save_table
    original_apply = GroupedData.applyInArrow

    def record_plan(df):
        plans.append(get_query_plan(df).split("\n\n")[0])
        return df

    def spy_apply_in_arrow(grouped_data, function, schema):
        if function.__module__ == Block.__module__:
            generator_flags.append(inspect.isgeneratorfunction(function))
        return original_apply(grouped_data, function, schema)

    monkeypatch.setattr(
        scratch, "save_table", lambda df, path: original_save(record_plan(df), path)
    )
    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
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
    )

    def run_query(query_name):
        assert len(record_plan(all_queries()[query_name](spark, data_dir)).toArrow())
        assert generator_flags and all(generator_flags)
        return "\n".join(plans)

    return run_query


def test_peak_memory_does_not_grow_with_block_count():
    encoded = Block.from_dense(np.arange(100), np.ones((100, 200))).encode()

    def measure_peak_memory(n_blocks):
        tracemalloc.start()
        try:
            total = Block.total((Block.decode(encoded) for _ in range(n_blocks)), 1_000)
            assert (
                total.values.shape == (1, 20_000) and (total.values == n_blocks).all()
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.2 * measure_peak_memory(4) > measure_peak_memory(64)


def python_steps_per_task(plans):
    """Return the maximum number of Python operators chained without a shuffle. Each needs its own worker process."""
    stages = plans.replace("Scan", "Exchange").split("Exchange")
    return max(stage.count("InArrow") for stage in stages)
