"""Array expressions that run in time linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative aggregate (such as a running sum or maximum) of an integer array, starting from 0.

    Appending to an array copies it, so the scan runs within each block and once more over the block totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, merge(element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(blocks, lambda block: aggregate(block, lit(0), merge))
        return let(
            scan(block_totals, lit(0)),
            lambda offsets: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    return let(let(values, split_into_blocks), scan_blocks)
