"""Column expressions for validating ratings, classifying likes and ordering ratings by recency."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

LIKE_THRESHOLD = 2.5
MIN_RATING = 0.5
MAX_RATING = 5.0

# Epoch microseconds earlier than any timestamp Spark supports, leaving four bits to pack the rating.
_NULL_TS_SENTINEL = -(2**58)


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Return true for multiples of 0.5 from 0.5 to 5, and false for anything else, including null and NaN."""
    in_range_sql = f"{rating_col} >= {MIN_RATING} AND {rating_col} <= {MAX_RATING}"
    return expr(
        f"{rating_col} IS NOT NULL AND {in_range_sql} AND {rating_col} * 2 = rint({rating_col} * 2)"
    )


def is_like(threshold: float = LIKE_THRESHOLD) -> Column:
    """Return true where ``rating`` is at or above the threshold."""
    return col("rating") >= threshold


def polarity(threshold: float = LIKE_THRESHOLD) -> Column:
    """Return +1 for a like and -1 for a dislike."""
    return when(is_like(threshold), 1).otherwise(-1)


def recency_key() -> Column:
    """Return a packed bigint key that orders valid ratings by ``ts`` (nulls first), then by ``rating``.

    ``max`` over a number uses a hash aggregate, whereas ``max`` over a struct requires a sort.
    """
    return expr(
        f"coalesce(unix_micros(ts), {_NULL_TS_SENTINEL}) * 16 + CAST(rating * 2 AS BIGINT)"
    )


def unpack_rating(key_col: str) -> Column:
    """Extract the rating from a :func:`recency_key` column."""
    return expr(f"({key_col} & 15) / 2")


def unpack_timestamp(key_col: str) -> Column:
    """Extract the timestamp from a :func:`recency_key` column."""
    return expr(
        f"timestamp_micros(nullif(shiftright({key_col}, 4), {_NULL_TS_SENTINEL}))"
    )
