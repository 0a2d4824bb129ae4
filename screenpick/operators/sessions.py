"""Sessionization of user ratings by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, unix_micros

from screenpick.functions.ratings import is_like

SESSION_GAP = timedelta(minutes=30)
SESSION_SCHEMA = "user_id bigint, first_ts timestamp, last_ts timestamp, n_ratings bigint, n_likes bigint"


def _merge_partial_sessions(pieces: GroupedData) -> DataFrame:
    return pieces.agg(
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
        expr("sum(n_ratings) AS n_ratings"),
        expr("sum(n_likes) AS n_likes"),
    )


def sessionize_ratings(ratings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group timestamped ratings into sessions. Inactivity longer than ``gap`` starts a new session."""
    partial_sessions = ratings.select(
        "user_id", "ts", "ts", lit(1), is_like().cast("int")
    )
    return merge_sessions(
        partial_sessions.toDF("user_id", "first_ts", "last_ts", "n_ratings", "n_likes"),
        gap,
    )


def merge_sessions(pieces: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap`` apart.

    Partial sessions that start in the same ``gap``-wide time bucket always merge, so they are pre-aggregated
    before the shuffle. This bounds the rows per user by time span, regardless of the number of ratings.
    """
    gap_us = gap // timedelta(microseconds=1)
    bucketed = _merge_partial_sessions(
        pieces.groupBy(
            "user_id", expr(f"floor(unix_micros(first_ts) / {gap_us}) AS stretch")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    max_prev_end = F.max(unix_micros("last_ts")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_id = bucketed.withColumn(
        "opens", unix_micros("first_ts") - max_prev_end > gap_us
    ).withColumn("session", count_if("opens").over(user_window))
    return _merge_partial_sessions(with_session_id.groupBy("user_id", "session")).drop(
        "session"
    )
