"""Calendar fields in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds, year

_SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return year(utc_date(ts))


def utc_week_start(ts: Column | str) -> Column:
    """Return the Monday on or before the UTC date of ``ts``."""
    return trunc(utc_date(ts), "week")
