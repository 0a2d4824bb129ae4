"""Line parsers for rating, catalogue and score files.

Each ``parse_*`` function takes a batch or streaming DataFrame with a ``line`` column and preserves its
columns. It skips headers and empty lines, and adds the typed fields and ``problem``. For a malformed line
the fields are null and ``problem`` names the first failed check. Whitespace is never trimmed.

Spark's CSV reader is unsuitable here: an unbalanced quote would merge fields, and an unquoted comma in a
title would shift the genres column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    split,
    struct,
    when,
)

from screenpick.functions.ratings import is_valid_rating

RATING_HEADER = "userId,movieId,rating,timestamp"
MOVIE_HEADER = "movieId,title,genres"

_ID = "[0-9]{1,18}"
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_NUMBER = rf"-?{_DECIMAL}(?:[eE][-+]?[0-9]+)?"
_EPOCH_SECONDS = "[0-9]{1,10}"

# Nearly all lines match these prefixes. A match guarantees a valid line, so per-field validation is skipped.
_FAST_PATH_RATING = rf"{_ID},{_ID},(?:0\.5|[1-4]\.[05]|5\.0)(?:,|\z)"
_FAST_PATH_MOVIE = rf"{_ID},[^,]*,"
_FAST_PATH_SCORE = rf"{_ID}\t{_ID},[0-9]{{1,18}}\.[0-9]+\z"


def _matches_pattern(sql_expr: str, pattern: str) -> Column:
    return expr(rf"{sql_expr} RLIKE r'\A{pattern}\z'")


def _drop_headers_and_empty_lines(lines: DataFrame, *headers: str) -> DataFrame:
    return lines.where(~col("line").isin("", *headers))


def _validate_and_parse(
    lines: DataFrame,
    fast_path_pattern: str,
    checks: dict[str, Column],
    fields: dict[str, Column],
) -> DataFrame:
    """Record the first failed check in ``problem`` and populate the fields for valid lines."""
    first_failure = coalesce(*(when(~passed, name) for name, passed in checks.items()))
    problem = when(~col("line").rlike(rf"\A{fast_path_pattern}"), first_failure)
    is_valid = isnull("problem")
    return lines.withColumn("problem", problem).withColumns(
        {name: when(is_valid, field) for name, field in fields.items()}
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating[,epoch seconds]``. An invalid timestamp becomes null without rejecting the line."""
    tokenized = _drop_headers_and_empty_lines(lines, RATING_HEADER).withColumn(
        "field", split("line", ",", 5)
    )
    checks = {
        "fields": expr("size(field) >= 3"),
        "user_id": _matches_pattern("field[0]", _ID),
        "movie_id": _matches_pattern("field[1]", _ID),
        "rating": _matches_pattern("field[2]", _DECIMAL)
        & is_valid_rating("try_cast(field[2] AS DOUBLE)"),
    }
    fields = {
        "user_id": expr("bigint(field[0])"),
        "movie_id": expr("bigint(field[1])"),
        "rating": expr("double(field[2])"),
        "ts": when(
            _matches_pattern("get(field, 3)", _EPOCH_SECONDS),
            expr("timestamp_seconds(bigint(field[3]))"),
        ),
    }
    return _validate_and_parse(tokenized, _FAST_PATH_RATING, checks, fields).drop(
        "field"
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie,title,genres``. The title is everything between the first and last commas.

    ``genres`` remains a raw string. An empty title or genres field becomes null.
    """
    tokenized = _drop_headers_and_empty_lines(lines, MOVIE_HEADER).selectExpr(
        "*",
        "substring_index(line, ',', 1) AS head",
        "substring_index(line, ',', -1) AS tail",
        "substring(line, length(head) + 2, length(line) - length(head) - length(tail) - 2) AS middle",
    )
    checks = {
        "fields": expr("line LIKE '%,%,%'"),
        "movie_id": _matches_pattern("head", _ID),
    }
    title_expr = """if(middle LIKE '"%"', replace(substring(middle, 2, length(middle) - 2), '""', '"'), middle)"""
    fields = {
        "movie_id": expr("bigint(head)"),
        "title": expr(f"nullif({title_expr}, '')"),
        "genres": expr("nullif(tail, '')"),
    }
    return _validate_and_parse(tokenized, _FAST_PATH_MOVIE, checks, fields).drop(
        "head", "middle", "tail"
    )


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>movie,score``. Tab and comma are interchangeable, and the score must be finite."""
    tokenized = _drop_headers_and_empty_lines(lines).withColumn(
        "field", expr(r"split(replace(line, '\t', ','), ',', 4)")
    )
    checks = {
        "fields": expr("size(field) >= 3"),
        "user_id": _matches_pattern("field[0]", _ID),
        "movie_id": _matches_pattern("field[1]", _ID),
        "score": _matches_pattern("field[2]", _NUMBER)
        & expr("abs(try_cast(field[2] AS DOUBLE)) < double('inf')"),
    }
    fields = {
        "user_id": expr("bigint(field[0])"),
        "movie_id": expr("bigint(field[1])"),
        "score": expr("double(field[2])"),
    }
    return _validate_and_parse(tokenized, _FAST_PATH_SCORE, checks, fields).drop(
        "field"
    )


def select_valid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from the lines that passed validation."""
    # Predicate pushdown would move a plain filter below the parsing and repeat it for every referenced field.
    return parsed.select(inline(when(isnull("problem"), array(struct(*columns)))))


def rejected(parsed: DataFrame, *source_columns: str) -> DataFrame:
    """Return the malformed lines with their ``source_columns`` (``file_name`` by default) and ``problem``."""
    return parsed.where("problem IS NOT NULL").select(
        *source_columns or ["file_name"], "line", "problem"
    )


def extract_valid_scores(lines: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, score)`` for every valid score line."""
    return select_valid_rows(parse_score_lines(lines), "user_id", "movie_id", "score")
