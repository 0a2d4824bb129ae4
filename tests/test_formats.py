"""Test line formats and column expressions on hand-picked values. The malformed lines are synthetic."""

from datetime import UTC, date, datetime
from math import inf, log

import pytest
from pyspark.sql.functions import explode, expr, lit

from screenpick.functions.numbers import product, round_half_up
from screenpick.functions.times import utc_week_start, utc_year
from screenpick.operators.profiles import compute_genre_idf
from screenpick.sources.archive import (
    decode_file_name,
    restore_files,
    restore_numbered_file,
)
from screenpick.sources.lines import (
    parse_movie_lines,
    parse_rating_lines,
    parse_score_lines,
)
from screenpick.sources.text import read_lines
from screenpick.streaming.ingest import RatingFileIngest
from screenpick.streaming.replay import ReplayFeed, replay
from tests.support import rows

RATING_LINES = {
    "007,2,4.50,86400,web": (7, 2, 4.5, datetime(1970, 1, 2, tzinfo=UTC)),
    "1,2,5": (1, 2, 5.0, None),
    "1,2,0.5,1700000000000": (1, 2, 0.5, None),
    "1;2;3.0": "fields",
    "-1,x,9": "user_id",
    "1, 2,9": "movie_id",
    "1,2,3.25": "rating",
    "1,2,3.0 ": "rating",
}

MOVIE_LINES = {
    '1,"A ""B"", The",Drama||War': (1, 'A "B", The', "Drama||War"),
    "2,Unquoted, comma,": (2, "Unquoted, comma", None),
    '3,"",drama ': (3, None, "drama "),
    "4,One comma": "fields",
    "4.0,Title,Drama": "movie_id",
}

SCORE_LINES = {
    "1\t2,101.5": (1, 2, 101.5),
    "1,2\t-1.0E7,rerun": (1, 2, -1e7),
    "1\t2,2e-3": (1, 2, 0.002),
    "1:2\t3.0": "fields",
    "1\t2,NaN": "score",
    "1\t2,1e309": "score",
    "1\t2,0x10": "score",
}


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_rating_lines, RATING_LINES),
        (parse_movie_lines, MOVIE_LINES),
        (parse_score_lines, SCORE_LINES),
    ],
    ids=["ratings", "movies", "scores"],
)
def test_parser_returns_fields_or_first_error(spark, parse, expected):
    parsed = parse(spark.range(1).select(explode(lit([*expected, ""])).alias("line")))
    assert {
        line: error or tuple(fields) for line, error, *fields in rows(parsed)
    } == expected


def test_read_lines_splits_only_on_line_feeds(spark, tmp_path):
    (tmp_path / "mixed.csv").write_bytes("\ufeffa\r\nb\rc\n\ufeffd\r\r\ne".encode())
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == [
        "a",
        "b\rc",
        "\ufeffd\r",
        "e",
    ]


def test_archive_restore_preserves_carriage_returns_and_boms(spark):
    raw_lines = ["\ufeff1,2,3.0", "1,2\r3,4", "1,2,3.0\r", "\r", "\ufeff\r\r", "plain"]
    archived = [
        (line_no, f"{line_no}.csv", line) for line_no, line in enumerate(raw_lines)
    ]
    lines = spark.createDataFrame(
        archived, "line_no bigint, file_name string, line string"
    )
    restored_by_name = read_lines(spark, restore_files(lines), decode_file_name())
    assert rows(restored_by_name.where("line != ''")) == rows(lines.drop("line_no"))
    restored_by_line_no = read_lines(spark, restore_numbered_file(lines))
    assert rows(restored_by_line_no.where("line != ''").select("line")) == rows(
        lines.select("line")
    )


def test_replay_preserves_bom_regardless_of_line_position(spark, tmp_path):
    bom_lines = [
        ("a.csv", "\ufeff1,2,3.0"),
        ("a.csv", "\ufeff1,2,3.0"),
        ("a.csv", "\ufeff"),
        ("b.csv", "\ufeff1,2,3.0\r"),
    ]
    lines = spark.createDataFrame(
        [*bom_lines, ("b.csv", "1,2,3.0"), ("b.csv", "")],
        "file_name string, line string",
    )
    job = RatingFileIngest(spark, str(tmp_path))
    file_stats = replay(job, ReplayFeed.of_lines(lines.coalesce(2)))
    assert rows(file_stats) == [
        ("a.csv", 0, 3, 0, None, None),
        ("b.csv", 1, 1, 1, None, None),
    ]
    assert rows(job.rejected.read().drop("problem")) == sorted(bom_lines)


def test_round_half_up_rounds_ties_away_from_zero_and_preserves_large_values(spark):
    values = [0.125, -0.125, -0.001, 1e300, -inf]
    [result] = rows(
        spark.range(1).select(*(round_half_up(lit(value), 2) for value in values))
    )
    assert list(map(str, result)) == ["0.13", "-0.13", "0.0", "1e+300", "-inf"]


def test_product_with_zero_factor_is_zero_despite_overflow(spark):
    factors = spark.range(1).select(explode(lit([1e200, 1e200, 0.0])).alias("score"))
    assert rows(factors.agg(product("score"))) == [(0.0,)]


def test_year_and_week_start_use_utc(spark):
    sunday_night = expr("timestamp '2023-12-31 23:59:59Z'")
    fields = spark.range(1).select(utc_year(sunday_night), utc_week_start(sunday_night))
    assert rows(fields) == [(2023, date(2023, 12, 25))]


def test_fixed_idf_uses_integer_division_and_can_be_negative_infinity(spark):
    movies = spark.range(40_001).selectExpr(
        "id AS movie_id", "if(id < 15000, array('A', 'B'), array('A')) AS genres"
    )
    weights = rows(compute_genre_idf(movies).select("genre", "fixed_idf"))
    assert weights == [("A", -inf), ("B", pytest.approx(log(2)))]
