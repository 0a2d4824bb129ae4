"""Test the file-based jobs and the CLI on a small catalogue with hand-computed expected values."""

import re
from datetime import UTC, datetime

import pytest

from screenpick import cli
from screenpick.operators.content import recommend_content
from screenpick.operators.hybrid import recommend_hybrid
from screenpick.operators.ratings import RatingSet
from screenpick.operators.scope import IdRange, Scope
from screenpick.plans import export, ingest
from screenpick.plans.rating_store import RatingStore
from screenpick.settings import FROZEN_WEIGHT_SETTINGS
from screenpick.sources import text
from tests.support import rows, read_part_lines, write_tables

MOVIES = """movieId,title,genres
1,Alpha (1995),Action|Comedy
2,"Beta, The (1996)",Action
3,"Gamma ""3D"", Part 2 (1997)",Comedy|Drama|Romance|IMAX
4,Délta (1998),Drama
5,Epsilon (1999),(no genres listed)
60,Zeta (2000),Action|Drama
200,Eta (2001),Comedy
"""

RATINGS = """userId,movieId,rating,timestamp
1,1,4.0,1000
1,2,2.0,1001
1,200,5.0,1002
2,1,2.5,1003
2,3,5.0,1004
2,60,1.0,1005
3,2,3.0,1006
3,4,0.5,1007
101,1,3.5,1008
101,4,4.5,1009
"""


@pytest.fixture
def movies(tmp_path):
    (tmp_path / "movies.csv").write_text(MOVIES, "utf-8")
    return str(tmp_path / "movies.csv")


@pytest.fixture
def ratings(tmp_path):
    # The last line is intentionally malformed.
    (tmp_path / "ratings.csv").write_text(RATINGS + "9,9,eleven,1010\n")
    return str(tmp_path / "ratings.csv")


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def written(output_dir):
    fields = (
        re.split("[\t,:]", line) for line in read_part_lines(output_dir / "scores")
    )
    return [(int(user), int(movie), float(score)) for user, movie, score in fields]


def fail(*_):
    raise OSError("the disk is made to fail by the test")


def test_hybrid_recommendations_with_computed_weights(spark, movies, ratings):
    recs = recommend_hybrid(
        text.read_movies(spark, movies),
        RatingSet.current(text.read_ratings(spark, ratings)),
        k=4,
    )
    assert rows(
        recs.where("user_id IN (1, 3)").selectExpr(
            "user_id", "rank", "movie_id", "round(score, 6)"
        )
    ) == [
        *(
            (1, 1, 4, 606.0),
            (1, 2, 3, 406.892856),
            (1, 3, 60, 403.298075),
            (1, 4, 5, 101.0),
        ),
        *(
            (3, 1, 1, 355.596955),
            (3, 2, 200, 303.0),
            (3, 3, 5, 101.0),
            (3, 4, 60, 101.0),
        ),
    ]


def test_scoped_content_recommendations_use_full_rating_histories(
    spark, movies, ratings
):
    scope = Scope(
        spark.createDataFrame([(2,), (2,), (7,)], "user_id bigint"), IdRange(1, 50)
    )
    rating_set = RatingSet.current(text.read_ratings(spark, ratings))
    recs = recommend_content(
        text.read_movies(spark, movies), rating_set, None, FROZEN_WEIGHT_SETTINGS, scope
    )
    expected = [(1, 2, 101), (2, 5, 101), (3, 4, 100.856445)]
    assert rows(recs.selectExpr("rank", "movie_id", "round(score, 6)")) == expected


def test_export_reindexes_users_quotes_fields_and_can_be_reingested(spark, tmp_path):
    pre_epoch_ts = datetime.fromtimestamp(-0.5, UTC)
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (70, 10, 4.0, None),
            (70, 9, 0.5, None),
            (8, 9, 1.0, None),
            (8, 2, 2.0, pre_epoch_ts),
            (5, 3, 5.0, None),
        ],
        movie_tags=[
            (70, 4, ' a,"b', None),
            (70, 4, ' a,"b', None),
            (70, 4, "", None),
            (5, 3, "gone", None),
        ],
        movies=[(3, "Unseen", None), (4, "One, Two", "War"), (9, None, None)],
        movie_links=[(9, "007", None)],
    )
    export.export_dataset(spark, data_dir, str(tmp_path / "out"), min_ratings=2)
    assert {
        file.stem: read_part_lines(file)[1:] for file in (tmp_path / "out").iterdir()
    } == {
        "ratings": ["1,2,2.0,-1", "1,9,1.0,", "2,9,0.5,", "2,10,4.0,"],
        "tags": ['2,4," a,""b",'],
        "movies": ['4,"One, Two",War', "9,,"],
        "links": ["9,007,"],
    }
    assert (
        ingest.ingest_ratings(
            spark, str(tmp_path / "out" / "ratings.csv"), str(tmp_path / "typed")
        )
        == 0
    )


def test_strict_ingestion_fails_on_malformed_line(spark, ratings, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(ingest.MalformedInputError, match="eleven"):
        ingest.ingest_ratings(spark, ratings, output_dir, strict=True)
    assert ingest.ingest_ratings(spark, ratings, output_dir) == 1
    assert rows(spark.read.parquet(f"{output_dir}/rejected")) == [
        ("ratings.csv", "9,9,eleven,1010", "rating")
    ]


def test_read_ratings_handles_optional_header_bom_and_crlf(spark, ratings, tmp_path):
    (tmp_path / "bare.csv").write_text(RATINGS.partition("\n")[2])
    (tmp_path / "windows.csv").write_text(RATINGS, "utf-8-sig", newline="\r\n")
    expected = rows(text.read_ratings(spark, ratings))
    assert len(expected) == 10
    for name in ("bare.csv", "windows.csv"):
        assert rows(text.read_ratings(spark, str(tmp_path / name))) == expected
