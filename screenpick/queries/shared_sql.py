"""Shared DuckDB common table expressions (CTEs) used to build the reference queries.

They use a naive approach that enumerates every pair, and share no logic with the Spark jobs.
"""

from screenpick.functions.genres import GENRE_RARITY

IS_VALID_RATING = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
ALL_RATINGS = (
    "(SELECT * FROM ratings UNION ALL SELECT * EXCLUDE (delivery) FROM rating_updates)"
)
IN_SCOPE = (
    "SEMI JOIN target_users USING (user_id) SEMI JOIN offered_movies USING (movie_id)"
)
RARITY = f"rarity(genre, k) AS (VALUES {', '.join(map(str, GENRE_RARITY.items()))})"
FROZEN_IDF = f"{RARITY}, frozen AS (SELECT genre, ln(k) AS idf FROM rarity)"


def tokens(genres_col: str = "genres") -> str:
    return f"list_filter(string_split(coalesce({genres_col}, ''), '|'), lambda token: token != '')"


def current(source: str = "ratings", name: str = "rated") -> str:
    return f"""{name} AS (
    SELECT user_id, movie_id, rating, ts FROM {source} WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""


def cooccurrence(source: str = "rated", name: str = "cooc") -> str:
    return f"""{name} AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_users
    FROM {source} a JOIN {source} b USING (user_id) GROUP BY ALL)"""


def collab_scores(
    ratings_table: str = "rated", cooccurrence_table: str = "cooc", name: str = "collab"
) -> str:
    """Build a CTE of collaborative scores for the movies each user has not rated."""
    return f"""{name} AS (
    SELECT * FROM (
        SELECT user_id, movie_b AS movie_id, sum(rating * n_users) AS score
        FROM {ratings_table} h JOIN {cooccurrence_table} ON h.movie_id = movie_a GROUP BY user_id, movie_b)
    ANTI JOIN {ratings_table} USING (user_id, movie_id))"""


def ranked(
    source: str,
    order_by: str = "round(score, 6) DESC, movie_id",
    k: int | None = 10,
    per: str = "user_id",
) -> str:
    rank_expr = (
        f"CAST(row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) AS INT)"
    )
    return f"SELECT *, {rank_expr} AS rank FROM {source}" + (
        f" QUALIFY {rank_expr} <= {k}" if k else ""
    )


def genre_tables(movies_table: str = "movies") -> str:
    return f"""listed AS (SELECT movie_id, unnest({tokens()}) AS genre, len({tokens()}) AS n FROM {movies_table}),
vectors AS (SELECT DISTINCT movie_id, genre, 1 / sqrt(n) AS weight FROM listed),
idf AS (SELECT genre, count(*) AS df, ln((SELECT count(*) FROM {movies_table}) / df) AS idf FROM listed GROUP BY genre)"""


def content_scores(movies_table: str = "movies", weights: str = "idf") -> str:
    """Build the CTEs that compute content scores for the movies each user has not rated."""
    return f"""fits AS (
    SELECT user_id, movie_id, sum(affinity * idf * weight) AS fit
    FROM profiles JOIN {weights} USING (genre) JOIN vectors USING (genre) GROUP BY ALL),
content AS (
    SELECT user_id, movie_id, 101 + coalesce(fit, 0) AS score
    FROM (SELECT DISTINCT user_id FROM rated SEMI JOIN {movies_table} USING (movie_id))
    CROSS JOIN (SELECT movie_id FROM {movies_table})
    LEFT JOIN fits USING (user_id, movie_id) ANTI JOIN rated USING (user_id, movie_id))"""


def parsed_scores(table: str, name: str) -> str:
    """Build two CTEs: ``<name>_lines`` with all non-empty lines, and ``<name>`` with the valid lines parsed."""
    return rf"""{name}_lines AS (
    SELECT line, regexp_split_to_array(line, '[\t,]') AS field,
           regexp_matches(line, '^\d{{1,18}}[\t,]\d{{1,18}}[\t,]-?\d+(\.\d+)?([eE][-+]?\d+)?([\t,]|$)')
               AND coalesce(isfinite(TRY_CAST(field[3] AS DOUBLE)), false) AS good
    FROM {table} WHERE line != ''),
{name} AS (
    SELECT TRY_CAST(field[1] AS BIGINT) AS user_id, TRY_CAST(field[2] AS BIGINT) AS movie_id,
           TRY_CAST(field[3] AS DOUBLE) AS score
    FROM {name}_lines WHERE good)"""


RATED = current()
COOC = cooccurrence()
COLLAB = f"{RATED}, {COOC}, {collab_scores()}"
GENRES = genre_tables()

PROFILES = """profiles AS (
    SELECT user_id, genre, count(*) AS n_movies, sum(if(rating >= 2.5, weight, -weight)) AS affinity
    FROM rated JOIN vectors USING (movie_id) GROUP BY ALL)"""

CONTENT = f"{GENRES}, {PROFILES}, {content_scores()}"

HYBRID = """hybrid AS (
    SELECT user_id, movie_id, content.score AS content_score, collab.score AS collab_score,
           coalesce(content.score, 1) * coalesce(collab.score, 1) AS score
    FROM content FULL JOIN collab USING (user_id, movie_id))"""

RATERS = "raters AS (SELECT movie_id, count(*) AS n_raters FROM rated GROUP BY ALL)"

NEIGHBOURS = f"""{RATERS}, cosines AS (
    SELECT movie_a AS movie_id, movie_b AS similar_id, n_users AS n_common,
           n_users / sqrt(a.n_raters * b.n_raters) AS similarity
    FROM cooc JOIN raters a ON a.movie_id = movie_a JOIN raters b ON b.movie_id = movie_b WHERE movie_a != movie_b),
neighbours AS ({ranked("cosines", "round(similarity, 9) DESC, similar_id", 20, "movie_id")})"""

# Train/test split of the current ratings: here ``rated`` is the training set and ``held`` is the holdout set.
SPLIT = f"""{current(name="everything")}, split AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id) AS place,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM everything),
rated AS (SELECT user_id, movie_id, rating FROM split WHERE place <= n - n // 5),
held AS (SELECT user_id, movie_id, rating FROM split WHERE place > n - n // 5)"""

TAGS = """tags AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS tag, count(DISTINCT user_id) AS n_users
    FROM movie_tags WHERE trim(tag, ' ') != '' GROUP BY ALL)"""

DELIVERED_SCORES = f"""{parsed_scores("content_score_lines", "content")}, {parsed_scores("collab_score_lines", "collab")},
products AS (
    SELECT user_id, movie_id, product(score) AS score, count(*) AS n_scores
    FROM (FROM content UNION ALL FROM collab) GROUP BY ALL)"""

RATING_LINES = rf"""checked AS (
    SELECT file_name, line, string_split(line, ',') AS field, TRY_CAST(field[3] AS DOUBLE) AS rating,
           CASE WHEN len(field) < 3 THEN 'fields'
                WHEN NOT regexp_full_match(field[1], '\d{{1,18}}') THEN 'user_id'
                WHEN NOT regexp_full_match(field[2], '\d{{1,18}}') THEN 'movie_id'
                WHEN NOT (regexp_full_match(field[3], '\d+(\.\d+)?') AND coalesce({IS_VALID_RATING}, false)) THEN 'rating'
           END AS problem
    FROM rating_lines WHERE line NOT IN ('', 'userId,movieId,rating,timestamp')),
file_ratings AS (
    SELECT file_name, TRY_CAST(field[1] AS BIGINT) AS user_id, TRY_CAST(field[2] AS BIGINT) AS movie_id, rating,
           to_timestamp(if(regexp_full_match(field[4], '\d{{1,10}}'), TRY_CAST(field[4] AS BIGINT), NULL)) AS ts
    FROM checked WHERE problem IS NULL)"""

MOVIE_LINES = r"""cut AS (
    SELECT line_no, line, regexp_extract(line, '(?s)^(\d{1,18}),(.*),([^,]*)$', ['id', 'title', 'genres']) AS part
    FROM movie_lines WHERE line NOT IN ('', 'movieId,title,genres')),
listings AS (
    SELECT line_no, TRY_CAST(part.id AS BIGINT) AS movie_id, nullif(part.genres, '') AS genres,
           nullif(if(regexp_full_match(part.title, '(?s)".*"'), replace(part.title[2:-2], '""', '"'), part.title), '')
               AS title
    FROM cut WHERE part.id != ''),
edition AS (FROM listings QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id))"""
