"""The expected results of the exact queries in :mod:`screenpick.queries.likeness`, in DuckDB SQL."""

from screenpick.queries.shared_sql import COOC, GENRES, NEIGHBOURS, RATED, ranked

SIMILAR_BY_AUDIENCE = f"WITH {RATED}, {COOC}, {NEIGHBOURS} SELECT * FROM neighbours"

SIMILAR_BY_RATING = f"""WITH {RATED}, pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common, round(corr(a.rating, b.rating), 9) AS similarity
    FROM rated a JOIN rated b USING (user_id) WHERE a.movie_id != b.movie_id GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 5 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))
{ranked("pairs WHERE similarity > 0", "similarity DESC, n_common DESC, similar_id", 20, "movie_id")}"""

SIMILAR_BY_GENRE = f"""WITH {GENRES}, units AS (
    SELECT movie_id, genre, idf / sqrt(sum(idf * idf) OVER (PARTITION BY movie_id)) AS x
    FROM vectors JOIN idf USING (genre) WHERE idf != 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.x * b.x) AS similarity
    FROM units a JOIN units b USING (genre) WHERE a.movie_id != b.movie_id GROUP BY ALL)
{ranked("pairs WHERE similarity > 0", "round(similarity, 9) DESC, similar_id", per="movie_id")}"""

TRANSITIONS = f"""WITH {RATED}, steps AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS next_id
    FROM rated WHERE ts IS NOT NULL),
counts AS (
    SELECT movie_id, next_id, count(*) AS n_users, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
    FROM steps WHERE next_id IS NOT NULL GROUP BY movie_id, next_id)
{ranked("counts", "n_users DESC, next_id", per="movie_id")}"""

_MIN_SUPPORT_FILTER = (
    "QUALIFY count(*) OVER (PARTITION BY ids) >= greatest(10, (FROM total) / 200)"
)
_LARGER_SETS = ", ".join(
    f"""sets{size} AS (FROM (
    SELECT user_id, s.ids || ',' || one.ids AS ids, one.highest, s.chance * one.chance AS chance, {size} AS n_movies
    FROM sets{size - 1} s JOIN sets1 one USING (user_id) WHERE one.highest > s.highest) {_MIN_SUPPORT_FILTER})"""
    for size in (2, 3, 4)
)

FREQUENT_SETS = f"""WITH {RATED}, total AS (SELECT count(DISTINCT user_id) FROM rated WHERE rating >= 2.5),
sets1 AS (FROM (
    SELECT user_id, CAST(movie_id AS VARCHAR) AS ids, movie_id AS highest,
           count(*) OVER (PARTITION BY movie_id) / (FROM total) AS chance
    FROM rated WHERE rating >= 2.5) {_MIN_SUPPORT_FILTER}),
{_LARGER_SETS}
SELECT ids AS movie_ids, n_movies, count(*) AS n_users, count(*) / (FROM total) / min(chance) AS lift
FROM (FROM sets2 UNION ALL FROM sets3 UNION ALL FROM sets4) GROUP BY ids, n_movies"""
