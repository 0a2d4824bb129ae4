"""DuckDB reference SQL for the expected results of :mod:`screenpick.queries.steps`."""

from screenpick.queries.shared_sql import (
    COLLAB,
    CONTENT,
    COOC,
    GENRES,
    IN_SCOPE,
    PROFILES,
    RARITY,
    RATED,
    TAGS,
    IS_VALID_RATING,
    ranked,
)

HISTORIES = f"""WITH {RATED}
SELECT user_id, count(*) AS n_movies, string_agg(printf('%d:%.1f', movie_id, rating), ',' ORDER BY movie_id) AS history
FROM rated GROUP BY user_id"""

COOCCURRENCE = f"WITH {RATED}, {COOC} SELECT * FROM cooc"

COLLABORATIVE_SCORES = f"""WITH {RATED}, {COOC}
SELECT * FROM (
    SELECT user_id, movie_b AS movie_id, sum(rating * n_users) AS score
    FROM rated JOIN cooc ON rated.movie_id = movie_a GROUP BY user_id, movie_b) {IN_SCOPE}"""

SCORE_TERMS = f"""WITH {COLLAB}
SELECT user_id, lists.movie_id, rated.movie_id AS rated_movie_id, rating * n_users AS term
FROM ({ranked("collab")}) lists JOIN rated USING (user_id)
JOIN cooc ON movie_a = rated.movie_id AND movie_b = lists.movie_id"""

MOVIE_GENRES = f"WITH {GENRES} SELECT movie_id, genre FROM listed"

GENRE_VECTORS = f"WITH {GENRES}, {RARITY} SELECT *, genre IN (SELECT genre FROM rarity) AS in_vocabulary FROM vectors"

GENRE_IDF = f"""WITH {GENRES}
SELECT *, CASE WHEN df > 40000 THEN CAST('-inf' AS DOUBLE) ELSE ln(40000 // df) END AS idf_40000 FROM idf"""

POLARITY = f"WITH {RATED} SELECT user_id, movie_id, if(rating >= 2.5, 1, -1) AS polarity FROM rated"

NET_POLARITY = f"""
SELECT user_id, movie_id, count(*) AS n_votes, CAST(sum(if(rating >= 2.5, 1, -1)) AS BIGINT) AS polarity
FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL"""

RATED_VECTORS = f"""WITH {RATED}, {GENRES}
SELECT user_id, movie_id, genre, weight, if(rating >= 2.5, 1, -1) AS polarity
FROM rated JOIN vectors USING (movie_id)"""

GENRE_PROFILES = f"""WITH {RATED}, {GENRES}, {PROFILES}
SELECT user_id, genre, n_movies, round(affinity, 6) + 0.0 AS affinity FROM profiles"""

WEIGHTED_PROFILES = f"""WITH {RATED}, {GENRES}, {PROFILES}, {RARITY}
SELECT user_id, genre, round(coalesce(affinity, 0) * ln(k), 6) + 0.0 AS weighted_affinity
FROM (SELECT DISTINCT user_id FROM rated SEMI JOIN movies USING (movie_id)) CROSS JOIN rarity
LEFT JOIN profiles USING (user_id, genre)"""

UNSEEN_CANDIDATES = (
    f"WITH {RATED}, {CONTENT} SELECT user_id, movie_id FROM content {IN_SCOPE}"
)

CONTENT_SCORES = f"WITH {RATED}, {CONTENT} SELECT * FROM content {IN_SCOPE}"

TAG_VECTORS = f"""WITH {TAGS}, weighted AS (
    SELECT *, ln((SELECT count(DISTINCT movie_id) FROM tags) / count(*) OVER (PARTITION BY tag)) AS idf FROM tags)
SELECT *, coalesce(n_users * idf / nullif(sqrt(sum(pow(n_users * idf, 2)) OVER (PARTITION BY movie_id)), 0), 0)
    AS weight
FROM weighted"""
