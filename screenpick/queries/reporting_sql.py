"""DuckDB reference SQL for the expected results of the exact queries in :mod:`screenpick.queries.reporting`."""

from screenpick.queries.shared_sql import (
    COLLAB,
    GENRES,
    RARITY,
    RATED,
    RATERS,
    IS_VALID_RATING,
    ranked,
)

INPUT_AUDIT = f"""WITH {GENRES}, {RARITY}, pairs AS (
    SELECT count(*) AS n_rows, count(DISTINCT rating) FILTER ({IS_VALID_RATING}) AS n_values
    FROM ratings GROUP BY user_id, movie_id)
SELECT 'rating_rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'invalid_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT {IS_VALID_RATING}
UNION ALL SELECT 'missing_time', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_pair', count(*) FROM pairs WHERE n_rows > 1
UNION ALL SELECT 'conflicting_pair', count(*) FROM pairs WHERE n_values > 1
UNION ALL SELECT 'movie_rows', count(*) FROM movies
UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'no_genres', count(*) FROM movies ANTI JOIN listed USING (movie_id)
UNION ALL SELECT 'repeated_genre', count(*) FROM (
    SELECT movie_id FROM listed GROUP BY movie_id HAVING count(*) > count(DISTINCT genre))
UNION ALL SELECT 'unknown_genre', count(DISTINCT movie_id) FROM listed ANTI JOIN rarity USING (genre)"""

HISTORY_SIZES = f"""WITH {RATED}, lengths AS (SELECT count(*) AS n FROM rated GROUP BY user_id)
SELECT CAST(pow(2, floor(log2(n))) AS BIGINT) AS min_length, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_ratings,
       max(n) AS max_length, CAST(sum(n * n) AS BIGINT) AS n_pairs,
       sum(n * n) / (SELECT sum(n * n) FROM lengths) AS pair_share
FROM lengths GROUP BY min_length"""

GENRE_CHARTS = f"""WITH {RATED}, {GENRES}, entries AS (
    SELECT genre, movie_id, title, count(*) AS n_ratings,
           (sum(rating) + 20 * (SELECT avg(rating) FROM rated)) / (count(*) + 20) AS score
    FROM rated JOIN vectors USING (movie_id) JOIN movies USING (movie_id) GROUP BY genre, movie_id, title)
{ranked("entries", "round(score, 9) DESC, movie_id", per="genre")}"""

TASTE_DRIFT = f"""WITH {RATED}, {GENRES}, yearly AS (
    SELECT user_id, CAST(year(make_timestamp(epoch_us(ts))) AS INT) AS rating_year, genre,
           sum(if(rating >= 2.5, weight, -weight)) AS x
    FROM rated JOIN vectors USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL),
lengths AS (SELECT user_id, rating_year, sqrt(sum(x * x)) AS norm FROM yearly GROUP BY ALL HAVING norm >= 0.000001),
dots AS (
    SELECT user_id, a.rating_year, sum(a.x * b.x) AS dot FROM yearly a JOIN yearly b USING (user_id, genre)
    WHERE a.rating_year = b.rating_year + 1 GROUP BY ALL),
followed AS (
    SELECT user_id, a.rating_year, a.norm * b.norm AS norms FROM lengths a JOIN lengths b USING (user_id)
    WHERE a.rating_year = b.rating_year + 1)
SELECT user_id, rating_year, round(coalesce(dot, 0) / norms, 6) + 0.0 AS similarity
FROM followed LEFT JOIN dots USING (user_id, rating_year)"""

CATALOGUE_EXPOSURE = f"""WITH {COLLAB}, {RATERS}, lists AS ({ranked("collab")})
SELECT movie_id, coalesce(n_raters, 0) AS n_raters, coalesce(n, 0) AS n_lists, mean_rank,
       coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM lists) / (raters.n_raters / (SELECT count(*) FROM rated))
           AS amplification
FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM rated) LEFT JOIN raters USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n, avg(rank) AS mean_rank FROM lists GROUP BY ALL) USING (movie_id)"""
