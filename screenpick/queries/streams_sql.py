"""DuckDB reference SQL for the expected final results of :mod:`screenpick.queries.streams`, as batch queries."""

from screenpick.queries.shared_sql import (
    ALL_RATINGS,
    CONTENT,
    COOC,
    DELIVERED_SCORES,
    RATED,
    RATING_LINES,
    IS_VALID_RATING,
    current,
    ranked,
)

FILE_LEDGER = f"""WITH {RATING_LINES}
SELECT file_name, coalesce(good, 0) AS n_accepted, coalesce(bad, 0) AS n_rejected,
       n_lines - n_accepted - n_rejected AS n_skipped, first_ts, last_ts
FROM (SELECT file_name, count(*) AS n_lines FROM rating_lines GROUP BY ALL)
LEFT JOIN (SELECT file_name, count(problem) AS bad FROM checked GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS good, min(ts) AS first_ts, max(ts) AS last_ts FROM file_ratings GROUP BY ALL)
    USING (file_name)"""

MOVIE_RATING_STATS = f"""WITH {RATED}
SELECT movie_id, count(*) AS n_raters, count(*) FILTER (rating >= 2.5) AS n_likes, avg(rating) AS mean_rating
FROM rated GROUP BY movie_id"""

WEEKLY_CHARTS = f"""WITH weekly AS (
    SELECT CAST(date_trunc('week', make_timestamp(epoch_us(ts))) AS DATE) AS week_start, movie_id,
           count(DISTINCT user_id) AS n_users
    FROM ratings WHERE {IS_VALID_RATING} AND rating >= 2.5 AND ts IS NOT NULL GROUP BY ALL)
{ranked("weekly", "n_users DESC, movie_id", per="week_start")}"""

SESSIONS = f"""WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) > 1800000000 AS opens
    FROM (SELECT DISTINCT * FROM ratings WHERE {IS_VALID_RATING} AND ts IS NOT NULL)),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ratings,
       count(*) FILTER (rating >= 2.5) AS n_likes
FROM numbered GROUP BY user_id, sitting"""

DELIVERED_COOCCURRENCE = f"WITH {current('rating_updates')}, {COOC} SELECT * FROM cooc WHERE movie_a <= movie_b"

REFRESHED_CONTENT_LISTS = f"""
WITH served AS (FROM {ALL_RATINGS} WHERE user_id IN (SELECT user_id FROM rating_updates WHERE {IS_VALID_RATING})),
{current("served")}, {CONTENT} {ranked("content")}"""

BLENDED_LISTS = f"WITH {DELIVERED_SCORES} SELECT user_id, movie_id, score, rank, n_scores FROM ({ranked('products')})"
