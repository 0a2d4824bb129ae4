"""The expected results of :mod:`screenpick.queries.delivered_scores`, in DuckDB SQL."""

from screenpick.queries.shared_sql import DELIVERED_SCORES, IN_SCOPE, RATED, ranked

_JOINED_SCORES = f"""{DELIVERED_SCORES}, sides AS (
    FROM (SELECT user_id, movie_id, max(score) AS a FROM content GROUP BY ALL)
    FULL JOIN (SELECT user_id, movie_id, max(score) AS b FROM collab GROUP BY ALL) USING (user_id, movie_id))"""

SCORES_IN_SCOPE = f"WITH {DELIVERED_SCORES} SELECT * FROM collab {IN_SCOPE}"

UNSEEN_SCORES = f"WITH {DELIVERED_SCORES}, {RATED} SELECT * FROM content ANTI JOIN rated USING (user_id, movie_id)"

UNMATCHED_PAIRS = f"""WITH {DELIVERED_SCORES}, {RATED}
SELECT * FROM (SELECT *, 'score' AS origin FROM collab UNION ALL SELECT user_id, movie_id, rating, 'rating' FROM rated)
QUALIFY count(*) OVER (PARTITION BY user_id, movie_id) = 1"""

SCALED_BLEND = f"""WITH {_JOINED_SCORES},
bounds AS (SELECT user_id, min(a) AS a0, max(a) AS a1, min(b) AS b0, max(b) AS b1 FROM sides GROUP BY ALL),
scaled AS (
    SELECT user_id, movie_id,
           CASE WHEN a IS NULL THEN NULL WHEN a0 = a1 THEN 1 ELSE (a - a0) / (a1 - a0) END AS content_scaled,
           CASE WHEN b IS NULL THEN NULL WHEN b0 = b1 THEN 1 ELSE (b - b0) / (b1 - b0) END AS collab_scaled,
           (coalesce(content_scaled, 0) + coalesce(collab_scaled, 0)) / 2 AS score
    FROM sides JOIN bounds USING (user_id))
{ranked("scaled")}"""

OFFSET_SENSITIVITY = f"""WITH {_JOINED_SCORES}, offsets(content_offset) AS (VALUES (1), (11), (101), (1001)),
blends AS (SELECT *, coalesce(a + (content_offset - 101), 1) * coalesce(b, 1) AS score FROM sides CROSS JOIN offsets),
lists AS ({ranked("blends", per="user_id, content_offset")}),
usual AS (SELECT user_id, movie_id, rank AS usual_rank FROM lists WHERE content_offset = 101)
SELECT content_offset, count(rank) AS n_entries, count(usual_rank) AS n_kept,
       count(rank) FILTER (a IS NULL OR b IS NULL) AS n_one_sided,
       count(*) FILTER (rank = 1 AND usual_rank = 1) AS n_same_first
FROM offsets LEFT JOIN lists USING (content_offset) LEFT JOIN usual USING (user_id, movie_id) GROUP BY content_offset"""

AGREEMENT = f"""WITH {_JOINED_SCORES}, shared AS (
    SELECT user_id,
           rank() OVER (PARTITION BY user_id ORDER BY a) + (count(*) OVER (PARTITION BY user_id, a) - 1) / 2 AS x,
           rank() OVER (PARTITION BY user_id ORDER BY b) + (count(*) OVER (PARTITION BY user_id, b) - 1) / 2 AS y
    FROM sides WHERE a IS NOT NULL AND b IS NOT NULL),
correlations AS (
    SELECT user_id, round(corr(x, y), 6) + 0.0 AS rank_correlation FROM shared
    GROUP BY user_id HAVING min(x) < max(x) AND min(y) < max(y)),
tops AS (
    SELECT user_id, count(*) AS n FROM ({ranked("sides WHERE a IS NOT NULL", "a DESC, movie_id")})
    SEMI JOIN ({ranked("sides WHERE b IS NOT NULL", "b DESC, movie_id")}) USING (user_id, movie_id) GROUP BY user_id)
SELECT user_id, n_content, n_collab, n_both, coalesce(n, 0) AS top_overlap, rank_correlation
FROM (SELECT user_id, count(a) AS n_content, count(b) AS n_collab, count(a + b) AS n_both FROM sides GROUP BY user_id)
LEFT JOIN tops USING (user_id) LEFT JOIN correlations USING (user_id)"""

PUBLISHED_LISTS = f"""WITH {DELIVERED_SCORES}, {RATED}
SELECT user_id, movie_id, score, rank, title, archive_code, outlet_id
FROM ({ranked("products JOIN movies USING (movie_id) ANTI JOIN rated USING (user_id, movie_id)")})
LEFT JOIN movie_links USING (movie_id)"""
