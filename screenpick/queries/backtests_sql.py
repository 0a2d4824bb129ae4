"""The expected results of :mod:`screenpick.queries.backtests`, in DuckDB SQL."""

from screenpick.queries.shared_sql import (
    COLLAB,
    CONTENT,
    COOC,
    GENRES,
    HYBRID,
    RATED,
    RATERS,
    SPLIT,
    IS_VALID_RATING,
    collab_scores,
    current,
    ranked,
)

COLLABORATIVE_ACCURACY = f"""WITH {SPLIT}, {COOC}, {collab_scores()}, users AS (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM held LEFT JOIN ({ranked("collab")}) USING (user_id, movie_id) WHERE rating >= 2.5 GROUP BY user_id)
SELECT user_id, n_relevant, hits, hits / n_relevant AS recall,
       gain / (SELECT sum(1 / log2(place + 1)) FROM range(1, 11) places(place) WHERE place <= n_relevant) AS ndcg
FROM users"""

CONTENT_ACCURACY = f"""WITH {SPLIT}, {CONTENT},
scored AS (SELECT user_id, movie_id, rating, round(score, 6) AS score FROM held JOIN content USING (user_id, movie_id))
SELECT user_id, count(DISTINCT a.movie_id) AS n_liked, count(DISTINCT b.movie_id) AS n_disliked,
       avg((sign(a.score - b.score) + 1) / 2) AS auc
FROM scored a JOIN scored b USING (user_id) WHERE a.rating >= 2.5 AND b.rating < 2.5 GROUP BY user_id"""

THRESHOLD_SWEEP = f"""WITH {SPLIT}, {GENRES},
thresholds AS (SELECT half / 2 AS threshold FROM range(3, 9) halves(half)),
tastes AS (
    SELECT threshold, user_id, genre, sum(if(rating >= threshold, weight, -weight)) AS affinity
    FROM rated JOIN vectors USING (movie_id) CROSS JOIN thresholds GROUP BY ALL),
fits AS (
    SELECT threshold, user_id, movie_id, rating, coalesce(sum(affinity * idf * weight), 0) AS fit
    FROM held SEMI JOIN movies USING (movie_id) CROSS JOIN thresholds LEFT JOIN vectors USING (movie_id)
    LEFT JOIN idf USING (genre) LEFT JOIN tastes USING (threshold, user_id, genre) GROUP BY ALL)
SELECT threshold, count(rating) AS n_ratings, if(isnan(corr(fit, rating)), NULL, corr(fit, rating)) AS correlation
FROM thresholds LEFT JOIN fits USING (threshold) GROUP BY threshold"""

CROSS_VALIDATION = f"""WITH {RATED},
folded AS (SELECT *, CAST(((user_id + movie_id) % 5 + 5) % 5 AS INT) AS fold FROM rated),
training AS MATERIALIZED (
    SELECT user_id, movie_id, rating, folds.fold FROM folded JOIN range(5) folds(fold) ON folds.fold != folded.fold),
counts AS MATERIALIZED (
    SELECT fold, a.movie_id, b.movie_id AS other_id, count(*) AS n
    FROM training a JOIN training b USING (fold, user_id) GROUP BY ALL),
terms AS MATERIALIZED (
    SELECT fold, user_id, a.movie_id, b.movie_id AS other_id, b.rating
    FROM folded a JOIN training b USING (fold, user_id)),
predicted AS (
    SELECT user_id, movie_id, sum(n * rating) / sum(n) AS prediction
    FROM terms JOIN counts USING (fold, movie_id, other_id) GROUP BY ALL)
SELECT fold, count(*) AS n_ratings, count(prediction) AS n_predicted,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae
FROM folded LEFT JOIN predicted USING (user_id, movie_id) GROUP BY fold"""

RECOMMENDER_COMPARISON = f"""WITH {COLLAB}, {CONTENT}, {HYBRID}, {RATERS}, {current("rating_updates", "later")},
popular AS (
    SELECT user_id, movie_id, n_raters AS score
    FROM (SELECT DISTINCT user_id FROM rated) CROSS JOIN raters ANTI JOIN rated USING (user_id, movie_id)),
lists AS (
    SELECT 'collaborative' AS recommender, user_id, movie_id, rank FROM ({ranked("collab")})
    UNION ALL SELECT 'content', user_id, movie_id, rank FROM ({ranked("content")})
    UNION ALL SELECT 'hybrid', user_id, movie_id, rank FROM ({ranked("hybrid")})
    UNION ALL SELECT 'popular', user_id, movie_id, rank FROM ({ranked("popular")})),
recommenders(recommender) AS (VALUES ('collaborative'), ('content'), ('hybrid'), ('popular')),
relevant AS (
    FROM later ANTI JOIN rated USING (user_id, movie_id)
    WHERE rating >= 2.5 AND user_id IN (SELECT user_id FROM rated)),
users AS (
    SELECT recommender, user_id, count(*) AS n_relevant, count(rank) AS n_hits
    FROM relevant CROSS JOIN recommenders LEFT JOIN lists USING (recommender, user_id, movie_id) GROUP BY ALL)
SELECT recommender, count(user_id) AS n_users, CAST(coalesce(sum(n_hits), 0) AS BIGINT) AS hits,
       avg(sign(n_hits)) AS hit_rate, avg(n_hits / n_relevant) AS recall
FROM recommenders LEFT JOIN users USING (recommender) GROUP BY recommender"""

REPLAYED_SCORES = f"""WITH {GENRES}, timed AS (SELECT DISTINCT * FROM ratings WHERE {IS_VALID_RATING} AND ts IS NOT NULL),
firsts AS (FROM timed QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts, rating DESC) = 1),
past AS (
    SELECT user_id, f.movie_id, f.ts, t.movie_id AS seen, arg_max(t.rating, (t.ts, t.rating)) AS stars
    FROM firsts f JOIN timed t USING (user_id) WHERE t.ts < f.ts GROUP BY ALL),
raters AS (
    SELECT a.movie_id, b.movie_id AS seen, greatest(a.ts, b.ts) AS since,
           count(*) OVER (PARTITION BY a.movie_id, b.movie_id ORDER BY greatest(a.ts, b.ts)) AS n_users
    FROM firsts a JOIN firsts b USING (user_id)),
collab AS (
    SELECT user_id, p.movie_id, count(*) AS n_history, sum(stars * n_users) AS collab_score
    FROM past p ASOF LEFT JOIN raters r ON p.movie_id = r.movie_id AND p.seen = r.seen AND ts > since GROUP BY ALL),
kinship AS (
    SELECT a.movie_id, b.movie_id AS seen, sum(a.weight * idf * b.weight) AS fit
    FROM vectors a JOIN vectors b USING (genre) JOIN idf USING (genre) GROUP BY ALL),
content AS (
    SELECT user_id, movie_id, 101 + coalesce(sum(if(stars >= 2.5, fit, -fit)), 0) AS content_score
    FROM past LEFT JOIN kinship USING (movie_id, seen)
    WHERE movie_id IN (SELECT movie_id FROM movies) AND seen IN (SELECT movie_id FROM movies) GROUP BY ALL)
SELECT user_id, movie_id, ts, rating, coalesce(n_history, 0) AS n_history, content_score, collab_score,
       coalesce(content_score * collab_score, content_score, collab_score) AS score
FROM firsts LEFT JOIN collab USING (user_id, movie_id) LEFT JOIN content USING (user_id, movie_id)"""
