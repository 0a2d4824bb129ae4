"""DuckDB reference SQL for the expected results of :mod:`screenpick.queries.recommendations`."""

from screenpick.queries.shared_sql import (
    ALL_RATINGS,
    COLLAB,
    CONTENT,
    COOC,
    FROZEN_IDF,
    GENRES,
    HYBRID,
    IN_SCOPE,
    NEIGHBOURS,
    PROFILES,
    RATED,
    RATERS,
    TAGS,
    IS_VALID_RATING,
    collab_scores,
    content_scores,
    cooccurrence,
    current,
    ranked,
)

COLLABORATIVE_LISTS = f"WITH {COLLAB} {ranked('collab')}"

CONTENT_LISTS = f"WITH {RATED}, {CONTENT} {ranked('content')}"

HYBRID_LISTS = f"WITH {COLLAB}, {CONTENT}, {HYBRID} {ranked('hybrid')}"

SCOPED_LISTS = f"WITH {COLLAB} {ranked(f'collab {IN_SCOPE}')}"

SCOPED_CONTENT_RANKING = f"""WITH {RATED}, {GENRES}, {PROFILES}, {FROZEN_IDF}, {content_scores(weights="frozen")}
{ranked(f"content {IN_SCOPE}", k=None)}"""

SCOPED_HYBRID_LISTS = (
    f"WITH {COLLAB}, {CONTENT}, {HYBRID} {ranked(f'hybrid {IN_SCOPE}')}"
)

FALLBACK_LISTS = f"""WITH {COLLAB}, {RATERS}, choices AS (
    SELECT user_id, movie_id, coalesce(score, 0) AS score, n_raters
    FROM (SELECT DISTINCT user_id FROM target_users) CROSS JOIN raters
    LEFT JOIN collab USING (user_id, movie_id) ANTI JOIN rated USING (user_id, movie_id))
SELECT user_id, movie_id, score, rank, if(score > 0, 'collaborative', 'popular') AS origin
FROM ({ranked("choices", "score DESC, n_raters DESC, movie_id")})"""

SAVED_MODEL_LISTS = f"""WITH {RATED}, {COOC},
served AS (FROM {ALL_RATINGS} WHERE user_id IN (SELECT user_id FROM rating_updates WHERE {IS_VALID_RATING})),
{current("served", "histories")}, {collab_scores("histories")} {ranked("collab")}"""

NEIGHBOUR_LISTS = f"""WITH {RATED}, {COOC}, {NEIGHBOURS}, scores AS (
    SELECT user_id, similar_id AS movie_id, sum(similarity * rating) AS score
    FROM rated JOIN neighbours USING (movie_id) GROUP BY user_id, similar_id)
{ranked("scores ANTI JOIN rated USING (user_id, movie_id)")}"""

TAG_LISTS = f"""WITH {RATED}, {TAGS}, kept AS (
    SELECT movie_id, tag, 1 / sqrt(count(*) OVER (PARTITION BY movie_id)) AS weight,
           ln((SELECT count(DISTINCT movie_id) FROM tags) / count(*) OVER (PARTITION BY tag)) AS idf
    FROM ({ranked("tags", "n_users DESC, tag", per="movie_id")})),
tastes AS (
    SELECT user_id, tag, sum(if(rating >= 2.5, weight, -weight)) AS affinity
    FROM rated JOIN kept USING (movie_id) GROUP BY ALL),
scores AS (
    SELECT user_id, movie_id, sum(affinity * idf * weight) AS score FROM tastes JOIN kept USING (tag) GROUP BY ALL)
{ranked("scores ANTI JOIN rated USING (user_id, movie_id) WHERE round(score, 6) > 0")}"""

_WALK_STEPS = ", ".join(f"""mass{step + 1} AS (
    SELECT user_id, movie_id, sum(score) AS score FROM (
        SELECT user_id, movie_id, 0.3 * score AS score FROM mass0
        UNION ALL SELECT user_id, similar_id, 0.7 * score * share FROM mass{step} JOIN links USING (movie_id))
    GROUP BY ALL)""" for step in range(4))

RANDOM_WALK_LISTS = f"""WITH {RATED}, {COOC}, {NEIGHBOURS}, links AS (
    SELECT *, similarity / sum(similarity) OVER (PARTITION BY movie_id) AS share FROM neighbours WHERE rank <= 10),
mass0 AS (
    SELECT user_id, movie_id, 1 / count(*) OVER (PARTITION BY user_id) AS score
    FROM rated SEMI JOIN target_users USING (user_id) WHERE rating >= 2.5),
{_WALK_STEPS}
{ranked("mass4 ANTI JOIN rated USING (user_id, movie_id)", "round(score, 9) DESC, movie_id")}"""

AUDIENCES = f"""WITH {RATED}, {CONTENT}, unrated AS (
    SELECT movie_id, user_id, score FROM content SEMI JOIN vectors USING (movie_id) ANTI JOIN rated USING (movie_id))
{ranked("unrated", "round(score, 6) DESC, user_id", 100, "movie_id")}"""

COLLABORATIVE_EXPLANATIONS = f"""WITH {COLLAB}, terms AS (
    SELECT user_id, lists.movie_id, score, rated.movie_id AS rated_movie_id, rating * n_users AS term
    FROM ({ranked("collab")}) lists JOIN rated USING (user_id)
    JOIN cooc ON movie_a = rated.movie_id AND movie_b = lists.movie_id)
SELECT user_id, movie_id, score, rank AS reason_rank, rated_movie_id, term
FROM ({ranked("terms", "term DESC, rated_movie_id", 3, "user_id, movie_id")})"""

CONTENT_EXPLANATIONS = f"""WITH {RATED}, {CONTENT}
SELECT user_id, movie_id, genre, round(coalesce(affinity, 0) * idf * weight, 6) + 0.0 AS contribution, score
FROM ({ranked("content")}) JOIN vectors USING (movie_id) JOIN idf USING (genre)
LEFT JOIN profiles USING (user_id, genre)"""

LIST_CHANGES = f"""WITH {COLLAB}, {current(ALL_RATINGS, "rated_now")}, {cooccurrence("rated_now", "cooc_now")},
{collab_scores("rated_now", "cooc_now", "collab_now")}
SELECT user_id, movie_id, a.rank AS old_rank, b.rank AS new_rank,
       CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'dropped' ELSE 'moved' END AS outcome
FROM ({ranked("collab")}) a FULL JOIN ({ranked("collab_now")}) b USING (user_id, movie_id)
WHERE a.rank IS DISTINCT FROM b.rank"""
