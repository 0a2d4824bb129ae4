"""DuckDB reference SQL for the expected results of :mod:`screenpick.queries.upkeep`. Each query is a full rebuild."""

from screenpick.queries.shared_sql import (
    ALL_RATINGS,
    COOC,
    GENRES,
    MOVIE_LINES,
    PROFILES,
    RATED,
    IS_VALID_RATING,
    cooccurrence,
    current,
    genre_tables,
    tokens,
)

CURRENT_RATINGS = f"""WITH {RATED},
counts AS (SELECT user_id, movie_id, count(*) AS n_rows FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL)
SELECT * FROM rated JOIN counts USING (user_id, movie_id)"""

MERGED_RATINGS = f"""WITH {RATED}, {current(ALL_RATINGS, "merged")}
SELECT merged.*,
       CASE WHEN rated.rating IS NULL THEN 'inserted'
            WHEN merged.rating != rated.rating OR merged.ts IS DISTINCT FROM rated.ts THEN 'updated'
            ELSE 'kept' END AS outcome
FROM merged LEFT JOIN rated USING (user_id, movie_id)"""

_CATALOGUE = f"""{MOVIE_LINES}, catalogue AS (
    SELECT e.movie_id, e.title, e.genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted'
                WHEN list_sort({tokens("e.genres")}) != list_sort({tokens("m.genres")}) THEN 'genres_changed'
                WHEN e.title IS DISTINCT FROM m.title THEN 'title_changed'
                ELSE 'same' END AS outcome
    FROM edition e LEFT JOIN movies m ON e.movie_id = m.movie_id
    UNION ALL SELECT movie_id, title, genres, 'absent' FROM movies ANTI JOIN edition USING (movie_id))"""

MERGED_CATALOGUE = f"WITH {_CATALOGUE} SELECT * FROM catalogue"

CHANGED_COUNTS = f"""WITH {RATED}, {COOC}, {current(ALL_RATINGS, "merged")}, {cooccurrence("merged", "cooc_now")}
SELECT movie_a, movie_b, coalesce(cooc.n_users, 0) AS n_before, cooc_now.n_users AS n_after
FROM cooc_now LEFT JOIN cooc USING (movie_a, movie_b) WHERE n_before != n_after"""

REFRESHED_PROFILES = f"""WITH {current(ALL_RATINGS)}, {_CATALOGUE}, {genre_tables("catalogue")}, {PROFILES}
SELECT user_id, genre, round(affinity, 6) + 0.0 AS affinity FROM profiles"""

ERASURE_REPORT = f"""WITH {RATED}, {COOC}, {GENRES}, {PROFILES},
others AS (FROM rated ANTI JOIN target_users USING (user_id)), {cooccurrence("others", "cooc_now")},
owned AS (
    SELECT 'ratings' AS table_name, user_id, n_rows AS n FROM ({CURRENT_RATINGS})
    UNION ALL SELECT 'profiles', user_id, n_movies FROM profiles UNION ALL SELECT 'tags', user_id, 1 FROM movie_tags),
stored AS (
    SELECT table_name, n AS was, if(user_id IN (FROM target_users), NULL, n) AS now FROM owned
    UNION ALL SELECT 'cooccurrence', a.n_users, b.n_users FROM cooc a LEFT JOIN cooc_now b USING (movie_a, movie_b))
SELECT table_name, count(was) AS n_before, count(now) AS n_after, count(nullif(now, was)) AS n_changed,
       coalesce(sum(now), 0)::BIGINT AS total_after
FROM (VALUES ('ratings'), ('profiles'), ('cooccurrence'), ('tags')) names(table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name"""
