"""The expected results of :mod:`screenpick.queries.file_jobs`, in DuckDB SQL."""

from screenpick.queries.shared_sql import (
    COOC,
    DELIVERED_SCORES,
    FROZEN_IDF,
    HYBRID,
    IN_SCOPE,
    MOVIE_LINES,
    PROFILES,
    RATED,
    RATING_LINES,
    collab_scores,
    content_scores,
    current,
    genre_tables,
    ranked,
    tokens,
)

_RATED = f"{RATING_LINES}, {current('file_ratings')}"
_COLLAB = f"{COOC}, {collab_scores()}"
_CONTENT = f"""{MOVIE_LINES}, {genre_tables("edition")}, {PROFILES}, {FROZEN_IDF},
{content_scores("edition", "frozen")}"""

FULL_COLLABORATIVE_RANKING = f"WITH {_RATED}, {_COLLAB} {ranked('collab', k=None)}"

FULL_CONTENT_RANKING = f"WITH {_RATED}, {_CONTENT} {ranked('content', k=None)}"

SCORE_PRODUCTS = (
    f"WITH {DELIVERED_SCORES} SELECT user_id, movie_id, score FROM products"
)

CHAINED_BLEND = f"WITH {_RATED}, {_COLLAB}, {_CONTENT}, {HYBRID} SELECT * FROM hybrid"

SCOPED_BLEND = f"""WITH {_RATED}, {_COLLAB}, {_CONTENT}, {HYBRID}
SELECT *, false AS passed_through FROM hybrid {IN_SCOPE}
UNION ALL SELECT user_id, movie_id, NULL, rating, rating, true FROM (FROM rated EXCEPT FROM rated {IN_SCOPE})"""


def _quote_csv_field(name: str) -> str:
    return f"""if(regexp_matches({name}, '[,"\\r\\n]'), '"' || replace({name}, '"', '""') || '"', {name})"""


DATASET_LINES = f"""WITH {RATED},
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS id FROM rated GROUP BY user_id HAVING count(*) >= 20),
stars AS (FROM rated JOIN users USING (user_id)),
labels AS (SELECT DISTINCT * FROM movie_tags JOIN users USING (user_id) WHERE tag != ''),
mentioned AS (SELECT movie_id FROM stars UNION SELECT movie_id FROM labels)
SELECT 'ratings.csv' AS file_name, 1 + row_number() OVER (ORDER BY id, movie_id) AS line_no,
       concat(id, ',', movie_id, ',', printf('%.1f', rating), ',', floor(epoch(ts))::BIGINT) AS line FROM stars
UNION ALL SELECT 'tags.csv', 1 + row_number() OVER (ORDER BY id, movie_id, tag, ts NULLS FIRST),
       concat(id, ',', movie_id, ',', {_quote_csv_field("tag")}, ',', floor(epoch(ts))::BIGINT) FROM labels
UNION ALL SELECT 'movies.csv', 1 + row_number() OVER (ORDER BY movie_id),
       concat(movie_id, ',', {_quote_csv_field("title")}, ',', {_quote_csv_field("genres")}) FROM movies NATURAL JOIN mentioned
UNION ALL SELECT 'links.csv', 1 + row_number() OVER (ORDER BY movie_id),
       concat(movie_id, ',', {_quote_csv_field("archive_code")}, ',', outlet_id) FROM movie_links NATURAL JOIN mentioned
UNION ALL VALUES ('ratings.csv', 1, 'userId,movieId,rating,timestamp'), ('tags.csv', 1, 'userId,movieId,tag,timestamp'),
       ('movies.csv', 1, 'movieId,title,genres'), ('links.csv', 1, 'movieId,archiveCode,outletId')"""

RANKED_SCORES = (
    f"WITH {DELIVERED_SCORES} {ranked('content', 'score DESC, movie_id', k=None)}"
)

CHECKED_RATING_LINES = f"""WITH {RATING_LINES}
SELECT * FROM file_ratings
UNION ALL BY NAME SELECT file_name, problem, line AS bad_line FROM checked WHERE problem IS NOT NULL"""

CHECKED_MOVIE_LINES = f"""WITH {MOVIE_LINES}
SELECT movie_id, title, coalesce(array_to_string({tokens()}, '|'), '') AS genres,
       CAST(len({tokens()}) AS INT) AS n_genres
FROM listings
UNION ALL BY NAME SELECT line AS bad_line FROM cut ANTI JOIN listings USING (line_no)"""

CHECKED_SCORE_LINES = f"""WITH {DELIVERED_SCORES}
SELECT 'content' AS recommender, * FROM content
UNION ALL BY NAME SELECT 'collaborative' AS recommender, * FROM collab
UNION ALL BY NAME SELECT 'content' AS recommender, line AS bad_line FROM content_lines WHERE NOT good
UNION ALL BY NAME SELECT 'collaborative' AS recommender, line AS bad_line FROM collab_lines WHERE NOT good"""
