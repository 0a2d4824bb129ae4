"""The expected results of the fixed-iteration queries in :mod:`screenpick.queries.graphs`, in DuckDB SQL."""

from screenpick.queries.shared_sql import COOC, NEIGHBOURS, RATED, RATERS

_PAGERANK_STEPS = ", ".join(
    f"""mass{step + 1} AS MATERIALIZED (
    SELECT movie_id, spread, coalesce(arrived, 0) + avg(centrality * spread) OVER () AS centrality
    FROM mass{step} LEFT JOIN (
        SELECT movie_b, 0.85 * sum(centrality * share) AS arrived
        FROM mass{step} JOIN links ON movie_id = movie_a GROUP BY movie_b) ON movie_id = movie_b)"""
    for step in range(20)
)

PAGERANK = f"""WITH {RATED}, {COOC}, {RATERS}, links AS MATERIALIZED (
    SELECT *, n_users / sum(n_users) OVER (PARTITION BY movie_a) AS share FROM cooc WHERE movie_a != movie_b),
mass0 AS MATERIALIZED (
    SELECT movie_id, if(movie_id IN (SELECT movie_a FROM links), 0.15, 1) AS spread, 1 / count(*) OVER () AS centrality
    FROM raters),
{_PAGERANK_STEPS}
SELECT movie_id, centrality FROM mass20"""

_LABEL_PROPAGATION_STEPS = ", ".join(
    f"""labels{step + 1} AS MATERIALIZED (
    SELECT listener AS movie_id, community_id FROM labels{step} JOIN votes USING (movie_id)
    GROUP BY listener, community_id
    QUALIFY row_number() OVER (PARTITION BY listener ORDER BY count(*) DESC, community_id) = 1)"""
    for step in range(10)
)

COMMUNITIES = f"""WITH {RATED}, {COOC}, {NEIGHBOURS}, votes AS MATERIALIZED (
    SELECT movie_id, similar_id AS listener FROM neighbours WHERE rank <= 5
    UNION SELECT similar_id, movie_id FROM neighbours WHERE rank <= 5
    UNION SELECT movie_id, movie_id FROM raters),
labels0 AS (SELECT movie_id, movie_id AS community_id FROM raters), {_LABEL_PROPAGATION_STEPS}
SELECT *, count(*) OVER (PARTITION BY community_id) AS n_movies FROM labels10"""
