import random
from collections import defaultdict
from itertools import combinations

from screenpick.llm.linking import _plan_comparisons

MEMBER_SCHEMA = (
    "bucket bigint, doc_id bigint, component bigint, size bigint, reach bigint"
)


def get_join_sides(spark, members):
    """Return each document's join side per comparison group, given synthetic bucket members."""
    members_df = spark.createDataFrame(members, MEMBER_SCHEMA).coalesce(2)
    members_with_counts = members_df.selectExpr(
        "*", "0.01D AS load", "count(*) OVER (PARTITION BY bucket) AS n_members"
    )
    sides = defaultdict(dict)
    for row in _plan_comparisons(members_with_counts).collect():
        sides[row.doc_id][row.meeting] = row.side
    return sides


def is_candidate_pair(sides, a, b):
    return any(sides[b].get(group_id) == -side for group_id, side in sides[a].items())


def test_cross_component_candidates_are_on_opposite_sides_of_a_comparison_group(spark):
    rng, members = random.Random(1), []
    for doc_id in range(400):
        component, size = (
            doc_id % 3 if doc_id < 200 else doc_id - doc_id % 2
        ), rng.randint(80, 120)
        buckets = {1_000 + int(rng.paretovariate(0.5)) for _ in range(5)}
        members += [
            (bucket, doc_id, component, size, size + rng.randint(-10, 20))
            for bucket in buckets
        ]
    sides = get_join_sides(spark, members)
    candidates = {
        (a, b)
        for (bucket_a, a, component_a, size_a, max_size_a), (
            bucket_b,
            b,
            component_b,
            size_b,
            max_size_b,
        ) in combinations(members, 2)
        if bucket_a == bucket_b
        and component_a != component_b
        and size_a <= max_size_b
        and size_b <= max_size_a
    }
    assert len(candidates) > 1_000 and all(
        is_candidate_pair(sides, a, b) for a, b in candidates
    )


def test_large_component_is_planned_once_for_common_buckets_and_per_document_for_rare_ones(
    spark,
):
    large_component = [
        (bucket, doc_id, 0, 100, 125)
        for doc_id in range(500)
        for bucket in range(1_000, 1_020)
    ]
    singleton_component = [
        (bucket, 900, 900, 100, 125) for bucket in range(1_000, 1_020)
    ]
    rare_bucket_members = [
        (2_000 + n, *doc, 100, 125)
        for n in range(50)
        for doc in [(n, 0), (600 + n, 600 + n)]
    ]
    sides = get_join_sides(
        spark, large_component + singleton_component + rare_bucket_members
    )
    assert all(is_candidate_pair(sides, doc_id, 900) for doc_id in range(500))
    assert all(is_candidate_pair(sides, n, 600 + n) for n in range(50))
    assert sum(map(len, sides.values())) == 501 + len(rare_bucket_members)
