import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenpick.llm.jaccard_join import (
    JaccardJoin,
    pairwise_intersection_sizes,
    prefix_signatures,
    similarity_classes,
)
from screenpick.llm.meetings import BlockLimits
from screenpick.llm.shingles import find_shared_tokens
from screenpick.llm.words import offsets
from tests.llm.support import (
    replace_random_words,
    frame,
    brute_force_components,
    generate_words,
    with_conflicting_columns,
    with_random_ids,
)
from tests.support import rows


def find_candidate_pairs(sets, join, token_fn=lambda member: member):
    """Return the pairs that share a signature and pass the length filter, and the total signature count."""
    token_lists = [list(map(token_fn, members)) for members in sets]
    token_counts = Counter(token for doc in token_lists for token in doc)
    doc_freqs = Counter(token for doc in token_lists for token in set(doc))
    shared_tokens = [
        sorted((token_counts[token], token) for token in doc if doc_freqs[token] > 1)
        for doc in token_lists
    ]
    frequencies, tokens = (
        np.array([entry for entries in shared_tokens for entry in entries], np.int64)
        .reshape(-1, 2)
        .T
    )
    sizes = np.array(list(map(len, sets)))
    buckets = defaultdict(list)
    signatures = prefix_signatures(
        sizes, offsets(list(map(len, shared_tokens))), tokens, frequencies, join
    )
    for doc_index, bucket, max_size in zip(*signatures, strict=True):
        buckets[bucket].append((doc_index, max_size))
    pairs = (
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    )
    return {
        (a, b)
        for (a, max_size_a), (b, max_size_b) in pairs
        if sizes[b] <= max_size_a and sizes[a] <= max_size_b
    }, len(signatures[0])


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.sampled_from([30, 60, 85, 100]),
    st.sampled_from([(), (0,), (0, 0), (3, 8), (2, 4, 9)]),
    st.sampled_from([10**9, 400]),
)
def test_similar_pairs_share_a_signature_despite_token_collisions(
    seed, threshold_pct, class_bounds, n_tokens
):
    rng = random.Random(seed)
    base = rng.sample(range(1_000), rng.choice([1, 3, 9, 17, 33, 66, 130]))
    drop_rate = (101 - threshold_pct) / 150
    sets = [
        {member for member in base if rng.random() > drop_rate}
        | set(rng.sample(range(1_000), rng.randrange(3)))
        or {0}
        for _ in range(12)
    ]
    join = JaccardJoin(threshold=threshold_pct / 100, class_bounds=class_bounds)
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    }
    assert (
        similar_pairs
        <= find_candidate_pairs(sets, join, lambda member: member % n_tokens)[0]
    )


def test_token_combinations_prune_most_candidates_with_linear_signature_count():
    rng = random.Random(1)
    sets = [set(rng.sample(range(2_000), 100)) for _ in range(600)]
    single_token_candidates, token_pair_candidates = (
        find_candidate_pairs(sets, JaccardJoin(class_bounds=bounds))[0]
        for bounds in [(), (8,)]
    )
    assert len(token_pair_candidates) < len(single_token_candidates) / 4
    assert (
        find_candidate_pairs(
            [set(range(50_000))] * 2, JaccardJoin(class_bounds=(0, 0))
        )[1]
        < 4 * 100_000
    )


@given(
    st.lists(
        st.sets(st.integers(0, 8) | st.integers(0, 300), min_size=1),
        min_size=1,
        max_size=90,
    )
)
def test_intersection_sizes_match_python_sets(sets):
    counts = pairwise_intersection_sizes(
        [np.array(sorted(members)) for members in sets]
    )
    assert all(
        counts[a, b] == counts[b, a] == len(x & y)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_shared_tokens_span_multiple_groups_and_are_counted_across_batches(
    spark, n_partitions
):
    texts = [
        (1, "a b c d own"),
        (2, "a b c x y"),
        (2, "a b c x y d"),
        (4, "d e"),
        (5, "e"),
        (6, ""),
    ]
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(texts, 1)], ["doc_id", "group", "text"]
    )
    shared_tokens = find_shared_tokens(
        docs.repartition(n_partitions, "doc_id"), n_words=1, n_shingles=30_000
    )
    assert Counter(rows(shared_tokens.drop("token"))) == {
        (1, 3): 4,
        (2, 3): 3,
        (3, 3): 4,
        (4, 3): 1,
        (4, 2): 1,
        (5, 2): 1,
    }


def test_similarity_classes_match_brute_force_on_chains_clusters_and_shared_passages(
    spark,
):
    base = generate_words(130, seed=1)
    chain_words = generate_words(400, seed=2)
    passage = generate_words(60, seed=3)
    cluster = [replace_random_words(base, n % 5, seed=n) for n in range(120)]
    nearby_cluster = [
        replace_random_words(base[:112] + generate_words(18, seed=4), 1, seed=n)
        for n in range(200, 240)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 280, 7)]
    shared_passage_docs = [
        passage + generate_words(n % 30, seed=n) for n in range(300, 380)
    ]
    borderline = [
        generate_words(103, seed=n, n_distinct=10**9)[:end]
        for n in range(40)
        for end in (103, 88 - n % 2)
    ]
    records = with_random_ids(
        cluster + nearby_cluster + chain + shared_passage_docs + borderline
    )
    join = JaccardJoin(4, 0.85, class_bounds=(4, 60), blocks=BlockLimits(n_docs=24))
    assert rows(
        similarity_classes(frame(spark, records), join)
    ) == brute_force_components(records, 4, 85)


def test_large_cluster_and_common_template_scale_linearly(spark, visits):
    base = generate_words(200, seed=1)
    template = generate_words(91, seed=2)
    cluster = [replace_random_words(base, 1, seed=n) for n in range(2_000)]
    templated_docs = [
        template + generate_words(12, seed=n, n_distinct=10**9) for n in range(2_000)
    ]
    join = JaccardJoin(4, 0.85, blocks=BlockLimits(n_docs=50))
    classes = similarity_classes(
        frame(spark, with_random_ids(cluster + templated_docs)), join
    )
    assert classes.where("doc_id = component_id").count() == 2_001
    assert sum(visits) < 3 * len(cluster) and max(visits) < 150


def test_handles_duplicate_ids_nulls_and_conflicting_columns(spark):
    text = " ".join(generate_words(50, seed=1))
    records = [
        (1, text),
        (1, text),
        (2, "other"),
        (2, f"zz {text}"),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = with_conflicting_columns(frame(spark, records)).selectExpr(
        "*", "0 AS group", "0 AS size"
    )
    assert rows(similarity_classes(docs)) == [
        (1, 46, 1),
        (2, 47, 1),
        (3, 0, 3),
        (4, 0, 4),
    ]
