import random
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from screenpick.llm.components import connected_components
from screenpick.llm.linking import Linker
from screenpick.llm.meetings import BlockLimits
from screenpick.llm.minhash import (
    SIGNATURE_TYPE,
    MinHashConfig,
    filter_candidate_pairs,
    compute_sketches,
)
from screenpick.llm.near_dedup import drop_near_duplicates, near_duplicates
from screenpick.llm.words import binary_to_numpy
from tests.llm.support import (
    replace_random_words,
    frame,
    brute_force_components,
    generate_words,
    with_conflicting_columns,
    with_random_ids,
)
from tests.support import rows


def brute_force_near_duplicates(records, shingle_size):
    return [
        (doc_id, n_shingles, component_id, component_id == doc_id)
        for doc_id, n_shingles, component_id in brute_force_components(
            records, shingle_size, 80
        )
    ]


def compute_signatures(word_lists, config):
    signatures = compute_sketches(pa.array(map(" ".join, word_lists)), config)[2]
    return binary_to_numpy(signatures, SIGNATURE_TYPE)[0].reshape(len(word_lists), -1)


@pytest.mark.parametrize(
    "blocks", [BlockLimits(), BlockLimits(n_docs=24)], ids=["usual", "tiny"]
)
def test_groups_match_brute_force_on_chains_clusters_and_shared_passages(spark, blocks):
    base = generate_words(100, seed=1)
    chain_words = generate_words(500, seed=2)
    passage = generate_words(60, seed=3)
    cluster = [replace_random_words(base, n % 5, seed=n) for n in range(120)]
    nearby_cluster = [
        replace_random_words(base[:80] + generate_words(20, seed=4), 1, seed=n)
        for n in range(200, 240)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 400, 10)]
    shared_passage_docs = [
        passage + generate_words(n % 30, seed=n) for n in range(300, 380)
    ]
    records = with_random_ids(cluster + nearby_cluster + chain + shared_passage_docs)
    assert rows(
        near_duplicates(frame(spark, records), blocks=blocks)
    ) == brute_force_near_duplicates(records, 5)


def test_links_pairs_at_threshold_but_not_just_below(spark):
    texts = [generate_words(103, seed=n, n_distinct=10**9) for n in range(200)]
    records = with_random_ids(
        texts + [words[: 83 - n % 2] for n, words in enumerate(texts)]
    )
    actual = rows(
        near_duplicates(frame(spark, records), MinHashConfig(shingle_words=4))
    )
    assert (
        actual == brute_force_near_duplicates(records, 4)
        and sum(not kept for *_, kept in actual) == 100
    )


def test_common_passage_scales_linearly_without_missing_duplicates(spark, visits):
    texts = [
        generate_words(60, seed=0) + generate_words(30, seed=n) for n in range(1, 3_000)
    ]
    records = with_random_ids(texts + [words[:-10] for words in texts[:300]])
    actual = near_duplicates(frame(spark, records), blocks=BlockLimits(n_docs=50))
    assert actual.where("kept").count() == len(texts) and sum(visits) < 3 * len(records)


def test_two_large_similar_but_distinct_clusters_scale_linearly(spark, visits):
    base = generate_words(304, seed=1)
    versions = [base, base[:268] + generate_words(36, seed=2)]
    records = with_random_ids(
        [replace_random_words(versions[n % 2], 1, seed=n) for n in range(3_000)]
    )
    actual = near_duplicates(frame(spark, records), blocks=BlockLimits(n_docs=50))
    expected = sorted(
        (doc_id, min(records[n % 2 :: 2])[0]) for n, (doc_id, _) in enumerate(records)
    )
    assert rows(actual.select("doc_id", "component_id")) == expected
    assert sum(visits) < 3 * len(records)


def test_digest_collision_merges_only_equal_shingle_sets(spark):
    texts = frame(
        spark, [(1, "a b"), (2, "B  A"), (3, "a c"), (4, "c a c"), (5, "a")]
    ).select("doc_id", "text")
    colliding_digests = texts.selectExpr(
        "doc_id", "binary('alike') AS digest", "0.01D AS load"
    )
    assert rows(
        Linker(texts, shingle_words=1, threshold=0.8).copies(colliding_digests)
    ) == [(2, 1), (4, 3)]


def test_large_near_duplicate_cluster_scales_linearly(spark, visits):
    base = generate_words(150, seed=1)
    records = with_random_ids(
        [replace_random_words(base, 1, seed=n) for n in range(3_000)] + [base[:115]]
    )
    actual = near_duplicates(frame(spark, records), blocks=BlockLimits(n_docs=50))
    assert actual.where("kept").count() == 2
    assert sum(visits) < 3 * len(records) and max(visits) < 150


def test_handles_duplicate_ids_nulls_and_conflicting_columns(spark):
    text = " ".join(generate_words(50, seed=1))
    expected_records = [(1, text), (3, None), (4, None), (None, text)]
    docs = with_conflicting_columns(
        frame(
            spark,
            [*expected_records, (1, text), (2, f"{text} more"), (2, f"{text} more")],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and rows(deduplicated) == rows(
        with_conflicting_columns(frame(spark, expected_records))
    )


@pytest.mark.parametrize(
    "matching", [MinHashConfig(), MinHashConfig(threshold=0.5, miss_probability=1e-15)]
)
def test_banding_and_pruning_stay_within_configured_miss_probability(matching):
    t, n = matching.threshold, matching.batch_hashes
    batch_pmf = [comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n + 1)]
    unpruned_pmf = np.ones(1)
    prune_prob = 0
    for min_matches in matching.fewest_agreements():
        unpruned_pmf = np.convolve(unpruned_pmf, batch_pmf)
        prune_prob += unpruned_pmf[:min_matches].sum()
        unpruned_pmf[:min_matches] = 0
    assert (
        0 < prune_prob
        and prune_prob + (1 - t**matching.band_hashes) ** matching.n_bands
        <= matching.miss_probability
    )


def test_minhashes_are_independent_and_estimate_jaccard_similarity():
    config = MinHashConfig(shingle_words=1)
    texts = [generate_words(50, seed=n, n_distinct=10**9) for n in range(2_000)]
    match_rates = (
        compute_signatures(texts, config)
        == compute_signatures([words[:40] for words in texts], config)
    ).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / config.n_hashes) ** 0.5, rel=0.1
    )


def test_signature_filter_prunes_pairs_that_only_share_a_passage():
    texts = [
        generate_words(60, seed=0) + generate_words(40, seed=n) for n in range(1, 200)
    ]
    candidate_mask = np.triu(np.ones((len(texts), len(texts)), bool), 1)
    assert not len(
        filter_candidate_pairs(
            compute_signatures(texts, MinHashConfig()), candidate_mask, MinHashConfig()
        )[0]
    )


def test_connected_components_labels_shuffled_chain_and_star_with_min_id(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9_999, leaf) for leaf in range(1_000, 1_200)),
        (7_000, 7_000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1_000) for node in [*range(1_001, 1_200), 9_999]),
    ]
    assert (
        rows(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint").coalesce(2)
            )
        )
        == expected
    )
