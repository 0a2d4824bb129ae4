"""Prefix trie tests using synthetic chat turns."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from screenpick.llm import centroids, prefix_trie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_trie(conversations):
    """Return the expected trie rows for a mapping of conversation ID to ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(
                [turns[: depth + 1]] if depth < len(turns) else []
            )
    leaf_counts, words_saved, trie_rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        node_words_saved = (
            (len(ids) - 1) * len(spaced_words(node[-1][1])) if node else 0
        )
        words_saved[node] = node_words_saved + sum(
            words_saved[child] for child in child_nodes
        )
        terminal_ids_digest = sha256(
            ",".join(str(n) for n in ids if len(conversations[n]) == len(node)).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        trie_rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                words_saved[node],
                terminal_ids_digest,
            )
        )
    return sorted(trie_rows)


def build_trie_rows(spark, conversations, task_nodes=None):
    records = [
        (n, 3 * turn - 4, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(records[::-1], SCHEMA).coalesce(3)
    )
    ids = spark.createDataFrame(
        [(n,) for n in conversations], "conv_id bigint"
    ).coalesce(1)
    return rows(
        prefix_trie.prefix_trie(
            turns.selectExpr("*", "1 AS depth", "2 AS path"), ids, task_nodes
        )
    )


@given(
    st.lists(
        st.tuples(
            st.integers(1, 5) | st.integers(1, 60),
            st.integers(1, 9),
            st.integers(-9, 9),
        ),
        min_size=1,
    )
)
def test_centroid_subtree_sums_match_brute_force(forest):
    parent_offsets, weight, values = np.array(forest).T
    parent = np.maximum(np.arange(len(forest)) - parent_offsets, -1)
    expected = values.copy()
    for node in np.flatnonzero(parent >= 0)[::-1]:
        weight[parent[node]] += weight[node]
        expected[parent[node]] += expected[node]
    assert centroids.local_subtree_sums(parent, weight, values[None]).tolist() == [
        expected.tolist()
    ]


@pytest.mark.parametrize("task_nodes", [None, 25])
def test_wide_trie_with_edge_case_texts_matches_brute_force(spark, task_nodes):
    rng = random.Random(1)
    messages = [("user", "hi there"), ("user", ""), ("use", "rhi there")]
    conversations = {
        n * 997 - 50_000: rng.choices(messages, [4, 1, 1], k=rng.randrange(8))
        for n in range(300)
    }
    conversations |= {
        n: [(None, text), ("", text)]
        for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 1)
    }
    conversations |= dict.fromkeys(
        [2**62, -(2**62)], [("user", " ".join(generate_words(100_000, seed=1)))]
    )
    assert build_trie_rows(spark, conversations, task_nodes) == brute_force_trie(
        conversations
    )


def test_deep_trie_with_segmented_conversations_finishes_in_few_rounds(
    spark, monkeypatch
):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    monkeypatch.setattr(prefix_trie, "_SEGMENT_TURNS", 64)
    monkeypatch.setattr(prefix_trie, "_SEGMENT_IDS", 4)
    long_conversation = [("user", "go on"), ("assistant", "as you wish")] * 400
    conversations = {
        n: [*long_conversation[: n * 80], ("user", f"stop {n % 2}")] for n in range(11)
    }
    conversations |= dict.fromkeys(range(100, 130), long_conversation[:64])
    assert build_trie_rows(spark, conversations, task_nodes=200) == brute_force_trie(
        conversations
    )
    assert 1 < len(split_calls) <= 5


def test_sorts_null_turns_first_keeps_duplicates_and_drops_null_ids(spark):
    records = [
        (1, 0, "user", "b"),
        (1, None, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "a"),
        (None, 0, "", ""),
    ]
    expected = brute_force_trie(
        {1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]}
    )
    assert (
        rows(
            prefix_trie.prefix_trie(spark.createDataFrame(records, SCHEMA).coalesce(2))
        )
        == expected
    )


def test_empty_input_returns_no_nodes(spark):
    assert build_trie_rows(spark, {}) == []
