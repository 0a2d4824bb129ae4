import pytest

from screenpick.llm import decontamination
from screenpick.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import frame, generate_words, with_conflicting_columns
from tests.support import get_query_plan, rows

ITEM = "one two three four five six seven eight nine ten eleven"
BENCHMARK = [
    (9, ITEM),
    (10, ITEM.removeprefix("one")),
    (10, "Red, Fox"),
    (None, "nameless"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    (1, f"-- So: {ITEM.upper().replace(' ', '.\n')}; said the red_fox"),
    (2, "one two three four five six seven eight nine, a red foxhound"),
    (3, None),
    (4, "Nameless"),
    (4, "Nameless"),
    (4, "clean"),
    (None, "red fox red fox é"),
    (None, "RÉD fox"),
]
EXPECTED_MATCHES = [
    (1, 16, 13, ["10", "9"], [{"start": 1, "end": 12}, {"start": 14, "end": 16}]),
    (2, 12, 0, [], []),
    (3, 0, 0, [], []),
    (4, 1, 0, [], []),
    (4, 1, 1, [], [{"start": 0, "end": 1}]),
    (None, 2, 0, [], []),
    (None, 5, 4, ["10"], [{"start": 0, "end": 4}]),
]


@pytest.fixture
def tables(spark):
    return with_conflicting_columns(frame(spark, DOCS)), with_conflicting_columns(
        frame(spark, BENCHMARK, "benchmark")
    )


def test_finds_expected_matches(tables):
    assert rows(find_contamination(*tables).drop("text_hash")) == EXPECTED_MATCHES


@pytest.mark.parametrize("n_slots", [decontamination.N_SLOTS, 1])
def test_matches_brute_force_in_one_scan_regardless_of_slot_count(
    spark, monkeypatch, n_slots
):
    scans, original_probe = [], decontamination._probe
    monkeypatch.setattr(
        decontamination,
        "_probe",
        lambda *args: scans.append(1) or original_probe(*args),
    )
    items, texts = (
        [
            generate_words(n % 14 * scale + 3, seed=n + scale, n_distinct=5)
            for n in range(90)
        ]
        for scale in (1, 9)
    )
    expected = []
    for doc_id, words in enumerate(texts):
        windows = (
            (str(n), item[start : start + 5])
            for n, item in enumerate(items)
            for start in range(max(len(item) - 4, 1))
        )
        matches = [
            (n, start, len(w))
            for n, w in windows
            for start in range(len(words))
            if words[start : start + len(w)] == w
        ]
        matched_positions = {
            start + offset for _, start, length in matches for offset in range(length)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted({n for n, _, _ in matches}),
            )
        )
    benchmark = frame(spark, enumerate(map(" ".join, items)), "benchmark")
    result = find_contamination(
        frame(spark, enumerate(map(" ".join, texts))), benchmark, 5, n_slots
    )
    assert rows(result.drop("text_hash", "spans")) == expected and len(scans) == 1


def test_drop_contaminated_keeps_only_clean_rows(spark, tables):
    clean_docs = drop_contaminated(*tables)
    assert clean_docs.columns == tables[0].columns
    assert rows(clean_docs) == rows(
        with_conflicting_columns(frame(spark, [DOCS[n] for n in (1, 2, 5, 7)]))
    )


def test_span_removal_preserves_surrounding_text(spark, tables):
    texts = ["-- So: said the ", DOCS[1][1], None, "", "", "clean", "é", "RÉD fox"]
    expected = [(doc_id, text) for (doc_id, _), text in zip(DOCS, texts, strict=True)]
    assert rows(remove_contaminated_spans(*tables)) == rows(
        with_conflicting_columns(frame(spark, expected))
    )


def test_finds_match_at_end_of_long_document(spark, tables):
    docs = frame(spark, [(1, " ".join([*generate_words(400_000, seed=1), ITEM]))])
    assert rows(find_contamination(docs, tables[1]).select("n_words", "n_hit")) == [
        (400_011, 11)
    ]


def test_empty_benchmark_drops_no_rows(spark, tables):
    assert drop_contaminated(tables[0], frame(spark, [], "benchmark")).count() == len(
        DOCS
    )


def test_hash_collision_is_not_a_match_and_scan_avoids_shuffles_and_python_udfs(
    spark, monkeypatch
):
    # Simulate a hash collision by computing the key from different words than the phrase.
    columns = "xxhash64(array('red', 'fox')) AS key, 'red hen' AS phrase, 'red' AS first_word, 2 AS length"
    docs = frame(spark, DOCS[:2])
    windows = spark.sql(f"SELECT {columns}, array('1') AS item_ids")
    monkeypatch.setattr(decontamination, "benchmark_windows", lambda *_: windows)
    candidates = decontamination._probe(docs, windows, decontamination.N_SLOTS)
    assert rows(candidates.select("doc_id", "phrase").dropna()) == [(1, "red fox")]
    assert rows(find_contamination(docs, docs).select("doc_id", "n_hit")) == [
        (1, 0),
        (2, 0),
    ]
    assert not [
        operator
        for operator in ("hashpartitioning", "Python", "Arrow")
        if operator in get_query_plan(candidates)
    ]
