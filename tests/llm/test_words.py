import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from screenpick.llm.tokenizing import Encoder, Vocabulary
from screenpick.llm.words import TokenizedTexts, runs
from tests.llm.support import EDGE_CASE_TEXTS, spaced_words, read_column_by_doc_id

TEXT_FRAGMENTS = st.sampled_from(
    [
        *filter(None, EDGE_CASE_TEXTS),
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u0085",
        "'s",
        "1",
        ".",
    ]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=8).map("".join), max_size=6
)


def split_by_offsets(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:])[:-1]]


@given(TEXTS)
@settings(deadline=None)
def test_splits_and_lowercases_sliced_array_using_ascii_rules(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = np.array(tokenized.vocabulary.to_pylist(), object)[tokenized.codes]
    assert split_by_offsets(decoded_words, tokenized.bounds) == list(
        map(spaced_words, texts)
    )


def test_subwords_respect_word_boundaries_and_are_context_independent():
    codes, hashes = TokenizedTexts.of(pa.array(["abcd é abce"])).subwords(range(4, 6))
    first_hashes, short_hashes, last_hashes = (
        set(hashes[codes == code]) for code in range(3)
    )
    assert (len(first_hashes), len(short_hashes), len(first_hashes & last_hashes)) == (
        6,
        1,
        1,
    )
    assert last_hashes == set(
        TokenizedTexts.of(pa.array(["abce"])).subwords(range(4, 6))[1]
    )


@given(st.lists(st.integers(0, 30)))
def test_runs_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [sizes[batch_slice] for batch_slice in runs(np.array(sizes, int), 10)]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) < 10 for batch in batches
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    vocabulary = Vocabulary.load(request.param)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        split_by_offsets(
            *encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        )
        == expected
    )


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_sample_document_encoding_matches_reference_tokenizer(encoders, small_dir):
    assert_same_ids(
        *encoders, list(read_column_by_doc_id(small_dir, "documents", "text").values())
    )


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(
        models.BPE(
            {"q": 0, "z": 1, " ": 2, "q ": 3, "q z": 4}, [("q", " "), ("q ", "z")]
        )
    )
    assert_same_ids(
        Encoder(Vocabulary("phrases", tokenizer.to_str())), tokenizer, ["q z q", ""]
    )
