"""Detect and remove benchmark text in training documents, using built-in functions only.

The benchmark's word windows (n-grams) are hashed into a broadcast, size-bounded blocked Bloom filter, where each
window sets a few bits in one slot. Document windows are probed against it in a single scan, regardless of benchmark
size. Only candidate matches are emitted, and a join on the actual words then removes false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from screenpick.llm.arrays import let
from screenpick.llm.documents import select_id_and_text, lower_ascii, text_or_empty
from screenpick.operators.joins import broadcast_if_small, prepare_skew_join_lookup
from screenpick.sources.scratch import materialize, materialize_with_metrics

# A word is a run of digits, letters and non-ASCII characters. WORD_PATTERN expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

WINDOW_WORDS = 10

# Maximum number of 64-bit Bloom filter slots. With 20 million windows, the false positive rate is 5%.
N_SLOTS = 2**21
_BITS_PER_WINDOW = 4

# Number of hash buckets for the first word of a window.
_N_PREFIX_SLOTS = 2**18

# Rows are keyed by id and text hash so that each text with a null or duplicate id is checked separately.
_ROW_KEYS = ["doc_id", "text_hash"]


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(key, phrase, first_word, length, item_ids)`` for each distinct window in an ``(item_id, text)`` benchmark.

    An item shorter than ``window_words`` produces one window, and an item with no words produces none. An item
    with a null id still produces windows, but is omitted from ``item_ids``.
    """
    items = benchmark.select(
        col("item_id").cast("string"), _words(text_or_empty()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    item_windows = items.where("size(words) > 0").select(
        "item_id", windows.alias("window")
    )
    return (
        item_windows.groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .selectExpr(
            "xxhash64(window) AS key",
            "array_join(window, ' ') AS phrase",
            "window[0] AS first_word",
            "size(window) AS length",
            "item_ids",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    n_slots: int = N_SLOTS,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_words, n_hit, item_ids, spans)`` for every document.

    A word is contaminated if it is part of a match with a benchmark window. ``spans`` holds the runs of contaminated
    words as ``(start, end)`` word offsets, zero-based and end-exclusive. ``item_ids`` are sorted as strings.

    Null and empty texts have no words, and text is never truncated. An empty benchmark matches nothing, and empty
    input produces no rows. Rows with the same id and text produce one result, and a null id is treated like any
    other id. Extra columns are ignored regardless of their names. ``n_slots`` does not affect the result.
    """
    windows, n_windows = materialize_with_metrics(
        benchmark_windows(benchmark, window_words), "count(*)"
    )
    candidates = materialize(_probe(select_id_and_text(docs), windows, n_slots))
    verified = candidates.join(
        broadcast_if_small(windows.select("phrase", "length", "item_ids"), n_windows),
        "phrase",
    )
    hits = verified.unionByName(
        candidates.where("coalesce(start, 0) = 0"), allowMissingColumns=True
    )

    covered_positions = when(
        col("length").isNotNull(), expr("sequence(start, start + length - 1)")
    )
    doc_hits = hits.groupBy(*_ROW_KEYS, "n_words").agg(
        _sorted_union(collect_list(covered_positions)).alias("hit"),
        _sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    positions = col("hit")
    span_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return doc_hits.select(
        *_ROW_KEYS,
        "n_words",
        size(positions).cast("bigint").alias("n_hit"),
        "item_ids",
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the uncontaminated rows unchanged, including duplicates."""
    matches = prepare_skew_join_lookup(
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select(_ROW_KEYS)
    )
    return (
        _pack_rows_with_hash(docs)
        .join(matches, _is_same_row(), "left_anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, preserving all rows and other columns."""
    matches = prepare_skew_join_lookup(
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select(*_ROW_KEYS, "spans")
    )
    text, spans = col("row.text"), col("spans")

    def slice_before_span(words: Column, span_index: Column) -> Column:
        start = coalesce(get(spans, span_index - 1)["end"], lit(0))
        return F.slice(
            words,
            start + 1,
            coalesce(get(spans, span_index)["start"], size(words)) - start,
        )

    clean_words = let(
        regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0),
        lambda words: flatten(
            transform(
                sequence(lit(0), size(spans)), lambda i: slice_before_span(words, i)
            )
        ),
    )
    clean_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(clean_words, "")
    )
    rows_with_spans = _pack_rows_with_hash(docs).join(matches, _is_same_row(), "left")
    updated_row = col("row").withField(
        "text", when(spans.isNull(), text).otherwise(clean_text)
    )
    return rows_with_spans.select(updated_row.alias("row")).select("row.*")


def _words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _pack_rows_with_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        struct("*").alias("row"), xxhash64(text_or_empty()).alias("row_hash")
    )


def _is_same_row() -> Column:
    return expr("row.doc_id <=> doc_id AND row_hash = text_hash")


def _probe(docs: DataFrame, windows: DataFrame, n_slots: int) -> DataFrame:
    """Return a ``phrase`` row for each window that passes the Bloom filter, plus each document's first position.

    A window is hashed only if its first word may start a benchmark window, and only at that benchmark window's
    length. Code generation fuses all steps into one loop, which references ``words`` without copying it.
    """
    slot = expr(f"pmod(shiftright(key, 32), {n_slots})")
    prefix_slot = expr(f"pmod(hash(first_word), {_N_PREFIX_SLOTS})")
    bit_positions = (
        f"int(shiftright(key, {6 * i}) & 63)" for i in range(_BITS_PER_WINDOW)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (expr(f"shiftleft(1L, {bit_position})") for bit_position in bit_positions),
    )
    bloom_filter = materialize(
        windows.groupBy(slot.alias("slot")).agg(bit_or(bitmask).alias("taken"))
    )
    prefixes = windows.select(
        prefix_slot.alias("opening"), col("length").alias("tried")
    ).distinct()

    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _words(col("text")).alias("words"),
    )
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("start", "first_word")
    )
    window = F.slice("words", col("start") + 1, col("tried"))
    is_candidate = col("taken").isNotNull() & (
        col("taken").bitwiseAND(bitmask) == bitmask
    )
    return (
        positions.join(broadcast(prefixes), prefix_slot == col("opening"), "left")
        .withColumn("key", when(col("tried").isNotNull(), xxhash64(window)))
        .join(broadcast(bloom_filter), slot == col("slot"), "left")
        .where(is_candidate | (coalesce("start", lit(0)) == 0))
        .select(
            *_ROW_KEYS,
            size("words").cast("bigint").alias("n_words"),
            "start",
            when(is_candidate, array_join(window, " ")).alias("phrase"),
        )
    )
