"""Point-in-time recommender scores for each movie, as of just before a user first rated it.

Scores are computed incrementally rather than rebuilt per timestamp. Each user's timeline is indexed by ``epoch``, the
number of movies rated so far, which is bounded by the catalogue size however often ratings are updated. Content scores
are running sums over epochs.

Each first rating produces two events: a *lookup* of the co-occurrence counts between its movie and each previously
rated movie, then an *increment* of those counts. Events are sorted by time and split into batches of bounded work,
identified by ``turn``. The first pass sums each turn's increments per movie pair, a running total across turns gives
each turn's starting counts, and a second pass resolves its lookups. Histories are expanded into movie pairs only inside
those tasks, and counts are shuffled as one serialized block per turn and ``stripe`` (a hash partition of the pairs).
"""

import io
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    expr,
    floor,
    lead,
    lit,
    rank,
    row_number,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from screenpick.functions.ratings import polarity
from screenpick.matrix.blocks import Block, group_indices_by_key, hash_partition
from screenpick.matrix.tile import expand_ranges
from screenpick.matrix.tiling import TaskLimits
from screenpick.operators.joins import hint_shuffle_join, prepare_skew_join_lookup
from screenpick.operators.profiles import build_weighted_vectors
from screenpick.operators.ratings import (
    PAIR_KEYS,
    get_latest_ratings,
    get_valid_ratings,
)
from screenpick.settings import DEFAULT_SETTINGS, Settings
from screenpick.sources.scratch import materialize, materialize_with_metrics

# Long histories are split into slices of this many movies, each sent by a separate task to the turns that need it.
_HISTORY_SLICE_SIZE = 256

# Approximate rows per rating after its lookup, vote and score rows are expanded by genre. Used only to size tasks.
_GENRE_ROWS_PER_RATING = 8

_INTERVAL_COLUMNS = ("movie_id", "epoch", "place", "halves")
_BLOCK_SCHEMA = "turn bigint, stripe bigint, block binary"


def compute_point_in_time_scores(
    log: DataFrame, movies: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each user's first rating of each movie, with product hybrid scores based only on strictly earlier ratings.

    The columns are ``user_id, movie_id, ts, rating, n_history, content_score, collab_score, score``. Only valid,
    timestamped ratings are used, and timestamp ties within a pair go to the highest rating. ``n_history`` is the number
    of movies the user had already rated. A score that was not yet available is null and counts as 1 in the product.
    """
    ratings = (
        get_valid_ratings(log)
        .where("ts IS NOT NULL")
        .select(*PAIR_KEYS, "rating", "ts")
    )
    earliest = F.min(struct("ts", (-col("rating")).alias("lowest"))).alias("first")
    user_window = Window.partitionBy("user_id").orderBy("first.ts")
    first_ratings = ratings.groupBy(PAIR_KEYS).agg(earliest)
    first_ratings = first_ratings.select(
        *PAIR_KEYS,
        "first.ts",
        expr("-first.lowest AS rating"),
        (rank().over(user_window) - 1).cast("bigint").alias("n_history"),
        (row_number().over(user_window.orderBy("first.ts", "movie_id")) - 1)
        .cast("bigint")
        .alias("place"),
    )
    metrics = (
        "count(*)",
        "coalesce(sum(place), 0)",
        "approx_count_distinct(movie_id)",
        "coalesce(max(place), 0)",
    )
    first_ratings, n_ratings, n_pairs, n_movies, max_position = (
        materialize_with_metrics(first_ratings, *metrics)
    )
    intervals = materialize(
        _build_validity_intervals(ratings, first_ratings, max_position + 1)
    )
    collab_scores = _compute_collab_scores(
        first_ratings, intervals, n_ratings, n_pairs, n_movies
    )
    n_tasks = TaskLimits.of(log.sparkSession).tasks(n_ratings * _GENRE_ROWS_PER_RATING)
    scores = _with_component_scores(
        first_ratings, intervals, collab_scores, movies, settings, n_tasks
    )
    return scores.withColumn(
        "score",
        expr("coalesce(content_score * collab_score, content_score, collab_score)"),
    )


def _build_validity_intervals(
    ratings: DataFrame, first_ratings: DataFrame, max_history_size: int
) -> DataFrame:
    """Return each version of a pair's ``rating``, valid over ``[epoch, until)``, with its history position (``place``)."""
    timestamps = materialize(
        first_ratings.groupBy("user_id").agg(
            sort_array(collect_list("ts")).alias("times")
        )
    )
    df = ratings.join(hint_shuffle_join(timestamps), "user_id").withColumn(
        "epoch", lit(0)
    )
    # Binary search for the number of first ratings at or before the row's timestamp.
    for step in (1 << bit for bit in reversed(range(max_history_size.bit_length()))):
        df = df.withColumn(
            "epoch",
            expr(f"if(get(times, epoch + {step - 1}) <= ts, epoch + {step}, epoch)"),
        )
    pair_window = Window.partitionBy(PAIR_KEYS).orderBy("epoch")
    bounds = {
        "until": lead("epoch").over(pair_window),
        "since": F.min("epoch").over(pair_window),
    }
    versions = (
        get_latest_ratings(df, [*PAIR_KEYS, "epoch"]).drop("ts").withColumns(bounds)
    )
    position = (
        dense_rank().over(Window.partitionBy("user_id").orderBy("since", "movie_id"))
        - 1
    )
    return versions.withColumns(
        {"place": position, "is_first": expr("epoch = since")}
    ).drop("since")


def _with_component_scores(
    first_ratings: DataFrame,
    intervals: DataFrame,
    collab_scores: DataFrame,
    movies: DataFrame,
    settings: Settings,
    n_tasks: int,
) -> DataFrame:
    """Add content and collaborative scores to the first ratings. All steps reuse one shuffle by user, before genre expansion."""
    votes = intervals.withColumn("vote", polarity(settings.like_threshold))
    vote_deltas = votes.selectExpr(
        *PAIR_KEYS, "stack(2, epoch, vote, until, -vote) AS (epoch, vote)"
    ).dropna()
    combined = first_ratings.selectExpr(
        *PAIR_KEYS, "ts", "rating", "n_history AS epoch"
    )
    for df in (vote_deltas, collab_scores):
        combined = combined.unionByName(df, allowMissingColumns=True)
    affinity = F.sum(expr("vote * weight")).over(
        Window.partitionBy("user_id", "genre").orderBy("epoch")
    )
    dot_product = expr(
        "if(count(weight) > 0, coalesce(sum(affinity * (idf * weight)), 0), NULL) AS fit"
    )
    scores = (
        combined.repartition(n_tasks, "user_id")
        .join(
            prepare_skew_join_lookup(
                build_weighted_vectors(movies, settings.frozen_weights)
            ),
            "movie_id",
            "left",
        )
        .withColumn("affinity", affinity)
        .where("vote IS NULL")
        .groupBy(PAIR_KEYS)
        .agg(
            dot_product,
            *(
                F.max(name).alias(name)
                for name in ("ts", "rating", "epoch", "collab_score")
            ),
        )
    )
    has_profile = col("epoch") > F.min(expr("if(fit IS NULL, NULL, epoch)")).over(
        Window.partitionBy("user_id")
    )
    content_score = when(has_profile, col("fit") + settings.offset).alias(
        "content_score"
    )
    return scores.select(
        *PAIR_KEYS,
        "ts",
        "rating",
        col("epoch").alias("n_history"),
        content_score,
        "collab_score",
    )


def _compute_collab_scores(
    first_ratings: DataFrame,
    intervals: DataFrame,
    n_ratings: int,
    n_pairs: int,
    n_movies: int,
) -> DataFrame:
    limits = TaskLimits.of(first_ratings.sparkSession)
    n_tasks = limits.tasks(2 * n_pairs)
    n_stripes = limits.tasks(min(n_pairs, n_movies**2), limits.block_cells)

    def group_by_turn(df: DataFrame) -> GroupedData:
        assigned = df.withColumn(
            "task", expr(f"int(pmod(shiftright(turn, 32) + turn % {2**32}, {n_tasks}))")
        )
        # Re-alias the columns so that two DataFrames with shared lineage can be cogrouped.
        return (
            assigned.toDF(*assigned.columns)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "turn")
        )

    # Sort lookups before increments so that ratings with equal timestamps never affect each other, wherever a turn ends.
    sort_keys = ["ts", "adds", *PAIR_KEYS]
    steps = first_ratings.selectExpr(
        *PAIR_KEYS, "ts", "stack(2, false, n_history, true, place) AS (adds, epoch)"
    )
    steps = steps.where("epoch > 0")
    partitioned = steps.repartitionByRange(
        limits.tasks(2 * n_ratings), *sort_keys
    ).withColumn("part", spark_partition_id())
    cumulative_pairs = F.sum("epoch").over(
        Window.partitionBy("part").orderBy(*sort_keys)
    )
    turn_id = shiftleft(col("part").cast("bigint"), 32) + floor(
        cumulative_pairs / limits.block_cells
    )
    steps = materialize(partitioned.withColumn("turn", turn_id).drop("part"))

    required_slices = steps.groupBy("turn", "user_id").agg(
        F.min("epoch").alias("earliest"), F.max("epoch").alias("latest")
    )
    required_slices = required_slices.withColumn(
        "slice", expr(f"explode(sequence(0, (latest - 1) div {_HISTORY_SLICE_SIZE}))")
    )
    interval_expr = "struct(place, if(is_first, 0, epoch) AS epoch, until, movie_id, tinyint(2 * rating) AS halves)"
    overlap_condition = (
        "s.place < latest AND s.epoch <= latest AND coalesce(s.until > earliest, true)"
    )
    histories = (
        intervals.withColumn("slice", expr(f"place div {_HISTORY_SLICE_SIZE}"))
        .repartition(limits.tasks(n_ratings), "user_id", "slice")
        .groupBy("user_id", "slice")
        .agg(expr(f"sort_array(collect_list({interval_expr})) AS spans"))
        .join(hint_shuffle_join(required_slices), ["user_id", "slice"])
        .withColumn("spans", expr(f"filter(spans, s -> {overlap_condition})"))
        .selectExpr(
            "turn",
            "user_id",
            *(f"spans.{name} AS {name}_list" for name in _INTERVAL_COLUMNS),
        )
    )
    # Both passes read the turns, so cogroup them once and materialize each as a single serialized row.
    cogrouped = group_by_turn(steps).cogroup(group_by_turn(histories))
    turns = materialize(
        cogrouped.applyInArrow(_serialize_turn, "turn bigint, packed binary")
    )

    def sum_increments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn_id, payload in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            for stripe, block in _additions(
                _Pairs.of(_deserialize_table(payload)), n_stripes
            ):
                yield pa.record_batch(
                    {
                        "turn": [turn_id],
                        "stripe": [stripe],
                        "block": [_compress_block(block)],
                    }
                )

    def score_turn(turn: pa.Table, prior_counts: pa.Table) -> pa.Table:
        return _score_pairs(
            _Pairs.of(_deserialize_table(turn["packed"][0])), prior_counts, n_stripes
        )

    increments = turns.mapInArrow(sum_increments, _BLOCK_SCHEMA).repartitionById(
        n_stripes, col("stripe").cast("int")
    )
    counts = group_by_turn(
        increments.sortWithinPartitions("stripe", "turn").mapInArrow(
            _accumulate_prior_counts, _BLOCK_SCHEMA
        )
    )
    return (
        group_by_turn(turns)
        .cogroup(counts)
        .applyInArrow(
            score_turn, "user_id bigint, movie_id bigint, collab_score double"
        )
    )


def _serialize_table(table: pa.Table, **encodings: object) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(
        table, buffer, compression="zstd", write_statistics=False, **encodings
    )
    return buffer.getvalue()


def _deserialize_table(payload: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def _serialize_turn(steps: pa.Table, histories: pa.Table) -> pa.Table:
    sorted_steps = steps.sort_by(
        [("user_id", "ascending"), ("ts", "ascending"), ("movie_id", "ascending")]
    )
    combined = pa.concat_tables(
        [sorted_steps, histories], promote_options="default"
    ).drop_columns(["task", "turn"])
    delta_encodings = dict.fromkeys(
        ["user_id", "place_list.list.element"], "DELTA_BINARY_PACKED"
    )
    dictionary_cols = [
        "movie_id",
        "movie_id_list.list.element",
        "epoch_list.list.element",
        "halves_list.list.element",
    ]
    payload = _serialize_table(
        combined, column_encoding=delta_encodings, use_dictionary=dictionary_cols
    )
    return pa.table({"turn": steps["turn"][:1], "packed": [payload]})


def _compress_block(block: Block) -> bytes:
    """Compress a block of sorted cells. Column indices are delta-encoded, as the mostly small gaps compress well."""
    return zlib.compress(
        block._replace(
            cols=np.diff(block.cols, prepend=0) % len(block.col_ids)
        ).encode(),
        1,
    )


def _decompress_block(compressed: pa.Scalar) -> Block:
    block = Block.decode(zlib.decompress(compressed.as_buffer()))
    return block._replace(
        cols=np.cumsum(block.cols, dtype=np.int64) % len(block.col_ids)
    )


class _Pairs(NamedTuple):
    """A turn's events (``steps``), each paired with the movies rated as of its epoch, sorted by movie pair and time.

    ``cell`` encodes a pair of indices into ``movie_ids``, and ``rating`` is the rating of the pair's earlier movie.
    """

    steps: pa.Table
    movie_ids: np.ndarray
    step: np.ndarray
    cell: np.ndarray
    adds: np.ndarray
    rating: np.ndarray

    @classmethod
    def of(cls, turn: pa.Table) -> "_Pairs":
        steps = turn.filter(pc.is_valid(turn["adds"])).sort_by(
            [("ts", "ascending"), ("adds", "ascending")]
        )
        slices = turn.filter(pc.is_null(turn["adds"])).combine_chunks()
        intervals = pa.table(
            {
                name: pc.list_flatten(slices[f"{name}_list"]).cast(pa.int64())
                for name in _INTERVAL_COLUMNS
            }
        )
        intervals = intervals.append_column(
            "user_id",
            slices["user_id"].take(pc.list_parent_indices(slices["place_list"])),
        )
        intervals = intervals.sort_by(
            [(name, "ascending") for name in ("user_id", "place", "epoch")]
        )
        user_ids, movie_ids = (
            np.union1d(steps[name].to_numpy(), intervals[name].to_numpy())
            for name in PAIR_KEYS
        )
        epochs = steps["epoch"].to_numpy()

        def encode_keys(users: pa.ChunkedArray, epoch: np.ndarray) -> np.ndarray:
            return np.searchsorted(user_ids, users.to_numpy()) * n_epochs**2 + epoch

        n_epochs, (step_idx, position) = int(epochs.max()) + 1, expand_ranges(
            epochs, epochs
        )
        keys = (
            encode_keys(intervals["user_id"], intervals["epoch"].to_numpy())
            + intervals["place"].to_numpy() * n_epochs
        )
        interval_idx = (
            np.searchsorted(
                keys,
                encode_keys(steps["user_id"], epochs)[step_idx] + position * n_epochs,
                "right",
            )
            - 1
        )
        movie_idx = np.searchsorted(movie_ids, steps["movie_id"].to_numpy())[step_idx]
        prior_movie_idx = np.searchsorted(movie_ids, intervals["movie_id"].to_numpy())[
            interval_idx
        ]
        cell = np.minimum(movie_idx, prior_movie_idx) * len(movie_ids) + np.maximum(
            movie_idx, prior_movie_idx
        )
        order = np.argsort(cell, kind="stable")
        is_increment = steps["adds"].to_numpy()[step_idx[order]]
        rating = intervals["halves"].to_numpy()[interval_idx[order]] / 2
        return cls(steps, movie_ids, step_idx[order], cell[order], is_increment, rating)

    def stripes(self, n_stripes: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return the start offset of each distinct movie pair, and the indices of the pairs in each stripe."""
        starts = np.flatnonzero(np.diff(self.cell, prepend=-1))
        return starts, dict(
            group_indices_by_key(
                hash_partition(self.movie_ids, n_stripes)[
                    self.cell[starts] // len(self.movie_ids)
                ]
            )
        )


def _additions(pairs: _Pairs, n_stripes: int) -> Iterator[tuple[int, Block]]:
    """Return a turn's movie pairs as one block per stripe. Values are twice the increment count, plus one if looked up."""
    starts, stripes = pairs.stripes(n_stripes)
    n_added = np.add.reduceat(pairs.adds, starts, dtype=np.int64)
    values = 2 * n_added + (n_added < np.diff(starts, append=len(pairs.cell)))
    movie_a, movie_b = pairs.movie_ids[
        np.array(np.divmod(pairs.cell[starts], len(pairs.movie_ids)))
    ]
    return (
        (stripe, Block.of(movie_a[pair_idx], movie_b[pair_idx], values[pair_idx]))
        for stripe, pair_idx in stripes.items()
    )


def _accumulate_prior_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the counts from earlier turns for each pair that a turn looks up. Input must be sorted by stripe and turn."""
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for stripe, stripe_rows in groupby(rows, lambda row: row[1].as_py()):
        total, blocks = Block.merge([]), (
            (turn_id, _decompress_block(block)) for turn_id, _, block in stripe_rows
        )
        # Buffer turns until they are larger than the running total, so that re-merging the total does not dominate the cost.
        while chunk := _take_next_blocks(blocks, 2 * len(total.rows)):
            merged = Block.merge([total, *chunk.values()])
            n_added, has_lookup = np.divmod(merged.values[0].astype(np.int64), 2)
            cell_keys = merged.rows * len(merged.col_ids) + merged.cols
            order = np.argsort(cell_keys, kind="stable")
            n_before = np.empty_like(n_added)
            prefix_sums = np.cumsum(n_added[order]) - n_added[order]
            is_start = np.diff(cell_keys[order], prepend=-1) != 0
            n_before[order] = (
                prefix_sums - prefix_sums[is_start][np.cumsum(is_start) - 1]
            )
            bounds = np.cumsum([len(block.rows) for block in (total, *chunk.values())])
            for turn_id, turn_slice in zip(
                chunk, map(slice, bounds, bounds[1:]), strict=True
            ):
                payload = _serialize_table(
                    pa.table(
                        {"n_before": n_before[turn_slice][has_lookup[turn_slice] > 0]}
                    )
                )
                yield pa.record_batch(
                    {"turn": [turn_id], "stripe": [stripe], "block": [payload]}
                )
            total = merged._replace(values=2.0 * n_added[None]).summed()


def _take_next_blocks(
    blocks: Iterator[tuple[pa.Scalar, Block]], cell_budget: int
) -> dict[int, Block]:
    """Consume blocks until their total cell count exceeds ``cell_budget``, and return them keyed by turn."""
    chunk = {}
    for turn_id, block in blocks:
        chunk[turn_id.as_py()] = block
        if (cell_budget := cell_budget - len(block.rows)) < 0:
            break
    return chunk


def _score_pairs(pairs: _Pairs, prior_counts: pa.Table, n_stripes: int) -> pa.Table:
    starts, stripes = pairs.stripes(n_stripes)
    has_lookup = ~np.logical_and.reduceat(pairs.adds, starts)
    prefix_sums = np.cumsum(pairs.adds) - pairs.adds
    offsets = -prefix_sums[starts]
    for stripe, block in zip(
        prior_counts["stripe"].to_pylist(), prior_counts["block"], strict=True
    ):
        pair_idx = stripes[stripe]
        offsets[pair_idx[has_lookup[pair_idx]]] += _deserialize_table(block)[
            "n_before"
        ].to_numpy()
    n_common = prefix_sums + np.repeat(offsets, np.diff(starts, append=len(pairs.cell)))
    scores = np.bincount(pairs.step, np.where(pairs.adds, 0, pairs.rating * n_common))
    return (
        pairs.steps.select(PAIR_KEYS)
        .append_column("collab_score", pa.array(scores))
        .filter(scores > 0)
    )
