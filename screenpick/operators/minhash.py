"""Finding strongly overlapping sets without comparing all pairs: MinHash bands, then an exact check."""

from bisect import bisect_left
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from screenpick.functions.numbers import hash_bucket
from screenpick.matrix.pairs import pair_sums
from screenpick.matrix.tiling import TaskLimits, MatrixSize, explode_range
from screenpick.operators.joins import hint_shuffle_join, prepare_skew_join_lookup
from screenpick.sources.scratch import materialize

# The chance of missing a pair that lies exactly on the threshold. Closer pairs are missed far less.
_FALSE_NEGATIVE_RATE = 0.005

# Bands are widened until a set has this few unrelated candidates, however many sets there are.
_FALSE_POSITIVE_BUDGET = 100
_MIN_HASHES = 64

# Minimums per aggregate. Many more would fall out of generated code.
_HASHES_PER_ROW = 32


class Banding(NamedTuple):
    """Two sets become candidates if they agree in at least two of ``n_bands`` bands of ``width`` hashes."""

    width: int
    n_bands: int

    @classmethod
    def plan(cls, threshold: float, n_sets: int) -> "Banding":
        plan = cls._of_width(threshold, 1)
        while (
            plan.n_hashes < _MIN_HASHES
            or plan.chance_candidates(threshold, n_sets) > _FALSE_POSITIVE_BUDGET
        ):
            plan = cls._of_width(threshold, plan.width + 1)
        return plan

    @classmethod
    def _of_width(cls, threshold: float, width: int) -> "Banding":
        def enough(n_bands: int) -> bool:
            return cls(width, n_bands).miss_rate(threshold) <= _FALSE_NEGATIVE_RATE

        return cls(width, bisect_left(range(2**40), True, 2, key=enough))

    def chance_candidates(self, threshold: float, n_sets: int) -> float:
        """How many candidates a set has if all others overlap it by a sixth of the threshold."""
        return n_sets * (1 - self.miss_rate(threshold / 6))

    @property
    def n_hashes(self) -> int:
        return self.width * self.n_bands

    def miss_rate(self, similarity: float) -> float:
        agree = similarity**self.width
        return (1 - agree) ** self.n_bands + self.n_bands * agree * (1 - agree) ** (
            self.n_bands - 1
        )


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """``(a < b, n_common, similarity)`` of the sets whose Jaccard similarity reaches ``threshold``.

    ``members`` has distinct rows of set id and element. Reported figures are exact. A pair near the
    threshold is missed once in 200 times, and a pair of identical sets never: copies are found by
    fingerprint, and searched for as one set.
    """
    members = materialize(members.toDF("id", "element"))
    sets = _group_duplicate_sets(members, min_size)
    originals = sets.where("id = original").select("id", "size")
    elements = members.join(originals, "id", "left_semi")
    candidates = _find_candidate_pairs(elements, threshold, originals.count())
    matches = _verify_candidate_pairs(candidates, originals, elements, threshold)
    identical = sets.where("id = original AND n_copies > 1").selectExpr(
        "id", "id", "size", "1D"
    )
    return _expand_matches_to_duplicates(matches.union(identical), sets)


def _group_duplicate_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Each set that is large enough, with its ``size`` and the lowest id (``original``) among its ``n_copies``."""
    fingerprint = expr(
        "struct(count(*), bit_xor(xxhash64(element)), bit_xor(xxhash64(element, 1))) AS fingerprint"
    )
    sets = (
        members.groupBy("id")
        .agg(expr("count(*) AS size"), fingerprint)
        .where(col("size") >= min_size)
    )
    sets = materialize(sets)
    groups = sets.groupBy("fingerprint").agg(
        expr("min(id) AS original"), expr("count(*) AS n_copies")
    )
    return materialize(
        sets.join(prepare_skew_join_lookup(groups), "fingerprint").drop("fingerprint")
    )


def _find_candidate_pairs(
    elements: DataFrame, threshold: float, n_sets: int
) -> DataFrame:
    width, n_bands = Banding.plan(threshold, n_sets)
    bands_per_row = max(_HASHES_PER_ROW // width, 1)
    bands = (
        f"xxhash64({', '.join(f'min(xxhash64(seed, {band * width + place}))' for place in range(width))})"
        for band in range(bands_per_row)
    )
    buckets = materialize(
        elements.withColumn("part", explode_range(ceil(n_bands / bands_per_row)))
        .withColumn("seed", xxhash64("element", "part"))
        .groupBy("id", "part")
        .agg(expr(f"array({', '.join(bands)}) AS buckets"))
        .selectExpr("explode(buckets) AS group", "id")
    )
    meetings = pair_sums(
        buckets, MatrixSize(n_sets * n_bands, n_sets * n_bands, n_sets), ascending=True
    )
    return meetings.to_cells(
        "a", "b", "n_bands", keep=lambda block: block.values[0] >= 2
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sizes: DataFrame, elements: DataFrame, threshold: float
) -> DataFrame:
    """Count what each candidate pair shares, by looking the smaller set's elements up in the larger."""
    return (
        candidates.join(sizes.toDF("a", "size_a"), "a")
        .join(sizes.toDF("b", "size_b"), "b")
        .where(expr("least(size_a, size_b) / greatest(size_a, size_b)") >= threshold)
        .selectExpr(
            "if(size_a <= size_b, a, b) AS id",
            "if(id = a, b, a) AS larger",
            "size_a + size_b AS total",
        )
        .join(hint_shuffle_join(elements), "id")
        .join(
            hint_shuffle_join(elements.toDF("larger", "element")),
            ["larger", "element"],
            "left_semi",
        )
        .groupBy("id", "larger", "total")
        .agg(expr("count(*) AS n_common"))
        .selectExpr(
            "id AS a",
            "larger AS b",
            "n_common",
            "n_common / (total - n_common) AS similarity",
        )
        .where(col("similarity") >= threshold)
    )


def _expand_matches_to_duplicates(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Give every copy its original's matches. A large group of copies is joined slice by slice."""
    n_slices = F.ceil(
        col("n_copies") / TaskLimits.of(sets.sparkSession).group_slice
    ).cast("int")
    slices = sets.where("id = original").select(
        "original", explode_range(n_slices).alias("slice")
    )
    copies = sets.select("original", hash_bucket("id", n_slices).alias("slice"), "id")
    pairs = matches.withColumn("identical", expr("a = b"))
    for side in ("a", "b"):
        pairs = (
            pairs.withColumnRenamed(side, "original")
            .join(slices, "original")
            .join(copies, ["original", "slice"])
        )
        pairs = pairs.drop("original", "slice").withColumnRenamed("id", side)
    return pairs.where("a < b OR NOT identical").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "n_common", "similarity"
    )
