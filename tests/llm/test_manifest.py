from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from screenpick.llm.manifest import (
    Manifest,
    build_audit_report,
    compute_root_from_proof,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(record):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def tree(nodes):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for proof, pos in zip(proofs, positions, strict=True):
            proof.append(
                (chunks[pos // 16][: pos % 16], chunks[pos // 16][pos % 16 + 1 :])
            )
        nodes, positions = [digest(*chunk) for chunk in chunks], [
            pos // 16 for pos in positions
        ]
    return nodes[0], proofs


def brute_force_audit_report(records, copy_record=lambda record: record):
    """Yield the expected ``build_audit_report`` rows. ``copy_record`` returns a record's copy, or None if missing."""
    records_by_source = defaultdict(list)
    for record in sorted(
        records, key=lambda record: (record[0] is not None, record[0], leaf_of(record))
    ):
        records_by_source[record[1] is not None, (record[1] or "").encode()].append(
            record
        )
    groups = [records_by_source[source] for source in sorted(records_by_source)]
    subtrees = [tree(list(map(leaf_of, group))) for group in groups]
    root, source_proofs = tree([subroot for subroot, _ in subtrees])
    for group, (subroot, leaf_proofs), source_proof in zip(
        groups, subtrees, source_proofs, strict=True
    ):
        for record, leaf_proof in zip(group, leaf_proofs, strict=True):
            computed_hash = copy_record(record) and leaf_of(copy_record(record))
            for left, right in leaf_proof + source_proof:
                computed_hash = computed_hash and digest(*left, computed_hash, *right)
            proof_digest = digest(
                *(
                    sibling
                    for left, right in leaf_proof + source_proof
                    for sibling in left + right
                )
            )
            yield record[0], leaf_of(
                record
            ), subroot, root, proof_digest, computed_hash, computed_hash == root


def assert_audit(spark, tmp_path, records, copy_record=lambda record: record):
    docs = with_conflicting_columns(spark.createDataFrame(records, SCHEMA)).withColumn(
        "digest", lit(1)
    )
    copied_docs = spark.createDataFrame(
        list(filter(None, map(copy_record, records))), SCHEMA
    )
    actual = rows(build_audit_report(docs, copied_docs, str(tmp_path / "manifest")))
    assert sorted(actual, key=repr) == sorted(
        brute_force_audit_report(records, copy_record), key=repr
    )


def test_audit_handles_source_sizes_at_fanout_boundaries_and_deep_top_level_tree(
    spark, tmp_path
):
    sizes = [1, 2, 15, 16, 17, 255, 256, 257, 4_097, *[1] * 260]
    records = [
        (n * 7 - 90, f"s{source}", "en", n, f"t{n}")
        for source, size in enumerate(sizes)
        for n in range(size)
    ]
    assert_audit(spark, tmp_path, records)


def test_audit_includes_edge_case_rows_and_fails_only_modified_or_missing_ones(
    spark, tmp_path
):
    def tamper_with_record(record):
        return {
            3: None,
            4: (*record[:4], "forged"),
            5: (*record[:2], "xx", *record[3:]),
        }.get(record[0], record)

    sources = [None, "", "-", "Z", "a", "￿", "😀"]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(200_000, seed=1))]
    records = [
        (n or None, sources[n % 7], None, n % 3 or None, text)
        for n, text in enumerate(texts)
    ]
    assert_audit(
        spark,
        tmp_path,
        [*records, *records[:6], (8, "", "de", 1, "same id"), (None,) * 5],
        tamper_with_record,
    )


def test_single_row_leaf_is_the_root(spark, tmp_path):
    assert_audit(spark, tmp_path, [(1, "web", "en", 2, "hi")])


def test_saved_manifest_verifies_after_reload_and_cannot_be_overwritten(
    spark, tmp_path
):
    records = [(n, f"s{n % 3}", "en", 1, "x") for n in range(60)]
    path = str(tmp_path / "manifest")
    Manifest.write(spark.createDataFrame(records, SCHEMA), path)
    manifest = Manifest(spark, path)
    assert manifest.root == next(brute_force_audit_report(records))[3]
    assert (
        rows(
            manifest.proofs().select(compute_root_from_proof(col("leaf"), col("proof")))
        )
        == [(manifest.root,)] * 60
    )
    with pytest.raises(FileExistsError):
        Manifest.write(spark.createDataFrame(records, SCHEMA), path)


def test_empty_table_has_no_root_or_proofs(spark, tmp_path):
    manifest = Manifest.write(
        spark.createDataFrame([], SCHEMA), str(tmp_path / "manifest")
    )
    assert manifest.root is None and not manifest.proofs().collect()
