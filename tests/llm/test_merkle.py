"""Tests for Merkle manifests, checked against reference trees built level by level in memory."""

from collections import defaultdict
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F

from platterwatch.llm.merkle import (
    MerkleConfig,
    audit_rows,
    build_manifest,
    folded_root,
    proof_digest,
    verify_copy,
)
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the root and each node's proof: its path's left and right siblings at every level."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // subtree_size, fan_out)
            proof.append(
                (
                    list(groups[group_index][:offset]),
                    list(groups[group_index][offset + 1 :]),
                )
            )
        nodes, subtree_size = [
            digest(*group) for group in groups
        ], subtree_size * fan_out
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 3) -> list[tuple]:
    """Return (row, leaf, subroot, root, proof) for each row. Fields must be in `SCHEMA` order."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(plain_leaf, by_source[name])), fan_out)
        for name in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(by_source[name], proofs, strict=True)
    ]


def hash_proof_siblings(proof: list) -> str:
    return digest(*(node for left, right in proof for node in left + right))


def corpus() -> list[tuple]:
    """Build sources sized at and around full trees, with names that sort differently in UTF-16."""
    sizes = {
        None: 2,
        "": 1,
        "+": 3,
        "a": 4,
        "B": 9,
        "é": 10,
        "Ａ": 27,
        "\U0001f4be": 28,
        "z": 800,
    }
    rows = [
        (7 * i - 20, source, "en", i, f"line\n{i}")
        for source, size in sizes.items()
        for i in range(size)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_rows()
    ]


def table(spark, rows):
    return with_conflicting_columns(create_small_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS leaf", "2 AS tree"
    )


@pytest.mark.parametrize(
    "shape", [MerkleConfig(), MerkleConfig(3, 2), MerkleConfig(2, 4)], ids=repr
)
def test_manifest_matches_reference_regardless_of_block_size(spark, shape):
    rows = corpus()
    manifest_df = build_manifest(table(spark, rows), shape=shape)
    actual = manifest_df.select(
        "*", proof_digest(), folded_root(F.col("leaf"))
    ).collect()
    expected = [
        (*row[:2], leaf, subroot, root, proof, hash_proof_siblings(proof), root)
        for row, leaf, subroot, root, proof in reference_manifest(rows, shape.fan_out)
    ]
    assert sorted(actual, key=lambda row: row[2:]) == sorted(
        expected, key=lambda row: row[2:]
    )
    assert "Join" not in manifest_df._jdf.queryExecution().executedPlan().toString()


def test_single_leaf_is_the_root(spark):
    row = (1, None, None, None, None)
    (actual,) = build_manifest(table(spark, [row])).collect()
    assert actual == (1, None, *[digest("1:1----")] * 3, [])


def test_audit_verifies_only_unchanged_rows(spark):
    rows = [
        (n, "a", None, None, text) for n, text in enumerate(["x", "X", "", None, None])
    ]
    modified_text = F.when(F.col("doc_id") == 4, "").otherwise(F.lower("text"))
    audited_df = audit_rows(
        table(spark, rows).withColumn("a.b", modified_text), {"text": "a.b"}
    )
    assert {row.doc_id for row in audited_df.collect() if not row.verified} == {1, 4}


def test_verifies_copy_against_stored_manifest(spark, tmp_path):
    rows = [(i, "ab"[i % 2], "en", 1, "x") for i in range(6)]
    build_manifest(table(spark, rows)).write.parquet(str(tmp_path / "manifest"))
    root = reference_manifest(rows)[0][3]
    changed = (1, "b", "en", 1, "y")
    forged = (5, "b", "de", 1, "x")
    copy_df = table(
        spark, [rows[0], changed, rows[3], rows[3], rows[4], forged, (9, *rows[0][1:])]
    )
    tampered_leaf = F.when(F.col("doc_id") == 5, plain_leaf(forged)).otherwise(
        F.col("leaf")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest")).withColumn(
        "leaf", tampered_leaf
    )
    assert sorted(verify_copy(copy_df, manifest_df, root).collect()) == [
        (0, "intact"),
        (1, "altered"),
        (2, "missing"),
        (3, "altered"),
        (4, "intact"),
        (5, "unknown"),
        (9, "unknown"),
    ]


def test_empty_input(spark):
    assert audit_rows(table(spark, []), {}).collect() == []
