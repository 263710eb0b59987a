"""Build a Merkle manifest of a dataset: a single root hash and an inclusion proof for each row.

Each source gets a tree over its rows, and the per-source subroots are the leaves of a top-level
tree. The base-``fan_out`` digits of a leaf's rank identify its ancestors. Within blocks of a few
hundred leaves, one aggregation per digit nests the children into their parent's struct. The block
roots are rolled up in the same way. Transforming and exploding the nested structs then gives each
child its sibling digests, so proofs need no joins and no row or group is larger than a block.

Digests are lowercase hex SHA-256. A parent's digest is the hash of its children's hex digests,
concatenated in order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.functions.columns import quoted
from platterwatch.llm.frames import materialize, unpack_row
from platterwatch.operators.ordering import with_running_totals
from platterwatch.operators.readings import union_by_name

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class MerkleConfig:
    """Merkle tree settings.

    ``fan_out`` is the maximum number of children per node. ``block_levels`` controls the size of
    the processing blocks and does not affect the resulting tree.
    """

    fan_out: int = 3
    block_levels: int = 6

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError("fan_out must be at least 2, and block_levels at least 1")

    def levels_for(self, max_nodes: int) -> int:
        """Return the number of levels per block for trees with at most ``max_nodes`` leaves."""
        required_levels = next(
            levels for levels in count(1) if self.fan_out**levels >= max_nodes
        )
        return min(required_levels, self.block_levels)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash the fields in order, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    values = [F.col(quoted(name)).cast("string") for name in fields]
    encoded = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in encoded]), 256)


def folded_root(leaf: Column, proof_col: str = "proof") -> Column:
    """Recompute the root hash from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof_col,
        leaf,
        lambda acc, step: F.sha2(F.concat_ws("", step.before, acc, step.after), 256),
    )


def proof_digest(proof_col: str = "proof") -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    siblings = F.flatten(
        F.transform(proof_col, lambda step: F.concat(step.before, step.after))
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: MerkleConfig = MerkleConfig(),
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Build the Merkle manifest, with one row per input row.

    Returns ``doc_id``, ``source``, the ``carry`` columns, ``leaf``, ``subroot``, ``root`` and
    ``proof``. For each level, the proof lists the sibling digests ``before`` and ``after`` the
    row's ancestor.

    Leaves are sorted by id within each source, and subroots by source in byte order. An incomplete
    final group of children is hashed as usual, even if it has only one child, but the root of a
    single-node tree is the node itself.

    Null ids and sources sort first, and null fields hash differently from empty ones. Ties on id
    are broken by leaf digest, and each duplicate row gets its own leaf. Texts of any length are
    hashed in full, byte for byte, and are never shuffled. Empty input gives empty output. Other
    columns are ignored.
    """
    digest = leaf_digest(fields)
    leaves = docs.select(
        F.coalesce(
            F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
        ).alias("tree"),
        digest.alias("digest"),
        F.struct("doc_id", "source", *carry).alias("item"),
    )
    leaves = materialize(leaves, "leaves")
    ranked = _rank_nodes(leaves, F.struct("item.doc_id", "digest"))
    proofs = _build_proofs(
        ranked,
        leaves.count(),
        shape,
        lambda subroots: _build_root_tree(subroots, shape),
    )
    return unpack_row(
        proofs.withColumnRenamed("item", "row"),
        leaf=F.col("digest"),
        subroot=F.col("roots")[0],
        root=F.col("roots")[1],
        proof=F.col("proof"),
    )


def audit_rows(
    docs: DataFrame,
    received_cols: Mapping[str, str],
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: MerkleConfig = MerkleConfig(),
) -> DataFrame:
    """Build the manifest and verify a second, received version of each row against it.

    ``received_cols`` maps each field that may have changed to the column with its received value.
    Adds ``folded_root``, the root recomputed from the received version, and ``verified``, whether
    it matches the manifest root. Edge cases are handled as in `build_manifest`.
    """
    received_leaf = leaf_digest(
        [received_cols.get(name, name) for name in fields]
    ).alias("other_leaf")
    manifest = build_manifest(docs, fields, shape, carry=[received_leaf])
    audited = manifest.withColumn("folded_root", folded_root(F.col("other_leaf"))).drop(
        "other_leaf"
    )
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_copy(
    copy_df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Reconcile a dataset copy with its stored manifest, returning a ``status`` per ``doc_id``.

    Only ``root`` is trusted: manifest rows whose proofs do not verify against it are ignored. An id
    is 'intact' if both sides have the same leaves with the same counts, 'missing' if it is only in
    the manifest, 'unknown' if it is only in the copy, and 'altered' otherwise. Null is treated as a
    regular id.
    """
    verified_manifest = manifest.filter(folded_root(F.col("leaf")) == root)
    leaf_dfs = [
        verified_manifest.select("doc_id", "leaf", F.lit(True).alias("listed")),
        copy_df.select(
            "doc_id", leaf_digest(fields).alias("leaf"), F.lit(True).alias("held")
        ),
    ]
    status = (
        F.when(F.sum("held") == 0, "missing")
        .when(F.sum("listed") == 0, "unknown")
        .when(F.bool_and(F.col("held") == F.col("listed")), "intact")
        .otherwise("altered")
    )
    return (
        union_by_name(leaf_dfs)
        .groupBy("doc_id", "leaf")
        .agg(F.count("listed").alias("listed"), F.count("held").alias("held"))
        .groupBy("doc_id")
        .agg(status.alias("status"))
    )


def _rank_nodes(nodes: DataFrame, sort_key: Column) -> DataFrame:
    """Add each node's zero-based ``rank`` in its ``tree``, and the tree's node count as ``width``."""
    keyed_nodes = nodes.withColumns({"order": sort_key, "nodes": F.lit(1)})
    return with_running_totals(keyed_nodes, ["tree"], "order", ["nodes"]).selectExpr(
        "tree", "nodes_so_far - 1 AS rank", "nodes_total AS width", "digest", "item"
    )


def _build_proofs(
    nodes: DataFrame,
    max_nodes: int,
    shape: MerkleConfig,
    prove_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``tree``, ``digest``, ``item``, ``proof`` and ``roots`` for each ranked node.

    ``max_nodes`` is an upper bound on the number of input nodes per tree. ``prove_roots`` takes the
    ``tree`` and ``digest`` of each tree's root, and returns the rest of its ``proof`` and the
    ``roots`` along that path.
    """
    levels = shape.levels_for(max_nodes)
    block_size = shape.fan_out**levels
    blocks = materialize(_roll_up_blocks(nodes, levels, shape.fan_out), "blocks")
    if max_nodes <= block_size:
        block_proofs = prove_roots(blocks.select("tree", "node.digest")).withColumn(
            "block", F.lit(0)
        )
    else:
        width_expr = f"(width + {block_size - 1}) div {block_size} AS width"
        block_roots = blocks.selectExpr(
            "tree", "block AS rank", width_expr, "node.digest", "block AS item"
        )
        block_proofs = _build_proofs(
            block_roots, math.ceil(max_nodes / block_size), shape, prove_roots
        )
        block_proofs = block_proofs.selectExpr(
            "tree", "item AS block", "proof", "roots"
        )
    agg_exprs = [
        F.any_value(name, True).alias(name)
        for name in ("width", "node", "proof", "roots")
    ]
    blocks_with_proofs = (
        union_by_name([blocks, block_proofs]).groupBy("tree", "block").agg(*agg_exprs)
    )
    return _unroll_blocks(blocks_with_proofs, levels, shape.fan_out)


def _build_root_tree(subroots: DataFrame, shape: MerkleConfig) -> DataFrame:
    """Build the top-level tree over the per-source subroots and return a proof for each."""

    def with_empty_proof(root_df: DataFrame) -> DataFrame:
        proof = F.array().cast(_PROOF_SCHEMA).alias("proof")
        return root_df.select("tree", proof, F.array("digest").alias("roots"))

    nodes = subroots.selectExpr("'' AS tree", "digest", "tree AS item")
    proofs = _build_proofs(
        _rank_nodes(nodes, F.col("item")), subroots.count(), shape, with_empty_proof
    )
    return proofs.selectExpr(
        "item AS tree", "proof", "array_prepend(roots, digest) AS roots"
    )


def _has_level(level: int, fan_out: int) -> Column:
    """Check whether a tree has multiple nodes at ``level``. If not, its root is passed up as is."""
    return F.col("width") > fan_out**level


def _roll_up_blocks(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Aggregate nodes into one row per ``tree`` and ``block``.

    The ``node`` struct nests its ``children`` down to the items. Rows are shuffled only once, by
    block, because every later aggregation stays within a block.
    """
    digit_cols = [f"digit_{level}" for level in range(levels)]
    df = nodes.selectExpr(
        "tree",
        "width",
        f"rank div {fan_out**levels} AS block",
        *[
            f"rank div {fan_out**level} % {fan_out} AS {name}"
            for level, name in enumerate(digit_cols)
        ],
        "struct(digest, item) AS node",
    ).repartition("tree", "block")
    for level, digit_col in enumerate(digit_cols):
        siblings = F.collect_list(
            F.struct(F.col(digit_col).cast("int").alias("place"), "node")
        )
        children = F.array_sort(
            siblings, lambda left, right: left.place - right.place
        ).node
        concatenated = F.array_join("children.digest", "")
        digest = F.when(
            _has_level(level, fan_out), F.sha2(concatenated, 256)
        ).otherwise(concatenated)
        df = (
            df.groupBy("tree", "block", "width", *digit_cols[level + 1 :])
            .agg(children.alias("children"))
            .withColumn("node", F.struct(digest.alias("digest"), "children"))
            .drop("children")
        )
    return df


def _unroll_blocks(blocks: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Explode `_roll_up_blocks` rows, prepending each child's siblings to its parent's ``proof``."""
    digests = F.col("node.children.digest")

    def explode_children(level: int) -> Column:
        def with_proof(child: Column, index: Column) -> Column:
            before = F.slice(digests, 1, index)
            after = F.slice(digests, index + 2, fan_out)
            step = F.struct(before.alias("before"), after.alias("after"))
            extended_proof = F.array_prepend("proof", step)
            proof = F.when(_has_level(level, fan_out), extended_proof).otherwise(
                F.col("proof")
            )
            return F.struct(child.alias("node"), proof.alias("proof"))

        return F.inline(F.transform("node.children", with_proof))

    for level in reversed(range(levels)):
        blocks = blocks.select("tree", "width", "roots", explode_children(level))
    return blocks.select("tree", "node.digest", "node.item", "proof", "roots")
