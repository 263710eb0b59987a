"""Score feature rows with ensemble members.

A trained ensemble has hundreds of thousands of nodes, far too many for generated SQL. Its trees are
evaluated in NumPy instead, one Arrow batch at a time and for all members in a single pass. Only the
members' input columns are sent to Python, and scoring adds no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.models.members import Ensemble, Node, Tree

# Size of the per-batch cache of split results. Trees reuse the same few thresholds many times.
REMEMBERED_SPLITS = 4096

# A split's feature, its threshold or left categories, and whether nulls go left.
_SplitCondition = tuple[str, float | tuple[int, ...], bool]

# Maps a split condition to a bitmap with one bit per row in the batch: 1 if the row goes left.
_SplitEvaluator = Callable[[_SplitCondition], bytes]


def _at_most(values: np.ndarray, threshold: float, missing_left: bool) -> np.ndarray:
    """Evaluate a numeric split. Nulls arrive as NaN, which compares false with any threshold."""
    return ~(values > threshold) if missing_left else values <= threshold


def _make_split_evaluator(
    names: Sequence[str], arrays: Sequence[pa.Array]
) -> _SplitEvaluator:
    columns = {
        name: array.to_numpy(zero_copy_only=False) for name, array in zip(names, arrays)
    }

    @lru_cache(REMEMBERED_SPLITS)
    def evaluate_split(condition: _SplitCondition) -> bytes:
        feature, split_value, missing_left = condition
        values = columns[feature]
        if isinstance(split_value, tuple):
            return np.packbits(
                np.isin(values, split_value) | (np.isnan(values) & missing_left)
            ).tobytes()
        return np.packbits(_at_most(values, split_value, missing_left)).tobytes()

    return evaluate_split


def _get_split_condition(node: Node) -> _SplitCondition:
    split_value = (
        node.threshold if node.left_categories is None else tuple(node.left_categories)
    )
    return node.feature, split_value, node.missing_left


class _CompiledTree:
    """A tree in level order. Each node's rows are a bitmap, and a whole level is split at once."""

    def __init__(self, tree: Tree):
        self._questions, self._levels, nodes, level_start = [], [], [tree[0]], 0
        while split_indices := [
            i for i in range(level_start, len(nodes)) if nodes[i].feature is not None
        ]:
            if len(self._levels) == len(tree):
                raise ValueError("a node of a tree lies below itself")
            splits, level_start = [nodes[i] for i in split_indices], len(nodes)
            self._levels.append(np.array(split_indices))
            self._questions += map(_get_split_condition, splits)
            nodes += [tree[node.left_node] for node in splits]
            nodes += [tree[node.right_node] for node in splits]
        leaves = np.flatnonzero([node.feature is None for node in nodes])
        self._values = np.array([nodes[i].leaf_value or 0.0 for i in leaves])
        bits = 1 << np.arange((len(leaves) - 1).bit_length())
        self._bits = bits.astype(np.min_scalar_type(len(leaves)))
        self._leaves_by_bit = [leaves[np.arange(len(leaves)) & bit > 0] for bit in bits]

    def leaf_values(self, evaluate_split: _SplitEvaluator, rows: int) -> np.ndarray:
        """Return each row's leaf value, reconstructing its leaf index from bit planes."""
        if not self._levels:
            return np.full(rows, self._values[0])
        split_masks = np.frombuffer(
            b"".join(map(evaluate_split, self._questions)), np.uint8
        )
        split_masks = split_masks.reshape(len(self._questions), (rows + 7) // 8)
        node_masks = np.empty(
            (1 + 2 * len(split_masks), split_masks.shape[1]), np.uint8
        )
        offset = 0
        node_masks[0] = 0xFF
        for split_indices in self._levels:
            parents = node_masks[split_indices]
            size = len(split_indices)
            children = node_masks[1 + 2 * offset :]
            left = np.bitwise_and(
                parents, split_masks[offset : offset + size], out=children[:size]
            )
            np.bitwise_xor(parents, left, out=children[size : 2 * size])
            offset += size
        bit_planes = np.array(
            [np.bitwise_or.reduce(node_masks[leaves]) for leaves in self._leaves_by_bit]
        )
        bits = np.unpackbits(bit_planes, axis=1, count=rows) * self._bits[:, None]
        return self._values.take(np.bitwise_or.reduce(bits))


def compile_trees(members: Ensemble) -> list[list[_CompiledTree]]:
    """Compile each member's trees for reuse across batches."""
    return [[_CompiledTree(tree) for tree in member.trees] for member in members]


def get_input_columns(members: Ensemble) -> list[str]:
    """Return the columns that the members were trained on or split on.

    The list stays the same as trees are added to a member, so Spark can reuse its generated code.
    """
    nodes = (node for member in members for tree in member.trees for node in tree)
    split_features = {node.feature for node in nodes if node.feature is not None}
    return sorted(split_features.union(*(member.inputs for member in members)))


def _score_per_member(
    members: Ensemble, inverse_link: Callable[[np.ndarray], np.ndarray]
) -> Column:
    input_columns = get_input_columns(members)
    compiled_trees = compile_trees(members)

    @F.arrow_udf("array<double>")
    def sum_leaves(*arrays: pa.Array) -> pa.Array:
        evaluate_split = _make_split_evaluator(input_columns, arrays)
        raw_scores = np.zeros((len(compiled_trees), len(arrays[0])))
        for member_scores, member_trees in zip(raw_scores, compiled_trees):
            for tree in member_trees:
                member_scores += tree.leaf_values(evaluate_split, len(member_scores))
        offsets = np.arange(0, raw_scores.size + 1, len(compiled_trees), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, inverse_link(raw_scores).T.ravel())

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return sum_leaves.asNondeterministic()(*(input_columns or [F.lit(0)]))


def log_odds(members: Ensemble) -> Column:
    """Return each member's sum of leaf values, as an array in the order of ``members``."""
    return _score_per_member(members, lambda raw_scores: raw_scores)


def probabilities(members: Ensemble) -> Column:
    """Return each member's failure probability, as an array in the order of ``members``."""
    return _score_per_member(members, lambda raw_scores: 1 / (1 + np.exp(-raw_scores)))


def with_probabilities(features: DataFrame, members: Ensemble) -> DataFrame:
    return features.withColumn("probabilities", probabilities(members))


def explode_by_member(
    rows: DataFrame, members: Ensemble, array_column: str, name: str
) -> DataFrame:
    """Explode a per-member array into ``member_no``, ``threshold`` and a value column ``name``."""
    member_idx = F.col("member_at")
    exploded = rows.select("*", F.posexplode(array_column).alias("member_at", name))
    return exploded.withColumns(
        {
            "member_no": F.lit([member.member_no for member in members])[
                member_idx
            ].cast("bigint"),
            "threshold": F.lit([member.threshold for member in members])[member_idx],
        }
    ).drop(array_column, "member_at")


def scores_by_round(
    batch: pa.RecordBatch,
    members: Ensemble,
    compiled_trees: list[list[_CompiledTree]] | None = None,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the member number, round number and the batch's log-odds after each boosting round.

    Runs inside a task. With multiple batches, call `compile_trees` once and pass in the result.
    """
    evaluate_split = _make_split_evaluator(batch.schema.names, batch.columns)
    for member, member_trees in zip(
        members, compiled_trees or compile_trees(members), strict=True
    ):
        raw_scores = np.zeros(batch.num_rows)
        for round_no, tree in enumerate(member_trees, start=1):
            raw_scores = raw_scores + tree.leaf_values(evaluate_split, batch.num_rows)
            yield member.member_no, round_no, raw_scores
