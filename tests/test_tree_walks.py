"""Tests for batched decision tree traversal."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from platterwatch.models import scoring
from platterwatch.models.members import Member, Node


def test_split_shared_across_trees_is_evaluated_once():
    def make_stump(missing_left):
        return [
            Node("x", 2.0, missing_left, 1, 2),
            Node(leaf_value=1.0),
            Node(leaf_value=0.0),
        ]

    member = Member(0, [make_stump(True), make_stump(True), make_stump(False)] * 10)
    with patch.object(scoring, "_at_most", wraps=scoring._at_most) as mock_at_most:
        *_, (_, _, final_scores) = scoring.scores_by_round(
            pa.record_batch({"x": [2, 3, None]}), [member]
        )
    assert final_scores.tolist() == [30, 0, 20]
    assert mock_at_most.call_count == 2


@pytest.mark.parametrize(
    "splits, is_chain", [(0, False), (5, False), (300, False), (4000, True)]
)
def test_batch_scores_match_row_by_row_traversal_at_any_depth(splits, is_chain):
    rng = np.random.default_rng(splits)
    tree, leaves = [Node(leaf_value=0.5)], [0]
    for i in range(splits):
        leaf_idx = leaves.pop(-1 if is_chain else rng.integers(len(leaves)))
        threshold = i / splits if is_chain else rng.random()
        tree[leaf_idx] = Node(
            "xy"[i % 2], threshold, i % 3 == 0, len(tree), len(tree) + 1
        )
        leaves += [len(tree), len(tree) + 1]
        tree += [Node(leaf_value=value) for value in rng.random(2)]
    batch = pa.record_batch(
        {"x": [None, *rng.random(100)], "y": [*rng.random(100), None]}
    )

    def predict_row(row):
        node = tree[0]
        while node.feature:
            value = row[node.feature]
            goes_left = node.missing_left if value is None else value <= node.threshold
            node = tree[node.left_node if goes_left else node.right_node]
        return node.leaf_value

    for rows in (batch, batch[:0]):
        ((_, _, scores),) = scoring.scores_by_round(rows, [Member(0, [tree])])
        assert scores.tolist() == list(map(predict_row, rows.to_pylist()))
