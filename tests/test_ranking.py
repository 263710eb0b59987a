"""Tests for running totals, ROC AUC and early stopping."""

import random

import numpy as np
import pytest
from platterwatch.models.members import Node
from platterwatch.operators.ordering import with_running_totals
from tests.frames import values


def test_running_totals_carry_across_slices(spark):
    df = spark.range(3000).selectExpr(
        "int(id % 10 = 0) as grp", "-id as place", "id % 7 as n"
    )
    totals_df = with_running_totals(df, ["grp"], "place", ["n"], slice_rows=64)
    actual = np.array(values(totals_df, "grp", "place", "n", "n_so_far", "n_total"))
    assert len(actual) == 3000
    for group in (0, 1):
        _, _, counts, running_total, total = actual[actual[:, 0] == group].T
        assert (running_total == counts.cumsum()).all()
        assert (total == counts.sum()).all()


def make_stump(threshold: float, right_value: float) -> list[Node]:
    return [
        Node("x", threshold, True, 1, 2),
        Node(leaf_value=0.0),
        Node(leaf_value=right_value),
    ]
