"""Data classes for ensemble members, and their serialization to a table with one row per tree.

Pretrained and newly trained members share this format, so every job can score with either.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.settings import DETECTION_THRESHOLD
from platterwatch.sources.tables import PartitionedTable

# Members are sent to every task. Their size depends on the hyperparameters, not on the data volume:
# the default grid cannot exceed half a million nodes.
MAX_ENSEMBLE_NODES = 5_000_000


class Node(NamedTuple):
    """A tree node: a leaf with only ``leaf_value``, or a split with the indices of its children.

    A row goes left if its feature is at most ``threshold`` or, for a categorical feature, is in
    ``left_categories``. A null feature goes left if and only if ``missing_left`` is true.
    """

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None
    left_categories: list[int] | None = None


# The root is at index 0.
Tree = list[Node]


@dataclass(frozen=True)
class Member:
    """A boosted-tree model whose leaf values sum to the log-odds of failure.

    ``threshold`` is the minimum probability at which the member predicts a failure. ``inputs`` and
    ``categories`` record the features and category values it was trained on.
    """

    member_no: int
    trees: list[Tree]
    threshold: float = DETECTION_THRESHOLD
    inputs: list[str] = field(default_factory=list)
    categories: Mapping[str, list[int]] = field(default_factory=dict)


Ensemble = Sequence[Member]

_NODE_TYPES = [
    pa.string(),
    pa.float64(),
    pa.bool_(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.list_(pa.int64()),
]
_TREE_TABLE_SCHEMA = pa.schema(
    {
        "member_no": pa.int64(),
        "tree_id": pa.int64(),
        "nodes": pa.list_(pa.struct(dict(zip(Node._fields, _NODE_TYPES, strict=True)))),
        "threshold": pa.float64(),
        "inputs": pa.list_(pa.string()),
        "categories": pa.map_(pa.string(), pa.list_(pa.int64())),
    }
)


def build_tree_table(spark: SparkSession, members: Ensemble) -> DataFrame:
    """Serialize the members to the table format that `load_members` reads."""
    tree_rows = [
        {
            "member_no": member.member_no,
            "tree_id": tree_id,
            "nodes": [tuple(node) for node in tree],
            "threshold": member.threshold,
            "inputs": member.inputs,
            "categories": list(member.categories.items()),
        }
        for member in members
        for tree_id, tree in enumerate(member.trees, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(tree_rows, _TREE_TABLE_SCHEMA))


def load_members(
    trees: DataFrame, member_nos: Sequence[int] | None = None
) -> list[Member]:
    """Load members from a table of ``member_no``, ``tree_id`` and ``nodes``.

    Returns all members, or only those in ``member_nos``, in ascending order of member number.
    """
    if member_nos is not None:
        trees = trees.filter(F.col("member_no").isin(list(member_nos)))
    num_nodes = trees.agg(F.sum(F.size("nodes"))).first()[0]
    if not num_nodes:
        raise LookupError(
            f"there are no trees of the members asked for ({member_nos or 'all'})"
        )
    if num_nodes > MAX_ENSEMBLE_NODES:
        raise ValueError(
            f"the ensemble has {num_nodes} nodes, more than {MAX_ENSEMBLE_NODES}"
        )

    members = []
    sorted_rows = sorted(
        trees.toArrow().to_pylist(), key=itemgetter("member_no", "tree_id")
    )
    for member_no, group in groupby(sorted_rows, key=itemgetter("member_no")):
        rows = list(group)
        members.append(
            Member(
                member_no,
                trees=[[Node(**node) for node in row["nodes"]] for row in rows],
                threshold=rows[0].get("threshold", DETECTION_THRESHOLD),
                inputs=rows[0].get("inputs", []),
                categories=dict(rows[0].get("categories", [])),
            )
        )
    if missing := set(member_nos or ()) - {member.member_no for member in members}:
        raise LookupError(f"there are no trees of the members {sorted(missing)}")
    return members


class ModelStore:
    """Stores members by number with everything needed for scoring, separate from training data."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._table = PartitionedTable(spark, root, "member_no")

    def exists(self) -> bool:
        return self._table.exists()

    def save(
        self, members: Ensemble, retire_others: bool = False, **metadata: int
    ) -> None:
        """Atomically upsert the members by member number."""
        retired_keys = self._table.keys() if retire_others else ()
        self._table.replace(
            build_tree_table(self._spark, members), retired_keys, **metadata
        )

    def note(self, name: str) -> int | None:
        """Return a metadata value that was saved with the members."""
        return self._table.note(name)

    def load(self, member_nos: Sequence[int] | None = None) -> list[Member]:
        """Load the members with the given numbers, or all members by default."""
        return load_members(self._table.read(), member_nos)
