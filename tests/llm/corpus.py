"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.operators.bounded import create_small_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "body",
    "found",
    "first",
    "size",
    "ticket",
    "block",
    "left",
    "a.b",
]


def words(num_words: int, seed: Hashable) -> list[str]:
    """Generate random words that are unique with high probability."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(5, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: Hashable) -> str:
    """Generate sentences that mix rare words with common stop words."""
    rng = random.Random(str(seed))
    tokens = [
        rng.choice([word, word, "the", "of", "in"]) for word in words(num_words, seed)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return " ".join(sentences)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collected(result_df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that the `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "ÉCLAIR\u00a0Éclair\u2003\U0001f4be\x00\x1f\x85 z"),
        (9005, generate_text(30_000, "long")),
        *[(9006, generate_text(90, "repeated"))] * 2,
        (9007, generate_text(90, "one")),
        (9007, generate_text(90, "other")),
        (None, generate_text(90, "nameless")),
        (None, None),
    ]


def components[Node](
    nodes: Sequence[Node], has_edge: Callable[[Node, Node], bool]
) -> set[frozenset]:
    """Find connected components by brute force over all node pairs."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(component_by_node, 2):
        if component_by_node[a] is not component_by_node[b] and has_edge(a, b):
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def group_by_value(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group ``(member, group_id)`` pairs by ID and return each group's set of members."""
    groups = {}
    for member, group_id in pairs:
        groups.setdefault(group_id, set()).add(member)
    return set(map(frozenset, groups.values()))
