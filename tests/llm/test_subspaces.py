"""Tests for near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from platterwatch.llm.subspaces import SubspaceConfig, find_embedding_groups
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import with_conflicting_columns


def plain_groups(vectors: np.ndarray, min_cosine: float = 0.95) -> list[tuple]:
    """Compute the expected groups by brute force, using row indices as vector IDs."""
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return [
        (i, row.sum() - 1, labels[i], labels[i] == i) for i, row in enumerate(adjacency)
    ]


def generate_test_vectors(dimension: int) -> np.ndarray:
    """Generate random vectors, near-threshold pairs, a chain, a dense cluster and duplicates."""
    rng = np.random.default_rng(dimension)
    base_vectors = rng.normal(size=(500, dimension))
    noise = rng.normal(size=(400, dimension)) * rng.uniform(0.25, 0.4, (400, 1))
    perturbed = base_vectors[:400] + noise
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * base_vectors[-1] + np.sin(angles) * base_vectors[-2]
    cluster = base_vectors[0] + 0.2 * rng.normal(size=(500, dimension))
    vectors = np.vstack(
        [base_vectors, 7 * perturbed, chain, cluster, *[cluster[:2]] * 150]
    )
    return rng.permutation(vectors)


def table(spark, rows):
    embeddings = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(embeddings).selectExpr(
        "*", "1 AS vector", "2 AS kept"
    )


@pytest.mark.parametrize(
    ("dimension", "subspaces"),
    [
        (64, SubspaceConfig()),
        (64, SubspaceConfig(tile_rows=90)),
        (20, SubspaceConfig(0.9, block_dims=4, tile_rows=200)),
        (3, SubspaceConfig(0.999, block_dims=2, tile_rows=30)),
    ],
    ids=repr,
)
def test_link_counts_and_components_match_reference(spark, dimension, subspaces):
    vectors = generate_test_vectors(dimension)
    actual = find_embedding_groups(
        table(spark, list(enumerate(vectors.tolist()))), subspaces
    )
    expected = plain_groups(vectors, subspaces.min_cosine)
    assert sum(n_links == 1 for _, n_links, *_ in expected) > 100
    assert sorted(actual.collect()) == expected


def test_unrelated_vectors_are_rarely_candidates_despite_shared_coordinates():
    vectors = np.pad(np.random.default_rng(0).normal(size=(400, 32)), ((0, 0), (0, 32)))
    subspaces = SubspaceConfig()
    points = subspaces.rotated(vectors)
    distances = np.square(points[:200, None] - points[200:]).sum(axis=3)
    assert (distances <= subspaces.budget(8)).any(axis=2).mean() < 0.005


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    rows += [
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, -0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [(1, [1.0, 0.0, 0.0]), (4, [-1.0, 0.0]), (None, [5.0]), (5, [1.0] * 5000)]
    assert sorted(
        find_embedding_groups(table(spark, rows)).collect(), key=str
    ) == sorted(
        spark.createDataFrame(
            [(vec_id, 0, vec_id, True) for vec_id in [*range(20, 32), 1, 4, None, 5]]
            + [(3, 3, 2, False), (2, 3, 2, True), (2, 3, 2, True), (None, 3, 2, False)],
            "vec_id long, n_links long, component_id long, kept boolean",
        ).collect(),
        key=str,
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(0, [1.0, 0.0, 0.0, 0.0]), (1, [1.0, 1.0, 1.0, 1.0])]
    assert sorted(
        find_embedding_groups(table(spark, rows), SubspaceConfig(0.5)).collect()
    ) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]


def test_empty_input(spark):
    assert find_embedding_groups(table(spark, [])).collect() == []
