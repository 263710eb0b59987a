"""Tests for top-k inner product search against a brute-force reference."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.search import (
    ProfiledBlock,
    profiles,
    quantise_vector,
    top_inner_products,
)
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


@settings(deadline=None)
@given(st.integers(0, 300), st.integers(0, 1000))
def test_profiles_give_upper_bound_on_inner_products(dimension, seed):
    vectors = np.random.default_rng(seed).integers(-50, 90, (6, dimension))
    for level in profiles(vectors):
        assert (level @ level.T >= vectors @ vectors.T - 1e-6).all()


def test_prunes_most_candidates_on_smooth_data():
    vectors = np.random.default_rng(0).integers(-9, 10, (5000, 64)).cumsum(axis=1)
    block = ProfiledBlock(np.arange(5000), vectors)
    *_, scores = block.best(block.ids[:1], vectors[:1], k=5)
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert block.scored < 250


def test_prunes_most_pairs_on_sample_embeddings(sample_dir):
    table = pq.read_table(Path(sample_dir).with_name("sf0.1") / "embeddings.parquet")
    vectors = np.floor(256 * np.array(table["embedding"].to_pylist())).astype(np.int64)
    block = ProfiledBlock(table["vec_id"].to_numpy(), vectors)
    block.best(block.ids[::50], vectors[::50], k=5)
    assert block.scored < 0.25 * len(vectors) * len(vectors[::50])


@pytest.mark.parametrize(("k", "block_rows"), [(5, 10_000), (2, 25), (1000, 150)])
def test_ranks_match_brute_force(spark, k, block_rows):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (300, 70)).cumsum(axis=1).tolist()
    )
    valid_rows = [(n, vectors[n if n % 3 else 0]) for n in range(300)]
    valid_rows += [
        (300, []),
        (310, [0] * 70),
        (320, [9, -9]),
        (330, vectors[1]),
        (330, vectors[1]),
    ]
    invalid_rows = [(340, None), (350, [1, None]), (None, [5])]
    df = with_conflicting_columns(
        create_small_df(spark, valid_rows + invalid_rows, SCHEMA)
    )

    expected = []
    for query_id, query in dict(valid_rows).items():
        candidates = [
            (n, vector)
            for n, vector in valid_rows
            if n != query_id and query_id % 10 == 0
        ]
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), n) for n, vector in candidates
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    actual = top_inner_products(df.filter("vec_id % 10 = 0"), df, k, block_rows)
    assert sorted(actual.collect()) == expected


def test_score_overflow_raises():
    block = ProfiledBlock(np.arange(2), np.full((2, 4), 2**31))
    with pytest.raises(OverflowError):
        block.best(block.ids, block.vectors, k=1)


def test_only_finite_vectors_are_quantised(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        create_small_df(spark, rows, "x array<float>")
        .select(quantise_vector("x", 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]


def test_no_queries_or_no_candidates(spark):
    df = create_small_df(spark, [(1, [1])], SCHEMA)
    for inputs in ((df, df), (df.limit(0), df), (df, df.limit(0))):
        assert top_inner_products(*inputs, k=5).collect() == []
