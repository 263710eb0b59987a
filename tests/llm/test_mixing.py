"""Tests for mixing sources according to target weights."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platterwatch.llm.mixing import MixConfig, SplittingTree, mix_sources
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import collected, with_conflicting_columns, words

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"big": 1, "small": 6, "wordless": 3, "é": 1, None: 1, "unwanted": 0}
RECIPE = MixConfig(
    lambda names: [WEIGHTS[name] for name in names],
    scale=0.9,
    min_shards=5,
    whole_documents=False,
)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = map(np.array, zip(*sources))
    expected = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(expected - 2 * sizes, 0).sum()) > 1e-9:
        shares = weights * (expected < 2 * sizes)
        expected = np.minimum(expected, 2 * sizes) + excess * shares / shares.sum()
    config = MixConfig(lambda _: weights.tolist(), scale=1.5)
    assert config.targets([""] * len(sizes), sizes.tolist()) == pytest.approx(
        expected, abs=1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=5),
    st.integers(1, 9),
    st.integers(0, 99),
)
def test_splitting_tree_assigns_each_block_once_to_balanced_shards(
    quotas, num_shards, seed
):
    tree = SplittingTree(quotas, num_shards, seed)
    shard_blocks = [list(zip(*tree.blocks_of(shard))) for shard in range(num_shards)]
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(sum(shard_blocks, [])) == blocks
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_source_block_count_per_shard_is_hypergeometric():
    trees = (SplittingTree([300, 700], 5, seed) for seed in range(1500))
    counts = [np.sum(tree.blocks_of(3)[0] == 0) for tree in trees]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_every_source_meets_its_target_in_shuffled_shards(spark):
    sources = ["big"] * 6 + ["small", "é", "é", None, "unwanted"]
    rows = [(n, "\n ".join(words(1 + n % 37, n)), sources[n % 11]) for n in range(600)]
    rows += [
        (700, None, "wordless"),
        (701, " ", "big"),
        (702, " ".join(words(30_000, 0)), "big"),
    ]
    rows += [(None, "no id", "small"), *[(703, "twice over", "small")] * 2]
    docs_df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    mix = collected(
        mix_sources(docs_df, RECIPE).withColumn("task", F.spark_partition_id())
    )

    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for sample in mix:
        sampled_words[sample["source"]] += sample["taken"]
    targets = RECIPE.targets(list(sizes), list(sizes.values()))
    assert [sampled_words[source] for source in sizes] == list(map(round, targets))
    assert (
        sampled_words["small"] == 2 * sizes["small"]
        and sampled_words["big"] < sizes["big"]
    )

    texts = {row[0]: row[1] for row in rows}
    id_counts = Counter(row[0] for row in rows)
    assert all(len(sample["text"].split()) == sample["taken"] for sample in mix)
    assert all(texts[sample["doc_id"]].startswith(sample["text"]) for sample in mix)
    truncated_sources = [
        sample["source"] for sample in mix if sample["text"] != texts[sample["doc_id"]]
    ]
    assert len(truncated_sources) == len(set(truncated_sources))
    assert Counter(sample["doc_id"] for sample in mix) <= id_counts + id_counts

    order = [(sample["shard"], sample["position"]) for sample in mix]
    assert order == sorted(order) and all(
        sample["task"] == sample["shard"] for sample in mix
    )
    assert len({(sample["shard"], sample["source"]) for sample in mix}) == 5 * 4
    repartitioned_mix = collected(mix_sources(docs_df.repartition(3), RECIPE))
    assert [sample["text"] for sample in repartitioned_mix] == [
        sample["text"] for sample in mix
    ]


@pytest.mark.parametrize(
    "target, uses", [(4, 0), (24, 2), (25, 3), (30, 3), (44, 4), (46, 5)]
)
def test_rounds_target_to_nearest_whole_document(spark, target, uses):
    docs_df = create_small_df(
        spark, [(n, " ".join(words(10, n)), "only") for n in range(4)], SCHEMA
    )
    mix = mix_sources(docs_df, MixConfig(lambda _: [1], target / 40)).collect()
    assert [(sample.taken, len(sample.text.split())) for sample in mix] == [
        (10, 10)
    ] * uses


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(create_small_df(spark, rows, SCHEMA), RECIPE).collect() == []
