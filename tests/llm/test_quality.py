"""Tests for the quality classifier. Low-quality examples are synthetic, corrupted text."""

import numpy as np
import pandas as pd
import pytest

from platterwatch.llm import queries
from platterwatch.llm.boosted_trees import HistogramBoosting, logistic
from platterwatch.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    quality_score,
    statistics,
    train_quality_model,
)
from platterwatch.operators.bounded import create_small_df
from tests.comparing import pairwise_auc
from tests.llm.corpus import collected, documents, make_edge_case_rows, generate_text

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: text[:7] * 60,
]
TEXTS = [(n, generate_text(40 + n % 90, n)) for n in range(500)]
TEXTS = [(n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text)) for n, text in TEXTS]
LABELS = [(n, int(n % 4 > 0)) for n in range(400)]


def train_model(spark, rows, labels, **options):
    labels = create_small_df(spark, labels, "doc_id long, quality int")
    return train_quality_model(documents(spark, rows), labels, **options)


def test_boosting_learns_feature_interaction_and_matches_per_row_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = HistogramBoosting().fit(features[:2000], labels[:2000])
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    def predict_tree(row, feature, threshold, leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        return leaf[node - len(feature)]

    trees = list(zip(model.feature, model.threshold, model.leaf))
    leaf_sums = np.array(
        [sum(predict_tree(row, *tree) for tree in trees) for row in features[:50]]
    )
    np.testing.assert_allclose(
        model.probabilities(features[:50]), logistic(model.prior + leaf_sums)
    )


def test_split_maximizes_gain_over_all_bin_edges():
    rng = np.random.default_rng(1)
    features = rng.random((400, 3))
    labels = (features[:, 1] + rng.normal(0, 0.2, 400) > 0.7).astype(int)
    stump = HistogramBoosting(trees=1, depth=1, bins=16).fit(features, labels)
    p = logistic(stump.prior)

    def split_gain(split):
        sides = (
            labels[(features[:, split[0]] > split[1]) == is_right]
            for is_right in (False, True)
        )
        return sum(
            (side - p).sum() ** 2 / (len(side) * p * (1 - p) + 1) for side in sides
        )

    splits = [
        (n, np.quantile(features[:, n], edge / 16))
        for n in range(3)
        for edge in range(1, 16)
    ]
    assert (stump.feature.item(), stump.threshold.item()) == max(splits, key=split_gain)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    def compute_scores(data_dir):
        return queries.quality_scores(spark, str(data_dir)).orderBy("doc_id").toPandas()

    scored = compute_scores(sample_dir)
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = scored[scored.held_out].merge(labels)
    assert pairwise_auc(held_out.quality, held_out.score) > 0.9

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    pd.testing.assert_frame_equal(compute_scores(tmp_path), scored)


def test_features_are_computed_over_full_text():
    assert statistics(b"") == [0] * len(FEATURE_NAMES)
    features = dict(
        zip(FEATURE_NAMES, statistics(b"so so\n" * 50_000 + b"LAST LINE."), strict=True)
    )
    assert features["words"] == 100_002
    assert features["upper_case_byte_share"] == pytest.approx(8 / 300_010)
    assert (
        features["distinct_line_share"]
        == 2 * features["finished_line_share"]
        == 2 / 50_001
    )


def test_drops_only_low_quality_documents_from_unseen_data(spark):
    edge_case_labels = [
        (9001, 0),
        (9006, 1),
        (9006, 1),
        (9007, 0),
        (9007, 1),
        (9002, None),
        (None, 1),
    ]
    model = train_model(
        spark, TEXTS + make_edge_case_rows(), LABELS + edge_case_labels + [(77_777, 0)]
    )
    retained = collected(drop_low_quality(documents(spark, TEXTS[400:]), model))
    assert [row["doc_id"] for row in retained] == [n for n in range(400, 500) if n % 4]

    scored = (
        documents(spark, make_edge_case_rows())
        .select("text", quality_score(model))
        .collect()
    )
    assert all(
        0 <= score <= 1 and score == dict(scored)[text] for text, score in scored
    )
    assert dict(scored)[None] == dict(scored)[""]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    class BoostingSpy:
        def fit(self, features, labels):
            return features.tolist()

    rows = TEXTS + TEXTS[:200]
    samples = [
        train_model(
            spark,
            rows[::step],
            LABELS[::step],
            max_training_rows=50,
            boosting=BoostingSpy(),
        )
        for step in (1, -1)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_model(spark, [], [])
    assert documents(spark, TEXTS[:1]).select(quality_score(model)).collect() == [
        (0.5,)
    ]
    assert drop_low_quality(documents(spark, []), model).collect() == []
