"""Tests for the failure prediction accuracy of trained ensemble members on the sample fleet."""

import pandas as pd
import pytest

from tests.comparing import pairwise_auc, run_sql
from tests.test_training_queries import GROUND_TRUTH_SQL, join_ground_truth

pytestmark = pytest.mark.query("sample_dir")


@pytest.fixture
def result(query_result) -> pd.DataFrame:
    return query_result.to_pandas()


@pytest.fixture(scope="module")
def scored(sample_dir) -> pd.DataFrame:
    return run_sql(GROUND_TRUTH_SQL, sample_dir).to_pandas()


def test_failure_alerts_end_to_end(result, scored):
    labelled_df = join_ground_truth(result, scored)
    assert labelled_df.alert[labelled_df.truth == 1].mean() >= 0.2
    assert labelled_df.truth[labelled_df.alert].mean() >= 3 * labelled_df.truth.mean()


def test_stream_alerts_with_retraining(result, scored):
    assert len(result) == len(scored) and result.trained_on.nunique() == 2
    test_failure_alerts_end_to_end(result, scored)


def test_cross_validate_by_disk(result):
    assert pairwise_auc(result.label, result.probability) >= 0.6


def test_train_boosted_trees(result):
    for dataset, min_auc in (("train", 0.8), ("score", 0.7)):
        labelled_df = result[result.dataset == dataset].dropna(subset="label")
        assert pairwise_auc(labelled_df.label, labelled_df.probability) >= min_auc


def test_train_with_early_stopping(result):
    assert result.train_auc.max() >= 0.85


def test_model_store_reload(result, scored):
    for _, member_df in join_ground_truth(result, scored).groupby("member_no"):
        assert pairwise_auc(member_df.truth, member_df.reloaded_probability) >= 0.6
