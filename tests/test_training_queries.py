"""Tests for training queries with production settings: exact rows and out-of-time accuracy.

These run on the toy fleet. `test_accuracy` evaluates the queries on the noisy supplied dataset.
"""

from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from platterwatch.plans import common_sql as sql
from platterwatch.schema import DISK, DISK_DAY_KEY
from tests.comparing import pairwise_auc, run_sql, load_sql_definitions
from tests.frames import day

GROUND_TRUTH_SQL = f"""
    SELECT {sql.DISK_KEY}, dt, days, CASE WHEN {sql.NOT_AFTER_FAULT} THEN {sql.LABEL} END AS truth
    FROM {sql.SCORING_ROWS} LEFT JOIN {sql.FAULTS} USING ({sql.DISK_KEY})"""

pytestmark = pytest.mark.query("toy_dir")


@pytest.fixture
def result(query_result) -> pd.DataFrame:
    return query_result.to_pandas()


@pytest.fixture(scope="module")
def windows(toy_dir) -> dict[int, pd.DataFrame]:
    df = run_sql(f"FROM {sql.TRAINING_ROWS}", toy_dir).to_pandas()
    return {window_no: window for window_no, window in df.groupby("window_no")}


@pytest.fixture(scope="module")
def scored(toy_dir) -> pd.DataFrame:
    """Return scored disk-days with the ground-truth label in ``truth`` (null after the fault)."""
    return run_sql(GROUND_TRUTH_SQL, toy_dir).to_pandas()


def assert_frames_match(
    actual: pd.DataFrame, expected: pd.DataFrame, *columns: str
) -> None:
    actual, expected = (
        df[[*DISK_DAY_KEY, *columns]].sort_values(DISK_DAY_KEY, ignore_index=True)
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def join_ground_truth(df: pd.DataFrame, truth_df: pd.DataFrame) -> pd.DataFrame:
    return df.merge(truth_df[[*DISK_DAY_KEY, "truth"]].dropna())


def test_failure_alerts_end_to_end(result, scored):
    assert_frames_match(result, scored, "days")
    assert result.voting.between(0, 14).all()
    assert (result.alert == (result.voting > 7)).all()
    labelled_df = join_ground_truth(result, scored)
    assert labelled_df.alert[labelled_df.truth == 1].mean() > 0.8
    assert labelled_df.truth[labelled_df.alert].mean() > 0.8


def test_train_ensemble_grid(result, windows):
    grid = [(0.001, 100, 127), (0.001, 150, 127), (0.001, 200, 127), (0.001, 100, 65)]
    grid += [(0.001, 100, 255), (0.01, 100, 127), (0.1, 100, 127)]
    expected = [
        (7 * window_no + grid_idx, window_no, *params, len(window), window.label.sum())
        for window_no, window in windows.items()
        for grid_idx, params in enumerate(grid)
    ]
    assert sorted(row[:7] for row in result.itertuples(index=False)) == expected
    assert result.trees.between(1, result.max_trees).all()
    assert (result.train_auc > 0.95).all()
    assert result.threshold.between(0, 1).all()


def count_window_rows(data_dir: str, trained_on: date, periods: str) -> np.ndarray:
    """Count a window's total and positive rows, using reports known before ``trained_on``."""
    known_faults_sql = sql.first_filed_faults_sql(
        f"(FROM {sql.DATED_REPORTS} WHERE known_on < DATE '{trained_on}')"
    )
    month = "coalesce(period, CASE WHEN month(file_day) = 8 THEN 201808 END)"
    counts_sql = f"""SELECT count(*), sum({sql.LABEL})::BIGINT
               FROM {sql.readings(f"(FROM {sql.HISTORY_ROWS} WHERE {month} IN ({periods}))")}
               LEFT JOIN {known_faults_sql} USING ({sql.DISK_KEY}) WHERE {sql.NOT_AFTER_FAULT}"""
    return run_sql(counts_sql, data_dir).to_pandas().to_numpy()[0]


def test_stream_alerts_with_retraining(result, scored, toy_dir):
    assert_frames_match(result, scored, "days")
    assert (result.alert == (result.voting > 7)).all()
    expected_trained_on = np.where(result.dt < day("09-20"), day("08-20"), day("09-20"))
    assert (result.trained_on == expected_trained_on).all()
    window_pairs = pairwise(["201805, 201806", "201806, 201807", "201807, 201808"])
    for (trained_on, df), pair in zip(
        result.groupby("trained_on"), window_pairs, strict=True
    ):
        expected_counts = sum(
            count_window_rows(toy_dir, trained_on, periods) for periods in pair
        )
        assert (df[["train_rows", "positive_rows"]] == expected_counts).all(axis=None)
    labelled_df = join_ground_truth(result[result.alert], scored)
    assert list(labelled_df.groupby("trained_on").truth.mean() > 0.8) == [True, True]
    assert labelled_df.truth.sum() > 0.8 * scored.truth.sum()


def test_cross_validate_by_disk(result, windows):
    assert_frames_match(result, windows[1], "label")
    disks = result.groupby(DISK).agg(fails=("label", "max"), fold=("fold", "unique"))
    assert (disks.fold.map(len) == 1).all()
    fold_sizes = pd.crosstab(disks.fold.map(min), disks.fails)
    assert (
        fold_sizes.shape == (5, 2) and (fold_sizes.max() - fold_sizes.min() <= 1).all()
    )
    assert result.probability.between(0, 1).all()
    assert pairwise_auc(result.label, result.probability) > 0.9


def test_training_window_trial(result, windows, scored):
    result = result.sort_values("first_period")
    assert list(result.first_period) == [201803, 201804, 201805, 201806]
    assert (result.train_rows.diff().dropna() < 0).all()
    latest = result.iloc[-1]
    assert (latest.train_rows, latest.positive_rows) == (
        len(windows[1]),
        windows[1].label.sum(),
    )
    assert set(result.test_rows) == {scored.truth.count()}
    assert set(result.test_positive_rows) == {scored.truth.sum()}
    assert (result.test_auc > 0.9).all()


def test_extra_feature_trial(result, windows, scored):
    added_inputs = dict(zip(result.variant, result.added_inputs))
    assert added_inputs == {"base": 0, "count": 1, "ratios": 5, "both": 6}
    assert set(result.train_rows) == {len(windows[1])}
    assert set(result.test_rows) == {scored.truth.count()}
    assert (result.test_auc > 0.9).all()


def test_imbalance_trial(result, windows, scored, toy_dir):
    positives = windows[0].label.sum()
    negatives = (windows[0].label == 0).sum()
    count_after_tomek = run_sql(
        load_sql_definitions()["remove_tomek_links"], toy_dir
    ).num_rows
    assert dict(zip(result.variant, result.negative_rows)) == {
        "none": negatives,
        "weighted": negatives,
        "downsampled": pytest.approx(negatives / 10, abs=1.5 * negatives**0.5),
        "tomek": count_after_tomek - positives,
    }
    assert set(result.positive_rows) == {positives}
    assert set(result.test_rows) == {scored.truth.count()}
    assert (result.test_auc > 0.9).all()


def test_train_boosted_trees(result, windows, scored):
    score_df, train_df = (df for _, df in result.groupby("dataset"))
    assert_frames_match(train_df, windows[0], "label")
    assert_frames_match(score_df, scored.rename(columns={"truth": "label"}), "label")
    assert result.probability.between(0, 1).all()
    assert pairwise_auc(train_df.label, train_df.probability) > 0.95
    assert pairwise_auc(score_df.label, score_df.probability) > 0.9


def test_train_with_early_stopping(result, windows):
    curve = result.sort_values("round_no", ignore_index=True)
    best_round = curve.train_auc.idxmax() + 1
    assert list(curve.round_no) == list(range(1, min(best_round + 10, 100) + 1))
    assert list(curve.round_no[curve.is_best]) == [best_round]
    assert set(curve.train_rows) == {len(windows[0])}
    assert curve.train_auc.max() > 0.95


def test_model_store_reload(result, scored):
    assert set(result.member_no) == {6, 13}
    assert (result.fitted_probability == result.reloaded_probability).all()
    for _, member_df in result.groupby("member_no"):
        assert_frames_match(member_df, scored)
        labelled_df = join_ground_truth(member_df, scored)
        assert pairwise_auc(labelled_df.truth, labelled_df.reloaded_probability) > 0.9


def test_train_with_serial_category(result, windows):
    holdout_df, train_df = (df for _, df in result.groupby("dataset"))
    assert_frames_match(train_df, windows[0], "label", "serial_no")
    assert (result.groupby("serial_no").serial_code.nunique(dropna=False) == 1).all()
    failed_in_training = result.serial_no.isin(
        train_df.serial_no[train_df.label == 1].dropna()
    )
    assert ((result.serial_code > 0) == failed_in_training).all()
    assert pairwise_auc(holdout_df.label, holdout_df.probability) > 0.9
