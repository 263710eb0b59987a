"""Tests that approximate queries stay within their stated error bounds."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from platterwatch.models.members import ModelStore
from platterwatch.operators.census import estimate_active_disks
from platterwatch.operators.profiling import compute_quantiles_by_model
from platterwatch.plans import analysis, scoring, scoring_sql
from platterwatch.plans import common_sql as sql
from platterwatch.schema import ATTRIBUTES
from platterwatch.settings import DayRange
from tests.comparing import assert_same_rows, run_sql
from tests.frames import day, values


def test_active_disk_counts_are_exact_for_small_fleet(spark, toy_dir):
    exact_sql = f"""
        SELECT today AS dt, count(*) FILTER (dt = today) AS row_count,
               count(DISTINCT ({sql.DISK_KEY})) FILTER (dt > today - 30) AS disks_30_days,
               count(DISTINCT ({sql.DISK_KEY})) FILTER (dt <= today) AS disks_to_date
        FROM (SELECT DATE '2018-03-01' + range::INT AS today FROM range(214))
        LEFT JOIN {sql.ALL_ROWS} ON dt <= today GROUP BY today"""
    assert_same_rows(
        analysis.active_disks_approx(spark, toy_dir), run_sql(exact_sql, toy_dir)
    )


def test_active_disk_counts_are_close_for_large_fleet_and_ignore_duplicates(spark):
    days = DayRange(day("05-01"), day("05-04"))
    df = spark.range(200_000).selectExpr(
        "'A' as manufacturer",
        "1L as model",
        "concat('disk_', id) as serial_number",
        "date'2018-05-01' + int(id % 4) as dt",
    )
    duplicated_df = df.union(
        df.where(F.col("serial_number").endswith("7"))
    ).repartition(3)
    columns = "disks_to_date", "recent_disks"
    estimates = values(estimate_active_disks(df, days, recent_days=2), *columns)
    exact_counts = [(50_000 * count, 50_000 * min(count, 2)) for count in range(1, 5)]
    np.testing.assert_allclose(estimates, exact_counts, rtol=0.03)
    assert (
        values(estimate_active_disks(duplicated_df, days, recent_days=2), *columns)
        == estimates
    )


def test_quantiles_are_observed_values_within_rank_error(spark, toy_dir):
    unpivot_sql = f"FROM {sql.readings(sql.ALL_ROWS)} UNPIVOT (x FOR attribute IN ({sql.ATTRIBUTE_COLUMNS}))"
    groups = (
        run_sql(unpivot_sql, toy_dir)
        .to_pandas()
        .groupby(["manufacturer", "model", "attribute"])
    )
    actual = analysis.attribute_quantiles_approx(spark, toy_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group(tuple(row[:3])).x
        assert row.value_count == len(group)
        for level, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert (group == estimate).any()
            assert (group < estimate).sum() <= (level + 0.002) * len(group) + 1
            assert (group <= estimate).sum() >= (level - 0.002) * len(group) - 1


def test_quantiles_stay_accurate_when_group_far_exceeds_sketch_size(spark):
    size = 400_000
    levels = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    df = spark.range(size).selectExpr("'A' as manufacturer", "1L as model", "id")
    null_attributes = dict.fromkeys(ATTRIBUTES, F.lit(None).cast("double"))
    readings = df.withColumns(
        null_attributes | {"smart_9raw": F.expr(f"double(id * 7919 % {size})")}
    )
    (actual,) = compute_quantiles_by_model(readings, levels).collect()
    assert {name: actual[name] / size for name in levels} == pytest.approx(
        levels, abs=0.002
    )


def test_member_thresholds_approximate_95th_percentile(spark, sample_dir, tmp_path):
    late_window = f"(FROM {sql.TRAINING_ROWS} WHERE window_no = 1)"
    exact = run_sql(
        f"FROM {scoring_sql.probabilities(late_window)}", sample_dir
    ).to_pandas()
    with patch.object(scoring, "new_folder", return_value=str(tmp_path)):
        actual = scoring.member_thresholds_approx(spark, sample_dir).collect()
    saved = {
        member.member_no: member.threshold
        for member in ModelStore(spark, str(tmp_path)).load()
    }
    assert saved == {row.member_no: row.threshold for row in actual}
    assert sorted(row.member_no for row in actual) == sorted(set(exact.member_no))
    for row in actual:
        probs = exact.probability[exact.member_no == row.member_no].to_numpy()
        threshold = probs[np.abs(probs - row.threshold).argmin()]
        assert row.threshold == pytest.approx(threshold, rel=1e-12)
        assert (row.scored_rows, row.detected_rows) == (
            len(probs),
            (probs >= threshold).sum(),
        )
        assert (probs < threshold).mean() <= 0.952
        assert (probs <= threshold).mean() >= 0.948
