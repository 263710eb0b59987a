"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import functions as F
from platterwatch.operators import joins
from platterwatch.operators.readings import filter_valid_rows
from platterwatch.plans import common
from platterwatch.plans.catalog import get_all_queries
from platterwatch.settings import SCORING_DAYS
from platterwatch.sources.csv_parsing import validate_monthly_logs
from platterwatch.sources.scratch import materialize
from tests.comparing import assert_same_rows

# HotSpot does not JIT-compile methods above this size; they run interpreted, about 5x slower.
MAX_COMPILED_METHOD_BYTES = 8000

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_training_features_shuffle_logs_twice_without_broadcasts(
    fleet, configure, plan_of
):
    configure(NO_BROADCASTS)
    plan = plan_of(common.load_training_rows(fleet))
    plan_above_scan = plan[: plan.index("FileScan")]
    operators = re.findall(r"- (Exchange|Window|HashAggregate)\b", plan_above_scan)
    assert operators == [
        "Window",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "Python" not in plan


def test_known_faults_shuffle_disk_days_twice_and_avoid_range_join(
    spark, toy_dir, configure, plan_of
):
    configure(NO_BROADCASTS)
    plan = plan_of(get_all_queries()["faults_known_by_day"](spark, toy_dir))
    operators = re.findall(
        r"- (Exchange|Window|\w+Join)\b", plan[: plan.index("FileScan")]
    )
    assert operators == ["SortMergeJoin", "Window", "Exchange", "Exchange"]
    assert "smart_5raw" not in plan


def test_subtotals_use_single_expand(spark, toy_dir, plan_of):
    plan = plan_of(get_all_queries()["quarterly_reliability_report"](spark, toy_dir))
    assert plan.count("Expand") == 1 and plan.count("FileScan") == 5


def test_ensemble_scores_in_single_pass_without_extra_shuffle(
    spark, toy_dir, configure, plan_of
):
    configure(NO_BROADCASTS)
    plan = plan_of(get_all_queries()["member_probabilities"](spark, toy_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert plan[: plan.index("FileScan")].count("Exchange") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, toy_dir, plan_of):
    plan = plan_of(
        get_all_queries()["new_disk_running_total"](spark, toy_dir), "formatted"
    )
    assert "GreaterThanOrEqual(file_day,2018-08-16)" in plan
    assert "smart_5raw" not in plan


def test_csv_lines_are_split_once_and_never_shuffled(fleet, plan_of):
    plan = plan_of(
        filter_valid_rows(validate_monthly_logs(fleet.site_files)), "formatted"
    )
    assert "hashpartitioning" not in plan
    plan_after_join = plan[plan.index(") BroadcastHashJoin") :]
    assert plan_after_join.count("split(line_text") == 1


@pytest.mark.parametrize(
    "name",
    [
        "history_slopes",
        "assemble_feature_vectors",
        "alerted_disks",
        "feature_label_correlation",
        "read_daily_csv_lookback",
    ],
)
def test_generated_methods_stay_below_jit_size_limit(
    spark, sample_dir, configure, plan_of, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    code = plan_of(get_all_queries()[name](spark, sample_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_lookup_is_broadcast_only_within_measured_size_limit(
    spark, monkeypatch, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    for length, join_strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup_df = spark.range(100).selectExpr("id", f"repeat('x', {length}) as text")
        assert join_strategy in plan_of(
            joins.look_up(spark.range(1000), lookup_df, ["id"])
        )


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_shuffled_lookup_spreads_skewed_key_across_partitions(
    spark, configure, hot_key
):
    skewed_df = spark.range(0, 30_000, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as disk"
    )
    lookup_df = spark.range(2000).groupBy(F.expr("int(id div 2) as disk")).count()
    expected = skewed_df.join(lookup_df, "disk", "left").toArrow()

    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "64"})
    joined_df = joins.look_up(skewed_df, lookup_df, ["disk"])
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 0.1
