"""Queries that check model assumptions: attributes, training months, label horizon and holidays."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.functions.dates import to_year_month
from platterwatch.jobs.curation import prune_columns
from platterwatch.operators import census, profiling
from platterwatch.operators.faults import label_and_drop_post_fault_rows
from platterwatch.operators.readings import (
    get_distinct_disk_days,
    union_by_name,
    deduplicate_readings,
    filter_valid_rows,
)
from platterwatch.operators.registry import deduplicate_registry
from platterwatch.plans import common
from platterwatch.schema import NUMERIC_INPUTS
from platterwatch.settings import HORIZON_DAYS, SCORING_DAYS, DayRange
from platterwatch.sources.fleet import ParquetFleet, load_full_history

OLDER_PERIODS = [201803, 201804, 201805, 201806]
JULY = 201807
LOGGED_DAYS = DayRange(date(2018, 3, 1), SCORING_DAYS.last)
AGE_BAND_DAYS = 180


def _load_labelled_disk_days(fleet: ParquetFleet) -> DataFrame:
    return label_and_drop_post_fault_rows(
        get_distinct_disk_days(filter_valid_rows(fleet.all_rows())), fleet.fault_log
    )


def prune_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every SMART column and write the logs without the empty and constant columns."""
    logs_df = ParquetFleet(spark, data_dir).monthly_logs
    return prune_columns(
        logs_df, into=common.create_scratch_table(spark, "pruned-logs")
    )


def attribute_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure attribute drift between each earlier month and July, to select training months."""
    readings_df = common.load_monthly_readings(ParquetFleet(spark, data_dir))
    monthly_df = readings_df.withColumn("period", to_year_month("dt"))
    drift_df = profiling.compute_ks_drift(monthly_df, JULY, OLDER_PERIODS)
    return drift_df.withColumnRenamed("baseline_count", "july_value_count")


def scoring_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly attribute drift from the late training window, to decide when to retrain.

    Weeks are numbered from 1, starting on the first scoring day.
    """
    fleet = ParquetFleet(spark, data_dir)
    baseline_df = common.load_window_readings(fleet, common.LATE_WINDOW).withColumn(
        "period", F.lit(0)
    )
    week_no = F.floor(F.datediff("dt", F.lit(SCORING_DAYS.first)) / 7) + 1
    scoring_df = deduplicate_readings(
        filter_valid_rows(fleet.daily_rows()).filter(SCORING_DAYS.holds("dt"))
    )
    combined_df = union_by_name(
        [
            label_and_drop_post_fault_rows(baseline_df, fleet.fault_log),
            scoring_df.withColumn("period", week_no),
        ]
    )
    drift_df = profiling.compute_ks_drift(
        combined_df, 0, range(1, math.ceil(len(SCORING_DAYS) / 7) + 1)
    )
    return drift_df.withColumnsRenamed(
        {"period": "week_no", "baseline_count": "training_value_count"}
    )


def attribute_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each attribute per disk model."""
    readings_df = common.load_all_readings(ParquetFleet(spark, data_dir))
    return profiling.compute_quantiles_by_model(
        readings_df, {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the failure label per training window."""
    training_df = common.load_training_rows(ParquetFleet(spark, data_dir))
    return profiling.compute_label_correlations(
        training_df, ["window_no"], NUMERIC_INPUTS
    )


def pre_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attributes over twice the label horizon before a fault, to validate the horizon."""
    fleet = ParquetFleet(spark, data_dir)
    readings_df = common.load_all_readings(fleet)
    return profiling.profile_attributes_before_fault(
        readings_df, fleet.fault_log, days=2 * HORIZON_DAYS
    )


def fleet_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet growth and disk model mix by log delivery month."""
    valid_df = filter_valid_rows(ParquetFleet(spark, data_dir).all_rows())
    delivery_month = F.coalesce("period", to_year_month("file_day"))
    return census.growth_by_period(valid_df.withColumn("period", delivery_month))


def active_disks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 30-day and cumulative distinct disk counts for each day."""
    valid_df = filter_valid_rows(ParquetFleet(spark, data_dir).all_rows())
    active_df = census.estimate_active_disks(valid_df, LOGGED_DAYS, recent_days=30)
    return active_df.withColumnRenamed("recent_disks", "disks_30_days")


def failure_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each disk model's failure rate by time in service."""
    fleet = ParquetFleet(spark, data_dir)
    registry_df = deduplicate_registry(fleet.first_use)
    return census.failures_by_age(
        _load_labelled_disk_days(fleet), registry_df, AGE_BAND_DAYS
    )


def quarterly_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual failure rates by manufacturer, model, quarter and vintage, with subtotals."""
    fleet = ParquetFleet(spark, data_dir)
    disk_days_df = label_and_drop_post_fault_rows(
        get_distinct_disk_days(filter_valid_rows(load_full_history(fleet))),
        fleet.fault_log,
    )
    return census.compute_quarterly_failure_rates(
        disk_days_df, deduplicate_registry(fleet.first_use)
    )


def fault_rate_by_holiday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether more faults are reported around holidays, as the holiday features assume."""
    fleet = ParquetFleet(spark, data_dir)
    return census.failures_by_holiday_distance(
        _load_labelled_disk_days(fleet), fleet.holidays
    )
