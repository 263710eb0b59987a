"""Feature engineering queries."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.functions.attributes import count_positive, raw_to_normalized_ratios
from platterwatch.jobs.scoring import ScoringJob
from platterwatch.jobs.training import TrainingJob
from platterwatch.operators.faults import label_and_drop_post_fault_rows
from platterwatch.operators.features import (
    build_category_codes,
    with_calendar_features,
    with_feature_vector,
)
from platterwatch.operators.readings import (
    get_distinct_disk_days,
    merge_deliveries,
    filter_valid_rows,
)
from platterwatch.operators.trends import (
    with_lagged_values,
    compute_point_in_time_slopes,
    with_slopes,
)
from platterwatch.plans import common
from platterwatch.schema import ATTRIBUTES, DISK_DAY_KEY, RAW_COUNTERS
from platterwatch.settings import SCORING_DAYS, SLOPE_LAGS
from platterwatch.sources.fleet import ParquetFleet
from platterwatch.sources.scratch import new_folder


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the training months and build labelled features for both training windows."""
    fleet = ParquetFleet(spark, data_dir)
    return TrainingJob(spark, fleet, new_folder(spark, "training")).features()


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scoring day's features from the five daily files in its lookback window."""
    fleet = ParquetFleet(spark, data_dir)
    return ScoringJob(spark, fleet, new_folder(spark, "scoring")).features(SCORING_DAYS)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix for external tools, with a label and feature array per disk-day."""
    vectors_df = with_feature_vector(
        common.load_training_rows(ParquetFleet(spark, data_dir))
    )
    return vectors_df.select(
        "window_no", *DISK_DAY_KEY, "label", "features", "missing_inputs"
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the early window's models and serials, and report categories seen only in scoring."""
    fleet = ParquetFleet(spark, data_dir)
    training_df = common.load_window_readings(fleet, common.EARLY_WINDOW)
    scoring_df = compute_point_in_time_slopes(
        merge_deliveries(filter_valid_rows(fleet.daily_rows())), SCORING_DAYS
    )
    return build_category_codes(
        label_and_drop_post_fault_rows(training_df, fleet.fault_log), scoring_df
    )


def history_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scaled counters and slopes over the full history, ignoring window boundaries."""
    return with_slopes(common.load_all_readings(ParquetFleet(spark, data_dir)))


def calendar_lag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, return the same disk's values from exactly three calendar days earlier."""
    return with_lagged_values(
        common.load_all_readings(ParquetFleet(spark, data_dir)), max(SLOPE_LAGS)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal, weekday and holiday features for every logged disk-day."""
    fleet = ParquetFleet(spark, data_dir)
    return with_calendar_features(
        get_distinct_disk_days(filter_valid_rows(fleet.all_rows())), fleet.holidays
    ).select(
        *DISK_DAY_KEY,
        "month",
        "day_of_week",
        "is_holiday",
        "days_to_next_holiday",
        "days_to_last_holiday",
        "day_position",
    )


def count_positive_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive attributes and positive raw counters in each training reading."""
    return common.load_monthly_readings(ParquetFleet(spark, data_dir)).select(
        *DISK_DAY_KEY,
        count_positive(ATTRIBUTES).alias("positive_attributes"),
        count_positive(RAW_COUNTERS).alias("positive_raw_attributes"),
    )


def raw_normalized_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw-to-normalized ratios per training reading, for attributes with both values."""
    readings_df = common.load_monthly_readings(ParquetFleet(spark, data_dir))
    return readings_df.withColumns(raw_to_normalized_ratios()).drop(*ATTRIBUTES)
