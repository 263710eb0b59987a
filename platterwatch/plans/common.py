"""Shared query helpers. Unlike the jobs, these plans do not persist intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession

from platterwatch.operators.faults import label_and_drop_post_fault_rows
from platterwatch.operators.features import (
    compute_scoring_features,
    compute_training_features,
    get_window_readings,
)
from platterwatch.operators.readings import (
    merge_deliveries,
    deduplicate_readings,
    filter_valid_rows,
)
from platterwatch.operators.registry import (
    append_new_disks,
    deduplicate_registry,
    get_first_seen_during_scoring,
)
from platterwatch.settings import (
    SCORING_DAYS,
    TRAINING_WINDOWS,
    Windows,
    get_required_periods,
)
from platterwatch.sources.fleet import Fleet, ParquetFleet
from platterwatch.sources.scratch import new_folder
from platterwatch.sources.tables import SnapshotTable

EARLY_WINDOW: Windows = {0: TRAINING_WINDOWS[0]}
LATE_WINDOW: Windows = {1: TRAINING_WINDOWS[1]}


def create_scratch_table(spark: SparkSession, purpose: str) -> SnapshotTable:
    return SnapshotTable(spark, new_folder(spark, purpose))


def load_all_readings(fleet: ParquetFleet) -> DataFrame:
    """Load validated, deduplicated readings from the combined monthly and daily logs."""
    return deduplicate_readings(filter_valid_rows(fleet.all_rows()))


def load_monthly_readings(fleet: Fleet) -> DataFrame:
    return deduplicate_readings(filter_valid_rows(fleet.monthly_rows()))


def load_window_readings(fleet: Fleet, windows: Windows) -> DataFrame:
    return get_window_readings(
        filter_valid_rows(fleet.monthly_rows(get_required_periods(windows))), windows
    )


def load_training_rows(
    fleet: Fleet,
    windows: Windows = TRAINING_WINDOWS,
    derived_cols: dict[str, Column] | None = None,
) -> DataFrame:
    """Load the labelled features for each training window, matching `TrainingJob.features`.

    Slopes depend only on earlier rows, so post-fault rows can be dropped last. Faults are then
    joined to rows already partitioned by disk, which avoids any join on the raw logs.
    """
    readings_df = load_window_readings(fleet, windows).withColumns(derived_cols or {})
    features_df = compute_training_features(
        readings_df, deduplicate_registry(fleet.first_use), fleet.holidays
    )
    return label_and_drop_post_fault_rows(features_df, fleet.fault_log).drop(
        "fault_time"
    )


def scoring_rows(
    fleet: Fleet, derived_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Load the features for all scoring days, matching `ScoringJob.features`."""
    valid_df = filter_valid_rows(fleet.daily_rows(SCORING_DAYS.with_lookback()))
    registry_df = append_new_disks(
        deduplicate_registry(fleet.first_use),
        get_first_seen_during_scoring(valid_df, SCORING_DAYS),
    )
    return compute_scoring_features(
        merge_deliveries(valid_df),
        SCORING_DAYS,
        registry_df,
        fleet.holidays,
        derived_cols,
    )


def load_holdout_rows(
    fleet: Fleet, derived_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Load scoring rows up to each disk's fault, labelled retrospectively. Never trained on."""
    return label_and_drop_post_fault_rows(
        scoring_rows(fleet, derived_cols), fleet.fault_log
    )
