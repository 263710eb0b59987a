"""Queries that undersample the negative (healthy) rows of the early training window."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.jobs.curation import remove_borderline_negatives
from platterwatch.operators import resampling
from platterwatch.operators.faults import label_and_drop_post_fault_rows
from platterwatch.operators.trends import log_scale_counters
from platterwatch.plans import common
from platterwatch.schema import DISK_DAY_KEY, LOG_COLUMNS, NUMERIC_INPUTS
from platterwatch.sources.fleet import ParquetFleet
from platterwatch.sources.scratch import materialize

# The window-wide nearest-neighbour search skips a cell unless it could contain a point at most
# half as far away as the current best match.
WINDOW_SEARCH_TOLERANCE = 1.0


def _load_scaled_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the early window's labelled, log-scaled readings. Distances do not use slopes."""
    fleet = ParquetFleet(spark, data_dir)
    scaled_df = log_scale_counters(
        common.load_window_readings(fleet, common.EARLY_WINDOW)
    )
    labelled_df = label_and_drop_post_fault_rows(scaled_df, fleet.fault_log).selectExpr(
        *LOG_COLUMNS, "label"
    )
    return materialize(labelled_df, "window")


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all positives and a deterministic 10% of negatives, sampled after computing slopes."""
    training_df = common.load_training_rows(
        ParquetFleet(spark, data_dir), common.EARLY_WINDOW
    )
    return resampling.downsample_healthy(training_df).selectExpr(
        *DISK_DAY_KEY, "label", *NUMERIC_INPUTS
    )


def remove_tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove negatives that form a Tomek link with a positive of the same disk model and day."""
    scaled_df = _load_scaled_window(spark, data_dir)
    links_df = resampling.tomek_links(scaled_df, resampling.SAME_MODEL_AND_DAY)
    resampled_df = resampling.without_linked_healthy(
        scaled_df.select(*DISK_DAY_KEY, "label"), links_df
    )
    return resampling.with_removed_partner(resampled_df, links_df)


def tomek_links_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate window-wide Tomek links, and write the window without their negatives."""
    output_table = common.create_scratch_table(spark, "sharpened-window")
    return remove_borderline_negatives(
        _load_scaled_window(spark, data_dir), output_table, WINDOW_SEARCH_TOLERANCE
    )
