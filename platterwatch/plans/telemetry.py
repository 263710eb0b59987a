"""Data quality queries on the logs: duplicates, conflicts, gaps, missing files and clean exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.jobs.disk_store import DiskStore
from platterwatch.jobs.history import CleanHistory
from platterwatch.operators import readings
from platterwatch.operators.deliveries import list_required_files
from platterwatch.operators.trends import find_counter_decreases, find_reading_gaps
from platterwatch.plans import common
from platterwatch.schema import DISK_DAY_KEY, LIFETIME_COUNTERS
from platterwatch.settings import SCORING_DAYS
from platterwatch.sources.exports import export_in_order
from platterwatch.sources.fleet import ParquetFleet, load_full_history
from platterwatch.sources.scratch import new_folder


def clean_telemetry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the merged monthly and daily logs, with one valid reading per disk-day."""
    history = CleanHistory(spark, new_folder(spark, "history"))
    history.rebuild(ParquetFleet(spark, data_dir).all_rows())
    return history.read()


def disk_health_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all logs by disk and return each attribute's last value, last change and peak slope."""
    fleet = ParquetFleet(spark, data_dir)
    store = DiskStore(spark, new_folder(spark, "disks"))
    store.add(load_full_history(fleet), fleet.first_use)
    return store.health_records()


def conflicting_disk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk-days with conflicting rows, which are excluded from all trend features."""
    valid_df = readings.filter_valid_rows(ParquetFleet(spark, data_dir).all_rows())
    return readings.summarize_conflicts(valid_df, file_columns=["period", "file_day"])


def distinct_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw daily logs with exact duplicates collapsed into one row and a count."""
    return readings.deduplicate_deliveries(ParquetFleet(spark, data_dir).daily_logs)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a disk has no valid reading, per source (monthly or daily)."""
    source = F.when(F.isnull("file_day"), "monthly").otherwise("daily")
    valid_df = readings.filter_valid_rows(
        ParquetFleet(spark, data_dir).all_rows()
    ).withColumn("source", source)
    return find_reading_gaps(
        readings.deduplicate_readings(valid_df, ["source"]), ["source"]
    )


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lifetime counter decreases (glitches or drive swaps), which produce spurious slopes."""
    return find_counter_decreases(
        common.load_all_readings(ParquetFleet(spark, data_dir)), LIFETIME_COUNTERS
    )


def scoring_calendar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily files required by each scoring day and flag the missing ones."""
    return list_required_files(ParquetFleet(spark, data_dir).daily_logs, SCORING_DAYS)


def export_sorted_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily logs sorted by model, serial and date, and return each row's position."""
    logs_df = ParquetFleet(spark, data_dir).daily_logs
    return export_in_order(logs_df, new_folder(spark, "sorted-telemetry")).select(
        "row_no", *DISK_DAY_KEY
    )
