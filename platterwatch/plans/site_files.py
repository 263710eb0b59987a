"""Queries on the CSV files delivered by remote sites."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.jobs.curation import quarantine_lines
from platterwatch.jobs.log_archive import LogArchive
from platterwatch.operators.deliveries import explode_by_scoring_day
from platterwatch.operators.readings import filter_valid_rows
from platterwatch.plans.common import create_scratch_table
from platterwatch.settings import SCORING_DAYS, TRAINING_PERIODS
from platterwatch.sources import csv_parsing
from platterwatch.sources.fleet import ParquetFleet
from platterwatch.sources.scratch import new_folder


def _open_log_archive(spark: SparkSession, data_dir: str) -> LogArchive:
    archive = LogArchive(spark, new_folder(spark, "log-archive"))
    archive.load(
        csv_parsing.read_all_log_lines(ParquetFleet(spark, data_dir).site_files)
    )
    return archive


def read_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every site's logs for the training months and quarantine invalid lines."""
    files = ParquetFleet(spark, data_dir).site_files
    validated_df = csv_parsing.validate_monthly_logs(files, TRAINING_PERIODS)
    quarantine_lines(validated_df, into=create_scratch_table(spark, "quarantine"))
    return filter_valid_rows(validated_df)


def read_daily_csv_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows in each scoring day's lookback window, parsing each file only once."""
    files = ParquetFleet(spark, data_dir).site_files
    validated_df = csv_parsing.validate_daily_logs(files, SCORING_DAYS.with_lookback())
    return explode_by_scoring_day(filter_valid_rows(validated_df), SCORING_DAYS)


def read_side_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every site's fault log, first-use registry and last-seen list, keeping file order."""
    return csv_parsing.read_side_files(ParquetFleet(spark, data_dir).site_files)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all log lines, then store and return the invalid ones with a rejection reason."""
    lines_df = csv_parsing.read_all_log_lines(ParquetFleet(spark, data_dir).site_files)
    return quarantine_lines(
        csv_parsing.check_log_lines(lines_df),
        into=create_scratch_table(spark, "quarantine"),
    )


def csv_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra header columns of each log file, for review before loading."""
    lines_df = csv_parsing.read_all_log_lines(ParquetFleet(spark, data_dir).site_files)
    return csv_parsing.describe_layouts(lines_df)


def ingest_unlisted_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all site log columns and return the fields outside the 24 standard attributes."""
    return _open_log_archive(spark, data_dir).unlisted_values()


def unlisted_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extra columns in the site logs, flagging non-constant ones that may be useful."""
    return _open_log_archive(spark, data_dir).inventory()
