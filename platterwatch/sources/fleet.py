"""Read a fleet's input data from Parquet tables or from the raw CSV files."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.operators.bounded import collect_bounded
from platterwatch.operators.filings import with_known_on_date
from platterwatch.operators.readings import validate_rows, union_by_name
from platterwatch.schema import FAULT_LOG_SCHEMA, FIRST_USE_SCHEMA, LAST_SEEN_SCHEMA
from platterwatch.settings import DEFAULT_HOLIDAYS, DayRange
from platterwatch.sources import csv_parsing
from platterwatch.sources.csv_files import LineArchive, SiteFiles, SiteFolders
from platterwatch.sources.filesystem import Folder

MAX_HOLIDAYS = 2000


class Fleet(Protocol):
    """Interface to a fleet's input data. ``fault_reports`` is the fault log plus ``known_on``."""

    fault_log: DataFrame
    fault_reports: DataFrame
    first_use: DataFrame
    last_seen: DataFrame
    holidays: Sequence[date]

    def monthly_rows(self, periods: Sequence[int] | None = None) -> DataFrame:
        """Return validated rows from the given monthly files (default: all), with ``period``."""

    def daily_rows(self, file_days: DayRange | None = None) -> DataFrame:
        """Return validated rows from the given daily files (default: all), with ``file_day``."""

    def kept_daily_rows(self, file_days: DayRange | None = None) -> DataFrame:
        """Like `daily_rows`, but include daily files that are retained and never scored."""


def load_period_rows(
    fleet: Fleet, periods: Sequence[int], daily_from: int
) -> DataFrame:
    """Load validated rows per ``period``: monthly files before ``daily_from``, else daily files."""
    monthly_periods = [period for period in periods if period < daily_from]
    period_dfs = [fleet.monthly_rows(monthly_periods)] if monthly_periods else []
    for period in sorted(set(periods) - set(monthly_periods)):
        daily_df = fleet.kept_daily_rows(DayRange.of_month(period))
        period_dfs.append(daily_df.withColumn("period", F.lit(period)).drop("file_day"))
    return union_by_name(period_dfs)


def load_full_history(fleet: Fleet) -> DataFrame:
    """Load validated rows from all logs. Each row has either a ``period`` or a ``file_day``."""
    return union_by_name([fleet.monthly_rows(), fleet.kept_daily_rows()])


class ParquetFleet:
    """A fleet with each table stored as ``<name>.parquet``, a file or a partitioned directory.

    Files are listed again on every access, so long-running jobs pick up newly added data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def _table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(self._folder / f"{name}.parquet")

    @property
    def monthly_logs(self) -> DataFrame:
        """The training logs, with all source columns plus ``file_month``."""
        return self._table("smart_monthly")

    @property
    def daily_logs(self) -> DataFrame:
        """The scoring logs, with all source columns plus ``file_day``."""
        return self._table("smart_daily")

    @property
    def fault_log(self) -> DataFrame:
        return self._table("fault_log", FAULT_LOG_SCHEMA)

    @property
    def fault_reports(self) -> DataFrame:
        """The fault log with ``known_on``, derived from ``fault_filings`` if that table exists."""
        if not self._folder.has("fault_filings.parquet"):
            return with_known_on_date(self.fault_log)
        filings_df = self._table("fault_filings", "seq bigint, filed_on date")
        return with_known_on_date(self.fault_log, filings_df)

    @property
    def first_use(self) -> DataFrame:
        return self._table("first_use", FIRST_USE_SCHEMA)

    @property
    def last_seen(self) -> DataFrame:
        return self._table("last_seen", LAST_SEEN_SCHEMA)

    @property
    def ensemble_trees(self) -> DataFrame:
        """A pretrained ensemble, one row per tree, for scoring without training."""
        return self._table("ensemble_trees")

    @cached_property
    def holidays(self) -> Sequence[date]:
        holidays_df = self._table("holidays", "holiday date")
        return [
            row.holiday
            for row in collect_bounded(holidays_df, MAX_HOLIDAYS, "holidays")
        ]

    @property
    def site_files(self) -> SiteFiles:
        """The remote sites' files, from ``sites`` if it exists, else the ``csv_lines`` table."""
        if self._folder.has("sites"):
            return SiteFolders(self._spark, self._folder / "sites")
        schema = "file_path string, line_no bigint, line_text string"
        return LineArchive(self._table("csv_lines", schema))

    def monthly_rows(self, periods: Sequence[int] | None = None) -> DataFrame:
        logs_df = self.monthly_logs.withColumnRenamed("file_month", "period")
        if periods is not None:
            logs_df = logs_df.filter(F.col("period").isin(list(periods)))
        return validate_rows(logs_df, keep=["period"])

    def daily_rows(self, file_days: DayRange | None = None) -> DataFrame:
        return self._rows_of_days(self.daily_logs, file_days)

    def kept_daily_rows(self, file_days: DayRange | None = None) -> DataFrame:
        """Like `daily_rows`, plus the optional ``smart_interim`` logs that predate scoring."""
        log_dfs = [self.daily_logs]
        if self._folder.has("smart_interim.parquet"):
            log_dfs.append(self._table("smart_interim"))
        return union_by_name(
            self._rows_of_days(logs_df, file_days) for logs_df in log_dfs
        )

    @staticmethod
    def _rows_of_days(logs_df: DataFrame, file_days: DayRange | None) -> DataFrame:
        if file_days is not None:
            logs_df = logs_df.filter(file_days.holds("file_day"))
        return validate_rows(logs_df, keep=["file_day"])

    def all_rows(self) -> DataFrame:
        """Return validated monthly and daily rows, each with a ``period`` or a ``file_day``."""
        return union_by_name([self.monthly_rows(), self.daily_rows()])


class CsvFleet:
    """A fleet read from one or more sites' CSV files. ``site`` is always part of the disk key."""

    def __init__(self, files: SiteFiles, holidays: Sequence[date] = DEFAULT_HOLIDAYS):
        self._files = files
        self.holidays = holidays

    def _side_table(self, kind: str) -> DataFrame:
        side_files_df = csv_parsing.read_side_files(self._files, [kind])
        return csv_parsing.select_side_table(side_files_df, kind)

    @property
    def fault_log(self) -> DataFrame:
        return self._side_table("fault_log")

    @property
    def fault_reports(self) -> DataFrame:
        return with_known_on_date(self.fault_log)

    @property
    def first_use(self) -> DataFrame:
        return self._side_table("first_use")

    @property
    def last_seen(self) -> DataFrame:
        return self._side_table("last_seen")

    def monthly_rows(self, periods: Sequence[int] | None = None) -> DataFrame:
        return csv_parsing.validate_monthly_logs(self._files, periods)

    def daily_rows(self, file_days: DayRange | None = None) -> DataFrame:
        return csv_parsing.validate_daily_logs(self._files, file_days)

    kept_daily_rows = daily_rows
