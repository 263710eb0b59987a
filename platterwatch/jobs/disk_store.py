"""The full log history, bucketed by disk so that per-disk jobs avoid a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.concurrency import run_concurrently
from platterwatch.functions.dates import to_year_month
from platterwatch.operators.health import summarize_disk_attributes
from platterwatch.operators.readings import (
    merge_partial_aggregates,
    merge_duplicates,
    union_by_name,
    filter_invalid_rows,
    filter_valid_rows,
)
from platterwatch.operators.registry import deduplicate_registry
from platterwatch.operators.trends import with_slopes_prepartitioned
from platterwatch.schema import DISK, DISK_DAY_KEY, LOG_COLUMNS, append_site_column
from platterwatch.sources.buckets import BucketedTable
from platterwatch.sources.tables import PartitionedTable


def _disk_key(key_cols: Iterable[Column]) -> Column:
    """Encode the key columns as one string, since bucket pruning only works on a single column."""
    strings = (col.cast("string") for col in key_cols)
    return F.concat(
        *[
            F.concat(F.length(value).cast("string"), F.lit(":"), value)
            for value in strings
        ]
    )


def _reject_future_rows(validated_df: DataFrame) -> DataFrame:
    """Set ``reason`` to 'future' for valid rows dated after their source file's month or day."""
    row_dates = {"period": to_year_month("dt"), "file_day": F.col("dt")}
    file_date_cols = [name for name in row_dates if name in validated_df.columns]
    reasons = [
        F.when(row_dates[name] > F.col(name), "future") for name in file_date_cols
    ]
    return validated_df.withColumn("reason", F.coalesce("reason", *reasons))


class DiskStore:
    """Readings and first-use dates, co-bucketed by ``disk_key``.

    Logs are shuffled only once, on ingestion. Merging batches, computing slopes and per-disk
    aggregates, and joining the first-use dates all run within each bucket. One task processes one
    bucket, so size ``buckets`` for the expected data growth. It defaults to
    ``spark.sql.shuffle.partitions``.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._days = BucketedTable(spark, f"{root}/disk_days", "disk_key", buckets)
        self._first_use = BucketedTable(
            spark, f"{root}/first_use", "disk_key", self._days.buckets
        )
        self._rejected = PartitionedTable(spark, f"{root}/rejected", "add_no")

    def add(self, validated_df: DataFrame, first_use: DataFrame) -> None:
        """Append validated log rows and overwrite the first-use table.

        Existing disk-days are never rewritten. Rows may arrive out of order or more than once, so
        an interrupted call can safely be retried.
        """
        validated_df = _reject_future_rows(validated_df)
        batch_id = len(self._rejected.keys())
        disk_days = merge_duplicates(filter_valid_rows(validated_df)).drop(
            "copies", "conflicting"
        )
        rejected_df = filter_invalid_rows(validated_df).withColumn(
            "add_no", F.lit(batch_id)
        )
        writes = [
            lambda: self._first_use.replace(
                self._keyed(deduplicate_registry(first_use).drop("added_on"))
            ),
            lambda: self._days.append(self._keyed(disk_days)),
        ]
        run_concurrently(validated_df.sparkSession, writes)
        self._rejected.replace(rejected_df, [batch_id])

    def compact(self) -> None:
        """Compact all appended batches into one file per bucket."""
        self._days.replace(self._merged_days())

    def readings(self) -> DataFrame:
        """Return one reading per disk-day, excluding conflicts, partitioned by ``disk_key``."""
        disk_days = self._merged_days().filter("min_version = max_version")
        return disk_days.select("disk_key", *append_site_column(disk_days, LOG_COLUMNS))

    def history(self, *key_values: str | int) -> DataFrame:
        """Return one disk's readings, given its manufacturer, model, serial and site (if any).

        Bucket pruning and row group skipping limit the scan to data that can contain the disk.
        """
        key_filter = F.col("disk_key") == _disk_key(map(F.lit, key_values))
        return self.readings().filter(key_filter).drop("disk_key")

    def trends(self) -> DataFrame:
        """Return the log-scaled readings with their slopes and the disk's age in ``days``."""
        return self._with_age(
            with_slopes_prepartitioned(self.readings(), ["disk_key"]), on="dt"
        )

    def health_records(self) -> DataFrame:
        """Return `summarize_disk_attributes` for all disks, with age in ``days`` at ``last_dt``."""
        summary_df = self._with_age(
            summarize_disk_attributes(self.readings(), ["disk_key"]), on="last_dt"
        )
        summary_cols = [
            "present_days",
            "last_dt",
            "last_value",
            "days",
            "changed_on",
            "peak_slope",
        ]
        return summary_df.select(
            *append_site_column(summary_df, DISK), "attribute", *summary_cols
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected rows and the conflicting disk-days, each with a ``reason``."""
        disk_days = self._merged_days().filter("min_version != max_version")
        conflicts = disk_days.select(
            *append_site_column(disk_days, DISK_DAY_KEY),
            F.lit("conflict").alias("reason"),
        )
        return union_by_name([self._rejected.read().drop("add_no"), conflicts])

    def _merged_days(self) -> DataFrame:
        disk_days = self._days.read()
        return (
            merge_partial_aggregates(disk_days, ["disk_key"])
            if len(self._days.writes()) > 1
            else disk_days
        )

    def _with_age(self, df: DataFrame, on: str) -> DataFrame:
        joined_df = df.join(
            self._first_use.read().select("disk_key", "dt_first"), "disk_key", "left"
        )
        return joined_df.withColumn("days", F.datediff(on, "dt_first")).drop(
            "disk_key", "dt_first"
        )

    @staticmethod
    def _keyed(df: DataFrame) -> DataFrame:
        return df.select(
            _disk_key(map(F.col, append_site_column(df, DISK))).alias("disk_key"), "*"
        )
