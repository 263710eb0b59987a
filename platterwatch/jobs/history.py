"""Telemetry history tables with one row per disk-day, and the last-seen table derived from logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.functions.dates import to_year_month
from platterwatch.operators.faults import deduplicate_last_seen
from platterwatch.operators.joins import look_up
from platterwatch.operators.readings import (
    merge_duplicates,
    union_by_name,
    filter_invalid_rows,
    filter_valid_rows,
)
from platterwatch.schema import DISK, DISK_DAY_KEY, LOG_COLUMNS
from platterwatch.sources.scratch import materialize
from platterwatch.sources.tables import PartitionedTable, SnapshotTable


class CleanHistory:
    """Deduplicated readings partitioned by month. Invalid or conflicting rows go to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        self._days = PartitionedTable(
            spark, f"{root}/disk_days", "month", split_by=["conflicting"]
        )
        self.quarantine = SnapshotTable(spark, f"{root}/quarantine")

    def rebuild(self, validated_df: DataFrame) -> None:
        """Overwrite the history and quarantine tables from the validated rows."""
        merged_df = merge_duplicates(filter_valid_rows(validated_df)).selectExpr(
            *LOG_COLUMNS, "copies", "conflicting"
        )
        self._days.replace(
            merged_df.withColumn("month", to_year_month("dt")), self._days.keys()
        )

        conflicts = (
            self._days.read().filter("conflicting").select(*DISK_DAY_KEY, "conflicting")
        )
        flagged_df = look_up(validated_df, conflicts, DISK_DAY_KEY)
        reason = F.coalesce("reason", F.when(F.col("conflicting"), "conflict"))
        self.quarantine.replace(
            filter_invalid_rows(flagged_df.withColumn("reason", reason)).drop(
                "conflicting"
            )
        )

    def read(self, months: list[int] | None = None) -> DataFrame:
        """Return the readings for the given yyyyMM months (default: all) with their ``copies``."""
        return (
            self._days.read(months)
            .filter("not conflicting")
            .drop("month", "conflicting")
        )


class LastSeenTable:
    """The last-seen date of each failed disk. Dates never decrease."""

    def __init__(self, spark: SparkSession, root: str, last_seen: DataFrame):
        """Seed the table from the manually maintained ``last_seen`` list if it does not exist."""
        self._table = SnapshotTable(spark, root)
        if not self._table.exists():
            self._table.replace(deduplicate_last_seen(last_seen))

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert one ``dt_last`` per disk and return the merged table with each ``change`` type."""
        dfs = [
            self.read().withColumns(
                {"was_stored": F.lit(True), "stored_date": F.col("dt_last")}
            ),
            updates_df,
        ]
        change_type = (
            F.when(F.count("was_stored") == 0, "insert")
            .when(F.max("dt_last").eqNullSafe(F.max("stored_date")), "keep")
            .otherwise("update")
        )
        by_disk = union_by_name(dfs).groupBy(DISK)
        merged_df = by_disk.agg(
            F.max("dt_last").alias("dt_last"), change_type.alias("change")
        )
        merged_df = materialize(merged_df, "last-seen")
        if not merged_df.filter("change != 'keep'").isEmpty():
            self._table.replace(merged_df.drop("change"))
        return merged_df
