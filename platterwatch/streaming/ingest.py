"""Streaming ingestion: parse CSV logs into typed rows and upsert them into a disk-day history."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.operators.readings import (
    REPAIR_COLUMNS,
    merge_partial_aggregates,
    merge_duplicates,
    union_by_name,
    filter_invalid_rows,
    filter_valid_rows,
)
from platterwatch.schema import ATTRIBUTES, DISK, DISK_DAY_KEY
from platterwatch.sources.csv_files import FileNames, assign_line_numbers, site_name
from platterwatch.sources.csv_parsing import check_log_lines, rejected_lines
from platterwatch.sources.tables import PartitionedTable
from platterwatch.streaming.feeds import MicroBatchJob, append_batch


class CsvIngest(MicroBatchJob):
    """Loads each daily CSV file once, storing valid rows typed and quarantining invalid lines.

    Consumes `daily_line_feed`. A micro-batch's valid rows, rejected lines and file records are
    committed atomically.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_patterns: FileNames = FileNames()
    ):
        super().__init__(root)
        self._names = file_patterns
        self._table = PartitionedTable(
            spark, f"{root}/lines", "batch_no", split_by=["kind"]
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        lines = assign_line_numbers(batch_df)
        file_day = self._names.file_day()
        kind = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
        parsed_df = check_log_lines(lines, file_day=file_day).withColumn("kind", kind)
        # Store headers too: they record each file's schema, even if it has no data rows.
        headers_df = lines.headers.withColumns(
            {"site": site_name(), "file_day": file_day, "kind": F.lit("header")}
        )
        append_batch(self._table, union_by_name([parsed_df, headers_df]), batch_no)

    def rows(self) -> DataFrame:
        accepted_df = self._table.read().filter("kind = 'accepted'")
        return accepted_df.drop("kind", "batch_no", *REPAIR_COLUMNS)

    def quarantine(self) -> DataFrame:
        return rejected_lines(self._table.read().filter("kind = 'rejected'"))

    def files(self) -> DataFrame:
        """Return the number of accepted rows, rejected lines and distinct disks per loaded file."""
        disk_counts_df = (
            self._table.read()
            .groupBy("site", "file_day", *DISK)
            .agg(
                F.expr("count_if(kind = 'accepted') as accepted"),
                F.expr("count_if(kind = 'rejected') as rejected"),
            )
        )
        return disk_counts_df.groupBy("site", "file_day").agg(
            F.sum("accepted").alias("accepted_rows"),
            F.sum("rejected").alias("rejected_lines"),
            F.expr("count_if(accepted > 0) as disks"),
        )


class HistoryMerge(MicroBatchJob):
    """Upserts validated daily rows, however late, into a history with one row per disk-day.

    Uses merge-on-read: each micro-batch writes only a pre-aggregated delta, and reads merge the
    deltas into the affected weekly partitions. Deltas are compacted every ``compaction_interval``
    batches. The merge is not idempotent, so the last merged batch number is committed atomically
    with the weekly partitions.
    """

    def __init__(self, spark: SparkSession, root: str, compaction_interval: int = 28):
        super().__init__(root)
        self._compact_every = compaction_interval
        self._weeks = PartitionedTable(spark, f"{root}/history", "week")
        self._deltas = PartitionedTable(spark, f"{root}/deltas", "batch_no")
        self.set_aside = PartitionedTable(spark, f"{root}/set_aside", "batch_no")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        if self._deltas.missing([batch_no]):
            append_batch(self.set_aside, filter_invalid_rows(batch_df), batch_no)
            valid_df = filter_valid_rows(batch_df).withColumn(
                "week", F.trunc("dt", "week")
            )
            file_day_aggs = [
                F.min("file_day").alias("first_file_day"),
                F.max("file_day").alias("last_file_day"),
            ]
            delta_df = merge_duplicates(
                valid_df, within=["week"], also=file_day_aggs
            ).drop("conflicting")
            compacted_batches = set(self._deltas.keys()) - set(self._pending())
            self._deltas.replace(
                delta_df.withColumn("batch_no", F.lit(batch_no)),
                [batch_no],
                compacted_batches,
            )
        if len(self._pending()) >= self._compact_every:
            self._weeks.replace(
                self._touched_and_other_weeks()[0], merged_batch=batch_no
            )

    def read(self) -> DataFrame:
        """Return the history. A ``conflicting`` disk-day stays flagged and has null attributes."""
        conflict_expr = "min_version != max_version"
        return union_by_name(self._touched_and_other_weeks()).selectExpr(
            *DISK_DAY_KEY,
            *[f"if({conflict_expr}, null, {name}) as {name}" for name in ATTRIBUTES],
            "copies as deliveries",
            "first_file_day",
            "last_file_day",
            f"{conflict_expr} as conflicting",
        )

    def _pending(self) -> list[str]:
        """Return the batches whose deltas are not yet compacted into the weekly partitions."""
        last_merged_batch = self._weeks.note("merged_batch", -math.inf)
        return [
            batch_no
            for batch_no in self._deltas.keys()
            if int(batch_no) > last_merged_batch
        ]

    def _touched_and_other_weeks(self) -> list[DataFrame]:
        deltas_df = self._deltas.read(self._pending())
        if not self._weeks.exists():
            return [self._combine(deltas_df)]
        affected_weeks = set(map(str, deltas_df.agg(F.collect_set("week")).first()[0]))
        unaffected_df = self._weeks.read(set(self._weeks.keys()) - affected_weeks)
        return [
            self._combine(union_by_name([deltas_df, self._weeks.read(affected_weeks)])),
            unaffected_df,
        ]

    @staticmethod
    def _combine(partial_aggs_df: DataFrame) -> DataFrame:
        extra_aggs = [
            F.sum("copies").alias("copies"),
            F.min("first_file_day").alias("first_file_day"),
            F.max("last_file_day").alias("last_file_day"),
        ]
        return merge_partial_aggregates(
            partial_aggs_df, within=["week"], also=extra_aggs
        )
