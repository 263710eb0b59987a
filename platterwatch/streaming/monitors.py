"""Monitors for the daily deliveries, built on Spark's native stateful aggregations.

Both monitors consume `daily_log_stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterwatch.operators.bounded import create_empty_df
from platterwatch.operators.deliveries import count_rows_by_arrival_status
from platterwatch.operators.readings import union_by_name, filter_valid_rows
from platterwatch.schema import DISK, DISK_MODEL_KEY
from platterwatch.settings import LOOKBACK_DAYS
from platterwatch.sources.tables import PartitionedTable, SnapshotTable
from platterwatch.streaming.event_time import DAY_SECONDS
from platterwatch.streaming.feeds import (
    BEFORE_FIRST_BATCH,
    append_batch,
    checkpoint_of,
    last_committed,
    start_query,
)

WINDOW_DAYS = LOOKBACK_DAYS + 1


class DeliveryMonitor:
    """Counts each file's invalid, early and late rows. Its state is one row per file."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._counts = SnapshotTable(spark, f"{root}/counts")

    def start(
        self, validated_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts_df = count_rows_by_arrival_status(validated_df)
        if not self._counts.exists():
            self._counts.replace(create_empty_df(self._spark, counts_df.schema))
        writer = counts_df.writeStream.outputMode("complete")
        writer = writer.foreachBatch(
            lambda snapshot_df, _: self._counts.replace(snapshot_df)
        )
        return start_query(writer, self._root, trigger_interval)

    def read(self) -> DataFrame:
        return self._counts.read()


class CoverageMonitor:
    """Counts the disks that report at least once, and every day, per sliding window of ``dt``.

    The state is one small bitmap of days per open window and disk, so no separate deduplication is
    needed. A row may be late by up to the lookback, after which the watermark closes the window.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._closed = PartitionedTable(spark, f"{root}/closed_windows", "batch_no")

    def start(
        self, validated_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Use UTC midnight, because Spark aligns windows to it regardless of the session time zone.
        utc_midnight = F.timestamp_seconds(
            F.unix_date("dt").cast("bigint") * DAY_SECONDS
        )
        presence_df = (
            filter_valid_rows(validated_df)
            .filter(F.datediff("file_day", "dt").between(0, LOOKBACK_DAYS))
            .select(*DISK, "dt", utc_midnight.alias("midnight"))
            .withWatermark("midnight", f"{LOOKBACK_DAYS} days")
            .groupBy(F.window("midnight", f"{WINDOW_DAYS} days", "1 day"), *DISK)
            .agg(
                F.expr(
                    f"bit_or(shiftleft(1, pmod(unix_date(dt), {WINDOW_DAYS}))) as days"
                )
            )
        )
        if not self._closed.exists():
            self._close(
                create_empty_df(self._spark, presence_df.schema), BEFORE_FIRST_BATCH
            )
        return start_query(
            presence_df.writeStream.foreachBatch(self._close),
            self._root,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return final counts for closed windows and partial state store counts for open ones."""
        batch_no = last_committed(self._spark, self._root)
        closed_windows_df = (
            self._closed.read().filter(F.col("batch_no") <= batch_no).drop("batch_no")
        )
        if batch_no == BEFORE_FIRST_BATCH:
            return closed_windows_df
        state_df = self._spark.read.load(
            checkpoint_of(self._root), "statestore", batchId=batch_no
        )
        open_windows_df = state_df.select("key.*", "value.*").toDF(
            "window", *DISK, "days"
        )
        return union_by_name([closed_windows_df, self._by_model(open_windows_df)])

    def _close(self, presence_df: DataFrame, batch_no: int) -> None:
        append_batch(self._closed, self._by_model(presence_df), batch_no)

    @staticmethod
    def _by_model(presence_df: DataFrame) -> DataFrame:
        last_day_expr = (
            f"date_from_unix_date(int(unix_seconds(window.end) div {DAY_SECONDS}) - 1)"
        )
        return presence_df.groupBy(
            F.expr(last_day_expr).alias("window_end"), *DISK_MODEL_KEY
        ).agg(
            F.sum(F.bit_count("days")).alias("disk_days"),
            F.count("*").alias("disks"),
            F.count_if(F.bit_count("days") == WINDOW_DAYS).alias("complete_disks"),
        )
