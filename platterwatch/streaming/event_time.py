"""Day-level event time and watermarks for jobs that use Spark's state store.

A row's event time is noon UTC on its date, and the watermark lags by half a day. The watermark
therefore always falls on midnight: earlier days are closed, and the latest day stays open no matter
how its rows are spread across micro-batches. The session time zone has no effect.
"""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterwatch.sources.csv_files import UNLIMITED_FILE_AGE_OPTIONS
from platterwatch.sources.filesystem import Folder

log = logging.getLogger(__name__)

DAY_SECONDS = 24 * 60 * 60

# Sentinel: closing this day signals end of input. Later dates would overflow when adding intervals.
END_OF_INPUT = date(9000, 1, 1)


def timed(
    df: DataFrame, date_col: str, event_time_col: str, late_days: int = 0
) -> DataFrame:
    """Add ``event_time_col``, derived from ``date_col``, and set a watermark on it.

    A day closes once a row dated more than ``late_days`` after it is seen.
    """
    noon_utc = F.timestamp_seconds(
        F.unix_date(date_col).cast("bigint") * DAY_SECONDS + DAY_SECONDS // 2
    )
    return df.withColumn(event_time_col, noon_utc).withWatermark(
        event_time_col, f"{24 * late_days + 12} hours"
    )


def await_backlog(query: StreamingQuery) -> int:
    """Wait for the query to finish and return the number of late rows dropped by the watermark."""
    query.awaitTermination()
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if late_row_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
        log.warning("%d rows came too late to count", late_row_count)
    return late_row_count


class WatermarkHeartbeat:
    """Advance the watermark of streams that are idle or have ended.

    Spark only advances a watermark when rows arrive. Each closed day is therefore written to a
    marker file, unioned into the stream as a heartbeat row, and filtered out after the watermark.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root).create()

    def close(self, day: date) -> None:
        """Mark the input as complete up to and including ``day``."""
        if not self._folder.has(str(day)):
            temp_name = f"_{uuid.uuid4().hex}"
            self._folder.write_text(temp_name, str(day))
            self._folder.move_in(self._folder / temp_name, str(day))

    def timed(
        self, df: DataFrame, date_col: str, event_time_col: str, late_days: int = 0
    ) -> DataFrame:
        """Like `timed`, but heartbeats also advance the watermark. All columns must be scalar."""
        markers_df = self._folder.spark.readStream.options(
            **UNLIMITED_FILE_AGE_OPTIONS
        ).text(self._folder.path)
        heartbeat_date = F.date_add(F.col("value").cast("date"), late_days + 1)
        # Predicates are pushed below a watermark unless they reference its column. So heartbeats
        # contain no nulls, which a join would filter out, and their own filter uses that column.
        heartbeat_values = [
            heartbeat_date if dtype == "date" else F.lit(0).cast(dtype)
            for _, dtype in df.dtypes
        ]
        combined_df = df.withColumn("is_tick", F.lit(False)).union(
            markers_df.select(*heartbeat_values, F.lit(True))
        )
        is_data_row = ~F.col("is_tick") | F.isnull(event_time_col)
        return (
            timed(combined_df, date_col, event_time_col, late_days)
            .filter(is_data_row)
            .drop("is_tick")
        )
