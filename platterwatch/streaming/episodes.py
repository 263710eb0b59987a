"""Group each disk's alerts into episodes using session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterwatch.operators.bounded import create_small_df
from platterwatch.operators.readings import union_by_name
from platterwatch.schema import DISK, DISK_SCHEMA, append_site_column
from platterwatch.sources.tables import PartitionedTable
from platterwatch.streaming.event_time import await_backlog, timed
from platterwatch.streaming.feeds import (
    BEFORE_FIRST_BATCH,
    append_batch,
    checkpoint_of,
    last_committed,
    start_query,
)

SESSION_GAP_DAYS = 3
ALLOWED_LATENESS_DAYS = 14

_EPISODE_AGGREGATIONS = {
    "first_alert": "min(dt)",
    "last_alert": "max(dt)",
    "alert_days": "count(*)",
    "max_voting": "max(voting)",
}
_EPISODE_SCHEMA = f"{DISK_SCHEMA}, first_alert date, last_alert date, alert_days bigint, max_voting int"


class AlertEpisodes:
    """Sessionize alerts into episodes: runs of a disk's alerts at most ``gap_days`` apart.

    Consumes `alert_stream`, which emits each alert once, up to ``late_days`` out of order. A late
    alert may extend an episode or merge two, so Spark keeps each open episode as one row in the
    state store until the watermark passes it. Only then is it written, and it is never updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_days: int = SESSION_GAP_DAYS,
        late_days: int = ALLOWED_LATENESS_DAYS,
    ):
        self._spark, self._root = spark, root
        self._gap_days = gap_days
        self._late_days = late_days
        self._closed = PartitionedTable(spark, f"{root}/closed_episodes", "batch_no")

    def start(
        self, alerts_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query; see `start_query` for trigger behavior."""
        session_window = F.session_window(
            "alerted_at", f"{24 * self._gap_days + 12} hours"
        )
        episodes_df = (
            timed(alerts_df, "dt", "alerted_at", self._late_days)
            .groupBy(session_window, *append_site_column(alerts_df, DISK))
            .agg(
                *[
                    F.expr(agg_expr).alias(name)
                    for name, agg_expr in _EPISODE_AGGREGATIONS.items()
                ]
            )
            .drop("session_window")
        )
        writer = episodes_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: append_batch(self._closed, batch_df, batch_id)
        )
        return start_query(writer, self._root, trigger_interval)

    def catch_up(self, alerts_df: DataFrame) -> int:
        """Process all available input and return the number of alerts dropped as late."""
        return await_backlog(self.start(alerts_df))

    def read(self) -> DataFrame:
        """Return all episodes as of the last committed micro-batch, with an ``is_final`` flag."""
        batch_id = last_committed(self._spark, self._root)
        if batch_id == BEFORE_FIRST_BATCH:
            return create_small_df(
                self._spark, [], f"{_EPISODE_SCHEMA}, is_final boolean"
            )
        closed_df = (
            self._closed.read().filter(F.col("batch_no") <= batch_id).drop("batch_no")
        )
        state_df = self._spark.read.load(
            checkpoint_of(self._root), "statestore", batchId=batch_id
        )
        # The state schema has duplicate field names, so cast to rename them before selecting any.
        state_schema = f"struct<session struct<start timestamp, end timestamp>, {closed_df.schema.toDDL()}>"
        open_df = (
            state_df.select(F.col("value").cast(state_schema))
            .select("value.*")
            .drop("session")
        )
        dfs_by_status = {True: closed_df, False: open_df}
        return union_by_name(
            df.withColumn("is_final", F.lit(is_final))
            for is_final, df in dfs_by_status.items()
        )
