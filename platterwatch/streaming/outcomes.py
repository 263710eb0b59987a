"""Alert outcome tracking with a stream-stream interval join of alerts and fault reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterwatch.functions.identity import has_complete_key
from platterwatch.operators.bounded import create_small_df
from platterwatch.operators.readings import union_by_name
from platterwatch.schema import DISK, DISK_DAY_KEY, DISK_SCHEMA, append_site_column
from platterwatch.settings import HORIZON_DAYS, DayRange
from platterwatch.sources.scratch import materialize, transient_scratch
from platterwatch.sources.tables import PartitionedTable
from platterwatch.streaming.event_time import WatermarkHeartbeat, await_backlog
from platterwatch.streaming.feeds import start_query

# How long an alert waits for a matching fault report before it expires.
CONFIRMATION_TIMEOUT_DAYS = 60

_OUTCOME_SCHEMA = (
    f"{DISK_SCHEMA}, dt date, outcome string, seq bigint, fault_time date, known_on date, "
    "lead_days int"
)


class AlertOutcomes:
    """Confirms each alert whose disk is reported to have failed, and expires the rest.

    Consumes `alert_stream` and `dated_report_stream`. A report confirms an alert if its
    ``fault_time`` is 0 to ``horizon_days`` after the alert and its ``known_on`` is 0 to
    ``wait_days`` after it. If several match, the earliest ``known_on`` is used, with ties broken by
    the lowest ``seq``. Either stream may run ahead of the other, and within each stream data may
    arrive up to ``allowed_lateness_days`` out of order.

    A confirmation is written as soon as the watermark passes its day in both streams. Spark keeps
    an alert in state only until it times out, and a report only until that day's alerts are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        horizon_days: int = HORIZON_DAYS,
        wait_days: int = CONFIRMATION_TIMEOUT_DAYS,
        allowed_lateness_days: int = 0,
    ):
        self._spark, self._root = spark, root
        self._horizon_days = horizon_days
        self._wait_days = wait_days
        self._late_days = allowed_lateness_days
        self._clock = WatermarkHeartbeat(spark, f"{root}/clock")
        self._confirmed = PartitionedTable(spark, f"{root}/confirmed", "known_on")
        self._expired = PartitionedTable(spark, f"{root}/expired", "dt")

    def start(
        self,
        alerts_df: DataFrame,
        reports_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger_interval`` is passed to `start_query`."""
        writer = self._matches(alerts_df, reports_df).writeStream.foreachBatch(
            self._store
        )
        return start_query(writer, self._root, trigger_interval)

    def catch_up(
        self,
        alerts_df: DataFrame,
        reports_df: DataFrame,
        complete_through: date | None = None,
    ) -> int:
        """Process all available input and return the number of rows dropped as late.

        ``complete_through`` advances the watermark over days on which a stream had no rows. Pass
        `END_OF_INPUT` to expire all pending alerts.
        """
        if complete_through:
            self._clock.close(complete_through)
        return await_backlog(self.start(alerts_df, reports_df))

    def read(self) -> DataFrame:
        """Return resolved alerts with their ``outcome`` and, if confirmed, report and lead time."""
        outcome_dfs = [create_small_df(self._spark, [], _OUTCOME_SCHEMA)]
        for outcome, table in (
            ("confirmed", self._confirmed),
            ("expired", self._expired),
        ):
            if table.exists():
                outcome_dfs.append(table.read().withColumn("outcome", F.lit(outcome)))
        return union_by_name(outcome_dfs).withColumn(
            "lead_days", F.datediff("fault_time", "dt")
        )

    def _matches(self, alerts_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Left join alerts to confirming reports. An unmatched alert is emitted once it expires.

        Reports are pre-aggregated by day. This keeps a disk with many reports from skewing the join,
        and emits all of a day's reports in one micro-batch, so that tie-breaking is deterministic.
        """
        disk_key = append_site_column(alerts_df, DISK)
        disk_day_key = append_site_column(alerts_df, DISK_DAY_KEY)
        watermarked_alerts_df = self._clock.timed(
            alerts_df.select(disk_day_key), "dt", "alerted_at", self._late_days
        )
        valid_reports_df = reports_df.filter(has_complete_key()).dropna(
            subset=["fault_time", "known_on"]
        )
        daily_reports_df = (
            self._clock.timed(valid_reports_df, "known_on", "known_at", self._late_days)
            .groupBy(
                F.window("known_at", "1 hour"), *disk_key, "fault_time", "known_on"
            )
            .agg(F.min("seq").alias("seq"))
            .withColumn("known_at", F.window_time("window"))
            .drop("window")
        )
        join_conditions = [
            *[f"alert.{name} = report.{name}" for name in disk_key],
            "known_at >= alerted_at",
            # The extra hours allow for a DST transition in the session time zone.
            f"known_at < alerted_at + interval {24 * self._wait_days + 6} hours",
            f"datediff(fault_time, dt) >= 0 and datediff(fault_time, dt) <= {self._horizon_days}",
        ]
        return (
            watermarked_alerts_df.alias("alert")
            .join(
                daily_reports_df.alias("report"),
                F.expr(" and ".join(join_conditions)),
                "left",
            )
            .select(
                *[f"alert.{name}" for name in disk_day_key],
                "seq",
                "fault_time",
                "known_on",
            )
        )

    def _store(self, matches_df: DataFrame, batch_no: int) -> None:
        """Write the outcomes. Each partition comes from one micro-batch, so retries are idempotent."""
        with transient_scratch(matches_df.sparkSession):
            matches_df = materialize(matches_df, "matches")
            report_days, has_expired = matches_df.selectExpr(
                "collect_set(known_on)", "any(seq is null)"
            ).first()
            if report_days:
                self._confirm(matches_df.filter("seq is not null"), min(report_days))
            if has_expired:
                expired_df = (
                    matches_df.filter("seq is null")
                    .select(append_site_column(matches_df, DISK_DAY_KEY))
                    .distinct()
                )
                self._expired.replace(_range_partition_by_day(expired_df, "dt"))

    def _confirm(self, matches_df: DataFrame, first_day: date) -> None:
        """Write each alert's earliest match, skipping alerts confirmed before ``first_day``."""
        earliest_report = F.min(F.struct("known_on", "seq", "fault_time")).alias(
            "report"
        )
        disk_day_key = append_site_column(matches_df, DISK_DAY_KEY)
        first_matches_df = (
            matches_df.groupBy(disk_day_key)
            .agg(earliest_report)
            .select(*disk_day_key, "report.*")
        )
        if self._confirmed.exists():
            lookback_range = DayRange(
                first_day - timedelta(self._wait_days), first_day - timedelta(1)
            )
            first_matches_df = first_matches_df.join(
                self._confirmed.read(lookback_range), disk_day_key, "left_anti"
            )
        self._confirmed.replace(_range_partition_by_day(first_matches_df, "known_on"))


def _range_partition_by_day(outcomes_df: DataFrame, date_col: str) -> DataFrame:
    """Range partition by day to avoid small files, while still splitting a large day across tasks.

    If the rows stayed partitioned by disk, every task would write a file for every day.
    """
    return outcomes_df.repartitionByRange(
        F.col(date_col), F.xxhash64(*append_site_column(outcomes_df, DISK_DAY_KEY))
    )
