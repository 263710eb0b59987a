"""Inactivity alarms for disks missing from the daily files, using per-disk state with a timeout."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from platterwatch.operators.as_of import AsOfJoin
from platterwatch.operators.bounded import create_small_df
from platterwatch.operators.readings import union_by_name
from platterwatch.schema import DISK, DISK_SCHEMA, append_site_column
from platterwatch.settings import LOOKBACK_DAYS
from platterwatch.sources.csv_files import FileNames, assign_line_numbers
from platterwatch.sources.csv_parsing import check_log_lines
from platterwatch.sources.filesystem import Folder
from platterwatch.sources.scratch import materialize, transient_scratch
from platterwatch.sources.tables import PartitionedTable
from platterwatch.streaming.event_time import DAY_SECONDS, await_backlog, timed
from platterwatch.streaming.feeds import (
    MicroBatchJob,
    append_batch,
    roll_call_stream,
    start_query,
)

# After this many days without a row, the disk is in none of the files in a scoring day's lookback.
INACTIVITY_TIMEOUT_DAYS = LOOKBACK_DAYS + 1

# Each stateful call costs milliseconds, so disks are hash-bucketed. Changing this breaks checkpoints.
NUM_STATE_GROUPS = 2048

_FILES_GROUP = -1

_ENTRY_SCHEMA = f"kind string, {DISK_SCHEMA}, last_heard date, day date"


def _deduplicate_disk_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by disk and file, and add a marker row with a null disk per file."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        disk_rows = (
            table.drop_null()
            .group_by(table.column_names, use_threads=False)
            .aggregate([])
        )
        file_key = table.drop_columns(DISK).column_names
        file_markers = table.group_by(file_key, use_threads=False).aggregate([])
        yield from pa.concat_tables(
            [disk_rows, file_markers], promote_options="default"
        ).to_batches()


def follow_disks(
    key: list[str],
    timeout_days: int,
    allowed_lateness_days: int,
    group: tuple[int],
    rows: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a disk group's state and yield its events for the micro-batch, dated in epoch days.

    The state holds the disks' ``key`` columns and last-seen days, and times out with the least
    recently seen disk. An 'appeared' event marks a disk that was not in the state. A 'pause' is a
    gap from ``last_heard`` to the day the disk was seen again, which is null if the gap is ongoing.
    Marker rows with a null disk produce one 'file' event per file.
    """

    def get_timeout_ms(last_seen_day: int) -> int:
        return (
            last_seen_day + timeout_days - allowed_lateness_days
        ) * DAY_SECONDS * 1000 - 1

    days_by_disk = defaultdict(set)
    for pdf in () if state.hasTimedOut else rows:
        disks = zip(*(pdf[name].tolist() for name in key), strict=True)
        if group[0] == _FILES_GROUP:
            disks = (
                (None,) * len(DISK) + key_values[len(DISK) :] for key_values in disks
            )
        for disk, day in zip(disks, pdf["day_no"].tolist(), strict=True):
            days_by_disk[disk].add(day)

    if group[0] == _FILES_GROUP:
        events = [
            ("file", *site_key, None, day)
            for site_key, days in days_by_disk.items()
            for day in days
        ]
    else:
        last_seen = {
            entry[:-1]: entry[-1]
            for entry in zip(*(state.getOption or ()), strict=True)
        }
        watermark_ms = state.getCurrentWatermarkMs()
        timed_out = [
            disk
            for disk, day in last_seen.items()
            if get_timeout_ms(day) < watermark_ms and disk not in days_by_disk
        ]
        events = [("pause", *disk, last_seen.pop(disk), None) for disk in timed_out]
        for disk, days in days_by_disk.items():
            if disk not in last_seen:
                last_seen[disk] = min(days)
                events.append(("appeared", *disk, None, last_seen[disk]))
            sorted_days = sorted({*days, last_seen[disk]})
            events += [
                ("pause", *disk, start, end)
                for start, end in pairwise(sorted_days)
                if end - start > timeout_days
            ]
            last_seen[disk] = sorted_days[-1]
        if last_seen:
            state.update(
                (*map(list, zip(*last_seen, strict=True)), list(last_seen.values()))
            )
            state.setTimeoutTimestamp(
                max(get_timeout_ms(min(last_seen.values())), watermark_ms + 1)
            )
        else:
            state.remove()
    if events:
        yield pd.DataFrame(
            events, columns=["kind", *key, "last_heard", "day"], dtype=object
        )


class DiskPresenceTracker(MicroBatchJob):
    """Records which disks appear in each site's daily CSVs, as a stream for `InactiveDiskMonitor`.

    Consumes `daily_line_feed`. Matching lines to their headers requires a whole micro-batch, and no
    stateful operator can follow that in the same query. A line with the wrong field count gets a
    null disk key, as its key may be truncated or shifted, but it still shows that its file arrived.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_patterns: FileNames = FileNames()
    ):
        super().__init__(root)
        self._landing = Folder(spark, f"{root}/heard").create()
        self._names = file_patterns

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self._landing.has(f"batch{batch_no}"):
            validated_df = check_log_lines(
                assign_line_numbers(batch_df), file_day=self._names.file_day()
            )
            disk_key_exprs = [
                f"if(reason in ('width', 'key'), null, {name}) as {name}"
                for name in DISK
            ]
            presence_df = validated_df.selectExpr(
                *disk_key_exprs, "file_day", "site"
            ).where("file_day is not null")
            staging_path = self._landing / f"_{uuid.uuid4().hex}"
            presence_df.distinct().write.parquet(staging_path)
            self._landing.move_in(staging_path, f"batch{batch_no}")

    def stream(self) -> DataFrame:
        return roll_call_stream(self._landing.spark, self._landing.path)


class InactiveDiskMonitor:
    """Raises one alarm when a disk has been absent for ``timeout_days``, and clears it on return.

    Consumes `daily_log_stream`, with whole files in date order. Any row with the disk's key counts
    as activity. Event time advances only as files arrive: an alarm is raised by the first file that
    is dated at or after the timeout and does not contain the disk.

    It can also consume a `DiskPresenceTracker` stream. Event time is then tracked per site: only a
    site's own files raise alarms for its disks, so a site that stops delivering raises none. A site
    may lag the others by less than ``timeout_days``; files later than that are ignored.

    The state holds only the last-seen day of each disk active within the timeout. On timeout the
    entry is evicted and the persisted alarm replaces it, so removed disks do not accumulate in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout_days: int = INACTIVITY_TIMEOUT_DAYS,
    ):
        self._spark = spark
        self._root = root
        self._silent_days = timeout_days
        self._journal = PartitionedTable(
            spark, f"{root}/journal", "batch_no", split_by=["kind"]
        )

    def start(
        self, validated_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger_interval`` is passed to `start_query`."""
        disk_key = append_site_column(validated_df, DISK)
        disk_schema = validated_df.select(disk_key).schema.toNullable().toDDL()
        allowed_lateness_days = (
            self._silent_days - 1 if append_site_column(validated_df) else 0
        )
        # Deduplicate before the shuffle, since a hot key may make up a large share of every file.
        disk_files_df = validated_df.select(*disk_key, "file_day")
        presence_df = disk_files_df.mapInArrow(
            _deduplicate_disk_files, f"{disk_schema}, file_day date"
        )
        state_group = F.pmod(F.xxhash64(*disk_key), F.lit(NUM_STATE_GROUPS))
        state_group = F.when(F.isnull(DISK[0]), _FILES_GROUP).otherwise(state_group)
        state_key_fields = [
            f"{name} array<{dtype}>"
            for name, dtype in validated_df.select(disk_key).dtypes
        ]
        events_df = (
            timed(presence_df, "file_day", "heard_at", allowed_lateness_days)
            .select(*disk_key, "heard_at", F.unix_date("file_day").alias("day_no"))
            .withColumn("group", state_group)
            .groupBy("group")
            .applyInPandasWithState(
                partial(
                    follow_disks, disk_key, self._silent_days, allowed_lateness_days
                ),
                f"kind string, {disk_schema}, last_heard int, day int",
                ", ".join([*state_key_fields, "last_heard array<int>"]),
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumns(
                {name: F.date_from_unix_date(name) for name in ("last_heard", "day")}
            )
        )
        return start_query(
            events_df.writeStream.foreachBatch(self._record),
            self._root,
            trigger_interval,
        )

    def catch_up(self, validated_df: DataFrame) -> int:
        """Process all available input and return the number of rows dropped as late."""
        return await_backlog(self.start(validated_df))

    def read(self) -> DataFrame:
        """Return each alarm with ``raised_on``, ``last_heard`` and ``cleared_on`` (null if open)."""
        journal_df = self._entries()
        alarm_key = append_site_column(journal_df, [*DISK, "last_heard"])
        raised_df, cleared_df = (
            journal_df.where(F.col("kind") == kind).select(
                *alarm_key, F.col("day").alias(f"{kind}_on")
            )
            for kind in ("raised", "cleared")
        )
        alarms_df = raised_df.join(cleared_df, alarm_key, "left")
        return alarms_df.select(
            append_site_column(
                alarms_df, [*DISK, "raised_on", "last_heard", "cleared_on"]
            )
        )

    def _entries(self, before: int | None = None) -> DataFrame:
        """Return all 'file', 'raised' and 'cleared' entries, and the latest batch's 'waiting' ones."""
        if not self._journal.exists():
            return create_small_df(self._spark, [], _ENTRY_SCHEMA)
        batch_nos = [
            batch_no
            for batch_no in map(int, self._journal.keys())
            if before is None or batch_no < before
        ]
        is_current = (F.col("kind") != "waiting") | (
            F.col("batch_no") == max(batch_nos, default=0)
        )
        return self._journal.read(batch_nos).where(is_current).drop("batch_no")

    def _record(self, events_df: DataFrame, batch_no: int) -> None:
        """Append the micro-batch's file events and alarm changes to the journal.

        Only this step sees all files, so only it can distinguish an inactive disk from a missing file.
        """
        with transient_scratch(events_df.sparkSession):
            events_df = materialize(events_df, "events")
            if not (self._journal.exists() and events_df.isEmpty()):
                all_events_df = union_by_name(
                    [events_df, self._entries(before=batch_no)]
                )
                alarm_entries_df = _compute_alarm_entries(
                    all_events_df, self._silent_days
                )
                new_entries_df = union_by_name(
                    [events_df.where("kind = 'file'"), alarm_entries_df]
                )
                append_batch(self._journal, new_entries_df, batch_no)


def _compute_alarm_entries(all_events_df: DataFrame, timeout_days: int) -> DataFrame:
    """Derive new alarm entries from the union of a micro-batch's events and the existing journal.

    A disk times out when any site's files advance the watermark. Its gap then stays 'waiting' until
    its own site delivers a file dated at or after the timeout.
    """
    site_key = append_site_column(all_events_df)
    disk_key = append_site_column(all_events_df, DISK)

    def select_by_kind(kind: str, *columns: str) -> DataFrame:
        return all_events_df.where(F.col("kind") == kind).selectExpr(*columns)

    def to_entries(rows: DataFrame, kind: str, date_col: str = "day") -> DataFrame:
        return rows.selectExpr(
            f"'{kind}' as kind", *disk_key, "last_heard", f"{date_col} as day"
        )

    alarm_key = [*disk_key, "last_heard"]
    appeared_df = select_by_kind("appeared", *disk_key, "day")
    pending_df = select_by_kind("waiting", *alarm_key).join(
        appeared_df, disk_key, "left"
    )
    gaps_df = union_by_name([select_by_kind("pause", *alarm_key, "day"), pending_df])
    gaps_df = gaps_df.withColumn("due", F.date_add("last_heard", timeout_days))
    files_df = select_by_kind("file", *site_key, "day as raised_on")
    gaps_df = AsOfJoin(site_key, "due", "raised_on", forward=True).look_up(
        gaps_df, files_df
    )
    alarms_df = gaps_df.where(
        "raised_on is not null and (day is null or raised_on < day)"
    )
    open_alarms_df = select_by_kind("raised", *alarm_key).join(
        select_by_kind("cleared", *alarm_key), alarm_key, "left_anti"
    )
    return union_by_name(
        [
            to_entries(alarms_df, "raised", "raised_on"),
            to_entries(alarms_df.where("day is not null"), "cleared"),
            to_entries(appeared_df.join(open_alarms_df, disk_key), "cleared"),
            to_entries(gaps_df.where("raised_on is null and day is null"), "waiting"),
        ]
    )
