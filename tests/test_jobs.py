"""Tests for batch job output, failure recovery and idempotency."""

from pathlib import Path

import pyarrow.compute as pc
import pytest

from platterwatch.jobs.curation import prune_columns
from platterwatch.jobs.history import CleanHistory, LastSeenTable
from platterwatch.jobs.registry import Registry
from platterwatch.operators.faults import filter_faults_as_of, get_last_logged_dates
from platterwatch.operators.readings import filter_valid_rows
from platterwatch.operators.registry import get_first_seen_during_scoring
from platterwatch.plans import telemetry_sql
from platterwatch.settings import DayRange
from platterwatch.sources.tables import SnapshotTable
from tests.comparing import assert_same_rows, run_sql
from tests.frames import X, DISK_Y, daily_rows, day, logged, table, values
from tests.stopping import fail_before_publish
from tests.toy_fleet import make_disk_row


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_registry_insert_only_adds_new_disks(spark, tmp_path):
    first_use = table(spark, "first_use", [make_disk_row(X, dt_first=day("08-19"))])
    registry = Registry(spark, f"{tmp_path}/registry").take_in(first_use)
    rows = [
        logged(X, day("08-17")),
        logged(DISK_Y, day("08-18")),
        logged(DISK_Y, day("08-20")),
    ]
    first_seen = get_first_seen_during_scoring(
        daily_rows(spark, rows), DayRange(day("08-20"), day("08-20"))
    )

    with fail_before_publish("registry"):
        registry.insert(first_seen)
    assert values(registry.read(), "serial_number") == [("disk_1",)]

    assert registry.insert(first_seen) == {day("08-20"): 1}
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        Registry(spark, f"{tmp_path}/registry").take_in(first_use).insert(first_seen)
        == {}
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert values(registry.read(), "serial_number", "dt_first", "added_on") == [
        ("disk_1", day("08-19"), None),
        ("disk_2", day("08-18"), day("08-20")),
    ]


def test_registry_upserts_manual_first_use_entries_idempotently(spark, tmp_path):
    registry = Registry(spark, f"{tmp_path}/registry").take_in(
        table(spark, "first_use", [])
    )
    today = DayRange(day("08-20"), day("08-20"))
    logs_df = daily_rows(spark, [logged(disk, day("08-18")) for disk in (X, DISK_Y)])
    registry.insert(get_first_seen_during_scoring(logs_df, today))
    entries = [
        make_disk_row(X, dt_first=day("08-19")),
        make_disk_row(DISK_Y),
        make_disk_row(("A", 1, "disk_3")),
    ]
    updates_df = table(spark, "first_use", entries)

    with fail_before_publish("registry"):
        registry.take_in(updates_df)
    assert values(registry.read(), "dt_first") == [(day("08-18"),)] * 2
    assert values(
        registry.take_in(updates_df).read(), "serial_number", "dt_first", "added_on"
    ) == [
        ("disk_1", day("08-19"), day("08-20")),
        ("disk_2", day("08-18"), day("08-20")),
        ("disk_3", None, None),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    registry.take_in(updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_clean_history_and_quarantine_account_for_every_log_row(
    spark, fleet, tmp_path, toy_dir
):
    history = CleanHistory(spark, str(tmp_path))
    history.rebuild(fleet.all_rows())
    reason_counts = dict(
        values(history.quarantine.read().groupBy("reason").count(), "reason", "count")
    )
    conflicts = run_sql(telemetry_sql.CONFLICTING_DISK_DAYS, toy_dir)
    assert reason_counts.keys() == {"key", "date", "conflict"}
    assert reason_counts["conflict"] == pc.sum(conflicts["row_count"]).as_py()
    valid_count = history.read().selectExpr("sum(copies)").first()[0]
    assert valid_count + sum(reason_counts.values()) == fleet.all_rows().count()
    june_bounds = history.read([201806]).selectExpr("min(dt)", "max(dt)").first()
    assert tuple(june_bounds) == (day("06-01"), day("06-30"))


def test_repeated_last_seen_upsert_writes_nothing(spark, fleet, tmp_path):
    last_logged_df = get_last_logged_dates(
        filter_valid_rows(fleet.all_rows()), fleet.fault_log
    )
    first_result = LastSeenTable(spark, str(tmp_path), fleet.last_seen).upsert(
        last_logged_df
    )
    mtimes_before = get_file_mtimes(tmp_path)
    reopened = LastSeenTable(spark, str(tmp_path), fleet.last_seen)
    assert values(
        reopened.upsert(last_logged_df).select("change").distinct(), "change"
    ) == [("keep",)]
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(reopened.read(), first_result.drop("change"))


def test_pruning_drops_uninformative_columns_and_preserves_rows(spark, fleet, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path))
    profile = prune_columns(fleet.monthly_logs, snapshot)
    dropped_columns = [
        name for (name,) in values(profile.filter("not kept"), "column_name")
    ]
    assert {"smart_2raw", "smart_3raw"} <= set(
        dropped_columns
    ) and "smart_5raw" not in dropped_columns
    expected = fleet.monthly_logs.drop(*dropped_columns)
    assert (snapshot.read().columns, snapshot.read().count()) == (
        expected.columns,
        expected.count(),
    )
    assert snapshot.read().exceptAll(expected).isEmpty()
