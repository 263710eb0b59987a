"""Tests for as-of joins against a brute-force reference, and for point-in-time fault lookups."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from platterwatch.operators.as_of import AsOfJoin
from platterwatch.operators.bounded import create_small_df
from platterwatch.operators.filings import (
    with_known_on_date,
    filter_reports_known_before,
    with_known_faults,
)
from platterwatch.operators.readings import get_distinct_disk_days, filter_valid_rows
from platterwatch.settings import DayRange
from platterwatch.sources.fleet import load_full_history
from tests.comparing import assert_same_rows
from tests.frames import X, DISK_Y, daily_rows, day, logged, table, values
from tests.toy_fleet import make_disk_row


def generate_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate (key, date, value) rows with nulls and duplicates. About half share one hot key."""
    rng = random.Random(seed)
    days = [None, *DayRange(day("08-01"), day("09-10"))]
    keys = [None, "a", "b", f"only{seed}", *["hot"] * 4]
    return [
        (rng.choice(keys), rng.choice(days), rng.choice([None, 1, 2]))
        for _ in range(count)
    ]


def reference_as_of_match(as_of: AsOfJoin, row: tuple, events: list[tuple]) -> tuple:
    key, row_day, _ = row
    candidates = [
        (-distance, value or 0, (event_day, value))
        for event_key, event_day, value in events
        if None not in (key, row_day, event_day) and event_key == key
        for distance in [
            (event_day - row_day).days if as_of.forward else (row_day - event_day).days
        ]
        if as_of.strict
        <= distance
        <= (99 if as_of.within_days is None else as_of.within_days)
    ]
    return max(candidates)[2] if candidates else (None, None)


@pytest.mark.parametrize(
    ("forward", "strict", "within_days"),
    [(False, False, None), (False, True, 3), (True, False, 0), (True, True, None)],
)
def test_matches_each_row_to_nearest_event(spark, forward, strict, within_days):
    rows = generate_skewed_rows(600, 1)
    events = generate_skewed_rows(80, 2)
    as_of = AsOfJoin(["key"], "day", "happened", forward, strict, within_days)
    left = create_small_df(spark, rows, "key string, day date, event long")
    right = create_small_df(spark, events, "key string, happened date, row long")
    expected = Counter(
        (*row, *reference_as_of_match(as_of, row, events)) for row in rows
    )
    for joined in (as_of.join(left, right), as_of.look_up(left, right)):
        assert joined.columns == ["key", "day", "event", "happened", "row"]
        assert Counter(map(tuple, joined.collect())) == expected


def test_rejects_overlapping_column_names(spark):
    df = create_small_df(spark, [], "key string, day date")
    with pytest.raises(ValueError, match="both have the columns day"):
        AsOfJoin(["key"], "day", "day").join(df, df)


def test_hot_key_does_not_cause_join_explosion(spark):
    days = spark.range(10**6).selectExpr(
        "0 as key", "date_from_unix_date(id % 2000) as day", "id"
    )
    events = days.filter("id % 2 = 0").toDF("key", "happened", "event_id")
    joined = AsOfJoin(["key"], "day", "happened").look_up(days, events)
    assert joined.filter("event_id = 998000 + id % 2000 - id % 2").count() == 10**6


def test_known_faults_change_only_when_reports_are_filed(spark):
    fault_dates = {1: "08-02", 2: "08-01", 3: "08-05", 4: None}
    log = [
        make_disk_row(X, seq=seq, fault_time=dt and day(dt), tag=seq)
        for seq, dt in fault_dates.items()
    ]
    filing_dates = [day("08-04"), day("08-03"), None]
    filings = [
        {"seq": seq, "filed_on": dt} for seq, dt in enumerate(filing_dates, start=1)
    ]
    reports = with_known_on_date(
        table(spark, "fault_log", log), table(spark, "fault_filings", filings)
    )
    rows = [
        logged(disk, dt)
        for disk in (X, DISK_Y)
        for dt in DayRange(day("08-01"), day("08-05"))
    ]
    known_faults_df = with_known_faults(
        get_distinct_disk_days(daily_rows(spark, rows)), reports
    )
    actual = values(
        known_faults_df, "serial_number", "dt", "known_reports", "tag", "report_pending"
    )
    assert [row[2:] for row in actual] == [
        (0, None, False),
        (0, None, True),
        (1, 2, True),
        (2, 1, False),
        (3, 1, False),
        *[(0, None, False)] * 5,
    ]


def test_future_reports_affect_only_pending_flag(fleet):
    cutoff = day("07-20")
    disk_days = get_distinct_disk_days(
        filter_valid_rows(load_full_history(fleet))
    ).filter(F.col("dt") <= cutoff)
    as_of_df = with_known_faults(
        disk_days,
        filter_reports_known_before(fleet.fault_reports, cutoff + timedelta(1)),
    )
    latest_df = with_known_faults(disk_days, fleet.fault_reports)
    assert_same_rows(as_of_df.drop("report_pending"), latest_df.drop("report_pending"))
