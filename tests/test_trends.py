"""Tests that slopes use calendar-day lags and are point-in-time correct during scoring."""

import math
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from platterwatch.operators.readings import (
    validate_rows,
    merge_deliveries,
    deduplicate_readings,
)
from platterwatch.operators.trends import compute_point_in_time_slopes, with_slopes
from platterwatch.settings import DayRange
from tests.frames import X, daily_rows, day, logged, table, values


def make_august_readings(spark, attribute, values_by_day):
    rows = [
        logged(X, day(f"08-{day_no:02d}"), **{attribute: value})
        for day_no, value in values_by_day.items()
    ]
    return deduplicate_readings(daily_rows(spark, rows))


def test_slope_is_null_when_lag_day_is_missing(spark):
    readings = make_august_readings(
        spark, "smart_1_normalized", {1: 10, 2: 20, 3: 40, 4: 70, 6: 90}
    )
    slopes = [
        slope
        for _, slope in values(with_slopes(readings), "dt", "smart_1_normalized_slope")
    ]
    assert slopes == [None, None, None, pytest.approx(140 / 3), None]


def test_counter_slopes_are_computed_after_log_scaling(spark):
    readings = make_august_readings(spark, "smart_5raw", {1: 0, 2: 1, 3: 3, 4: 7})
    _, slope = values(with_slopes(readings), "dt", "smart_5raw_slope")[-1]
    assert slope == pytest.approx(2 * math.log(2))


def test_custom_lags_do_not_require_intermediate_days(spark):
    readings = make_august_readings(spark, "smart_1_normalized", {1: 10, 6: 20, 8: 50})
    assert (
        values(with_slopes(readings, lags=(2, 7)), "dt", "smart_1_normalized_slope")[
            -1
        ][1]
        == 35
    )


def test_validation_rejects_log_with_missing_required_columns(spark):
    with pytest.raises(ValueError, match="dt, smart_5raw"):
        validate_rows(table(spark, "smart_daily", []).drop("smart_5raw", "dt"))


def reference_daily_trends(deliveries, days):
    """Yield each day's reading and slope from its five-day file window, excluding conflicts."""
    for today in days:
        versions = {}
        for dt, file_day, value in deliveries:
            if 0 <= (today - file_day).days <= 4:
                versions.setdefault(dt, set()).add(value)
        valid_readings = {
            dt: seen.pop() for dt, seen in versions.items() if len(seen) == 1
        }
        if today in valid_readings:
            current, *lagged = [
                valid_readings.get(today - timedelta(lag)) for lag in range(4)
            ]
            yield today, current, (
                None if None in (current, *lagged) else current - sum(lagged) / 3
            )


DELAYS = st.sampled_from([0, 0, 0, 1, 2, 3, 4, -1, -2, -3, -4, -5])
DAILY_DELIVERIES = st.lists(
    st.tuples(DELAYS, st.sampled_from([3, 3, 3, 9, None])), max_size=3
)
DISK_HISTORIES = st.lists(st.just([(0, 6)]) | DAILY_DELIVERIES, min_size=8, max_size=8)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DISK_HISTORIES, min_size=40, max_size=40))
def test_single_pass_slopes_match_day_by_day_reference(spark, histories):
    days = DayRange(day("08-20"), day("08-24"))
    rows, expected = [], []
    for model, history in enumerate(histories):
        disk = ("A", model, "disk_1")
        deliveries = [
            (dt, dt + timedelta(delay), value)
            for dt, arrivals in zip(days.reaching_back(3), history, strict=True)
            for delay, value in arrivals
        ]
        rows += [
            logged(disk, dt, file_day, smart_1_normalized=value)
            for dt, file_day, value in deliveries
        ]
        expected += [
            (model, *reading) for reading in reference_daily_trends(deliveries, days)
        ]
    actual = compute_point_in_time_slopes(
        merge_deliveries(daily_rows(spark, rows)), days
    )
    columns = "model", "dt", "smart_1_normalized", "smart_1_normalized_slope"
    assert values(actual, *columns) == expected
