"""Edge case tests for row-level column functions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from platterwatch.functions import attributes, calendar, dates, identity, labels
from platterwatch.operators.bounded import create_small_df
from platterwatch.settings import DEFAULT_HOLIDAYS
from tests.frames import day


def evaluate_columns(spark, schema, rows, *columns):
    results = create_small_df(spark, rows, schema).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_dates_parse_if_valid_and_are_null_otherwise(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    numbers = [
        year * 10000 + mmdd for year in (1000, 1900, 2000, 2018) for mmdd in range(1400)
    ]
    numbers += [
        0,
        2018050,
        9991231,
        120180501,
        20189901,
        -20180501,
        2**31 - 1,
        -(2**31),
    ]

    def parse_date(number):
        try:
            return (
                datetime.strptime(str(number), "%Y%m%d").date()
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    parsed_columns = dates.date_from_number("n"), dates.date_from_digits(
        F.col("n").cast("string")
    )
    actual = evaluate_columns(spark, "n int", [(n,) for n in numbers], *parsed_columns)
    assert actual == [(parse_date(number), parse_date(number)) for number in numbers]


def test_parses_manually_entered_dates(spark):
    valid = ["2018-07-01", "2018-7-1", "2018-07-01 00:00:00", "2018-7-01 or so"]
    invalid = [
        "2018-07-00",
        "2018-02-30",
        "n/a",
        " 2018-07-01",
        "2018-07-01T0",
        "2018-07",
        "",
        None,
    ]
    parsed = dates.date_from_dashed(F.col("text"))
    actual = evaluate_columns(
        spark, "text string", [(text,) for text in valid + invalid], parsed
    )
    assert actual == [day("07-01")] * len(valid) + [None] * len(invalid)


def test_label_horizon_is_inclusive_and_healthy_disks_are_retained(spark):
    rows = [(day(dt), day("07-15")) for dt in ("06-14", "06-15", "07-15", "07-16")]
    rows.append((day("07-15"), None))
    columns = labels.failure_label(), labels.is_after_fault()
    actual = evaluate_columns(spark, "dt date, fault_time date", rows, *columns)
    assert actual == [(0, False), (1, False), (1, False), (0, True), (0, False)]


def test_holiday_distances_exclude_current_day_and_are_null_past_calendar_end(spark):
    days_since = calendar.days_to_last_holiday(DEFAULT_HOLIDAYS)
    days_until = calendar.days_to_next_holiday(DEFAULT_HOLIDAYS)
    position = calendar.holiday_position(days_since, days_until)
    flag = calendar.is_holiday(DEFAULT_HOLIDAYS)
    rows = [(day("06-16"),), (day("08-20"),), (day("10-07"),)]
    assert evaluate_columns(
        spark, "dt date", rows, days_since, days_until, position, flag
    ) == [
        (46, 2, 46 / 48, 1),
        (19, 12, 19 / 31, 0),
        (6, None, None, 1),
    ]


def test_empty_holiday_calendar(spark):
    columns = calendar.days_to_next_holiday([]), calendar.is_holiday([])
    assert evaluate_columns(spark, "dt date", [(day("06-16"),)], *columns) == [
        (None, 0)
    ]


def test_month_cosine_is_symmetric_around_june(spark):
    rows = [(date(2018, month, 9),) for month in range(5, 10)]
    may_cosine = -math.sqrt(3) / 2
    actual = evaluate_columns(spark, "dt date", rows, calendar.month_cosine())
    assert actual == pytest.approx([may_cosine, -1, may_cosine, -0.5, 0])


def test_only_counters_are_log_scaled(spark):
    rows = [(value, value) for value in (0.0, 7.0, -1.0, -3.0, None)]
    columns = attributes.log_scaled("a_raw"), attributes.log_scaled("a_normalized")
    scaled, normalized = zip(
        *evaluate_columns(spark, "a_raw double, a_normalized double", rows, *columns)
    )
    assert scaled == (0.0, pytest.approx(math.log(8)), None, None, None)
    assert normalized == (0.0, 7.0, -1.0, -3.0, None)


def test_fingerprint_depends_on_null_position_and_ignores_sign_of_zero(spark):
    rows = [(None, 1.0), (1.0, None), (0.0, 1.0), (-0.0, 1.0)]
    actual = evaluate_columns(
        spark, "a double, b double", rows, attributes.fingerprint(["a", "b"])
    )
    assert len(set(actual[:3])) == 3
    assert actual[2] == actual[3]


def test_disk_ids_and_numeric_serials(spark):
    serials = ["disk_007", "spare_12_b", "disk_7\n", "disk_" + "9" * 19, "plain"]
    disk_id = identity.compose_disk_id()
    actual = evaluate_columns(
        spark,
        "manufacturer string, model bigint, serial_number string",
        [("A", 1, serial) for serial in serials],
        disk_id,
        *identity.split_disk_id(disk_id),
        identity.numeric_serial(),
    )
    assert actual[0] == ("A_1_disk_007", "A", "1", "disk_007", 7)
    assert actual[1][3:] == ("disk_b", 12)
    assert [row[4] for row in actual[2:]] == [None, None, None]
