"""Helpers for building and inspecting small test DataFrames."""

import io
from contextlib import redirect_stdout
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators.readings import validate_rows, filter_valid_rows
from tests.toy_fleet import SCHEMAS, make_disk_row, stamp

X = ("A", 1, "disk_1")
DISK_Y = ("A", 1, "disk_2")


def day(month_day: str) -> date:
    """Parse ``MM-DD`` as a date in 2018, e.g. ``day('08-20')`` is 20 August 2018."""
    return date.fromisoformat(f"2018-{month_day}")


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named fleet table. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    )


def logged(
    disk: tuple, on: date, file_day: date | None = None, **attributes: float
) -> dict:
    """Build a log row. Its file day and file month default to those of the log date."""
    file_fields = {"file_day": file_day or on, "file_month": stamp(on) // 100}
    return make_disk_row(disk, dt=stamp(on), **file_fields, **attributes)


def daily_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return filter_valid_rows(
        validate_rows(table(spark, "smart_daily", rows), keep=["file_day"])
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as a sorted list of tuples."""
    return [tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()]


def plan_text(rows: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()
