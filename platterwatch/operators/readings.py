"""From delivered log rows to trusted readings, one per disk and day.

Drives with unreadable serials all report under one placeholder key, so a single disk-day can hold
a large share of the rows. Everything here therefore reduces rows with fixed-size aggregates that
combine before the shuffle. After that a disk has one row per day, and windows over it are safe.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.functions.attributes import fingerprint, finite_columns
from platterwatch.functions.columns import with_optimizer_barrier, quoted
from platterwatch.functions.dates import date_from_number
from platterwatch.functions.identity import has_complete_key
from platterwatch.operators.joins import look_up
from platterwatch.schema import (
    ATTRIBUTES,
    DISK,
    DISK_DAY_KEY,
    LOG_COLUMNS,
    append_site_column,
)
from platterwatch.sources.scratch import materialize

# What checked rows, from tables or from CSV lines, carry only for the repair of bad ones.
REPAIR_COLUMNS = ["reason", "delivered_dt", "file_path", "line_no", "line_text"]

_VERSIONS = ["min_version", "max_version"]


def require_columns(rows: DataFrame, needed: Iterable[str]) -> None:
    """Fail before any work is done, naming every needed column that is absent."""
    absent = sorted(set(needed) - set(rows.columns))
    if absent:
        raise ValueError(f"the table lacks needed columns: {', '.join(absent)}")


def find_columns_containing(rows: DataFrame, text: str) -> list[str]:
    """The names of the columns that contain ``text``, in table order."""
    return [name for name in rows.columns if text in name]


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of the tables, aligned by column name; a column that a table lacks is null."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), tables
    )


def validate_rows(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type every log row and say in ``reason`` why it is unusable: 'key', 'date' or null.

    ``dt`` becomes a date, with the integer as it came in ``delivered_dt``, and non-finite
    attributes become null. Of the other columns only those in ``keep`` stay.
    """
    require_columns(logs, LOG_COLUMNS)
    typed = logs.select(
        *keep,
        *DISK,
        with_optimizer_barrier(date_from_number("dt")).alias("dt"),
        *finite_columns(ATTRIBUTES),
        F.col("dt").alias("delivered_dt"),
    )
    reason = F.when(~has_complete_key(), "key").when(F.isnull("dt"), "date")
    return typed.withColumn("reason", reason)


def filter_valid_rows(checked: DataFrame) -> DataFrame:
    """The checked rows with a complete disk key and a real date; repeats and conflicts stay."""
    return checked.filter("reason is null").drop(*REPAIR_COLUMNS)


def filter_invalid_rows(checked: DataFrame) -> DataFrame:
    """The checked rows that `usable` leaves out, with what is needed to repair them."""
    return checked.filter("reason is not null")


def get_distinct_disk_days(rows: DataFrame) -> DataFrame:
    """Each disk-day of usable rows once, even if its rows conflict."""
    return rows.select(DISK_DAY_KEY).distinct()


def _max_attribute_exprs() -> list[Column]:
    return [F.expr(f"max({name}) as {name}") for name in ATTRIBUTES]


def merge_duplicates(
    rows: DataFrame, within: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """One row per disk-day (and value of ``within``) of usable rows.

    ``copies`` counts its rows, and ``min_version`` and ``max_version`` span their fingerprints.
    Unless the rows are ``conflicting``, the attributes hold their common values. ``also`` adds
    further aggregates.
    """
    version = fingerprint()
    return rows.groupBy(*within, *append_site_column(rows, DISK_DAY_KEY)).agg(
        *_max_attribute_exprs(),
        F.count("*").alias("copies"),
        F.min(version).alias("min_version"),
        F.max(version).alias("max_version"),
        (F.min(version) != F.max(version)).alias("conflicting"),
        *also,
    )


def merge_partial_aggregates(
    merged: DataFrame, within: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """The attributes and versions of disk-days whose rows went through `merge_copies` in parts.

    They stay the same if a part is merged in twice.
    """
    return merged.groupBy(*within, *append_site_column(merged, DISK_DAY_KEY)).agg(
        *_max_attribute_exprs(),
        F.min("min_version").alias("min_version"),
        F.max("max_version").alias("max_version"),
        *also,
    )


def merge_deliveries(daily_rows: DataFrame) -> DataFrame:
    """What each day's files say about each disk-day: its attributes and span of versions."""
    return merge_duplicates(daily_rows, within=["file_day"]).drop(
        "copies", "conflicting"
    )


def filter_consistent_days(merged: DataFrame) -> DataFrame:
    """The readings of those disk-days of `merge_copies` whose rows agree."""
    return merged.filter("not conflicting").drop("copies", "conflicting", *_VERSIONS)


def filter_conflicting_days(merged: DataFrame) -> DataFrame:
    """The other disk-days of `merge_copies`, with their ``row_count``."""
    days = merged.filter("conflicting").drop("conflicting", *_VERSIONS, *ATTRIBUTES)
    return days.withColumnRenamed("copies", "row_count")


def deduplicate_readings(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One reading per disk-day of usable rows: copies count once, conflicting days are dropped."""
    return filter_consistent_days(merge_duplicates(rows, within))


def get_conflicting_rows(rows: DataFrame) -> DataFrame:
    """Every usable row that belongs to a conflicting disk-day."""
    conflicts = materialize(
        filter_conflicting_days(merge_duplicates(rows)), "conflicts"
    )
    return look_up(rows, conflicts, DISK_DAY_KEY, "left_semi")


def summarize_conflicts(rows: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Per conflicting disk-day: its rows, versions, differing attributes and delivering files."""
    # NaN stands in for null: it equals itself and differs from every number.
    filled = [f"coalesce({name}, double('nan'))" for name in ATTRIBUTES]
    differing = " + ".join(f"int(min({value}) != max({value}))" for value in filled)
    return (
        get_conflicting_rows(rows)
        .groupBy(DISK_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(fingerprint()).alias("versions"),
            F.expr(differing).alias("differing_attributes"),
            F.count_distinct(F.struct(*file_columns)).alias("files"),
        )
    )


def deduplicate_deliveries(daily_logs: DataFrame) -> DataFrame:
    """Collapse rows that agree in every delivered column, before any validation.

    NaN counts as null. Adds ``copies`` and the ``first_file_day`` that delivered the row.
    """
    values = [
        (
            f"nanvl({quoted(name)}, null) as {quoted(name)}"
            if kind == "double"
            else quoted(name)
        )
        for name, kind in daily_logs.dtypes
        if name not in (*DISK_DAY_KEY, "file_day")
    ]
    rows = daily_logs.selectExpr("file_day", *DISK_DAY_KEY, *values)
    return rows.groupBy([quoted(name) for name in rows.columns[1:]]).agg(
        F.count("*").alias("copies"), F.min("file_day").alias("first_file_day")
    )
