"""Point-in-time views of each disk's fault reports.

Reports are filed days or months after the fault. Backtests must use the filing date, ``known_on``,
or they leak information from reports that were not yet available.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.functions.identity import has_complete_key
from platterwatch.operators.as_of import AsOfJoin
from platterwatch.operators.faults import get_first_filed_faults
from platterwatch.schema import DISK, SERIAL_FIRST_KEY, append_site_column
from platterwatch.settings import HORIZON_DAYS


def with_known_on_date(
    fault_log: DataFrame, filings: DataFrame | None = None
) -> DataFrame:
    """Add ``known_on``: the filing date, falling back to the fault date, or null without either."""
    if filings is None:
        return fault_log.withColumn("known_on", F.col("fault_time"))
    joined_df = fault_log.join(filings.select("seq", "filed_on"), "seq", "left")
    return joined_df.withColumn("known_on", F.coalesce("filed_on", "fault_time")).drop(
        "filed_on"
    )


def filter_reports_known_before(reports: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep the reports that were known strictly before ``cutoff_date``."""
    return reports.filter(F.col("known_on") < cutoff_date)


def build_known_fault_timeline(reports: DataFrame) -> DataFrame:
    """Return each disk's cumulative fault state for every day with new reports, ``last_known_on``.

    The state is the number of ``known_reports``, and the ``seq``, ``fault_time`` and ``tag`` of the
    first-filed among them. Reports are pre-aggregated by day before the window is applied.
    """
    disk_key = append_site_column(reports, SERIAL_FIRST_KEY)
    daily_reports = (
        reports.filter(has_complete_key() & F.isnotnull("known_on"))
        .groupBy(*disk_key, F.col("known_on").alias("last_known_on"))
        .agg(
            F.count("*").alias("reports"),
            F.min("seq").alias("seq"),
            F.min_by("fault_time", "seq").alias("fault_time"),
            F.min_by("tag", "seq").alias("tag"),
        )
    )
    running_window = Window.partitionBy(disk_key).orderBy("last_known_on")
    return daily_reports.select(
        *disk_key,
        F.sum("reports").over(running_window).alias("known_reports"),
        *[
            F.min_by(name, "seq").over(running_window).alias(name)
            for name in ("seq", "fault_time", "tag")
        ],
        "last_known_on",
    )


def with_known_faults(disk_days: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each disk-day to its `build_known_fault_timeline` state as of the end of that day.

    Only ``report_pending`` uses future information: it is true if the disk's first-filed fault had
    occurred by then but was not yet known.
    """
    disk_key = append_site_column(disk_days, SERIAL_FIRST_KEY)
    as_of_df = AsOfJoin(disk_key, "dt", "last_known_on").join(
        disk_days, build_known_fault_timeline(reports)
    )
    first_faults = get_first_filed_faults(reports).select(
        *disk_key, F.struct("seq", "fault_time").alias("first")
    )
    return as_of_df.join(first_faults, disk_key, "left").selectExpr(
        *disk_days.columns,
        "zeroifnull(known_reports) as known_reports",
        "seq",
        "fault_time",
        "tag",
        "last_known_on",
        "(first.fault_time <= dt and not seq <=> first.seq) is true as report_pending",
    )


def with_nearest_faults(
    df: DataFrame, fault_log: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the disk's ``last_fault`` before each row's date and its ``next_fault`` on or after it.

    All reports are used, not only the first-filed. The next fault must lie within the horizon.
    """
    disk_key = append_site_column(df, DISK)
    for as_of_join in (
        AsOfJoin(disk_key, "dt", "last_fault", strict=True),
        AsOfJoin(disk_key, "dt", "next_fault", forward=True, within_days=horizon_days),
    ):
        faults = fault_log.select(
            *disk_key, F.col("fault_time").alias(as_of_join.event_on)
        )
        df = as_of_join.look_up(df, faults)
    return df
