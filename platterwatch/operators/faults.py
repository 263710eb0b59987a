"""Aggregate the fault log and the last-seen list to one row per disk and join them to log rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterwatch.functions.dates import to_year_month
from platterwatch.functions.identity import has_complete_key
from platterwatch.functions.labels import failure_label, is_after_fault
from platterwatch.operators.joins import look_up
from platterwatch.operators.readings import union_by_name
from platterwatch.schema import DAMAGE_COUNTERS, DISK, append_site_column
from platterwatch.settings import HORIZON_DAYS

_REPORTS_PER_CHUNK = 100_000


def filter_faults_as_of(fault_log: DataFrame, as_of_date: date) -> DataFrame:
    """Keep the reports of faults that occurred on or before ``as_of_date``."""
    return fault_log.filter(F.col("fault_time") <= as_of_date)


def get_first_filed_faults(fault_log: DataFrame) -> DataFrame:
    """Return each disk's report with the lowest ``seq``, which is the fault used for labelling.

    That report is used even if it has no date, or if a later report is backdated. ``reports`` and
    ``earliest_fault`` are aggregated over all of the disk's reports.
    """
    by_disk = fault_log.filter(has_complete_key()).groupBy(
        append_site_column(fault_log, DISK)
    )
    return by_disk.agg(
        F.min("seq").alias("seq"),
        F.min_by("fault_time", "seq").alias("fault_time"),
        F.min_by("tag", "seq").alias("tag"),
        F.count("*").alias("reports"),
        F.min("fault_time").alias("earliest_fault"),
    )


def get_fault_dates(fault_log: DataFrame) -> DataFrame:
    """Return each reported disk with the ``fault_time`` used for labelling."""
    return get_first_filed_faults(fault_log).select(
        *append_site_column(fault_log, DISK), "fault_time"
    )


def with_fault_time(disk_days: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Add ``fault_time`` (null for healthy disks) to a table with at most a few rows per disk-day.

    Such input has no hot keys, and a plain join keeps its partitioning. Use `look_up` for raw rows.
    """
    return disk_days.join(
        get_fault_dates(fault_log), append_site_column(disk_days, DISK), "left"
    )


def label_and_drop_post_fault_rows(
    disk_days: DataFrame, fault_log: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``fault_time`` and ``label``, and drop the rows dated after the disk's fault."""
    in_service_df = with_fault_time(disk_days, fault_log).filter(~is_after_fault())
    return in_service_df.withColumn("label", failure_label(horizon_days))


def aggregate_tags_by_fault_day(fault_log: DataFrame) -> DataFrame:
    """Concatenate tags in filing order (``3|1|3``) per serial, model and date (``fault_time_1``).

    Tags are pre-aggregated in chunks to limit skew: a disk with many reports reaches its final task
    as a few strings instead of as all of its rows.
    """
    keys = ["serial_number", "model", "fault_time"]
    return (
        fault_log.dropna(subset=keys)
        .groupBy(*keys, F.expr(f"seq div {_REPORTS_PER_CHUNK} as piece"))
        .agg(F.expr("listagg(string(tag), '|') within group (order by seq) as tags"))
        .groupBy(*keys)
        .agg(F.expr("listagg(tags, '|') within group (order by piece) as tag"))
        .withColumnRenamed("fault_time", "fault_time_1")
    )


def with_fault_tags(df: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Left join tags on serial and model (not manufacturer), repeating each row per fault date."""
    return look_up(
        df, aggregate_tags_by_fault_day(fault_log), ["serial_number", "model"]
    )


def deduplicate_last_seen(last_seen: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained last-seen list to the latest ``dt_last`` per disk."""
    return (
        last_seen.filter(has_complete_key())
        .groupBy(DISK)
        .agg(F.max("dt_last").alias("dt_last"))
    )


def _drop_future_dated_rows(df: DataFrame) -> DataFrame:
    """Drop rows dated after their source file (``period`` or ``file_day``), which are invalid."""
    return df.filter(
        (to_year_month("dt") <= F.col("period")) | (F.col("dt") <= F.col("file_day"))
    )


def get_last_logged_dates(df: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Return the last valid log date, ``dt_last``, of each disk in the fault log."""
    last_dates = (
        _drop_future_dated_rows(df).groupBy(DISK).agg(F.max("dt").alias("dt_last"))
    )
    return last_dates.join(fault_log.select(DISK).distinct(), DISK, "left_semi")


def find_unreported_inactive_disks(
    df: DataFrame, fault_log: DataFrame, cutoff_date: date
) -> DataFrame:
    """Find disks with no fault report and no valid log rows on or after ``cutoff_date``.

    ``dt_last`` is the disk's last log date, and ``damaged_since`` the first date it showed damage.
    """
    is_damaged = F.greatest(*DAMAGE_COUNTERS) > 0
    return (
        _drop_future_dated_rows(df)
        .groupBy(DISK)
        .agg(
            F.max("dt").alias("dt_last"),
            F.min(F.when(is_damaged, F.col("dt"))).alias("damaged_since"),
        )
        .filter(F.col("dt_last") < cutoff_date)
        .join(fault_log.select(DISK).distinct(), DISK, "left_anti")
    )


def build_disk_outcomes(fault_log: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Combine ``fault_time`` and ``dt_last`` per disk, so that log rows need one join for both."""
    keys = append_site_column(fault_log, DISK)
    dfs = [
        fault_log.select(*keys, "fault_time", "seq"),
        last_seen.select(*keys, "dt_last"),
    ]
    by_disk = union_by_name(dfs).filter(has_complete_key()).groupBy(*keys)
    return by_disk.agg(
        F.min_by("fault_time", "seq").alias("fault_time"),
        F.max("dt_last").alias("dt_last"),
    )
