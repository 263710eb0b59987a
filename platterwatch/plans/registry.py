"""Queries on disk reference data: first-use dates, last-seen dates and disk IDs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.functions import identity
from platterwatch.jobs.history import LastSeenTable
from platterwatch.jobs.registry import Registry
from platterwatch.operators.faults import get_last_logged_dates
from platterwatch.operators.readings import union_by_name, filter_valid_rows
from platterwatch.operators.registry import (
    count_additions_by_day,
    deduplicate_registry,
    get_first_seen_during_scoring,
    filter_unregistered_disks,
)
from platterwatch.schema import DISK
from platterwatch.settings import SCORING_DAYS, DayRange
from platterwatch.sources.fleet import ParquetFleet
from platterwatch.sources.scratch import materialize, new_folder


def update_registry_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new disks seen on each scoring day and return the updated registry."""
    fleet = ParquetFleet(spark, data_dir)
    registry = Registry(spark, new_folder(spark, "registry")).take_in(fleet.first_use)
    registry.insert(
        get_first_seen_during_scoring(
            filter_valid_rows(fleet.daily_rows()), SCORING_DAYS
        )
    )
    return registry.read()


def merge_registry_edits(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = date(2018, 5, 31),
    refresh_date: date = date(2018, 9, 10),
) -> DataFrame:
    """Return the registry after daily runs that span a refresh of the manual first-use list.

    Runs before ``refresh_date`` use the list as of ``snapshot_date``. A disk is ``corrected`` if
    the refreshed list overwrote its first-seen date.
    """
    fleet = ParquetFleet(spark, data_dir)
    registry = Registry(spark, new_folder(spark, "registry"))
    snapshot_df = fleet.first_use.filter(F.col("dt_first") <= snapshot_date)
    for first_use_df, days in (
        (snapshot_df, SCORING_DAYS.until(refresh_date - timedelta(1))),
        (fleet.first_use, DayRange(refresh_date, SCORING_DAYS.last)),
    ):
        registry.take_in(first_use_df).insert(
            get_first_seen_during_scoring(filter_valid_rows(fleet.daily_rows()), days)
        )
    is_corrected = F.expr("coalesce(dt_first != sighted_first, false)")
    return registry.read_with_origin().withColumn("corrected", is_corrected)


def new_disk_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unregistered disks first seen on each scoring day, with a running total."""
    fleet = ParquetFleet(spark, data_dir)
    first_seen_df = get_first_seen_during_scoring(
        filter_valid_rows(fleet.daily_rows()), SCORING_DAYS
    )
    return count_additions_by_day(
        filter_unregistered_disks(first_seen_df, deduplicate_registry(fleet.first_use)),
        SCORING_DAYS,
    )


def bootstrap_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the registry from the training logs, and flag disks logged before ``dt_first``."""
    fleet = ParquetFleet(spark, data_dir)
    first_logged_df = (
        filter_valid_rows(fleet.monthly_rows())
        .groupBy(DISK)
        .agg(F.min("dt").alias("first_logged"))
    )
    first_logged_df = materialize(first_logged_df, "first-logged")
    registry = Registry(spark, new_folder(spark, "registry")).take_in(fleet.first_use)
    registry.insert(
        first_logged_df.selectExpr(
            *DISK, "first_logged as dt_first", "date(null) as added_on"
        )
    )
    return (
        registry.read_with_origin()
        .join(first_logged_df, DISK, "left")
        .select(
            *DISK,
            "dt_first",
            "first_logged",
            F.isnotnull("sighted_first").alias("inserted"),
        )
        .withColumn(
            "logged_before_first", F.expr("coalesce(first_logged < dt_first, false)")
        )
    )


def rebuild_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert failed disks' last-seen dates from the logs, and return each row's change type."""
    fleet = ParquetFleet(spark, data_dir)
    last_seen_table = LastSeenTable(
        spark, new_folder(spark, "last-seen"), fleet.last_seen
    )
    return last_seen_table.upsert(
        get_last_logged_dates(filter_valid_rows(fleet.all_rows()), fleet.fault_log)
    )


def disk_id_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disk's composite ID, numeric serial and whether the ID parses back to its key."""
    fleet = ParquetFleet(spark, data_dir)
    tables = [fleet.monthly_logs, fleet.daily_logs, fleet.first_use]
    disks_df = union_by_name(table.select(DISK) for table in tables).filter(
        identity.has_complete_key()
    )
    disk_id = identity.compose_disk_id()
    id_parts = identity.split_disk_id(disk_id)
    part_names = ["split_manufacturer", "split_model", "split_serial"]
    key_columns = [F.col(name).cast("string") for name in DISK]
    return disks_df.distinct().select(
        *DISK,
        disk_id.alias("unique_disk_id"),
        *[part.alias(name) for part, name in zip(id_parts, part_names, strict=True)],
        (F.array(*id_parts) == F.array(*key_columns)).alias("round_trips"),
        identity.numeric_serial().alias("serial_no"),
    )
