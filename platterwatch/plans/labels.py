"""Queries on the fault log and the monthly training data labelled from it."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.jobs.staging import (
    StagedMonths,
    account_for_rows,
    with_label_and_status,
)
from platterwatch.operators import faults, filings
from platterwatch.operators.joins import look_up
from platterwatch.operators.readings import get_distinct_disk_days, filter_valid_rows
from platterwatch.schema import DISK, DISK_DAY_KEY
from platterwatch.settings import SCORING_DAYS, TRAINING_PERIODS, TRAINING_WINDOWS
from platterwatch.sources.fleet import CsvFleet, ParquetFleet, load_full_history
from platterwatch.sources.scratch import new_folder

# As-of date of an earlier staging run, when only some of the faults were known.
EARLIER_STAGING_DAY = date(2018, 6, 30)
SPRING_PERIODS = (201803, 201804)

# A disk with no logs for longer than this is considered to have left the fleet.
LONGEST_OUTAGE_DAYS = 14


def _create_staging_store(spark: SparkSession) -> StagedMonths:
    return StagedMonths(spark, new_folder(spark, "staged-months"))


def first_fault_per_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disk's first-filed fault, used for labelling, and its earliest fault date."""
    return faults.get_first_filed_faults(ParquetFleet(spark, data_dir).fault_log)


def concat_fault_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate fault tags into one string per serial number, model and fault date."""
    return faults.aggregate_tags_by_fault_day(ParquetFleet(spark, data_dir).fault_log)


def attach_fault_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each training row to all fault dates and tags for its serial number and model."""
    fleet = ParquetFleet(spark, data_dir)
    joined_df = look_up(
        fleet.monthly_rows(TRAINING_PERIODS),
        faults.get_fault_dates(fleet.fault_log),
        DISK,
    )
    staged_df = with_label_and_status(joined_df).filter("status = 'kept'")
    tagged_df = faults.with_fault_tags(staged_df, fleet.fault_log)
    return tagged_df.select("period", *DISK_DAY_KEY, "label", "fault_time_1", "tag")


def faults_known_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged disk-day to the fault known as of that day, for point-in-time replays."""
    fleet = ParquetFleet(spark, data_dir)
    disk_days_df = get_distinct_disk_days(filter_valid_rows(load_full_history(fleet)))
    return filings.with_known_faults(disk_days_df, fleet.fault_reports)


def nearest_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily log row with its disk's previous fault and next fault within 30 days.

    All reports are considered. Labels use only the first-filed report, so this shows the repeat
    failures that they miss.
    """
    fleet = ParquetFleet(spark, data_dir)
    daily_df = filter_valid_rows(fleet.daily_rows()).select("file_day", *DISK_DAY_KEY)
    return filings.with_nearest_faults(daily_df, fleet.fault_log)


def unreported_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disks that stopped logging without a fault report and so are always labelled healthy.

    Those that showed damage before going inactive are likely failures missing from the fault log.
    """
    fleet = ParquetFleet(spark, data_dir)
    inactivity_cutoff = SCORING_DAYS.last - timedelta(LONGEST_OUTAGE_DAYS)
    return faults.find_unreported_inactive_disks(
        filter_valid_rows(fleet.all_rows()), fleet.fault_log, inactivity_cutoff
    )


def stage_training_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the training months, labelled by failure within 30 days."""
    store = _create_staging_store(spark)
    store.stage(ParquetFleet(spark, data_dir), TRAINING_PERIODS)
    return store.read(TRAINING_PERIODS)


def stage_months_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return labelled training months read directly from the sites' CSV files."""
    store = _create_staging_store(spark)
    store.stage(CsvFleet(ParquetFleet(spark, data_dir).site_files), TRAINING_PERIODS)
    return store.read(TRAINING_PERIODS)


def stage_months_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run staging three times on one store, and report each month's counts and which run wrote it.

    The first run simulates an earlier load of the early window. The second adds the missing
    months, and the third is a no-op.
    """
    fleet = ParquetFleet(spark, data_dir)
    store = _create_staging_store(spark)
    runs = [
        (
            TRAINING_WINDOWS[0],
            faults.filter_faults_as_of(fleet.fault_log, EARLIER_STAGING_DAY),
        ),
        (TRAINING_PERIODS, fleet.fault_log),
        (TRAINING_PERIODS, fleet.fault_log),
    ]
    run_no_exprs = [
        F.when(F.col("period").isin(store.stage(fleet, periods, fault_log)), run_no)
        for run_no, (periods, fault_log) in enumerate(runs, start=1)
    ]
    return (
        store.read(TRAINING_PERIODS)
        .groupBy("period", F.coalesce(*run_no_exprs).alias("written_by_run"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("label").alias("positive_rows"),
            F.count_distinct(*DISK).alias("disks"),
        )
    )


def positives_only_months(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (*SPRING_PERIODS, *TRAINING_PERIODS),
    positives_only: Sequence[int] = SPRING_PERIODS,
) -> DataFrame:
    """Build a training set from staged months, dropping negatives in ``positives_only`` months."""
    store = _create_staging_store(spark)
    store.stage(ParquetFleet(spark, data_dir), periods)
    return store.read(periods, positives_only).drop("fault_time", "dt_last")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, post-fault, kept and positive rows in each monthly file."""
    fleet = ParquetFleet(spark, data_dir)
    outcomes_df = faults.build_disk_outcomes(fleet.fault_log, fleet.last_seen)
    return account_for_rows(fleet.monthly_rows(), outcomes_df)


def relabel_after_new_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel previously staged months using the current fault log, and return the changes."""
    fleet = ParquetFleet(spark, data_dir)
    store = _create_staging_store(spark)
    store.stage(
        fleet,
        TRAINING_PERIODS,
        faults.filter_faults_as_of(fleet.fault_log, EARLIER_STAGING_DAY),
    )
    return store.relabel(fleet.fault_log)
