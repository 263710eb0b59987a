"""Maintain the append-only registry that records when each disk entered service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.functions.identity import has_complete_key
from platterwatch.operators.ordering import cumulative_day_window
from platterwatch.operators.readings import union_by_name
from platterwatch.schema import DISK, append_site_column
from platterwatch.settings import DayRange


def deduplicate_registry(first_use_df: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained registry, keeping each disk's earliest ``dt_first``.

    Disks without a date are retained. ``added_on`` is null because no job added these rows.
    """
    grouped = first_use_df.filter(has_complete_key()).groupBy(
        append_site_column(first_use_df, DISK)
    )
    return grouped.agg(
        F.min("dt_first").alias("dt_first"), F.expr("date(null) as added_on")
    )


def get_first_seen_disks(df: DataFrame, seen_on: Column) -> DataFrame:
    """Return each disk's first-seen date (``added_on``) and the earliest ``dt`` seen that day.

    Late-arriving rows with an earlier ``dt`` are ignored, just as they would not update an
    existing registry entry.
    """
    # Pack both dates into one bigint: ordering by a struct would force a sort-based aggregation.
    sort_key = F.unix_date(seen_on).cast("bigint") * 2**32 + F.unix_date("dt")
    return df.groupBy(append_site_column(df, DISK)).agg(
        F.min_by("dt", sort_key).alias("dt_first"), F.min(seen_on).alias("added_on")
    )


def get_first_seen_during_scoring(daily_df: DataFrame, days: DayRange) -> DataFrame:
    """Compute, in one pass, the first-seen records that scoring ``days`` in order would produce.

    The first day also covers its lookback window; each later day adds only its own file.
    """
    in_range_df = daily_df.filter(days.with_lookback().holds("file_day"))
    return get_first_seen_disks(in_range_df, F.greatest("file_day", F.lit(days.first)))


def filter_unregistered_disks(
    first_seen_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Return the first-seen records (one per disk) that have no match in the registry."""
    return first_seen_df.join(
        registry_df, append_site_column(first_seen_df, DISK), "left_anti"
    )


def append_new_disks(registry_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Append unregistered disks to the registry, leaving existing rows unchanged."""
    return union_by_name(
        [registry_df, filter_unregistered_disks(first_seen_df, registry_df)]
    )


def count_additions_by_day(registry_df: DataFrame, days: DayRange) -> DataFrame:
    """Count the disks added to the registry on each scoring day, with a running total."""
    additions_df = registry_df.groupBy(F.col("added_on").alias("scoring_day")).agg(
        F.count("*").alias("new_disks")
    )
    return (
        days.to_frame(registry_df.sparkSession, "scoring_day")
        .join(additions_df, "scoring_day", "left")
        .fillna(0)
        .withColumn(
            "total_new_disks",
            F.sum("new_disks").over(cumulative_day_window("scoring_day")),
        )
    )
