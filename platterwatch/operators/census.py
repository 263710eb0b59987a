"""Fleet-wide statistics: size, turnover and failure rates."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platterwatch.functions import calendar
from platterwatch.operators.ordering import cumulative_day_window
from platterwatch.schema import DISK, DISK_MODEL_KEY, SERIAL_FIRST_KEY
from platterwatch.settings import DayRange

# 2^14 hashes per sketch: exact up to that many disks, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def growth_by_period(df: DataFrame) -> DataFrame:
    """Compute disks, disk-days, new and leaving disks and fleet share per ``period`` and model.

    Each disk's days are packed into 64-day bitmaps, which deduplicates them before the shuffle and
    shuffles one row for up to 64 days.
    """
    day_bit = "shiftleft(1L, unix_date(dt) & 63)"
    disk_window = Window.partitionBy(SERIAL_FIRST_KEY)
    disk_periods = (
        df.groupBy("period", *DISK, F.expr("shiftright(unix_date(dt), 6) as stretch"))
        .agg(F.expr(f"bit_count(bit_or({day_bit})) as days"))
        .groupBy("period", *DISK)
        .agg(F.sum("days").alias("days"))
        .withColumns(
            {
                "is_new": F.col("period") == F.min("period").over(disk_window),
                "is_leaving": F.col("period") == F.max("period").over(disk_window),
            }
        )
    )
    model_counts = disk_periods.groupBy("period", *DISK_MODEL_KEY).agg(
        F.count("*").alias("disks"),
        F.sum("days").alias("disk_days"),
        F.count_if("is_new").alias("new_disks"),
        F.count_if("is_leaving").alias("leaving_disks"),
    )
    fleet_size = F.sum("disks").over(Window.partitionBy("period"))
    return model_counts.withColumn("fleet_share", F.col("disks") / fleet_size)


def estimate_active_disks(df: DataFrame, days: DayRange, recent_days: int) -> DataFrame:
    """Per day, count rows and estimate the distinct disks in the last ``recent_days`` and to date.

    Each day is aggregated into one sketch, and the sketches are merged. Theta sketches keep the
    smallest hashes, so their estimates are unaffected by duplicates and row order.
    """
    # Rows older than every rolling window are bucketed into the day before the earliest window.
    extended_range = days.reaching_back(recent_days)
    sketches = (
        df.filter(F.col("dt") <= days.last)
        .groupBy(F.greatest("dt", F.lit(extended_range.first)).alias("dt"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64(*DISK), _SKETCH_BITS).alias("sketch"),
        )
    )

    def estimate_distinct(window: WindowSpec) -> Column:
        merged_sketch = F.theta_union_agg("sketch", _SKETCH_BITS).over(window)
        return F.zeroifnull(F.theta_sketch_estimate(merged_sketch))

    return (
        extended_range.to_frame(df.sparkSession, "dt")
        .join(sketches, "dt", "left")
        .select(
            "dt",
            F.zeroifnull("row_count").alias("row_count"),
            estimate_distinct(
                cumulative_day_window("dt").rowsBetween(1 - recent_days, 0)
            ).alias("recent_disks"),
            estimate_distinct(cumulative_day_window("dt")).alias("disks_to_date"),
        )
        .filter(days.holds("dt"))
    )


def failures_by_age(
    labelled_days: DataFrame, registry: DataFrame, band_days: int
) -> DataFrame:
    """Compute the annual failure rate per disk model and age band (-1 if unknown or negative)."""
    age = F.datediff("dt", "dt_first")
    age_band = F.when(age >= 0, F.floor(age / band_days)).otherwise(-1).cast("int")
    return (
        labelled_days.join(registry, DISK, "left")
        .groupBy(*DISK_MODEL_KEY, age_band.alias("age_band"))
        .agg(
            F.count("*").alias("disk_days"),
            F.count_distinct("serial_number").alias("disks"),
            F.sum("label").alias("positive_days"),
            F.expr("count_if(dt = fault_time) as fault_days"),
        )
        .withColumn("annual_failure_rate", F.expr("365 * fault_days / disk_days"))
    )


def failures_by_holiday_distance(
    labelled_days: DataFrame, holidays: Sequence[date]
) -> DataFrame:
    """Compute the fault rate per disk-day by distance from the 'next' and the 'last' holiday."""
    distances = {
        "next": calendar.days_to_next_holiday(holidays),
        "last": calendar.days_to_last_holiday(holidays),
    }
    return (
        labelled_days.groupBy("dt")
        .agg(F.count("*").alias("disks"), F.expr("count_if(dt = fault_time) as faults"))
        .withColumns(distances)
        .unpivot(["disks", "faults"], list(distances), "side", "distance_days")
        .filter("distance_days is not null")
        .groupBy("side", "distance_days")
        .agg(F.sum("disks").alias("disk_days"), F.sum("faults").alias("fault_days"))
        .withColumn("fault_rate", F.expr("fault_days / disk_days"))
    )


def compute_quarterly_failure_rates(
    labelled_days: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute annual failure rates by make, quarter and ``vintage`` (year of first use).

    Subtotals are included, with the make rolled up from model to manufacturer to the whole fleet.
    Rolled-up columns are null, and ``total_level`` has a bit for each: 8 for manufacturer, 4 for
    model, 2 for quarter and 1 for vintage. This distinguishes a subtotal from an unknown vintage.

    Rows are pre-aggregated at the finest grain before being expanded into the twelve grouping sets.
    A disk has one make and vintage, so the distinct count across quarters is obtained by counting
    each disk in its first quarter only.
    """
    group_cols = [*DISK_MODEL_KEY, "quarter_start", "vintage"]
    first_quarter = F.min("quarter_start").over(Window.partitionBy(SERIAL_FIRST_KEY))
    base_counts = (
        labelled_days.groupBy(*DISK, F.trunc("dt", "quarter").alias("quarter_start"))
        .agg(F.count("*").alias("days"), F.expr("count_if(dt = fault_time) as faults"))
        .join(registry.select(*DISK, F.year("dt_first").alias("vintage")), DISK, "left")
        .withColumn("is_new", F.col("quarter_start") == first_quarter)
        .groupBy(group_cols)
        .agg(
            F.sum("days").alias("days"),
            F.sum("faults").alias("faults"),
            F.count("*").alias("present"),
            F.count_if("is_new").alias("new"),
        )
    )
    make_levels = [DISK_MODEL_KEY, ["manufacturer"], []]
    groupings = product(make_levels, [["quarter_start"], []], [["vintage"], []])
    is_quarter_rollup = F.grouping("quarter_start") == 1
    return (
        base_counts.groupingSets(
            [make + quarter + vintage for make, quarter, vintage in groupings],
            *group_cols,
        )
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("days").alias("disk_days"),
            F.when(is_quarter_rollup, F.sum("new"))
            .otherwise(F.sum("present"))
            .alias("disks"),
            F.sum("faults").alias("failures"),
        )
        .select("total_level", *group_cols, "disk_days", "disks", "failures")
        .withColumn("annual_failure_rate", F.expr("365 * failures / disk_days"))
    )
