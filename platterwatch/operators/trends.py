"""Per-disk lag and slope features, with lags measured in calendar days rather than rows.

The attributes are packed into one struct before windowing, so a lag costs one window
expression instead of one per attribute, and all lags share a single shuffle and sort.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platterwatch.functions.attributes import log_scaled
from platterwatch.schema import (
    ATTRIBUTES,
    DISK,
    DISK_DAY_KEY,
    RAW_COUNTERS,
    SERIAL_FIRST_KEY,
    append_site_column,
)
from platterwatch.settings import LOOKBACK_DAYS, SLOPE_LAGS, DayRange


def _disk_date_window(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*SERIAL_FIRST_KEY, *partition_cols).orderBy("day_no")


def _lag_window(lag_days: int, partition_cols: Sequence[str] = ()) -> WindowSpec:
    """Return a window over the same disk's rows dated exactly ``lag_days`` earlier."""
    return _disk_date_window(partition_cols).rangeBetween(-lag_days, -lag_days)


def _pack_attributes(readings_df: DataFrame) -> DataFrame:
    values_struct = F.expr(f"struct({', '.join(ATTRIBUTES)})")
    return readings_df.withColumns(
        {"day_no": F.unix_date("dt"), "values": values_struct}
    ).drop(*ATTRIBUTES)


def _unpack_with_slopes(
    df: DataFrame, passthrough_cols: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Unpack ``values`` and, where ``comparable``, compute slopes from the ``back_<lag>`` structs.

    A slope is the mean difference between the current and lagged values, not divided by the lag.
    It is null if any input is null. Training, scoring and streaming all share this definition.
    """

    def slope_expr(name: str) -> str:
        lagged_sum = " + ".join(f"back_{lag}.{name}" for lag in lags)
        mean_change = f"(values.{name} * {len(lags)} - ({lagged_sum})) / {len(lags)}"
        return f"if(comparable, {mean_change}, null) as {name}_slope"

    return df.selectExpr(*passthrough_cols, "values.*", *map(slope_expr, ATTRIBUTES))


def log_scale_counters(readings_df: DataFrame) -> DataFrame:
    """Log-scale the raw counters, which span many orders of magnitude."""
    return readings_df.withColumns({name: log_scaled(name) for name in RAW_COUNTERS})


def with_lagged_values(readings_df: DataFrame, lag_days: int) -> DataFrame:
    """Return ``<attribute>_shift_<lag_days>`` per reading, from exactly ``lag_days`` earlier.

    ``lag_found`` indicates whether that day has a reading; there is no fallback to another day.
    """
    lagged_df = _pack_attributes(readings_df).withColumn(
        "earlier", F.first("values").over(_lag_window(lag_days))
    )
    shift_exprs = [f"earlier.{name} as {name}_shift_{lag_days}" for name in ATTRIBUTES]
    return lagged_df.selectExpr(
        *DISK_DAY_KEY, "earlier is not null as lag_found", *shift_exprs
    )


def with_slopes(
    readings_df: DataFrame,
    partition_cols: Sequence[str] = (),
    lags: Sequence[int] = SLOPE_LAGS,
) -> DataFrame:
    """Log-scale the counters and add ``<attribute>_slope`` per disk and ``partition_cols``."""
    # Partition by disk only, so the result can join per-disk tables without another shuffle.
    return with_slopes_prepartitioned(
        readings_df.repartition(*append_site_column(readings_df, SERIAL_FIRST_KEY)),
        partition_cols,
        lags,
    )


def with_slopes_prepartitioned(
    readings_df: DataFrame,
    partition_cols: Sequence[str] = (),
    lags: Sequence[int] = SLOPE_LAGS,
) -> DataFrame:
    """Like `with_slopes`, but avoids a shuffle if partitioned by disk or by ``partition_cols``."""
    passthrough_cols = [name for name in readings_df.columns if name not in ATTRIBUTES]
    packed_df = _pack_attributes(log_scale_counters(readings_df))
    partition_cols = [*append_site_column(readings_df), *partition_cols]
    if max(lags) == len(lags):
        # Every day up to the longest lag is required, so cheaper row-based lags are sufficient.
        # Ordering by the date column lets this share a sort with the caller's per-disk windows.
        date_window = Window.partitionBy(*SERIAL_FIRST_KEY, *partition_cols).orderBy(
            "dt"
        )
        lag_cols = {
            f"back_{lag}": F.lag("values", lag).over(date_window) for lag in lags
        }
        is_comparable = F.col("day_no") - F.lag("day_no", len(lags)).over(
            date_window
        ) == len(lags)
    else:
        lag_windows = {f"back_{lag}": _lag_window(lag, partition_cols) for lag in lags}
        lag_cols = {
            name: F.first("values").over(window) for name, window in lag_windows.items()
        }
        is_comparable = F.lit(True)
    lagged_df = packed_df.withColumns(lag_cols | {"comparable": is_comparable})
    return _unpack_with_slopes(lagged_df, passthrough_cols, lags)


def compute_point_in_time_slopes(
    deliveries_df: DataFrame,
    days: DayRange,
    lags: Sequence[int] = SLOPE_LAGS,
    lookback_days: int = LOOKBACK_DAYS,
    derived_cols: dict[str, Column] | None = None,
) -> DataFrame:
    """Return each day's readings with slopes, using only the files visible as of that day.

    A day sees its own file and those of the preceding ``lookback_days``, so whether an earlier
    disk-day is present or conflicting depends on the as-of date. Rather than copy every row into
    each day's batch, this takes the output of `merge_deliveries` and selects the visible files
    within each lag's window frame. ``derived_cols`` are computed from the untransformed attributes.
    """
    derived_cols = derived_cols or {}
    site_cols = append_site_column(deliveries_df)
    in_range_df = deliveries_df.withColumn(
        "delay", F.datediff("file_day", "dt")
    ).filter(
        days.reaching_back(lookback_days).holds("file_day")
        & days.reaching_back(max(lags)).holds("dt")
        & F.col("delay").between(-lookback_days, max(lags))
    )

    def value_if_visible(column: str, lag: int) -> Column:
        return F.expr(
            f"if(delay >= {lag - lookback_days} and delay <= {lag}, {column}, null)"
        )

    def is_consistent(lag: int) -> Column:
        window = _lag_window(lag, site_cols)
        min_version = F.min(value_if_visible("min_version", lag)).over(window)
        return min_version == F.max(value_if_visible("max_version", lag)).over(window)

    def latest_values(lag: int) -> Column:
        return F.max_by("values", value_if_visible("delay", lag)).over(
            _lag_window(lag, site_cols)
        )

    is_latest_delivery = F.col("delay") == F.max(value_if_visible("delay", 0)).over(
        _lag_window(0, site_cols)
    )
    lagged_df = _pack_attributes(
        log_scale_counters(in_range_df.withColumns(derived_cols))
    ).withColumns(
        {
            "is_reading": is_consistent(0) & is_latest_delivery,
            "comparable": reduce(and_, map(is_consistent, lags)),
        }
        | {f"back_{lag}": latest_values(lag) for lag in lags}
    )
    readings_df = lagged_df.filter(F.col("is_reading") & days.holds("dt"))
    return _unpack_with_slopes(
        readings_df, [*DISK_DAY_KEY, *site_cols, *derived_cols], lags
    )


def find_point_in_time_conflicts(deliveries_df: DataFrame, days: DayRange) -> DataFrame:
    """Return the disk-days that `compute_point_in_time_slopes` drops due to conflicting rows."""
    is_visible = F.datediff("dt", "file_day").between(0, LOOKBACK_DAYS)
    grouped = deliveries_df.filter(days.holds("dt") & is_visible).groupBy(
        append_site_column(deliveries_df, DISK_DAY_KEY)
    )
    flagged_df = grouped.agg(
        F.expr("min(min_version) != max(max_version) as conflicting")
    )
    return flagged_df.filter("conflicting").drop("conflicting")


def find_reading_gaps(
    readings_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ranges of missing dates between consecutive readings of each disk."""
    previous_dt = F.lag("dt").over(
        Window.partitionBy(*SERIAL_FIRST_KEY, *partition_cols).orderBy("dt")
    )
    return (
        readings_df.select(
            *partition_cols, *DISK_DAY_KEY, previous_dt.alias("previous")
        )
        .filter(F.datediff("dt", "previous") > 1)
        .select(
            *partition_cols,
            *DISK,
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub("dt", 1).alias("gap_end"),
            (F.datediff("dt", "previous") - 1).alias("gap_days"),
        )
    )


def find_counter_decreases(
    readings_df: DataFrame, counter_cols: Sequence[str]
) -> DataFrame:
    """Return one row per reading and counter whose ``value`` is less than ``previous_value``.

    ``previous_value`` is the disk's last non-null value, regardless of age. Negative values are
    treated as null.
    """
    date_window = Window.partitionBy(SERIAL_FIRST_KEY).orderBy("dt")

    def build_change_struct(name: str) -> Column:
        previous_value = F.last(name, True).over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        value_cols = previous_value.alias("previous_value"), F.col(name).alias("value")
        return F.struct(F.lit(name).alias("attribute"), *value_cols)

    non_negative_exprs = [
        f"if({name} >= 0, {name}, null) as {name}" for name in counter_cols
    ]
    return (
        readings_df.selectExpr(*DISK_DAY_KEY, *non_negative_exprs)
        .withColumn("steps", F.array(*map(build_change_struct, counter_cols)))
        .select(*DISK_DAY_KEY, F.inline("steps"))
        .filter("value < previous_value")
    )
