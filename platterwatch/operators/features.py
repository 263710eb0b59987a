"""Feature definitions shared by training and scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.functions import calendar
from platterwatch.functions.attributes import to_feature_array
from platterwatch.functions.identity import numeric_serial
from platterwatch.operators.ordering import with_running_totals
from platterwatch.operators.readings import (
    merge_partial_aggregates,
    union_by_name,
    deduplicate_readings,
)
from platterwatch.operators.trends import compute_point_in_time_slopes, with_slopes
from platterwatch.schema import (
    ALL_INPUTS,
    CATEGORICAL_INPUTS,
    DISK,
    DISK_DAY_KEY,
    NUMERIC_INPUTS,
    append_site_column,
)
from platterwatch.settings import SLOPE_LAGS, DayRange, Windows, get_required_periods

SCORING_COLUMNS = [*DISK_DAY_KEY, "serial_no", *NUMERIC_INPUTS]
TRAINING_COLUMNS = ["window_no", *DISK_DAY_KEY, "label", "serial_no", *NUMERIC_INPUTS]


def assign_training_windows(df: DataFrame, windows: Windows) -> DataFrame:
    """Add ``window_no``, repeating each row for every training window containing its ``period``."""

    def get_window_nos(period: int) -> Column:
        return F.lit(
            [window_no for window_no, periods in windows.items() if period in periods]
        )

    cases = [
        F.when(F.col("period") == period, get_window_nos(period))
        for period in get_required_periods(windows)
    ]
    return df.withColumn("window_no", F.explode(F.coalesce(*cases)))


def get_window_readings(df: DataFrame, windows: Windows) -> DataFrame:
    """Return the readings of each training window, deduplicated independently per window."""
    return deduplicate_readings(
        assign_training_windows(df, windows), within=["window_no"]
    )


def build_calendar_columns(holidays: Sequence[date]) -> dict[str, Column]:
    """Build the calendar feature expressions derived from ``dt``."""
    return {
        "month": calendar.month_cosine(),
        "days_to_next_holiday": calendar.days_to_next_holiday(holidays),
        "days_to_last_holiday": calendar.days_to_last_holiday(holidays),
    }


def with_calendar_features(df: DataFrame, holidays: Sequence[date]) -> DataFrame:
    """Add the calendar features, plus the weekday, a holiday flag and the holiday position."""
    extra_cols = {
        "day_of_week": F.weekday("dt"),
        "is_holiday": calendar.is_holiday(holidays),
    }
    distances = F.col("days_to_last_holiday"), F.col("days_to_next_holiday")
    enriched_df = df.withColumns(build_calendar_columns(holidays) | extra_cols)
    return enriched_df.withColumn("day_position", calendar.holiday_position(*distances))


def _with_context_features(
    trends: DataFrame, registry: DataFrame, holidays: Sequence[date]
) -> DataFrame:
    """Add the numeric serial, disk age and calendar features.

    ``trends`` is already partitioned and sorted by disk, so the join does not shuffle it again.
    """
    disk_key = append_site_column(trends, DISK)
    return (
        trends.join(registry.select(*disk_key, "dt_first"), disk_key, "left")
        .withColumns(
            {"serial_no": numeric_serial(), "days": F.datediff("dt", "dt_first")}
            | build_calendar_columns(holidays)
        )
        .drop("dt_first")
    )


def compute_training_features(
    readings: DataFrame,
    registry: DataFrame,
    holidays: Sequence[date],
    lags: Sequence[int] = SLOPE_LAGS,
) -> DataFrame:
    """Compute all features for `get_window_readings` output. Slopes never cross windows."""
    return _with_context_features(
        with_slopes(readings, ["window_no"], lags), registry, holidays
    )


def compute_scoring_features(
    deliveries: DataFrame,
    days: DayRange,
    registry: DataFrame,
    holidays: Sequence[date],
    derived: dict[str, Column] | None = None,
    lags: Sequence[int] = SLOPE_LAGS,
) -> DataFrame:
    """Compute point-in-time features for each of ``days``, using only data available on that day.

    ``deliveries`` is the output of `merge_deliveries`. The lookback is one daily file longer than
    the longest lag.
    """
    trends = compute_point_in_time_slopes(
        deliveries, days, lags, max(lags) + 1, derived
    )
    return _with_context_features(trends, registry, holidays)


def compute_hindsight_features(
    deliveries: DataFrame, days: DayRange, registry: DataFrame, holidays: Sequence[date]
) -> DataFrame:
    """Like `compute_scoring_features`, but use all deliveries regardless of when they arrived."""
    in_range_df = deliveries.filter(days.reaching_back(max(SLOPE_LAGS)).holds("dt"))
    readings = merge_partial_aggregates(in_range_df, within=()).filter(
        "min_version = max_version"
    )
    return _with_context_features(
        with_slopes(readings).filter(days.holds("dt")), registry, holidays
    )


def with_feature_vector(
    features: DataFrame, input_cols: Sequence[str] = ALL_INPUTS
) -> DataFrame:
    """Assemble the input columns into a ``features`` array and count its nulls, without imputing."""
    null_count = len(input_cols) - F.size(F.array_compact("features"))
    return features.withColumn("features", to_feature_array(input_cols)).withColumn(
        "missing_inputs", null_count
    )


def build_category_codes(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Ordinal-encode each categorical feature's training values in ascending order, from 0.

    Values seen only in scoring get a null code. There are as many serials as disks in the fleet,
    so the code table stays distributed.
    """
    combined_df = union_by_name(
        df.select(
            "model",
            numeric_serial().alias("serial_no"),
            F.lit(is_training).alias("in_training"),
        )
        for df, is_training in ((training_df, True), (scoring_df, False))
    )
    categories = (
        combined_df.unpivot("in_training", CATEGORICAL_INPUTS, "feature", "category")
        .filter("category is not null")
        .groupBy("feature", "category")
        .agg(
            F.expr("count_if(in_training) as train_rows"),
            F.expr("count_if(not in_training) as scoring_rows"),
            F.expr("int(bool_or(in_training)) as coded"),
        )
    )
    return with_running_totals(
        categories, ["feature"], "category", ["coded"]
    ).selectExpr(
        "feature",
        "category",
        "if(coded = 1, coded_so_far - 1, null) as code",
        "train_rows",
        "scoring_rows",
    )
