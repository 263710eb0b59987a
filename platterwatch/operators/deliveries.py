"""Completeness and timeliness checks for the daily files that each scoring day depends on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.settings import LOOKBACK_DAYS, SLOPE_LAGS, DayRange


def explode_by_scoring_day(df: DataFrame, days: DayRange) -> DataFrame:
    """Repeat each row for every ``scoring_day`` whose lookback window includes its ``file_day``."""
    scoring_days = F.sequence("file_day", F.date_add("file_day", LOOKBACK_DAYS))
    exploded_df = df.select(F.explode(scoring_days).alias("scoring_day"), "*")
    return exploded_df.filter(days.holds("scoring_day"))


def list_required_files(daily_logs: DataFrame, days: DayRange) -> DataFrame:
    """List each scoring day's required files and row counts, marking days with none as skipped."""
    row_counts = (
        daily_logs.filter(days.with_lookback().holds("file_day"))
        .groupBy("file_day")
        .count()
    )
    file_found = F.isnotnull("count")
    return (
        days.to_frame(daily_logs.sparkSession, "scoring_day")
        .withColumn("days_back", F.explode(F.lit(list(range(LOOKBACK_DAYS + 1)))))
        .withColumn("file_day", F.date_sub("scoring_day", "days_back"))
        .join(row_counts, "file_day", "left")
        .select(
            "scoring_day",
            "days_back",
            F.date_format("file_day", "yyyyMMdd").alias("stamp"),
            F.zeroifnull("count").alias("row_count"),
            file_found.alias("file_found"),
            (~F.bool_or(file_found).over(Window.partitionBy("scoring_day"))).alias(
                "day_skipped"
            ),
        )
    )


def count_rows_by_arrival_status(validated_df: DataFrame) -> DataFrame:
    """Count invalid, early, on-time and late rows per daily file. Works on a batch or a stream.

    A late row misses its own scoring day but can still be used in a slope; a too-late row cannot.
    """
    delay = "if(reason is null, datediff(file_day, dt), null)"
    max_delay = max(SLOPE_LAGS)
    return validated_df.groupBy("file_day").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(reason = 'key') as bad_key_rows"),
        F.expr("count_if(reason = 'date') as bad_date_rows"),
        F.expr(f"count_if({delay} < 0) as early_rows"),
        F.expr(f"count_if({delay} = 0) as on_time_rows"),
        F.expr(f"count_if({delay} > 0 and {delay} <= {max_delay}) as late_rows"),
        F.expr(f"count_if({delay} > {max_delay}) as too_late_rows"),
    )
