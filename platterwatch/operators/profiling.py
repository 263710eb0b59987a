"""Attribute profiling: column statistics, drift, label correlation and pre-failure behaviour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.functions.attributes import to_feature_array, finite_columns
from platterwatch.functions.columns import quoted
from platterwatch.functions.labels import days_to_fault
from platterwatch.operators.faults import with_fault_time
from platterwatch.operators.ordering import with_running_totals
from platterwatch.operators.trends import log_scale_counters
from platterwatch.schema import ATTRIBUTES, DISK_MODEL_KEY

# Differences below this tolerance are floating-point rounding error.
_CONSTANT_SPAN = 1e-9

# Exact up to this many values. Above that, rank error is within 0.04% for 99% of quantiles.
_SKETCH_SIZE = 8192


def _unpivot_values(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to ``position`` and ``value``; an index is cheaper to group by than a name."""
    return df.select(
        *id_cols, F.posexplode(to_feature_array(value_cols)).alias("position", "value")
    )


def _name_at_position(columns: Sequence[str]) -> Column:
    return F.lit(list(columns))[F.col("position")]


def column_profile(logs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, minimum and maximum of each column's finite values.

    ``kept`` is false for empty or constant columns.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count({quoted(name)}) as present_rows"),
            F.expr(f"min({quoted(name)}) as min_value"),
            F.expr(f"max({quoted(name)}) as max_value"),
        )
        for name in columns
    ]
    return (
        logs_df.select(finite_columns(columns))
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("kept", F.expr("coalesce(min_value < max_value, false)"))
    )


def compute_quantiles_by_model(
    readings_df: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Compute the named quantiles per disk model and attribute, without interpolation.

    Uses KLL sketches, which build twice as fast as Spark's older quantile summaries. The
    sketches are randomized, so the results for a large group vary slightly from run to run.
    """
    sketch_exprs = [
        f"named_struct('attribute', '{name}', 'value_count', count({name}), "
        f"'sketch', kll_sketch_agg_double({name}, {_SKETCH_SIZE}))"
        for name in ATTRIBUTES
    ]
    quantile_cols = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        readings_df.groupBy(DISK_MODEL_KEY)
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) as summaries"))
        .select(*DISK_MODEL_KEY, F.inline("summaries"))
        .filter("value_count > 0")
        .select(*DISK_MODEL_KEY, "attribute", "value_count", *quantile_cols)
    )


def compute_ks_drift(
    df: DataFrame,
    baseline: int,
    periods: Sequence[int],
    columns: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per column and ``period``.

    Counts are pivoted by period into one row per distinct value, so one sort covers all periods.
    """
    all_periods = sorted({*periods, baseline})
    counts_df = (
        _unpivot_values(
            df.filter(F.col("period").isin(all_periods)), ["period"], columns
        )
        .filter("value is not null")
        .groupBy("position", "value")
        .agg(
            *[
                F.expr(f"count_if(period = {period}) as in_{period}")
                for period in all_periods
            ]
        )
    )

    def ecdf_expr(period: int) -> str:
        return f"try_divide(in_{period}_so_far, in_{period}_total)"

    distances_df = (
        with_running_totals(
            counts_df, ["position"], "value", [f"in_{period}" for period in all_periods]
        )
        .groupBy("position")
        .agg(
            *[F.expr(f"sum(in_{period}) as in_{period}") for period in all_periods],
            *[
                F.expr(f"max(abs({ecdf_expr(p)} - {ecdf_expr(baseline)})) as ks_{p}")
                for p in periods
            ],
        )
    )
    stack_args = ", ".join(
        f"{period}, zeroifnull(in_{period}), ks_{period}" for period in periods
    )
    return (
        df.sparkSession.range(0, len(columns), numPartitions=1)
        .selectExpr("int(id) as position")
        .join(distances_df, "position", "left")
        .select(
            _name_at_position(columns).alias("attribute"),
            F.zeroifnull(f"in_{baseline}").alias("baseline_count"),
            F.expr(
                f"stack({len(periods)}, {stack_args}) as (period, value_count, ks_distance)"
            ),
        )
        .select("period", "attribute", "value_count", "baseline_count", "ks_distance")
    )


def compute_label_correlations(
    features_df: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Compute null counts, class means and label correlation per group and feature.

    With a 0/1 label, Pearson's correlation follows from the class means and standard deviation.
    """
    stats_df = (
        _unpivot_values(features_df, [*group_cols, "label"], feature_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.expr("count(value) as present_rows"),
            F.expr("count_if(value is null) as missing_rows"),
            F.expr("count(if(label = 1, value, null)) as positives"),
            F.expr("avg(if(label = 1, value, null)) as mean_positive"),
            F.expr("avg(if(label = 0, value, null)) as mean_negative"),
            F.expr("stddev_pop(value) as spread"),
            F.expr("max(value) - min(value) as span"),
        )
    )
    class_balance = "sqrt(double(positives) * (present_rows - positives))"
    correlation = f"try_divide((mean_positive - mean_negative) * {class_balance}, spread * present_rows)"
    return stats_df.select(
        *group_cols,
        _name_at_position(feature_cols).alias("feature"),
        "present_rows",
        "missing_rows",
        "mean_positive",
        "mean_negative",
        F.when(F.col("span") >= _CONSTANT_SPAN, F.expr(correlation)).alias(
            "correlation"
        ),
    )


def profile_attributes_before_fault(
    readings_df: DataFrame, fault_log_df: DataFrame, days: int
) -> DataFrame:
    """Compute each attribute's mean and fraction of positive values by days to fault.

    Raw counters are log-scaled first.
    """
    pre_fault_df = (
        with_fault_time(readings_df, fault_log_df)
        .withColumn("days_to_fault", days_to_fault())
        .filter(F.col("days_to_fault").between(0, days))
    )
    return (
        _unpivot_values(log_scale_counters(pre_fault_df), ["days_to_fault"], ATTRIBUTES)
        .filter("value is not null")
        .groupBy("days_to_fault", "position")
        .agg(
            F.count("*").alias("disks"),
            F.avg("value").alias("mean_value"),
            F.expr("avg(int(value > 0)) as positive_share"),
        )
        .withColumn("position", _name_at_position(ATTRIBUTES))
        .withColumnRenamed("position", "attribute")
    )
