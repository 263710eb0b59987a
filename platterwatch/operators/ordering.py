"""Distributed running totals that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platterwatch.sources.scratch import materialize

SLICE_ROWS = 32_768


def cumulative_day_window(day_col: str) -> WindowSpec:
    """Return an unpartitioned cumulative window. Use only on reports with one row per day."""
    return Window.orderBy(day_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add an inclusive running total ``<count>_so_far`` and group ``<count>_total`` per count.

    ``group_cols`` must be non-null, and ``order_col`` must be unique within a group. The sorted
    rows are split into small slices regardless of group size. Each slice is summed independently
    and then offset by the totals of the preceding slices. Range partition boundaries come from
    sampling, so the slices are materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*group_cols, order_col).sortWithinPartitions(
        *group_cols, order_col
    )
    slice_id = F.expr(f"monotonically_increasing_id() div {slice_rows}")
    sliced_df = materialize(sorted_df.withColumn("slice", slice_id), "slices")

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *group_cols,
            "slice",
            *[
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    slice_window = (
        Window.partitionBy("slice", *group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_before") + F.sum(name).over(slice_window)
        for name in count_cols
    }
    return (
        sliced_df.join(offsets_df, ["slice", *group_cols], "left")
        .withColumns(running_totals)
        .drop("slice", *[f"{name}_before" for name in count_cols])
    )
