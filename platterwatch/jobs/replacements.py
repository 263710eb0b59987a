"""Work orders: select which alerted disks to replace under a daily replacement budget."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platterwatch.operators.bounded import collect_bounded
from platterwatch.operators.joins import look_up
from platterwatch.operators.ordering import with_running_totals
from platterwatch.schema import DISK, SERIAL_FIRST_KEY, append_site_column
from platterwatch.settings import DayRange
from platterwatch.sources.scratch import materialize, new_folder, transient_scratch
from platterwatch.sources.tables import PartitionedTable

DISKS_PER_REPLACEMENT = 500

# Maximum candidates for a single-task top-k merge. Days with more are ranked across partitions.
MAX_MERGED = 500_000

_PRIORITY_COLUMNS = ["voting", "alert_days"]


def compute_daily_budgets(
    scored_df: DataFrame,
    days: DayRange,
    disks_per_replacement: int = DISKS_PER_REPLACEMENT,
) -> dict[date, int]:
    """Return each day's budget: its scored disk count / ``disks_per_replacement``, rounded up."""
    daily_counts_df = scored_df.filter(days.holds("dt")).groupBy("dt").count()
    disk_counts = dict(collect_bounded(daily_counts_df, len(days), "days"))
    return {
        day: math.ceil(disk_counts.get(day, 0) / disks_per_replacement) for day in days
    }


def _top_k_by_merge(candidates_df: DataFrame, budget: int) -> DataFrame:
    """Take the top ``budget`` disks per partition, then merge and rank them in a single task."""
    sort_keys = [
        *map(F.desc, _PRIORITY_COLUMNS),
        *append_site_column(candidates_df, DISK),
    ]
    slot = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    return candidates_df.orderBy(*sort_keys).limit(budget).withColumn("slot", slot)


def _top_k_by_partition(candidates_df: DataFrame, budget: int) -> DataFrame:
    """Rank the top ``budget`` disks without moving them all to one task, for any budget size.

    The number of priority tiers is bounded by ensemble members times days. Per-tier counts
    determine which tiers fall within the budget, and only the disks in those tiers are sorted.
    """
    higher_tiers = Window.orderBy(*map(F.desc, _PRIORITY_COLUMNS)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tiers_df = (
        candidates_df.groupBy(_PRIORITY_COLUMNS)
        .count()
        .withColumn("ahead", F.sum("count").over(higher_tiers))
    )
    top_tiers_df = materialize(
        tiers_df.filter(F.zeroifnull("ahead") < budget).select(_PRIORITY_COLUMNS),
        "grades",
    )
    sort_key = F.struct(
        *[(-F.col(name)).alias(name) for name in _PRIORITY_COLUMNS],
        *append_site_column(candidates_df, DISK),
    )
    eligible_df = look_up(candidates_df, top_tiers_df, _PRIORITY_COLUMNS, "left_semi")
    eligible_df = eligible_df.withColumns({"urgency": sort_key, "disks": F.lit(1)})
    ranked_df = with_running_totals(eligible_df, ["dt"], "urgency", ["disks"])
    return ranked_df.selectExpr(*candidates_df.columns, "disks_so_far as slot").filter(
        F.col("slot") <= budget
    )


class WorkOrders:
    """Replacement orders, partitioned by day. Orders are never deleted or duplicated."""

    def __init__(self, spark: SparkSession, root: str, max_merged: int = MAX_MERGED):
        self._spark, self._max_merged = spark, max_merged
        self._table = PartitionedTable(spark, root, "dt")

    def plan(self, alerts_df: DataFrame, budgets: Mapping[date, int]) -> list[date]:
        """Create orders for each unplanned day, up to its budget, and return those days.

        ``alerts_df`` holds ``voting`` for the full alert history, including planned days. A day's
        candidates are its alerted disks with no existing order, ranked by votes descending,
        cumulative ``alert_days`` descending, then disk key ascending. Unused budget does not carry
        over. New days are written in one step, and planning incrementally gives the same orders.
        """
        days = sorted(self._table.missing(budgets))
        if days:
            with transient_scratch(self._spark):
                candidates_df = materialize(
                    self._unordered(alerts_df, days), "candidates", ["dt"]
                )
                selected_df = self._pick(
                    candidates_df, {day: budgets[day] for day in days}
                )
                self._table.replace(
                    self._with_field_size(selected_df, candidates_df), days
                )
        return days

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Return each order with its 1-based ``slot`` and daily ``budget`` and ``candidates``."""
        return self._table.read(days)

    def _unordered(self, alerts_df: DataFrame, days: list[date]) -> DataFrame:
        """Return the alerts on ``days`` for disks with no existing order."""
        disk_key = append_site_column(alerts_df, DISK)
        history_window = Window.partitionBy(
            append_site_column(alerts_df, SERIAL_FIRST_KEY)
        ).orderBy("dt")
        alert_days = F.count("*").over(history_window).alias("alert_days")
        candidates_df = alerts_df.select(*disk_key, "dt", "voting", alert_days)
        if self._table.exists():
            candidates_df = candidates_df.join(
                self._table.read(), disk_key, "left_anti"
            )
        return candidates_df.filter(F.col("dt").isin(days)).hint("rebalance", "dt")

    def _pick(self, candidates_df: DataFrame, budgets: Mapping[date, int]) -> DataFrame:
        """Select disks one day at a time, since each day depends on the earlier selections."""
        disk_key = append_site_column(candidates_df, DISK)
        staging_dir = new_folder(self._spark, "picks")

        def append_and_reload(new_df: DataFrame, budget: int) -> DataFrame:
            new_df = new_df.withColumn("budget", F.lit(budget).cast("bigint"))
            new_df.write.parquet(staging_dir, mode="append")
            return self._spark.read.schema(new_df.schema).parquet(staging_dir)

        selected_df = append_and_reload(_top_k_by_merge(candidates_df, 0), 0)
        daily_counts = collect_bounded(
            candidates_df.groupBy("dt").count(), len(budgets), "days"
        )
        for day, num_disks in sorted(daily_counts):
            eligible_df = candidates_df.filter(F.col("dt") == day).join(
                selected_df, disk_key, "left_anti"
            )
            top_k = (
                _top_k_by_merge
                if num_disks <= self._max_merged
                else _top_k_by_partition
            )
            selected_df = append_and_reload(
                top_k(eligible_df, budgets[day]), budgets[day]
            )
        return selected_df

    @staticmethod
    def _with_field_size(selected_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Add each day's candidate count, computed in one pass once the selections are known."""
        disk_key = append_site_column(selected_df, DISK)
        counts_df = (
            candidates_df.join(
                selected_df.select(*disk_key, F.col("dt").alias("picked_on")),
                disk_key,
                "left",
            )
            .filter("picked_on is null or dt <= picked_on")
            .groupBy("dt")
            .agg(F.count("*").alias("candidates"))
        )
        columns = [
            *disk_key,
            "dt",
            "slot",
            "voting",
            "alert_days",
            "budget",
            "candidates",
        ]
        return selected_df.join(counts_df, "dt").select(columns)
