"""As-of joins: match each dated row to the nearest earlier or later event with the same key.

A range join would pair every day of a key with every event of that key. Instead, both tables are
unioned and sorted once, and a running window forward-fills the latest event. This costs one
shuffle, regardless of the number of events per key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.functions.columns import quoted
from platterwatch.operators.joins import look_up
from platterwatch.operators.readings import union_by_name
from platterwatch.sources.scratch import materialize


@dataclass(frozen=True)
class AsOfJoin:
    """Matches a row's ``on`` date to the nearest ``event_on`` date among events with the same keys.

    The match is the latest event on or before the row's date or, with ``forward``, the earliest on
    or after it. ``strict`` excludes same-day events, and ``within_days`` sets the maximum distance.

    The result has each input row once, followed by the event columns other than ``keys``. These are
    null if there is no match, including for rows with a null key or date. Ties between events on
    the same day go to the greatest, compared column by column.
    """

    keys: Sequence[str]
    on: str
    event_on: str
    forward: bool = False
    strict: bool = False
    within_days: int | None = None

    def join(self, df: DataFrame, events: DataFrame) -> DataFrame:
        """As-of join a table with at most a few rows per key and day to any number of events.

        Each window partition then holds only a few rows per calendar day. The result is partitioned
        by the join keys, so later joins on those keys do not shuffle it again.
        """
        event_cols = [name for name in events.columns if name not in self.keys]
        if conflicting_cols := sorted(set(event_cols) & set(df.columns)):
            raise ValueError(
                f"rows and events both have the columns {', '.join(conflicting_cols)}"
            )
        keys = list(map(quoted, self.keys))
        input_cols = map(quoted, df.columns)
        left_df = df.select(
            *keys, df[quoted(self.on)].alias("as_of"), F.struct("*").alias("row")
        )
        daily_events = (
            events.dropna(subset=[*keys, quoted(self.event_on)])
            .groupBy(*keys, F.col(quoted(self.event_on)).alias("as_of"))
            .agg(F.max(F.struct(*map(quoted, event_cols))).alias("event"))
        )

        date_order = F.desc("as_of") if self.forward else F.asc_nulls_last("as_of")
        tie_breaker = F.isnull("row") if self.strict else F.isnotnull("row")
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(date_order, tie_breaker)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        distance = F.abs(F.datediff("as_of", F.col("event")[self.event_on]))
        in_range = (
            distance.isNotNull()
            if self.within_days is None
            else distance <= self.within_days
        )
        left_cols = [name if name in keys else f"row.{name}" for name in input_cols]
        return (
            union_by_name([left_df, daily_events])
            .withColumn("event", F.last("event", ignorenulls=True).over(running_window))
            .filter("row is not null")
            .withColumn("event", F.when(in_range, F.col("event")))
            .select(*left_cols, "event.*")
        )

    def look_up(self, df: DataFrame, events: DataFrame) -> DataFrame:
        """As-of join raw rows, which may be heavily skewed towards one key and day.

        Each distinct key and day is matched once and joined back, so the raw rows never pass
        through a window.
        """
        join_keys = [*self.keys, self.on]
        lookup_df = materialize(
            self.join(df.select(join_keys).distinct(), events), "as-of"
        )
        event_cols = [name for name in lookup_df.columns if name not in join_keys]
        matched_df = lookup_df.filter(F.col(self.event_on).isNotNull())
        return look_up(df, matched_df, join_keys).select(
            *map(quoted, [*df.columns, *event_cols])
        )
