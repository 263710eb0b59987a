"""Persistent registry of disk first-use dates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.operators.bounded import collect_bounded
from platterwatch.operators.registry import (
    deduplicate_registry,
    filter_unregistered_disks,
)
from platterwatch.schema import DISK, append_site_column
from platterwatch.sources.scratch import materialize
from platterwatch.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

MAX_DAYS_PER_INSERT = 100_000


class Registry:
    """One row per disk, with its first-use date (``dt_first``) and job insert date (``added_on``).

    Jobs only append disks. The manually maintained list takes precedence over dates observed by
    jobs, so it can also update existing rows. Disks are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = PartitionedTable(spark, root, "insert_no")

    def read(self) -> DataFrame:
        return self.read_with_origin().drop("sighted_first")

    def read_with_origin(self) -> DataFrame:
        """Return the registry with ``sighted_first``, the first-use date a job set on insert."""
        return self._table.read().drop("insert_no")

    def take_in(self, first_use: DataFrame) -> "Registry":
        """Atomically upsert the manually maintained list: insert new disks, update changed dates.

        A null date in the list does not overwrite the stored date. Only affected partitions are
        rewritten, and nothing is written if there are no changes.
        """
        source_df = deduplicate_registry(first_use).withColumn(
            "sighted_first", F.expr("date(null)")
        )
        if not self._table.exists():
            self._append(source_df)
            return self

        join_keys = append_site_column(source_df, DISK)
        target_df = self._table.read().select(
            *join_keys, "insert_no", F.col("dt_first").alias("stored")
        )
        is_new_or_changed = (
            "insert_no is null or (dt_first is not null and not dt_first <=> stored)"
        )
        changes_df = (
            source_df.join(target_df, join_keys, "left")
            .filter(is_new_or_changed)
            .drop("stored")
        )
        changes_df = changes_df.fillna({"insert_no": len(self._table.keys())})
        if partitions := changes_df.agg(F.collect_set("insert_no")).first()[0]:
            updates_df = changes_df.select(
                *join_keys, "insert_no", F.col("dt_first").alias("entered")
            )
            merged_df = self._table.read(partitions).join(
                updates_df, [*join_keys, "insert_no"], "full"
            )
            merged_df = merged_df.withColumn(
                "dt_first", F.coalesce("entered", "dt_first")
            )
            self._table.replace(merged_df.select(*source_df.columns, "insert_no"))
        return self

    def insert(self, observed_disks: DataFrame) -> dict[date | None, int]:
        """Insert the observed disks that are not yet registered; return counts by ``added_on``.

        Idempotent: nothing is written if there are no new disks.
        """
        new_disks = materialize(
            filter_unregistered_disks(observed_disks, self.read()), "new-disks"
        )
        daily_counts_df = new_disks.groupBy("added_on").count().orderBy("added_on")
        counts = dict(collect_bounded(daily_counts_df, MAX_DAYS_PER_INSERT, "days"))
        if counts:
            self._append(new_disks.withColumn("sighted_first", F.col("dt_first")))
        for day, count in counts.items():
            log.info("registered %d new disks for %s", count, day)
        return counts

    def _append(self, disks: DataFrame) -> None:
        insert_no = len(self._table.keys())
        self._table.replace(
            disks.withColumn("insert_no", F.lit(insert_no)), [insert_no]
        )
