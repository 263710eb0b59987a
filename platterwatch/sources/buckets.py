"""Hash-bucketed Spark tables, which avoid a shuffle for operations on the bucket key."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.sources.tables import RevisionLog


class BucketedTable:
    """A table bucketed and sorted by the column ``key``, with ``buckets`` files per write.

    Aggregations and windows that include the key, and joins on it with a table of the same bucket
    count, use the buckets as their partitions. A filter on one key value prunes to a single bucket.
    Spark reads bucketing metadata only from its catalog, so each session registers the table on
    first read. The files and `RevisionLog` remain the source of truth, so no shared metastore is
    needed.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int):
        """Open the table. An existing table keeps its stored bucket count and ignores ``buckets``."""
        self._spark, self._key = spark, key
        self._revisions = RevisionLog(spark, root)
        self.buckets = self._revisions.latest().get("buckets", buckets)

    def writes(self) -> list[str]:
        """Return the data folders of the current revision."""
        return self._revisions.latest().get("folders", [])

    def append(self, rows: DataFrame) -> None:
        self._write(rows, keep=self.writes())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self._write(rows, keep=[])

    def read(self) -> DataFrame:
        revision = self._revisions.current()
        write_ids = [folder.removeprefix("write=") for folder in revision["folders"]]
        table_name = f"platterwatch_{write_ids[0]}"
        location = self._revisions.root.uri().replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"create table if not exists {table_name} ({revision['schema']}, write string) using parquet "
            f"partitioned by (write) clustered by ({self._key}) sorted by ({self._key}) "
            f"into {revision['buckets']} buckets location '{location}'"
        )
        partition_specs = " ".join(
            f"partition (write = '{write_id}')" for write_id in write_ids
        )
        self._spark.sql(f"alter table {table_name} add if not exists {partition_specs}")
        return (
            self._spark.table(table_name)
            .filter(F.col("write").isin(write_ids))
            .drop("write")
        )

    def _write(self, rows: DataFrame, keep: list[str]) -> None:
        """Write via an external staging table, since Spark only buckets with ``saveAsTable``.

        Dropping the staging table leaves its data files in place.
        """
        folder = self._revisions.new_folder_name()
        staging_table = f"platterwatch_draft_{uuid.uuid4().hex}"
        writer = rows.repartition(self.buckets, self._key).write
        writer = writer.bucketBy(self.buckets, self._key).sortBy(self._key)
        writer.saveAsTable(
            staging_table, "parquet", path=f"{self._revisions.root.uri()}/{folder}"
        )
        self._spark.sql(f"drop table {staging_table}")
        schema = rows.schema.toNullable().toDDL()
        revision = {
            "schema": schema,
            "buckets": self.buckets,
            "folders": [*keep, folder],
        }
        self._revisions.publish(revision)
