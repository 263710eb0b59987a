"""Archive of the sites' CSV logs that preserves all columns, regardless of each file's schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.operators.readings import union_by_name
from platterwatch.schema import DISK_DAY_KEY
from platterwatch.sources.csv_files import Lines, site_name
from platterwatch.sources.csv_parsing import (
    validate_lines_with_unlisted_fields,
    parse_finite_decimal,
    rejected_lines,
)
from platterwatch.sources.tables import PartitionedTable


class LogArchive:
    """One typed row per accepted line, with any extra fields in the ``unlisted`` map column.

    The map is keyed by the source file's header names, so schema drift never changes the table
    schema: a new source column becomes a new map key, and existing rows are not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = PartitionedTable(spark, root, "load_no", split_by=["kind"])

    def load(self, lines: Lines) -> None:
        """Atomically append the lines from files that have not been loaded yet."""
        if self._table.exists():
            loaded_files = self._table.read().filter("kind = 'header'")
            lines = Lines(
                lines.rows, lines.headers.join(loaded_files, "file_path", "left_anti")
            )
            if lines.headers.isEmpty():
                return
        kind = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
        data_df = validate_lines_with_unlisted_fields(lines).withColumn("kind", kind)
        headers_df = lines.headers.withColumns(
            {"site": site_name(), "kind": F.lit("header")}
        )
        load_no = len(self._table.keys())
        self._table.replace(
            union_by_name([data_df, headers_df]).withColumn("load_no", F.lit(load_no)),
            [load_no],
        )

    def rows(self, promoted: Sequence[str] = ()) -> DataFrame:
        """Return accepted rows, with each ``promoted`` key as a numeric column (null if absent)."""
        accepted_df = self._table.read().filter("kind = 'accepted'")
        promoted_cols = [
            parse_finite_decimal(F.col("unlisted")[name]).alias(name)
            for name in promoted
        ]
        return accepted_df.drop("kind", "load_no", "reason", "line_text").select(
            "*", *promoted_cols
        )

    def quarantine(self) -> DataFrame:
        return rejected_lines(self._table.read().filter("kind = 'rejected'"))

    def unlisted_values(self) -> DataFrame:
        """Explode non-empty unlisted fields into ``column_name``, ``value_text`` and ``value``.

        ``value`` is null if the text is not a finite number.
        """
        map_entry = F.explode("unlisted").alias("column_name", "value_text")
        exploded_df = self.rows().select(
            "file_path", "line_no", *DISK_DAY_KEY, map_entry
        )
        return exploded_df.withColumn(
            "value", parse_finite_decimal(F.col("value_text"))
        )

    def inventory(self) -> DataFrame:
        """Profile each unlisted column: site and value counts, min, max and whether it varies."""
        return (
            self.unlisted_values()
            .groupBy("column_name")
            .agg(
                F.count_distinct(site_name()).alias("sites"),
                F.count("*").alias("filled_fields"),
                F.count("value").alias("numeric_fields"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
            .withColumn("varies", F.expr("(min_value < max_value) is true"))
        )
