"""Discover the CSV files delivered by each site and read them as numbered lines.

Spark's CSV reader maps columns by position and requires one schema per scan, but every file here
has its own header. The files are therefore read as splittable text, and `csv_parsing` maps each
line to the header of its file.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platterwatch.functions.dates import date_from_digits
from platterwatch.operators.joins import look_up
from platterwatch.sources.filesystem import Folder
from platterwatch.sources.scratch import materialize

ANY_DIGIT = "[0-9]"

# Prefix of the part files when a file is delivered as a Spark or Hadoop output directory.
PART_FILE_PREFIX = "part-"

# By default, a file stream ignores files last modified more than a week before its newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_IDS_PER_PARTITION = 2**33

_SPLIT_KEY = ["file_path", "piece", "split"]


def file_name() -> Column:
    """Return the last segment of ``file_path``, which has the form ``<site>/<name>``."""
    return F.substring_index("file_path", "/", -1)


def site_name() -> Column:
    return F.substring_index("file_path", "/", 1)


def _file_name_matches(patterns: list[str]) -> Column:
    regexes = [
        ANY_DIGIT.join(map(re.escape, pattern.split(ANY_DIGIT))) for pattern in patterns
    ]
    return file_name().rlike(rf"\A(?:{'|'.join(regexes)})\z")


@dataclass(frozen=True)
class FileNames:
    """File name templates used by the sites. ``{}`` is a placeholder for yyyyMM or yyyyMMdd."""

    monthly: str = "smart_log_{}.csv"
    daily: str = "smart_log_{}.csv"
    fault_log: str = "fault_log.csv"
    first_use: str = "first_use.csv"
    last_seen: str = "last_seen.csv"

    def of_months(self, periods: Iterable[int] | None = None) -> list[str]:
        """Return the log file names for the given months, or a glob matching all months."""
        date_parts = (
            [ANY_DIGIT * 6]
            if periods is None
            else [f"{period:06d}" for period in periods]
        )
        return [self.monthly.format(date_part) for date_part in date_parts]

    def of_days(self, days: Iterable[date] | None = None) -> list[str]:
        """Return the log file names for the given days, or a glob matching all days."""
        date_parts = (
            [ANY_DIGIT * 8] if days is None else [f"{day:%Y%m%d}" for day in days]
        )
        return [self.daily.format(date_part) for date_part in date_parts]

    def period(self) -> Column:
        """Extract the month (yyyyMM) from a monthly log's file name."""
        return F.substring(file_name(), self.monthly.index("{}") + 1, 6).try_cast("int")

    def file_day(self) -> Column:
        """Extract the date from a daily log's file name."""
        return date_from_digits(F.substring(file_name(), self.daily.index("{}") + 1, 8))


class Lines(NamedTuple):
    """All lines and each file's header line, as ``file_path``, ``line_no`` and ``line_text``."""

    rows: DataFrame
    headers: DataFrame


class SiteFiles(Protocol):
    """Interface for reading the CSV files of all sites."""

    names: FileNames

    def lines(self, patterns: list[str]) -> Lines:
        """Return the lines of the files whose names match ``patterns``.

        A pattern may contain `ANY_DIGIT`. Patterns that match no file are ignored.
        """


@dataclass(frozen=True)
class LineArchive:
    """Site files stored in a table, one row per line."""

    table: DataFrame
    names: FileNames = FileNames()

    def lines(self, patterns: list[str]) -> Lines:
        """Return the lines of the matching files. Line numbers do not have to start at 1.

        A first pass finds the range of header line numbers without reading the text, so the header
        scan can push down a filter that skips nearly all other lines.
        """
        lines_df = self.table.filter(_file_name_matches(patterns))
        header_keys_df = lines_df.groupBy("file_path").agg(
            F.min("line_no").alias("line_no")
        )
        min_header_no, max_header_no = header_keys_df.agg(
            F.min("line_no"), F.max("line_no")
        ).first()
        headers_df = lines_df.filter(
            F.col("line_no").between(min_header_no, max_header_no)
        )
        if min_header_no != max_header_no:
            headers_df = headers_df.join(
                header_keys_df, ["file_path", "line_no"], "left_semi"
            )
        return Lines(lines_df, headers_df)


@dataclass(frozen=True)
class SiteFolders:
    """Site files stored under ``<root>/<site>/``, or directly in ``root`` for the site ''.

    A large file may be delivered as a directory of the same name, with part files ordered by name.
    Hive-style partition directories are also supported: ``site=<site>/name=<name>``.
    """

    spark: SparkSession
    root: str
    names: FileNames = FileNames()

    def lines(self, patterns: list[str]) -> Lines:
        return assign_line_numbers(self._scan(self.spark.read, patterns))

    def watch(self, patterns: list[str]) -> DataFrame:
        """Stream matching files as they arrive. Pass each micro-batch to `assign_line_numbers`."""
        return self._scan(
            self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS), patterns
        )

    def _scan(self, reader, patterns: list[str]) -> DataFrame:
        glob_filter = "{" + ",".join([*patterns, f"{PART_FILE_PREFIX}*"]) + "}"
        text_df = reader.text(
            self.root, pathGlobFilter=glob_filter, recursiveFileLookup=True
        )
        return text_df.selectExpr(
            f"{self._file_path()} as file_path",
            "_metadata.file_name as piece",
            "_metadata.file_block_start as split",
            "value as line_text",
        ).filter(_file_name_matches(patterns))

    def _file_path(self) -> str:
        """Build the SQL expression for the ``<site>/<name>`` path of a scanned line."""
        root_depth = len(re.findall("/[^/]+", Folder(self.spark, self.root).uri()))
        root_or_part_regex = (
            f"^[^/]*(?:/+[^/]+){{{root_depth}}}|/{PART_FILE_PREFIX}[^/]*$"
        )
        relative_path = (
            f"regexp_replace(_metadata.file_path, '{root_or_part_regex}', '')"
        )
        path = _url_decode_sql(f"substring_index({relative_path}, '/', -2)")
        path_from_partitions = _url_decode_sql(
            f"replace(substring({path}, 6), '/name=', '/')"
        )
        return f"if(startswith({path}, 'site='), {path_from_partitions}, {path})"


def _url_decode_sql(path_expr: str) -> str:
    """Build a SQL expression that URL-decodes a path, preserving literal plus signs."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"


def assign_line_numbers(scan_df: DataFrame) -> Lines:
    """Assign each line its number within its file, even if the file spans multiple input splits.

    A first pass records each split's first line and line count. Later passes derive line numbers
    from that metadata, so the text is neither copied nor shuffled.
    """
    # Pin the minimum partition count so all passes get the same splits even if executors change.
    spark = scan_df.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)

    indexed_df = scan_df.withColumn(
        "tick", F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    )
    file_window = Window.partitionBy("file_path").orderBy("piece", "split")
    splits_df = summarize_splits(indexed_df)
    splits_df = splits_df.withColumn(
        "lines_before", F.sum("lines").over(file_window) - F.col("lines")
    )
    splits_df = materialize(splits_df, "csv-splits")

    position = F.col("tick") - F.col("first_tick") + 1
    line_no = F.when(
        position.between(1, F.col("lines")), F.col("lines_before") + position
    )
    file_changed_error = F.raise_error(
        F.concat("file_path", F.lit(" changed while it was being read"))
    )
    lines_df = look_up(indexed_df, splits_df.drop("first_text"), _SPLIT_KEY)
    headers_df = splits_df.filter("lines_before = 0")
    return Lines(
        lines_df.select(
            "file_path",
            line_no.otherwise(file_changed_error).alias("line_no"),
            "line_text",
        ),
        headers_df.selectExpr("file_path", "1L as line_no", "first_text as line_text"),
    )


def summarize_splits(indexed_df: DataFrame) -> DataFrame:
    """Return each split's line count and the row index (``tick``) and text of its first line."""
    # collect_set enables ObjectHashAggregate; otherwise min_by on a string would sort all lines.
    split = F.collect_set("split")[0].alias("split")
    return (
        indexed_df.groupBy("file_path", "piece", F.col("split").alias("start"))
        .agg(
            split,
            F.count("*").alias("lines"),
            F.min("tick").alias("first_tick"),
            F.min_by("line_text", "tick").alias("first_text"),
        )
        .drop("start")
    )
