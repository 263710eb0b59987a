"""Curation jobs that each write one table: column pruning, quarantine and Tomek link removal."""

from pyspark.sql import DataFrame

from platterwatch.operators.bounded import collect_bounded
from platterwatch.operators.profiling import column_profile
from platterwatch.operators.readings import find_columns_containing
from platterwatch.operators.resampling import tomek_links, without_linked_healthy
from platterwatch.sources.csv_parsing import rejected_lines
from platterwatch.sources.scratch import materialize
from platterwatch.sources.tables import SnapshotTable


def prune_columns(
    logs: DataFrame, into: SnapshotTable, substring: str = "smart"
) -> DataFrame:
    """Write the logs without empty or constant SMART columns, and return the full column profile."""
    columns = find_columns_containing(logs, substring)
    profile = materialize(column_profile(logs, columns), "column-profile")
    columns_to_drop = collect_bounded(
        profile.filter("not kept"), len(columns), "columns"
    )
    into.replace(logs.drop(*[row.column_name for row in columns_to_drop]))
    return profile


def quarantine_lines(validated_df: DataFrame, into: SnapshotTable) -> DataFrame:
    """Write and return the CSV lines that failed validation, without parsing attribute values."""
    into.replace(rejected_lines(validated_df))
    return into.read()


def remove_borderline_negatives(
    labelled_df: DataFrame, into: SnapshotTable, tolerance: float = 0.0
) -> DataFrame:
    """Write the labelled rows without the negative sample of each Tomek link; return the links."""
    links = tomek_links(labelled_df, tolerance=tolerance)
    into.replace(without_linked_healthy(labelled_df, links))
    return links
