"""Parse the lines of CSV files with differing headers into typed rows.

Lines are split on every comma, with no quote handling or trimming, and columns are matched by exact
header name. Each header is resolved to field positions once and joined to the lines of its file.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.functions.columns import with_optimizer_barrier
from platterwatch.functions.dates import date_from_dashed, date_from_digits
from platterwatch.functions.identity import has_complete_key, parse_unsigned_int
from platterwatch.operators.joins import look_up
from platterwatch.operators.readings import filter_invalid_rows
from platterwatch.schema import ATTRIBUTES, DISK, DISK_DAY_KEY, LOG_COLUMNS
from platterwatch.sources.csv_files import (
    FileNames,
    Lines,
    SiteFiles,
    file_name,
    site_name,
)

# Name of the date column for each kind of side file.
SIDE_FILE_DATE_COLUMNS = {
    "fault_log": "fault_time",
    "first_use": "dt_first",
    "last_seen": "dt_last",
}

# Stricter than a cast, which also accepts whitespace padding, 'NaN', '12d' and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def _parse_headers(lines: Lines) -> DataFrame:
    """Return each file's header line number (``header_no``) and column ``names``."""
    names_expr = "split(line_text, ',') as names"
    return lines.headers.selectExpr("file_path", "line_no as header_no", names_expr)


def _align_fields_to_header(
    lines: Lines,
    columns: Sequence[str],
    file_columns: dict[str, Column],
    unlisted: bool = False,
) -> DataFrame:
    """Return the data lines with a ``full_width`` flag and ``fields`` ordered as in ``columns``.

    Fields that are empty or missing from the header are null. ``file_columns`` are derived from
    ``file_path`` once per file. If ``unlisted`` is set, a map column of that name holds all other
    non-empty fields, keyed by column name.
    """

    def find_positions(column_names: Column) -> Column:
        return F.transform(
            column_names, lambda name: F.array_position("names", name).cast("int") - 1
        )

    layout_columns = {
        "width": F.size("names"),
        "positions": find_positions(F.lit(list(columns))),
    }
    extra_exprs = []
    if unlisted:
        extra_names = F.array_except("names", F.lit(list(columns)))
        layout_columns |= {
            "other_names": extra_names,
            "other_positions": find_positions(extra_names),
        }
        values_expr = "transform(other_positions, at -> get(delivered, at))"
        non_empty_expr = f"map_filter(map_from_arrays(other_names, {values_expr}), (name, text) -> text != '')"
        extra_exprs = [f"{non_empty_expr} as unlisted"]
    layouts_df = _parse_headers(lines).withColumns(layout_columns | file_columns)
    return (
        look_up(lines.rows, layouts_df.drop("names"), ["file_path"], "inner")
        .filter("line_no > header_no")
        .withColumn("delivered", with_optimizer_barrier(F.split("line_text", ",")))
        .selectExpr(
            *file_columns,
            "file_path",
            "line_no",
            "line_text",
            "size(delivered) = width as full_width",
            *extra_exprs,
            "explode(array(transform(positions, at -> nullif(get(delivered, at), '')))) as fields",
        )
    )


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def parse_finite_decimal(text: Column) -> Column:
    """Parse a double with optional sign, fraction and exponent; null if invalid or on overflow."""
    return _finite_or_null(_parse_decimal(text))


def _parse_finite_decimals(fields: Column) -> Column:
    return F.transform(F.transform(fields, _parse_decimal), _finite_or_null)


def check_log_lines(lines: Lines, **file_columns: Column) -> DataFrame:
    """Parse and validate log files into one typed row per non-empty data line, with its source.

    ``reason`` is the first failed check ('width', 'key' or 'date'), or null for a valid line. Only
    rejected lines keep their ``line_text``. An invalid attribute becomes null and does not cause
    the line to be rejected.
    """
    return _parse_and_validate_lines(lines, file_columns, unlisted=False)


def validate_lines_with_unlisted_fields(lines: Lines) -> DataFrame:
    """Like `check_log_lines`, but keep extra non-empty fields unparsed in the ``unlisted`` map."""
    return _parse_and_validate_lines(lines, {}, unlisted=True)


def _parse_and_validate_lines(
    lines: Lines, file_columns: dict[str, Column], unlisted: bool
) -> DataFrame:
    file_columns = {"site": site_name(), **file_columns}
    fields = F.col("fields")
    typed_df = (
        _align_fields_to_header(lines, LOG_COLUMNS, file_columns, unlisted)
        .filter("line_text != ''")
        .withColumns(
            {
                "manufacturer": fields[0],
                "model": parse_unsigned_int(fields[1]),
                "serial_number": fields[2],
                "dt": date_from_digits(fields[3]),
                "values": _parse_finite_decimals(
                    F.slice(fields, len(DISK_DAY_KEY) + 1, len(ATTRIBUTES))
                ),
            }
        )
    )
    reason = (
        F.when(~F.col("full_width"), "width")
        .when(~has_complete_key(), "key")
        .when(F.isnull("dt"), "date")
    )
    return typed_df.withColumn("reason", with_optimizer_barrier(reason)).selectExpr(
        *file_columns,
        *DISK_DAY_KEY,
        *[f"values[{position}] as {name}" for position, name in enumerate(ATTRIBUTES)],
        "file_path",
        "line_no",
        "reason",
        "if(reason is null, null, line_text) as line_text",
        *(["unlisted"] if unlisted else []),
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source and rejection reason."""
    return filter_invalid_rows(validated_df).select(
        "file_path", "line_no", "reason", "line_text"
    )


def validate_monthly_logs(
    files: SiteFiles, periods: Iterable[int] | None = None
) -> DataFrame:
    """Validate the logs for the given months (default: all), adding ``site`` and ``period``."""
    return check_log_lines(
        files.lines(files.names.of_months(periods)), period=files.names.period()
    )


def validate_daily_logs(
    files: SiteFiles, days: Iterable[date] | None = None
) -> DataFrame:
    """Validate the logs for the given days (default: all), adding ``site`` and ``file_day``."""
    return check_log_lines(
        files.lines(files.names.of_days(days)), file_day=files.names.file_day()
    )


def read_all_log_lines(files: SiteFiles) -> Lines:
    return files.lines(files.names.of_months() + files.names.of_days())


def describe_layouts(lines: Lines) -> DataFrame:
    """Report each log file's missing required columns, unused column count and size."""
    line_counts_df = lines.rows.groupBy("file_path").agg(
        F.expr("count_if(line_text != '') as filled_lines")
    )
    files_df = _parse_headers(lines).join(line_counts_df, "file_path")
    missing_columns = F.array_except(F.lit(sorted(LOG_COLUMNS)), "names")
    return files_df.select(
        "file_path",
        F.size("names").alias("column_count"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.size(F.filter("names", lambda name: ~name.isin(LOG_COLUMNS))).alias(
            "unused_columns"
        ),
        F.expr("filled_lines - int(names != array('')) as data_lines"),
        (~F.arrays_overlap(missing_columns, F.lit(DISK_DAY_KEY))).alias("loadable"),
    )


def _side_file_kind(patterns: FileNames) -> Column:
    return F.coalesce(
        *[
            F.when(file_name() == getattr(patterns, kind), kind)
            for kind in SIDE_FILE_DATE_COLUMNS
        ]
    )


def read_side_files(
    files: SiteFiles, kinds: Iterable[str] = tuple(SIDE_FILE_DATE_COLUMNS)
) -> DataFrame:
    """Parse the manually maintained side files into typed rows with line numbers.

    Lines whose field count differs from the header's are dropped. ``listed_date`` is the fault,
    first-use or last-seen date, depending on ``kind``. Unparseable fields are null, and
    ``is_valid`` is true when the disk key is complete and the date is present.
    """
    columns = [*DISK, "tag", *SIDE_FILE_DATE_COLUMNS.values()]
    fields = {name: F.col("fields")[position] for position, name in enumerate(columns)}
    kind_col = F.col("kind")
    raw_date = F.coalesce(
        *[
            F.when(kind_col == kind, fields[name])
            for kind, name in SIDE_FILE_DATE_COLUMNS.items()
        ]
    )
    lines = files.lines([getattr(files.names, kind) for kind in kinds])
    return (
        _align_fields_to_header(
            lines, columns, {"site": site_name(), "kind": _side_file_kind(files.names)}
        )
        .filter("full_width")
        .select(
            "site",
            "kind",
            "line_no",
            fields["manufacturer"].alias("manufacturer"),
            parse_unsigned_int(fields["model"]).alias("model"),
            fields["serial_number"].alias("serial_number"),
            date_from_dashed(raw_date).alias("listed_date"),
            F.when(kind_col == "fault_log", parse_unsigned_int(fields["tag"], 9))
            .cast("int")
            .alias("tag"),
        )
        .withColumn("is_valid", has_complete_key() & F.isnotnull("listed_date"))
    )


def select_side_table(side_files_df: DataFrame, kind: str) -> DataFrame:
    """Select one ``kind`` from the output of `read_side_files`.

    Restores the original date column name and renames ``line_no`` to ``seq``.
    """
    renames = {"listed_date": SIDE_FILE_DATE_COLUMNS[kind], "line_no": "seq"}
    return (
        side_files_df.filter(F.col("kind") == kind)
        .withColumnsRenamed(renames)
        .drop("kind", "is_valid")
    )
