"""Tests that CSV files on disk yield the same lines and rows as the line archive."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from platterwatch.operators.readings import filter_valid_rows
from platterwatch.plans import labels, labels_sql
from platterwatch.settings import DayRange
from platterwatch.sources import csv_parsing
from platterwatch.sources.csv_files import (
    FileNames,
    LineArchive,
    SiteFolders,
    summarize_splits,
)
from platterwatch.sources.fleet import CsvFleet
from tests import toy_fleet
from tests.comparing import assert_same_rows, run_sql
from tests.frames import day, values


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("delivered")
    toy_fleet.write_site_folders(
        base_dir / "sites", toy_fleet.generate_tables()["csv_lines"]
    )
    return str(base_dir)


def test_line_numbers_are_preserved_across_file_splits(
    spark, fleet, data_dir, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = csv_parsing.read_all_log_lines(SiteFolders(spark, f"{data_dir}/sites"))
    for actual, expected in zip(
        lines, csv_parsing.read_all_log_lines(fleet.site_files)
    ):
        assert_same_rows(actual, expected)


def test_counts_lines_without_python_udf_or_sort(spark, capsys):
    split_exprs = [
        "string(id div 60) as file_path",
        "'' as piece",
        "id div 40 as split",
    ]
    lines_df = spark.range(100).selectExpr(
        *split_exprs, "string(id) as line_text", "id as tick"
    )
    splits_df = summarize_splits(lines_df)
    splits_df.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan and "Arrow" not in plan
    assert values(splits_df, "file_path", "split", "lines", "first_text") == [
        ("0", 0, 40, "0"),
        ("0", 1, 20, "40"),
        ("1", 1, 20, "60"),
        ("1", 2, 20, "80"),
    ]


def test_reads_lines_lazily_and_raises_if_file_changes(spark, tmp_path):
    (tmp_path / "first_use.csv").write_text("a\nb c\n")
    lines_df = SiteFolders(spark, str(tmp_path)).lines(["first_use.csv"]).rows
    assert lines_df.collect() == [
        ("/first_use.csv", 1, "a"),
        ("/first_use.csv", 2, "b c"),
    ]
    (tmp_path / "first_use.csv").write_text("a\nb\nc\n")
    with pytest.raises(Exception, match="changed while it was being read"):
        lines_df.collect()


def test_staging_from_site_folders(spark, data_dir, toy_dir):
    expected = run_sql(labels_sql.STAGE_MONTHS_FROM_CSV, toy_dir)
    assert_same_rows(labels.stage_months_from_csv(spark, data_dir), expected)


def test_lowest_numbered_line_is_header(fleet):
    lines = csv_parsing.read_all_log_lines(fleet.site_files)
    offset = 3 * F.length("file_path") - 80
    archive = LineArchive(lines.rows.withColumn("line_no", F.col("line_no") + offset))
    renumbered = csv_parsing.read_all_log_lines(archive)
    actual, expected = map(csv_parsing.check_log_lines, (renumbered, lines))
    assert_same_rows(actual.withColumn("line_no", F.col("line_no") - offset), expected)
    assert_same_rows(*map(csv_parsing.describe_layouts, (renumbered, lines)))


def test_skips_missing_files(spark, data_dir):
    fleet = CsvFleet(SiteFolders(spark, f"{data_dir}/sites/main"))
    daily_df = fleet.daily_rows(DayRange(day("08-20"), day("08-20")).with_lookback())
    file_days = values(daily_df.select("file_day").distinct(), "file_day")
    assert file_days == [(day(dt),) for dt in ("08-16", "08-17", "08-19", "08-20")]
    assert fleet.monthly_rows([201701]).isEmpty()


def test_supports_custom_file_names_gzip_and_crlf(spark, tmp_path):
    text = "\ufeffdt,smart_5raw,serial_number,model,manufacturer\r\n20180501,3,disk_1,2,A\r\n"
    (tmp_path / "fleet-201805.log.gz").write_bytes(gzip.compress(text.encode()))
    fleet = CsvFleet(
        SiteFolders(spark, str(tmp_path), FileNames(monthly="fleet-{}.log.gz"))
    )
    valid_df = filter_valid_rows(fleet.monthly_rows())
    actual = values(
        valid_df, "period", "manufacturer", "dt", "smart_5raw", "smart_9raw"
    )
    assert actual == [(201805, "A", day("05-01"), 3.0, None)]
