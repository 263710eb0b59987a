"""End-to-end tests for the command-line interface."""

import pytest

from platterwatch.cli import main
from platterwatch.plans.labels_sql import FIRST_FAULT_PER_DISK
from tests.comparing import assert_same_rows, run_sql
from tests.frames import daily_rows, day, table, values


def test_history_shows_stored_disk(spark, toy_dir, tmp_path, capsys):
    main(["store", "--data", toy_dir, "--state", str(tmp_path), "--day", "2018-08-21"])
    main(["history", "--state", str(tmp_path), "A", "1", "disk_100"])
    assert "disk_100" in capsys.readouterr().out


def test_listen_detects_silent_disks_in_site_csv_files(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "in/north").mkdir(parents=True)
    for file_date, serial in (("20180820", "disk_gone"), ("20180825", "disk_here")):
        text = f"serial_number,model,manufacturer\n{serial},1,A\n"
        (tmp_path / f"in/north/day-{file_date}.csv").write_text(text)
    path_args = ["--state", str(tmp_path), "--landing", f"{tmp_path}/in"]
    main(["listen", *path_args, "--sites", "--daily-name", "day-{}.csv"])
    stdout = capsys.readouterr().out
    assert "disk_gone" in stdout and "north" in stdout and "disk_here" not in stdout


def test_runs_query_by_name(spark, toy_dir, tmp_path):
    main(
        ["query", "first_fault_per_disk", "--data", toy_dir, "--out", f"{tmp_path}/out"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_sql(FIRST_FAULT_PER_DISK, toy_dir)
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "backfill_voted_alerts" in capsys.readouterr().out
