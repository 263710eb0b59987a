"""Tests that ingestion preserves unknown columns regardless of file layout."""

from platterwatch.jobs.log_archive import LogArchive
from platterwatch.sources.csv_files import SiteFolders
from platterwatch.sources.csv_parsing import read_all_log_lines
from tests.frames import values


def test_ingests_new_columns_without_rewriting_existing_rows(spark, tmp_path):
    archive = LogArchive(spark, f"{tmp_path}/archive")

    def write_and_ingest(site: str, *lines: str) -> set:
        (tmp_path / "sites" / site).mkdir(parents=True, exist_ok=True)
        (tmp_path / "sites" / site / "smart_log_20180820.csv").write_text(
            "\n".join(lines)
        )
        archive.load(read_all_log_lines(SiteFolders(spark, f"{tmp_path}/sites")))
        return set(archive.rows().inputFiles())

    # The malformed line is synthetic test data.
    north_lines = [
        "manufacturer,model,serial_number,dt,rack,smart_5raw",
        "A,1,x,20180820,1e1,3",
        "A,1",
    ]
    initial_files = write_and_ingest("north", *north_lines)
    assert write_and_ingest("north", *north_lines) == initial_files
    south_lines = [
        "Rack,dt,,a.b,serial_number,model,manufacturer,rack",
        "n/a,20180820,5,,y,1,A,7",
    ]
    assert write_and_ingest("south", *south_lines) > initial_files

    assert values(
        archive.unlisted_values(), "serial_number", "column_name", "value_text"
    ) == [
        ("x", "rack", "1e1"),
        ("y", "", "5"),
        ("y", "Rack", "n/a"),
        ("y", "rack", "7"),
    ]
    df = archive.rows(promoted=["rack", "a.b"])
    assert values(df, "site", "smart_5raw", "rack", "`a.b`") == [
        ("north", 3.0, 10.0, None),
        ("south", None, 7.0, None),
    ]
    assert values(archive.quarantine(), "line_no", "reason") == [(3, "width")]
