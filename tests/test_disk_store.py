"""Tests for the bucketed disk history store: incremental loads and shuffle avoidance."""

import pytest
from pyspark.sql import functions as F

from platterwatch.jobs.disk_store import DiskStore
from platterwatch.operators.readings import validate_rows
from platterwatch.plans import common_sql as sql
from platterwatch.plans.telemetry_sql import DISK_HEALTH_RECORDS, NON_FUTURE_ROWS
from platterwatch.sources.fleet import ParquetFleet, load_full_history
from tests.comparing import assert_same_rows, run_sql
from tests.frames import X, DISK_Y, day, logged, plan_text, table, values
from tests.stopping import fail_before_publish


@pytest.fixture(scope="module")
def root(spark, toy_dir, tmp_path_factory) -> str:
    """Path to a store with duplicates and conflicts across batches, one retried after a failure."""
    store_dir = str(tmp_path_factory.mktemp("disks") / "it's a store")
    fleet = ParquetFleet(spark, toy_dir)
    store = DiskStore(spark, store_dir, buckets=5)
    in_first_batch = F.xxhash64("smart_9raw", "smart_241raw", "smart_1raw") % 2 == 0
    with fail_before_publish("rejected"):
        store.add(load_full_history(fleet).filter(in_first_batch), fleet.first_use)
    for batch_filter in (in_first_batch, ~in_first_batch):
        store.add(load_full_history(fleet).filter(batch_filter), fleet.first_use)
    return store_dir


def test_new_session_reads_records_without_existing_catalog_tables(
    spark, root, toy_dir
):
    for catalog_table in spark.catalog.listTables(pattern="platterwatch_*"):
        spark.sql(f"drop table {catalog_table.name}")
    records = DiskStore(spark.newSession(), root).health_records()
    assert_same_rows(records, run_sql(DISK_HEALTH_RECORDS, toy_dir))


def test_slopes_and_ages_match_reference_sql(spark, root, toy_dir):
    expected_sql = f"""SELECT * EXCLUDE (dt_first), (dt - dt_first)::INT AS days
                   FROM {sql.with_slopes(NON_FUTURE_ROWS)}
                   LEFT JOIN {sql.FIRST_USE} USING ({sql.DISK_KEY})"""
    assert_same_rows(DiskStore(spark, root).trends(), run_sql(expected_sql, toy_dir))


def test_deduplication_slopes_and_registry_join_avoid_shuffle(spark, root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = DiskStore(spark, root)
    for plan in map(plan_text, (store.trends(), store.health_records())):
        assert "Window" in plan and "SortMergeJoin" in plan
        assert "Exchange" not in plan


def test_changes_and_slopes_share_single_sort(spark, root):
    plan_lines = plan_text(DiskStore(spark, root).health_records()).splitlines()
    assert sum("Sort [serial_number" in line for line in plan_lines) == 1


def test_single_disk_lookup_prunes_to_one_bucket(spark, root, toy_dir):
    history = DiskStore(spark, root).history("A", 1, "disk_7 ")
    assert "SelectedBucketsCount: 1 out of 5" in plan_text(history)
    expected_sql = (
        f"FROM {sql.readings(NON_FUTURE_ROWS)} WHERE serial_number = 'disk_7 '"
    )
    assert_same_rows(history, run_sql(expected_sql, toy_dir))


def test_compaction_preserves_conflicts_across_batches(spark, tmp_path):
    store = DiskStore(spark, str(tmp_path), buckets=2)

    def add_batch(*rows):
        validated_df = validate_rows(
            table(spark, "smart_daily", list(rows)), keep=["file_day"]
        )
        store.add(validated_df, table(spark, "first_use", []))

    add_batch(logged(X, day("08-20"), smart_5raw=1.0), logged(DISK_Y, day("08-20")))
    assert len(values(store.readings(), "serial_number")) == 2
    add_batch(
        logged(X, day("08-20"), smart_5raw=2.0),
        logged(DISK_Y, day("08-22"), file_day=day("08-21")),
    )
    store.compact()
    assert values(store.readings(), "serial_number", "dt") == [("disk_2", day("08-20"))]
    reasons = values(store.set_aside(), "serial_number", "reason")
    assert reasons == [("disk_1", "conflict"), ("disk_2", "future")]
