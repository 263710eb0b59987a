"""Tests for table storage, scratch space and exports."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platterwatch.operators.bounded import collect_bounded
from platterwatch.sources import scratch
from platterwatch.sources.filesystem import Folder
from platterwatch.sources.tables import PartitionedTable, RevisionLog, SnapshotTable
from tests.frames import daily_rows, day, values


def make_partition_rows(spark, keys, text):
    return spark.range(1).select(
        F.explode(F.lit(keys)).alias("part"), F.lit(text).alias("text")
    )


def test_partitions_can_be_overwritten_or_emptied_individually(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "part")
    table.replace(make_partition_rows(spark, [1, 2, 3], "old"), step=1)
    original_df = table.read()
    table.replace(make_partition_rows(spark, [2], "new"), keys=[2, 3])

    assert values(table.read(), "part", "text") == [(1, "old"), (2, "new")]
    assert values(table.read([3, 4]), "part", "text") == []
    assert all("part=2" in path for path in table.read([2]).inputFiles())
    assert table.missing([1, 3, 4]) == [4]
    assert table.note("step") == 1
    assert values(original_df, "text") == [("old",)] * 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "part")
    table.replace(make_partition_rows(spark, [1], "old"))
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "int(id) as part", "if(id = 3, raise_error('disk full'), 'new') as text"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert values(table.read(), "part", "text") == [(1, "old")]


def test_snapshot_can_be_overwritten_with_data_derived_from_itself(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    superseded = [str(folder) for folder in tmp_path.glob("write=*")]
    table.replace(table.read().selectExpr("id * 2 as id"))
    assert values(table.read(), "id") == [(0,), (2,), (4,)]
    assert RevisionLog(spark, str(tmp_path)).unused_folders() == superseded


def test_only_transient_scratch_is_removed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_CONF, str(tmp_path))
    persistent_df = scratch.materialize(session.range(3), "lasting")
    with scratch.transient_scratch(session):
        scratch.materialize(persistent_df, "passing")
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["lasting"]
    assert persistent_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 4 ids"):
        collect_bounded(spark.range(5), 4, "ids")


def test_latest_revision_lookup_uses_few_existence_checks(spark, tmp_path):
    writer = RevisionLog(spark, str(tmp_path))
    for number in range(100):
        writer.publish({"number": number})
    with patch.object(Folder, "has", autospec=True, side_effect=Folder.has) as mock_has:
        assert RevisionLog(spark, str(tmp_path)).latest() == {"number": 99}
    assert mock_has.call_count < 25
