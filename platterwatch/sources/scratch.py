"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_transient_folders: ContextVar[list[str] | None] = ContextVar(
    "transient_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made Spark's checkpoint folder if it has none.

    Only a session that runs in a single process may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="platterwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_mounted_folder(spark: SparkSession) -> str | None:
    """Return the shared directory as a local path, or None if it is not locally accessible."""
    path = spark._jvm.org.apache.hadoop.fs.Path(get_shared_folder(spark))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and fs.mkdirs(path) else None


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _transient_folders.get()) is not None:
        tracked_folders.append(path)
    return path


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by `new_folder` inside the block.

    This prevents loops and streaming jobs from accumulating intermediate tables. DataFrames
    materialized inside the block must not be used after it exits.
    """
    tracked_folders: list[str] = []
    token = _transient_folders.set(tracked_folders)
    try:
        yield
    finally:
        _transient_folders.reset(token)
        for folder in tracked_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), plain: bool = False
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    ``plain`` disables dictionary encoding, which only adds overhead for high-cardinality data.
    """
    writer = df.write.option("parquet.enable.dictionary", False) if plain else df.write
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once and store it as a Parquet table in the shared directory.

    This truncates lineage like a checkpoint, and also enables column pruning and size estimates
    for join planning.
    """
    return write_and_read(df, new_folder(df.sparkSession, prefix), partition_by)
