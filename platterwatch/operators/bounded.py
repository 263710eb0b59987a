"""Helpers to create and collect inherently small DataFrames, such as a calendar."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise rather than truncate if there are over ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}, found more")
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid the Python tasks that a list needs."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    columns = dict(zip(struct_type.names, zip(*rows, strict=True), strict=True))
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
