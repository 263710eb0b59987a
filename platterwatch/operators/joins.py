"""Skew-tolerant joins of raw rows, which may have hot keys, to a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20

# Number of most frequent keys considered for salting. No other key can hold over 1/500 of the rows.
FREQUENT_KEYS = 500

_ROW_BYTES = 48
_FIELD_BYTES = 16


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether the size is within the broadcast limit and the session allows broadcasts."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and size_in_bytes <= MAX_BROADCAST_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `look_up` would broadcast the table. Scans it once to estimate its size."""
    return can_broadcast(df.sparkSession, _estimate_size_in_bytes(df))


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, broadcasting it if it is small and salting the keys otherwise.

    A plain join neither broadcasts nor handles skew reliably. The planner overestimates the size of
    anything filtered or aggregated from a large table, and adaptive query execution does not split
    a hot key when the lookup table is itself an aggregate.
    """
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(rows, lookup_df, keys, how)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a table of scalars and scalar arrays, erring on the high side."""
    row_size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_size += F.zeroifnull(F.octet_length(name))
        elif dtype == "array<string>":
            row_size += F.zeroifnull(
                F.octet_length(F.array_join(name, " " * _FIELD_BYTES))
            )
        elif dtype.startswith("array"):
            row_size += 8 * F.zeroifnull(F.array_size(name))
    return df.agg(F.zeroifnull(F.sum(row_size))).first()[0]


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt each hot key in proportion to its row count, and replicate its lookup rows per salt.

    A top-k sketch finds the hot keys in one pass over the key columns. The salt is derived from the
    input partition ID, which spreads even identical rows and is stable across task retries.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys]
    )
    top_k_agg = F.call_function("approx_top_k", key_hash, F.lit(FREQUENT_KEYS))
    total_rows, top_keys = rows.agg(F.count("*"), top_k_agg).first()
    hot_key_cases = [
        F.when(key_hash == hot_hash, math.ceil(count * num_partitions / total_rows))
        for hot_hash, count in top_keys
        if count * num_partitions > total_rows
    ]
    num_salts = F.coalesce(*hot_key_cases, F.lit(1))
    replicated_df = lookup_df.withColumn(
        "key_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = rows.withColumn("key_salt", F.spark_partition_id() % num_salts)
    return salted_df.join(replicated_df, [*keys, "key_salt"], how).drop("key_salt")
