"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platterwatch.sources.scratch import new_folder, transient_scratch, write_and_read

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bloom filter sizing: values per 64-bit mask, and a cap that keeps it small enough to broadcast.
_BLOOM_VALUES_PER_MASK = 4
_BLOOM_MAX_MASKS = 2**20


def well_formed_text(column: str = "text") -> Column:
    """Return the column as a valid UTF-8 string, with nulls replaced by the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def utf8_bytes(column: str = "text") -> Column:
    """Return `well_formed_text` cast to binary."""
    return well_formed_text(column).cast("binary")


def document_key() -> Column:
    """Return a document join key that works even when ``doc_id`` is null or duplicated.

    The digest is nullable to match the schema of a materialized key. Otherwise joining the two
    would require a cast, after which Spark no longer knows the rows are partitioned by the key.
    """
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("digest")
    )


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `pack_row`, adding or replacing ``result_cols`` by name."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def materialize(rows: DataFrame, purpose: str, plain: bool = False) -> DataFrame:
    """Write ``rows`` to a shared scratch table, read it back, and clean up the shuffle files.

    Spark would otherwise keep them until garbage collection, so they would accumulate on disk.
    """
    return materialize_to(rows, new_folder(rows.sparkSession, purpose), plain)


def materialize_with_cleanup(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    purpose: str,
    plain: bool = False,
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    folder = new_folder(spark, purpose)
    with transient_scratch(spark):
        return materialize_to(build_df(), folder, plain)


def materialize_to(rows: DataFrame, folder: str, plain: bool = False) -> DataFrame:
    """Materialize ``rows`` into a given `new_folder`, which may outlive a `transient_scratch`."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_read(rows, folder, plain=plain)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def recurring(
    rows: DataFrame, key: str, *aggs: Column, weight: str | None = None
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, adding ``occurrences`` and ``aggs``.

    Counts are partially aggregated before the shuffle and then materialized, which lets adaptive
    query execution split the join on a skewed key. ``rows`` is read twice.
    """
    occurrences = F.sum(weight) if weight else F.count("*")
    counts = rows.groupBy(key).agg(occurrences.alias("occurrences"), *aggs)
    return rows.join(materialize(counts.filter("occurrences > 1"), "recurring"), key)


def bloom_prefilter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key`` is in the materialized ``lookup_df``, plus false positives.

    Uses a Bloom filter of bounded size, so a later join avoids shuffling most non-matching rows.
    """
    n_masks = min(lookup_df.count() // _BLOOM_VALUES_PER_MASK + 1, _BLOOM_MAX_MASKS)
    slot = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {n_masks})")
    bit = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bloom_df = lookup_df.groupBy(slot.alias("sieve_slot")).agg(
        F.bit_or(bit).alias("sieve_mask")
    )
    might_contain = (slot == F.col("sieve_slot")) & (
        bit.bitwiseAND(F.col("sieve_mask")) != 0
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def bloom_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join ``rows`` to a selective materialized table, applying `bloom_prefilter` first."""
    return bloom_prefilter(rows, lookup_df, key).join(lookup_df, key)


def join_positions(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row of ``texts`` per ``key`` in ``positions``, with its positions as an array."""
    position = F.struct(*[name for name in positions.columns if name != "key"])
    positions_by_key = positions.groupBy("key").agg(
        F.collect_set(position).alias("places")
    )
    return texts.join(positions_by_key, "key").dropDuplicates(["key"])


def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent half-open [``start``, ``end``) spans within each group."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = F.when(
        prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
    )
    return (
        spans.withColumn("opening", island_start)
        .select(*group_cols, F.max("opening").over(window).alias("start"), "end")
        .groupBy(*group_cols, "start")
        .agg(F.max("end").alias("end"))
    )


def total_span_length(spans: str) -> Column:
    """Sum the lengths of the spans in an array column."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
