"""Remove long duplicate byte substrings by merging Burrows-Wheeler transforms (BWTs).

The BWTs of a whole corpus are too large to merge in one task, so suffixes are first partitioned
into independent buckets. A window's *anchor* is its minimizer, the minimum hash of the shorter
substrings it contains, so equal windows have equal anchors. Consecutive windows with the same
anchor form a *chunk*, identified by the ``piece`` column.

1. Chunks with a unique anchor cannot contain duplicates and are filtered out.
2. The rest are bucketed by anchor and sharded within each bucket. A BWT is built for each shard.
3. The BWTs of each bucket are merged to find its repeated spans.

A skewed anchor, with too many distinct chunks for one bucket, is split recursively: its chunks are
searched as separate documents, with anchors that cover more of the window, and eventually all of it.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from platterwatch.llm import bwt
from platterwatch.llm.batches import flat_map_rows, make_row_udf
from platterwatch.llm.frames import (
    document_key,
    merge_spans,
    pack_row,
    recurring,
    materialize,
    unpack_row,
    utf8_bytes,
    join_positions,
)
from platterwatch.llm.windows import changes, window_hashes, window_minima

_CHUNK_SCHEMA = "struct<anchor: long, digest: long>"
_CHUNK_INFO_SCHEMA = f"struct<piece: {_CHUNK_SCHEMA}, size: int, copies: long>"
_SHARD_SCHEMA = f"bucket long, transform binary, pieces array<{_CHUNK_INFO_SCHEMA}>"

# Adaptive query execution would size the merge tasks by input bytes, which underestimates the work.
_BUCKETS_PER_TASK = 32


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for the duplicate substring search.

    ``min_bytes`` is the minimum length of a repeat; the other settings only affect partitioning.
    Each anchor is chosen from at most ``anchor_choices`` substrings of its window. A task merges
    about ``bucket_bytes`` bytes from ``shards`` BWTs, using roughly 150 bytes of memory per byte.
    """

    min_bytes: int = 400
    anchor_choices: int = 256
    bucket_bytes: int = 2**18
    shards: int = 2

    def cut(self, body: bytes) -> tuple[np.ndarray, ...]:
        """Split a text into chunks and return their starts, ends, anchors and digests.

        A chunk also ends when the first occurrence of its anchor leaves the window. Each of its
        windows therefore has that occurrence at a different offset, so no two can be equal, even in
        periodic text.
        """
        n_candidates = min(self.anchor_choices, math.ceil(self.min_bytes * 2 / 3))
        hashes = window_hashes(
            np.frombuffer(body, np.uint8), self.min_bytes - n_candidates + 1
        )
        anchors = window_minima(hashes, n_candidates)
        is_start = changes(anchors)
        is_start[1:] |= (hashes[: len(anchors)] == anchors)[:-1]
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(np.roll(is_start, -1)) + self.min_bytes
        digests = [
            xxh3_64_intdigest(body[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return (
            starts,
            ends,
            anchors[starts],
            np.array(digests, np.uint64).view(np.int64),
        )

    def finer(self) -> "RepeatSearch":
        return replace(self, anchor_choices=max(1, self.anchor_choices // 16))


def remove_repeats(docs: DataFrame, search: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Remove every byte covered by a substring of ``search.min_bytes`` that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Adds ``removed``, the maximal spans as ``start`` and exclusive ``end``
    byte offsets, and ``kept``, the remaining bytes. ``text`` is replaced with those bytes decoded,
    dropping any partial UTF-8 characters.

    Null texts are treated as empty, and long texts are never truncated. A duplicate row counts as
    another occurrence of its text, and ids may be null. Empty input produces empty output. Other
    columns pass through unchanged.
    """
    texts = docs.select(
        document_key().alias("key"),
        utf8_bytes().alias("body"),
        F.lit(1).alias("copies"),
    )
    spans_by_key = _find_repeated_spans(texts, search).groupBy("key")
    removed = spans_by_key.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    remaining_text_udf = make_row_udf(
        _build_remaining_text, "struct<kept: binary, text: string>"
    )
    rows = (
        pack_row(docs, key=document_key())
        .join(materialize(removed, "repeats"), "key", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
    )
    body = utf8_bytes("row.text")
    rows = rows.withColumn(
        "left", remaining_text_udf(F.when(F.size("removed") > 0, body), "removed")
    )
    return unpack_row(
        rows,
        text=F.coalesce("left.text", body.cast("string")),
        kept=F.coalesce("left.kept", body),
        removed=F.col("removed"),
    )


def _build_remaining_text(body: bytes | None, removed: list[dict]) -> dict | None:
    if not removed:
        return None
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), len(body)]
    remaining = b"".join(
        body[start:end] for start, end in zip(starts, ends, strict=True)
    )
    return {"kept": remaining, "text": remaining.decode(errors="ignore")}


def _find_repeated_spans(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of repeated spans, counting each text ``copies`` times."""
    chunk_spans = flat_map_rows(
        texts, search.cut, ["body"], "start long, end long, anchor long, digest long"
    )
    candidates = recurring(materialize(chunk_spans, "cuts"), "anchor", weight="copies")
    chunk_id = F.struct("anchor", "digest").alias("piece")
    candidates = materialize(
        candidates.select(chunk_id, "key", "start", "end", "copies"), "shared-cuts"
    )

    chunks = _deduplicate_chunks(texts, candidates)
    is_skewed = F.lit(search.anchor_choices > 1) & (
        F.col("anchor_bytes") > search.bucket_bytes
    )
    spans = _merge_shards_by_bucket(chunks.filter(~is_skewed), search)
    if not chunks.filter(is_skewed).isEmpty():
        skewed_texts = chunks.filter(is_skewed).select(
            F.col("piece").alias("key"), "body", "copies"
        )
        spans = spans.union(_find_repeated_spans(skewed_texts, search.finer()))

    spans = materialize(spans.toDF("piece", "piece_start", "piece_end"), "piece-spans")
    text_spans = candidates.join(spans, "piece").selectExpr(
        "key", "start + piece_start AS start", "start + piece_end AS end"
    )
    return merge_spans(text_spans, "key")


def _deduplicate_chunks(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct chunk with its bytes, its copy count and the total size for its anchor."""
    first_position = F.min(F.struct("key", "start", "end")).alias("place")
    distinct = candidates.groupBy("piece").agg(
        F.sum("copies").alias("copies"), first_position
    )
    distinct = materialize(
        distinct.select("piece", "piece.anchor", "copies", "place.*"), "piece-places"
    )
    anchor_sizes = distinct.groupBy("anchor").agg(
        F.expr("sum(end - start) AS anchor_bytes")
    )
    positions = distinct.join(materialize(anchor_sizes, "anchor-loads"), "anchor").drop(
        "anchor"
    )

    def extract_chunks(body: bytes, positions: list[dict]) -> tuple[list, list]:
        return positions, [
            body[position["start"] : position["end"]] for position in positions
        ]

    matched_texts = join_positions(texts.drop("copies"), positions).drop("key")
    position_type = matched_texts.schema["places"].dataType.elementType.simpleString()
    chunks = flat_map_rows(
        matched_texts,
        extract_chunks,
        ["body", "places"],
        f"place {position_type}, body binary",
    )
    size = F.octet_length("body").alias("size")
    columns = ["place.piece", "place.copies", "place.anchor_bytes", size, "body"]
    return materialize(chunks.select(*columns), "pieces")


def _merge_shards_by_bucket(pieces: DataFrame, search: RepeatSearch) -> DataFrame:
    total_bytes = pieces.agg(F.zeroifnull(F.sum("size"))).first()[0]
    n_buckets = max(1, math.ceil(total_bytes / search.bucket_bytes))
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_buckets, max(n_buckets // _BUCKETS_PER_TASK, 2 * parallelism))
    return (
        pieces.select(
            F.pmod(F.xxhash64("piece.anchor"), F.lit(n_buckets)).alias("bucket"),
            F.pmod("piece.digest", F.lit(search.shards)).alias("shard"),
            F.struct("piece", "size", "copies").alias("about"),
            "body",
        )
        .repartition(n_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, _SHARD_SCHEMA)
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_shards(shards, search.min_bytes),
            f"piece {_CHUNK_SCHEMA}, start long, end long",
        )
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    transform, order = bwt.transform(pieces["body"].to_pylist())
    chunk_info = pa.ListArray.from_arrays(
        [0, len(order)], pieces["about"].take(order).combine_chunks()
    )
    return pa.table(
        {"bucket": pieces["bucket"][:1], "transform": [transform], "pieces": chunk_info}
    )


def _merge_shards(shards: pa.Table, min_bytes: int) -> pa.Table:
    chunk_ids, sizes, copies = pc.list_flatten(shards["pieces"]).flatten()
    transforms = shards["transform"].to_pylist()
    indices, starts, ends = bwt.find_repeated_spans(
        transforms, sizes.to_numpy(), copies.to_numpy(), min_bytes
    )
    return pa.table({"piece": chunk_ids.take(indices), "start": starts, "end": ends})
