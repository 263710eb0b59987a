"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay codes to bucket fingerprints.

A fingerprint has three segments. If two fingerprints differ in at most two bits, they match in one
segment and share a nearby Golay codeword in the next. That segment and codeword form a bucket key
of about 33 bits, and each fingerprint has about 16 keys. With three or four differing bits, two
segments still differ in at most two bits each, so the key combines a codeword from each.
Fingerprints that share a key are joined and verified, so there are no false negatives or positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from platterwatch.llm import golay
from platterwatch.llm.batches import make_row_udf
from platterwatch.llm.components import connected_components
from platterwatch.llm.frames import (
    document_key,
    pack_row,
    recurring,
    materialize,
    unpack_row,
    utf8_bytes,
)

_SEED = 42
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash fingerprinting and matching.

    Fingerprints use shingles of ``shingle_words`` words and match within a Hamming distance of
    ``max_distance``. Buckets larger than ``max_bucket`` are linked without a pairwise self-join.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 32

    def __post_init__(self):
        if not 0 <= self.max_distance <= 4:
            raise ValueError("max_distance must be 0 to 4 bits")

    def fingerprint(self, text_bytes: bytes) -> int:
        """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer."""
        words = text_bytes.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per fingerprint and bucket key."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            segments = [
                fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
            ]
            for segment_index, segment in enumerate(segments):
                row_indices, codeword_indices = golay.nearby_codeword_indices(segment)
                prefix = segments[segment_index - 1][row_indices]
                if self.max_distance >= len(segments):
                    parent_indices, prefix = golay.nearby_codeword_indices(prefix)
                    row_indices = row_indices[parent_indices]
                    codeword_indices = codeword_indices[parent_indices]
                bucket = (prefix << golay.INDEX_BITS | codeword_indices) * len(
                    segments
                ) + segment_index
                yield pa.record_batch(
                    {"fingerprint": fingerprints[row_indices], "bucket": bucket}
                )


def link_similar_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges that connect all ``fingerprint`` values within ``max_distance``, and no others."""
    bucketed = fingerprints.select("fingerprint").mapInArrow(
        config.keys, "fingerprint long, bucket long"
    )
    bucket_members = materialize(recurring(bucketed, "bucket"), "golay-buckets")
    is_oversized = F.col("occurrences") > config.max_bucket
    small_buckets = bucket_members.filter(~is_oversized).select("bucket", "fingerprint")
    verified_pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter(F.expr("a < b") & (F.expr("bit_count(a ^ b)") <= config.max_distance))
    )
    dense_fingerprints = (
        bucket_members.filter(is_oversized).select("fingerprint").distinct()
    )
    return verified_pairs.select("a", "b").union(
        _link_by_midpoint(dense_fingerprints, config.max_distance)
    )


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return exact edges for dense clusters, using a fixed number of rows per fingerprint.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint about half
    that distance from each. Every fingerprint around a midpoint matches those at most half the
    distance from it, and is linked to the smallest of them.
    """
    masks = np.array(golay.bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    is_within_half_distance = F.bit_count("mask") <= max_distance // 2
    midpoint_window = Window.partitionBy(F.expr("fingerprint ^ mask"))
    hub = F.min(F.when(is_within_half_distance, F.col("fingerprint"))).over(
        midpoint_window
    )
    return (
        fingerprints.withColumn("mask", F.explode(F.lit(masks)))
        .select("fingerprint", hub.alias("hub"))
        .filter("fingerprint != hub")
    )


def _group_by_fingerprint(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and the first document key in each fingerprint's group."""
    fingerprint = make_row_udf(config.fingerprint, "long")(utf8_bytes()).alias(
        "fingerprint"
    )
    doc_fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("comes_last"), "key")
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "prints",
    )

    components = connected_components(
        link_similar_fingerprints(fingerprints, config)
    ).toDF("fingerprint", "group")
    members = components.join(fingerprints, "fingerprint")
    representatives = materialize(
        members.groupBy("group").agg(F.min("own").alias("first")), "group-firsts"
    )
    with_representative = fingerprints.join(
        components.join(representatives, "group"), "fingerprint", "left"
    )
    representative_key = F.coalesce("first.key", "own.key").alias("first")
    return doc_fingerprints, materialize(
        with_representative.select("fingerprint", representative_key), "groups"
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Text is split on ASCII whitespace, with A-Z lower-cased, and is never truncated. A text shorter
    than a shingle forms a single shingle. A null text or one without words has fingerprint 0 and is
    matched like any other. Tied bits are 0. Fingerprints are deduplicated before matching, so any
    number of identical documents is supported.

    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Empty input yields empty output, and other columns are ignored.
    """
    doc_fingerprints, groups = _group_by_fingerprint(docs, config)
    component_id = F.col("first.doc_id").alias("component_id")
    return doc_fingerprints.join(groups, "fingerprint").select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    Null ids sort last. Ties are broken by a hash of the text, and any remaining ties arbitrarily.
    """
    _, groups = _group_by_fingerprint(docs, config)
    representatives = pack_row(docs, first=document_key()).join(
        groups.select("first").distinct(), "first"
    )
    return unpack_row(representatives.dropDuplicates(["first"]))
