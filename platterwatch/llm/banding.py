"""Near-duplicate clustering on word shingles, using MinHash LSH banding and exact verification."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.llm.batches import flat_map_rows
from platterwatch.llm.components import connected_components
from platterwatch.llm.frames import bloom_join, recurring, materialize
from platterwatch.llm.parcels import explode_duplicate_entries
from platterwatch.llm.windows import changes, window_hashes
from platterwatch.llm.words import TokenizedTexts, word_hashes

# Tolerance so that rounding errors do not exclude a pair exactly at the threshold.
_EPSILON = 1e-9

_HASH_BATCH_SIZE = 2**16

# Buckets up to this size are verified in one group if they have the same minimum ID. A text has
# one bucket per band, which bounds the number of buckets in a group.
_SMALL_CELL_SIZE = 64

# Maximum number of frequent shingles whose counts are broadcast. All others rank as the rarest.
_RANKED_SHINGLES = 2**21


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if their shingle Jaccard similarity reaches ``threshold``.

    Banding finds a pair at the threshold with probability ``recall``, and more similar pairs with
    higher probability, using at most ``max_hashes`` hashes. A task verifies about twice
    ``tile_size`` texts at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    tile_size: int = 512

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the longest bands that meet ``recall``."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    @cached_property
    def factors(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 64-bit hashes."""
        return (
            np.random.default_rng(0).integers(
                -(2**63), 2**63, math.prod(self.band_shape)
            )
            | 1
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        return window_hashes(word_hashes(text), self.shingle_words)

    def holds_between(self, words_a: list[bytes], words_b: list[bytes]) -> bool:
        """Return whether two word lists meet the threshold. Each needs at least one shingle."""
        shingles_a, shingles_b = (
            set(zip(*(words[n:] for n in range(self.shingle_words))))
            for words in (words_a, words_b)
        )
        overlap = len(shingles_a & shingles_b)
        return overlap / (len(shingles_a) + len(shingles_b) - overlap) >= self.threshold

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band of the MinHash signature of a non-empty shingle array."""
        return self._band_keys(shingles, [0])[0]

    def shingles_of(self, tokens: TokenizedTexts) -> np.ndarray:
        """Hash the shingle starting at each word, including those that cross text boundaries."""
        return window_hashes(tokens.hashes(), self.shingle_words)

    def bands_between(
        self, tokens: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
    ) -> list:
        """Return the `band_keys` of each word range as bytes, or None if it has no shingles."""
        sizes = np.maximum(ends - starts - self.shingle_words + 1, 0)
        if not sizes.any():
            return [None] * len(sizes)
        offsets = np.cumsum(sizes) - sizes
        positions = np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())
        keys = iter(
            self._band_keys(self.shingles_of(tokens)[positions], offsets[sizes > 0])
        )
        return [next(keys).tobytes() if size else None for size in sizes.tolist()]

    def _band_keys(self, shingles: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
        """Compute band keys for each segment, from one offset to the next or to the end."""
        step = math.ceil(_HASH_BATCH_SIZE / len(shingles))
        min_hashes = [
            np.minimum.reduceat(
                self.factors[i : i + step, None] * shingles, offsets, axis=1
            )
            for i in range(0, len(self.factors), step)
        ]
        signatures = np.concatenate(min_hashes).T
        return (signatures * self.factors).reshape(-1, *self.band_shape).sum(axis=2)

    def verified_links(
        self, groups: list[list[dict]], candidate_sets: list[list[list[int]]]
    ) -> tuple[tuple[int, ...], ...]:
        """Return an edge linking each member to the minimum ID in its component of similar members.

        Each edge is prefixed with its group's index. Two members are compared if they appear
        together in one of the group's ``candidate_sets`` and are not already connected. Each shared
        shingle is assigned a bit, so a set intersection is a single bitwise operation.
        """
        edges = []
        shingle_sets = self._shingle_sets(groups)
        for group_idx, (members, group_candidates) in enumerate(
            zip(groups, candidate_sets, strict=True)
        ):
            sizes, masks = zip(*islice(shingle_sets, len(members)), strict=True)
            edges += [
                (group_idx, *edge)
                for edge in self._links(members, group_candidates, sizes, masks)
            ]
        return tuple(zip(*edges, strict=True)) or ((),) * 3

    def _links(
        self,
        members: list[dict],
        candidate_sets: list[list[int]],
        sizes: tuple,
        masks: tuple,
    ) -> list[tuple[int, int]]:
        def is_similar(a: int, b: int) -> bool:
            overlap = (masks[a] & masks[b]).bit_count()
            return overlap / (sizes[a] + sizes[b] - overlap) >= self.threshold

        index_by_id = {member["id"]: i for i, member in enumerate(members)}
        parents = list(range(len(members)))

        def find_root(node: int) -> int:
            while parents[node] != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for candidate_ids in candidate_sets:
            clusters = {}
            for current in map(index_by_id.get, candidate_ids):
                merged = clusters.pop(current_root := find_root(current), [])
                for other_root in [
                    root
                    for root in clusters
                    if any(is_similar(seen, current) for seen in clusters[root])
                ]:
                    parents[other_root] = current_root
                    merged += clusters.pop(other_root)
                clusters[current_root] = [*merged, current]
        min_id_by_root = {}
        labels = {
            text_id: min_id_by_root.setdefault(find_root(index_by_id[text_id]), text_id)
            for text_id in sorted(index_by_id)
        }
        return [
            (labels[text_id], text_id)
            for text_id in labels
            if labels[text_id] != text_id
        ]

    def _shingle_sets(self, groups: list[list[dict]]) -> Iterator[tuple[int, int]]:
        """Return each member's distinct shingle count and a bitmask of those shared in its group."""
        tokens = TokenizedTexts(
            [member["wording"] for members in groups for member in members]
        )
        group_by_text = np.repeat(np.arange(len(groups)), [*map(len, groups)])
        positions = np.flatnonzero(tokens.in_one_text(self.shingle_words))
        text_indices = tokens.owners[positions]
        group_offsets = group_by_text[text_indices].searchsorted(
            np.arange(len(groups) + 1)
        )
        # Pack the text index into the low bits of the hash so that one sort orders by both.
        index_mask = 2 ** len(group_by_text).bit_length() - 1
        packed_keys = self.shingles_of(tokens)[positions] & ~index_mask | text_indices
        for start, end in pairwise(group_offsets.tolist()):
            packed_keys[start:end].sort()
        packed_keys = packed_keys[changes(packed_keys)]
        text_indices = packed_keys & index_mask
        is_first = changes(packed_keys & ~index_mask) | changes(
            group_by_text[text_indices]
        )
        is_shared = ~(is_first & np.append(is_first[1:], True))
        shared_text_indices = text_indices[is_shared]
        is_first = is_first[is_shared]

        shared_counts = np.bincount(
            group_by_text[shared_text_indices[is_first]], minlength=len(groups)
        )
        byte_offsets = np.append(0, np.cumsum(shared_counts[group_by_text] // 8 + 1))
        bit_offsets = (
            8 * byte_offsets[:-1]
            - (np.cumsum(shared_counts) - shared_counts)[group_by_text]
        )
        bit_indices = np.cumsum(is_first) + bit_offsets[shared_text_indices]
        bitmap = np.zeros(byte_offsets[-1], np.uint8)
        np.add.at(bitmap, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8))
        masks = (
            int.from_bytes(bitmap[a:b].tobytes())
            for a, b in pairwise(byte_offsets.tolist())
        )
        return zip(np.bincount(text_indices).tolist(), masks, strict=True)


def find_band_collisions(banded_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``bucket`` for each key in ``bands`` that multiple texts share."""
    return explode_duplicate_entries(
        banded_df.select("id", F.col("bands").alias("bucket")), "bucket"
    )


def cluster_similar_texts(
    texts_df: DataFrame, buckets_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``id`` and ``component`` for each text that is similar to another.

    ``texts_df`` is a materialized table with a unique ``id`` and a ``wording`` column holding the
    bytes of at least one word shingle. ``buckets_df`` is the materialized output of
    `find_band_collisions`; texts in the same bucket are verified together. Oversized buckets are
    verified in tiles, and `_cross_tile_candidates` covers the pairs that tiling leaves unconnected.
    """
    large_buckets_df = (
        buckets_df.groupBy("bucket").count().filter(F.col("count") > config.tile_size)
    )
    large_buckets_df = materialize(large_buckets_df, "crowded-buckets")
    skewed_df = buckets_df.join(large_buckets_df, "bucket")
    tile = _tile_id("bucket", F.ceil(F.col("count") / config.tile_size))
    tiles_df = skewed_df.groupBy("bucket", tile).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    candidates_df = _collect_small_buckets(buckets_df, config.tile_size).union(
        tiles_df.select("ids")
    )
    edges_df = _verify_candidates(candidates_df, texts_df, config, _SMALL_CELL_SIZE)
    components_df = connected_components(edges_df).toDF("id", "component")

    if large_buckets_df.isEmpty():
        return components_df
    skewed_df = bloom_join(
        texts_df, materialize(skewed_df.select("id").distinct(), "crowded-ids"), "id"
    )
    columns = ["id", "wording", F.coalesce("component", "id").alias("component")]
    skewed_df = materialize(
        skewed_df.join(components_df, "id", "left").select(columns), "crowded-texts"
    )
    candidates_df = _cross_tile_candidates(skewed_df, config)
    return _merge_components(
        components_df, _verify_candidates(candidates_df, skewed_df, config)
    )


def _merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update the components with new edges, contracting only those between different components."""
    for endpoint in reversed(edges_df.columns):
        edges_df = edges_df.distinct().join(
            components_df.toDF(endpoint, "component"), endpoint, "left"
        )
        edges_df = edges_df.withColumn(
            endpoint, F.coalesce("component", endpoint)
        ).drop("component")
    merges_df = connected_components(edges_df).toDF("component", "merged")
    new_nodes_df = merges_df.toDF("id", "component").join(
        components_df, "id", "left_anti"
    )
    relabeled_df = components_df.join(merges_df, "component", "left")
    relabeled_df = relabeled_df.select("id", F.coalesce("merged", "component"))
    return materialize(new_nodes_df.union(relabeled_df), "groups")


def _tile_id(bucket_col: str, num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(bucket_col, "id"), num_tiles)


def _collect_small_buckets(buckets_df: DataFrame, max_size: int) -> DataFrame:
    """Collect the ``ids`` of buckets up to ``max_size``, using one extra ID to detect larger ones."""
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
    capped_buckets = (
        buckets_df.withColumn("rank", rank)
        .filter(F.col("rank") <= max_size + 1)
        .groupBy("bucket")
    )
    bucket_ids_df = capped_buckets.agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return bucket_ids_df.filter(F.size("ids") <= max_size).select("ids")


def _verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    config: MinHashConfig,
    max_grouped_size: int = 0,
) -> DataFrame:
    """Return edges between similar ``ids`` in each candidate set, verifying duplicate sets once.

    Near-duplicates co-occur in many candidate sets, each time with a few other texts. Sets of up to
    ``max_grouped_size`` members with the same minimum ID are therefore grouped, so that each text
    is shuffled only once per group.
    """
    multi_member_df = candidates_df.filter("size(ids) > 1")
    group_key = F.when(
        F.size("ids") <= max_grouped_size, F.slice("ids", 1, 1)
    ).otherwise(F.col("ids"))
    grouped = multi_member_df.groupBy(
        F.unhex(F.md5(group_key.cast("string"))).alias("team")
    )
    exploded_ids = F.posexplode(F.array_distinct(F.flatten("cells"))).alias("at", "id")
    groups_df = (
        grouped.agg(F.collect_set("ids").alias("cells"))
        .select("team", "cells", exploded_ids)
        .selectExpr("team", "id", "if(at = 0, cells, null) AS cells")
        .join(texts_df, "id")
        .groupBy("team")
        .agg(
            F.collect_list(F.struct("id", "wording")).alias("members"),
            F.first("cells", ignorenulls=True).alias("cells"),
        )
        .drop("team")
    )
    input_cols = ["members", "cells"]
    return flat_map_rows(
        groups_df, config.verified_links, input_cols, "a long, b long", together=True
    )


def _cross_tile_candidates(texts_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return candidate sets (``ids``) covering every similar pair from different components.

    A pair is matched on its rarest shared shingle. Texts in a shingle's largest component need not
    be compared with each other, so the cost is linear in the size of a near-duplicate cluster.
    """
    threshold = config.threshold - _EPSILON
    prefixes_df = materialize(
        _prefix_filter_shingles(texts_df, config, threshold), "rare-shingles"
    )
    largest_components_df = (
        prefixes_df.groupBy("shingle", "component")
        .agg(F.count("*").alias("texts"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max_by("component", "texts").alias("largest"),
            F.min("size").alias("least_size"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    # Positional filter: the required overlap must fit in the suffix starting at the shared shingle.
    eligible_df = (
        prefixes_df.join(
            materialize(largest_components_df, "largest-components"), "shingle"
        )
        .filter(
            F.col("left")
            >= threshold / (1 + threshold) * (F.col("size") + F.col("least_size"))
        )
        .select("id", "shingle", F.expr("component != largest AS is_stray"))
    )
    is_minor_component = F.col("is_stray")
    num_minor_tiles = F.col("stray_tiles")
    num_main_tiles = F.col("main_tiles")
    eligible_df = recurring(
        materialize(eligible_df, "viable-shingles"),
        "shingle",
        F.ceil(F.count_if(is_minor_component) / config.tile_size).alias("stray_tiles"),
        F.ceil(F.count_if(~is_minor_component) / config.tile_size).alias("main_tiles"),
    ).filter(num_minor_tiles > 0)

    main_tile = num_minor_tiles + _tile_id(
        "shingle", F.greatest(num_main_tiles, F.lit(1))
    )
    tile = F.when(is_minor_component, _tile_id("shingle", num_minor_tiles)).otherwise(
        main_tile
    )
    paired_tiles = F.sequence(
        F.lit(0),
        num_minor_tiles + F.when(is_minor_component, num_main_tiles).otherwise(0) - 1,
    )
    # Pairing a tile with another also compares the texts within it, so the self-pair is redundant.
    paired_tiles = F.when(
        F.size(paired_tiles) > 1, F.array_remove(paired_tiles, tile)
    ).otherwise(paired_tiles)
    tiles_df = eligible_df.withColumns(
        {"tile": tile, "partners": paired_tiles}
    ).repartition("shingle", "tile")
    return (
        tiles_df.groupBy("shingle", "tile")
        .agg(F.collect_list("id").alias("ids"), F.first("partners").alias("partners"))
        .withColumn("partner", F.explode("partners"))
        .groupBy("shingle", F.least("tile", "partner"), F.greatest("tile", "partner"))
        .agg(F.sort_array(F.flatten(F.collect_list("ids"))).alias("ids"))
        .select("ids")
    )


def _prefix_filter_shingles(
    texts_df: DataFrame, config: MinHashConfig, threshold: float
) -> DataFrame:
    """Return each text's prefix: its rarest shingles, for which ``left >= threshold * size``.

    Any global ordering finds every similar pair. Ordering by rarity just keeps candidate sets small.
    """

    def count_shingles(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        shingles_per_text = [np.unique(config.shingle_hashes(text)) for text in texts]
        shingles, counts = np.unique(
            np.concatenate(shingles_per_text), return_counts=True
        )
        return np.zeros_like(counts), shingles, counts

    schema = "shingle long, texts long"
    counts_df = flat_map_rows(
        texts_df.select("wording"), count_shingles, ["wording"], schema, together=True
    )
    counts_df = (
        counts_df.groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 1")
    )
    counts_df = materialize(counts_df, "shingle-counts")
    histogram = sorted(counts_df.groupBy("texts").count().collect(), reverse=True)
    running_totals = zip(
        histogram, accumulate(row["count"] for row in histogram), strict=True
    )
    cutoff_count = next(
        (row.texts for row, total in running_totals if total > _RANKED_SHINGLES), 1
    )
    frequency_lookup = (
        counts_df.filter(F.col("texts") > cutoff_count).toArrow().sort_by("shingle")
    )
    frequency_lookup = texts_df.sparkSession.sparkContext.broadcast(
        [*map(np.array, frequency_lookup.columns)]
    )

    def select_prefix(text: bytes) -> tuple[np.ndarray, ...]:
        (frequent_shingles, frequent_counts), shingles = (
            frequency_lookup.value,
            np.unique(config.shingle_hashes(text)),
        )
        indices = frequent_shingles.searchsorted(shingles)
        counts = np.full(len(shingles), cutoff_count)
        is_frequent = indices < frequent_shingles.searchsorted(shingles, "right")
        counts[is_frequent] = frequent_counts[indices[is_frequent]]
        order = np.argsort(-counts, kind="stable")
        remaining = np.arange(1, len(shingles) + 1)
        keep_mask = (remaining >= threshold * len(shingles)) & (counts[order] > 1)
        return (
            shingles[order][keep_mask],
            np.full(keep_mask.sum(), len(shingles)),
            remaining[keep_mask],
        )

    return flat_map_rows(
        texts_df, select_prefix, ["wording"], "shingle long, size long, left long"
    )
