"""Remove exact and near-duplicate paragraphs, keeping the first occurrence of each.

Each line is treated as a paragraph. Line matching alone would miss a passage that was pasted into
the middle of a line or that spans several lines, so `passages` extracts each such passage in full
as a separate paragraph.

Paragraphs are shuffled as digests and MinHash bands rather than as text. Exact duplicates are
collapsed first. Text is fetched only for paragraphs with band collisions, which `banding` then
verifies and clusters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from platterwatch.llm.banding import find_band_collisions, cluster_similar_texts
from platterwatch.llm.batches import TARGET_SLICE_BYTES, flat_map_rows, make_row_udf
from platterwatch.llm.frames import (
    document_key,
    bloom_join,
    pack_row,
    materialize,
    materialize_with_cleanup,
    materialize_to,
    unpack_row,
    utf8_bytes,
)
from platterwatch.llm.passages import (
    PassageMatcher,
    corpus_order,
    with_excerpts,
    extract_word_ranges,
)
from platterwatch.llm.windows import split_by_size
from platterwatch.llm.words import TokenizedTexts, word_spans
from platterwatch.sources.scratch import new_folder, transient_scratch

_PARAGRAPH_SCHEMA = "start long, end long, digest binary, bands binary"


@dataclass(frozen=True)
class ParagraphDedupConfig(PassageMatcher):
    """Settings for paragraph deduplication.

    A paragraph is a line of at least ``min_line_words`` words or a shared passage of at least
    ``min_words`` words. Shorter lines, such as 'Yes.' or a heading, recur in unrelated texts; set
    ``min_line_words`` to 1 to deduplicate those too. A line shorter than one shingle only matches
    exact duplicates.
    """

    min_line_words: int = 5

    def lines(self, bodies: list[bytes]) -> tuple[Sequence, ...]:
        """Return the text index, start and end word offsets, digest and bands of each line.

        A text too short to contain a passage is also emitted whole, so that its exact duplicates
        have all of their lines removed.
        """
        tokens = TokenizedTexts(bodies)
        line_offsets = tokens.line_borders()
        word_counts = np.diff(tokens.borders)
        long_lines = np.flatnonzero(np.diff(line_offsets) >= self.min_line_words)
        starts = line_offsets[long_lines]
        ends = line_offsets[long_lines + 1]
        doc_indices = tokens.owners[starts]
        line_texts = tokens.wordings(starts, ends)
        bands = self.similarity.bands_between(tokens, starts, ends)

        is_short = (0 < word_counts) & (word_counts < self.min_words)
        is_short[doc_indices[ends - starts == word_counts[doc_indices]]] = False
        short_docs = np.flatnonzero(is_short)
        short_texts = tokens.wordings(
            tokens.borders[short_docs], tokens.borders[short_docs + 1]
        )
        return (
            np.append(doc_indices, short_docs),
            np.append(starts - tokens.borders[doc_indices], np.zeros_like(short_docs)),
            np.append(ends - tokens.borders[doc_indices], word_counts[short_docs]),
            list(
                map(xxh3_128_digest, line_texts + [b" " + text for text in short_texts])
            ),
            bands + [None] * len(short_docs),
        )

    def passages(
        self, bodies: list[bytes], excerpts: list[list[dict]]
    ) -> tuple[Sequence, ...]:
        """Return the same fields as `lines` for each extracted passage, plus a document key.

        The key follows the text index and is set only if the passage is in an earlier document.
        """
        occurrences, text_by_digest, bands = [], {}, []
        for doc_index, passages in enumerate(map(self.carve_all, bodies, excerpts)):
            for key, start, words in passages:
                text = b" ".join(words)
                text_by_digest[digest := xxh3_128_digest(text)] = text
                occurrences.append((doc_index, key, start, start + len(words), digest))
        distinct_texts = list(text_by_digest.values())
        for start, end in split_by_size(
            np.array([*map(len, distinct_texts)]), TARGET_SLICE_BYTES
        ):
            chunk = TokenizedTexts(distinct_texts[start:end])
            bands += self.similarity.bands_between(
                chunk, chunk.borders[:-1], chunk.borders[1:]
            )
        bands_by_digest = dict(zip(text_by_digest, bands, strict=True))
        rows = [
            (*occurrence, bands_by_digest[occurrence[-1]]) for occurrence in occurrences
        ]
        return tuple(zip(*rows, strict=True)) or ((),) * 6


def _extract_candidates(
    texts: DataFrame, paragraphs: ParagraphDedupConfig
) -> DataFrame:
    """Return the ``key``, word range, ``digest`` and ``bands`` of each line and shared passage."""
    schema = (
        f"earlier {texts.schema['key'].dataType.simpleString()}, {_PARAGRAPH_SCHEMA}"
    )
    matched_docs = with_excerpts(texts, paragraphs)
    passages = flat_map_rows(
        matched_docs, paragraphs.passages, ["body", "excerpts"], schema, together=True
    )
    passages = passages.withColumn("key", F.coalesce("earlier", "key")).drop("earlier")
    return flat_map_rows(
        texts, paragraphs.lines, ["body"], _PARAGRAPH_SCHEMA, together=True
    ).union(passages)


def _cluster_paragraphs(
    texts: DataFrame, candidates: DataFrame, paragraphs: ParagraphDedupConfig
) -> DataFrame:
    """Map each exact or near-duplicate ``digest`` to the ``first`` occurrence in its cluster."""
    spark = texts.sparkSession
    position = corpus_order("start", "end")
    distinct = candidates.groupBy("digest").agg(
        F.min(position).alias("first"),
        (F.min(F.xxhash64(position)) != F.max(F.xxhash64(position))).alias("recurs"),
        F.first("bands").alias("bands"),
    )
    distinct = distinct.withColumn("id", F.monotonically_increasing_id())
    scratch_dirs = [
        new_folder(spark, name) for name in ("copies", "buckets", "colliding")
    ]
    with transient_scratch(spark):
        distinct = materialize(distinct, "distinct", plain=True)
        exact_dups = materialize_to(
            distinct.filter("recurs").select("digest", "first"), scratch_dirs[0]
        )
        buckets = materialize_to(
            find_band_collisions(distinct), scratch_dirs[1], plain=True
        )
        colliding_ids = materialize(
            buckets.select("id").distinct(), "colliding-ids", plain=True
        )
        colliding = bloom_join(distinct.drop("recurs", "bands"), colliding_ids, "id")
        colliding = materialize_to(colliding, scratch_dirs[2], plain=True)
    colliding_texts = extract_word_ranges(
        texts, colliding.select("id", "first.*")
    ).drop("key")
    colliding_texts = materialize(colliding_texts, "wordings", plain=True)
    components = cluster_similar_texts(colliding_texts, buckets, paragraphs.similarity)
    near_dups = materialize(colliding.join(components, "id"), "similar", plain=True)
    first_occurrence = F.min("first").alias("first")
    canonical = materialize(
        near_dups.groupBy("component").agg(first_occurrence), "firsts", plain=True
    )
    near_dups = (
        near_dups.drop("first").join(canonical, "component").select("digest", "first")
    )
    return near_dups.union(exact_dups).groupBy("digest").agg(first_occurrence)


def find_duplicate_paragraphs(
    docs: DataFrame, paragraphs: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``first`` for each paragraph in a duplicate cluster.

    ``start`` and ``end`` are word offsets. A cluster is a connected component of similar
    paragraphs. ``first`` holds the key and range of its first paragraph, ordered by document id
    (nulls last) and then by start offset.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("body"))
    candidates = materialize_with_cleanup(
        spark, lambda: _extract_candidates(texts, paragraphs), "paragraphs", plain=True
    )
    clusters = materialize_with_cleanup(
        spark, lambda: _cluster_paragraphs(texts, candidates, paragraphs), "clusters"
    )
    first_occurrence = F.col("first").dropFields("comes_last").alias("first")
    members = bloom_join(candidates.drop("bands"), clusters, "digest")
    # Deduplicate on a hash of the digest. Using the join key itself would prevent Spark from
    # splitting the skewed join partitions of frequent digests.
    members = members.select(
        F.xxhash64("digest"), "key", "start", "end", first_occurrence
    ).distinct()
    return members.select("key", "start", "end", "first")


def remove_repeated_paragraphs(
    docs: DataFrame, paragraphs: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs from ``text``, keeping the first one in each cluster.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Adds ``n_removed_words``
    and ``repeats``, which lists each clustered paragraph with its ``start`` and ``end`` word
    offsets, the ``first_doc_id`` and ``first_start`` that identify its cluster, and whether it was
    ``removed``. An extracted passage spans the first to the last word shared by both occurrences.

    Texts of any length are searched in full. Texts with nothing to remove, including null and empty
    ones, are unchanged. Rows with the same id and text count as one document and get the same
    result. Ties on id are broken by a hash of the text. Empty input gives empty output. Other
    columns pass through.
    """
    overlaps_first = F.expr("key = first.key AND start < first.end")
    repeat_struct = F.struct(
        "start",
        "end",
        F.col("first.key.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        (~overlaps_first).alias("removed"),
    )

    def aggregate_repeats() -> DataFrame:
        by_document = find_duplicate_paragraphs(docs, paragraphs).groupBy("key")
        return by_document.agg(
            F.sort_array(F.collect_list(repeat_struct)).alias("repeats")
        )

    removed = F.filter("repeats", lambda repeat: repeat["removed"])
    remove_ranges_udf = make_row_udf(
        _remove_word_ranges, "struct<text: string, words: long>"
    )
    body = F.when(F.size(removed) > 0, utf8_bytes("row.text"))
    deduplicated = (
        pack_row(docs, key=document_key())
        .join(
            materialize_with_cleanup(docs.sparkSession, aggregate_repeats, "repeats"),
            "key",
            "left",
        )
        .withColumn("cut", remove_ranges_udf(body, removed["start"], removed["end"]))
    )
    return unpack_row(
        deduplicated,
        text=F.coalesce("cut.text", "row.text"),
        n_removed_words=F.zeroifnull("cut.words"),
        repeats=F.coalesce("repeats", F.array()),
    )


def _remove_word_ranges(
    body: bytes | None, range_starts: list | None, range_ends: list | None
) -> dict | None:
    """Remove sorted word ranges from a text, preserving a line break next to a removed range."""
    if not range_starts:
        return None
    (word_starts, word_ends), merged_ranges = word_spans(body), []
    for start, end in zip(range_starts, range_ends, strict=True):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    num_words = len(word_starts)

    def whitespace_before(i: int) -> slice:
        return slice(
            word_ends[i - 1] if i else 0, word_starts[i] if i < num_words else len(body)
        )

    segments, offset = [], 0
    for start, end in merged_ranges:
        before = whitespace_before(start)
        after = whitespace_before(end)
        separator = max(
            body[before], body[after], key=lambda whitespace: whitespace.count(b"\n")
        )
        segments += [
            body[offset : before.start],
            separator if 0 < start and end < num_words else b"",
        ]
        offset = after.stop
    text = b"".join([*segments, body[offset:]]).decode()
    return {"text": text, "words": sum(end - start for start, end in merged_ranges)}
