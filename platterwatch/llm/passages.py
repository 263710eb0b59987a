"""Extract candidate duplicate passages from texts, regardless of line boundaries.

MinHash bands are computed over sliding windows of each text and emitted only when they change. A
single-hash band, the *marker* (a minimizer), is guaranteed to occur in both of two similar
passages. A wide band distinguishes a whole passage from its frequent substrings. Each occurrence of
a band is aligned with its first occurrence, word by word and allowing for edits. This finds the
passage boundaries and costs one alignment per occurrence, however frequent the passage is.
`banding` then decides which of the extracted passages are similar.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, compress, count, takewhile, zip_longest
from operator import ne
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.banding import MinHashConfig
from platterwatch.llm.batches import BatchFlatMapper, flat_map_rows
from platterwatch.llm.frames import (
    bloom_join,
    materialize,
    materialize_with_cleanup,
    bloom_prefilter,
)
from platterwatch.llm.parcels import find_non_first_entries
from platterwatch.llm.windows import changes, window_hashes, window_minima
from platterwatch.llm.words import TokenizedTexts

_WIDE_BAND_HASHES = 4

# Approximate number of bytes of prose per band key.
_BYTES_PER_KEY = 24

# Earlier texts are joined to the texts that repeat them in excerpts of this many words.
_EXCERPT_WORDS = 64

_WORD_BATCH_SIZE = 32

# The low bits of a permuted hash are replaced with its position.
_POSITION_MASK = 2**32 - 1

# Prevents rounding error from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-9

# A run of equal words in two texts: (start in the first, start in the second, length).
Run = tuple[int, int, int]
# A passage's start and end in the first text, followed by its start and end in the second.
Match = tuple[int, int, int, int]
# One side of a match: (whether it is in the later text, start, end).
Side = tuple[bool, int, int]
# (key of the source text or None for the current text, start offset, words).
Passage = tuple[dict | None, int, list[bytes]]


class _TextSegment(NamedTuple):
    """Contiguous excerpts of the text with ``key``, or the whole current text if it is None."""

    key: dict | None
    start: int
    words: list[bytes]
    seeds: list[tuple[int, int]]

    def is_apart_from(self, key: dict | None, start: int) -> bool:
        return key != self.key or (
            key is not None and start != self.start + len(self.words)
        )


@dataclass(frozen=True)
class PassageMatcher:
    """Finds similar spans that overlap at least as much as two similar ``min_words`` spans must."""

    min_words: int = 50
    similarity: MinHashConfig = MinHashConfig()

    def __post_init__(self):
        if self.min_words < self.similarity.shingle_words + 2:
            raise ValueError(
                "a passage must be at least two words longer than a shingle"
            )

    @cached_property
    def min_overlap(self) -> int:
        """The minimum number of shingles shared by two similar spans of ``min_words`` words."""
        threshold = self.similarity.threshold
        n_shingles = self.min_words - self.similarity.shingle_words + 1
        return math.ceil(2 * n_shingles * threshold / (1 + threshold) - _EPSILON)

    @cached_property
    def sure_run(self) -> int:
        """The number of consecutive equal shingles that every passage is guaranteed to contain.

        Each edit removes ``shingle_words - 1`` matching shingles from both sides, so a passage
        needs more overlap to be split into more runs.
        """
        threshold = self.similarity.threshold
        lost_shingles = max(1, 2 * (self.similarity.shingle_words - 1))
        overlap_per_edit = lost_shingles * threshold / max(1 - threshold, _EPSILON)
        run_lengths = (
            max(self.min_overlap, n * overlap_per_edit) / (n + 1)
            for n in range(self.min_words)
        )
        return math.ceil(min(run_lengths) - _EPSILON)

    @cached_property
    def marker_words(self) -> int:
        """Marker length in words: two shingles, so chance matches are rare, capped by `sure_run`."""
        shingle_words = self.similarity.shingle_words
        return min(2 * shingle_words, self.sure_run + shingle_words - 1)

    def signatures(self, body: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets of the minimum hashes and the band keys of a text's windows."""
        return self.all_signatures([body])[1:]

    def all_signatures(
        self, bodies: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute `signatures` for a batch as arrays of text indices, word offsets and band keys."""
        words = TokenizedTexts(bodies)
        shingles = self.similarity.shingles_of(words)
        bands = zip(
            self._markers(words, shingles),
            self._wide_bands(words, shingles),
            strict=True,
        )
        positions, keys = map(np.concatenate, bands)
        text_indices = words.owners[positions]
        return text_indices, positions - words.borders[text_indices], keys

    def _markers(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the `marker_words` minimizer in each `sure_run` window.

        A marker that repeatedly overlaps itself indicates periodic text. Only its first two
        occurrences and its last are kept, since they seed every alignment that the others would.
        """
        width = self.marker_words - self.similarity.shingle_words + 1
        hashes = window_hashes(shingles, width)
        window = self.sure_run - width + 1
        if len(hashes) < window:
            return hashes[:0], hashes[:0]
        minima = np.full(len(hashes) + window - 1, np.iinfo(np.int64).min)
        is_valid = words.in_one_text(self.marker_words + window - 1)
        np.copyto(
            minima[window - 1 : len(hashes)],
            window_minima(hashes, window),
            where=is_valid,
        )
        positions = np.flatnonzero(hashes == ~window_minima(~minima, window))
        repeats = (np.diff(hashes[positions]) == 0) & (
            np.diff(positions) <= self.marker_words
        )
        repeats &= np.diff(words.owners[positions]) == 0
        positions = np.delete(
            positions, 2 + np.flatnonzero(repeats[:-2] & repeats[1:-1] & repeats[2:])
        )
        return positions, hashes[positions]

    def _wide_bands(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one MinHash band per ``min_words`` window, skipping consecutive duplicates."""
        factors = self.similarity.factors[:_WIDE_BAND_HASHES]
        positions = np.arange(len(shingles))
        window = self.min_words - self.similarity.shingle_words + 1
        minima = [
            window_minima(shingles * factor & ~_POSITION_MASK | positions, window)
            for factor in factors
        ]
        is_valid = words.in_one_text(self.min_words)
        text_indices = words.owners[: len(is_valid)]
        changed = np.flatnonzero(
            is_valid & np.any([*map(changes, [text_indices, *minima])], axis=0)
        )
        min_positions = (
            np.array([values[changed] for values in minima]) & _POSITION_MASK
        )
        keys = factors @ shingles[min_positions]
        is_new = changes(keys) | changes(text_indices[changed])
        return min_positions[0, is_new], keys[is_new]

    def surroundings(self, position: int) -> slice:
        """Return the slice covering all ``min_words`` windows with the marker at ``position``."""
        return slice(
            max(0, position + self.marker_words - self.min_words),
            position + self.min_words,
        )

    def carve(
        self, a: list[bytes], b: list[bytes], seeds: list[tuple[int, int]]
    ) -> set[Side]:
        """Extend seed position pairs into passages of the later text ``a`` and earlier text ``b``.

        Pass the same list twice to find repeats within a text. If the aligned spans differ too much
        to be similar, the later one is still returned, because it may match a third text.
        """
        visited = {}
        covered = bytearray(len(a))
        sides = set()
        for i, j in sorted(seeds):
            is_covered = 0 not in covered[self.surroundings(i)]
            if is_covered or any(i in run for run in visited.get(i - j, ())):
                continue
            runs = self._runs(a, b, i, j, i - j if a is b else math.inf)
            for p, q, size in runs:
                visited.setdefault(p - q, []).append(range(p, p + size))
            matches = list(self._matches(a, b, runs))
            if a is b and any(origin_end > start for start, *_, origin_end in matches):
                # An edit may change the period, so also split each run into its own periods.
                matches += [
                    match for run in runs for match in self._matches(a, b, [run])
                ]
            for match in matches:
                covered[match[0] : match[1]] = b"\1" * (match[1] - match[0])
                for submatch in self._periods(match) if a is b else [match]:
                    sides |= {(True, *submatch[:2]), (False, *submatch[2:])}
            start, end = runs[0][0], runs[-1][0] + runs[-1][2]
            if a is not b and end - start >= self.min_words and 0 in covered[start:end]:
                sides.add((True, start, end))
        return sides

    def carve_all(self, body: bytes, excerpts: list[dict]) -> Iterator[Passage]:
        """Yield the passages found in a text and in its ``excerpts`` of earlier texts."""
        current_words = body.lower().split()
        segments = []
        seen = set()
        for excerpt in excerpts:
            key, start = excerpt["earlier"], excerpt["start"]
            if not segments or segments[-1].is_apart_from(key, start):
                segments.append(
                    _TextSegment(key, start, [], [])
                    if key
                    else _TextSegment(key, 0, current_words, [])
                )
            _, offset, words, seeds = segments[-1]
            if key:
                words.extend(excerpt["wording"].split())
            seeds.extend(
                (seed["here"], seed["there"] - offset) for seed in excerpt["seeds"]
            )
        for key, offset, words, seeds in segments:
            for is_later, start, end in sorted(self.carve(current_words, words, seeds)):
                if not is_later:
                    yield key, offset + start, words[start:end]
                elif (start, end) not in seen:
                    seen.add((start, end))
                    yield None, start, current_words[start:end]

    def _runs(
        self, a: list[bytes], b: list[bytes], i: int, j: int, lag: float
    ) -> list[Run]:
        """Return the matching runs of the alignment through ``a[i]`` and ``b[j]``, in order.

        If the two words are ``lag`` apart in the same text, stop before a word aligns with itself.
        """
        scans = (
            _iter_matching_runs(a, b, *args, self.min_words)
            for args in [(i, j, 1), (i - 1, j - 1, -1)]
        )
        scans = (
            takewhile(lambda run: run[0] - run[1] > i - j - lag, scan) for scan in scans
        )
        ((*_, n_forward), *after), ((*_, n_backward), *before) = scans
        before = [(p - size + 1, q - size + 1, size) for p, q, size in reversed(before)]
        return [
            *before,
            (i - n_backward, j - n_backward, n_backward + n_forward),
            *after,
        ]

    def _matches(
        self, a: list[bytes], b: list[bytes], runs: list[Run]
    ) -> Iterator[Match]:
        """Yield matches, in order, that together cover every run belonging to any passage."""
        threshold = self.similarity.threshold - _EPSILON
        margin = self.similarity.shingle_words - 1
        if sum(size for *_, size in runs) < self.min_overlap + margin:
            return
        if len(runs) == 1:
            ((p, q, size),) = runs
            yield p, p + size, q, q + size
            return
        totals = list(
            accumulate((max(size - margin, 0) for _, _, size in runs), initial=0)
        )
        # A range of runs has enough overlap if the overlap deficit after its last run is at most
        # the deficit before its first.
        run_totals = zip(runs, totals[1:], strict=True)
        deficits = [
            threshold * (r + s + 2 * size) - (1 + threshold) * total
            for (r, s, size), total in run_totals
        ]
        suffix_minima = list(accumulate(reversed(deficits), min))[::-1]
        last_emitted, pending = -1, None
        for first, (p, q, _) in enumerate(runs):
            start_deficit = (
                threshold * (p + q + 2 * margin) - (1 + threshold) * totals[first]
            )
            min_overlap_index = (
                bisect_left(totals, totals[first] + self.min_overlap, first + 1) - 1
            )
            min_last = max(
                min_overlap_index, (pending[0] if pending else last_emitted) + 1
            )
            for last in reversed(
                range(min_last, bisect_right(suffix_minima, start_deficit))
            ):
                if deficits[last] > start_deficit:
                    continue
                r, s, size = runs[last]
                if first == last or self.similarity.holds_between(
                    a[p : r + size], b[q : s + size]
                ):
                    pending = last, (p, r + size, q, s + size)
                    break
            # Among the matches that overlap the previous one, emit the one that extends furthest.
            if pending and first > last_emitted:
                (last_emitted, match), pending = pending, None
                yield match
            if last_emitted == len(runs) - 1:
                return

    def _periods(self, match: Match) -> list[Match]:
        """Split a match within one text into submatches that do not overlap the span they repeat."""
        start, end, origin, origin_end = match
        if origin_end <= start:
            return [match]
        min_length = self.min_overlap + self.similarity.shingle_words - 1
        step = (start - origin) * math.ceil(min_length / (start - origin))
        if end - origin < step + min_length:
            return []
        starts = range(origin + step, end - self.similarity.shingle_words + 1, step)
        spans = zip(starts, [*starts[1:], end], strict=True)
        return [(p, q, origin, origin + min(q - p, step)) for p, q in spans]


def _take_words(words: list[bytes], start: int, step: int, size: int) -> list[bytes]:
    """Return up to ``size`` words from ``start``, going backwards if ``step`` is negative."""
    return (
        words[start : start + size]
        if step > 0
        else words[max(0, start + 1 - size) : start + 1][::-1]
    )


def _count_equal_words(
    a: list[bytes], b: list[bytes], i: int, j: int, step: int
) -> int:
    for offset in count(0, _WORD_BATCH_SIZE):
        batch_a = _take_words(a, i + offset * step, step, _WORD_BATCH_SIZE)
        batch_b = _take_words(b, j + offset * step, step, _WORD_BATCH_SIZE)
        if batch_a != batch_b or len(batch_a) < _WORD_BATCH_SIZE:
            return offset + next(
                compress(count(), map(ne, batch_a, batch_b)),
                min(len(batch_a), len(batch_b)),
            )


def _iter_matching_runs(
    a: list[bytes], b: list[bytes], i: int, j: int, step: int, gap_limit: int
) -> Iterator[Run]:
    """Yield the matching runs in one direction, each starting at its first word in scan order.

    A gap of differing words counts as an edit if a longer run of equal words follows. A gap of
    ``gap_limit`` words or more is a separate passage, and later matches need their own seeds.
    """
    while True:
        yield i, j, (size := _count_equal_words(a, b, i, j, step))
        i, j = i + size * step, j + size * step
        edit = _find_one_word_edit(
            _take_words(a, i, step, 3), _take_words(b, j, step, 3)
        ) or _find_multi_word_edit(
            _take_words(a, i, step, 2 * gap_limit),
            _take_words(b, j, step, 2 * gap_limit),
            gap_limit,
        )
        if not edit:
            return
        i, j = i + edit[0] * step, j + edit[1] * step


def _find_one_word_edit(a: list[bytes], b: list[bytes]) -> tuple[int, int] | None:
    """Return how many words (0 or 1) to skip in each list so that two equal words follow."""
    for p, q in ((1, 1), (1, 0), (0, 1)):
        if len(following := a[p : p + 2]) == 2 and following == b[q : q + 2]:
            return p, q
    return None


def _find_multi_word_edit(
    a: list[bytes], b: list[bytes], gap_limit: int
) -> tuple[int, int] | None:
    """Return how many words to skip in each list so that a run longer than the gap follows."""

    def trigrams(words: list[bytes], start: int) -> Iterator[tuple]:
        return zip(words[start:gap_limit], words[start + 1 :], words[start + 2 :])

    if not (a and b and (shared := set(trigrams(b, 0)).intersection(trigrams(a, 0)))):
        return None

    def find_resync_position(
        source: list[bytes], target: list[bytes], n: int
    ) -> int | None:
        """Return the last index up to ``n`` where ``target`` matches ``source[n : 2 * n + 1]``."""
        following = source[n : 2 * n + 1]
        positions = (
            range(min(n, len(target) - n - 1), -1, -1) if len(following) > n else ()
        )
        starts = (pos for pos in positions if target[pos] == following[0])
        return next(
            (pos for pos in starts if target[pos : pos + n + 1] == following), None
        )

    for n, (trigram_a, trigram_b) in enumerate(
        zip_longest(trigrams(a, 2), trigrams(b, 2)), start=2
    ):
        if trigram_a in shared and (q := find_resync_position(a, b, n)) is not None:
            return n, q
        if trigram_b in shared and (p := find_resync_position(b, a, n)) is not None:
            return p, n
    return None


def corpus_order(*position_columns: str) -> Column:
    """Build a sort key that orders by document id, nulls last, then by ``position_columns``."""
    return F.struct(
        F.isnull("key.doc_id").alias("comes_last"), "key", *position_columns
    )


def extract_word_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``key``, ``id`` and ``wording`` for each word range from ``start`` to exclusive ``end``."""

    def extract_ranges(body: bytes, spans: list[dict]) -> tuple[list, list]:
        words = body.lower().split()
        snippets = [b" ".join(words[span["start"] : span["end"]]) for span in spans]
        return [span["id"] for span in spans], snippets

    range_set = F.collect_set(F.struct("id", "start", "end"))
    ranges_by_key = ranges.groupBy("key").agg(range_set.alias("wanted"))
    matched_texts = bloom_join(
        texts, materialize(ranges_by_key, "ranges"), "key"
    ).dropDuplicates(["key"])
    return flat_map_rows(
        matched_texts, extract_ranges, ["body", "wanted"], "id long, wording binary"
    )


def with_excerpts(texts: DataFrame, matcher: PassageMatcher) -> DataFrame:
    """Return the texts that repeat a band, with the ``excerpts`` for `PassageMatcher.carve_all`.

    ``texts`` must have ``key`` and ``body`` columns. Only keys and offsets are shuffled by band,
    and no single row or task holds all occurrences of a frequent passage. Words are fetched
    afterwards, and only around the first occurrence of each repeated band.
    """
    seeds = materialize_with_cleanup(
        texts.sparkSession, lambda: _find_seeds(texts, matcher), "seeds"
    )
    range_exprs = ["start AS id", "start", f"start + {_EXCERPT_WORDS} AS end"]
    ranges = seeds.filter("earlier IS NOT NULL").selectExpr(
        "earlier AS key", *range_exprs
    )
    snippets = materialize(extract_word_ranges(texts, ranges), "words", plain=True)
    excerpt = F.struct("earlier", "start", "wording", "seeds")
    excerpts = (
        seeds.join(
            snippets.toDF("earlier", "start", "wording"), ["start", "earlier"], "left"
        )
        .repartition("key")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(excerpt)).alias("excerpts"))
    )
    candidate_keys = materialize(seeds.select("key").distinct(), "sharers")
    return bloom_prefilter(texts, candidate_keys, "key").join(excerpts, "key")


def _find_seeds(texts: DataFrame, matcher: PassageMatcher) -> DataFrame:
    """Return one row per ``key`` and required excerpt, with ``earlier``, ``start`` and ``seeds``.

    ``earlier`` is the key of the excerpt's source text, or null for a repeat within the same text.
    """
    flattened = texts.select("key.*", "body")
    key_fields = texts.schema["key"].dataType.names
    signature_mapper = BatchFlatMapper(
        flattened.schema, matcher.all_signatures, ["body"], "at int, band long"
    )
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("body")))).first()[0]
    first_key_fields = [f"first_{name}" for name in key_fields]
    key = F.struct(*key_fields)
    first_key = F.struct(*(F.col(f"first_{n}").alias(n) for n in key_fields))
    margins = -matcher.min_words, matcher.min_words
    excerpt_bounds = [
        f"greatest(there + {margin}, 0) div {_EXCERPT_WORDS}" for margin in margins
    ]
    seed = F.when(F.col("excerpt") == F.col("seeded"), F.struct("here", "there"))
    return (
        find_non_first_entries(
            flattened, signature_mapper, "band", total_bytes / _BYTES_PER_KEY
        )
        .repartition(*key_fields)
        .groupBy(
            *key_fields,
            *first_key_fields,
            F.expr("at - first_at AS lag"),
            F.expr(f"first_at div {_EXCERPT_WORDS} AS seeded"),
        )
        .agg(F.min("at").alias("here"), F.min("first_at").alias("there"))
        .withColumn("excerpt", F.explode(F.sequence(*map(F.expr, excerpt_bounds))))
        .groupBy(
            *key_fields,
            *first_key_fields,
            (F.col("excerpt") * _EXCERPT_WORDS).alias("start"),
        )
        .agg(F.collect_list(seed).alias("seeds"))
        .withColumns({"key": key, "earlier": F.when(first_key != key, first_key)})
        .select("key", "earlier", "start", "seeds")
    )
