"""Detect benchmark questions and answers in documents using a single Aho-Corasick automaton.

Both sides are normalised: A-Z is lower-cased, and non-alphanumeric ASCII characters are treated as
word separators. Each word is encoded as one symbol. Each item is indexed once, as seeds of half a
window, so every window contains a complete seed and a single scan of a text finds them all.
Each seed match is extended word by word, and hits are mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.batches import make_row_udf
from platterwatch.llm.frames import pack_row, unpack_row, utf8_bytes
from platterwatch.llm.windows import find_true_runs
from platterwatch.llm.words import word_hashes

# Every Python worker holds the scanner, which takes about ten bytes per byte of benchmark text.
MAX_BENCHMARK_BYTES = 128 * 2**20

# The automaton searches a state's transitions linearly, so a small alphabet is faster.
_ALPHABET_SIZE = 64
_POSITION_BATCH_SIZE = 65_536

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    b if _WORD.match(chr(b)) else ord(" ") for b in range(256)
).lower()
_MATCHES_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " hits: array<struct<start: int, end: int, first_word: int, end_word: int>>>"
)


def _hash_normalized_words(body: bytes) -> np.ndarray:
    return word_hashes(body.translate(_NORMALIZATION_TABLE))


def _encode_symbols(words: np.ndarray) -> str:
    return (words % _ALPHABET_SIZE + ord("0")).astype(np.uint8).tobytes().decode()


class Scanner(NamedTuple):
    """Seed-and-extend index over a benchmark.

    ``words`` holds the word hashes, with ``window`` zeros of padding around each item. The
    automaton maps each seed to an id n, whose end positions in ``words`` are
    ``places[bounds[n]:bounds[n + 1]]``. ``starts`` and ``widths`` hold each item's start offset and
    effective window size.
    """

    window: int
    automaton: ahocorasick.Automaton
    words: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    item_ids: Sequence[str]

    @classmethod
    def of(
        cls, item_ids: Sequence[str], bodies: Sequence[bytes], window: int
    ) -> "Scanner":
        items = list(map(_hash_normalized_words, bodies))
        padding = np.zeros(window, np.uint64)
        sizes = np.array(list(map(len, items)), np.int64)
        starts = np.cumsum(sizes + window) - sizes
        ends_by_seed = defaultdict(list)
        for start, symbols in zip(
            starts.tolist(), map(_encode_symbols, items), strict=True
        ):
            step = (window + 1) // 2 if len(symbols) >= window else max(len(symbols), 1)
            for end in range(step, len(symbols) + 1, step):
                ends_by_seed[symbols[end - step : end]].append(start + end - 1)

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(ends_by_seed):
            automaton.add_word(seed, seed_id)
        automaton.make_automaton()
        words = np.concatenate(
            [padding, *(part for item in items for part in (item, padding))]
        )
        positions = np.fromiter(chain.from_iterable(ends_by_seed.values()), np.int64)
        bounds = np.cumsum([0, *map(len, ends_by_seed.values())])
        widths = np.minimum(sizes, window)
        return cls(
            window, automaton, words, positions, bounds, starts, widths, item_ids
        )

    def scan(self, body: bytes) -> dict:
        """Return a text's overlap with the benchmark: word counts, item ids and hit spans."""
        words = _hash_normalized_words(body)
        result = {"n_words": len(words), "n_hit": 0, "item_ids": [], "hits": []}
        matches = (
            list(self.automaton.iter(_encode_symbols(words)))
            if len(self.places)
            else []
        )
        if not matches:
            return result

        is_hit = np.zeros(len(words), bool)
        matched_items = set()
        offsets = np.arange(1 - self.window, self.window)
        padded = np.concatenate([words, np.ones(self.window, np.uint64)])
        for text_pos, bench_pos in self._meetings(words, *np.array(matches).T):
            equal = (
                padded[text_pos[:, None] + offsets]
                == self.words[bench_pos[:, None] + offsets]
            )
            mismatch_counts = np.cumsum(~equal, axis=1)
            in_run = equal & (mismatch_counts == mismatch_counts[:, [self.window - 1]])
            item_idx = np.searchsorted(self.starts, bench_pos, "right") - 1
            is_full_window = in_run.sum(axis=1) >= self.widths[item_idx]
            is_hit[(text_pos[:, None] + offsets)[in_run & is_full_window[:, None]]] = (
                True
            )
            matched_items.update(item_idx[is_full_window].tolist())
        if not matched_items:
            return result

        spans = [word.span() for word in _WORD.finditer(body.decode())]
        hits = [
            (spans[first][0], spans[end - 1][1], first, end)
            for first, end in zip(*find_true_runs(is_hit), strict=True)
        ]
        item_ids = sorted({self.item_ids[item_idx] for item_idx in matched_items})
        return result | {"n_hit": int(is_hit.sum()), "item_ids": item_ids, "hits": hits}

    def _meetings(
        self, words: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (text, benchmark) end positions of seeds whose last words match."""
        cum_counts = np.cumsum(self.bounds[seeds + 1] - self.bounds[seeds])
        for start in range(0, cum_counts[-1], _POSITION_BATCH_SIZE):
            indices = np.arange(
                start, min(start + _POSITION_BATCH_SIZE, cum_counts[-1])
            )
            match = np.searchsorted(cum_counts, indices, "right")
            text_pos = ends[match]
            bench_pos = self.places[
                self.bounds[seeds[match] + 1] - (cum_counts[match] - indices)
            ]
            if (is_equal := words[text_pos] == self.words[bench_pos]).any():
                yield text_pos[is_equal], bench_pos[is_equal]


def _build_scanner(benchmark: DataFrame, window: int, max_bytes: int) -> Scanner:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), utf8_bytes().alias("body")
    ).distinct()
    size = F.zeroifnull(
        F.sum(F.octet_length("item_id") + F.octet_length("body") + window)
    )
    if (total_bytes := items.agg(size).first()[0]) > max_bytes:
        raise ValueError(
            f"the benchmark takes {total_bytes} bytes, more than {max_bytes}"
        )
    return Scanner.of(*items.toArrow().to_pydict().values(), window)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate documents with the passages they share with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of a benchmark row, or the whole row if it is shorter.
    A question and its answer may be two rows with the same item id. A word counts as a hit if it
    falls inside any occurrence of a window. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted
    strings) and ``hits``: one entry per run of hit words, with ``start`` and exclusive ``end`` in
    code points of the original text.

    The documents are scanned once, with no shuffle or materialization. The benchmark's size is
    checked before it is broadcast; exceeding ``max_benchmark_bytes`` raises ``ValueError`` rather
    than truncating it.

    Null and empty texts have no words and no windows, and texts of any length are scanned in full.
    Duplicate documents are each reported, duplicate items count once, and a null item id is treated
    as ''. An empty benchmark matches nothing. Other columns pass through.
    """
    # Broadcast a plain tuple so it can be unpickled where this package is not installed.
    scanner_fields = tuple(_build_scanner(benchmark, window, max_benchmark_bytes))
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner_fields)
    scan_udf = make_row_udf(
        lambda body: Scanner(*scanner_bc.value).scan(body), _MATCHES_SCHEMA
    )
    scanned = pack_row(docs).withColumn("found", scan_udf(utf8_bytes("row.text")))
    field_names = scanned.schema["found"].dataType.names
    return unpack_row(scanned, **{name: F.col("found")[name] for name in field_names})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that have no `find_benchmark_overlap` hits, unchanged."""
    scanned = find_benchmark_overlap(
        pack_row(docs, text=F.col("text")), benchmark, window
    )
    return unpack_row(scanned.filter("n_hit <=> 0"))
