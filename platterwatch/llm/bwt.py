"""Build and merge Burrows-Wheeler transforms (BWTs) of small collections of UTF-8 text pieces.

The merge follows Holt and McMillan (2014): it only computes how the rows of the transforms
interleave, refining the order by increasingly long prefixes. As in Egidi and Manzini (2017),
resolved rows are skipped, and the pass in which two adjacent rows diverge bounds their longest
common prefix (LCP). This implementation doubles the prefix length on each pass where possible, so
a prefix of n bytes takes about log n passes rather than n.
"""

from collections.abc import Sequence

import numpy as np

from platterwatch.llm.windows import changes, find_true_runs

# A symbol is its byte value plus one. 0xFF never occurs in UTF-8, so it wraps to the sentinel.
END = 0


def transform(pieces: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the BWT of non-empty pieces and the piece index of each leading sentinel row."""
    text = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(1)
    suffix_array = _build_suffix_array(text)
    ends = np.flatnonzero(text == END)
    return text[suffix_array - 1].tobytes(), np.searchsorted(
        ends, suffix_array[: len(pieces)]
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling from eight symbols, re-sorting only ties."""
    prefix_len = 8
    keys = np.ndarray(
        len(text), ">u8", np.pad(text, (0, prefix_len)), strides=1
    ).astype(np.uint64)
    positions = starts = np.arange(len(text))
    suffix_array = np.empty_like(positions)
    rank = np.zeros(len(text) + 1, np.int64)
    while len(positions):
        order = np.argsort(keys)
        suffix_array[positions] = starts = starts[order]
        block_starts, tied = _blocks(keys[order], positions)
        rank[starts] = block_starts + 1
        positions, starts = positions[tied], starts[tied]
        keys = rank[starts] << 32 | rank[starts + prefix_len]
        prefix_len *= 2
    return suffix_array


def _blocks(keys: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each sorted key's first occurrence, and the indices of tied keys."""
    is_block_start = changes(keys)
    return np.maximum.accumulate(positions * is_block_start), np.flatnonzero(
        ~(is_block_start & np.roll(is_block_start, -1))
    )


def _prefix_lengths(first: int, last: int) -> list[int]:
    """Return lengths from ``first`` to ``last``, each doubling or incrementing the previous one."""
    if last == first:
        return [first]
    previous = last - 1 if last % 2 or last < 2 * first else last // 2
    return [*_prefix_lengths(first, previous), last]


class ShardedBWT:
    """A collection of BWT shards, with rows numbered consecutively across shards."""

    def __init__(self, transforms: Sequence[bytes]):
        shards = [np.frombuffer(bwt, np.uint8) for bwt in transforms]
        offsets = np.cumsum([0, *map(len, shards[:-1])])
        self.last_symbol = np.concatenate(shards)
        # A counting sort of a BWT maps each row to the row of the next shorter suffix (inverse LF).
        self.successor = np.concatenate(
            [
                offset + np.argsort(shard, kind="stable")
                for offset, shard in zip(offsets, shards, strict=True)
            ]
        )
        self.first_symbol = self.last_symbol[self.successor]
        self.end_rows = np.flatnonzero(self.first_symbol == END)
        self.successor[self.end_rows] = self.end_rows

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first ``depth`` symbols, and their LCP array.

        A row's LCP with the previous row is ``depth`` if the common prefix is at least that long,
        and otherwise the lower bound confirmed by the passes. Prefixes never include a sentinel.
        """
        positions = rows = lookahead = np.arange(len(self.successor))
        symbol_rank = self.first_symbol + np.int64(len(rows))
        symbol_rank[self.end_rows] = self.end_rows
        interleave, block, jump, lcp = np.zeros((4, len(rows)), np.int64)

        # The first pass packs as many symbols as fit into its sort keys.
        rank_bits = (len(rows) + 255).bit_length()
        prefix_len = min((63 - rank_bits) // 8, depth - 1)
        for _ in range(prefix_len):
            block = block << 8 | self.first_symbol[lookahead]
            lookahead = self.successor[lookahead]

        for length in _prefix_lengths(prefix_len + 1, depth):
            rank, step = (
                (symbol_rank, self.successor)
                if length == prefix_len + 1
                else (block, jump)
            )
            keys = block[rows] << rank_bits | rank[lookahead]
            # Keys are already sorted within each shard, so the stable sort only merges runs.
            order = np.argsort(keys, kind="stable")
            interleave[positions] = merged_rows = rows[order]
            block_starts, tied = _blocks(keys[order], positions)
            block[merged_rows] = block_starts
            lcp[positions[block_starts != positions]] = prefix_len = length

            is_tied = np.zeros(len(rows), bool)
            is_tied[order[tied]] = True
            positions, rows = positions[tied], rows[is_tied]
            jump[rows] = lookahead = step[lookahead[is_tied]]
        return interleave, lcp

    def in_text_order(self, lengths: np.ndarray) -> np.ndarray:
        """Return the row of each symbol in text order, walking back from all sentinels at once."""
        predecessor, rows = np.empty((2, len(self.successor)), np.int64)
        non_sentinel_rows = np.flatnonzero(self.first_symbol != END)
        predecessor[self.successor[non_sentinel_rows]] = non_sentinel_rows
        current = self.end_rows
        positions = np.cumsum(lengths + 1) - 1
        while len(current):
            rows[positions] = current
            has_predecessor = self.last_symbol[current] != END
            current = predecessor[current[has_predecessor]]
            positions = positions[has_predecessor] - 1
        return rows


def find_repeated_spans(
    transforms: Sequence[bytes],
    lengths: np.ndarray,
    copy_counts: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, start and end of spans made of repeated ``depth``-byte substrings.

    ``lengths`` and ``copy_counts`` describe the pieces, in the order that `transform` returned for
    each shard. An interval of merged rows with a common prefix is a repeat if its copy counts sum
    to more than one.
    """
    sharded_bwt = ShardedBWT(transforms)
    interleave, lcp = sharded_bwt.merge(depth)
    interval_ids = np.empty_like(interleave)
    interval_ids[interleave] = np.cumsum(lcp < depth)
    interval_ids = interval_ids[sharded_bwt.in_text_order(lengths)]

    ends = np.cumsum(lengths + 1) - 1
    occurrences = np.bincount(interval_ids, np.repeat(copy_counts, lengths + 1))[
        interval_ids
    ]
    fits_in_piece = np.arange(len(interval_ids)) <= np.repeat(ends - depth, lengths + 1)
    run_starts, run_ends = find_true_runs((occurrences > 1) & fits_in_piece)
    piece_indices = np.searchsorted(ends, run_starts)
    offsets = (ends - lengths)[piece_indices]
    return piece_indices, run_starts - offsets, run_ends - 1 + depth - offsets
