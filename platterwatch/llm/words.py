"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_CASE_FOLD_TABLE = bytes(
    byte if _IS_WORD_BYTE[byte] else ord(" ") for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offset of each word, splitting on ASCII whitespace."""
    in_word = np.frombuffer((b" %b " % text).translate(_IS_WORD_BYTE), bool)
    (edges,) = (in_word[1:] != in_word[:-1]).nonzero()
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per word. Words of up to 16 bytes use their first and last 8 bytes."""
    return _hash_spans(text, *word_spans(text))


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed consecutively across the batch.

    ``borders`` holds the index of each text's first word, followed by the total word count.
    ``owners`` maps each word to the index of its text.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"\n".join(texts)
        self._folded = self._joined.translate(_CASE_FOLD_TABLE)
        self._starts, self._ends = word_spans(self._folded)
        self.borders = self._starts.searchsorted(
            np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.borders))

    def hashes(self) -> np.ndarray:
        return _hash_spans(self._folded, self._starts, self._ends)

    def in_one_text(self, width: int) -> np.ndarray:
        """Return a mask of the ``width``-word windows that lie within a single text."""
        end_text_idx = self.owners[width - 1 :]
        return self.owners[: len(end_text_idx)] == end_text_idx

    def line_borders(self) -> np.ndarray:
        """Return word offsets like ``borders``, but for each non-blank line."""
        newlines = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord("\n"))
        return np.union1d(self._starts.searchsorted(newlines), self.borders)

    def wordings(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each non-empty word range, with words joined by single spaces."""
        spans = zip(
            self._starts[starts].tolist(), self._ends[ends - 1].tolist(), strict=True
        )
        phrases = (self._folded[start:end] for start, end in spans)
        return [
            b" ".join(phrase.split()) if b"  " in phrase else phrase
            for phrase in phrases
        ]


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    masks = _prefix_mask(sizes)
    suffixes = uint64_view[np.maximum(starts, ends - 8)] & masks
    hashes = _mix_bits(
        _mix_bits(_mix_bits(uint64_view[starts] & masks) + sizes.view(np.uint64))
        + suffixes
    )
    for i in (sizes > 16).nonzero()[0]:
        hashes[i] = xxh3_64_intdigest(text[starts[i] : ends[i]])
    return hashes


def _prefix_mask(sizes: np.ndarray) -> np.ndarray:
    return _PREFIX_MASKS.take(sizes, mode="clip")


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ values >> np.uint64(32)
