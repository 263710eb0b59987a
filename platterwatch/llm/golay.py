"""Fuzzy match keys for 23-bit words, based on the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its
23 neighbours gives one or six distinct codewords. Two words within Hamming distance 2 share a
neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = WORD_BITS - INDEX_BITS


def bit_flip_masks(n_bits: int, max_flips: int) -> list[int]:
    """Return every ``n_bits``-bit mask with at most ``max_flips`` bits set."""
    combos = (
        positions
        for n in range(max_flips + 1)
        for positions in combinations(range(n_bits), n)
    )
    return [sum(1 << position for position in positions) for positions in combos]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


_CORRECTABLE_ERRORS = np.array(bit_flip_masks(WORD_BITS, 3))
_ERROR_BY_SYNDROME = _CORRECTABLE_ERRORS[np.argsort(_syndromes(_CORRECTABLE_ERRORS))]
_SINGLE_FLIP_MASKS = np.array(bit_flip_masks(WORD_BITS, 1))


def nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and indices of their nearby codewords."""
    errors = _ERROR_BY_SYNDROME[
        _syndromes(words)[:, None] ^ _syndromes(_SINGLE_FLIP_MASKS)
    ]
    indices = np.sort(
        (words[:, None] ^ _SINGLE_FLIP_MASKS ^ errors) >> _CHECK_BITS, axis=1
    )
    is_distinct = np.diff(indices, axis=1, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], indices[is_distinct]
