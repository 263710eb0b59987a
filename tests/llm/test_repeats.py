"""Tests for merged Burrows-Wheeler transforms, checked by sorting and counting all windows."""

import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm import bwt
from platterwatch.llm.repeats import RepeatSearch, remove_repeats
from tests.llm.corpus import collected, documents, make_edge_case_rows, generate_text

BYTE_STRINGS = st.text("\x00ab", min_size=1, max_size=25).map(str.encode)
SHARDS = st.lists(BYTE_STRINGS, min_size=1, max_size=4)


def reference_repeat_masks(texts: list[bytes], width: int) -> dict[bytes, np.ndarray]:
    """Map each text to a boolean mask of the bytes covered by a repeated window."""
    windows = [
        [text[i : i + width] for i in range(len(text) - width + 1)] for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    masks = {text: np.zeros(len(text), bool) for text in texts}
    for text, text_windows in zip(texts, windows):
        for start in (i for i, window in enumerate(text_windows) if counts[window] > 1):
            masks[text][start : start + width] = True
    return masks


@settings(deadline=None)
@given(st.lists(SHARDS, min_size=1, max_size=4), st.integers(1, 13))
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, depth):
    transforms, orders = zip(*map(bwt.transform, shards))
    texts = [shard[i] for shard, order in zip(shards, orders) for i in order]
    sharded_bwt = bwt.ShardedBWT(transforms)
    rows = sharded_bwt.in_text_order(np.array(list(map(len, texts))))
    prefixes = [text[i : i + depth] for text in texts for i in range(len(text) + 1)]
    interleave, lcp = sharded_bwt.merge(depth)

    assert list(map(dict(zip(rows, prefixes)).get, interleave)) == sorted(prefixes)
    exact_lcp = np.array(
        [0, *(len(commonprefix(pair)) for pair in pairwise(sorted(prefixes)))]
    )
    assert ((lcp == depth) == (exact_lcp == depth)).all()
    assert ((lcp <= exact_lcp) & (exact_lcp <= np.maximum(2 * lcp, 7))).all()


def assert_matches_reference(spark, rows, config):
    actual = collected(remove_repeats(documents(spark, rows), config))
    encoded_texts = [(text or "").encode() for _, text in rows]
    masks = reference_repeat_masks(encoded_texts, config.min_bytes)
    expected = Counter()
    for (doc_id, _), encoded in zip(rows, encoded_texts):
        boundaries = np.flatnonzero(
            np.diff(masks[encoded], prepend=False, append=False)
        )
        expected[
            doc_id,
            np.frombuffer(encoded, np.uint8)[~masks[encoded]].tobytes(),
            *boundaries,
        ] += 1
    assert expected == Counter(
        (
            row["doc_id"],
            row["kept"],
            *(offset for span in row["removed"] for offset in span.values()),
        )
        for row in actual
    )
    assert all(row["text"] == row["kept"].decode(errors="ignore") for row in actual)


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    ascii_texts = [generate_text(200, seed).replace("é", "e") for seed in range(3)]
    rows = [
        *[
            (n, f"{'<>'[n]}{ascii_texts[0][:400]}{n} {n}{ascii_texts[1][:399]}{n}")
            for n in range(2)
        ],
        (2, ascii_texts[2][:300]),
        (3, ascii_texts[2][300:600]),
        (4, ascii_texts[2][:600]),
        (5, f"é{generate_text(150, 5)}é and ©{generate_text(150, 5)}è"),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, "so on " * 700),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, RepeatSearch())


@pytest.mark.parametrize("bucket_bytes", [100_000, 1500])
def test_finds_frequent_passage_with_and_without_bucket_overflow(spark, bucket_bytes):
    rng = random.Random(3)

    def random_text(max_length):
        return "".join(rng.choices("ab", k=rng.randint(max_length // 2, max_length)))

    passage = random_text(100)
    rows = [
        (n, random_text(40) + passage[n % 7 : len(passage) - n % 5] + random_text(40))
        for n in range(150)
    ]
    assert_matches_reference(spark, rows, RepeatSearch(45, 32, bucket_bytes, shards=3))


@pytest.mark.parametrize("rows", [[], [(1, generate_text(200, 1))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_matches_reference(spark, rows, RepeatSearch())
