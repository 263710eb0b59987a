"""Tests for word spans and hashes against `bytes.split`."""

from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.words import word_hashes, word_spans

BYTE_FRAGMENTS = [b"a", b"b", b"\x00", b"\xff", b"a" * 7, b" ", b"\n\x0b"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=60).map(b"".join))
def test_hashes_are_equal_iff_words_are_equal(text):
    body = text + b" " + text
    words = body.split()
    hashes = word_hashes(body).tolist()
    assert [body[start:end] for start, end in zip(*word_spans(body))] == words
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
