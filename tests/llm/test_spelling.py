"""Tests for spelling variant grouping against an exhaustive neighbour search."""

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.grams import (
    GramDictionary,
    GramIndexConfig,
    max_affected_grams,
    count_frequent_grams,
    near_words,
)
from platterwatch.llm.spelling import (
    SpellingVariantConfig,
    tokenize_words,
    normalize_spelling,
    find_spelling_groups,
)
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import (
    collected,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def reference_tokenize(text: str | None) -> list[str]:
    to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return [
        token.translate(to_lower) for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_neighbours(words) -> dict[str, set[str]]:
    neighbours = {word: set() for word in words}
    deletion_index = defaultdict(set)
    for word in neighbours:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), bucket in deletion_index.items():
        variants = bucket | {prefix + suffix} & neighbours.keys()
        for word in variants:
            neighbours[word] |= variants - {word}
    return neighbours


def reference_groups(counts: Mapping[str, int]) -> set[tuple]:
    """Return the expected rows of `find_spelling_groups` with its default settings."""
    freq = {
        word: count for word, count in counts.items() if len(word) >= 5 and count >= 3
    }
    neighbours = reference_neighbours(freq)
    parent = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-freq[candidate], candidate),
            default=None,
        )
        parent[word] = best if best and freq[best] >= 2 * freq[word] else None

    def find_root(word):
        return find_root(parent[word]) if parent[word] else word

    return {
        (w, parent[w], find_root(w), freq[w], len(neighbours[w]), freq.get(parent[w]))
        for w in freq
    }


def generate_similar_words(count: int) -> list[str]:
    """Generate words over a small alphabet, so nearly all have neighbours and n-grams repeat."""
    rng = random.Random(5)
    alphabet = "abé\0\U0001f4be"
    weights = [20, 10, 4, 1, 1]
    samples = (
        rng.choices(alphabet, weights, k=rng.randint(0, 9)) for _ in range(count)
    )
    return sorted(set(map("".join, samples)))


@settings(deadline=None, max_examples=500)
@given(st.data(), st.integers(1, 3), st.integers(0, 3))
def test_ngrams_affected_by_single_edit_are_within_bound(
    data, min_length, extra_length
):
    text = st.text("ab\0", max_size=6)
    frequent = data.draw(
        st.dictionaries(st.text("ab\0", max_size=4), st.integers(1, 3))
    )
    dictionary = GramDictionary(
        GramIndexConfig(min_length, min_length + extra_length), frequent
    )
    prefix = data.draw(text)
    suffix = data.draw(text)
    new_char = data.draw(st.sampled_from(["", "b"]))
    word = prefix + "a" + suffix
    edited = prefix + new_char + suffix

    for source, target in [(word, edited), (edited, word)]:
        grams = dictionary.decompose(source)
        affected = Counter(grams) - Counter(dictionary.decompose(target))
        assert affected.total() <= max_affected_grams(grams)
    probes, postings = (set(zip(*dictionary.postings(w)[:2])) for w in (word, edited))
    assert postings & {(gram, pos - shift) for gram, pos in probes for shift in (0, 1)}


def test_dictionary_extends_only_frequent_ngrams_and_respects_size_limit(spark):
    words = create_small_df(
        spark, [(f"the{n:03d}",) for n in range(100)] + [("xyz",)], "word string"
    )
    dictionary = GramDictionary(
        GramIndexConfig(),
        count_frequent_grams(words, GramIndexConfig(max_frequency=50)),
    )
    assert dictionary.decompose("the042")[4:] == [
        "the04",
        "he04",
        "e04",
        "04",
        "42",
        "2\0",
        "\0",
    ]
    assert dictionary.decompose("xyz")[4:] == ["xy", "yz", "z\0", "\0"]
    assert (
        len(count_frequent_grams(words, GramIndexConfig(max_frequency=0, max_grams=40)))
        <= 40
    )


@pytest.mark.parametrize(
    "index",
    [
        GramIndexConfig(),
        GramIndexConfig(1, 3, max_frequency=500),
        GramIndexConfig(max_list=6),
    ],
    ids=repr,
)
def test_finds_each_neighbour_pair_once_for_any_index_config(spark, index):
    words = generate_similar_words(4000)
    pairs = near_words(
        create_small_df(spark, [(word,) for word in words], "word string"), index
    )
    expected = [
        (a, b)
        for a, neighbours in reference_neighbours(words).items()
        for b in neighbours
        if a < b
    ]
    assert len(expected) > 5000
    assert sorted(tuple(sorted(pair)) for pair in pairs.collect()) == sorted(expected)


def test_grouping_breaks_ties_and_resolves_long_chains(spark):
    chain = {"chain" + "x" * step: 3 * 2**step for step in range(7)}
    ties = {"tiedb": 6, "tiedé": 6, "tieda": 6, "tiedz": 3, "almost": 3, "almosts": 5}
    counts = chain | ties | {"tied": 99, "tiedy": 2, "alone": 3}
    rows = [(word,) for word in [*Counter(counts).elements(), None]]
    actual = find_spelling_groups(
        with_conflicting_columns(create_small_df(spark, rows, "word string"))
    ).collect()
    assert set(actual) == reference_groups(counts) and len(actual) == 14
    assert ("chain", "chainx", "chainxxxxxx", 3, 1, 6) in actual
    assert ("tiedz", "tieda", "tieda", 3, 3, 6) in actual


def test_edge_case_documents(spark):
    long_word = "ab" * 1500
    rows = make_edge_case_rows() * 3 + [
        (1, f"{long_word} " * 6),
        (2, f"{long_word}C,ÉCLAIRS " * 3),
    ]
    counts = Counter(token for _, text in rows for token in reference_tokenize(text))
    docs = documents(spark, rows).selectExpr("*", "1 AS word", "2 AS n")
    assert set(
        find_spelling_groups(tokenize_words(docs)).collect()
    ) == reference_groups(counts)


def test_replaces_variants_with_roots_and_preserves_case(spark):
    roots = [("colur", "colour"), ("colour", "colour"), ("éclar", "éclair")]
    groups = create_small_df(spark, roots, "word string, root string")
    cases = [
        (
            1,
            "Colur, COLUR;colur2 colurs\ncolour",
            "Colour, COLOUR;colour2 colurs\ncolour",
            3,
        ),
        *[(None, "éclar Éclar \U0001f4becolur", "éclair Éclar \U0001f4becolour", 2)]
        * 2,
        (2, "colur " * 50_000, "colour " * 50_000, 50_000),
        *((doc_id, text, text, 0) for doc_id, text in make_edge_case_rows()),
    ]
    docs = documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'old' AS n_respelled"
    )
    actual = collected(normalize_spelling(docs, groups))
    assert Counter(
        (row["doc_id"], row["text"], row["n_respelled"]) for row in actual
    ) == Counter((doc_id, text, n_respelled) for doc_id, _, text, n_respelled in cases)
    assert normalize_spelling(documents(spark, []), groups).collect() == []


def test_empty_input(spark):
    assert find_spelling_groups(tokenize_words(documents(spark, []))).collect() == []


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="more frequent"):
        SpellingVariantConfig(min_ratio=1)
