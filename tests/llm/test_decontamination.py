"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.decontamination import (
    Scanner,
    drop_contaminated,
    find_benchmark_overlap,
)
from platterwatch.operators.bounded import create_small_df
from tests.frames import plan_text
from tests.llm.corpus import collected, documents, make_edge_case_rows, words

QUESTION = words(25, "question")
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, "Answer: Forty-Two"),
    *[(10, ", ".join(QUESTION[5:18]))] * 2,
    (None, "Élan"),
    (4, "la la"),
    (5, "?!"),
    (6, None),
]
DOCS = [
    (1, f"\U0001f4be… so: {' -- '.join(QUESTION[3:16])}! Then (answer_FORTY two)."),
    (2, " ".join(QUESTION[:9] + ["other"] + QUESTION[10:19])),
    (3, "élan, Élans, xanswer forty two"),
    (4, "ÉLAN la la la"),
    (5, " ".join(words(30_000, "long") + QUESTION[-10:])),
    *make_edge_case_rows(),
]


def normalize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination_hits(text, benchmark=BENCHMARK_ITEMS, window=10):
    """Return the words in `text` that overlap the benchmark, and the matching item IDs."""
    doc_words, hit_positions, item_ids = normalize_words(text), set(), set()
    for item_id, item in benchmark:
        item = normalize_words(item)
        width = min(len(item), window)
        ngrams = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        for i in range(len(doc_words)):
            if doc_words[i : i + width] in ngrams:
                hit_positions |= set(range(i, i + width))
                item_ids.add(str(item_id or ""))
    return [doc_words[i] for i in sorted(hit_positions)], sorted(item_ids)


@pytest.fixture(scope="module")
def items(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("other_megabytes", [0, 20])
def test_single_scan_matches_reference_for_small_and_large_benchmarks(
    spark, items, other_megabytes
):
    filler_expr = "array_join(transform(sequence(1, 125), n -> left(sha(concat(id, '/', n)), 7)), ' ')"
    filler_df = spark.range(1000 * other_megabytes).selectExpr("id + 100", filler_expr)
    overlap_df = find_benchmark_overlap(documents(spark, DOCS), items.union(filler_df))
    assert (
        overlap_df.inputFiles() == []
        and plan_text(overlap_df).count("ArrowEvalPython") == 1
    )
    actual = collected(overlap_df)
    assert len(actual) == len(DOCS)
    for row in actual:
        hit_words, item_ids = reference_contamination_hits(row["text"])
        hit_text = " ".join(
            row["text"][span["start"] : span["end"]] for span in row["hits"]
        )
        assert row["n_words"] == len(normalize_words(row["text"]))
        assert (row["n_hit"], row["item_ids"], normalize_words(hit_text)) == (
            len(hit_words),
            item_ids,
            hit_words,
        )
    assert {row["doc_id"] for row in actual if row["n_hit"]} == {1, 4, 5}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=30).map(" ".join), min_size=1), st.integers(1, 7)
)
def test_scanner_matches_reference_on_two_word_vocabulary(texts, window):
    text, *items = texts
    item_ids = [f"item{i}" for i in range(len(items))]
    actual = Scanner.of(item_ids, [item.encode() for item in items], window).scan(
        text.encode()
    )
    hit_words, hit_item_ids = reference_contamination_hits(
        text, zip(item_ids, items), window
    )
    assert (actual["n_hit"], actual["item_ids"]) == (len(hit_words), hit_item_ids)


def test_rejects_oversized_benchmark(spark, items):
    with pytest.raises(ValueError, match="more than 120"):
        find_benchmark_overlap(documents(spark, DOCS), items, max_benchmark_bytes=120)


def test_only_contaminated_rows_are_dropped(spark, items):
    docs_df = documents(spark, DOCS)
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    expected = [row for row in DOCS if row[0] not in (1, 4, 5)]
    assert [(row["doc_id"], row["text"]) for row in collected(clean_df)] == expected


def test_empty_tables(spark, items):
    assert drop_contaminated(documents(spark, DOCS), items.limit(0)).count() == len(
        DOCS
    )
    assert find_benchmark_overlap(documents(spark, []), items).collect() == []
