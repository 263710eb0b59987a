"""Tests for sliding windows, span merging, duplicate hashes and connected components."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.batches import BatchFlatMapper, make_row_udf
from platterwatch.llm.components import connected_components
from platterwatch.llm.frames import merge_spans, bloom_prefilter
from platterwatch.llm.parcels import find_non_first_entries, explode_duplicate_entries
from platterwatch.llm.windows import window_hashes, window_minima
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import components, group_by_value


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_window_minima_and_hashes_match_brute_force(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = window_hashes(np.array(values), width)
    assert window_minima(np.array(values), width).tolist() == list(map(min, windows))
    assert group_by_value(enumerate(hashes)) == group_by_value(enumerate(windows))


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [(1, 0, 9), (1, 2, 3), (1, 2, 3), (1, 9, 11), (1, 12, 13), (2, 5, 6)]
    merged_df = merge_spans(
        create_small_df(spark, spans, "key int, start int, end int"), "key"
    )
    assert sorted(merged_df.collect()) == [(1, 0, 11), (1, 12, 13), (2, 5, 6)]


def test_finds_duplicate_hashes_within_rows_within_batches_and_across_partitions(spark):
    rng = random.Random(0)
    hash_lists = [
        [-1, *(rng.randrange(-4000, 4000) for _ in range(i % 9))] for i in range(900)
    ]
    hash_lists += [[2**63 - 1] * 2, [-(2**63)], []]
    rows = [
        (str(i) if i else None, list(range(len(hashes))), hashes)
        for i, hashes in enumerate(hash_lists)
    ]
    schema = "owner string, at array<int>, hash array<long>"
    df = create_small_df(spark, [("none", None, None), *rows], schema).repartition(3)
    counts = Counter(value for hashes in hash_lists for value in hashes)
    entries = [
        (owner, pos, value)
        for owner, _, hashes in rows
        for pos, value in enumerate(hashes)
    ]
    actual = explode_duplicate_entries(df, "hash", group_entries=15).collect()
    assert Counter(map(tuple, actual)) == Counter(
        entry for entry in entries if counts[entry[2]] > 1
    )


def test_duplicates_reference_first_occurrence_for_rare_and_frequent_hashes(spark):
    def explode_hashes(hash_lists):
        entries = [
            (i, *entry)
            for i, hashes in enumerate(hash_lists)
            for entry in enumerate(hashes)
        ]
        return tuple(zip(*entries))

    rng = random.Random(3)
    rows = [
        (i or None, [-1, *rng.sample(range(3000), i % 9)]) for i in range(600, -1, -1)
    ]
    rows += [(None, [-2] * 12), (None, [-3, -3]), (700, [-2]), *[(701, [-4, -1])] * 2]
    df = create_small_df(spark, rows, "owner long, hashes array<long>").repartition(3)
    first_by_hash, expected = {}, Counter()
    for owner, hashes in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for pos, value in enumerate(hashes):
            if (first := first_by_hash.setdefault(value, (owner, pos))) != (owner, pos):
                expected[owner, pos, *first] += 1
    mapper = BatchFlatMapper(df.schema, explode_hashes, ["hashes"], "at int, hash long")
    assert (
        Counter(map(tuple, find_non_first_entries(df, mapper, "hash", 0).collect()))
        == expected
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-5000, 5000, 10)
    candidate_ids = {row.id for row in bloom_prefilter(df, keys_df, "id").collect()}
    assert candidate_ids >= set(range(-5000, 5000, 10)) and len(candidate_ids) < 2000
    assert bloom_prefilter(df, keys_df.limit(0), "id").collect() == []


def test_row_udf_receives_nested_values_and_nulls_unchanged(spark):
    record = {"n": 2**63 - 1, "bytes": b"\0a\0", "inner": [1, None]}
    values = [None, [], [None, record, dict.fromkeys(record)], [record]] * 300
    schema = "no int, value array<struct<n: long, bytes: binary, inner: array<int>>>"
    df = create_small_df(spark, list(enumerate(values)), schema).coalesce(1)
    actual = df.select("no", make_row_udf(repr, "string")("value")).collect()
    assert dict(actual) == dict(enumerate(map(repr, values)))


@pytest.mark.parametrize("max_last_edges", [0, 1000])
def test_connected_components_of_chain_star_and_random_edges(spark, max_last_edges):
    rng = random.Random(1)
    edges = (
        {(n, n + 1) for n in range(60)}
        | {(n, -1) for n in range(100, 200)}
        | {(70, 70)}
    )
    edges |= {(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)}
    expected = components(
        range(-1, 400), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    edges_df = create_small_df(spark, sorted(edges), "x long, y long")
    actual = connected_components(edges_df, max_last_edges).collect()
    assert group_by_value(actual) == {group for group in expected if len(group) > 1}
    assert len(actual) == len(dict(actual))
