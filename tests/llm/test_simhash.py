"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from platterwatch.llm import golay
from platterwatch.llm.simhash import (
    SimHashConfig,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import (
    collected,
    components,
    documents,
    make_edge_case_rows,
    generate_text,
)

ROWS = [(n, generate_text(400, n % 4) + f" {n}" * (n // 4)) for n in range(40)]
ROWS += [
    (41, "Two  WORDS"),
    (40, "two\twords"),
    (42, "É"),
    (43, "é"),
    (None, "é"),
    *make_edge_case_rows(),
]


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    majority_bits = [2 * bits.count("1") > len(hashes) for bits in zip(*hashes)]
    return sum(bit << pos for pos, bit in enumerate(reversed(majority_bits)))


def reference_groups(rows: list[tuple]) -> Counter:
    """Count the (doc ID, fingerprint, minimum ID in the connected component) tuples for rows."""
    hashed_rows, min_ids = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ], {}
    for group in components(
        [fp for _, fp in hashed_rows], lambda a, b: (a ^ b).bit_count() <= 2
    ):
        ids = [
            doc_id for doc_id, fp in hashed_rows if fp in group and doc_id is not None
        ]
        min_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter((doc_id, fp, min_ids[fp]) for doc_id, fp in hashed_rows)


@settings(deadline=None)
@given(st.integers(0, 2**23 - 1))
def test_words_within_hamming_distance_two_share_a_codeword(word):
    word_ids, indices = golay.nearby_codeword_indices(
        word ^ np.array(golay.bit_flip_masks(23, 2))
    )
    assert set(np.bincount(word_ids)) <= {1, 6}
    assert set(word_ids[np.isin(indices, indices[word_ids == 0])]) == set(word_ids)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(1, 1), (2, 1000), (2, 3), (3, 3), (4, 1000)]
)
def test_edges_connect_all_and_only_similar_fingerprints(spark, distance, max_bucket):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << pos for pos in flipped_bits)
        )
    signed_rows = [(fp - 2**64 * (fp >> 63),) for fp in set(fingerprints)]
    fingerprints_df = create_small_df(spark, signed_rows, "fingerprint long")
    edges_df = link_similar_fingerprints(
        fingerprints_df, SimHashConfig(3, distance, max_bucket)
    )
    edges = {frozenset(fp % 2**64 for fp in edge) for edge in edges_df.collect()}

    def is_close(a, b):
        return (a ^ b).bit_count() <= distance

    assert all(is_close(*edge) for edge in edges)
    assert components(fingerprints, lambda a, b: {a, b} in edges) == components(
        fingerprints, is_close
    )


def test_groups_match_reference(spark):
    actual = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert Counter(
        (n, fp % 2**64, min_id) for n, fp, min_id in actual
    ) == reference_groups(ROWS)
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(documents(spark, ROWS))
    deduplicated_df.explain()
    assert capsys.readouterr().out.partition("Scan")[0].count("Exchange") == 1

    actual = collected(deduplicated_df)
    expected = {
        (doc_id, fp)
        for doc_id, fp, min_id in reference_groups(ROWS)
        if doc_id == min_id
    }
    assert {
        (row["doc_id"], reference_fingerprint(row["text"])) for row in actual
    } == expected
    assert len(actual) == len(expected)
    assert all((row["doc_id"], row["text"]) in ROWS for row in actual)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
