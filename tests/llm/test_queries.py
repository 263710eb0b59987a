"""Tests for the corpus queries on the sample tables."""

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from platterwatch.llm import queries, queries_sql
from tests.comparing import assert_same_rows, pairwise_auc, run_sql
from tests.llm import test_subspaces
from tests.llm.test_repeats import reference_repeat_masks
from tests.llm.test_sanitising import reference_identifiers, reference_term_spans
from tests.llm.test_simhash import reference_groups


@pytest.fixture(scope="module")
def data_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]

    def run_query(name):
        return getattr(queries, name.removeprefix("test_"))(
            spark.newSession(), data_dir
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in test_names}


@pytest.fixture
def result(request, results):
    """Return the result of the query that the current test is named after."""
    return results[request.node.name].result()


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


def pair_rows_with_texts(result, texts) -> list[tuple[dict, str]]:
    assert sorted(result["doc_id"].to_pylist()) == sorted(texts)
    return [(row, texts[row["doc_id"]]) for row in result.to_pylist()]


def test_paragraph_dedup(result, texts):
    def ngrams(text, n):
        words = text.encode().lower().split()
        return [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]

    def line_shingles(text):
        return Counter(
            filter(None, (frozenset(ngrams(line, 5)) for line in text.split("\n")))
        )

    def has_near_duplicate(line):
        return (
            sum(5 * len(line & other) >= 4 * len(line | other) for other in all_lines)
            > 1
        )

    all_lines = [
        line for text in texts.values() for line in line_shingles(text).elements()
    ]
    ngram_counts = Counter(
        ngram for text in texts.values() for ngram in ngrams(text, 15)
    )
    for row, text in pair_rows_with_texts(result, texts):
        assert len(text.split()) - len(row["text"].split()) == row["n_removed_words"]
        if row["text"] != text and not line_shingles(text):
            (original_id,) = row["first_doc_ids"]
            assert row["text"] == "" and ngrams(text, 1) == ngrams(
                texts[original_id], 1
            )
        elif row["text"] != text and not any(
            ngram_counts[ngram] > 1 for ngram in ngrams(text, 15)
        ):
            removed = line_shingles(text) - line_shingles(row["text"])
            assert (
                removed
                and all(map(has_near_duplicate, removed))
                and line_shingles(row["text"]) < line_shingles(text)
            )
        assert all(first_id <= row["doc_id"] for first_id in row["first_doc_ids"])
    before, after = (
        Counter(ngram for text in corpus for ngram in set(ngrams(text, 50)))
        for corpus in (texts.values(), result["text"].to_pylist())
    )
    assert max(before.values()) > max(after.values()) == 1
    retained_lines = sum(map(line_shingles, result["text"].to_pylist()), Counter())
    assert max(Counter(all_lines).values()) > max(retained_lines.values()) == 1


def test_repeated_bytes(result, texts):
    masks = reference_repeat_masks([text.encode() for text in texts.values()], 400)
    for row, text in pair_rows_with_texts(result, texts):
        is_removed = masks[text.encode()]
        digest = sha256(np.frombuffer(text.encode(), np.uint8)[~is_removed]).hexdigest()
        num_spans = np.sum(np.diff(is_removed.astype(int), prepend=0) == 1)
        assert list(row.values())[1:] == [
            len(is_removed),
            is_removed.sum(),
            num_spans,
            digest,
        ]


def test_simhash_groups(result, texts):
    expected = {
        (n, f"{fingerprint:016x}", min_id)
        for n, fingerprint, min_id in reference_groups(list(texts.items()))
    }
    assert {
        tuple(row.values()) for row, _ in pair_rows_with_texts(result, texts)
    } == expected


def test_source_mix(result, texts):
    assert all(
        row["size"] == len(text.split())
        for row, text in pair_rows_with_texts(result, texts)
    )
    mix = result.to_pandas()
    sources = mix.groupby(["source", "source_size", "target"], as_index=False).sum()
    assert (mix.taken <= 2 * mix["size"]).all()
    assert (sources["size"] == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (mix.taken % mix["size"] == 0).all()
    max_doc_sizes = mix.groupby("source")["size"].max().to_numpy()
    assert ((sources.taken - sources.target).abs() <= (max_doc_sizes + 1) / 2).all()
    target_per_weight = sources.target / np.resize([3, 1, 2], len(sources))
    assert np.allclose(
        target_per_weight[sources.target < 2 * sources.source_size],
        target_per_weight.max(),
    )


def test_benchmark_overlap(result, data_dir):
    assert_same_rows(result, run_sql(queries_sql.BENCHMARK_OVERLAP, data_dir))


def test_personal_data(result, texts):
    term_spans = reference_term_spans(list(texts.values()))
    for row, text in pair_rows_with_texts(result, texts):
        spans = reference_identifiers(text)
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            s[0] for s in spans
        )
        assert all(
            row[f"n_{kind}"] == counts[kind]
            for kind in ("email", "ip", "card", "phone")
        )
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest()
        assert row["spans"] == ",".join(
            "%s:%d:%d" % span for span in spans + term_spans[text]
        )


def test_quality_scores(result, texts, data_dir):
    for row, _ in pair_rows_with_texts(result, texts):
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    labelled = result.to_pandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    assert pairwise_auc(labelled.quality, labelled.score) > 0.9


def test_embedding_duplicates(result, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    expected = test_subspaces.plain_groups(np.stack(embeddings.embedding).astype(float))
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == expected


def test_article_texts(result, data_dir):
    pages = pd.read_parquet(f"{data_dir}/pages.parquet").merge(
        result.to_pandas(), how="outer"
    )
    for page in pages.itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(" ".join(block) for block in blocks if block)
        assert page.n_chars == len(page.text)


def test_nearest_embeddings(result, data_dir):
    assert_same_rows(result, run_sql(queries_sql.NEAREST_EMBEDDINGS, data_dir))


def test_url_verdicts(result, data_dir):
    pages = pd.read_parquet(f"{data_dir}/pages.parquet").merge(
        result.to_pandas(), how="outer"
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for page in pages.itertuples():
        assert f"://{page.host}{page.path}" in page.url.lower()
        matching_rules = [
            rule.host + rule.path
            for rule in queries.URL_RULES
            if f".{page.host}".endswith(f".{rule.host}")
            and page.path.startswith(rule.path)
        ]
        assert (page.rule if pd.notna(page.rule) else None) == max(
            matching_rules, key=len, default=None
        )
        predicted_verdict = "block" if page.block_probability > 0.5 else "allow"
        assert page.verdict == verdicts.get(page.rule, predicted_verdict)
