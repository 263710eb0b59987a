"""Tests for URL rules and character n-gram models. All hosts are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from platterwatch.llm.boosted_trees import logistic
from platterwatch.llm.markov import gram_probabilities, mean_log_likelihoods
from platterwatch.llm.queries import URL_RULES
from platterwatch.llm.urls import UrlRule, calibrate, classify_urls
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import collected, with_conflicting_columns, words


def pages(spark, urls):
    return with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_likelihoods_match_reference_witten_bell_smoothing(
    spark, configure, broadcast_limit
):
    def iter_transitions(text):
        symbols = ["start"] * 3 + list(text.encode()) + ["end"]
        for i in range(3, len(symbols)):
            yield symbols[i], [tuple(symbols[i - length : i]) for length in range(4)]

    corpus = ["abracadabra", "abré", "", "cadabra"]
    transition_counts = defaultdict(Counter)
    for symbol, contexts in (t for text in corpus for t in iter_transitions(text)):
        for context in contexts:
            transition_counts[context][symbol] += 1

    def log_probability(symbol, contexts):
        p = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            p = (counts[symbol] + len(counts) * p) / (counts.total() + len(counts))
        return math.log(p)

    texts = [*corpus, "abra", "", "zebré"]
    expected = [
        np.mean([log_probability(*t) for t in iter_transitions(text)]) for text in texts
    ]
    rows = [(i, text, int(i < len(corpus)), 0) for i, text in enumerate(texts)]
    df = create_small_df(
        spark, rows, "id long, text string, taught long, untaught long"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    actual = sorted(mean_log_likelihoods(df, ["taught", "untaught"], order=3).collect())
    assert [row.taught for row in actual] == pytest.approx(expected)
    assert [row.untaught for row in actual] == pytest.approx(
        [-math.log(256)] * len(texts)
    )


def test_model_does_not_prune_rare_ngrams(spark):
    texts = spark.range(20_000).selectExpr("sha2(string(id), 256) AS text", "1 AS n")
    padded = [f"^^^^^^{row.text}$" for row in texts.collect()]
    grams = {text[i : i + 7] for text in padded for i in range(len(text) - 6)}
    assert gram_probabilities(texts, ["n"], order=6).count() == len(grams) > 1_000_000


def test_calibration_recovers_logistic_coefficients():
    ratios = np.linspace(-2, 2, 41)
    total = np.full(41, 10_000)
    coefficients = calibrate(ratios, total * logistic(3 * ratios - 1), total)
    assert coefficients == pytest.approx((3, -1), abs=0.01)
    assert calibrate(*np.empty((3, 0))) == pytest.approx((1, 0))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://M.EXAMPLE.com/en/x?a=/b",
            "m.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/#a",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        *[("x://É.net/fr/a://b\nc", "É.net", "/fr/a://b\nc", "net/fr/", "block")] * 2,
        ("http://a.net/FR/", "a.net", "/FR/", None),
        ("http://a.com?x", "a.com", "", None),
        (f"http://a.org/{'b' * 2_000_000}", "a.org", f"/{'b' * 2_000_000}", None),
        *((url, "", "", None) for url in ("example.com/en/", "", None)),
    ]
    actual = collected(
        classify_urls(pages(spark, [case[0] for case in cases]), URL_RULES)
    )
    assert Counter(row["url"] for row in actual) == Counter(case[0] for case in cases)
    for row in actual:
        case = next(case for case in cases if case[0] == row["url"])
        assert (
            tuple(map(row.get, ("url", "host", "path", "rule", "verdict")))[: len(case)]
            == case
        )
        assert row["verdict"] in ("allow", "block")


def test_unmatched_urls_are_classified_by_character_model(spark):
    def make_urls(count, kind, domain):
        return [
            f"http://{word}-{kind}.{domain}/" for word in words(count, (kind, domain))
        ]

    matched = make_urls(400, "casino-bonus", "bad") + make_urls(
        900, "city-library", "good"
    )
    unmatched = make_urls(100, "casino-bonus", "new") + make_urls(
        100, "city-library", "new"
    )
    rules = [UrlRule("block", "bad"), UrlRule("allow", "good")]
    actual = collected(classify_urls(pages(spark, unmatched + matched), rules))
    verdicts = {row["url"]: row["verdict"] for row in actual}
    assert [verdicts[url] for url in unmatched] == ["block"] * 100 + ["allow"] * 100


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    actual = classify_urls(
        pages(spark, ["http://a.bad/", "http://a.bad.org/"]), [UrlRule("block", "bad")]
    )
    verdicts = {row["url"]: row["verdict"] for row in collected(actual)}
    assert verdicts == {"http://a.bad/": "block", "http://a.bad.org/": "allow"}
    assert classify_urls(pages(spark, []), []).collect() == []
