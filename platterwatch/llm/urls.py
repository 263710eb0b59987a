"""Classify URLs as allowed or blocked using rules, with a character-level model as the fallback.

One character model is trained on the URLs that the rules allow, and another on those they block.
Unmatched URLs are scored by their per-character log-likelihood ratio, which is converted to a
probability by Platt scaling on held-out URLs (Platt, 1999).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.boosted_trees import logistic
from platterwatch.llm.frames import pack_row, materialize, unpack_row, well_formed_text
from platterwatch.llm.markov import mean_log_likelihoods

_VERDICTS = ("allow", "block")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModelConfig:
    """Settings for the character models, which use up to ``order`` bytes of context.

    One in ``folds`` rule-labelled URLs is held out for calibration. A URL is blocked if its block
    probability exceeds ``block_above``.
    """

    order: int = 4
    folds: int = 5
    block_above: float = 0.5


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path``, and the ``rule`` and ``verdict`` of the longest matching rule."""
    url_pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        F.coalesce(F.regexp_extract("url", url_pattern, n), F.lit("")) for n in (1, 2)
    )
    longest_first = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in longest_first
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    url_columns = {
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    return df.withColumns(url_columns).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def calibrate(
    ratios: np.ndarray, blocked_counts: np.ndarray, total_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept from blocked and total URL counts per ratio.

    Weak L2 regularization towards the identity keeps both finite when the classes are separable.
    """
    inputs = np.stack([ratios, np.ones_like(ratios)])
    prior = np.array([1.0, 0.0])
    l2_penalty = 0.1
    coefficients = np.zeros(2)
    for _ in range(50):
        p = logistic(coefficients @ inputs)
        gradient = inputs @ (blocked_counts - total_counts * p) + l2_penalty * (
            prior - coefficients
        )
        hessian = (
            inputs * total_counts * p * (1 - p)
        ) @ inputs.T + l2_penalty * np.eye(2)
        coefficients += np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])


def predict_block_probabilities(
    examples: DataFrame, config: UrlModelConfig = UrlModelConfig()
) -> DataFrame:
    """Return the ``block_probability`` of each distinct ``url``, fit on rows with a ``verdict``.

    The probability is 0.5 unless the training data contains both allowed and blocked URLs.
    """
    verdict_counts = F.struct(
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in _VERDICTS
        ]
    )
    urls = examples.groupBy("url").agg(verdict_counts.alias("ruled"))
    urls = materialize(urls.withColumn("id", F.monotonically_increasing_id()), "urls")

    is_held_out = F.pmod(F.xxhash64("url"), F.lit(config.folds)) == 0
    train_counts = [
        F.when(is_held_out, 0).otherwise(F.col("ruled")[v]).alias(v) for v in _VERDICTS
    ]
    texts = urls.select("id", F.col("url").alias("text"), *train_counts)
    if not all(texts.agg(*map(F.sum, _VERDICTS)).first()):
        return urls.select("url", F.lit(0.5).alias("block_probability"))

    likelihoods = mean_log_likelihoods(texts, _VERDICTS, config.order)
    ratios = likelihoods.selectExpr("id", "block - allow AS ratio")
    scored = materialize(urls.join(ratios, "id"), "url-ratios")
    # Mean log-likelihoods are bounded by a few hundred, so the rounded ratios have low cardinality.
    histogram = (
        scored.filter(is_held_out)
        .groupBy(F.round("ratio", 2).alias("ratio"))
        .agg(F.sum("ruled.block"), F.expr("sum(ruled.allow + ruled.block)"))
    )
    slope, intercept = calibrate(
        *(column.to_numpy() for column in histogram.toArrow().sort_by("ratio"))
    )
    probability = 1 / (1 + F.exp(-slope * F.col("ratio") - intercept))
    return scored.select("url", probability.alias("block_probability"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: UrlModelConfig = UrlModelConfig(),
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of ``url``.

    The longest matching rule sets the verdict, 'allow' or 'block', and blocking rules win ties. If
    no rule matches, ``rule`` is null and the character models decide. Each distinct URL is scored
    once and nothing is grouped by host, so host skew is not a concern. The scores are joined back
    on URL, so drop large columns that are not needed downstream.

    A URL that is null or lacks '://' has an empty host and path, and null is scored as ''. URLs are
    never truncated, and duplicate rows are each counted. A probability equal to the threshold gives
    'allow'. Empty input produces empty output; other columns pass through.
    """
    df = _with_matching_rule(pack_row(pages, url=well_formed_text("url")), rules)
    df = df.join(predict_block_probabilities(df, config), "url")
    predicted_verdict = F.when(
        F.col("block_probability") > config.block_above, "block"
    ).otherwise("allow")
    return unpack_row(
        df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", predicted_verdict),
        block_probability=F.col("block_probability"),
    )
