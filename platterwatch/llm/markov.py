"""Byte-level variable-order Markov models of text, with Witten-Bell smoothing.

A model is a table with one row per n-gram. It is unpruned and grows with the corpus, so smoothing
and scoring use joins and the model never has to fit in a single process's memory.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterwatch.llm.batches import flat_map_rows
from platterwatch.llm.frames import materialize, utf8_bytes
from platterwatch.operators.joins import look_up

MAX_ORDER = 6

# Start-of-text padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_BEFORE, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256


def _explode_ngrams(texts: DataFrame, order: int, *keep_cols: str) -> DataFrame:
    """Emit one row per symbol of ``text``, with its context and the symbol packed into ``gram``."""

    def encode_ngrams(body: bytes) -> tuple[np.ndarray]:
        byte_windows = np.ndarray(
            len(body) + 1, ">i8", _BEFORE * 7 + body + _END, strides=1
        )
        return (byte_windows & _ALPHABET_SIZE ** (order + 1) - 1,)

    return flat_map_rows(
        texts.select(*keep_cols, utf8_bytes().alias("body")),
        encode_ngrams,
        ["body"],
        "gram long",
    )


def _truncate_context(context_len: int) -> Column:
    """Truncate ``gram`` to its symbol and the last ``context_len`` bytes of context."""
    return F.col("gram") % _ALPHABET_SIZE ** (context_len + 1)


def _interpolation_weights(
    counts: DataFrame, models: Sequence[str], order: int
) -> DataFrame:
    """Compute the Witten-Bell terms for each n-gram and ``context`` length.

    ``own`` is the discounted probability and ``left`` is the backoff weight for shorter contexts.
    A context retains more probability mass the more often it occurs and the fewer distinct symbols
    follow it. Each context has at most 256 rows, however frequent it is.
    """
    suffixes = [
        F.struct(
            F.lit(context_len).alias("context"),
            _truncate_context(context_len).alias("gram"),
        )
        for context_len in range(order + 1)
    ]
    context_window = Window.partitionBy("context", F.shiftright("gram", 8))

    def compute_weights(model: str) -> Column:
        escape = F.greatest(F.count_if(F.col(model) > 0).over(context_window), F.lit(1))
        total = F.sum(model).over(context_window) + escape
        return F.struct(
            (F.col(model) / total).alias("own"), (escape / total).alias("left")
        )

    return (
        counts.select(F.inline(F.array(*suffixes)), *models)
        .groupBy("context", "gram")
        .agg(*[F.sum(model).alias(model) for model in models])
        .select(
            "context",
            "gram",
            *[compute_weights(model).alias(model) for model in models],
        )
    )


def gram_probabilities(
    texts: DataFrame, models: Sequence[str], order: int
) -> DataFrame:
    """Return each ``gram`` in the texts with the probability of its last symbol under each model.

    ``models`` names the columns holding each text's weight in each model, which may be zero.
    A model with no counts is uniform over all bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 0 to {MAX_ORDER}")
    aggs = [F.sum(model).alias(model) for model in models]
    counts = _explode_ngrams(texts, order, *models).groupBy("gram").agg(*aggs)
    weights = materialize(_interpolation_weights(counts, models, order), "gram-shares")

    probabilities = weights.filter("context = 0").selectExpr(
        "gram",
        *[
            f"{model}.own + {model}.left / {_ALPHABET_SIZE} AS {model}"
            for model in models
        ],
    )
    # An n-gram has at most 256 one-byte extensions, so none of these joins has a hot key.
    for context_len in range(1, order + 1):
        backoff = probabilities.select(
            F.col("gram").alias("suffix"), F.struct(*models).alias("shorter")
        )
        probabilities = (
            weights.filter(F.col("context") == context_len)
            .withColumn("suffix", _truncate_context(context_len - 1))
            .join(backoff, "suffix")
            .selectExpr(
                "gram", *[f"{m}.own + {m}.left * shorter.{m} AS {m}" for m in models]
            )
        )
    return materialize(probabilities, "gram-probabilities")


def mean_log_likelihoods(
    texts: DataFrame, models: Sequence[str], order: int
) -> DataFrame:
    """Return the mean per-symbol log-likelihood of each ``id`` for each `gram_probabilities` model.

    ``texts`` must be a materialized table with a unique ``id``. The end-of-text marker counts as a
    symbol. Hot n-grams, such as 'http', are salted once the model is too large to broadcast.
    """
    probabilities = gram_probabilities(texts, models, order)
    symbols = look_up(
        _explode_ngrams(texts, order, "id"), probabilities, ["gram"], "inner"
    )
    return symbols.groupBy("id").agg(
        *[F.avg(F.log(model)).alias(model) for model in models]
    )
