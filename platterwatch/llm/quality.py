"""Classify document quality with boosted trees over per-document text features."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.batches import make_row_udf
from platterwatch.llm.boosted_trees import FlatTrees, HistogramBoosting
from platterwatch.llm.frames import materialize, utf8_bytes
from platterwatch.operators.joins import look_up

MAX_TRAINING_ROWS = 50_000
DEFAULT_QUALITY_THRESHOLD = 0.3

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": string.punctuation.encode().translate(None, b".,;:!?"),
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in members for b in range(256)] for members in _BYTE_CLASSES.values()], float
)

FEATURE_NAMES = (
    *(f"{name}_byte_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "words",
    "bytes_per_word",
    "vocabulary_growth",
    "commonest_word_share",
    "doubled_word_share",
    "short_word_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def statistics(body: bytes) -> list[float]:
    """Compute the language-independent features of a whole UTF-8 text, in `FEATURE_NAMES` order.

    All features are 0 for an empty text.
    """
    byte_freqs = np.bincount(np.frombuffer(body, np.uint8), minlength=256) / max(
        len(body), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = body.split()
    lines = [line for line in map(bytes.strip, body.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    return [
        *_BYTE_CLASS_MATRIX @ byte_freqs,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        len(words),
        len(body) / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        sum(n for word, n in word_counts.items() if len(word) <= 3) / n_words,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    ]


def _sample_by_hash(df: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows from a materialized DataFrame.

    A loose prefilter on the hash keeps most rows out of the single task that merges the results.
    """
    row_hash = F.xxhash64(*columns)
    fraction = (2 * max_rows + 100) / max(
        df.agg(F.approx_count_distinct(row_hash)).first()[0], 1
    )
    return (
        df.filter(row_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: HistogramBoosting = HistogramBoosting(),
) -> FlatTrees:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from texts joined on ``doc_id``.

    The trees are fitted on the driver, on a sample of at most ``max_training_rows`` labelled
    documents. The sample is selected by a hash of the id, so it is independent of partitioning.

    Labels that are null, have no id or matching document, or conflict with each other are ignored,
    and duplicates count once. With no usable labels, as with empty tables, every score is 0.5.
    Other columns are ignored.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = _sample_by_hash(
        materialize(valid_labels, "labels"), ["doc_id"], max_training_rows
    )
    sample = materialize(sample, "sample")
    labelled_docs = look_up(docs.select("doc_id", "text"), sample, ["doc_id"], "inner")
    features = make_row_udf(statistics, "array<double>")(utf8_bytes()).alias("inputs")
    examples = materialize(
        labelled_docs.select("doc_id", "label", features), "examples"
    )
    # Reapply the limit, because duplicate ids can fan out in the join.
    table = _sample_by_hash(examples, ["doc_id", "inputs"], max_training_rows).toArrow()
    feature_matrix = (
        table["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(feature_matrix, table["label"].to_numpy())


def quality_score(model: FlatTrees, text_column: str = "text") -> Column:
    """Return the probability that a text is high quality, computed from its full content alone.

    Null texts are scored as empty. Scoring does not require a shuffle.
    """

    @F.arrow_udf("double")
    def score(bodies: pa.Array) -> pa.Array:
        features = np.array([statistics(body.as_py()) for body in bodies])
        return pa.array(model.probabilities(features.reshape(-1, len(FEATURE_NAMES))))

    return score(utf8_bytes(text_column))


def drop_low_quality(
    docs: DataFrame, model: FlatTrees, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose `quality_score` is at least ``threshold``, preserving all columns.

    Duplicate rows are kept or dropped together. Empty input produces empty output.
    """
    return docs.filter(quality_score(model) >= threshold)
