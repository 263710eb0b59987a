"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Every stage processes the full text, accepts nulls in any column and
returns an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.llm.decontamination import drop_contaminated
from platterwatch.llm.frames import materialize_with_cleanup
from platterwatch.llm.mixing import mix_sources
from platterwatch.llm.quality import drop_low_quality
from platterwatch.llm.queries import RECIPE, fit_quality_classifier, read_table
from platterwatch.llm.sanitising import sanitise
from platterwatch.llm.simhash import SimHashConfig, drop_near_duplicates


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Scores equal to the threshold are kept.

    Null text is scored as an empty string, and duplicate rows get the same score.
    """
    return drop_low_quality(docs, fit_quality_classifier(docs, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash cluster.

    Exact duplicates form a cluster, as do documents with no words.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in the text and update ``n_chars`` for the affected rows, if that column exists.

    No rows are dropped. Terms exactly at the disclosure threshold are masked.
    """
    spans_col = f"spans_{uuid.uuid4().hex}"
    masked_df = sanitise(docs, spans_column=spans_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(spans_col)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into shuffled shards, with one row per sampled occurrence.

    Documents with no words are excluded. If including a document overshoots its source's target
    by the same amount as excluding it would undershoot, the document is included.
    """
    mixed_df = mix_sources(docs, RECIPE)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_prose),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is materialized to shared storage and deleted once the next stage finishes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)
