"""Reports that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.llm import identifiers
from platterwatch.llm.articles import extract_articles
from platterwatch.llm.boosted_trees import FlatTrees
from platterwatch.llm.decontamination import find_benchmark_overlap
from platterwatch.llm.frames import total_span_length
from platterwatch.llm.mixing import MixPlan, MixConfig, compute_document_sizes
from platterwatch.llm.paragraphs import remove_repeated_paragraphs
from platterwatch.llm.quality import (
    DEFAULT_QUALITY_THRESHOLD,
    quality_score,
    train_quality_model,
)
from platterwatch.llm.repeats import remove_repeats
from platterwatch.llm.sanitising import sanitise
from platterwatch.llm.search import quantise_vector, top_inner_products
from platterwatch.llm.simhash import find_near_duplicate_groups
from platterwatch.llm.subspaces import find_embedding_groups
from platterwatch.llm.urls import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


RECIPE = MixConfig(_cyclic_weights, scale=1.5, max_passes=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for testing."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> FlatTrees:
    """Train the quality classifier on ``docs``, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = MixPlan(sizes, RECIPE)
    document = F.struct(*sizes.columns).alias("document")
    samples = (
        plan.draw(sizes, F.col("size")).select(document, "pass_no", "taken").distinct()
    )
    sampled_totals = samples.groupBy("document").agg(F.sum("taken").alias("taken"))
    return (
        sizes.select(document)
        .join(sampled_totals, "document", "left")
        .join(F.broadcast(plan.sources), F.expr("string(document.source) <=> source"))
        .select(
            "document.doc_id",
            "document.size",
            "source_size",
            "target",
            "taken",
            "source",
        )
        .fillna({"taken": 0})
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 400-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + total_span_length("removed")).alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal identifiers and of terms that could reveal them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted class and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(fit_quality_classifier(docs, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and report the documents that contain their first occurrences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.filter("repeats", lambda repeat: repeat["removed"])
    return remove_repeated_paragraphs(docs).select(
        "doc_id",
        F.size("repeats").cast("long").alias("n_repeated"),
        F.size(removed).cast("long").alias("n_removed"),
        "n_removed_words",
        F.array_sort(F.array_distinct(removed["first_doc_id"])).alias("first_doc_ids"),
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", steps=256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, along with the matching rule, if any."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links (cosine similarity >= 0.95) and its component's minimum id."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))
