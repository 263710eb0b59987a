"""Group the spelling variants in a corpus under their most frequent forms.

A word's *form* is the most frequent word at edit distance 1, provided it is much more frequent than
the word itself. Following forms transitively leads to the word's *root*, which identifies its
group. The `grams` module finds the word pairs at edit distance 1.
"""

import re
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.batches import make_row_udf
from platterwatch.llm.frames import (
    document_key,
    pack_row,
    materialize,
    materialize_with_cleanup,
    unpack_row,
    well_formed_text,
)
from platterwatch.llm.grams import GramIndexConfig, near_words
from platterwatch.operators.joins import look_up

_WORD_PATTERN = "[a-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingVariantConfig:
    """Which words take part, and how many times more frequent than a word its form must be."""

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    index: GramIndexConfig = GramIndexConfig()

    def __post_init__(self):
        if self.min_ratio <= 1:
            raise ValueError("a form must be more frequent than its variants")


def tokenize_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of ASCII or Latin-1 letters, lower-casing A-Z.

    Null and empty texts yield no rows. Texts are never truncated, and duplicate rows are preserved.
    """
    lowercase_text = F.translate(
        well_formed_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokens = F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    return docs.select("doc_id", F.explode(tokens).alias("word"))


def find_spelling_groups(
    occurrences: DataFrame, config: SpellingVariantConfig = SpellingVariantConfig()
) -> DataFrame:
    """Return one row per ``word`` in ``occurrences`` that meets the minimum length and count.

    Each row has the word's ``form`` (or null), its ``root`` (the word itself if it has no form),
    its count ``n``, its number of neighbours at edit distance 1 ``n_near``, and the form's count
    ``form_n``.

    Ties between equally frequent neighbours go to the smallest in code-point order. Null words are
    ignored, duplicate rows are each counted, and words may be of any length. Empty input yields
    empty output, and other columns are ignored. Counts are partially aggregated before the shuffle,
    so very frequent words do not cause skew.
    """
    return materialize_with_cleanup(
        occurrences.sparkSession, lambda: _build_groups(occurrences, config), "groups"
    )


def normalize_spelling(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each variant in ``text`` with its root, using ``groups`` from `find_spelling_groups`.

    The variant's case is preserved if it is capitalised or all upper-case. Adds ``n_respelled``,
    the number of replacements. The groups may come from another corpus.

    Texts are never truncated. Those without a variant, including null and empty ones, are returned
    unchanged. Duplicate rows get the same result. Empty input yields empty output, and other
    columns pass through.
    """
    words = tokenize_words(docs.select(document_key().alias("doc_id"), "text")).toDF(
        "key", "word"
    )
    variants = look_up(
        words, groups.filter("word != root").select("word", "root"), ["word"], "inner"
    )
    variants_by_doc = variants.groupBy("key").agg(
        F.collect_set(F.array("word", "root")).alias("roots")
    )
    rewrite_udf = make_row_udf(_replace_variants, "struct<text: string, words: long>")
    rewritten = (
        pack_row(docs, key=document_key())
        .join(materialize(variants_by_doc, "variants"), "key", "left")
        .withColumn(
            "new",
            rewrite_udf(
                F.when(F.isnotnull("roots"), well_formed_text("row.text")), "roots"
            ),
        )
    )
    text = F.coalesce("new.text", "row.text")
    return unpack_row(rewritten, text=text, n_respelled=F.zeroifnull("new.words"))


def _replace_variants(text: str | None, roots: list[list[str]] | None) -> dict | None:
    """Replace variants with their roots, working on bytes so that case changes only affect A-Z."""
    if not roots:
        return None
    root_by_word = {word.encode(): root.encode() for word, root in roots}
    num_replaced = 0
    parts = [
        part.encode()
        for part in re.split(f"({_WORD_PATTERN})", text, flags=re.ASCII | re.I)
    ]
    for i, token in enumerate(parts):
        if root := root_by_word.get(token.lower()):
            capitalised = root.upper() if token.isupper() else root.capitalize()
            parts[i] = capitalised if token.isupper() or token[:1].isupper() else root
            num_replaced += 1
    return {"text": b"".join(parts).decode(), "words": num_replaced}


def _build_groups(occurrences: DataFrame, config: SpellingVariantConfig) -> DataFrame:
    word_counts = (
        occurrences.filter(F.length("word") >= config.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize(
        word_counts.filter(F.col("n") >= config.min_count), "vocabulary"
    )
    pairs = materialize(near_words(vocabulary, config.index), "near-words")
    neighbour_stats = (
        pairs.union(pairs.select("other", "word"))
        .join(vocabulary.toDF("other", "other_n"), "other")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.max("other_n").alias("best_n"),
            F.min_by("other", F.struct(-F.col("other_n"), "other")).alias("best"),
        )
    )
    has_form = F.col("best_n") >= config.min_ratio * F.col("n")
    forms = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(has_form, F.col("best")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_form, F.col("best_n")).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    root = F.coalesce("root", "word").alias("root")
    forms_with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return forms_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` with a form by pointer jumping (path doubling)."""
    roots = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS beyond")
        updated_roots = roots.join(next_hops, "root", "left").selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        roots = materialize(updated_roots, "roots")
    return roots.drop("moved")
