"""Redact personal data and the terms from which it could be inferred.

Implements information-theoretic sanitisation (Sánchez and Batet, 2016). A protected entity c has
information content IC(c) = -log p(c), of which a term t reveals the pointwise mutual information
PMI(c, t) = log(p(c, t) / (p(c) p(t))). A term discloses the entity when PMI / IC reaches a
threshold. It is then generalised, or removed if its generalisation also discloses the entity.
Probabilities are document frequencies divided by the number of documents in the corpus.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.batches import make_row_udf, configure_arrow_batch_size
from platterwatch.llm.frames import (
    document_key,
    pack_row,
    materialize,
    materialize_with_cleanup,
    unpack_row,
    well_formed_text,
)
from platterwatch.llm.identifiers import Span, extract_digits, find_identifiers, mask
from platterwatch.llm.windows import changes

_TERM = re.compile(r"\w+")
_SPANS = "array<struct<kind: string, start: int, end: int, replacement: string>>"

# Wildcard for any entity or any term, so that one table can hold both marginal counts.
_ANY = ""
_COUNTS = ["entity", "term", "documents"]
_GROUPS = ["entity_group", "term_group"]

# Tolerance that stops rounding errors from pruning a pair exactly on the threshold.
_SLACK = 1e-9


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to redact and how strictly.

    All identifiers and the lower-case ``protected_terms`` are protected. A term co-occurs with an
    entity if both appear anywhere in the same document. It discloses the entity if PMI / IC reaches
    ``threshold`` and they co-occur in at least ``min_documents`` documents; a minimum of one would
    flag every rare word. A term generalises to its entry in ``broader``, falling back to its stem.
    """

    threshold: float = 0.9
    min_documents: int = 2
    protected_terms: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3

    def generalised(self, term: str) -> str:
        return self.broader.get(term) or term[: self.stem_length] + "*"

    def entities(self, text: str) -> list[Span]:
        spans = find_identifiers(text)
        if self.protected_terms:
            matches = (
                m for m in _TERM.finditer(text) if m[0].lower() in self.protected_terms
            )
            spans += [
                Span("protected", *match.span(), "[PROTECTED]") for match in matches
            ]
        return spans

    def contents(self, text: str) -> dict:
        """Extract a text's distinct ``entities`` and other ``terms``, including generalisations."""
        spans = self.entities(text)
        tokens = " ".join(set(_mask_spans(text, spans).split()))
        return {
            "entities": sorted(_names(text, spans)),
            "terms": sorted(set(self._forms(tokens))),
        }

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the document frequency of each entity and each term, per batch of texts."""
        for batch in batches:
            entity_counts = Counter({_ANY: batch.num_rows})
            masked_texts = []
            for text in batch[0].to_pylist():
                entities = self.entities(text)
                entity_counts.update(_names(text, entities))
                masked_texts.append(_mask_spans(text, entities))
            yield pa.record_batch(
                [
                    [*entity_counts],
                    [_ANY] * len(entity_counts),
                    [*entity_counts.values()],
                ],
                _COUNTS,
            )
            terms, doc_counts = self._document_frequencies(masked_texts)
            yield pa.record_batch(
                [pa.repeat(_ANY, len(terms)), terms, doc_counts], _COUNTS
            )

    def _forms(self, text: str) -> list[str]:
        """Return the lower-cased terms of a text, followed by their generalisations."""
        terms = [term.lower() for term in _TERM.findall(text)]
        return terms + [self.generalised(term) for term in terms]

    def _document_frequencies(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return each form and its document frequency, analysing each distinct token only once."""
        tokens = pc.ascii_split_whitespace(pa.array(texts))
        token_codes = tokens.flatten().dictionary_encode()
        distinct_tokens = token_codes.dictionary.to_pylist()
        forms = pa.array(map(self._forms, distinct_tokens), pa.list_(pa.string()))
        form_codes = forms.flatten().dictionary_encode()
        token_forms = pa.ListArray.from_arrays(forms.offsets, form_codes.indices).take(
            token_codes.indices
        )
        text_indices = tokens.value_parent_indices().take(
            token_forms.value_parent_indices()
        )
        pairs = np.sort(
            token_forms.flatten().to_numpy() * np.int64(len(texts))
            + text_indices.to_numpy()
        )
        return form_codes.dictionary, np.bincount(pairs[changes(pairs)] // len(texts))

    def rewrite(self, text: str, disclosing_terms: list[str] | None) -> dict:
        """Redact entities and ``disclosing_terms``, returning the sanitised text and its spans."""
        spans = self.entities(text)
        unsafe_terms = set(disclosing_terms or ())
        for match in _TERM.finditer(_mask_spans(text, spans)) if unsafe_terms else ():
            if (term := match[0].lower()) in unsafe_terms:
                generalised = self.generalised(term)
                is_safe = (
                    generalised not in unsafe_terms
                    and generalised not in self.protected_terms
                )
                spans.append(
                    Span("term", *match.span(), generalised if is_safe else "[REMOVED]")
                )
        return {"text": mask(text, spans), "spans": spans}


def _names(text: str, entities: list[Span]) -> set[str]:
    """Return a ``kind:value`` name for each entity, normalising case and digit formatting."""
    values = ((kind, text[start:end]) for kind, start, end, _ in entities)
    return {
        f"{k}:{extract_digits(v) if k in ('card', 'phone') else v.lower()}"
        for k, v in values
    }


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace the spans with spaces, preserving character offsets."""
    if not spans:
        return text
    characters = list(text)
    for span in spans:
        characters[span.start : span.end] = " " * (span.end - span.start)
    return "".join(characters)


def find_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``entity``, ``term``, ``documents`` (co-occurrence count) and ``share`` (PMI / IC).

    Lists every pair that meets the policy's ``min_documents``. An entity that appears in every
    document carries no information, so its shares are 0. This report is meant for auditing a policy
    and has one row per pair, so it can be large; `sanitise` never enumerates these pairs.
    """
    entities, terms, cooccurrences = _meetings(
        docs, _filter_docs_with_entities(docs, policy), policy, -math.inf
    )
    return (
        _shares(cooccurrences, policy)
        .join(entities.select("entity", "entity_group").distinct(), "entity_group")
        .join(terms.select("term", "term_group").distinct(), "term_group")
        .select("entity", "term", "documents", "share")
    )


def _contains_entity(policy: RedactionPolicy) -> Column:
    return make_row_udf(lambda text: bool(policy.entities(text)), "boolean")(
        well_formed_text()
    )


def _filter_docs_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Materialize the ``row`` and ``key`` of each document that contains an entity."""
    return materialize(
        pack_row(docs.filter(_contains_entity(policy)), key=document_key()), "exposed"
    )


def _compute_marginal_counts(
    docs: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame, int]:
    """Return entity and term document frequencies that meet the minimum, and the corpus size."""
    configure_arrow_batch_size(docs.sparkSession)
    counts = (
        docs.select(well_formed_text())
        .mapInArrow(policy.count, "entity string, term string, documents long")
        .groupBy("entity", "term")
        .agg(F.sum("documents").alias("documents"))
    )
    counts = materialize(
        counts.filter(F.col("documents") >= policy.min_documents), "term-counts"
    )
    any_entity = F.col("entity") == _ANY
    any_term = F.col("term") == _ANY
    total_docs = (
        counts.filter(any_entity & any_term)
        .agg(F.zeroifnull(F.max("documents")))
        .first()[0]
    )
    return (
        counts.filter(any_term).drop("term"),
        counts.filter(any_entity).drop("entity"),
        total_docs,
    )


def _with_group_id(postings: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_group``, shared by values with the same ``documents`` count and set of keys."""
    postings = materialize(postings, "holdings")
    key_digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "key")).alias(f"digest{seed}")
        for seed in (0, 1)
    ]
    group_id = F.struct("documents", *key_digests).alias(f"{name}_group")
    groups = materialize(postings.groupBy(name, "documents").agg(group_id), "groups")
    return postings.join(groups.drop("documents"), name)


def _meetings(
    docs: DataFrame,
    docs_with_entities: DataFrame,
    policy: RedactionPolicy,
    min_share: float,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the entities, terms and group pairs that may reach ``min_share``, per ``key``.

    Entities or terms that occur in the same documents have equal shares, so they are grouped. A
    list of thousands of names and addresses then becomes one pair, however often it is duplicated.
    """
    entity_counts, term_counts, total_docs = _compute_marginal_counts(docs, policy)
    contents_udf = make_row_udf(
        policy.contents, "struct<entities: array<string>, terms: array<string>>"
    )
    contents = docs_with_entities.select(
        "key", contents_udf(well_formed_text("row.text")).alias("has")
    )
    contents = materialize(contents.select("key", "has.*"), "contents")
    entities = (
        contents.select("key", F.explode("entities").alias("entity"))
        .join(entity_counts, "entity")
        .groupBy("key", "entity", "documents")
        .agg(F.count("*").alias("copies"))
    )
    entities = _with_group_id(entities, "entity")

    # PMI is highest when a term occurs in all of the entity's documents. Reaching min_share thus
    # requires df(term) <= df(entity) * (N / df(entity)) ** (1 - min_share), so pruning is lossless.
    entity_doc_freq = F.col("entity_group.documents")
    max_term_doc_freq = entity_doc_freq * F.pow(
        total_docs / entity_doc_freq, 1 - min_share + _SLACK
    )
    terms = (
        contents.join(
            entities.groupBy("key").agg(F.max(max_term_doc_freq).alias("limit")), "key"
        )
        .select("key", "limit", F.explode("terms").alias("term"))
        .join(term_counts, "term")
        .filter("documents <= limit")
    )
    terms = _with_group_id(terms, "term")
    cooccurrences = _generate_candidate_pairs(
        entities.select("key", "copies", "entity_group").distinct(),
        materialize(terms.select("key", "term_group").distinct(), "term-groups"),
        F.col("term_group.documents") <= max_term_doc_freq,
        policy.min_documents,
    )
    return entities, terms, cooccurrences.withColumn("total", F.lit(total_docs))


def _generate_candidate_pairs(
    entities: DataFrame, terms: DataFrame, pair_filter: Column, min_documents: int
) -> DataFrame:
    """Return each document's group pairs that pass ``pair_filter``, pruning some infrequent ones.

    A pair must occur in ``min_documents`` documents, so an entity's document with the most terms is
    only probed for pairs found in its other documents. This avoids a quadratic blow-up on documents
    such as directories, where every person would be paired with every other.
    """
    entities = entities.join(
        terms.groupBy("key").agg(F.count("*").alias("width")), "key"
    )
    widest_docs = entities.filter(F.col("copies") < min_documents).groupBy(
        "entity_group"
    )
    widest_docs = widest_docs.agg(
        F.max(F.struct("width", "key", "copies")).alias("widest")
    )
    entities = materialize(
        entities.join(materialize(widest_docs, "widest"), "entity_group", "left"),
        "holders",
    )
    other_pairs = (
        entities.filter("NOT key <=> widest.key").join(terms, "key").filter(pair_filter)
    )
    probe_pairs = other_pairs.select("widest.key", "widest.copies", *_GROUPS).distinct()
    return probe_pairs.join(terms, ["key", "term_group"]).unionByName(
        other_pairs.select(probe_pairs.columns)
    )


def _shares(cooccurrences: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Compute PMI / IC for each group pair that co-occurs in at least ``min_documents``."""
    information_content = F.log(F.col("total") / F.col("entity_group.documents"))
    pmi = information_content + F.log(
        F.col("documents") / F.col("term_group.documents")
    )
    return (
        cooccurrences.groupBy(*_GROUPS, "total")
        .agg(F.sum("copies").alias("documents"))
        .filter(F.col("documents") >= policy.min_documents)
        .withColumn("share", F.zeroifnull(F.try_divide(pmi, information_content)))
    )


def _find_unsafe_terms(
    docs: DataFrame, docs_with_entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``terms`` that disclose an entity, for each document ``key`` that has any."""
    _, terms, cooccurrences = _meetings(
        docs, docs_with_entities, policy, policy.threshold
    )
    disclosing_pairs = _shares(cooccurrences, policy).filter(
        F.col("share") >= policy.threshold
    )
    unsafe = cooccurrences.join(
        materialize(disclosing_pairs, "disclosing"), _GROUPS, "left_semi"
    )
    unsafe = terms.join(
        unsafe.select("key", "term_group").distinct(), ["key", "term_group"]
    )
    return unsafe.groupBy("key").agg(F.collect_set("term").alias("terms"))


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans_column: str = "spans",
) -> DataFrame:
    """Mask entities in ``text`` and replace the terms that disclose them.

    Adds ``spans_column``, an array of ``kind``, ``start``, exclusive ``end`` (in code points of the
    original text) and ``replacement``, ordered by kind and then by start. The kinds are
    `identifiers.IDENTIFIER_KINDS`, then 'protected' and 'term'. A disclosing term is replaced
    throughout every document that contains its entity. Documents without an entity are returned
    unchanged and are never shuffled.

    A null text stays null and has no spans. Texts are never truncated. Duplicate rows each count as
    a document and get the same result, and ids may be null. The threshold is inclusive. Empty input
    yields empty output, and other columns pass through.
    """
    docs_with_entities = _filter_docs_with_entities(docs, policy)
    unsafe_terms = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_unsafe_terms(docs, docs_with_entities, policy),
        "unsafe",
    )
    rewrite_udf = make_row_udf(policy.rewrite, f"struct<text: string, spans: {_SPANS}>")
    rewritten = docs_with_entities.join(unsafe_terms, "key", "left").select(
        "row", rewrite_udf(well_formed_text("row.text"), "terms").alias("new")
    )
    redacted_docs = unpack_row(
        rewritten, text=F.col("new.text"), **{spans_column: F.col("new.spans")}
    )
    docs_without_entities = docs.filter(~_contains_entity(policy))
    return docs_without_entities.withColumn(spans_column, F.array().cast(_SPANS)).union(
        redacted_docs
    )
