"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm import sanitising
from platterwatch.llm.identifiers import find_identifiers, mask
from platterwatch.llm.sanitising import RedactionPolicy, find_disclosures, sanitise
from tests.llm.corpus import collected, documents, make_edge_case_rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    "é",
    "7",
    "255",
    "256",
    "0001",
    "b@c.d",
]
FRAGMENTS += ["1.2.3", "+1 555 0100", CARD_NUMBER]


def reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        doubled = "".join(str(2 * digit) for digit in digits(value)[-2::-2])
        checksum = sum(digits(value)[::-2] + digits(doubled))
        return 16 <= len(digits(value)) <= 19 and checksum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_term_spans(
    texts: list[str], threshold: float = 0.9
) -> dict[str, list[tuple]]:
    """Return each text's disclosing term spans by counting all entity-term co-occurrences."""

    def parse_text(text):
        entities = set()
        for kind, start, end in reference_identifiers(masked := text):
            value = text[start:end].lower()
            entities.add(
                (
                    kind,
                    value if kind in ("email", "ip") else re.sub("[^0-9]", "", value),
                )
            )
            masked = masked[:start] + " " * (end - start) + masked[end:]
        words = [
            (match[0].lower(), match.span()) for match in re.finditer(r"\w+", masked)
        ]
        return (
            entities,
            {term for word, _ in words for term in (word, f"{word[:3]}*")},
            words,
        )

    parsed_docs = list(map(parse_text, texts))
    doc_freq = Counter()
    for entities, terms, _ in parsed_docs:
        doc_freq.update([*entities, *terms, *product(entities, terms)])

    def discloses(entity, term):
        info = math.log(len(texts) / doc_freq[entity])
        pair_count = doc_freq[entity, term]
        return (
            pair_count >= 2
            and info + math.log(pair_count / doc_freq[term]) >= threshold * info
        )

    return {
        text: [
            ("term", *span)
            for word, span in words
            if any(discloses(e, word) for e in entities)
        ]
        for text, (entities, _, words) in zip(texts, parsed_docs)
    }


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_and_are_all_masked(text):
    spans = find_identifiers(text)
    assert [span[:3] for span in spans] == reference_identifiers(text)
    assert reference_identifiers(mask(text, spans)) == []


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 500_000} @ {'1' * 500_000} {'0' * 9000}.1.2.3"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def test_masks_card_number_adjacent_to_ip_address():
    text = f"10.0.0.7 {CARD_NUMBER}"
    assert mask(text, find_identifiers(text)) == "[IP] [CARD]"


@pytest.fixture(scope="module")
def letters():
    """Documents where two rare words co-occur with an email address. One has a common prefix."""
    rows = [
        (n, f"Write to Marzipanov of Quixville at q@x.example {n}.") for n in range(3)
    ]
    rows += [(n, f"Write to the market of town {n} at noon.") for n in range(3, 200)]
    return rows + [
        (200, "Unheardof people use z@x.example"),
        (201, "Nothing about gout here"),
    ]


def test_share_is_pmi_divided_by_information_content(spark, letters):
    disclosures = find_disclosures(documents(spark, letters)).collect()
    shares = {row.term: row.share for row in disclosures}
    assert {row.entity for row in disclosures} == {"email:q@x.example"}
    assert shares["quixville"] == shares["qui*"] == shares["marzipanov"] == 1
    expected = math.log((3 / 202) / (3 / 202 * 200 / 202)) / -math.log(3 / 202)
    assert shares["write"] == shares["mar*"] == pytest.approx(expected)


def test_redacts_disclosing_terms_and_preserves_other_text(spark, letters):
    rows = (
        letters
        + make_edge_case_rows()
        + [(None, CARD_NUMBER), *[(300, "+1 555 0100 999")] * 2]
    )
    actual = collected(sanitise(documents(spark, rows)))
    redacted = {
        text: f"Write to mar* of [REMOVED] at [EMAIL] {n}." for n, text in letters[:3]
    }
    redacted |= {letters[200][1]: "Unheardof people use [EMAIL]", CARD_NUMBER: "[CARD]"}
    redacted |= {"+1 555 0100 999": "[PHONE]"}
    expected = [
        (doc_id, redacted.get(text, text), text in redacted) for doc_id, text in rows
    ]
    assert Counter(
        (r["doc_id"], r["text"], bool(r["spans"])) for r in actual
    ) == Counter(expected)

    (spans,) = (row["spans"] for row in actual if row["doc_id"] == 0)
    span_texts = [
        (span["kind"], letters[0][1][span["start"] : span["end"]]) for span in spans
    ]
    assert span_texts == [
        ("email", "q@x.example"),
        ("term", "Marzipanov"),
        ("term", "Quixville"),
    ]


def test_detects_disclosing_term_anywhere_in_document(spark):
    # Synthetic documents, with the name far from the email address in all but one.
    body = " ".join(f"word{n}" for n in range(40))
    far = f"Quixville {body} q@x.example"
    near = f"{body} Quixville q@x.example"
    docs = documents(
        spark, [(0, far), (0, far), (1, near), *((n, body) for n in range(2, 60))]
    )
    shares = {
        row.term: (row.documents, row.share) for row in find_disclosures(docs).collect()
    }
    assert shares["quixville"] == (3, 1)
    assert Counter(row["text"] for row in collected(sanitise(docs))) == {
        f"[REMOVED] {body} [EMAIL]": 2,
        f"{body} [REMOVED] [EMAIL]": 1,
        body: 58,
    }


def test_pruning_keeps_term_exactly_at_threshold(spark):
    texts = (
        ["edge over q@x.example"] * 2 + ["edge over"] * 6 + ["over"] + ["other"] * 23
    )
    actual = collected(
        sanitise(documents(spark, enumerate(texts)), RedactionPolicy(threshold=0.5))
    )
    assert [row["text"] for row in actual if row["spans"]] == [
        "[REMOVED] over [EMAIL]"
    ] * 2


def test_policy_supports_protected_terms_and_custom_generalisations(spark, letters):
    policy = RedactionPolicy(
        protected_terms=frozenset({"gout"}), broader={"quixville": "town"}
    )
    actual = collected(sanitise(documents(spark, letters), policy))
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert texts[0] == "Write to mar* of town at [EMAIL] 0."
    assert texts[201] == "Nothing about [PROTECTED] here"


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    sanitised_df = sanitise(
        documents(spark, [(n, "ask q@x.example") for n in range(3)])
    )
    assert [row["text"] for row in collected(sanitised_df)] == ["ask [EMAIL]"] * 3


def test_term_spans_match_reference(spark):
    rng, texts = random.Random(4), []
    for _ in range(300):
        person_ids = rng.sample(range(60), rng.choice([0, 0, 1, 1, 1, 2, 9]))
        names = [
            f"{part}{i}" for i in person_ids for part in "ab" if rng.random() < 0.8
        ]
        addresses = [f"p{i}@x.example" for i in person_ids if rng.random() < 0.7]
        texts.append(" ".join([*names, *addresses, f"w{rng.randrange(40)}", "dear"]))
    rows = [*enumerate(texts), *enumerate(texts[:30])]
    expected = reference_term_spans([text for _, text in rows], threshold=0.8)
    assert (
        100
        < sum(map(len, expected.values()))
        < sum(text.count("b") for text in texts) * 2
    )
    for row in collected(
        sanitise(documents(spark, rows), RedactionPolicy(threshold=0.8))
    ):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert [span for span in spans if span[0] == "term"] == expected[
            texts[row["doc_id"]]
        ]


def test_long_contact_lists_avoid_entity_term_cross_product(spark):
    def make_contacts(prefix, count):
        return [f"{prefix}name{i} {prefix}{i}@x.example" for i in range(count)]

    duplicated_text = "\n".join(make_contacts("a", 20_000))
    contacts = make_contacts("b", 1000)
    texts = [duplicated_text, duplicated_text, "\n".join(contacts), *contacts]
    with patch.object(sanitising, "_shares", wraps=sanitising._shares) as shares_spy:
        with patch("platterwatch.llm.frames.transient_scratch"):
            actual = collected(sanitise(documents(spark, enumerate(texts))))
    assert shares_spy.call_args.args[0].count() < 5000
    assert not any("name" in row["text"] or "@" in row["text"] for row in actual)


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []
