"""End-to-end tests on a synthetic corpus with junk, duplicates, benchmark text and an email."""

from collections import Counter
from dataclasses import replace

import pytest

import corpus_pipeline
from platterwatch.llm.frames import materialize
from platterwatch.llm.mixing import mix_sources
from platterwatch.llm.queries import RECIPE
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import (
    collected,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import LABELS, TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(18, "question")
INJECTED_DOCS = [
    (601, TEXTS[1][1]),
    (602, generate_text(900, "near")),
    (603, generate_text(900, "near") + " More."),
    (604, f"{generate_text(60, 604)} {QUESTION}"),
    (605, f"{generate_text(180, 605)} Write to q@x.example {generate_text(180, -605)}"),
]


def write_tables(spark, data_dir, texts):
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(create_small_df(spark, rows, SCHEMA)),
        "labels": create_small_df(spark, LABELS, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    """Return the input rows followed by the output rows of each pipeline stage."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    stage_dfs = [
        write_tables(spark, data_dir, TEXTS + INJECTED_DOCS + make_edge_case_rows())
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return list(map(collected, stage_dfs))


def test_each_filter_drops_only_expected_documents(stages):
    ids = [{row["doc_id"] for row in rows} & set(range(9000)) for rows in stages]
    dropped = [before - after for before, after in zip(ids, ids[1:5])]
    assert dropped == [set(range(0, 500, 4)), {601, 603}, {604}, set()]
    assert [sum(row["doc_id"] == 9006 for row in rows) for rows in stages[:3]] == [
        2,
        2,
        1,
    ]


def test_only_pii_is_redacted(stages):
    (redacted,) = (row for row in stages[4] if row not in stages[0])
    assert redacted["text"] == INJECTED_DOCS[-1][1].replace("q@x.example", "[EMAIL]")
    assert redacted["n_chars"] == len(redacted["text"])


def test_mix_contains_only_whole_documents(stages):
    assert {row["text"] for row in stages[5]} <= {row["text"] for row in stages[4]}


def test_mix_is_150_percent_of_filtered_corpus_rounded_to_whole_documents(
    spark, stages
):
    filtered = [(row["doc_id"], row["text"] or "", row["source"]) for row in stages[4]]
    filtered = [
        (n, text, source, text, len(text.encode().split()))
        for n, text, source in filtered
    ]
    schema = "doc_id long, text string, source string, whole string, words long"
    word_level_config = replace(RECIPE, whole_documents=False)
    exact_mix = mix_sources(
        create_small_df(spark, filtered, schema), word_level_config
    ).collect()
    mixed_text = " ".join(sample.text for sample in exact_mix).encode()
    assert len(mixed_text.split()) == pytest.approx(
        1.5 * sum(row[-1] for row in filtered), abs=2
    )
    expected = Counter(
        (sample.doc_id, sample.whole)
        for sample in exact_mix
        if 2 * sample.taken >= sample.words
    )
    assert Counter((row["doc_id"], row["text"]) for row in stages[5]) == expected
    assert {row["doc_id"] for row in stages[5]} <= {row["doc_id"] for row in stages[4]}


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
