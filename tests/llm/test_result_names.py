"""Tests that output columns overwrite same-named input columns and ignore their values."""

import pytest
from pyspark.sql import functions as F

from platterwatch.llm.decontamination import find_benchmark_overlap
from platterwatch.llm.mixing import mix_sources
from platterwatch.llm.paragraphs import remove_repeated_paragraphs
from platterwatch.llm.queries import RECIPE, URL_RULES
from platterwatch.llm.repeats import remove_repeats
from platterwatch.llm.sanitising import sanitise
from platterwatch.llm.urls import classify_urls
from tests.llm.corpus import collected, documents, generate_text

OPERATORS = {
    "shard position pass_no taken": lambda df: mix_sources(df, RECIPE),
    "n_words n_hit item_ids hits": lambda df: find_benchmark_overlap(df, df),
    "kept removed": remove_repeats,
    "spans": sanitise,
    "repeats n_removed_words": remove_repeated_paragraphs,
    "host path rule verdict block_probability": lambda df: classify_urls(df, URL_RULES),
}


@pytest.mark.parametrize("names", OPERATORS)
def test_output_columns_overwrite_same_named_input_columns(spark, names):
    # The URL is synthetic test data.
    required_columns = {"source": "web", "item_id": 1, "url": "https://a.example.com/"}
    extra_columns = required_columns | dict.fromkeys(names.split(), "stale")
    docs_df = documents(spark, [(1, generate_text(20, 1)), (2, generate_text(20, 2))])
    docs_df = docs_df.withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )
    result_df = OPERATORS[names](docs_df)
    rows = collected(result_df)
    assert result_df.columns == docs_df.columns
    assert rows and not any("stale" in row.values() for row in rows)
