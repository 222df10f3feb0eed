"""Tests for the named corpus queries on sample, edge-case and empty tables."""

import pytest

from kegstack.llm import queries
from tests.comparing import assert_rows
from tests.llm.corpus import read_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "warc_round_trip",
        "repeated_passage_removal",
        "near_duplicate_classes",
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    result_df = getattr(queries, name)(spark, corpus_dir)
    expected_columns, expected_rows = run_sql(
        getattr(queries, f"{name.upper()}_SQL"), corpus_dir
    )
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.toxicity_scores, "documents", "doc_id"),
        (queries.unigram_token_counts, "documents", "doc_id"),
        (queries.page_main_text, "pages", "page_id"),
    ],
)
def test_returns_one_non_null_result_per_input_row(
    spark, corpus_dir, query, table, key
):
    result = query(spark, corpus_dir).drop("url").collect()
    assert_rows([(row[key],) for row in result], read_rows(corpus_dir, table, key))
    assert not any(None in tuple(row) for row in result)
