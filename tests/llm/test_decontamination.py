"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import random
import re

import pytest

from kegstack.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    join_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window_size, len(item_words))
        windows = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(word_limit: int) -> str:
        words = rng.choices(
            ["a", "A", "ab", "b", "é", "É", "7"], k=rng.randrange(word_limit)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(i * 3, generate_text(9)) for i in range(12)] + [
        (None, "la la"),
        (3, None),
        (6, "ONE"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(60) for _ in range(80))]
    result_df = find_contamination(
        make_df(spark, enumerate(texts)),
        make_df(spark, items * 2, ITEMS_SCHEMA),
        window_words=4,
        automaton_bytes=automaton_bytes,
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_spans_index_into_original_text(spark):
    text = "Ünï 🙂  WHAT is...\n the café?  filler — Forty-two! end"
    schema = "item_id string, question string, answer string"
    benchmark_df = make_df(spark, [("q1", "what is the café", "forty two")], schema)
    result_df = find_contamination(
        make_df(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    )

    [row] = result_df.collect()
    assert [text[start:end] for start, end in row.spans] == [
        "WHAT is...\n the café",
        "Forty-two",
    ]
    assert row.item_ids == ["q1"]
    assert "Exchange" not in get_physical_plan(result_df)


def test_finds_passage_at_end_of_long_text(spark):
    question = generate_words("question", 12)
    documents_df = make_df(spark, [(1, join_words(["filler"] * 500_000, question))])
    result_df = find_contamination(
        documents_df, make_df(spark, [(1, join_words(question))], ITEMS_SCHEMA)
    )
    assert_rows(result_df.select("n_words", "n_hit"), [(500_012, 12)])


def test_handles_null_or_duplicate_ids_and_column_collisions(spark):
    schema = f"{DOCUMENTS_SCHEMA}, N_HIT string, _findings string"
    clean = [(None, "fine", "a", "b"), (1, None, "a", "b")] * 2
    contaminated = [(1, "leak", "a", "b")] * 2
    documents_df = make_df(spark, clean + contaminated, schema)
    benchmark_df = make_df(spark, [(1, "leak")], ITEMS_SCHEMA)

    result_df = find_contamination(documents_df, benchmark_df).select(
        "n_hit", "_findings"
    )
    assert_rows(result_df, [(0, "b")] * 4 + [(1, "b")] * 2)
    assert_rows(drop_contaminated(documents_df, benchmark_df), clean)
    assert_rows(
        drop_contaminated(documents_df, make_df(spark, [], ITEMS_SCHEMA)),
        clean + contaminated,
    )
