"""Tests for removing passages that already appear in earlier documents."""

import random

import pytest

from kegstack.llm import repeated_passages
from kegstack.llm.repeated_passages import find_repeats, remove_repeats
from kegstack.sources import scratch
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    join_words,
    with_typos,
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_passages_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else ():
            first_doc_ids[window] = min(doc_id, first_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in rows:
        doc_windows = get_windows(text) if doc_id is not None else ()
        starts = [
            i for i, window in enumerate(doc_windows) if first_doc_ids[window] < doc_id
        ]
        removed_positions = {start + i for start in starts for i in range(window_size)}
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        results.append((doc_id, remaining_words, len(removed_positions)))
    return results


def assert_equals_brute_force(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    result = remove_repeats(make_df(spark, rows), window_size, **options).collect()
    actual = [(row.doc_id, split_words(row.text), row.n_removed) for row in result]
    assert_rows(actual, find_passages_brute_force(rows, window_size))


@pytest.mark.parametrize(("size", "shard_stretches"), [(1, 2_000), (9, 2_000), (9, 12)])
def test_matches_brute_force_on_small_vocabulary(spark, size, shard_stretches):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices(["a ", "b\n", "ab  "], [4, 4, 1], k=rng.randrange(70)))
        for _ in range(40)
    ]
    doc_ids = [None, -(2**63), 2**63 - 1, *range(30)]
    rows = [
        (rng.choice(doc_ids), text)
        for text in (*texts, *texts[:9], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)
    ]
    assert_equals_brute_force(
        spark, rows + rows[:5], size, shard_stretches=shard_stretches
    )


def test_handles_duplicates_shared_passages_and_long_text_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    story = generate_words("story", 400)
    long_doc = generate_words("long", 60_000)
    texts = [
        join_words(long_doc),
        *[join_words(story)] * 40,
        *(join_words(with_typos(story, 4, seed)) for seed in range(40)),
        *(join_words([f"<{n}>"], long_doc[-n:], [f"</{n}>"]) for n in (49, 50, 51)),
        join_words(generate_words("twice", 60) * 2),
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 50, shard_stretches=25)


def test_preserves_remaining_whitespace_and_all_columns(spark):
    schema = f"{DOCUMENTS_SCHEMA}, n_removed string, _key string, row_key string"
    later_text = "Thé\tstart.\n\na  b\nc  The\nend."
    rows = [
        (1, "a b c", "x", "y", "z"),
        (2, later_text, "x", "y", "z"),
        (3, None, "x", "y", "z"),
    ]
    documents_df = make_df(spark, rows, schema)

    cleaned_row = remove_repeats(documents_df, 3).filter("doc_id = 2").first()
    assert [later_text[start:end] for start, end in cleaned_row.removed_spans] == [
        "a  b\nc"
    ]
    assert tuple(cleaned_row)[:5] == (2, "Thé\tstart.\n\nThe\nend.", 3, "y", "z")
    expected = [rows[0], (2, cleaned_row.text, "x", "y", "z"), rows[2]]
    assert_rows(remove_repeats(documents_df, 3, report=False), expected)


def test_reports_each_occurrence_with_earliest_doc_id(spark):
    repeats = find_repeats(
        make_df(spark, [(5, "x a b c"), (7, "a b c y a b c"), (9, "a b")]), 3
    )
    assert_rows(repeats.passages, [(b"a b c", 5)])
    assert_rows(
        repeats.occurrences.drop("row_key"), [(5, 1, 4, 5), (7, 0, 3, 5), (7, 4, 7, 5)]
    )


def test_passage_in_every_document_does_not_skew_shards(spark, monkeypatch):
    original_scan = repeated_passages._scan

    def scan_with_size_check(automaton, segments):
        assert len(segments) < 700
        return original_scan(automaton, segments)

    monkeypatch.setattr(repeated_passages, "_scan", scan_with_size_check)
    documents_df = make_df(spark, [(doc_id, "a b c d e f") for doc_id in range(3_000)])
    assert (
        remove_repeats(documents_df, 6, shard_stretches=100).filter("text = ''").count()
        == 2_999
    )
