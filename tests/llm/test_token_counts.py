"""Tests for unigram token counts against exhaustive segmentation and the tokenizers library."""

import random
from functools import cache

import pytest
from tokenizers.models import Unigram

from kegstack.llm.queries import COUNTING_VOCABULARY
from kegstack.llm.tables import tokenizer_file
from kegstack.llm.token_counts import (
    PRETOKEN_CHARACTERS,
    WORD_BOUNDARY_MARKER,
    UnigramModel,
    count_tokens,
    read_pieces,
    trie_levels,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    read_rows,
    join_words,
)


def pretokenize(text: str | None) -> list[str]:
    words = [word.decode() for word in (text or "").encode().split()]
    max_chars = PRETOKEN_CHARACTERS
    return [
        WORD_BOUNDARY_MARKER + word[i : i + max_chars]
        for word in words
        for i in range(0, len(word), max_chars)
    ]


def test_trie_stores_shared_prefix_once():
    levels = list(trie_levels(["tea", "ten", "te", "to", "a"]))
    assert ["".join(map(chr, level.characters)) for level in levels] == [
        "at",
        "eo",
        "an",
    ]
    assert [level.ended.tolist() for level in levels] == [[4], [2, 3], [0, 1]]


def test_selects_best_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    rng = random.Random(0)
    subwords = ("".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(50))
    pieces = {
        rng.choice(["", WORD_BOUNDARY_MARKER]) + subword: -rng.randint(1, 4)
        for subword in subwords
    }

    @cache
    def find_best_split(suffix: str) -> tuple[float, int]:
        """Return (cost, token count) of the lowest-cost segmentation, preferring fewer tokens on ties."""
        steps = [
            (len(piece), -pieces[piece], 1)
            for piece in pieces
            if suffix.startswith(piece)
        ]
        if suffix and suffix[0] not in pieces:
            steps.append((1, 10 - min(pieces.values()), len(suffix[0].encode())))
        splits = (
            (
                cost + find_best_split(suffix[n:])[0],
                count + find_best_split(suffix[n:])[1],
            )
            for n, cost, count in steps
        )
        return min(splits, default=(0.0, 0))

    texts = ["".join(rng.choices("aaabbbéé🙂x ", k=40)) for _ in range(200)]
    expected = [
        (
            doc_id,
            len(splits),
            sum(count for _, count in splits),
            -sum(cost for cost, _ in splits),
        )
        for doc_id, splits in enumerate(
            list(map(find_best_split, pretokenize(text))) for text in texts
        )
    ]
    counts_df = count_tokens(make_df(spark, enumerate(texts)), UnigramModel(pieces))
    assert_rows(counts_df.drop("text"), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_match_tokenizers_library(spark, sample_root):
    pieces = read_pieces(tokenizer_file(COUNTING_VOCABULARY))
    fallback = [(f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)]
    reference_model = Unigram(
        [("<unk>", 0.0), *fallback, *pieces.items()], 0, byte_fallback=True
    )
    samples = [
        text for (text,) in read_rows(sample_root / "sf0.001", "documents", "text")
    ]
    texts = [*EDGE_CASE_TEXTS, join_words(generate_words("long", 100_000)), *samples]

    counts_df = count_tokens(make_df(spark, enumerate(texts)), UnigramModel(pieces))
    expected = [
        sum(len(reference_model.tokenize(pretoken)) for pretoken in pretokenize(text))
        for text in texts
    ]
    assert_rows(counts_df.select("doc_id", "n_tokens"), enumerate(expected))


@pytest.mark.parametrize(("text", "n_tokens"), [(None, 0), (" ", 0), ("aa a", 5)])
def test_handles_null_ids_and_column_collisions(spark, text, n_tokens):
    rows = [(None, text, "old", "mine")] * 2
    documents_df = make_df(
        spark, rows, f"{DOCUMENTS_SCHEMA}, n_tokens string, _fields string"
    )
    counts_df = count_tokens(
        documents_df, UnigramModel({"a": -1.0, WORD_BOUNDARY_MARKER: -1.0})
    )
    assert_rows(counts_df.select("n_tokens", "_fields"), [(n_tokens, "mine")] * 2)
