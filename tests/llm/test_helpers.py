"""Tests for the word, batch and column helpers used by the operators."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kegstack.llm.batches import map_groups, map_texts
from kegstack.llm.columns import count_below
from kegstack.llm.words import WHITESPACE_TABLE, Words, dictionary_encode_words
from kegstack.session import session_options
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

PIECES = st.sampled_from(
    ["a", "b", "\0", "é", "abcdefgh", "abcdefgh" * 4, " ", "\n", "\v"]
)
TEXTS = st.lists(
    st.lists(PIECES, max_size=20).map(lambda parts: "".join(parts).encode())
)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(texts, WHITESPACE_TABLE)
    expected_words = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    for size, hashes in ((1, words.hashes()), (3, words.gram_hashes(3))):
        ngrams = [
            tuple(expected_words[i : i + size])
            for i in range(len(expected_words) - size + 1)
        ]
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


@given(TEXTS)
def test_dictionary_encoding_round_trips(texts):
    vocabulary, indices, offsets = dictionary_encode_words(texts)
    decoded = [word.encode() for word in vocabulary.take(indices).to_pylist()]
    assert [decoded[start:end] for start, end in pairwise(offsets)] == [
        text.split() for text in texts
    ]


def test_map_texts_does_not_split_texts_across_small_batches(spark):
    length_col = map_texts(
        lambda texts: list(map(len, texts)), "int", "text", portion_bytes=10
    )
    expected = [(len((text or "").encode()),) for text in EDGE_CASE_TEXTS]
    assert_rows(make_df(spark, enumerate(EDGE_CASE_TEXTS)).select(length_col), expected)


def test_arrow_batches_of_long_texts_respect_byte_limit(spark):
    def get_max_batch_rows() -> int:
        batch_size_col = map_texts(
            lambda batch: [len(batch)] * len(batch),
            "int",
            "text",
            portion_bytes=1 << 30,
        )
        counts = [count for (count,) in texts_df.select(batch_size_col).collect()]
        assert len(counts) == 20
        return max(counts)

    texts_df = spark.range(20, numPartitions=1).selectExpr(
        "rpad(string(id), 1048576, 'x') AS text"
    )
    assert get_max_batch_rows() == 4
    with session_options(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "10m"}):
        assert get_max_batch_rows() == 10


def test_workers_use_same_system_allocator_as_numpy(spark):
    def get_allocator_name(_) -> list[tuple]:
        return [(pa.default_memory_pool().backend_name,)]

    df = make_df(spark, [(1, "one")])
    allocator_col = map_texts(get_allocator_name, "struct<name: string>", "text")[
        "name"
    ]
    assert_rows(df.select(allocator_col), [("system",)])
    assert_rows(
        map_groups(df, ["doc_id"], get_allocator_name, "name string"), [("system",)]
    )


def test_map_groups_handles_groups_spanning_batches(spark):
    df = spark.range(100).selectExpr("id % 7 AS key", "id")
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        sums_df = map_groups(
            df, ["key"], lambda group: [(group["id"].sum(),)], "total bigint"
        )
        assert_rows(sums_df, [(sum(range(key, 100, 7)),) for key in range(7)])


def test_count_below_matches_linear_scan(spark):
    cases = [
        (list(range(0, 2 * size, 2)), limit)
        for size in range(10)
        for limit in range(-1, 20)
    ]
    df = make_df(spark, cases, "ordered array<int>, limit int")
    results = df.select("*", count_below(F.col("ordered"), F.col("limit"))).collect()
    assert all(
        count == sum(value < limit for value in values)
        for values, limit, count in results
    )
