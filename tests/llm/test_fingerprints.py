"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits."""

import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from kegstack.llm.fingerprints import (
    OrderMinHash,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    join_words,
    with_typos,
)


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def brute_force_fingerprint(text: str | None, scheme: OrderMinHash) -> str:
    def pack_high_bits(value: int) -> bytes:
        return struct.pack("<Q", value << 32)

    tokens = [token.encode() for token in re.findall(scheme.unit, text or "", re.ASCII)]
    kmer_counts, kmers = Counter(), []
    for position in range(len(tokens)):
        kmer = chained_hash(*tokens[position : position + scheme.k]) >> 32
        kmers.append(
            (
                chained_hash(pack_high_bits(kmer), struct.pack("<i", kmer_counts[kmer]))
                >> 32,
                position,
            )
        )
        kmer_counts[kmer] += 1

    hex_hashes = []
    for origin in range(0, 2**32, 2**32 // scheme.tuples)[: scheme.tuples]:
        min_kmers = sorted(kmers, key=lambda kmer: (kmer[0] - origin) % 2**32)[
            : scheme.tuple_size
        ]
        in_text_order = [
            pack_high_bits(value)
            for value, _ in sorted(min_kmers, key=lambda kmer: kmer[1])
        ]
        hex_hashes.append(f"{chained_hash(*in_text_order) % 2**32:08X}")
    return "".join(hex_hashes)


def compute_similarities(
    spark, pairs: list[tuple[str, str]], scheme: OrderMinHash
) -> list[float]:
    fingerprints = (fingerprint(F.col(column), scheme) for column in ("a", "b"))
    result_df = make_df(spark, pairs, "a string, b string").select(
        fingerprint_similarity(*fingerprints, scheme)
    )
    return [value for (value,) in result_df.collect()]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=3, tuple_size=3, tuples=5, unit="(?s).")]
)
def test_fingerprints_match_reference_implementation(spark, scheme):
    texts = [
        *EDGE_CASE_TEXTS,
        *(join_words(generate_words(size, size)) for size in (2, 3, 50, 50, 5_000)),
    ]
    rows = [(None, text, 0) for text in texts]
    result_df = with_fingerprints(
        make_df(spark, rows, f"{DOCUMENTS_SCHEMA}, fingerprint int"), scheme
    )
    assert_rows(
        result_df,
        [(None, text, brute_force_fingerprint(text, scheme)) for text in texts],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_similarity_decreases_with_edit_count(spark):
    words = generate_words("story", 1_000)
    pairs = [
        (join_words(words), join_words(with_typos(words, n, n)))
        for n in (0, 30, 150, 400, 1_000)
    ]
    scores = compute_similarities(spark, pairs, OrderMinHash(tuples=256))
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_order_and_repetition_affect_similarity_for_identical_kmer_sets(spark):
    words = [f"w{i}" for i in range(2_000)]
    variants = [words[::-1], random.Random(0).sample(words, len(words)), words * 2]
    pairs = [(join_words(words), join_words(variant)) for variant in variants]
    scores = compute_similarities(spark, pairs, OrderMinHash(k=1, tuples=512))
    assert scores == pytest.approx([0, 1 / 2, 1 / 4], abs=0.08)


def test_suffix_of_long_repetitive_text_affects_similarity(spark):
    prefix = "la " * 100_000
    [score] = compute_similarities(
        spark, [(prefix + "di " * 50_000, prefix + "do " * 50_000)], OrderMinHash()
    )
    assert 0.1 < score < 0.45
    assert with_fingerprints(make_df(spark, [])).isEmpty()
