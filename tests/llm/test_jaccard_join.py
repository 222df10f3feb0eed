"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from kegstack.llm import jaccard_join
from kegstack.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    join_words,
    with_typos,
)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_similar_pairs(shingle_sets: dict[int, frozenset]) -> list[tuple]:
    pairs = combinations(sorted(shingle_sets.items()), 2)
    scored = (
        (a, b, len(left & right) / len(left | right)) for (a, left), (b, right) in pairs
    )
    return [pair for pair in scored if pair[2] >= 0.8]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    story = generate_words("story", 150)
    chain = generate_words("chain", 400)
    long_doc = generate_words("long", 6_000)
    threshold_words = [f"w{i}" for i in range(104)]
    return [
        *(join_words(with_typos(story, 1 + i % 3, i)) for i in range(90)),
        *[join_words(story)] * 20,
        *(join_words(chain[i : i + 200]) for i in range(0, 200, 15)),
        *(join_words(threshold_words[:size]) for size in (104, 84, 67)),
        *(join_words(with_typos(long_doc, 40, i)) for i in range(2)),
        *(join_words(generate_words(i, 30), story[:40]) for i in range(30)),
        *EDGE_CASE_TEXTS,
        "ONE",
    ]


def classes_and_degrees(texts: list[str | None]) -> tuple[list[int], list[int]]:
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b, _ in brute_force_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in enumerate(texts)}
    ):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    return cluster_ids, degrees


@pytest.mark.parametrize("block_nodes", [256, 8])
def test_clusters_and_degrees_match_brute_force(spark, texts, block_nodes):
    result_df = cluster_near_duplicates(
        make_df(spark, enumerate(texts)), SimilarityConfig(block_nodes=block_nodes)
    )
    assert_rows(result_df, zip(range(len(texts)), *classes_and_degrees(texts)))


def test_hub_first_deduplication_keeps_lowest_id_per_cluster(spark, texts):
    deduplicated_df = drop_near_duplicates(
        make_df(spark, enumerate(texts)), SimilarityConfig(block_nodes=8)
    )
    assert_rows(
        deduplicated_df.select("doc_id"), zip(set(classes_and_degrees(texts)[0]))
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    story = generate_words("story", 300)
    original_tiles = jaccard_join._tiles
    row_counts = []

    def tiles_spy(*args):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    documents_df = make_df(
        spark, [(i, join_words(with_typos(story, 2, i))) for i in range(2_000)]
    )
    assert_rows(
        drop_near_duplicates(documents_df, SimilarityConfig(block_nodes=50)).select(
            "doc_id"
        ),
        [(0,)],
    )
    assert sum(row_counts) < 2 * 2_000 * SimilarityConfig().bands


def test_lists_each_similar_pair_of_distinct_texts_once(spark, texts):
    first_ids = {
        shingles(text): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    result = find_similar_pairs(
        make_df(spark, enumerate(texts)), SimilarityConfig(block_shingles=2_000)
    )
    assert_rows(
        result.pairs,
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in first_ids.items()}
        ),
    )
    assert_rows(
        result.membership,
        [(doc_id, first_ids[shingles(text)]) for doc_id, text in enumerate(texts)],
    )


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_column_collisions(spark):
    story = generate_words("story", 200)
    other_text = join_words(generate_words("other", 50))
    expected = [(4, join_words(story)), (4, other_text), (None, "alone"), (2, None)]
    duplicates = [
        expected[0],
        (None, other_text),
        (9, join_words(with_typos(story, 1, 0))),
        (3, " "),
        expected[2],
    ]
    schema = f"{DOCUMENTS_SCHEMA}, _key int, row_key int, digest int"
    documents_df = make_df(
        spark, [(*row, 1, 2, 3) for row in expected + duplicates], schema
    )
    assert_rows(
        drop_near_duplicates(documents_df), [(*row, 1, 2, 3) for row in expected]
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    tail = density[grid > 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(24, 32) == pytest.approx(tail)


def test_pruning_false_negative_rate_is_negligible_at_threshold():
    def probability_below(min_matches: int, num_trials: int) -> float:
        return sum(
            math.comb(num_trials, k) * 0.8**k * 0.2 ** (num_trials - k)
            for k in range(min_matches)
        )

    steps = SimilarityConfig().pruning_steps()
    assert (
        0
        < sum(
            probability_below(min_matches, positions.stop)
            for positions, min_matches in steps
        )
        < 1e-7
    )


def test_prunes_dissimilar_candidates_using_only_signatures():
    signatures = np.zeros((3, 128), "<u2")
    signatures[1, 4::6], signatures[2, 40:] = 1, 2
    tile = dict.fromkeys(
        ["band", "bucket", "low_block", "high_block", "block"], np.zeros(3, int)
    )
    tile |= {
        "node": np.arange(3),
        "signature": [signature.tobytes() for signature in signatures],
    }
    candidates = jaccard_join._prune_candidates(
        tile, SimilarityConfig().pruning_steps()
    )
    assert [(node, list(neighbors)) for *_, node, neighbors in candidates] == [
        (0, [1]),
        (1, []),
    ]
