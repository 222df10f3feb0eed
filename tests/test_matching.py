"""Tests comparing edit-distance joins and connected components with brute-force results."""

import random
from itertools import combinations, product

import pytest

from kegstack.operators.components import connected_components
from kegstack.operators.duplicates import count_deduplicated
from kegstack.operators.edit_join import find_fuzzy_matches, find_fuzzy_pairs
from tests.brute_force import components, edit_distance
from tests.comparing import assert_rows


def generate_similar_texts(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate distinct (blocking key, text) pairs with very short or near-duplicate texts."""
    rng = random.Random(seed)
    texts = set()
    while len(texts) < count:
        stem = "".join(rng.choices("abcé🍺", k=rng.randrange(7)))
        text = rng.choice(["{}", "{} brewing co", "the old {} ales"]).format(stem)
        texts.add((rng.choice("xxxy"), text))
    return sorted(texts)


def make_texts_df(spark, texts):
    return spark.createDataFrame(texts, "block string, text string")


@pytest.mark.parametrize(("max_edits", "bucket_limit"), [(1, 4), (2, 8), (2, 1000)])
def test_each_fuzzy_pair_is_found_exactly_once(spark, max_edits, bucket_limit):
    texts = generate_similar_texts(seed=max_edits, count=300)
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    ]
    pairs = find_fuzzy_pairs(
        make_texts_df(spark, texts), max_edits, bucket_limit
    ).collect()
    actual = [
        (a.block, *sorted([a.text, b.text]), distance) for a, b, distance in pairs
    ]
    assert_rows(actual, expected)


def test_fuzzy_join_finds_all_matches_between_tables(spark):
    probes = generate_similar_texts(seed=3, count=100)
    entries = generate_similar_texts(seed=4, count=300)
    expected = [
        (*probe, entry[1], distance)
        for probe, entry in product(probes, entries)
        if probe[0] == entry[0] and (distance := edit_distance(probe[1], entry[1])) <= 2
    ]
    matches = find_fuzzy_matches(
        make_texts_df(spark, probes), make_texts_df(spark, entries), 2, bucket_limit=8
    )
    assert_rows(matches.select("probe.*", "entry.text", "edit_distance"), expected)


@pytest.mark.parametrize("batch_edges", [20, 100_000])
def test_connected_components_of_chain_star_and_random_edges(spark, batch_edges):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(1500, node) for node in range(1000, 1400)]
    random_edges = [
        (-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(180)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *star_edges[:5],
        (5000, 5000),
        (2**63 - 1, -(2**63)),
    ]
    rng.shuffle(edges)

    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), batch_edges
    )
    expected = [
        (node, min(component), len(component))
        for component in components(edges)
        for node in component
    ]
    assert_rows(actual, expected)


def test_deduplication_requires_same_city_shared_contact_and_similar_name(make_records):
    # The contact details are synthetic.
    base_record = {
        "name": "Mill Ales",
        "type": "micro",
        "city": "Elm",
        "phone": "999-111-222",
    }
    records = [
        base_record,
        {
            **base_record,
            "name": "Mill Ale",
            "type": "nano",
            "website_url": "mill.example",
        },
        {
            "name": "Mil Al",
            "type": "micro",
            "city": " ELM",
            "website_url": "www.mill.example",
        },
        {**base_record, "name": "Harbour Taproom"},
        {**base_record, "phone": "999-333-444"},
        {**base_record, "city": "Ash"},
    ]
    assert_rows(
        count_deduplicated(make_records(records)),
        [("micro", "elm", 4, 3), ("nano", "elm", 1, 0), ("micro", "ash", 1, 1)],
    )
