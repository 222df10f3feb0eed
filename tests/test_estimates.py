"""Tests comparing sketch estimates and samples with exact results."""

import math
from collections import defaultdict
from statistics import mean

from pyspark.sql import functions as F

from kegstack.operators import estimates
from kegstack.queries.estimates import (
    AUDIT_POPULATION_SQL,
    CITY_SIZES_SQL,
    DISTINCT_BREWERIES_SQL,
    SORTED_DELAYS_SQL,
    approx_distinct_breweries,
    approx_heavy_cities,
    approx_load_delay,
    audit_sample,
)
from kegstack.session import session_options
from tests.comparing import assert_matches_sql, run_sql


def assert_heavy_hitters(heavy_hitters, exact_counts: dict[str, int], total: int):
    assert {city for city, count in exact_counts.items() if count >= 0.01 * total} <= {
        row.city for row in heavy_hitters
    }
    for city, approx_rows, total_rows in heavy_hitters:
        assert exact_counts[city] >= 0.008 * total
        assert abs(approx_rows - exact_counts[city]) <= 0.002 * total
        assert total_rows == total


def test_small_groups_are_counted_exactly(spark, data_dir):
    assert_matches_sql(
        approx_distinct_breweries(spark, data_dir), DISTINCT_BREWERIES_SQL, data_dir
    )


def test_large_group_has_bounded_sketch_size_and_error(spark):
    records_df = spark.range(300_000).selectExpr(
        "id % 3 AS snapshot_at",
        "id DIV 2 AS brewery_id",
        "'micro' AS type",
        "'hot' AS city",
    )
    sketches_df = estimates.build_brewery_sketches(records_df)
    [result] = estimates.estimate_breweries(sketches_df).collect()
    duplicate_sketches_df = estimates.build_brewery_sketches(
        records_df.union(records_df).repartition(5)
    )

    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] <= 66_000
    assert abs(result.approx_breweries - 150_000) <= 0.05 * 150_000
    assert estimates.estimate_breweries(duplicate_sketches_df).collect() == [result]


def test_heavy_hitters_are_within_tolerance_of_exact_counts(spark, data_dir):
    city_counts = dict(run_sql(CITY_SIZES_SQL, data_dir)[1])
    assert_heavy_hitters(
        approx_heavy_cities(spark, data_dir).collect(),
        city_counts,
        sum(city_counts.values()),
    )


def test_heavy_hitters_when_cardinality_exceeds_counter_capacity(spark):
    records_df = spark.range(500_000).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 310 THEN ''
                WHEN id % 1000 < 317 THEN 'too small' ELSE string(id) END AS city"""
    )
    heavy_hitters = estimates.find_frequent_cities(records_df).collect()
    assert_heavy_hitters(
        heavy_hitters, {"hot": 150_000, "": 5_000, "too small": 3_500}, 500_000
    )


def test_heavy_hitters_with_empty_shuffle_partitions(spark, make_records):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert estimates.find_frequent_cities(
            make_records([{"city": "A"}])
        ).collect() == [("A", 1, 1)]


def test_delay_percentile_rank_error_is_within_half_percent(spark, data_dir):
    _, rows = run_sql(SORTED_DELAYS_SQL, data_dir)
    result = {
        row.snapshot_at: row for row in approx_load_delay(spark, data_dir).collect()
    }

    assert len(result) == len(rows)
    for snapshot_at, delays in rows:
        row, row_count = result[snapshot_at], len(delays)
        assert (row.row_count, row.max_delay) == (row_count, delays[-1])
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * row_count))
            max_rank = min(
                row_count, math.ceil((percentile + 0.5) / 100 * row_count) + 1
            )
            assert delays[min_rank - 1] <= row[f"p{percentile}"] <= delays[max_rank - 1]


def test_audit_sample_selects_up_to_twenty_rows_per_state(spark, data_dir):
    _, population = run_sql(AUDIT_POPULATION_SQL, data_dir)
    strata = defaultdict(set)
    samples = defaultdict(list)
    for state, *brewery in population:
        strata[state].add(tuple(brewery))
    for row in audit_sample(spark, data_dir).orderBy("brewery_id").collect():
        samples[row.state].append(row)

    assert samples.keys() == strata.keys()
    for state, members in strata.items():
        sample_size = min(20, len(members))
        assert [row.sample_no for row in samples[state]] == list(
            range(1, sample_size + 1)
        )
        assert (
            len(
                {(row.brewery_id, row.name, row.city) for row in samples[state]}
                & members
            )
            == sample_size
        )
        assert {row.stratum_size for row in samples[state]} == {len(members)}


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    def sample_ids(df, seed):
        sample_df = estimates.stratified_sample(df, "stratum", "id", 20, seed)
        return {row.id for row in sample_df.collect()}

    population_df = spark.range(10_000).selectExpr(
        "id", "nullif(id % 25, 0) AS stratum"
    )
    selected_ids = sample_ids(population_df, seed=1)

    assert len(selected_ids) == 500
    assert 4_500 < mean(selected_ids) < 5_500
    assert (
        sample_ids(population_df.repartition(3), seed=1)
        == selected_ids
        != sample_ids(population_df, seed=2)
    )
