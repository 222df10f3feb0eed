"""Tests for the ML models: holdout accuracy, absence of label leakage and determinism."""

from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from kegstack.fields import BREWERY_TYPES
from kegstack.models.match_model import score_pairs
from kegstack.models.segments import (
    SHARE_COLUMNS,
    SHARE_TYPES,
    segment_cities,
    compute_type_shares,
)
from kegstack.models.type_classifier import predict_types
from kegstack.plans.scoring import store_predictions
from kegstack.queries import learning
from kegstack.queries.inputs import brewery_records
from kegstack.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(scope="module")
def large_dir(sample_root):
    """Return the path to a sample dataset large enough for model training."""
    return str(sample_root / "sf0.1")


def test_predicts_types_for_holdout_and_unlabelled_breweries(spark, data_dir):
    result = learning.missing_type_classifier(spark, data_dir)
    breweries = result.drop("predicted_type", "confidence")
    assert_matches_sql(breweries, learning.BREWERIES_TO_CLASSIFY_SQL, data_dir)
    for row in result.collect():
        assert row.predicted_type in BREWERY_TYPES and 0 <= row.confidence <= 1


def test_type_classifier_beats_baseline_and_reports_both_accuracies(
    spark, large_dir, tmp_path
):
    predictions = predict_types(brewery_records(spark, large_dir))
    stored = store_predictions(
        predictions, str(tmp_path), "known_type", "predicted_type"
    )
    holdout_rows = stored.filter("split = 'test'").collect()
    accuracy = mean(row.predicted_type == row.known_type for row in holdout_rows)
    _, [[majority_class]] = run_sql(learning.COMMONEST_TRAINING_TYPE_SQL, large_dir)
    baseline = mean(row.known_type == majority_class for row in holdout_rows)

    assert accuracy >= baseline + 0.1
    report = spark.read.parquet(str(tmp_path / "accuracy"))
    assert_rows(report, [(len(holdout_rows), accuracy, baseline)])


def test_predictions_are_independent_of_holdout_labels_and_row_order(spark, sample_dir):
    records = brewery_records(spark, sample_dir)
    is_test_label = (F.col("brewery_id") % 5 == 0) & F.col("type").isin(*BREWERY_TYPES)
    relabelled = records.withColumn(
        "type", F.when(is_test_label, "large").otherwise(F.col("type"))
    )
    expected = predict_types(records).drop("known_type").collect()
    assert_rows(predict_types(relabelled.repartition(5)).drop("known_type"), expected)


def test_predictions_are_null_without_training_rows(make_records):
    result = predict_types(
        make_records([{"brewery_id": 5, "type": "nano"}, {"brewery_id": 6}])
    )
    assert_rows(result.select("predicted_type", "confidence"), [(None, None)] * 2)


def test_scores_every_pair_of_current_listings(spark, data_dir):
    result = learning.duplicate_match_model(spark, data_dir)
    pairs = result.drop("score", "predicted_same")
    assert_matches_sql(pairs, learning.PAIRS_TO_SCORE_SQL, data_dir)
    for row in result.collect():
        assert 0 <= row.score <= 1 and row.predicted_same == (row.score >= 0.5)


def test_match_model_is_accurate_and_symmetric_without_label_leakage(spark, large_dir):
    pairs = read_table(spark, large_dir, "pair_reviews")
    records = brewery_records(spark, large_dir)
    scored = score_pairs(pairs, records).collect()
    assert (
        mean(row.predicted_same == row.is_same for row in scored if row.split == "test")
        >= 0.9
    )

    perturbed_pairs = pairs.repartition(3).selectExpr(
        "review_id",
        "right_id AS left_id",
        "left_id AS right_id",
        "is_same <> (least(left_id, right_id) % 5 = 0) AS is_same",
    )
    rescored = score_pairs(perturbed_pairs, records).select("review_id", "score")
    assert dict(rescored.collect()) == {row.review_id: row.score for row in scored}


def test_scores_pairs_with_single_class_training_data(make_table, make_records):
    pair = {"review_id": 1, "left_id": 1, "right_id": 2, "is_same": True}
    scored = score_pairs(make_table("pair_reviews", [pair]), make_records([{}] * 3))
    assert scored.first().predicted_same


def test_cities_meeting_minimum_size_get_type_shares_and_segment(spark, data_dir):
    result = learning.city_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), learning.TYPE_MIXES_SQL, data_dir)

    rows = (
        result.orderBy("city")
        .select(F.struct(*SHARE_COLUMNS).alias("mix"), "segment")
        .collect()
    )
    distributions = {row.mix for row in rows}
    assert len(set(rows)) == len(distributions)
    assert (
        list(dict.fromkeys(row.segment for row in rows))
        == [1, 2, 3, 4][: len(distributions)]
    )


def test_segmentation_has_low_inertia_and_is_deterministic(spark, large_dir):
    def compute_sum_of_squares(pdf) -> float:
        return (
            np.square(pdf[SHARE_COLUMNS] - pdf[SHARE_COLUMNS].mean()).to_numpy().sum()
        )

    type_shares = compute_type_shares(brewery_records(spark, large_dir))
    segmented = segment_cities(type_shares)
    cities = segmented.toPandas()

    assert sum(
        compute_sum_of_squares(cluster) for _, cluster in cities.groupby("segment")
    ) <= 0.6 * compute_sum_of_squares(cities)
    assert_rows(segment_cities(type_shares.repartition(5)), segmented.collect())


def test_two_type_distributions_produce_two_segments(make_records):
    type_by_city = {"c": "micro", "b": "nano", "a": "micro"}
    records = make_records(
        [
            {"city": city, "type": brewery_type}
            for city, brewery_type in type_by_city.items()
        ]
        * 5
    )
    segments = segment_cities(compute_type_shares(records)).select("city", "segment")
    assert_rows(segments, [("a", 1), ("b", 2), ("c", 1)])


def test_five_type_distributions_populate_all_four_segments(make_records):
    records = make_records(
        [
            {"city": brewery_type, "type": brewery_type}
            for brewery_type in (*SHARE_TYPES, "large")
        ]
        * 5
    )
    assert {
        row.segment for row in segment_cities(compute_type_shares(records)).collect()
    } == {1, 2, 3, 4}
