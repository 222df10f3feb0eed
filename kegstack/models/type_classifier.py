"""Naive Bayes classifier that predicts a brewery's type from the words in its name.

The model is a table with one row per word: training is an aggregation and scoring is a join, so
the vocabulary can scale with the dataset. Each word's class probabilities are smoothed towards the
priors, so rare words (mostly proper names) do not outweigh informative ones like "taproom".
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.fields import BREWERY_TYPES
from kegstack.functions.text import standardised, distinct_tokens
from kegstack.models.evaluation import assign_split
from kegstack.operators.snapshots import get_current_records
from kegstack.sources.scratch import materialise, materialise_lookup

# Smoothing pseudo-count: the word frequency at which observed counts and priors have equal weight.
PRIOR_STRENGTH = 20

# Log ratios are summed in fixed point so that results do not depend on row order.
_FIXED_POINT_SCALE = 1e9


def predict_types(records: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` and its ``confidence`` for held-out and unlabelled breweries.

    ``baseline`` is the most frequent training type. All three are null without training rows.
    """
    known_type = F.col("known_type")
    breweries = materialise(
        get_current_records(records, ["name", "type"])
        .select("brewery_id", distinct_tokens("name"), standardised("type"))
        .toDF("brewery_id", "words", "known_type")
        .filter(known_type.isNull() | known_type.isin(*BREWERY_TYPES))
        .withColumn("split", assign_split(known_type, F.col("brewery_id"))),
        "names",
    )
    train_df = breweries.filter(F.col("split") == "train")
    inference_df = breweries.filter(F.col("split") != "train")
    # Safe to collect: at most one row per accepted type.
    class_counts = dict(train_df.groupBy("known_type").count().collect())
    priors = {
        label: count / sum(class_counts.values())
        for label, count in sorted(class_counts.items())
    }
    if priors:
        predictions = _score(
            inference_df, materialise_lookup(_train(train_df, priors), "words"), priors
        )
    else:
        predictions = inference_df.withColumns(
            {"predicted_type": F.lit(None), "confidence": F.lit(None)}
        )
    return predictions.select(
        "brewery_id",
        "split",
        "known_type",
        F.col("predicted_type").cast("string"),
        F.col("confidence").cast("double"),
        F.lit(max(priors, key=priors.get, default=None))
        .cast("string")
        .alias("baseline"),
    )


def _train(train_df: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute the smoothed log(P(type | word) / P(type)) per ``word`` and type, in fixed point."""
    word_count = F.count("*")

    def compute_log_ratio(label: str, prior: float) -> Column:
        label_count = F.count_if(F.col("known_type") == label)
        posterior = (label_count + PRIOR_STRENGTH * prior) / (
            word_count + PRIOR_STRENGTH
        )
        return (
            (F.log(posterior / prior) * _FIXED_POINT_SCALE).cast("bigint").alias(label)
        )

    return (
        train_df.select("known_type", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*(compute_log_ratio(label, prior) for label, prior in priors.items()))
    )


def _score(
    breweries: DataFrame, model: DataFrame, priors: dict[str, float]
) -> DataFrame:
    log_odds = [
        F.coalesce(F.sum(label), F.lit(0)) / _FIXED_POINT_SCALE + math.log(prior)
        for label, prior in priors.items()
    ]
    max_log_odds = F.array_max("log_odds")
    sum_exp = F.aggregate(
        "log_odds", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_log_odds)
    )
    argmax = F.array_position("log_odds", max_log_odds).cast("int")
    return (
        breweries.withColumn("word", F.explode_outer("words"))
        .join(model, "word", "left")
        .groupBy("brewery_id", "split", "known_type")
        .agg(F.array(*log_odds).alias("log_odds"))
        .withColumn("predicted_type", F.element_at(F.lit(list(priors)), argmax))
        .withColumn("confidence", 1 / sum_exp)
    )
