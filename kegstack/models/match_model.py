"""Train a model on manually reviewed pairs to predict whether two listings are the same brewery.

As in classical record linkage (Fellegi and Sunter, 1969), each pair has a comparison vector whose
elements agree, disagree or are missing. One pass aggregates the reviews into counts over a bounded
set of comparison patterns, and a weighted logistic regression is fitted to the counts.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions import geo
from kegstack.functions.contacts import phone_key, site_key
from kegstack.functions.parsing import plain_decimal, plain_integer
from kegstack.functions.text import standardised
from kegstack.models.evaluation import assign_split
from kegstack.operators.snapshots import get_current_records
from kegstack.sources.scratch import cached, materialise, materialise_lookup

REGULARISATION = 0.003
MAX_NAME_EDITS = 3
SAME_PREMISES_KM = 0.1
SAME_NEIGHBOURHOOD_KM = 1.0

# Normalisation applied to each field before comparing for equality.
_FIELD_NORMALISERS = {
    "name": standardised,
    "type": standardised,
    "city": standardised,
    "street": standardised,
    "postal_code": lambda code: F.substring_index(standardised(code), "-", 1),
    "phone": phone_key,
    "website_url": site_key,
    "founded_year": plain_integer,
}


def score_pairs(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return a ``score`` (0 to 1) and ``predicted_same`` for each review of two current listings.

    All comparisons are symmetric and none uses an id. ``baseline`` is the majority class in the
    training set.
    """
    features = _features()
    pairs = materialise(
        _with_listings(reviews, records).select(
            "review_id",
            assign_split(F.col("is_same"), F.least("left_id", "right_id")).alias(
                "split"
            ),
            "is_same",
            *(feature.alias(name) for name, feature in features.items()),
        ),
        "pairs",
    )
    train_df = pairs.filter(F.col("split") == "train")
    match_count, train_count = train_df.agg(F.count_if("is_same"), F.count("*")).first()
    if 0 < match_count < train_count:
        score = _fit(train_df, list(features))
    else:
        score = F.lit((match_count + 1) / (train_count + 2))
    return pairs.select(
        "review_id",
        "split",
        "is_same",
        score.alias("score"),
        (score >= 0.5).alias("predicted_same"),
        F.lit(2 * match_count > train_count).alias("baseline"),
    )


def _with_listings(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Add the two listings of each review as the structs ``a`` and ``b``."""
    latitude = plain_decimal("latitude")
    longitude = plain_decimal("longitude")
    point = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    listing = F.struct(
        *(
            normalise(name).alias(name)
            for name, normalise in _FIELD_NORMALISERS.items()
        ),
        F.when(geo.is_valid_location(latitude, longitude), point).alias("point"),
    )
    reviewed_ids = reviews.select(
        F.explode(F.array("left_id", "right_id")).alias("brewery_id")
    )
    reviewed_records = records.join(
        materialise_lookup(reviewed_ids.distinct(), "reviewed"), "brewery_id", "semi"
    )
    listings = materialise_lookup(
        get_current_records(
            reviewed_records, [*_FIELD_NORMALISERS, "latitude", "longitude"]
        ).select("brewery_id", listing.alias("listing")),
        "reviewed-listings",
    )
    with_left = reviews.join(listings.toDF("left_id", "a"), "left_id")
    return with_left.join(listings.toDF("right_id", "b"), "right_id")


def _features() -> dict[str, Column]:
    a, b = F.col("a.point"), F.col("b.point")
    distance = geo.great_circle_km(
        a["latitude"], a["longitude"], b["latitude"], b["longitude"]
    )
    comparisons = {
        **{
            name: F.col(f"a.{name}") == F.col(f"b.{name}")
            for name in _FIELD_NORMALISERS
        },
        "near_name": F.levenshtein("a.name", "b.name", MAX_NAME_EDITS) >= 0,
        "premises": distance <= SAME_PREMISES_KM,
        "quarter": distance <= SAME_NEIGHBOURHOOD_KM,
    }
    return {
        f"{name}_{outcome}": comparison.eqNullSafe(value)
        for name, comparison in comparisons.items()
        for outcome, value in (("agrees", True), ("differs", False))
    }


def _fit(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return the match probability as an expression over the feature columns."""
    # At most 2 * 3^comparisons rows. A single sorted partition fixes the summation order, which
    # makes the fit bit-for-bit reproducible.
    pattern_counts = (
        train_df.groupBy(F.col("is_same").cast("double").alias("label"), *feature_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions("label", *feature_cols)
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=REGULARISATION, tol=1e-3
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    with cached(assembler.transform(pattern_counts)) as features_df:
        model = regression.fit(features_df)
    terms = (
        F.col(name).cast("int") * float(w)
        for name, w in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
