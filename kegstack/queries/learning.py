"""Queries backed by ML models trained on the brewery directory.

The reference SQL covers everything except the predictions.
"""

from pyspark.sql import DataFrame, SparkSession

from kegstack.fields import BREWERY_TYPES
from kegstack.models.match_model import score_pairs
from kegstack.models.segments import SHARE_TYPES, segment_cities, compute_type_shares
from kegstack.models.type_classifier import predict_types
from kegstack.plans.scoring import store_predictions
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records
from kegstack.sources.scratch import make_scratch_folder
from kegstack.sources.tables import read_table


def missing_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict brewery type from the name for unlabelled breweries and a 20% holdout set.

    Unlabelled breweries make up the null type group in gold. Returns one row per scored brewery
    with ``predicted_type`` and ``confidence``. Test accuracy and a baseline are logged and stored.
    """
    predictions = predict_types(brewery_records(spark, data_dir))
    output_dir = make_scratch_folder(spark, "type-model")
    return store_predictions(
        predictions, output_dir, "known_type", "predicted_type"
    ).drop("baseline")


BREWERIES_TO_CLASSIFY_SQL = f"""
SELECT brewery_id, if(type IS NULL, 'unlabelled', 'test') AS split, type AS known_type
FROM {sql.CURRENT_STANDARDISED}
WHERE type IS NULL OR type IN {BREWERY_TYPES} AND brewery_id % 5 = 0
"""

COMMONEST_TRAINING_TYPE_SQL = f"""
SELECT mode(type) FROM {sql.CURRENT_STANDARDISED}
WHERE type IN {BREWERY_TYPES} AND brewery_id % 5 <> 0
"""


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate duplicate pairs with a model trained on completed reviews.

    ``score`` is the match probability, used to prioritise pending reviews. Returns one row per
    review where both listings exist. Accuracy on a 20% holdout set is logged and stored.
    """
    reviews = read_table(spark, data_dir, "pair_reviews")
    predictions = score_pairs(reviews, brewery_records(spark, data_dir))
    output_dir = make_scratch_folder(spark, "match-model")
    return store_predictions(predictions, output_dir, "is_same", "predicted_same").drop(
        "baseline"
    )


PAIRS_TO_SCORE_SQL = """
SELECT review_id,
       CASE WHEN is_same IS NULL THEN 'unlabelled'
            WHEN least(left_id, right_id) % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       is_same
FROM pair_reviews
WHERE left_id IN (SELECT brewery_id FROM brewery_records)
  AND right_id IN (SELECT brewery_id FROM brewery_records)
"""


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four market segments by their distribution of brewery types.

    Returns the type shares and ``segment`` for each standardised city that has at least five
    breweries with a non-null type.
    """
    return segment_cities(compute_type_shares(brewery_records(spark, data_dir)))


TYPE_MIXES_SQL = f"""
SELECT city, count(*) AS breweries,
       {", ".join(f"avg((type = '{name}')::INT) AS {name}_share" for name in SHARE_TYPES)},
       avg((type NOT IN {SHARE_TYPES})::INT) AS other_share
FROM {sql.CURRENT_STANDARDISED} WHERE city IS NOT NULL AND type IS NOT NULL
GROUP BY city HAVING breweries >= 5
"""
