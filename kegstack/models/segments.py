"""Market segmentation: cluster cities by their distribution of brewery types."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from kegstack.functions.aggregates import sum_if
from kegstack.operators.counts import current_counts
from kegstack.sources.scratch import cached, materialise, materialise_lookup

# Types with a dedicated share column; the rest are grouped into ``other_share``.
SHARE_TYPES = ("micro", "brewpub", "nano", "regional")
SHARE_COLUMNS = [*(f"{name}_share" for name in SHARE_TYPES), "other_share"]

_STARTS_PER_TRY = 3
_MAX_STARTS = 30
_POINTS_PER_TASK = 100_000


def compute_type_shares(records: DataFrame, min_breweries: int = 5) -> DataFrame:
    """Return type shares for each city with at least ``min_breweries`` current, typed breweries."""
    brewery_type = F.col("type")
    total = F.sum("breweries")
    conditions = [
        *(brewery_type == name for name in SHARE_TYPES),
        ~brewery_type.isin(*SHARE_TYPES),
    ]
    shares = [sum_if(condition, "breweries") / total for condition in conditions]
    return (
        current_counts(records, ("city", "type"))
        .filter(brewery_type.isNotNull())
        .groupBy("city")
        .agg(total, *shares)
        .toDF("city", "breweries", *SHARE_COLUMNS)
        .filter(F.col("breweries") >= min_breweries)
    )


def segment_cities(type_shares: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_type_shares``.

    Segments are numbered from 1, ordered by their alphabetically first city. If there are at most
    ``num_segments`` distinct share vectors, each becomes its own segment.
    """
    type_shares = materialise(type_shares, "mixes")
    distinct_shares = type_shares.groupBy(*SHARE_COLUMNS).count()
    num_points = distinct_shares.count()
    if num_points <= num_segments:
        predictions = type_shares.withColumn("prediction", F.struct(*SHARE_COLUMNS))
    else:
        # A seeded fit is reproducible only if partitioning and row order are deterministic.
        partitioned = distinct_shares.repartition(
            num_points // _POINTS_PER_TASK + 1, *SHARE_COLUMNS
        )
        assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
        with cached(
            assembler.transform(partitioned.sortWithinPartitions(*SHARE_COLUMNS))
        ) as points:
            predictions = _fit_best_model(points, num_segments).transform(
                assembler.transform(type_shares)
            )

    # The unpartitioned window is safe because there is only one row per segment.
    segment_ids = (
        predictions.groupBy("prediction")
        .agg(F.min("city").alias("first_city"))
        .select(
            "prediction",
            F.row_number().over(Window.orderBy("first_city")).alias("segment"),
        )
    )
    segmented = predictions.join(
        materialise_lookup(segment_ids, "segments"), "prediction"
    )
    return segmented.select(*type_shares.columns, "segment")


def _fit_best_model(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, initSteps=k - 1, weightCol="count", seed=seed).fit(points)

    thread_wrapper = inheritable_thread_target(points.sparkSession)
    with ThreadPoolExecutor(_STARTS_PER_TRY) as pool:
        for first_seed in range(0, _MAX_STARTS, _STARTS_PER_TRY):
            seeds = range(first_seed, first_seed + _STARTS_PER_TRY)
            futures = [pool.submit(thread_wrapper(fit), seed) for seed in seeds]
            models = [future.result() for future in futures]
            valid_models = [
                model for model in models if all(model.summary.clusterSizes)
            ]
            if valid_models:
                return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(f"k-means left a segment empty in {_MAX_STARTS} starts")
