"""Train/test splitting and holdout evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def assign_split(label: Column, brewery_id: Column) -> Column:
    """Return 'unlabelled' for a null label, 'test' for every fifth brewery id, otherwise 'train'.

    Splitting by id keeps each brewery in the same split across runs.
    """
    is_held_out = brewery_id % HOLDOUT_MODULUS == 0
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row of test metrics: ``test_rows``, ``accuracy`` and ``baseline_accuracy``."""

    def compute_accuracy(column: str) -> Column:
        return F.avg((F.col(column) == F.col(label_col)).cast("double"))

    return predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_rows"),
        compute_accuracy(prediction_col).alias("accuracy"),
        compute_accuracy("baseline").alias("baseline_accuracy"),
    )
