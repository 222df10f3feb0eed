"""Write a model's predictions together with its holdout accuracy."""

import logging

from pyspark.sql import DataFrame

from kegstack.models.evaluation import holdout_accuracy
from kegstack.sources import files
from kegstack.sources.tables import store_table

log = logging.getLogger(__name__)


def store_predictions(
    predictions_df: DataFrame, output_dir: str, label_col: str, prediction_col: str
) -> DataFrame:
    """Write the ``predictions`` and ``accuracy`` tables, and return the stored predictions.

    ``label_col`` and ``prediction_col`` name the columns with the actual and predicted values.
    """
    stored_df = store_table(predictions_df, files.join(output_dir, "predictions"))
    accuracy_df = store_table(
        holdout_accuracy(stored_df, label_col, prediction_col),
        files.join(output_dir, "accuracy"),
    )
    log.info(
        "%s on %d test rows: accuracy %s, baseline %s",
        prediction_col,
        *accuracy_df.first()
    )
    return stored_df
