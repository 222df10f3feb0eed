"""Input readers and scratch layer helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.settings import Layers
from kegstack.sources import bronze
from kegstack.sources.scratch import make_scratch_folder
from kegstack.sources.tables import read_table


def brewery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed bronze records."""
    return read_table(spark, data_dir, "brewery_records")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API fetch log."""
    return read_table(spark, data_dir, "api_responses")


def create_scratch_layers(spark: SparkSession) -> Layers:
    """Return paths for new, empty layers in the shared scratch space."""
    return Layers.under(make_scratch_folder(spark, "lake"))


def restore_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Create scratch layers and restore the bronze files from the ``bronze_lines`` table."""
    layers = create_scratch_layers(spark)
    bronze.add_files(read_table(spark, data_dir, "bronze_lines"), layers.bronze)
    return layers


def read_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the bronze files to scratch space and read the raw snapshot lines."""
    return bronze.read_lines(
        spark, restore_layers(spark, data_dir).bronze, missing_ok=True
    )
