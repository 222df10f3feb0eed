"""The gold layer: counts by type and location, stored as unpartitioned Parquet."""

from pyspark.sql import DataFrame, SparkSession

GOLD_VIEW = "gold_breweries"


def gold_schema(location: str = "city") -> str:
    """Return the DDL schema of the gold table aggregated by the given location column."""
    return f"type string, {location} string, count bigint"


def write_gold(counts_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the counts as unpartitioned Parquet using the given save mode."""
    counts_df.write.mode(mode).parquet(path)


def read_gold(spark: SparkSession, path: str, location: str = "city") -> DataFrame:
    """Read the gold table."""
    return spark.read.schema(gold_schema(location)).parquet(path)


def register_gold_view(counts_df: DataFrame, view_name: str = GOLD_VIEW) -> None:
    """Register the counts as a session-scoped temporary view for SQL queries."""
    counts_df.createOrReplaceTempView(view_name)
