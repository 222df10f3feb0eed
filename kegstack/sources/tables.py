"""Read and write plain Parquet tables. Input tables are stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kegstack.fields import TEXT_FIELDS
from kegstack.session import session_options
from kegstack.sources import files

# Explicit schemas avoid the Spark job that would otherwise infer them from a file footer.
SCHEMAS = {
    "brewery_records": (
        "record_id bigint, snapshot_at timestamp_ntz, loaded_at timestamp_ntz, brewery_id bigint, "
        + ", ".join(f"{name} string" for name in TEXT_FIELDS)
    ),
    "bronze_lines": "line_id bigint, file_name string, line_text string",
    "api_responses": (
        "response_id bigint, run_at timestamp_ntz, page_no bigint, try_no int, "
        "fetched_at timestamp_ntz, elapsed_ms int, status_code int, body string"
    ),
    "pair_reviews": "review_id bigint, left_id bigint, right_id bigint, is_same boolean",
    "known_cities": "city_id bigint, city string, state string, latitude double, longitude double",
    "value_aliases": "alias_id bigint, field_name string, raw_value string, standard_value string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables named in ``SCHEMAS``."""
    return read_parquet(spark, files.join(data_dir, f"{name}.parquet"), SCHEMAS[name])


def read_parquet(
    spark: SparkSession, path: str | list[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet table, using one partition discovery task per core, not per directory."""
    paths = [path] if isinstance(path, str) else path
    if paths:
        files.check_locale(spark, paths[0])
    parallelism = str(spark.sparkContext.defaultParallelism)
    discovery_options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with session_options(spark, discovery_options):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as an unpartitioned Parquet table and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
