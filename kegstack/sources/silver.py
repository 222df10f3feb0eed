"""The silver layer: curated rows stored as Parquet, partitioned by city or state.

Partition folder names do not distinguish empty strings from nulls, so both are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kegstack.fields import CURATED_FIELDS
from kegstack.session import session_options
from kegstack.sources import files, small_files
from kegstack.sources.versions import list_inherited_paths, read_with_inherited

SILVER_SCHEMA = ", ".join(f"{name} string" for name in CURATED_FIELDS)
DATED_SILVER_SCHEMA = f"{SILVER_SCHEMA}, snapshot_at timestamp_ntz"

# Per-file overhead dominates when writing the long tail of small partitions, so even a small load
# benefits from using all cores.
REBALANCE_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

_PARTITIONS_PER_CORE = 8

# Spark's utility class for naming partition folders.
_FOLDER_NAMING = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
_MAX_FOLDER_NAME_BYTES = 255


def exceeds_folder_name_limit(location: str) -> Column:
    """Check whether a row's partition folder name would exceed the file system length limit."""
    max_value_bytes = _MAX_FOLDER_NAME_BYTES - len(f"{location}=")
    escaped = F.reflect(F.lit(_FOLDER_NAMING), F.lit("escapePathName"), location)
    # Escaping at most triples the byte length, so short values can skip the check.
    return F.when(
        F.octet_length(location) > max_value_bytes // 3,
        F.octet_length(escaped) > max_value_bytes,
    )


def rebalance_by_location(rows: DataFrame, location: str) -> DataFrame:
    """Rebalance so that each small location goes to one task and large ones are split across tasks.

    Splitting a skewed shuffle partition produces one file per split for every location in it. The
    partition count therefore scales with the cluster, to keep small locations out of those splits.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    return rows.hint("rebalance", max(shuffle_partitions, min_partitions), location)


def write_silver(
    rows: DataFrame, path: str, location: str = "city", mode: str = "errorifexists"
) -> None:
    """Write rows partitioned by a location column using the given save mode."""
    _write(rows, path, location, mode, overwrite_scope="static")


def replace_partitions(rows: DataFrame, path: str, location: str = "city") -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving all others untouched."""
    _write(rows, path, location, "overwrite", overwrite_scope="dynamic")


def read_silver(
    spark: SparkSession,
    path: str,
    location: str = "city",
    schema: StructType | str = SILVER_SCHEMA,
) -> DataFrame:
    """Read the silver table, with the partition column last.

    The schema is always explicit because type inference would turn the city ``0123`` into 123.
    """
    return _move_location_last(read_with_inherited(spark, path, schema), location)


def read_locations(
    spark: SparkSession,
    path: str,
    partition_values: Sequence[str],
    location: str = "city",
    schema: str = SILVER_SCHEMA,
) -> DataFrame:
    """Read the given location partitions without scanning or listing the others."""
    partition_filter = F.col(location).isin(list(partition_values))
    if "" in partition_values:
        partition_filter |= F.col(location).isNull()
    if files.exists(spark, files.join(path, "_spark_metadata")) or list_inherited_paths(
        spark, path
    ):
        # Only the streaming metadata log or version manifest records which files are in the table.
        return read_silver(spark, path, location, schema).filter(partition_filter)

    files.check_locale(spark, path)
    get_partition_path = getattr(spark._jvm, _FOLDER_NAMING).getPartitionPathString
    folders = {
        files.join(path, get_partition_path(location, value))
        for value in partition_values
    }
    patterns = [
        files.escape_glob(folder) for folder in folders if files.exists(spark, folder)
    ]
    rows = spark.read.schema(schema).option("basePath", path).parquet(*sorted(patterns))
    return _move_location_last(rows, location).filter(partition_filter)


def get_partition_stats(silver_df: DataFrame, location: str = "city") -> DataFrame:
    """Return ``row_count``, ``file_count`` and ``byte_count`` for each stored silver partition."""
    file_stats_df = silver_df.groupBy(
        location, "_metadata.file_name", "_metadata.file_size"
    ).count()
    return file_stats_df.groupBy(location).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("byte_count"),
    )


def _write(
    rows: DataFrame, path: str, location: str, mode: str, overwrite_scope: str
) -> None:
    files.check_locale(rows.sparkSession, path)
    rebalanced_df = rebalance_by_location(rows, location)
    writer = rebalanced_df.write.mode(mode).partitionBy(location)
    with session_options(rows.sparkSession, REBALANCE_OPTIONS):
        if small_files.can_write(rows.sparkSession, path):
            small_files.write_partitions(
                rebalanced_df, path, location, _partition_folder_name(location)
            )
        else:
            writer.option("partitionOverwriteMode", overwrite_scope).parquet(path)


def _partition_folder_name(location: str) -> Column:
    value = F.coalesce(F.col(location).cast("string"), F.lit(""))
    return F.reflect(
        F.lit(_FOLDER_NAMING), F.lit("getPartitionPathString"), F.lit(location), value
    )


def _move_location_last(rows: DataFrame, location: str) -> DataFrame:
    return rows.select(*(name for name in rows.columns if name != location), location)
