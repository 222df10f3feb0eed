"""Archive raw bronze records to Parquet, preserving all fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.fields import CURATED_FIELDS
from kegstack.operators.schema_discovery import extract_all_fields
from kegstack.session import apply_storage_options
from kegstack.sources.bronze import read_lines
from kegstack.sources.tables import store_table

# Always present as strings, so these columns are consistent across archives of different periods.
KEY_FIELDS = ("id", *CURATED_FIELDS)


def archive_bronze(
    spark: SparkSession,
    bronze_folder: str,
    uri: str,
    storage_options: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Copy every record, with all its fields, to a new Parquet table and return that table."""
    apply_storage_options(spark, storage_options or {})
    lines = read_lines(
        spark, bronze_folder, multi_line=multi_line, missing_ok=missing_ok
    )
    return store_table(extract_all_fields(lines, KEY_FIELDS), uri)


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Return each archived record's key fields and number of non-null fields (``field_count``)."""
    *columns, other_fields = (
        F.col("`" + name.replace("`", "``") + "`") for name in archive.columns
    )
    non_null_flags = F.array_remove(
        F.array(*(column.isNotNull() for column in columns)), False
    )
    field_count = F.size(non_null_flags) + F.size(
        F.array_compact(F.map_values(other_fields))
    )
    return archive.select(*KEY_FIELDS, field_count.alias("field_count"))
