"""Quarantine invalid input with its rejection reasons, so that nothing is dropped silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.operators.cleaning import with_rule_violations
from kegstack.operators.raw_records import find_corrupt_lines
from kegstack.plans.steps import QualityError
from kegstack.session import CONCURRENT_WRITER_OPTIONS, session_options
from kegstack.sources.bronze import is_snapshot_name
from kegstack.sources.tables import read_parquet, store_table


def quarantine_lines(lines_df: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the snapshot lines that cannot be parsed as records, and return the stored rows.

    In ``strict`` mode any corrupt line raises ``QualityError`` after being written for inspection.
    """
    corrupt_df = find_corrupt_lines(
        lines_df.filter(is_snapshot_name(F.col("file_name")))
    )
    # Corrupt lines are rare, so rebalance to avoid writing one small file per task.
    stored_df = store_table(corrupt_df.hint("rebalance"), path)
    if strict and not stored_df.isEmpty():
        raise QualityError(["all_lines_readable"])
    return stored_df


def validate_records(records_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate and write the records, then return the stored accepted and quarantined rows.

    A single pass writes both partitions, ``verdict=accepted`` and ``verdict=quarantined``. Raises
    ``QualityError`` if their combined row count differs from the input's.
    """
    spark = records_df.sparkSession
    status = F.when(F.col("reasons").isNull(), "accepted").otherwise("quarantined")
    validated_df = with_rule_violations(records_df).withColumn("verdict", status)
    with session_options(spark, CONCURRENT_WRITER_OPTIONS):
        validated_df.write.partitionBy("verdict").parquet(path)

    stored_df = read_parquet(spark, path, validated_df.schema)
    if stored_df.count() != records_df.count():
        raise QualityError(["verdicts_add_up"])
    accepted_df = stored_df.filter(F.col("verdict") == "accepted").drop(
        "verdict", "reasons"
    )
    return accepted_df, stored_df.filter(F.col("verdict") == "quarantined").drop(
        "verdict"
    )
