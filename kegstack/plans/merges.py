"""Idempotent batch merges into versioned tables.

Each merge publishes a new version labelled with its batch ID, so the rows and the record of the
applied batch are committed atomically: a failed merge changes nothing, and a replay is skipped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.times import time_literal
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.counts import count_by_type
from kegstack.operators.history import merge_directory
from kegstack.sources.gold import gold_schema
from kegstack.sources.silver import SILVER_SCHEMA
from kegstack.sources.versions import Version, VersionedTable


def directory_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the directory table, which holds one current row per brewery."""
    key_schema = "brewery_id bigint, record_id bigint, snapshot_at timestamp_ntz"
    return VersionedTable(spark, root, f"{key_schema}, {SILVER_SCHEMA}, outcome string")


def upsert_directory(table: VersionedTable, batch: DataFrame, batch_id: str) -> Version:
    """Upsert a batch into the directory. A late-arriving row never overwrites a newer one."""
    if existing_version := table.find(label=batch_id):
        return existing_version
    existing_df = table.read() if table.find() else None
    return table.publish(merge_directory(existing_df, batch), batch_id)


def snapshot_gold_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of counts per snapshot; ``added`` is the increment from the last batch."""
    return VersionedTable(
        spark, root, f"snapshot_at timestamp_ntz, {gold_schema()}, added bigint"
    )


def merge_gold_counts(
    table: VersionedTable, batch: DataFrame, batch_id: str
) -> Version:
    """Add a batch to the stored counts. Each row counts towards its own snapshot, even if late."""
    if existing_version := table.find(label=batch_id):
        return existing_version
    counts_df = count_by_type(drop_null_cities(batch), per=["snapshot_at"])
    counts_df = counts_df.withColumn("added", F.col("count"))
    if table.find():
        counts_df = (
            counts_df.unionByName(table.read().withColumn("added", F.lit(0)))
            .groupBy("type", "city", "snapshot_at")
            .agg(F.sum("count").alias("count"), F.sum("added").alias("added"))
        )
    return table.publish(counts_df, batch_id)


def dated_gold_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of cumulative counts over all snapshots up to ``as_of``."""
    return VersionedTable(spark, root, f"{gold_schema()}, as_of timestamp_ntz")


def publish_gold_as_of(
    table: VersionedTable, snapshot_counts_df: DataFrame, as_of: datetime
) -> Version:
    """Publish the sum of the per-snapshot counts up to and including ``as_of``."""
    counts_df = (
        snapshot_counts_df.filter(F.col("snapshot_at") <= time_literal(as_of))
        .groupBy("type", "city")
        .agg(F.sum("count").alias("count"), time_literal(as_of).alias("as_of"))
    )
    return table.publish(counts_df, f"{as_of:%Y%m%d%H%M%S}")
