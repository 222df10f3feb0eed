"""Backfill silver and gold with the full history from all raw sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.operators.cleaning import curate
from kegstack.operators.fetch_log import get_fetched_pages
from kegstack.operators.raw_records import extract_records
from kegstack.plans.steps import QualityError, fail_if_outputs_exist, step
from kegstack.session import apply_storage_options
from kegstack.settings import RunSettings
from kegstack.sources import bronze
from kegstack.sources.gold import write_gold
from kegstack.sources.replacing import replacing
from kegstack.sources.scratch import cached
from kegstack.sources.silver import read_silver, write_silver
from kegstack.sources.tables import read_parquet


def backfill(
    records: DataFrame, responses: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build silver and gold from the bronze snapshots, loaded ``records`` and a fetch log.

    Silver contains the curated fields and ``snapshot_at``, without deduplication. Snapshots with no
    timestamp in their file name are skipped. Returns the stored gold table: per type and location,
    the ``count``, the number of distinct ``snapshots``, and the first and last seen timestamps.
    """
    spark = records.sparkSession
    layers = settings.layers
    location = settings.curation.location
    apply_storage_options(spark, settings.storage_options)
    fail_if_outputs_exist(spark, settings, layers.silver, layers.gold)
    with (
        cached(_build_dated_silver_rows(records, responses, settings)) as silver,
        replacing(spark, [layers.silver, layers.gold]) as (silver_path, gold_path),
    ):
        with step(spark, "silver", layers.alerts):
            write_silver(silver, silver_path, location)
            if read_silver(spark, silver_path).count() != silver.count():
                raise QualityError(["silver_matches_sources"])
        with step(spark, "gold", layers.alerts):
            counts = silver.groupBy("type", location).agg(
                F.count("*").alias("count"),
                F.count_distinct("snapshot_at").alias("snapshots"),
                F.min("snapshot_at").alias("first_seen"),
                F.max("snapshot_at").alias("last_seen"),
            )
            write_gold(counts, gold_path)
    return read_parquet(spark, layers.gold, counts.schema)


def _build_dated_silver_rows(
    records: DataFrame, responses: DataFrame, settings: RunSettings
) -> DataFrame:
    spark = records.sparkSession
    folder = settings.layers.bronze
    lines = bronze.read_lines(
        spark, folder, multi_line=settings.multi_line, missing_ok=True
    )
    raw_json = (
        lines.select(
            bronze.snapshot_time(F.col("file_name")).alias("snapshot_at"), "line_text"
        )
        .filter(F.isnotnull("snapshot_at"))
        .union(get_fetched_pages(responses))
    )
    parsed = extract_records(
        raw_json, settings.curation.field_sources, keep=["snapshot_at"]
    )
    all_records = parsed.unionByName(records.select(*parsed.columns))
    return curate(all_records, ["snapshot_at"], settings.curation.standardise)
