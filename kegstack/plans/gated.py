"""Treat each snapshot as a separate run and publish it only if it passes the quality gates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.text import standardised
from kegstack.operators.cleaning import build_silver_records
from kegstack.operators.counts import count_by_type
from kegstack.operators.raw_records import extract_configured_records
from kegstack.plans.steps import QualityError, fail_if_outputs_exist, step
from kegstack.session import apply_storage_options
from kegstack.settings import RunSettings
from kegstack.sources import bronze
from kegstack.sources.alerts import write_new_alerts
from kegstack.sources.gold import write_gold
from kegstack.sources.replacing import replacing
from kegstack.sources.scratch import cached, materialise_lookup
from kegstack.sources.silver import SILVER_SCHEMA, read_silver, write_silver
from kegstack.sources.tables import read_parquet

RUN_SILVER_SCHEMA = f"{SILVER_SCHEMA}, file_name string"


def run_with_quality_gates(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Write silver and gold for the snapshots that have records and cities; alert on the rest.

    Each stage processes all snapshots together, so the Spark job count is independent of the
    snapshot count. Both layers include ``file_name``, and silver is partitioned by it. Returns each
    snapshot's row counts, ``failed_check`` and ``published_count`` from the stored gold table.
    """
    layers = settings.layers
    curation = settings.curation
    apply_storage_options(spark, settings.storage_options)
    fail_if_outputs_exist(spark, settings, layers.silver, layers.gold)
    lines = bronze.read_lines(
        spark, layers.bronze, multi_line=settings.multi_line, missing_ok=True
    )
    with (
        cached(
            extract_configured_records(lines, curation, keep=["file_name"])
        ) as records,
        replacing(spark, [layers.silver, layers.gold]) as (silver_path, gold_path),
    ):
        with step(spark, "gates", layers.alerts):
            city = standardised("city") if curation.standardise else F.col("city")
            runs = bronze.list_snapshots(spark, layers.bronze)
            report = materialise_lookup(
                _evaluate_gates(runs, records.withColumn("city", city)), "gates"
            )
            failed_runs = report.filter(F.col("failed_check").isNotNull())
            write_new_alerts(failed_runs, layers.alerts, "gate_failed", "file_name")

        with step(spark, "silver", layers.alerts):
            valid_records = records.join(failed_runs, "file_name", "anti")
            write_silver(
                build_silver_records(valid_records, curation, ["file_name"]),
                silver_path,
                "file_name",
            )
            silver = read_silver(spark, silver_path, "file_name", RUN_SILVER_SCHEMA)
            if silver.count() != (report.agg(F.sum("silver_rows")).first()[0] or 0):
                raise QualityError(["silver_matches_bronze"])

        with step(spark, "gold", layers.alerts):
            counts = count_by_type(silver, curation.location, per=["file_name"])
            write_gold(counts, gold_path)

    gold = read_parquet(spark, layers.gold, counts.schema)
    published_counts = gold.groupBy("file_name").agg(
        F.sum("count").alias("published_count")
    )
    return report.join(published_counts, "file_name", "left")


def _evaluate_gates(runs: DataFrame, records: DataFrame) -> DataFrame:
    failed_check = F.when(F.col("bronze_rows") == 0, "bronze_not_empty").when(
        F.col("silver_rows") == 0, "silver_not_empty"
    )
    return (
        records.withColumn("record", F.lit(True))
        .unionByName(runs, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("record").alias("bronze_rows"), F.count("city").alias("silver_rows")
        )
        .withColumn("failed_check", failed_check)
    )
