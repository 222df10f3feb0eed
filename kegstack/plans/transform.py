"""Scheduled batch pipeline that builds the bronze, silver and gold layers sequentially."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from kegstack.operators.cleaning import build_silver_records
from kegstack.operators.counts import count_by_type
from kegstack.operators.quality import build_layer_report
from kegstack.operators.raw_records import extract_configured_records
from kegstack.plans.alerting import alert_on_unlanded_requests
from kegstack.plans.landing import LandingResult, land_responses
from kegstack.plans.run_gate import require_cities, require_fetched
from kegstack.plans.steps import (
    QualityError,
    fail_if_outputs_exist,
    require_checks_passed,
    step,
)
from kegstack.session import apply_storage_options, open_session
from kegstack.settings import RunSettings
from kegstack.sources import bronze
from kegstack.sources.gold import read_gold, write_gold
from kegstack.sources.replacing import replacing
from kegstack.sources.scratch import workspace
from kegstack.sources.silver import exceeds_folder_name_limit, read_silver, write_silver
from kegstack.sources.versions import count_with_inherited


def run_from_responses(
    responses: DataFrame, settings: RunSettings, missing_ok: bool = False
) -> LandingResult:
    """Land API responses in bronze, then rebuild silver and gold from all snapshots.

    A page with no successful attempt triggers an alert but does not fail the run. With quality
    gates enabled, the run fails if the latest fetch in the log has no pages, records or cities.
    """
    spark = _session_for(settings, responses.sparkSession)
    with step(spark, "landing", settings.layers.alerts):
        landing = land_responses(responses, settings.layers.bronze)
    if settings.gated:
        snapshot_name, entries = require_fetched(responses, settings)
        require_cities(
            snapshot_name, read_bronze_entries(spark, settings, entries), settings
        )
    alert_on_unlanded_requests(landing, settings.layers.alerts)
    _rebuild(read_bronze(spark, settings, missing_ok), settings)
    return landing


def run_transform(
    settings: RunSettings, spark: SparkSession | None = None, missing_ok: bool = False
) -> None:
    """Build silver and gold from the bronze snapshots, parsing the JSON once for both.

    If ``spark`` is omitted, a session is opened from the settings. The run fails if bronze has no
    snapshots, unless ``missing_ok`` is set. With quality gates enabled, the latest snapshot is
    also validated separately.
    """
    spark = _session_for(settings, spark)
    _check_latest_snapshot(spark, settings)
    _rebuild(read_bronze(spark, settings, missing_ok), settings)


def run_silver(
    settings: RunSettings, spark: SparkSession | None = None, missing_ok: bool = False
) -> None:
    """Like ``run_transform``, but stop after silver."""
    spark = _session_for(settings, spark)
    fail_if_outputs_exist(spark, settings, settings.layers.silver)
    _check_latest_snapshot(spark, settings)
    records = read_bronze(spark, settings, missing_ok)
    # Stage the records only when quality gates are enabled; otherwise they are read just once.
    with (
        (
            _stage_parsed_records(records, settings)
            if settings.gated
            else nullcontext(records)
        ) as parsed,
        replacing(spark, [settings.layers.silver]) as (staging_path,),
    ):
        build_silver(parsed, settings.at(silver=staging_path))


def read_bronze(
    spark: SparkSession, settings: RunSettings, missing_ok: bool = False
) -> DataFrame:
    """Read all bronze snapshots and extract the silver columns, without cleaning them."""
    with step(spark, "bronze", settings.layers.alerts):
        lines = bronze.read_lines(
            spark,
            settings.layers.bronze,
            multi_line=settings.multi_line,
            missing_ok=missing_ok,
        )
    return extract_configured_records(lines, settings.curation)


def read_bronze_entries(
    spark: SparkSession, settings: RunSettings, entries: Sequence[str]
) -> DataFrame:
    """Like ``read_bronze``, but read only the given snapshots or snapshot files."""
    lines = bronze.read_entries(
        spark, settings.layers.bronze, entries, settings.multi_line
    )
    return extract_configured_records(lines, settings.curation)


def build_layers(records: DataFrame, settings: RunSettings) -> None:
    """Write silver and gold from parsed bronze records.

    Existing layers are replaced only after both new ones are written and pass their quality gates.
    """
    spark = records.sparkSession
    output_paths = [settings.layers.silver, settings.layers.gold]
    fail_if_outputs_exist(spark, settings, *output_paths)
    with replacing(spark, output_paths) as (silver_staging_path, gold_staging_path):
        staging_settings = settings.at(
            silver=silver_staging_path, gold=gold_staging_path
        )
        build_gold(build_silver(records, staging_settings), staging_settings)


def build_silver(records: DataFrame, settings: RunSettings) -> DataFrame:
    """Write silver and return the pre-write DataFrame, which preserves empty-string locations."""
    rows = build_silver_records(records, settings.curation)
    with step(records.sparkSession, "silver", settings.layers.alerts):
        if settings.gated:
            report = build_layer_report(records, rows)
            require_checks_passed(
                report.filter(report["check_name"].endswith("_not_empty"))
            )
        store_silver(rows, settings)
    return rows


def store_silver(rows: DataFrame, settings: RunSettings) -> None:
    """Write rows to the silver layer.

    With quality gates enabled, check partition name lengths before the write and reconcile the row
    count afterwards.
    """
    path = settings.layers.silver
    location = settings.curation.location
    if (
        settings.gated
        and not rows.filter(exceeds_folder_name_limit(location)).isEmpty()
    ):
        raise QualityError(["locations_fit_folder_names"])
    write_silver(rows, path, location)
    schema = settings.curation.silver_schema
    if (
        settings.gated
        and count_with_inherited(rows.sparkSession, path, schema) != rows.count()
    ):
        raise QualityError(["silver_matches_bronze"])


def build_gold(rows: DataFrame, settings: RunSettings) -> None:
    """Count silver rows by type and location, and write the result to gold."""
    spark = rows.sparkSession
    layers = settings.layers
    location = settings.curation.location
    with step(spark, "gold", layers.alerts):
        write_gold(count_by_type(rows, location), layers.gold)
        if settings.gated:
            gold = read_gold(spark, layers.gold, location)
            require_checks_passed(
                build_layer_report(rows, read_silver(spark, layers.silver), gold)
            )


def _rebuild(records: DataFrame, settings: RunSettings) -> None:
    fail_if_outputs_exist(
        records.sparkSession, settings, settings.layers.silver, settings.layers.gold
    )
    with _stage_parsed_records(records, settings) as parsed:
        build_layers(parsed, settings)


@contextmanager
def _stage_parsed_records(
    records: DataFrame, settings: RunSettings
) -> Iterator[DataFrame]:
    """Materialise the records in shared scratch space, as the full history is too large to cache.

    Gold cannot be aggregated from the written silver table instead, because partitioning merges
    null and empty-string locations.
    """
    with workspace(records.sparkSession, "records") as stage:
        with step(records.sparkSession, "bronze", settings.layers.alerts):
            parsed = stage(records)
        yield parsed


def _session_for(settings: RunSettings, spark: SparkSession | None) -> SparkSession:
    spark = spark or open_session(settings.app_name)
    apply_storage_options(spark, settings.storage_options)
    return spark


def _check_latest_snapshot(spark: SparkSession, settings: RunSettings) -> None:
    if settings.gated and (
        names := bronze.snapshot_names(spark, settings.layers.bronze)
    ):
        require_cities(
            names[-1], read_bronze_entries(spark, settings, names[-1:]), settings
        )
