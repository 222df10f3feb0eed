"""Monitoring jobs. Each computes its report once and writes alerts from it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.functions.text import standardised
from kegstack.operators.fetch_log import find_failed_runs
from kegstack.operators.monitoring import HEALTH_FLAGS, build_health_report
from kegstack.operators.quality import get_failed_checks, build_layer_report
from kegstack.plans.landing import LandingResult
from kegstack.settings import RunSettings
from kegstack.sources.alerts import write_alerts, write_new_alerts
from kegstack.sources.gold import read_gold
from kegstack.sources.scratch import materialise
from kegstack.sources.silver import read_silver

log = logging.getLogger(__name__)


def alert_on_failed_fetches(responses: DataFrame, alerts_path: str | None) -> DataFrame:
    """Raise one alert per run in which a request failed after all retries; return those runs."""
    report = materialise(find_failed_runs(responses), "failed-runs")
    write_new_alerts(report, alerts_path, "fetch_failed", "run_at")
    return report


def alert_on_unlanded_requests(landing: LandingResult, alerts_path: str | None) -> None:
    """Raise one alert per run whose snapshot is missing pages, unless already reported."""
    page_counts = landing.unlanded.groupBy("run_at").agg(F.count("*").alias("pages"))
    write_new_alerts(page_counts, alerts_path, "pages_unlanded", "run_at")


def alert_on_unhealthy_snapshots(
    records: DataFrame, alerts_path: str | None
) -> DataFrame:
    """Raise one alert per snapshot with any health flag; return the report on all snapshots."""
    report = materialise(build_health_report(records), "health")
    flagged = report.filter(F.greatest(*HEALTH_FLAGS))
    write_new_alerts(flagged, alerts_path, "snapshot_unhealthy", "snapshot_at")
    return report


def alert_on_failed_checks(records: DataFrame, settings: RunSettings) -> DataFrame:
    """Validate a run's stored silver and gold layers against its bronze input records.

    Raises one alert per failed check and returns the report on all checks.
    """
    spark = records.sparkSession
    layers = settings.layers
    if settings.curation.standardise:
        records = records.withColumn("city", standardised("city"))
    silver = read_silver(spark, layers.silver)
    gold = read_gold(spark, layers.gold, settings.curation.location)
    report = materialise(build_layer_report(records, silver, gold), "checks")
    if failed_checks := get_failed_checks(report):
        log.error("failed checks: %s", ", ".join(failed_checks))
        write_alerts(
            report.filter("NOT passed"), layers.alerts, "check_failed", "check_name"
        )
    return report
