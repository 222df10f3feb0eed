"""Quality gate for scheduled runs: each must produce a snapshot with records and cities.

The snapshot is validated in isolation, since the full history would mask a single bad run.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.text import standardised
from kegstack.functions.times import time_literal
from kegstack.plans.landing import read_classified_attempts, list_landed_files
from kegstack.plans.steps import QualityError
from kegstack.settings import RunSettings
from kegstack.sources.alerts import write_new_alerts
from kegstack.sources.bronze import snapshot_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunGateResult:
    """A run's snapshot name and record counts, and the check that failed, if any."""

    file_name: str
    records: int = 0
    city_records: int = 0
    failed_check: str | None = None


class RunRejectedError(QualityError):
    """Raised when a run fails the quality gate; ``delivery`` holds the gate result."""

    def __init__(self, gate_result: RunGateResult):
        super().__init__([gate_result.failed_check])
        self.delivery = gate_result


def require_fetched(
    responses_df: DataFrame, settings: RunSettings
) -> tuple[str, list[str]]:
    """Return the snapshot name and files of the latest run in a landed fetch log.

    The run is rejected if it has no successful attempt.
    """
    spark = responses_df.sparkSession
    latest_run_at = F.max("run_at")
    run_at, file_name = responses_df.agg(
        latest_run_at, snapshot_name(latest_run_at)
    ).first()
    attempts_df = read_classified_attempts(spark, settings.layers.bronze)
    if attempts_df.filter(
        F.col("is_good") & (F.col("run_at") == time_literal(run_at))
    ).isEmpty():
        _reject_run(
            spark,
            RunGateResult(file_name or "", failed_check="fetch_delivered"),
            settings,
        )
    return file_name, list_landed_files(spark, settings.layers.bronze).get(
        run_at, [file_name]
    )


def require_cities(
    file_name: str, records_df: DataFrame, settings: RunSettings
) -> RunGateResult:
    """Count a snapshot's records, rejecting the run if there are none or every city is null."""
    city = standardised("city") if settings.curation.standardise else F.col("city")
    total_count, with_city_count = records_df.agg(F.count("*"), F.count(city)).first()
    if not with_city_count:
        failed_check = "silver_not_empty" if total_count else "bronze_not_empty"
        _reject_run(
            records_df.sparkSession,
            RunGateResult(file_name, total_count, with_city_count, failed_check),
            settings,
        )
    return RunGateResult(file_name, total_count, with_city_count)


def _reject_run(
    spark: SparkSession, gate_result: RunGateResult, settings: RunSettings
) -> None:
    log.error(
        "%s failed the check %s",
        gate_result.file_name or "the run",
        gate_result.failed_check,
    )
    columns = (F.lit(value).alias(name) for name, value in asdict(gate_result).items())
    alert_df = spark.range(1, numPartitions=1).select(*columns)
    write_new_alerts(alert_df, settings.layers.alerts, "gate_failed", "file_name")
    raise RunRejectedError(gate_result)
