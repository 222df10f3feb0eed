"""Fail-fast pipeline steps with logging and failure alerts."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.operators.quality import get_failed_checks
from kegstack.settings import RunSettings
from kegstack.sources import files
from kegstack.sources.alerts import write_alerts

log = logging.getLogger(__name__)


class QualityError(Exception):
    """Raised when data quality checks fail; ``checks`` lists their names."""

    def __init__(self, checks: list[str]):
        super().__init__(f"failed checks: {', '.join(checks)}")
        self.checks = checks


def require_checks_passed(report_df: DataFrame) -> None:
    """Raise ``QualityError`` if any check in a layer report failed."""
    if failed_checks := get_failed_checks(report_df):
        raise QualityError(failed_checks)


@contextmanager
def step(spark: SparkSession, name: str, alerts: str | None) -> Iterator[None]:
    """Run a block as a named step. Any error is logged, written as an alert and re-raised."""
    log.info("step %s started", name)
    try:
        yield
    except Exception as error:
        # Storage error messages can contain credentials, so only the exception type is reported.
        cause = str(error) if isinstance(error, QualityError) else type(error).__name__
        log.error("step %s failed: %s", name, cause)
        error.add_note(f"The run stopped at the step {name!r}.")
        _write_failure_alert(spark, alerts, name, cause)
        raise
    log.info("step %s finished", name)


def fail_if_outputs_exist(
    spark: SparkSession, settings: RunSettings, *output_paths: str
) -> None:
    """Check all output paths before the first write, so that a rejected run modifies none."""
    with step(spark, "outputs", settings.layers.alerts):
        for path in output_paths:
            if settings.mode == "errorifexists" and files.exists(spark, path):
                raise FileExistsError(
                    f"{path} exists; the mode 'overwrite' would replace it"
                )


def _write_failure_alert(
    spark: SparkSession, alerts: str | None, name: str, cause: str
) -> None:
    try:
        alert_df = spark.range(1).select(
            F.lit(name).alias("step"), F.lit(cause).alias("cause")
        )
        write_alerts(alert_df, alerts, "step_failed", "step")
    except Exception as error:
        log.error(
            "the alert for step %s could not be stored: %s", name, type(error).__name__
        )
