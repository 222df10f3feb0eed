"""Alert storage: an append-only Parquet table for email or chat notifiers to consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.sources import files

ALERT_SCHEMA = "raised_at timestamp, kind string, subject string, details string"


def write_alerts(
    findings_df: DataFrame, path: str | None, kind: str, subject_col: str
) -> None:
    """Append one alert per row, or do nothing if ``path`` is None.

    ``subject_col`` supplies the alert subject. The full row is serialised as JSON in ``details``.
    """
    if path is None:
        return
    findings_df.select(
        F.current_timestamp().alias("raised_at"),
        F.lit(kind).alias("kind"),
        F.col(subject_col).cast("string").alias("subject"),
        F.to_json(F.struct("*")).alias("details"),
    ).write.mode("append").parquet(path)


def write_new_alerts(
    findings_df: DataFrame, path: str | None, kind: str, subject_col: str
) -> None:
    """Like ``write_alerts``, but skip subjects that already have an alert of this kind."""
    spark = findings_df.sparkSession
    if path is not None and files.exists(spark, path):
        existing_df = (
            read_alerts(spark, path)
            .filter(F.col("kind") == kind)
            .select("subject")
            .distinct()
        )
        findings_df = findings_df.join(
            existing_df,
            F.col(subject_col).cast("string") == existing_df["subject"],
            "anti",
        )
        if findings_df.isEmpty():
            return
    write_alerts(findings_df, path, kind, subject_col)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored alerts."""
    return spark.read.schema(ALERT_SCHEMA).parquet(path)
