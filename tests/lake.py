"""Test helpers for writing data lake files, inspecting output and injecting job failures."""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.sources.alerts import read_alerts


def snapshot_name(stamp: str) -> str:
    """Return the snapshot file name for a timestamp."""
    return f"bronze_layer_breweries_{stamp}.json"


def write_file(directory: str, name: str, text: str) -> Path:
    """Write a text file, creating parent directories if needed."""
    path = Path(directory, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def write_snapshot(
    directory: str, stamp: str, records: list[dict], indent: int | None = None
) -> Path:
    """Write records to a snapshot file as a single JSON array."""
    return write_file(
        directory, snapshot_name(stamp), json.dumps(records, indent=indent)
    )


def get_file_mtimes(directory: str | Path, pattern: str = "*") -> dict[str, int]:
    """Return the mtime in nanoseconds of each matching file under a directory, by relative path."""
    files = (path for path in Path(directory).rglob(pattern) if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def collect_alerts(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Return the sorted (kind, subject) pairs of all stored alerts."""
    return sorted(
        (alert.kind, alert.subject) for alert in read_alerts(spark, path).collect()
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a column with a string expression that raises when evaluated on a non-null value."""
    error = F.raise_error(column).cast("string")
    return df.withColumn(column, F.when(F.isnotnull(column), error))
