"""Snapshot selection and deduplication of brewery records.

Recency is determined by ``snapshot_at``, with ``record_id`` as the tie-breaker; load time is
ignored. The latest record is selected with an aggregate rather than a window, so skewed brewery
keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegstack.functions.times import time_literal
from kegstack.sources.scratch import materialise_lookup

RECENCY_ORDER = ("snapshot_at", "record_id")


def filter_with_brewery_id(records: DataFrame) -> DataFrame:
    """Return the records with a non-null ``brewery_id``."""
    return records.filter(F.col("brewery_id").isNotNull())


def get_current_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the latest record for each ``brewery_id``."""
    return _latest_per_key(records, ["brewery_id"], RECENCY_ORDER, columns)


def deduplicate_per_snapshot(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the latest record for each ``brewery_id`` and ``snapshot_at``.

    This limits downstream per-brewery windows to one row per run, regardless of duplicates.
    """
    return _latest_per_key(
        records, ["brewery_id", "snapshot_at"], ["record_id"], columns
    )


def get_latest_snapshot(records: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return records.filter(
        F.col("snapshot_at") == records.agg(F.max("snapshot_at")).scalar()
    )


def get_snapshot_range(records: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the earliest and latest snapshot timestamps; both are None for empty input."""
    return tuple(records.agg(F.min("snapshot_at"), F.max("snapshot_at")).first())


def get_latest_snapshot_times(records: DataFrame, count: int) -> list[datetime]:
    """Return the timestamps of the latest ``count`` snapshots, oldest first."""
    latest = (
        records.select("snapshot_at")
        .distinct()
        .orderBy(F.desc("snapshot_at"))
        .take(count)
    )
    return sorted(row.snapshot_at for row in latest)


def split_at_latest_run(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows loaded before and since the latest run began; the latter include late rows."""
    _, latest = get_snapshot_range(records)
    is_earlier = F.col("loaded_at") < time_literal(latest)
    return records.filter(is_earlier), records.filter(~is_earlier)


def build_run_calendar(df: DataFrame, run_column: str = "snapshot_at") -> DataFrame:
    """Build a lookup table with one row per run and ``run_column`` as the join key.

    Includes ``run_no`` (1-based), ``previous_run``, ``next_run`` and the total number of ``runs``.
    The window is unpartitioned, but it processes only one row per run regardless of data volume.
    """
    run_window = Window.orderBy(run_column)
    calendar = (
        df.select(run_column)
        .distinct()
        .select(
            run_column,
            F.row_number().over(run_window).cast("bigint").alias("run_no"),
            F.lag(run_column).over(run_window).alias("previous_run"),
            F.lead(run_column).over(run_window).alias("next_run"),
            F.count("*").over(Window.partitionBy()).alias("runs"),
        )
    )
    return materialise_lookup(calendar, "calendar")


def _latest_per_key(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    latest = F.max(F.struct(*order_by, *columns)).alias("newest")
    grouped = filter_with_brewery_id(records).groupBy(*keys).agg(latest)
    return grouped.select(*keys, *(f"newest.{name}" for name in columns))
