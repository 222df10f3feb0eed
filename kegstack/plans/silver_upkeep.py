"""Silver maintenance between full rebuilds: appends, schema evolution, compaction and retention.

Rows consist of the curated fields and ``snapshot_at``. To run all of these jobs on one table, store
it as a ``VersionedTable`` and append to the path of its current version. Compaction and expiry
rewrite only the affected files; the new version inherits the rest.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kegstack.functions.times import time_literal
from kegstack.operators.joins import join_null_safe, except_all_chunked
from kegstack.operators.quality import reconcile
from kegstack.plans.steps import QualityError
from kegstack.sources import files
from kegstack.sources.scratch import materialise, materialise_lookup
from kegstack.sources.silver import SILVER_SCHEMA, read_silver, write_silver
from kegstack.sources.versions import VersionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
ROWS_PER_TASK = 2_000_000

# Duplicate rows compress to almost nothing, so file size alone would not bound the work per task.
_MOST_ROWS_PER_FILE = 10_000_000
_LEAST_FILE_BYTES = 1 << 20
_SCHEMAS = "_schemas"


def append_snapshots(
    rows: DataFrame, path: str, location: str = "city", key: str = "snapshot_at"
) -> bool:
    """Append the snapshots, identified by ``key``, not yet in silver; return True if there were any.

    Two small ledgers next to the data track started and finished loads, so a normal run does not
    scan the history. Only an interrupted load is compared with the stored rows, and just the
    missing ones are appended. No file is rewritten. Rows of an already loaded snapshot, including
    late-arriving ones, are skipped and their count is logged.
    """
    spark = rows.sparkSession
    counts_df = materialise(rows.groupBy(key).count(), "offered")
    incoming_keys_df = counts_df.select(key)
    started_dir, finished_dir = (
        files.join(path, "_loads", name) for name in ("started", "finished")
    )

    def read_ledger(ledger_dir: str) -> DataFrame:
        return spark.read.schema(incoming_keys_df.schema).parquet(ledger_dir)

    if not files.exists(spark, finished_dir):
        if files.exists(spark, path):
            # Another job wrote this table, so any of its snapshots may be incomplete.
            existing_df = read_silver(spark, path, location, rows.schema)
            existing_df.select(key).distinct().write.mode("append").parquet(started_dir)
        files.make_folder(spark, started_dir)
        files.make_folder(spark, finished_dir)

    if (
        skipped_count := counts_df.join(read_ledger(finished_dir), key, "semi")
        .agg(F.sum("count"))
        .first()[0]
    ):
        log.warning(
            "skipped %d rows of snapshots that silver has already", skipped_count
        )
    pending_keys_df = materialise_lookup(
        incoming_keys_df.join(read_ledger(finished_dir), key, "anti"), "loads"
    )
    if pending_keys_df.isEmpty():
        return False

    missing_df = rows.join(pending_keys_df, key, "semi")
    if not read_ledger(started_dir).join(pending_keys_df, key, "semi").isEmpty():
        existing_df = read_silver(spark, path, location, rows.schema)
        normalised_df = missing_df.withColumn(location, F.nullif(location, F.lit("")))
        missing_df = except_all_chunked(
            normalised_df, existing_df.join(pending_keys_df, key, "semi")
        )

    pending_keys_df.write.mode("append").parquet(started_dir)
    write_silver(missing_df.select(*rows.columns), path, location, mode="append")
    pending_keys_df.write.mode("append").parquet(finished_dir)
    return True


def append_with_schema_evolution(
    rows: DataFrame, path: str, key: str, location: str = "city"
) -> bool:
    """Append like ``append_snapshots``, allowing new columns, which are null for existing rows.

    Schema additions are recorded next to the data, so readers need not open every file to infer
    the schema. A column cannot change its type.
    """
    spark = rows.sparkSession
    existing_types = {
        field.name: field.dataType for field in read_evolved_schema(spark, path)
    }
    for field in rows.schema:
        if (
            existing_types.get(field.name, field.dataType).simpleString()
            != field.dataType.simpleString()
        ):
            raise ValueError(
                f"{field.name} is stored as {existing_types[field.name].simpleString()}"
            )
    if new_fields := [
        field for field in rows.schema if field.name not in existing_types
    ]:
        schema_version = len(files.list_entries(spark, files.join(path, _SCHEMAS))) + 1
        schema_path = files.join(path, _SCHEMAS, f"{schema_version:06d}.json")
        files.write_json(spark, schema_path, StructType(new_fields).jsonValue())
    return append_snapshots(rows, path, location, key)


def read_evolved_schema(spark: SparkSession, path: str) -> StructType:
    """Return the curated fields plus every column added by ``append_with_schema_evolution``."""
    schema_dir = files.join(path, _SCHEMAS)
    file_names = files.list_visible_entries(spark, schema_dir)
    schema_jsons = (
        files.read_json(spark, files.join(schema_dir, name)) for name in file_names
    )
    schemas = [
        StructType.fromDDL(SILVER_SCHEMA),
        *map(StructType.fromJson, schema_jsons),
    ]
    return StructType([field for schema in schemas for field in schema])


def write_by_snapshot(
    rows: DataFrame,
    path: str,
    location: str = "city",
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Backfill many snapshots in one job. As with daily appends, no file spans two snapshots.

    Each snapshot gets dedicated tasks in proportion to its row count.
    """
    task_counts_df = rows.groupBy("snapshot_at").agg(
        F.ceil(F.count("*") / rows_per_task).alias("tasks")
    )
    # The unpartitioned window is cheap: its input has only one row per run.
    last_task = F.sum("tasks").over(Window.orderBy("snapshot_at")) - 1
    task_ranges_df = materialise_lookup(
        task_counts_df.withColumn("last_task", last_task), "slots"
    )
    partition_id = F.col("last_task") - F.pmod(F.spark_partition_id(), "tasks")
    (
        rows.join(task_ranges_df, "snapshot_at")
        .withColumn("task", partition_id.cast("int"))
        .repartitionById(task_ranges_df.agg(F.sum("tasks")).first()[0] or 1, "task")
        .select(*rows.columns)
        .write.partitionBy(location)
        .parquet(path)
    )


def compact(
    table: VersionedTable, location: str = "city", target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files of a versioned silver table into files of about ``target_bytes``.

    Files of at least half that size are skipped, as are partitions whose file count would not drop.
    If there is nothing to compact, no version is published. The previous version stays intact, and
    remains current until the new one is complete and its row count is verified. Returns each
    partition's ``file_count`` before compaction.
    """
    file_size = F.first("_metadata.file_size").alias("bytes")
    file_stats_df = materialise(
        _aggregate_per_file(table.read(), [location], file_size), "layout"
    )
    small_files_df = file_stats_df.filter(F.col("bytes") < target_bytes / 2)
    num_files_by_rows = F.least(
        F.sum("rows") / _MOST_ROWS_PER_FILE, F.sum("bytes") / _LEAST_FILE_BYTES
    )
    compaction_plan_df = materialise_lookup(
        small_files_df.groupBy(location)
        .agg(
            F.count("*").alias("old_files"),
            F.ceil(F.greatest(F.sum("bytes") / target_bytes, num_files_by_rows)).alias(
                "new_files"
            ),
        )
        .filter(F.col("new_files") < F.col("old_files")),
        "merges",
    )
    files_to_compact = (
        join_null_safe(small_files_df, compaction_plan_df, [location])
        .select("file", "rows", "bytes")
        .collect()
    )

    def write_compacted_files(path: str) -> None:
        rows = table.read_parts([unquote(stats.file) for stats in files_to_compact])
        row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        num_partitions_by_size = (
            sum(stats.bytes for stats in files_to_compact) // target_bytes
        )
        num_partitions = max(
            table.spark.sparkContext.defaultParallelism, num_partitions_by_size
        )
        (
            join_null_safe(
                rows.withColumn("lot", row_hash), compaction_plan_df, [location]
            )
            .select(*rows.columns, F.pmod("lot", "new_files").alias("file_no"))
            .repartition(num_partitions, location, "file_no")
            .drop("file_no")
            .write.partitionBy(location)
            .parquet(path)
        )
        _require_row_count(
            table,
            path,
            sum(stats.rows for stats in files_to_compact),
            "compaction_keeps_rows",
        )

    if files_to_compact:
        all_files = {file for (file,) in file_stats_df.select("file").collect()}
        unchanged_files = all_files - {stats.file for stats in files_to_compact}
        table.publish_with(
            write_compacted_files,
            "compacted",
            carry=sorted(map(unquote, unchanged_files)),
        )
    return file_stats_df.groupBy(location).agg(F.count("*").alias("file_count"))


def expire_snapshots(
    table: VersionedTable, gold: DataFrame, before: datetime, location: str = "city"
) -> list[datetime]:
    """Publish a silver version without the snapshots older than ``before``, and return their times.

    ``gold`` holds counts per ``snapshot_at``, type and location. Snapshots that do not reconcile
    with it are retained. If none expires, no version is published. The previous version stays
    intact; the table's ``superseded`` lists the files that can then be deleted.
    """
    silver_df = table.read()
    snapshot_at = F.col("snapshot_at")
    is_before_cutoff = snapshot_at < time_literal(before)
    counts_df = gold.filter(is_before_cutoff).withColumn(
        location, F.nullif(location, F.lit(""))
    )
    candidates = (
        reconcile(
            silver_df.filter(is_before_cutoff), counts_df, location, per=["snapshot_at"]
        )
        .groupBy(snapshot_at)
        .agg(
            F.bool_and("agrees").alias("is_counted"), F.sum("silver_rows").alias("rows")
        )
        .filter(F.col("rows") > 0)
        .collect()
    )
    expired = sorted(
        snapshot.snapshot_at for snapshot in candidates if snapshot.is_counted
    )
    if len(expired) < len(candidates):
        log.warning(
            "%d old snapshots stay: gold lacks their counts",
            len(candidates) - len(expired),
        )
    if not expired:
        return []

    is_retained = ~snapshot_at.isin(*map(time_literal, expired))
    file_stats = _aggregate_per_file(
        silver_df, [], F.count_if(is_retained).alias("kept")
    ).collect()
    files_to_rewrite = [stats for stats in file_stats if 0 < stats.kept < stats.rows]

    def write_retained_rows(path: str) -> None:
        rows = table.read_parts([unquote(stats.file) for stats in files_to_rewrite])
        write_silver(rows.filter(is_retained), path, location)
        _require_row_count(
            table,
            path,
            sum(stats.kept for stats in files_to_rewrite),
            "expiry_keeps_newer_rows",
        )

    unchanged_files = sorted(
        unquote(stats.file) for stats in file_stats if stats.kept == stats.rows
    )
    table.publish_with(write_retained_rows, "expired", carry=unchanged_files)
    return expired


def _aggregate_per_file(
    silver: DataFrame, group_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Compute ``rows`` and ``agg_expr`` per ``file``, a URI-encoded path below the table root."""
    file_path = F.substring_index("_metadata.file_path", "/", -3).alias("file")
    return silver.groupBy(file_path, *group_cols).agg(
        F.count("*").alias("rows"), agg_expr
    )


def _require_row_count(
    table: VersionedTable, path: str, expected_count: int, check: str
) -> None:
    if read_silver(table.spark, path, schema=table.schema).count() != expected_count:
        raise QualityError([check])
