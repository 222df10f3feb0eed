"""Streaming jobs. Each takes a stream and a ``StreamTarget`` and returns the running query.

No job uses a watermark, because rows can arrive days late and must still be processed. State is
therefore kept on disk in RocksDB. Restarts resume from the checkpoint without data loss or
duplicates.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kegstack.operators.cleaning import curate, build_silver_records, drop_null_cities
from kegstack.operators.counts import count_by_type
from kegstack.operators.fetch_log import count_failures_by_window
from kegstack.operators.raw_records import (
    extract_configured_records,
    find_corrupt_lines,
)
from kegstack.session import session_options
from kegstack.settings import DEFAULT_CURATION, CurationSettings
from kegstack.sources import files
from kegstack.sources.bronze import is_snapshot_name
from kegstack.sources.gold import gold_schema
from kegstack.sources.silver import (
    REBALANCE_OPTIONS,
    SILVER_SCHEMA,
    rebalance_by_location,
)
from kegstack.sources.versions import VersionedTable
from kegstack.streaming.movements import COUNT_DELTAS_SCHEMA, compute_count_deltas

UNIQUE_RECORDS_SCHEMA = f"record_id bigint, snapshot_at timestamp_ntz, {SILVER_SCHEMA}"

_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTarget:
    """Output locations and runtime settings for a streaming job.

    Attributes:
        output: output directory.
        checkpoint: checkpoint directory for progress and state.
        interval: trigger interval, such as "1 minute". If unset, the job processes all available
            data and stops.
        state_partitions: number of state store partitions, fixed on the first start. Defaults to
            the session's number of shuffle partitions.
        keep_versions: for jobs that publish versions, how many versions from the current run to
            retain; at least 2. Defaults to all. Versions from earlier runs are never deleted.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    keep_versions: int | None = None

    def __post_init__(self) -> None:
        if self.keep_versions is not None and self.keep_versions < 2:
            raise ValueError(
                "keep at least 2 versions: a repeated batch needs the last but one"
            )


def append_to_silver(
    lines: DataFrame,
    target: StreamTarget,
    curation: CurationSettings = DEFAULT_CURATION,
) -> StreamingQuery:
    """Append records from a stream of snapshot lines to silver, partitioned by location."""
    files.check_locale(lines.sparkSession, target.output)
    silver_df = build_silver_records(
        extract_configured_records(lines, curation), curation
    )
    writer = (
        rebalance_by_location(silver_df, curation.location)
        .writeStream.format("parquet")
        .partitionBy(curation.location)
        .option("path", target.output)
    )
    return _start_query(lines.sparkSession, writer, target, REBALANCE_OPTIONS)


def append_to_quarantine(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Quarantine each unparseable snapshot line once, with its ``reason``."""
    corrupt_df = find_corrupt_lines(lines.filter(is_snapshot_name(F.col("file_name"))))
    # Corrupt lines are rare, so rebalance to avoid writing one tiny file per task.
    writer = (
        corrupt_df.hint("rebalance")
        .writeStream.format("parquet")
        .option("path", target.output)
    )
    return _start_query(lines.sparkSession, writer, target, {})


def append_unique_records(records: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append curated records, deduplicated by ``record_id`` however late a duplicate arrives."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["record_id"].to_numpy(), return_index=True)[1]
            )

    df = curate(records, keep=["record_id", "snapshot_at"])
    # Spark does no map-side deduplication here, so one task would get all duplicates of a record.
    deduplicated_df = df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        ["record_id"]
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", target.output)
    return _start_query(records.sparkSession, writer, target, _STATE_OPTIONS)


def live_gold_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table written by ``maintain_gold``."""
    return VersionedTable(spark, root, gold_schema())


def maintain_gold(records: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Publish cumulative record counts by type and city after each micro-batch."""
    return _start_publishing(
        count_by_type(drop_null_cities(records)), live_gold_table, target
    )


def current_gold_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table written by ``maintain_current_gold``."""
    return VersionedTable(spark, root, COUNT_DELTAS_SCHEMA)


def maintain_current_gold(records: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Publish current brewery counts by type and city after each micro-batch.

    Each batch applies its count deltas to the previous batch's version. A retried batch starts
    from that same version, so the update is idempotent.
    """

    def apply_deltas(
        deltas_df: DataFrame, table: VersionedTable, version: int
    ) -> DataFrame:
        combined_df = (
            deltas_df.unionByName(table.read(version - 1)) if version > 1 else deltas_df
        )
        totals_df = combined_df.groupBy("type", "city").agg(
            F.sum("breweries").alias("breweries")
        )
        return totals_df.filter(F.col("breweries") > 0)

    return _start_publishing(
        compute_count_deltas(records), current_gold_table, target, apply_deltas
    )


def fetch_windows_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table written by ``maintain_fetch_windows``."""
    counts = "tries bigint, failed_tries bigint, retries bigint"
    return VersionedTable(
        spark, root, f"window_start timestamp_ntz, {counts}, all_failed boolean"
    )


def maintain_fetch_windows(
    responses: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Publish five-minute fetch log aggregates, including late data, after each micro-batch."""
    return _start_publishing(
        count_failures_by_window(responses), fetch_windows_table, target
    )


def _start_publishing(
    stream: DataFrame,
    table_factory: Callable[[SparkSession, str], VersionedTable],
    target: StreamTarget,
    merge: Callable[[DataFrame, VersionedTable, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Publish one version per micro-batch: the complete aggregate, or the result of ``merge``.

    Versions are numbered by batch and labelled with the query ID. A query with a new checkpoint
    would restart at 1, behind the existing versions, so it may not write to another query's table.
    """
    cleanup_callbacks: deque[Callable[[], object]] = deque()

    def get_stream_label(spark: SparkSession) -> str | None:
        metadata = files.read_json(spark, files.join(target.checkpoint, "metadata"))
        return metadata and f"stream-{metadata['id']}"

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        version = batch_id + 1
        table = table_factory(spark, target.output)
        output_df = merge(batch_df, table, version) if merge else batch_df

        def write(path: str) -> None:
            if target.keep_versions:
                cleanup_callbacks.append(files.reserve_path(spark, path))
            output_df.write.parquet(path)

        table.publish_with(write, get_stream_label(spark), version)
        if cleanup_callbacks and len(cleanup_callbacks) > target.keep_versions:
            cleanup_callbacks.popleft()()

    latest = table_factory(stream.sparkSession, target.output).find()
    if latest and latest.label != get_stream_label(stream.sparkSession):
        raise FileExistsError(
            f"{target.output} was not written by the stream of this checkpoint"
        )
    writer = stream.writeStream.outputMode(
        "append" if merge else "complete"
    ).foreachBatch(publish)
    return _start_query(stream.sparkSession, writer, target, _STATE_OPTIONS)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: StreamTarget,
    options: dict[str, str],
) -> StreamingQuery:
    if target.state_partitions is not None:
        options = {
            **options,
            "spark.sql.shuffle.partitions": str(target.state_partitions),
        }
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    # A query copies the session's options when it starts.
    with session_options(spark, options):
        return (
            writer.option("checkpointLocation", target.checkpoint)
            .trigger(**trigger)
            .start()
        )
