"""Write and count Parquet tables with many small files on a filesystem shared by the executors.

For these tables, Hadoop's per-file overhead dominates: it copies its configuration to open a file
and, without its native library, spawns three processes to create one. Spark therefore only
distributes the work, and each task does its I/O with Arrow. All paths must resolve through
``files.local_path``.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.sources import files

_CODEC = "spark.sql.parquet.compression.codec"
_ROW_GROUP_BYTES = 32 << 20


def can_write(spark: SparkSession, path: str) -> bool:
    """Return whether the path is local and new, and Arrow supports the session's write options."""
    return (
        files.local_path(spark, path) is not None
        and not files.exists(spark, path)
        and spark.conf.get(_CODEC) in ("snappy", "gzip", "zstd")
        and spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
    )


def write_partitions(
    rows: DataFrame, path: str, partition_col: str, partition_dir: Column
) -> None:
    """Write a new partitioned table with one file per task and partition directory.

    ``partition_col`` is omitted from the files. The table is committed atomically with a single
    rename, and a retried task overwrites its own files.
    """
    spark, job_id = rows.sparkSession, uuid4().hex
    dir_col = f"folder_{job_id}"
    codec = spark.conf.get(_CODEC)

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[dir_col])
            data = batch.drop_columns(dir_col)
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for dir_name, (start, stop) in zip(runs.values.to_pylist(), bounds):
                yield dir_name, data[start:stop]

    def write_file(file_path: str, batches: Iterator[pa.RecordBatch]) -> None:
        buffer = [next(batches)]
        buffered_bytes = buffer[0].nbytes
        schema = buffer[0].schema
        with pq.ParquetWriter(
            file_path, schema, compression=codec, store_schema=False
        ) as writer:
            for batch in batches:
                if buffered_bytes >= _ROW_GROUP_BYTES:
                    writer.write_table(pa.Table.from_batches(buffer))
                    buffer, buffered_bytes = [], 0
                buffer.append(batch)
                buffered_bytes += batch.nbytes
            writer.write_table(pa.Table.from_batches(buffer))

    def write_task_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        temp_path = os.path.join(root, f"attempt-{task.taskAttemptId()}")
        for index, (dir_name, group) in enumerate(
            groupby(split_batches(batches), itemgetter(0))
        ):
            write_file(temp_path, map(itemgetter(1), group))
            os.makedirs(
                output_dir := os.path.join(root, "table", dir_name), exist_ok=True
            )
            file_name = (
                f"part-{task.partitionId():05d}-{job_id}-{index}.{codec}.parquet"
            )
            os.replace(temp_path, os.path.join(output_dir, file_name))
        yield from ()

    with files.temporary_folder(
        spark, files.split(spark, path)[0], "_incoming"
    ) as staging_dir:
        root = files.local_path(spark, staging_dir)
        staged_table = files.join(staging_dir, "table")
        sorted_df = (
            rows.withColumn(dir_col, partition_dir)
            .drop(partition_col)
            .sortWithinPartitions(dir_col)
        )
        sorted_df.mapInArrow(write_task_files, "nothing int").collect()
        files.touch(spark, files.join(staged_table, "_SUCCESS"))
        files.move(spark, staged_table, path)


def count_rows(spark: SparkSession, root: str, parts: Sequence[str]) -> int:
    """Count rows in the given files and directories under ``root`` using the Parquet footers."""

    def list_entries(path: str) -> list[str]:
        if not os.path.isdir(path):
            return [path]
        return [
            f"{path}/{name}"
            for name in os.listdir(path)
            if not name.startswith((".", "_"))
        ]

    def count_path(path: str) -> int:
        if os.path.isdir(path):
            return sum(map(count_path, list_entries(path)))
        with pa.OSFile(path) as file:
            return pq.read_metadata(file).num_rows

    def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.record_batch([list_entries(path)], schema=batch.schema)

    def sum_row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            count_path(path) for batch in batches for path in batch["path"].to_pylist()
        )
        yield pa.record_batch({"rows": [total]})

    local_root = files.local_path(spark, root)
    paths = pa.array([os.path.join(local_root, part) for part in parts], pa.string())
    totals_df = (
        spark.createDataFrame(pa.table({"path": paths}))
        .mapInArrow(expand_paths, "path string")
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(sum_row_counts, "rows bigint")
    )
    return sum(total for (total,) in totals_df.collect())
