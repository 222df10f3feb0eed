"""Replay stored data through a streaming job for a backfill or a test run.

Data is moved into the job's input directory in a few batches. The job starts once per batch and
stops when it has caught up, as it would under a scheduler, so every run after the first resumes
from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kegstack.session import CONCURRENT_WRITER_OPTIONS, session_options
from kegstack.sources import bronze, files
from kegstack.sources.scratch import make_scratch_folder
from kegstack.streaming.jobs import StreamTarget

StreamingJob = Callable[[DataFrame, StreamTarget], StreamingQuery]

DEFAULT_NUM_BATCHES = 3
_BYTES_PER_STATE_PARTITION = 256 << 20


def replay_rows(
    df: DataFrame, job: StreamingJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> str:
    """Replay all rows through a job in arbitrary order and return its output directory."""
    spark = df.sparkSession
    root = make_scratch_folder(spark, "replay")
    staging_dir = files.join(root, "waiting")
    # No shuffle follows the random assignment, so task retries cannot drop or duplicate rows.
    batched_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    with session_options(spark, CONCURRENT_WRITER_OPTIONS):
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
    names = [
        name
        for name in files.list_entries(spark, staging_dir)
        if name.startswith("delivery=")
    ]
    if not names:
        # Stage an empty batch so the job still publishes its (empty) result.
        names = ["delivery=0"]
        df.write.parquet(files.join(staging_dir, *names))
    stream = spark.readStream.schema(df.schema).parquet(files.join(root, "inbox", "*"))
    return _replay_batches(spark, root, [[name] for name in names], stream, job)


def replay_files(
    lines: DataFrame, job: StreamingJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> str:
    """Rebuild bronze files from ``file_name`` and ``line_text`` and replay them through a job."""
    spark = lines.sparkSession
    root = make_scratch_folder(spark, "replay")
    names = bronze.add_files(lines, files.join(root, "waiting"))
    bounds = [len(names) * i // num_batches for i in range(num_batches + 1)]
    batches = [names[start:end] for start, end in zip(bounds, bounds[1:])]
    stream = bronze.stream_lines(spark, files.join(root, "inbox"))
    return _replay_batches(spark, root, batches, stream, job)


def _replay_batches(
    spark: SparkSession,
    root: str,
    batches: list[list[str]],
    stream: DataFrame,
    job: StreamingJob,
) -> str:
    staging_dir, input_dir, output_dir, checkpoint_dir = (
        files.join(root, name) for name in ("waiting", "inbox", "output", "checkpoint")
    )
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.size_in_bytes(spark, staging_dir) // _BYTES_PER_STATE_PARTITION,
    )
    target = StreamTarget(output_dir, checkpoint_dir, state_partitions=state_partitions)
    for batch in batches:
        for name in batch:
            files.move(
                spark, files.join(staging_dir, name), files.join(input_dir, name)
            )
        job(stream, target).awaitTermination()
    return output_dir
