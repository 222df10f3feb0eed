"""Tests for streaming jobs across micro-batches: late data, retractions, crashes and restarts."""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pytest

from kegstack.session import session_options
from kegstack.sources.bronze import add_files, stream_lines
from kegstack.sources.silver import get_partition_stats, read_locations, read_silver
from kegstack.sources.tables import read_parquet
from kegstack.streaming import jobs
from kegstack.streaming.movements import compute_count_deltas
from tests.awkward_tables import RUNS
from tests.comparing import assert_rows
from tests.lake import write_file, write_snapshot, snapshot_name


@pytest.fixture
def target(tmp_path):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    return jobs.StreamTarget(output, checkpoint, state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a helper that appends rows to the stream source and runs a job to completion."""
    source_dir = str(tmp_path / "inbox")

    def run(job, df):
        df.write.mode("append").parquet(source_dir)
        job(
            spark.readStream.schema(df.schema).parquet(source_dir), target
        ).awaitTermination()

    return run


def delete_first_commit(target):
    """Delete batch 0's commit log entry to simulate a crash between the write and the commit."""
    for name in ("0", ".0.crc"):
        Path(target.checkpoint, "commits", name).unlink()


def test_appends_each_snapshot_to_silver_exactly_once(
    spark, make_table, layers, target
):
    def run_stream():
        lines_df = stream_lines(spark, layers.bronze, batch_bytes=1)
        jobs.append_to_silver(lines_df, target).awaitTermination()

    write_snapshot(layers.bronze, "2", [{"city": "A"}, {"city": "A"}, {}])
    run_stream()
    delete_first_commit(target)

    a_year_ago = (datetime.now() - timedelta(days=365)).timestamp()
    os.utime(
        write_snapshot(layers.bronze, "1", [{"city": "0123"}]), (a_year_ago, a_year_ago)
    )
    line = {"line_id": 1, "file_name": snapshot_name("3"), "line_text": '{"city":""}'}
    add_files(make_table("bronze_lines", [line]), layers.bronze)
    write_file(layers.bronze, f"{snapshot_name('4')}.tmp", '{"city":"unfinished"}')
    run_stream()

    stored_df = read_silver(spark, target.output).select("city")
    assert_rows(stored_df, [("A",), ("A",), ("0123",), (None,)])
    assert read_locations(spark, target.output, ["A"]).count() == 2


def test_processing_time_trigger_picks_up_new_files(spark, layers, target):
    lines_df = stream_lines(spark, layers.bronze)
    query = jobs.append_to_silver(
        lines_df, replace(target, interval="200 milliseconds")
    )
    try:
        for expected_count, stamp in enumerate("12", 1):
            temp_file = write_file(
                layers.bronze, f"{snapshot_name(stamp)}.tmp", '{"city":"A"}'
            )
            temp_file.rename(temp_file.with_suffix(""))
            # The first call may return after a file listing that started before the file existed.
            for _ in range(2):
                query.processAllAvailable()
            assert read_silver(spark, target.output).count() == expected_count
    finally:
        query.stop()


def test_stream_splits_skewed_partition_across_tasks(spark, layers, target):
    for stamp in "1234":
        write_snapshot(
            layers.bronze,
            stamp,
            [{"name": uuid4().hex, "city": "A"} for _ in range(999)],
        )
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k"}
    ):
        jobs.append_to_silver(
            stream_lines(spark, layers.bronze), target
        ).awaitTermination()

    [stats] = get_partition_stats(read_silver(spark, target.output)).collect()
    assert stats.row_count == 4 * 999 and stats.file_count > 1


def test_replayed_batch_is_counted_once(spark, make_records, deliver, target):
    gold = jobs.live_gold_table(spark, target.output)
    deliver(jobs.maintain_gold, make_records([{"city": "A"}, {"city": None}]))
    assert_rows(gold.read(), [(None, "A", 1)])

    delete_first_commit(target)
    deliver(jobs.maintain_gold, make_records([{"city": "A"}, {"city": ""}]))
    assert_rows(gold.read(), [(None, "A", 2), (None, "", 1)])


def test_drops_duplicates_regardless_of_lateness(spark, make_records, deliver, target):
    def make_record(record_id, year):
        return {
            "record_id": record_id,
            "snapshot_at": datetime(year, 1, 1),
            "city": "A",
        }

    deliver(
        jobs.append_unique_records,
        make_records([make_record(1, 2001), make_record(2, 2025)] * 2),
    )
    delete_first_commit(target)
    deliver(
        jobs.append_unique_records,
        make_records([make_record(1, 2001), make_record(3, 2001)]),
    )

    stored_df = read_parquet(spark, target.output, jobs.UNIQUE_RECORDS_SCHEMA)
    assert_rows(stored_df.select("record_id"), [(1,), (2,), (3,)])


def test_current_gold_updates_when_brewery_changes_group(
    spark, make_records, deliver, target
):
    def make_snapshot(run, *cities):
        return make_records(
            [{"snapshot_at": RUNS[run], "city": city} for city in cities]
        )

    gold = jobs.current_gold_table(spark, target.output)
    deliver(jobs.maintain_current_gold, make_snapshot(1, "A", "A", "B"))
    assert_rows(gold.read(), [(None, "A", 2), (None, "B", 1)])

    delete_first_commit(target)
    deliver(jobs.maintain_current_gold, make_snapshot(2, "B", None))
    assert_rows(gold.read(), [(None, "B", 2)])

    deliver(jobs.maintain_current_gold, make_snapshot(0, "late", "late", "late"))
    assert_rows(gold.read(), [(None, "B", 2)])


def test_emits_deltas_only_for_breweries_that_changed_group(
    spark, make_records, deliver
):
    emitted = []

    def collect_deltas(records_df, target):
        writer = compute_count_deltas(records_df).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: emitted.append(batch_df.collect())
        )
        return writer.start(checkpointLocation=target.checkpoint)

    deliver(collect_deltas, make_records([{"city": f"town {n}"} for n in range(3_000)]))
    updates = [
        {"snapshot_at": RUNS[1], "city": city} for city in ("elsewhere", "town 1")
    ]
    deliver(collect_deltas, make_records(updates))
    assert_rows(emitted[-1], [(None, "town 0", -1), (None, "elsewhere", 1)])


def test_new_checkpoint_cannot_reuse_existing_output_table(
    spark, make_records, deliver, target
):
    def start_with_new_checkpoint(records_df, target):
        return jobs.maintain_gold(
            records_df, replace(target, checkpoint=f"{target.checkpoint}-new")
        )

    deliver(jobs.maintain_gold, make_records([{"city": "A"}]))
    with pytest.raises(
        FileExistsError, match="not written by the stream of this checkpoint"
    ):
        deliver(start_with_new_checkpoint, make_records([{"city": "B"}]))


def test_retention_deletes_only_versions_from_current_run(
    spark, make_records, deliver, target, tmp_path
):
    df = make_records([{"city": "A"}])
    source_dir = str(tmp_path / "inbox")
    deliver(jobs.maintain_gold, df)
    for _ in range(3):
        df.write.mode("append").parquet(source_dir)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    jobs.maintain_gold(stream_df, replace(target, keep_versions=2)).awaitTermination()

    versions = sorted(path.name[:7] for path in Path(target.output).iterdir())
    assert versions == ["v000001", "v000003", "v000004"]
    assert_rows(jobs.live_gold_table(spark, target.output).read(), [(None, "A", 4)])


def test_late_fetch_attempt_updates_its_window(spark, make_responses, deliver, target):
    start = datetime(2025, 1, 1, 6)
    next_year = datetime(2026, 1, 1, 6)
    windows = jobs.fetch_windows_table(spark, target.output)
    first_batch = [
        {"fetched_at": start, "status_code": None},
        {"fetched_at": next_year},
    ]
    deliver(jobs.maintain_fetch_windows, make_responses(first_batch))
    assert_rows(windows.read(), [(start, 1, 1, 0, True), (next_year, 1, 0, 0, False)])

    late_batch = [{"fetched_at": start + timedelta(seconds=299), "try_no": 2}]
    deliver(jobs.maintain_fetch_windows, make_responses(late_batch))
    assert_rows(windows.read(), [(start, 2, 1, 1, False), (next_year, 1, 0, 0, False)])
