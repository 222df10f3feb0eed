"""Tests for incremental fetch log ingestion and incremental lake runs, using synthetic responses."""

from pathlib import Path

import pytest

from kegstack.plans import incremental
from kegstack.plans.incremental import IncrementalLake
from kegstack.plans.landing import land_responses
from kegstack.plans.run_gate import RunRejectedError
from kegstack.settings import RunSettings
from kegstack.sources import files
from kegstack.sources.bronze import read_lines
from tests.awkward_tables import RUNS
from tests.comparing import assert_rows
from tests.lake import write_snapshot, collect_alerts, snapshot_name, get_file_mtimes

FIRST_BATCH = [
    {"response_id": 1, "page_no": 1, "body": '{"city":"A"}'},
    {"response_id": 2, "page_no": 2, "status_code": 503},
]
SECOND_BATCH = [
    {"response_id": 3, "page_no": 1, "try_no": 2, "body": '{"city":"landed already"}'},
    {"response_id": 4, "page_no": 2, "try_no": 5, "body": '{"city":"B"}'},
    {"response_id": 5, "page_no": 3, "status_code": 500},
]
RUN_TIMESTAMP = f"{RUNS[0]:%Y%m%d%H%M%S}"


def refuse(*arguments):
    raise OSError("the storage went away")


@pytest.mark.parametrize("second_log", [SECOND_BATCH, FIRST_BATCH + SECOND_BATCH])
def test_retried_page_reaches_gold(spark, make_responses, layers, second_log):
    lake = IncrementalLake(spark, RunSettings(layers, gated=True))
    root = Path(layers.gold).parent
    lake.run(make_responses(FIRST_BATCH))
    first_run_mtimes = get_file_mtimes(layers.bronze)
    lake.run(make_responses(second_log))

    assert_rows(lake.gold(), [(None, "A", 1), (None, "B", 1)])
    assert_rows(lake.silver().select("city"), [("A",), ("B",)])
    assert first_run_mtimes.items() <= get_file_mtimes(layers.bronze).items()

    mtimes_before = get_file_mtimes(root)
    lake.run(make_responses(FIRST_BATCH + SECOND_BATCH))
    landing = land_responses(make_responses(FIRST_BATCH), layers.bronze)
    assert_rows(landing.unlanded, [(RUNS[0], 3, 500, 1)])
    assert get_file_mtimes(root) == mtimes_before
    assert collect_alerts(spark, layers.alerts) == [("pages_unlanded", str(RUNS[0]))]


def test_late_page_from_rejected_run_is_published_by_next_run(
    spark, make_responses, layers
):
    lake = IncrementalLake(spark, RunSettings(layers, gated=True))
    with pytest.raises(RunRejectedError, match="fetch_delivered"):
        lake.run(make_responses([{"body": '{"city":"A"}'}, {"run_at": RUNS[3]}]))
    assert lake.gold().isEmpty()

    lake.run(
        make_responses([{"response_id": 9, "body": '{"city":"B"}'}], run_at=RUNS[4])
    )
    assert_rows(lake.gold(), [(None, "A", 1), (None, "B", 1)])


def test_landing_recovers_from_failure_after_commit(
    spark, make_responses, layers, monkeypatch
):
    def fail_part_file_move(spark, source, target, move=files.move):
        (refuse if "part-" in target else move)(spark, source, target)

    land_responses(make_responses(FIRST_BATCH), layers.bronze)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_part_file_move)
        land_responses(make_responses(SECOND_BATCH), layers.bronze)

    landing = land_responses(make_responses(SECOND_BATCH), layers.bronze)
    assert landing.snapshots == [snapshot_name(RUN_TIMESTAMP)]
    lines = read_lines(spark, layers.bronze).select("line_text")
    assert_rows(lines, [('{"city":"A"}',), ('{"city":"B"}',)])


def test_pages_are_not_appended_to_external_snapshot(spark, make_responses, layers):
    write_snapshot(layers.bronze, RUN_TIMESTAMP, [{"city": "A"}])
    assert (
        land_responses(make_responses(FIRST_BATCH), layers.bronze).unlanded.count() == 1
    )
    assert land_responses(make_responses(SECOND_BATCH), layers.bronze).snapshots == []
    assert read_lines(spark, layers.bronze).count() == 1


def test_failed_gold_write_publishes_neither_layer(spark, layers, monkeypatch):
    lake = IncrementalLake(spark, RunSettings(layers))
    for timestamp, city in ("1A", "2B"):
        write_snapshot(layers.bronze, timestamp, [{"city": city}])
    lake.run(snapshot_name("1"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "write_gold", refuse)
        lake.run(snapshot_name("2"))
    assert_rows(lake.silver().select("city"), [("A",)])
    assert_rows(lake.gold(), [(None, "A", 1)])

    lake.run(snapshot_name("2"))
    assert_rows(lake.silver().select("city"), [("A",), ("B",)])
    with pytest.raises(FileNotFoundError):
        lake.run(snapshot_name("3"))
