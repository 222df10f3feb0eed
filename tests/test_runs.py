"""End-to-end pipeline tests: step order, save modes, quality gates and failure handling."""

from dataclasses import replace
from pathlib import Path

import pytest

from kegstack.plans import gated, transform
from kegstack.plans.gated import RUN_SILVER_SCHEMA, run_with_quality_gates
from kegstack.plans.resumable import ResumableRun
from kegstack.plans.steps import QualityError, step
from kegstack.plans.transform import run_from_responses, run_silver, run_transform
from kegstack.settings import CurationSettings, Layers, RunSettings
from kegstack.sources import files
from kegstack.sources.alerts import read_alerts
from kegstack.sources.gold import read_gold
from kegstack.sources.silver import read_silver, write_silver
from tests.awkward_tables import RUNS
from tests.comparing import assert_rows, get_physical_plan
from tests.lake import (
    write_file,
    write_snapshot,
    collect_alerts,
    snapshot_name,
    get_file_mtimes,
)


def losing_a_row(rows, *arguments, **options):
    write_silver(rows.offset(1), *arguments, **options)


def test_builds_silver_and_gold_from_two_snapshots(spark, layers):
    base = {"name": "a", "type": "micro", "city": "Elm", "state": "Orb"}
    first = [
        base,
        {**base, "type": None},
        {**base, "city": None},
        {**base, "city": ""},
        {},
    ]
    second = [
        base,
        {**base, "city": "São/Norte", "extra": 1.5},
        {**base, "city": " Elm "},
    ]
    write_snapshot(layers.bronze, "1", first)
    write_snapshot(layers.bronze, "2", second)
    run_transform(RunSettings(layers), spark)

    partitions = {
        path.name.removeprefix("city=") for path in Path(layers.silver).glob("city=*")
    }
    assert partitions == {"Elm", " Elm ", "São%2FNorte", "__HIVE_DEFAULT_PARTITION__"}
    assert not any(path.is_dir() for path in Path(layers.gold).iterdir())
    single_record_groups = [("micro", city, 1) for city in ("", "São/Norte", " Elm ")]
    assert_rows(
        read_gold(spark, layers.gold),
        [("micro", "Elm", 2), (None, "Elm", 1), *single_record_groups],
    )


def test_layers_are_built_from_materialised_parquet_without_caching(
    spark, layers, monkeypatch
):
    plans = []
    for writer in ("write_silver", "write_gold"):
        monkeypatch.setattr(
            transform, writer, lambda rows, *_: plans.append(get_physical_plan(rows))
        )
    write_snapshot(layers.bronze, "1", [{"city": "A"}])
    run_transform(RunSettings(layers), spark)

    assert ["FileScan parquet" in plan for plan in plans] == [True, True]
    assert not any("InMemoryRelation" in plan or "from_json" in plan for plan in plans)


def test_applies_fallback_fields_standardisation_and_state_partitioning(spark, layers):
    records = [
        {"category": "Micro", "locality": "Elm", "state": "Orb "},
        {"type": "micro", "category": "nano", "city": "Ash", "state": "orb"},
        {"type": "micro", "city": "", "locality": "Elm", "state": "orb"},
    ]
    write_snapshot(layers.bronze, "1", records)
    source_fields = {"type": ["type", "category"], "city": ["city", "locality"]}
    run_transform(
        RunSettings(
            layers, CurationSettings(source_fields, standardise=True, location="state")
        ),
        spark,
    )

    assert [path.name for path in Path(layers.silver).glob("*=*")] == ["state=orb"]
    assert_rows(read_gold(spark, layers.gold, "state"), [("micro", "orb", 2)])


def test_outputs_can_be_nested_in_bronze_directory(spark, tmp_path):
    layers = Layers(
        str(tmp_path), str(tmp_path / "silver"), str(tmp_path / "silver_counts")
    )
    write_snapshot(layers.bronze, "1", [{"city": "A"}])
    for _ in range(2):
        run_transform(RunSettings(layers, mode="overwrite"), spark)
    assert_rows(read_gold(spark, layers.gold), [(None, "A", 1)])


def test_run_without_snapshots_fails_and_alerts(spark, layers):
    write_file(layers.bronze, "notes.json", '{"city":"A"}')
    with pytest.raises(FileNotFoundError, match="no snapshot matches"):
        run_transform(RunSettings(layers), spark)
    assert collect_alerts(spark, layers.alerts) == [("step_failed", "bronze")]
    assert not Path(layers.silver).exists()


@pytest.mark.parametrize(
    ("run", "existing"),
    [(run_transform, "silver"), (run_transform, "gold"), (run_silver, "silver")],
)
def test_run_fails_before_writing_if_output_exists(spark, layers, run, existing):
    write_snapshot(layers.bronze, "1", [{"city": "A"}])
    lake_root = write_file(
        getattr(layers, existing), "part-0", "earlier output"
    ).parents[1]
    mtimes_before = get_file_mtimes(lake_root)
    with pytest.raises(FileExistsError):
        run(RunSettings(replace(layers, alerts=None)), spark)
    assert get_file_mtimes(lake_root) == mtimes_before


def test_overwrite_replaces_all_previous_output(spark, layers):
    write_snapshot(layers.bronze, "1", [{"city": "Old"}])
    run_transform(RunSettings(layers), spark)
    write_snapshot(layers.bronze, "1", [{"city": "New"}])
    run_transform(RunSettings(layers, mode="overwrite"), spark)

    assert_rows(read_silver(spark, layers.silver).select("city"), [("New",)])
    assert_rows(read_gold(spark, layers.gold), [(None, "New", 1)])


def test_run_without_cities_does_not_overwrite_valid_layers(spark, layers):
    settings = RunSettings(layers, mode="overwrite", gated=True)
    write_snapshot(layers.bronze, "1", [{"city": "A"}])
    run_transform(settings, spark)
    mtimes_before = get_file_mtimes(layers.silver), get_file_mtimes(layers.gold)

    write_snapshot(layers.bronze, "1", [{"locality": "A"}])
    with pytest.raises(QualityError) as exc_info:
        run_transform(settings, spark)
    assert exc_info.value.checks == ["silver_not_empty"]
    assert (
        get_file_mtimes(layers.silver),
        get_file_mtimes(layers.gold),
    ) == mtimes_before


@pytest.mark.parametrize("failure", ["long city", "long city, gated", "gold", "switch"])
def test_failed_overwrite_preserves_existing_silver_and_gold(
    spark, layers, monkeypatch, failure
):
    def raise_storage_error(*arguments):
        raise OSError("the storage went away")

    def fail_staged_gold_move(spark, source, target, move=files.move):
        (raise_storage_error if "_draft" in source and target == layers.gold else move)(
            spark, source, target
        )

    settings = RunSettings(
        replace(layers, alerts=None), mode="overwrite", gated="gated" in failure
    )
    write_snapshot(layers.bronze, "1", [{"city": "A"}])
    run_transform(settings, spark)
    write_snapshot(
        layers.bronze, "2", [{"city": "/" * 84 if "city" in failure else "B"}]
    )
    mtimes_before = get_file_mtimes(Path(layers.gold).parent)

    if failure == "gold":
        monkeypatch.setattr(transform, "write_gold", raise_storage_error)
    monkeypatch.setattr(files, "move", fail_staged_gold_move)
    with pytest.raises(Exception, match="locations_fit" if settings.gated else None):
        run_transform(settings, spark)
    assert get_file_mtimes(Path(layers.gold).parent) == mtimes_before


def test_typed_fields_are_cast_to_configured_types(spark, layers):
    records = [
        {"city": "A", "lat": " 1.50", "tours": True},
        {"city": "A", "lat": 1e30, "tours": 1},
    ]
    write_snapshot(layers.bronze, "1", records)
    field_types = {"latitude": "double", "tours": "boolean"}
    run_transform(
        RunSettings(
            layers, CurationSettings({"latitude": ["lat"]}, typed_fields=field_types)
        ),
        spark,
    )

    silver = spark.read.parquet(layers.silver).select(*field_types, "failed_fields")
    assert_rows(silver, [(1.5, True, 0), (None, None, 2)])
    assert_rows(read_gold(spark, layers.gold), [(None, "A", 2)])


def test_gold_is_not_written_if_silver_lost_rows(spark, layers, monkeypatch):
    write_snapshot(layers.bronze, "1", [{"city": "A"}, {"city": "B"}])
    monkeypatch.setattr(transform, "write_silver", losing_a_row)
    with pytest.raises(QualityError, match="silver_matches_bronze"):
        run_transform(RunSettings(layers, gated=True), spark)
    assert collect_alerts(spark, layers.alerts) == [("step_failed", "silver")]
    assert not Path(layers.gold).exists()


def test_scheduled_run_aggregates_existing_and_new_snapshots(
    spark, make_responses, layers
):
    write_snapshot(layers.bronze, "1", [{"city": "A"}])
    responses = make_responses([{"body": '{"city":"A"}'}, {"status_code": 500}])
    run_from_responses(responses, RunSettings(layers))

    assert_rows(read_gold(spark, layers.gold), [(None, "A", 2)])
    assert collect_alerts(spark, layers.alerts) == [("pages_unlanded", str(RUNS[0]))]


def test_failed_step_does_not_leak_secrets_to_alerts_or_logs(spark, layers, caplog):
    # The key is a dummy value.
    with pytest.raises(OSError), step(spark, "silver", layers.alerts):
        raise OSError("access denied for key not-a-real-key")

    [alert] = read_alerts(spark, layers.alerts).collect()
    assert "OSError" in alert.details
    assert "not-a-real-key" not in alert.details + caplog.text


def test_publishes_only_snapshots_that_pass_quality_gates(spark, layers):
    write_snapshot(layers.bronze, "1", [{"city": "A"}, {"city": ""}, {}])
    write_snapshot(layers.bronze, "2", [{"locality": "A"}])
    write_file(layers.bronze, snapshot_name("3"), "")
    first, second, third = map(snapshot_name, "123")

    assert_rows(
        run_with_quality_gates(spark, RunSettings(layers)),
        [
            (first, 3, 2, None, 2),
            (second, 1, 0, "silver_not_empty", None),
            (third, 0, 0, "bronze_not_empty", None),
        ],
    )
    silver = read_silver(spark, layers.silver, "file_name", RUN_SILVER_SCHEMA)
    assert_rows(silver.select("file_name", "city"), [(first, "A"), (first, "")])
    assert collect_alerts(spark, layers.alerts) == [
        ("gate_failed", second),
        ("gate_failed", third),
    ]


def test_quality_gates_validate_stored_silver_before_writing_gold(
    spark, layers, monkeypatch
):
    write_snapshot(layers.bronze, "1", [{"city": "A"}, {"city": "B"}])
    monkeypatch.setattr(gated, "write_silver", losing_a_row)
    with pytest.raises(QualityError, match="silver_matches_bronze"):
        run_with_quality_gates(spark, RunSettings(layers))
    assert not Path(layers.gold).exists()


def test_resumed_run_skips_completed_steps(spark, make_records, layers, monkeypatch):
    def fail_after_partial_write(*arguments):
        losing_a_row(*arguments)
        raise OSError("the storage went away")

    settings = RunSettings(layers)
    cities = ["A", "A", "", None]
    records = make_records(
        [{"snapshot_at": run_at, "city": city} for run_at, city in zip(RUNS, cities)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(transform, "write_silver", fail_after_partial_write)
        ResumableRun(spark, settings, "monday").run(records)
    bronze_mtimes = get_file_mtimes(layers.bronze)

    assert ResumableRun(spark, settings, "monday").run(records) == ["silver", "gold"]
    assert get_file_mtimes(layers.bronze) == bronze_mtimes

    completed_run = ResumableRun(spark, settings, "monday")
    lake_root = Path(layers.gold).parent
    mtimes_before = get_file_mtimes(lake_root)
    assert completed_run.run(records) == []
    assert get_file_mtimes(lake_root) == mtimes_before
    assert_rows(completed_run.gold.read(), [(None, "A", 2), (None, "", 1)])
    assert_rows(completed_run.totals(), [(None, 4, 3, 3)])


def test_silver_is_not_published_if_quality_gate_fails(spark, layers, monkeypatch):
    settings = RunSettings(layers, CurationSettings(location="state"), gated=True)
    write_snapshot(layers.bronze, "1", [{"city": "A", "state": ""}])
    ResumableRun(spark, settings, "monday").run()
    write_snapshot(layers.bronze, "2", [{"city": "A"}])
    second_run = ResumableRun(spark, settings, "tuesday")

    with monkeypatch.context() as patch, pytest.raises(QualityError):
        patch.setattr(transform, "write_silver", losing_a_row)
        second_run.run()
    assert second_run.silver.find().label == second_run.gold.find().label == "monday"

    assert second_run.run() == ["silver", "gold"]
    assert_rows(second_run.gold.read(), [(None, "", 1), (None, None, 1)])
