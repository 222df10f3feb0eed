"""Tests for the CLI and its settings file. All credentials are fake."""

import subprocess
import sys
from pathlib import Path
from textwrap import dedent

import pytest

from kegstack.cli import main
from kegstack.queries import catalogue
from kegstack.settings import CurationSettings, Layers, RunSettings, load_settings
from kegstack.sources.gold import read_gold
from kegstack.sources.silver import read_silver
from tests.awkward_tables import RUNS
from tests.comparing import assert_rows
from tests.lake import (
    write_file,
    write_snapshot,
    collect_alerts,
    snapshot_name,
    get_file_mtimes,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "daily.toml"


@pytest.fixture
def settings_file(layers, tmp_path):
    """Return a function that writes a settings file with the given lines, then the layer paths."""

    def write_settings(*lines: str) -> str:
        layer_lines = [f'{name} = "{path}"' for name, path in vars(layers).items()]
        return str(
            write_file(
                tmp_path, "run.toml", "\n".join([*lines, "[layers]", *layer_lines])
            )
        )

    return write_settings


def test_daily_commands_run_end_to_end(
    spark, make_responses, layers, settings_file, tmp_path
):
    [responses_path] = make_responses(
        [{"body": '[{"type":"nano","locality":"Elm"}]'}]
    ).inputFiles()
    settings_path = settings_file(
        "[curation.field_sources]", 'city = ["city", "locality"]'
    )

    assert main(["land", settings_path, "--responses", responses_path]) == 0
    assert main(["transform", settings_path]) == 0
    assert main(["check", settings_path]) == 0
    assert main(["archive", settings_path, "--output", str(tmp_path / "archive")]) == 0
    assert_rows(read_gold(spark, layers.gold), [("nano", "Elm", 1)])
    assert spark.read.parquet(str(tmp_path / "archive")).first().locality == "Elm"


def test_ingested_arrays_reach_gold(spark, layers, settings_file, tmp_path):
    settings_path = settings_file()
    source_dir = str(tmp_path / "dumps")
    assert main(["ingest", settings_path, "--source", source_dir]) == 1
    write_snapshot(source_dir, "1", [{"city": "Elm"}] * 3, indent=2)
    assert main(["ingest", settings_path, "--source", source_dir]) == 0
    write_file(source_dir, snapshot_name("2"), '[{"city": "Ash"}')
    assert main(["ingest", settings_path, "--source", source_dir]) == 1

    assert main(["transform", settings_path]) == 0
    assert_rows(read_gold(spark, layers.gold), [(None, "Elm", 3)])


def test_failures_return_nonzero_exit_code_and_log_message(
    make_responses, layers, settings_file, caplog
):
    [responses_path] = make_responses([{"body": '{"city":"Elm"}'}]).inputFiles()
    assert main(["run", settings_file(), "--responses", responses_path]) == 0
    write_snapshot(layers.bronze, "2", [{"city": "Ash"}])

    assert main(["check", settings_file()]) == 1
    assert "silver_matches_bronze" in caplog.text
    assert main(["transform", settings_file()]) == 1
    assert "'overwrite' would replace it" in caplog.text


@pytest.mark.parametrize("command", ["run", "advance"])
def test_run_stops_when_quality_gate_fails(
    spark, make_responses, layers, settings_file, command
):
    def run_day(run_index: int, body: str | None) -> int:
        [responses_path] = make_responses(
            [{"body": body}], run_at=RUNS[run_index]
        ).inputFiles()
        return main([command, settings_path, "--responses", responses_path])

    settings_path = settings_file('mode = "overwrite"', "gated = true")
    assert run_day(0, '{"city":"Elm"}') == 0
    mtimes_before = get_file_mtimes(layers.silver), get_file_mtimes(layers.gold)

    failing_runs = [(3, None), (3, None), (4, "[]"), (5, '{"locality":"Elm"}')]
    assert [run_day(*run) for run in failing_runs] == [1, 1, 1, 1]
    failed_snapshots = [snapshot_name(f"{run_at:%Y%m%d%H%M%S}") for run_at in RUNS[3:]]
    assert collect_alerts(spark, layers.alerts) == [
        ("gate_failed", name) for name in failed_snapshots
    ]
    assert (
        get_file_mtimes(layers.silver),
        get_file_mtimes(layers.gold),
    ) == mtimes_before


def test_quality_gate_respects_settings_and_is_idempotent(spark, layers, settings_file):
    write_snapshot(layers.bronze, "1", [{"city": "Elm", "state": "ORB"}])
    write_snapshot(layers.bronze, "2", [{"city": " "}])
    lines = [
        'mode = "overwrite"',
        "[curation]",
        "standardise = true",
        'location = "state"',
    ]

    assert [main(["gate", settings_file(*lines)]) for _ in range(2)] == [1, 1]
    assert collect_alerts(spark, layers.alerts) == [("gate_failed", snapshot_name("2"))]
    assert_rows(read_gold(spark, layers.gold, "state"), [(None, "orb", 1)])


def test_unlanded_lists_pending_requests_for_fetcher(
    spark, make_responses, settings_file, tmp_path
):
    [responses_path] = make_responses(
        [{"body": "{}"}, {"status_code": 503}]
    ).inputFiles()
    assert main(["land", settings_file(), "--responses", responses_path]) == 0
    assert main(["unlanded", settings_file(), "--output", str(tmp_path / "open")]) == 0
    pending_df = spark.read.json(str(tmp_path / "open"))
    assert_rows(pending_df.select("page_no", "last_status"), [(1, 503)])


def test_publish_creates_one_version_per_run_id(spark, layers, settings_file, capsys):
    command = ["publish", settings_file(), "--run-id"]
    assert main([*command, "before-any-snapshot"]) == 1

    write_snapshot(layers.bronze, "1", [{"city": "Elm"}])
    assert [main([*command, run_id]) for run_id in ("monday", "monday", "tuesday")] == [
        0,
        0,
        0,
    ]
    versions = sorted(
        path.name.rpartition("-")[0] for path in Path(layers.gold).iterdir()
    )
    assert versions == ["v000001-monday", "v000002-tuesday"]

    assert main(["superseded", settings_file(), "gold", "--keep", "1"]) == 0
    assert capsys.readouterr().out.split() == [str(min(Path(layers.gold).iterdir()))]


def test_quarantine_fails_on_invalid_line_only_in_strict_mode(
    spark, layers, settings_file, tmp_path
):
    write_file(layers.bronze, snapshot_name("1"), "{}\n[7]")
    command = ["quarantine", settings_file(), "--output"]

    assert main([*command, str(tmp_path / "lenient")]) == 0
    assert main([*command, str(tmp_path / "strict"), "--strict"]) == 1
    quarantined_df = spark.read.parquet(str(tmp_path / "strict"))
    assert_rows(quarantined_df, [(snapshot_name("1"), "[7]", "not_records")])


def test_monitor_writes_alerts_to_data_lake(spark, layers, settings_file, sample_dir):
    assert main(["monitor", settings_file(), "--tables", sample_dir]) == 0
    alert_types = {alert_type for alert_type, _ in collect_alerts(spark, layers.alerts)}
    assert alert_types == {"fetch_failed", "snapshot_unhealthy"}


def test_watch_processes_available_snapshots_and_exits(
    spark, layers, settings_file, tmp_path
):
    write_snapshot(layers.bronze, "1", [{"city": " Elm", "state": "ORB"}], indent=2)
    lines = [
        "multi_line = true",
        "[curation]",
        "standardise = true",
        'location = "state"',
    ]

    assert (
        main(
            ["watch", settings_file(*lines), "--checkpoint", str(tmp_path / "progress")]
        )
        == 0
    )
    assert_rows(
        read_silver(spark, layers.silver, "state"), [(None, None, "elm", "orb")]
    )


def test_storage_options_apply_before_first_read(spark, layers, tmp_path, monkeypatch):
    # Hadoop can resolve this URI only if the ViewFS mount option is set.
    write_snapshot(layers.bronze, "1", [{"city": "Elm"}])
    monkeypatch.setenv("BRONZE_MOUNT", Path(layers.bronze).as_uri())
    settings_toml = f"""
        layers = {{bronze="viewfs://lake/bronze", silver="{layers.silver}", gold="{layers.gold}"}}
        storage_secrets."spark.hadoop.fs.viewfs.mounttable.lake.link./bronze" = "BRONZE_MOUNT"
    """
    assert (
        main(["transform", str(write_file(tmp_path, "run.toml", settings_toml))]) == 0
    )
    assert_rows(read_gold(spark, layers.gold), [(None, "Elm", 1)])


def test_named_query_writes_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "gold_type_state",
                "--tables",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    expected = catalogue()["gold_type_state"](spark, sample_dir).collect()
    assert_rows(spark.read.parquet(output_path), expected)


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalogue())


def test_secrets_load_from_environment_and_are_hidden_in_repr(monkeypatch):
    monkeypatch.setenv("LAKE_ACCESS_KEY", "not-a-real-id")
    monkeypatch.setenv("LAKE_SECRET_KEY", "not-a-real-key")
    settings = load_settings(str(EXAMPLE_CONFIG_PATH))
    assert settings.storage_options["fs.s3a.secret.key"] == "not-a-real-key"
    assert "not-a-real" not in repr(settings)

    monkeypatch.delenv("LAKE_SECRET_KEY")
    with pytest.raises(ValueError, match="fs.s3a.secret.key"):
        load_settings(str(EXAMPLE_CONFIG_PATH))


def test_storage_options_are_redacted_in_event_log(layers, tmp_path):
    # Use a subprocess because event logging can only be enabled at Spark startup.
    write_snapshot(layers.bronze, "1", [{"city": "Elm"}])
    (event_log_dir := tmp_path / "events").mkdir()
    secret_keys = ["fs.azure.account.key.lake", "spark.hadoop.fs.other.pass(phrase)"]
    script = f"""
        from kegstack.plans.transform import run_transform
        from kegstack.session import open_session
        from kegstack.settings import Layers, RunSettings
        options = {{"spark.eventLog." + name: value for name, value in
                   [("enabled", "true"), ("compress", "false"), ("dir", {str(event_log_dir)!r})]}}
        spark = open_session("secrets", spark_options=options | {{"spark.master": "local[1]"}})
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        secrets = dict.fromkeys({secret_keys}, "-".join(["not", "a", "real", "key"]))
        run_transform(RunSettings({layers!r}, storage_options=secrets), spark)
        spark.stop()
    """
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=EXAMPLE_CONFIG_PATH.parents[1],
        check=True,
    )

    event_log = "".join(path.read_text() for path in event_log_dir.rglob("events_*"))
    assert secret_keys[0] in event_log and "not-a-real-key" not in event_log


def test_rejects_unknown_setting(settings_file, capsys):
    with pytest.raises(SystemExit):
        main(["transform", settings_file("gatted = true")])
    assert "gatted" in capsys.readouterr().err


@pytest.mark.parametrize(
    "make",
    [
        lambda: Layers("lake/bronze", "lake", "gold"),
        lambda: Layers("bronze", ".", "/gold"),
        lambda: Layers("file:///lake/bronze", "/silver", "/lake/x/.."),
        lambda: Layers("s3a://lake/bronze", "s3a://lake", "gold"),
        lambda: Layers("bronze", "silver", "silver/"),
        lambda: CurationSettings(location="name"),
        lambda: CurationSettings({"town": ["city"]}),
        lambda: CurationSettings({"city": "locality"}),
        lambda: RunSettings(Layers.under("lake"), mode="append"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
