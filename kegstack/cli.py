"""Command-line interface with one command per scheduled task. Exits non-zero on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kegstack.operators.fetch_log import get_pending_requests
from kegstack.plans import alerting
from kegstack.plans.archive import archive_bronze
from kegstack.plans.gated import run_with_quality_gates
from kegstack.plans.incremental import IncrementalLake
from kegstack.plans.ingest import ingest_snapshots
from kegstack.plans.landing import read_classified_attempts, land_responses
from kegstack.plans.quarantine import quarantine_lines
from kegstack.plans.resumable import ResumableRun
from kegstack.plans.steps import QualityError, require_checks_passed, step
from kegstack.plans.transform import read_bronze, run_from_responses, run_transform
from kegstack.queries import catalogue
from kegstack.session import open_session
from kegstack.settings import RunSettings, load_settings
from kegstack.sources import files
from kegstack.sources.bronze import read_lines, stream_lines
from kegstack.sources.tables import SCHEMAS, read_parquet, read_table
from kegstack.sources.versions import VersionedTable, checked_label
from kegstack.streaming.jobs import StreamTarget, append_to_silver

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Data quality and path errors are logged without a traceback."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kegstack").setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except (QualityError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def run(settings: RunSettings, responses: str) -> None:
    """Land fetched responses in bronze, then build silver and gold."""
    run_from_responses(_read_responses(settings, responses), settings)


def land(settings: RunSettings, responses: str) -> None:
    """Land fetched responses in bronze, as one JSON snapshot per run."""
    attempts = _read_responses(settings, responses)
    layers = settings.layers
    with step(attempts.sparkSession, "landing", layers.alerts):
        alerting.alert_on_unlanded_requests(
            land_responses(attempts, layers.bronze), layers.alerts
        )


def ingest(settings: RunSettings, source: str) -> None:
    """Ingest JSON array snapshots into bronze as JSON Lines. Fail if any is malformed."""
    spark = _get_session(settings)
    layers = settings.layers
    with step(spark, "ingest", layers.alerts):
        if not files.exists(spark, source):
            raise FileNotFoundError(f"there is no folder {source}")
        if rejected := ingest_snapshots(spark, source, layers.bronze).refused:
            log.error("not a JSON document of records: %s", ", ".join(rejected))
            raise QualityError(["snapshots_are_documents"])


def unlanded(settings: RunSettings, output: str) -> None:
    """Export requests that have no successful attempt yet, so that they can be retried."""
    get_pending_requests(
        read_classified_attempts(_get_session(settings), settings.layers.bronze)
    ).write.json(output)


def transform(settings: RunSettings) -> None:
    """Build silver and gold from all bronze snapshots."""
    run_transform(settings)


def publish(settings: RunSettings, run_id: str) -> None:
    """Publish new versions of silver and gold. A rerun skips the completed steps."""
    published = ResumableRun(_get_session(settings), settings, run_id).run()
    log.info("run %s published: %s", run_id, ", ".join(published) or "nothing new")


def advance(settings: RunSettings, responses: str | None, snapshot: str | None) -> None:
    """Incrementally load a fetch or snapshot into silver and gold without reading earlier ones."""
    source = snapshot or _read_responses(settings, responses)
    IncrementalLake(_get_session(settings), settings).run(source)


def gate(settings: RunSettings) -> None:
    """Build silver and gold for each snapshot that passes the quality gate. Fail if any fails."""
    report = run_with_quality_gates(_get_session(settings), settings).orderBy(
        "file_name"
    )
    report.show(truncate=False)
    if failed_checks := report.select("failed_check").dropna().distinct().collect():
        raise QualityError(sorted(check for (check,) in failed_checks))


def superseded(settings: RunSettings, layer: str, keep: int) -> None:
    """Print the paths that a layer's latest versions no longer need, for manual cleanup."""
    table = VersionedTable(
        _get_session(settings), getattr(settings.layers, layer), schema=""
    )
    for path in table.superseded(keep):
        print(path)


def check(settings: RunSettings) -> None:
    """After 'run' or 'transform', check that the layers are non-empty and consistent."""
    report = alerting.alert_on_failed_checks(
        read_bronze(_get_session(settings), settings), settings
    )
    report.show(truncate=False)
    require_checks_passed(report)


def monitor(settings: RunSettings, tables: str) -> None:
    """Raise alerts for failed fetch runs and unhealthy snapshots."""
    spark = _get_session(settings)
    alerts = settings.layers.alerts
    responses = read_table(spark, tables, "api_responses")
    records = read_table(spark, tables, "brewery_records")
    alerting.alert_on_failed_fetches(responses, alerts).show()
    alerting.alert_on_unhealthy_snapshots(records, alerts).show()


def quarantine(settings: RunSettings, output: str, strict: bool) -> None:
    """Copy malformed bronze lines to a new quarantine table, with the rejection reason."""
    spark = _get_session(settings)
    layers = settings.layers
    with step(spark, "quarantine", layers.alerts):
        lines = read_lines(spark, layers.bronze, multi_line=settings.multi_line)
        quarantine_lines(lines, output, strict)


def archive(settings: RunSettings, output: str) -> None:
    """Copy the raw bronze records, with all fields, to a new Parquet table."""
    spark = _get_session(settings)
    with step(spark, "archive", settings.layers.alerts):
        archive_bronze(
            spark, settings.layers.bronze, output, multi_line=settings.multi_line
        )


def watch(settings: RunSettings, checkpoint: str, interval: str | None) -> None:
    """Stream new bronze snapshots into silver, appending each exactly once."""
    spark = _get_session(settings)
    layers = settings.layers
    with step(spark, "watch", layers.alerts):
        lines = stream_lines(spark, layers.bronze, multi_line=settings.multi_line)
        target = StreamTarget(layers.silver, checkpoint, interval)
        append_to_silver(lines, target, settings.curation).awaitTermination()


def query(name: str, tables: str, output: str | None) -> None:
    """Run a named query on a directory of input tables."""
    result = catalogue()[name](open_session(f"kegstack-{name}"), tables)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


def queries() -> None:
    """List the named queries."""
    for name, query_func in catalogue().items():
        print(f"{name:28}{query_func.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kegstack", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., None], has_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if has_settings:
            subparser.add_argument(
                "settings", type=_settings_file, help="the run's TOML file"
            )
        return subparser

    for landing_command in (run, land):
        add(landing_command).add_argument(
            "--responses", required=True, help="the fetch log, as Parquet"
        )
    add(ingest).add_argument(
        "--source", required=True, help="the folder of the snapshot files"
    )
    add(transform)
    add(publish).add_argument(
        "--run-id", required=True, type=checked_label, help="names the run"
    )
    add(gate)
    add(check)
    add(unlanded).add_argument(
        "--output", required=True, help="where to write them, as JSON"
    )
    add(monitor).add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    add(archive).add_argument(
        "--output", required=True, help="where to write the archive"
    )

    source_group = add(advance).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--responses", help="the fetch log, as Parquet")
    source_group.add_argument("--snapshot", help="the name of a snapshot in bronze")

    superseded_parser = add(superseded)
    superseded_parser.add_argument("layer", choices=["silver", "gold"])
    superseded_parser.add_argument(
        "--keep", type=int, default=2, help="how many versions to keep"
    )

    quarantine_parser = add(quarantine)
    quarantine_parser.add_argument(
        "--output", required=True, help="where to write the bad lines"
    )
    quarantine_parser.add_argument(
        "--strict", action="store_true", help="fail if there is any"
    )

    watch_parser = add(watch)
    watch_parser.add_argument(
        "--checkpoint", required=True, help="where to save the progress"
    )
    watch_parser.add_argument(
        "--interval", help="keep running and look this often, like '1 minute'"
    )

    query_parser = add(query, has_settings=False)
    query_parser.add_argument(
        "name", choices=catalogue(), metavar="name", help="see 'queries'"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="store the result as Parquet instead of previewing it"
    )
    add(queries, has_settings=False)
    return parser


def _settings_file(path: str) -> RunSettings:
    try:
        return load_settings(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_session(settings: RunSettings) -> SparkSession:
    return open_session(settings.app_name, settings.storage_options)


def _read_responses(settings: RunSettings, path: str) -> DataFrame:
    return read_parquet(_get_session(settings), path, SCHEMAS["api_responses"])
