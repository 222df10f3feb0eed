"""The bronze job: land fetched responses as timestamped JSON snapshots.

A landing stages its pages and a ledger of classified attempts in one directory. A single rename to
``_landings/<number>`` commits both, and the pages are then moved into their snapshots. If the job
stops in between, the next landing completes the moves, so no page is lost or duplicated.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.json_text import on_one_line
from kegstack.operators import fetch_log
from kegstack.operators.fetch_log import REQUEST_KEYS, ATTEMPT_ORDER
from kegstack.sources import bronze, files

_LANDINGS_FOLDER = "_landings"
_MANIFEST_FILE = "files.json"
_LEDGER_SCHEMA = (
    "run_at timestamp_ntz, page_no bigint, try_no int, response_id bigint, status_code int, "
    "is_good boolean, is_foreign boolean, landing_no int"
)


@dataclass(frozen=True)
class LandingResult:
    """The ``snapshots`` that a landing created or appended to, and all pending requests."""

    snapshots: list[str]
    unlanded: DataFrame


def land_responses(
    responses_df: DataFrame, bronze_dir: str, append_to_external: bool = False
) -> LandingResult:
    """Write the first successful attempt of each unlanded request to its run's snapshot.

    Each page becomes one line and is not re-encoded, so every field is preserved as sent. Late
    pages are appended to their snapshot as new files; existing files never change. The log may be
    full or incremental; entries logged before the first new attempt are not parsed again.

    Externally created snapshots are skipped, since they may already contain the pages. Pass
    ``append_to_external`` if those snapshots are directories known not to overlap with this log.
    """
    spark = responses_df.sparkSession
    snapshots = _publish_pending_pages(spark, bronze_dir)
    unprocessed_df = _filter_from_first_new_attempt(responses_df, bronze_dir)
    if unprocessed_df is not None:
        _commit_landing(
            unprocessed_df,
            bronze_dir,
            (
                set()
                if append_to_external
                else _find_external_snapshots(spark, bronze_dir)
            ),
        )
        snapshots |= _publish_pending_pages(spark, bronze_dir)
    return LandingResult(
        sorted(snapshots),
        fetch_log.get_pending_requests(read_classified_attempts(spark, bronze_dir)),
    )


def read_classified_attempts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read every attempt recorded by a landing in ``bronze_dir``, with its ``is_good`` flag."""
    return _read_ledgers(spark, _list_landings(spark, bronze_dir))


def list_landed_files(
    spark: SparkSession, bronze_dir: str
) -> dict[datetime, list[str]]:
    """Return the files landed by each run, as paths relative to ``bronze_dir``.

    The snapshot name does not identify a run, since runs that start in the same second share it.
    """
    files_by_run = defaultdict(list)
    for landing_dir in _list_landings(spark, bronze_dir):
        for run_at, entries in files.read_json(
            spark, files.join(landing_dir, _MANIFEST_FILE)
        ).items():
            files_by_run[datetime.fromisoformat(run_at)] += entries
    return {run_at: sorted(entries) for run_at, entries in files_by_run.items()}


def _filter_from_first_new_attempt(
    responses_df: DataFrame, bronze_dir: str
) -> DataFrame | None:
    """Return the log from its first new attempt on. IDs are in log order, so this prunes files."""
    spark = responses_df.sparkSession
    if not _list_landings(spark, bronze_dir):
        return responses_df
    new_df = responses_df.join(
        read_classified_attempts(spark, bronze_dir),
        [*REQUEST_KEYS, *ATTEMPT_ORDER],
        "anti",
    )
    first_new_id = new_df.agg(F.min("response_id")).first()[0]
    return (
        None
        if first_new_id is None
        else responses_df.filter(F.col("response_id") >= first_new_id)
    )


def _find_external_snapshots(spark: SparkSession, bronze_dir: str) -> set[str]:
    snapshot_names = set(bronze.snapshot_names(spark, bronze_dir))
    runs_df = (
        read_classified_attempts(spark, bronze_dir)
        .filter("is_good AND NOT is_foreign")
        .select("run_at")
    )
    landed_df = runs_df.distinct().select(bronze.snapshot_name(F.col("run_at")))
    return snapshot_names and snapshot_names - {name for (name,) in landed_df.collect()}


def _commit_landing(
    responses_df: DataFrame, bronze_dir: str, external_snapshots: set[str]
) -> None:
    spark = responses_df.sparkSession
    snapshot_name = bronze.snapshot_name(F.col("run_at"))
    previous_landings = _list_landings(spark, bronze_dir)
    landing_no = len(previous_landings) + 1
    attempts_df = (
        fetch_log.classify_attempts(responses_df)
        .join(
            _read_ledgers(spark, previous_landings),
            [*REQUEST_KEYS, *ATTEMPT_ORDER],
            "anti",
        )
        .withColumns(
            {
                "is_foreign": snapshot_name.isin(external_snapshots),
                "landing_no": F.lit(landing_no),
            }
        )
    )
    with files.temporary_folder(spark, bronze_dir, "_incoming") as temp_dir:
        staging_dir = files.join(temp_dir, "landing")
        attempts_df.write.parquet(files.join(staging_dir, "tries"))
        candidates_df = _read_ledgers(spark, [*previous_landings, staging_dir]).filter(
            "NOT is_foreign"
        )
        successful_df = fetch_log.get_first_successful_attempts(
            candidates_df, ["landing_no", *ATTEMPT_ORDER]
        )
        pages_df = fetch_log.get_fetched_pages(
            responses_df, successful_df.filter(F.col("landing_no") == landing_no)
        )
        run_key = F.concat_ws("@", snapshot_name, F.col("run_at").cast("string")).alias(
            "file_name"
        )
        lines_df = pages_df.select(
            run_key, on_one_line(F.col("body")).alias("line_text")
        )
        bronze.write_files(lines_df, files.join(staging_dir, "pages"))
        files.write_json(
            spark,
            files.join(staging_dir, _MANIFEST_FILE),
            _build_manifest(spark, staging_dir),
        )
        files.move(
            spark,
            staging_dir,
            files.join(bronze_dir, _LANDINGS_FOLDER, f"{landing_no:08d}"),
        )


def _build_manifest(spark: SparkSession, staging_dir: str) -> dict[str, list[str]]:
    """Map each run to its target paths, renaming files to avoid collisions in a shared snapshot."""
    manifest = defaultdict(list)
    seen_snapshots = set()
    for index, (snapshot_name, run_at, source_dir) in enumerate(
        _list_pending_pages(spark, staging_dir)
    ):
        for file_name in files.list_visible_entries(spark, source_dir):
            unique_name = (
                f"{file_name}.{index}" if snapshot_name in seen_snapshots else file_name
            )
            if unique_name != file_name:
                files.move(
                    spark,
                    files.join(source_dir, file_name),
                    files.join(source_dir, unique_name),
                )
            manifest[run_at].append(files.join(snapshot_name, unique_name))
        seen_snapshots.add(snapshot_name)
    return manifest


def _publish_pending_pages(spark: SparkSession, bronze_dir: str) -> set[str]:
    """Move the latest landing's pending pages into place and return the updated snapshot names.

    A new snapshot is published with a single rename. Late pages are moved in file by file.
    """
    landing_dirs = _list_landings(spark, bronze_dir)
    updated_snapshots = set()
    for snapshot_name, _, source_dir in (
        _list_pending_pages(spark, landing_dirs[-1]) if landing_dirs else ()
    ):
        snapshot_dir = files.join(bronze_dir, snapshot_name)
        if files.exists(spark, snapshot_dir):
            for file_name in files.list_visible_entries(spark, source_dir):
                files.move(
                    spark,
                    files.join(source_dir, file_name),
                    files.join(snapshot_dir, file_name),
                )
        else:
            files.move(spark, source_dir, snapshot_dir)
        updated_snapshots.add(snapshot_name)
    return updated_snapshots


def _list_pending_pages(
    spark: SparkSession, landing_dir: str
) -> list[tuple[str, str, str]]:
    """Return the snapshot name, run time and directory of each run with pages in a landing."""
    run_dirs = bronze.list_written_files(
        spark, files.join(landing_dir, "pages")
    ).items()
    return [
        (*unquote(run_key).split("@"), path)
        for run_key, path in run_dirs
        if files.list_visible_entries(spark, path)
    ]


def _list_landings(spark: SparkSession, bronze_dir: str) -> list[str]:
    root = files.join(bronze_dir, _LANDINGS_FOLDER)
    return [files.join(root, name) for name in files.list_entries(spark, root)]


def _read_ledgers(spark: SparkSession, landing_dirs: list[str]) -> DataFrame:
    paths = (
        files.escape_glob(files.join(landing_dir, "tries"))
        for landing_dir in landing_dirs
    )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)
