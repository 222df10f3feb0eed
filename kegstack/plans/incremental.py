"""Incremental lake updates whose cost scales with the new snapshot rather than the full history.

Silver and gold are versioned tables. A new silver version holds the new rows and inherits all
earlier ones; a new gold version adds their counts and lists the bronze files processed so far.
Gold is published last and silver is read at gold's label, so one commit marker covers both layers.
A failure at any point leaves the previous versions current, and no file is loaded twice.
"""

from collections.abc import Iterable, Sequence
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.operators.cleaning import build_silver_records
from kegstack.operators.counts import count_by_type
from kegstack.plans.alerting import alert_on_unlanded_requests
from kegstack.plans.landing import land_responses, list_landed_files
from kegstack.plans.run_gate import RunGateResult, require_cities, require_fetched
from kegstack.plans.steps import step
from kegstack.plans.transform import read_bronze_entries, store_silver
from kegstack.session import apply_storage_options
from kegstack.settings import RunSettings
from kegstack.sources import bronze, files
from kegstack.sources.gold import gold_schema, write_gold
from kegstack.sources.scratch import cached
from kegstack.sources.versions import VersionedTable, count_with_inherited

_SOURCES = "_SOURCES.json"


class IncrementalLake:
    """Incrementally load the layers configured in the settings. The save mode is ignored."""

    def __init__(self, spark: SparkSession, settings: RunSettings):
        apply_storage_options(spark, settings.storage_options)
        layers = settings.layers
        curation = settings.curation
        self.spark = spark
        self.settings = settings
        self._silver = VersionedTable(spark, layers.silver, curation.silver_schema)
        self._gold = VersionedTable(spark, layers.gold, gold_schema(curation.location))

    def run(
        self, source: str | DataFrame, add_to_foreign: bool = False
    ) -> RunGateResult | None:
        """Run one incremental load from a bronze snapshot name or a fetch log.

        A fetch log is landed with ``land_responses``. It may span several runs, and late pages of
        earlier runs are published too. If the run gate is enabled, the latest snapshot is validated
        first and its ``RunGateResult`` is returned. If validation fails, one alert is written,
        nothing is published and ``RunRejectedError`` is raised.
        """
        layers = self.settings.layers
        if isinstance(source, str):
            with step(self.spark, "bronze", layers.alerts):
                if source not in bronze.snapshot_names(self.spark, layers.bronze):
                    raise FileNotFoundError(f"{layers.bronze} has no snapshot {source}")
            bronze_files = bronze.snapshot_files(self.spark, layers.bronze, source)
            return self._publish(
                bronze_files, (source, bronze_files) if self.settings.gated else None
            )

        with step(self.spark, "landing", layers.alerts):
            landing_result = land_responses(source, layers.bronze, add_to_foreign)
        latest_snapshot = (
            require_fetched(source, self.settings) if self.settings.gated else None
        )
        runs_df = (
            source.select("run_at")
            .distinct()
            .select(bronze.snapshot_name(F.col("run_at")))
        )
        snapshot_names = [name for (name,) in runs_df.collect()]
        snapshot_files = (
            bronze.snapshot_files(self.spark, layers.bronze, name)
            for name in snapshot_names
        )
        # A run that failed after landing may have left pages that this log does not reference.
        landed_files = list_landed_files(self.spark, layers.bronze).values()
        gate_result = self._publish(
            chain(*snapshot_files, *landed_files), latest_snapshot
        )
        alert_on_unlanded_requests(landing_result, layers.alerts)
        return gate_result

    def silver(self) -> DataFrame:
        """Return the silver rows of all published runs; empty before the first run."""
        return self._read(self._silver)

    def gold(self) -> DataFrame:
        """Return the published gold counts by type and location."""
        return self._read(self._gold)

    def count_silver(self) -> int:
        """Return the ``silver`` row count, recomputed from every stored file."""
        gold_version = self._gold.find()
        if gold_version is None:
            return 0
        silver_version = self._silver.find(label=gold_version.label)
        if silver_version is None:
            raise FileNotFoundError(
                f"{self._silver.root} has no version {gold_version.label}"
            )
        return count_with_inherited(
            self.spark, silver_version.path, self._silver.schema
        )

    def _read(self, table: VersionedTable) -> DataFrame:
        gold_version = self._gold.find()
        return (
            table.read(label=gold_version.label)
            if gold_version
            else table.read_parts([])
        )

    def _publish(
        self, bronze_files: Iterable[str], gated: tuple[str, list[str]] | None
    ) -> RunGateResult | None:
        """Validate the ``gated`` snapshot, if any, then load the bronze files not yet in gold."""
        gold_version = self._gold.find()
        processed_files = (
            files.read_json(self.spark, files.join(gold_version.path, _SOURCES))
            if gold_version
            else []
        )
        if processed_files is None:
            raise FileExistsError(
                f"{self._gold.root} was published by another kind of job"
            )

        new_files = sorted(set(bronze_files) - set(processed_files))
        gate_result = None
        with cached(self._records(new_files)) as records_df:
            if gated:
                snapshot_name, snapshot_files = gated
                snapshot_df = (
                    records_df
                    if snapshot_files == new_files
                    else self._records(snapshot_files)
                )
                gate_result = require_cities(snapshot_name, snapshot_df, self.settings)
            if new_files:
                self._add(
                    build_silver_records(records_df, self.settings.curation),
                    [*processed_files, *new_files],
                )
        return gate_result

    def _add(self, rows: DataFrame, source_files: list[str]) -> None:
        gold_version = self._gold.find()
        label = uuid4().hex[:12]
        alerts = self.settings.layers.alerts
        location = self.settings.curation.location
        inherited_parts = (
            self._silver.parts(self._silver.find(label=gold_version.label))
            if gold_version
            else []
        )

        def write_silver_version(path: str) -> None:
            store_silver(rows, self.settings.at(silver=path))

        def write_gold_version(path: str) -> None:
            counts_df = self.gold().unionByName(count_by_type(rows, location))
            write_gold(
                counts_df.groupBy("type", location).agg(F.sum("count").alias("count")),
                path,
            )
            files.write_json(self.spark, files.join(path, _SOURCES), source_files)

        with step(self.spark, "silver", alerts):
            self._silver.publish_with(
                write_silver_version, label, carry=inherited_parts
            )
        with step(self.spark, "gold", alerts):
            self._gold.publish_with(write_gold_version, label)

    def _records(self, bronze_files: Sequence[str]) -> DataFrame:
        return read_bronze_entries(self.spark, self.settings, bronze_files)
