"""A pipeline run that can resume after an interruption, skipping the completed layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.operators.cleaning import curate
from kegstack.operators.quality import totals_by_type
from kegstack.plans.steps import step
from kegstack.plans.transform import build_gold, read_bronze, run_silver
from kegstack.session import apply_storage_options
from kegstack.settings import RunSettings
from kegstack.sources import bronze, files
from kegstack.sources.gold import gold_schema
from kegstack.sources.versions import VersionedTable, checked_label


class ResumableRun:
    """A resumable pipeline run identified by ``run_id``.

    Silver and gold versions are labelled with the run ID, so the save mode is ignored. A layer is
    complete only once its commit marker exists. Partial output from an interrupted attempt is never
    read, and the previous run's layers stay current until this run has published its own.
    """

    def __init__(self, spark: SparkSession, settings: RunSettings, run_id: str):
        apply_storage_options(spark, settings.storage_options)
        layers = settings.layers
        self.spark = spark
        self.settings = settings
        self.run_id = checked_label(run_id)
        self.silver = VersionedTable(
            spark, layers.silver, settings.curation.silver_schema
        )
        self.gold = VersionedTable(
            spark, layers.gold, gold_schema(settings.curation.location)
        )
        self._landed_marker = files.join(layers.bronze, f"_landed_{run_id}")

    def run(self, records_df: DataFrame | None = None) -> list[str]:
        """Write the incomplete layers in order, and return their names.

        If ``records_df`` is omitted, the run starts from the existing bronze snapshots.
        """
        written_layers = []
        if records_df is not None and not self._has_landed():
            self.write_bronze(records_df)
            written_layers.append("bronze")
        if self.silver.find(label=self.run_id) is None:
            self.silver.publish_with(self.write_silver, self.run_id)
            written_layers.append("silver")
        if self.gold.find(label=self.run_id) is None:
            self.gold.publish_with(self.write_gold, self.run_id)
            written_layers.append("gold")
        return written_layers

    def write_bronze(self, records_df: DataFrame) -> None:
        """Land the records as one snapshot per ``snapshot_at``, preserving existing snapshots."""
        layers = self.settings.layers
        with step(self.spark, "landing", layers.alerts):
            bronze.add_records(records_df, layers.bronze, F.col("snapshot_at"))
            files.touch(self.spark, self._landed_marker)

    def write_silver(self, path: str) -> None:
        """Write silver from all bronze snapshots."""
        run_silver(
            self.settings.at(silver=path), self.spark, missing_ok=self._has_landed()
        )

    def write_gold(self, path: str) -> None:
        """Write gold from this run's silver, or from bronze if silver's group keys are lossy."""
        curation = self.settings.curation
        if curation.location == "city":
            # Null cities were dropped, so a city that reads back as null was an empty string.
            curated_df = self.silver.read(label=self.run_id).fillna({"city": ""})
        else:
            curated_df = curate(
                self._bronze_records(), standardise=curation.standardise
            )
        silver_version = self.silver.find(label=self.run_id)
        build_gold(curated_df, self.settings.at(silver=silver_version.path, gold=path))

    def totals(self) -> DataFrame:
        """Return the record counts by type for each stored layer of the completed run."""
        silver_df = self.silver.read(label=self.run_id)
        gold_df = self.gold.read(label=self.run_id)
        return totals_by_type(self._bronze_records(), silver_df, gold_df)

    def _has_landed(self) -> bool:
        return files.exists(self.spark, self._landed_marker)

    def _bronze_records(self) -> DataFrame:
        return read_bronze(self.spark, self.settings, missing_ok=self._has_landed())
