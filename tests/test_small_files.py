"""Tests for writing and counting silver tables with many small city partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kegstack.plans.incremental import IncrementalLake
from kegstack.session import session_options
from kegstack.settings import RunSettings
from kegstack.sources import small_files
from kegstack.sources.silver import SILVER_SCHEMA, read_silver, write_silver
from tests.comparing import assert_rows
from tests.lake import write_snapshot, snapshot_name

CITIES = [
    None,
    "",
    " ",
    "0123",
    "a",
    "A",
    "a/b: c=d%20 '[*]'",
    "..",
    "Zürich",
    "東京",
    "x\ny",
]


def list_partition_dirs(table_path: Path) -> set[str]:
    return {
        entry.name for entry in table_path.iterdir() if not entry.name.startswith(".")
    }


def get_files_discovered_count(spark) -> int:
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def test_arrow_writer_matches_spark_writer(spark, tmp_path, monkeypatch):
    rows = [(f"n{n}", None, city, "S") for n in range(7) for city in CITIES]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    arrow_path = tmp_path / "a"
    spark_path = tmp_path / "b"
    df.write.partitionBy("city").parquet(str(spark_path))
    monkeypatch.setattr(small_files, "_ROW_GROUP_BYTES", 1)
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_silver(df, str(arrow_path))

    assert list_partition_dirs(arrow_path) == list_partition_dirs(spark_path)
    assert list_partition_dirs(tmp_path) == {"a", "b"}
    assert all(
        "arrow" in pq.read_metadata(file).created_by
        for file in arrow_path.rglob("*.parquet")
    )
    assert_rows(
        read_silver(spark, str(arrow_path)),
        read_silver(spark, str(spark_path)).collect(),
    )
    assert small_files.count_rows(spark, str(tmp_path), ["a", "b"]) == 2 * len(rows)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(9).select("id", F.when(F.col("id") == 8, "x" * 300).alias("city"))
    with pytest.raises(Exception, match="too long"):
        write_silver(df, str(tmp_path / "silver"))
    assert list_partition_dirs(tmp_path) == set()


def test_count_silver_reflects_storage_without_building_file_index(spark, layers):
    lake = IncrementalLake(spark, RunSettings(layers, gated=True))
    baseline = get_files_discovered_count(spark)
    assert lake.count_silver() == 0
    for run in (1, 2):
        write_snapshot(layers.bronze, str(run), [{"city": f"c{n}"} for n in range(100)])
        lake.run(snapshot_name(str(run)))
        assert lake.count_silver() == 100 * run
    assert get_files_discovered_count(spark) - baseline < 100

    next(Path(layers.silver).glob("v000001-*/city=c7/*.parquet")).unlink()
    assert lake.count_silver() == lake.silver().count() == 199
