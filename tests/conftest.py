"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from kegstack.session import open_session
from kegstack.settings import Layers
from kegstack.sources.tables import read_table
from tests.awkward_tables import RUNS, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so compilation costs more than execution.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = open_session("kegstack-tests", spark_options=options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def layers(tmp_path) -> Layers:
    return Layers.under(str(tmp_path / "lake"))


@pytest.fixture
def make_table(spark, tmp_path_factory) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds an input table from partial rows. Omitted values are null."""

    def make(name: str, rows: list[dict]) -> DataFrame:
        return read_table(
            spark, write_tables(tmp_path_factory.mktemp(name), {name: rows}), name
        )

    return make


@pytest.fixture
def make_records(make_table) -> Callable[[list[dict]], DataFrame]:
    """Return a record factory. Each row defaults to a distinct brewery in the first run."""

    def make(rows: list[dict]) -> DataFrame:
        defaults = {"snapshot_at": RUNS[0], "loaded_at": RUNS[0]}
        data = [
            {"record_id": i, "brewery_id": i, **defaults, **row}
            for i, row in enumerate(rows)
        ]
        return make_table("brewery_records", data)

    return make


@pytest.fixture
def make_responses(make_table) -> Callable[..., DataFrame]:
    """Return a response factory. Rows default to successful first attempts at distinct pages."""

    def make(rows: list[dict], **overrides) -> DataFrame:
        defaults = {
            "run_at": RUNS[0],
            "fetched_at": RUNS[0],
            "try_no": 1,
            "status_code": 200,
        } | overrides
        data = [
            {"response_id": i, "page_no": i, **defaults, **row}
            for i, row in enumerate(rows)
        ]
        return make_table("api_responses", data)

    return make
