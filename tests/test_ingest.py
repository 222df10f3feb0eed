"""Tests for splitting JSON array snapshots into lines. Records and malformed files are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from kegstack.plans.ingest import IngestionResult, ingest_snapshots, split_array
from kegstack.session import session_options
from kegstack.sources.bronze import read_lines
from tests.comparing import assert_rows, get_physical_plan
from tests.lake import write_file, snapshot_name, get_file_mtimes

RECORDS = [
    *(
        {"id": n, "name": 'São }, {"id": "\\', "depot": {"id": n}, "tags": [{}]}
        for n in range(300)
    ),
    {"city": "begins with another field"},
    {},
]


@pytest.mark.parametrize("style", [{}, {"separators": (",", ":")}, {"indent": 2}])
def test_array_is_split_across_tasks_without_shuffle(spark, tmp_path, style):
    path = write_file(
        tmp_path, "dump.json", json.dumps(RECORDS, ensure_ascii=False, **style) + "\n"
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        lines = split_array(spark, str(path))
        rows = lines.select("line_text", F.spark_partition_id()).collect()

    records = [record for text, _ in rows for record in json.loads(text)]
    assert sorted(records, key=str) == sorted(RECORDS, key=str)
    assert len({partition_id for _, partition_id in rows}) > 15
    assert "Exchange" not in get_physical_plan(lines)


@pytest.mark.parametrize(
    "ending",
    ["", ",]", "]]", '], {"id": 3}', '], {"id": 3}]', '], {"id"', ', {"id"[{"id": 3}]'],
)
def test_malformed_array_is_not_split(spark, tmp_path, ending):
    path = write_file(tmp_path, "dump.json", '[{"id": 1}, {"id": 2}' + ending)
    assert split_array(spark, str(path)) is None


def test_file_ingestion_is_atomic_and_idempotent(spark, layers, tmp_path):
    nested = '[{"id": 1, "beers": [{"id": 7}, {"id": 8}]}, {"id": 2}]'
    texts = ['[{"id": 1.50}, {"id": 1e400}]', nested, "[]", '[{"id": 1}, {"id": 2', ""]
    source = str(tmp_path / "dumps")
    names = [snapshot_name(timestamp) for timestamp in "12345"]
    for name, text in zip(names, texts):
        write_file(source, name, text)

    assert ingest_snapshots(spark, source, layers.bronze) == IngestionResult(
        names[:3], names[3:]
    )
    split_lines = [(names[0], '[{"id": 1.50}]'), (names[0], '[{"id": 1e400}]')]
    assert_rows(
        read_lines(spark, layers.bronze),
        [*split_lines, (names[1], nested), (names[2], "[]")],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest_snapshots(spark, source, layers.bronze) == IngestionResult(
        [], names[3:]
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
