"""Tests for the silver storage layout and its maintenance jobs."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kegstack.functions.times import time_literal
from kegstack.operators.cleaning import curate
from kegstack.operators.raw_records import extract_records, extract_with_added_fields
from kegstack.plans import silver_upkeep
from kegstack.plans.silver_upkeep import (
    append_snapshots,
    append_with_schema_evolution,
    compact,
    expire_snapshots,
    read_evolved_schema,
    write_by_snapshot,
)
from kegstack.queries import silver as queries
from kegstack.session import session_options
from kegstack.sources import files
from kegstack.sources.silver import (
    DATED_SILVER_SCHEMA,
    get_partition_stats,
    read_locations,
    read_silver,
    replace_partitions,
    write_silver,
)
from kegstack.sources.versions import VersionedTable
from tests.awkward_tables import CITIES, RUNS
from tests.comparing import assert_matches_sql, assert_rows
from tests.lake import with_failing_column, get_file_mtimes


@pytest.fixture
def make_silver(make_records):
    """Return a factory that builds a dated silver DataFrame from (run index, city) pairs."""

    def make(*rows: tuple[int, str]):
        records = [
            {"snapshot_at": RUNS[run], "name": "a", "city": city} for run, city in rows
        ]
        return curate(make_records(records), keep=["snapshot_at"])

    return make


@pytest.fixture
def skewed_rows(spark):
    """Return dated silver rows across 12 partitions, with a third of the rows in one city."""
    return spark.range(60_000, numPartitions=12).selectExpr(
        "sha1(string(id)) AS name",
        "'micro' AS type",
        "if(id % 3 = 0, 'hot', string(id % 20)) AS city",
        "'Orb' AS state",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(id % 7 DIV 4) AS snapshot_at",
    )


def read_run_city_pairs(spark, path):
    rows = read_silver(spark, path, schema=DATED_SILVER_SCHEMA).collect()
    return [(RUNS.index(row.snapshot_at), row.city) for row in rows]


def count_files_by_city(silver_df):
    return {
        row.city: row.file_count for row in get_partition_stats(silver_df).collect()
    }


def test_numeric_city_partition_values_are_read_as_strings(spark, make_silver, layers):
    write_silver(make_silver((0, "0123"), (0, "7")), layers.silver)
    assert_rows(read_run_city_pairs(spark, layers.silver), [(0, "0123"), (0, "7")])


def test_reading_non_ascii_cities_requires_utf8_locale(
    spark, make_silver, layers, monkeypatch
):
    write_silver(make_silver((0, "São Brevim")), layers.silver)
    monkeypatch.setattr(files, "_file_name_encoding", lambda spark: "US-ASCII")
    with pytest.raises(OSError, match="UTF-8 locale"):
        read_silver(spark, layers.silver)


def test_save_modes(spark, make_silver, layers):
    write_silver(make_silver((0, "A"), (0, "B")), layers.silver)
    new_df = make_silver((1, "A"))

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_silver(new_df, layers.silver)
    write_silver(new_df, layers.silver, mode="append")
    assert_rows(
        read_run_city_pairs(spark, layers.silver), [(0, "A"), (0, "B"), (1, "A")]
    )
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_silver(new_df, layers.silver, mode="overwrite")
    assert_rows(read_run_city_pairs(spark, layers.silver), [(1, "A")])


def test_write_splits_only_skewed_partitions_into_multiple_files(
    spark, skewed_rows, layers
):
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}
    ):
        with session_options(spark, {"spark.sql.shuffle.partitions": "500"}):
            write_silver(skewed_rows, layers.silver)

    file_counts = count_files_by_city(read_silver(spark, layers.silver))
    assert file_counts.pop("hot") > 1
    assert set(file_counts.values()) == {1}


def test_lookup_returns_requested_cities_and_prunes_other_partitions(
    spark, make_silver, layers
):
    cities = [city for city in dict.fromkeys(CITIES) if city is not None]
    write_silver(make_silver(*((0, city) for city in cities)), layers.silver)

    result_df = read_locations(spark, layers.silver, [*cities, "Nowhere"])
    assert_rows(result_df.select("city"), [(city or None,) for city in cities])
    assert len(read_locations(spark, layers.silver, ["0123", "*"]).inputFiles()) == 2
    assert read_locations(spark, layers.silver, ["Nowhere"]).isEmpty()


def test_replace_partitions_overwrites_only_cities_in_input(spark, make_silver, layers):
    write_silver(make_silver((0, "A"), (0, "A"), (0, "B"), (0, "")), layers.silver)
    mtimes_before = get_file_mtimes(Path(layers.silver, "city=B"))
    for _ in range(2):
        replace_partitions(make_silver((1, "A"), (1, ""), (1, "C")), layers.silver)

    assert_rows(
        read_run_city_pairs(spark, layers.silver),
        [(1, "A"), (0, "B"), (1, None), (1, "C")],
    )
    assert get_file_mtimes(Path(layers.silver, "city=B")) == mtimes_before


def test_append_is_idempotent_and_preserves_existing_files(spark, make_silver, layers):
    assert append_snapshots(make_silver((0, "A")), layers.silver)
    before = get_file_mtimes(layers.silver, "part-*")
    overlapping_df = make_silver((0, "A"), (1, "A"), (1, "A"))

    assert append_snapshots(overlapping_df, layers.silver)
    after = get_file_mtimes(layers.silver, "part-*")
    assert not append_snapshots(overlapping_df, layers.silver)
    assert (
        before.items()
        < after.items()
        == get_file_mtimes(layers.silver, "part-*").items()
    )
    assert_rows(
        read_run_city_pairs(spark, layers.silver), [(0, "A"), (1, "A"), (1, "A")]
    )


def test_append_recovers_from_partial_write(spark, make_silver, layers, monkeypatch):
    all_rows = [(1, "A"), (1, "A"), (1, "A"), (1, ""), (1, ""), (1, "B")]

    def fail_after_partial_write(df, *args, **kwargs):
        write_silver(make_silver((1, "A"), (1, "")), *args, **kwargs)
        raise OSError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver_upkeep, "write_silver", fail_after_partial_write)
        append_snapshots(make_silver(*all_rows), layers.silver)
    append_snapshots(make_silver(*all_rows), layers.silver)

    assert_rows(
        read_run_city_pairs(spark, layers.silver),
        [(run, city or None) for run, city in all_rows],
    )


def test_append_skips_snapshots_written_by_another_job(spark, make_silver, layers):
    write_silver(make_silver((0, "A")), layers.silver)
    append_snapshots(make_silver((0, "A"), (1, "A")), layers.silver)
    assert_rows(read_run_city_pairs(spark, layers.silver), [(0, "A"), (1, "A")])


def test_failed_partition_overwrite_preserves_existing_rows(spark, make_silver, layers):
    write_silver(make_silver((0, "A")), layers.silver)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        replace_partitions(
            with_failing_column(make_silver((1, "A")), "name"), layers.silver
        )
    assert_rows(read_run_city_pairs(spark, layers.silver), [(0, "A")])


def test_append_logs_skipped_late_rows_for_loaded_snapshot(make_silver, layers, caplog):
    append_snapshots(make_silver((0, "A")), layers.silver)
    append_snapshots(make_silver((0, "B"), (0, "C"), (1, "A")), layers.silver)
    assert "skipped 2 rows" in caplog.text


def test_compaction_preserves_rows_and_previous_version_files(
    spark, skewed_rows, layers
):
    table = VersionedTable(spark, layers.silver, DATED_SILVER_SCHEMA)
    daily_version = table.publish_with(
        lambda path: write_by_snapshot(skewed_rows, path, rows_per_task=15_000), "daily"
    )
    mtimes_before = get_file_mtimes(daily_version.path)
    file_stats_df = (
        table.read().groupBy("_metadata.file_path").agg(F.count_distinct("snapshot_at"))
    )
    assert {snapshot_count for _, snapshot_count in file_stats_df.collect()} == {1}

    compact(table, target_bytes=200_000)

    before = count_files_by_city(table.read(1))
    after = count_files_by_city(table.read())
    assert 1 < after.pop("hot") <= before["hot"]
    assert set(after.values()) == {1}
    assert_rows(table.read(), table.read(1).collect())
    assert get_file_mtimes(daily_version.path) == mtimes_before


def test_append_adds_only_new_snapshots_after_compaction(spark, make_silver, layers):
    table = VersionedTable(spark, layers.silver, DATED_SILVER_SCHEMA)
    table.publish_with(lambda path: write_silver(make_silver((0, "A")), path), "first")
    append_snapshots(make_silver((1, "A")), table.find().path)
    compact(table)
    append_snapshots(make_silver((1, "A"), (2, "A")), table.find().path)

    assert_rows(
        read_run_city_pairs(spark, table.find().path), [(0, "A"), (1, "A"), (2, "A")]
    )
    assert count_files_by_city(table.read()) == {"A": 2}


def test_compaction_rewrites_only_small_files(spark, make_silver, layers):
    table = VersionedTable(spark, layers.silver, DATED_SILVER_SCHEMA)
    special_city = "São [1]/%20 +*"
    table.publish_with(
        lambda path: write_silver(make_silver((0, "A"), (0, special_city)), path),
        "first",
    )
    append_snapshots(make_silver((1, "A")), table.find().path)
    for _ in range(2):
        compact(table)

    current = table.find()
    assert current.number == 2
    assert [path.name for path in Path(current.path).glob("city=*")] == ["city=A"]
    append_snapshots(make_silver((0, "A"), (0, special_city)), current.path)
    assert_rows(
        read_run_city_pairs(spark, current.path),
        [(0, "A"), (1, "A"), (0, special_city)],
    )
    assert read_locations(spark, current.path, [special_city]).count() == 1
    superseded_names = {Path(path).name for path in table.superseded()}
    assert superseded_names == {"city=A", "_SUCCESS", "_PUBLISHED", "_loads"}
    assert table.superseded(keep=2) == []


def test_expires_only_snapshots_aggregated_in_gold(spark, make_silver, layers):
    table = VersionedTable(spark, layers.silver, DATED_SILVER_SCHEMA)
    silver_df = make_silver(
        (0, ""), (0, "Mixed"), (1, "Mixed"), (3, "Mixed"), (3, "New")
    )
    table.publish_with(lambda path: write_silver(silver_df, path), "first")
    counts_df = silver_df.groupBy("snapshot_at", "type", "city").count()
    gold_df = counts_df.filter(F.col("snapshot_at") != time_literal(RUNS[1]))

    assert expire_snapshots(table, gold_df, before=RUNS[3]) == [RUNS[0]]
    assert_rows(
        read_run_city_pairs(spark, table.find().path),
        [(1, "Mixed"), (3, "Mixed"), (3, "New")],
    )
    assert [path.name for path in Path(table.find().path).glob("city=*")] == [
        "city=Mixed"
    ]
    assert table.read(1).count() == 5
    mtimes_before = get_file_mtimes(layers.silver)
    assert expire_snapshots(table, gold_df, before=RUNS[3]) == []
    assert get_file_mtimes(layers.silver) == mtimes_before


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, make_table, layers
):
    def make_bronze_lines(file_name: str, *lines: str):
        rows = [
            {"line_id": 0, "file_name": file_name, "line_text": line} for line in lines
        ]
        return make_table("bronze_lines", rows)

    initial_df = extract_records(
        make_bronze_lines("old", '{"city":"7","taps":1}'), keep=["file_name"]
    )
    write_silver(initial_df, layers.silver)
    mtimes_before = get_file_mtimes(layers.silver, "part-*")
    new_lines_df = make_bronze_lines(
        "new",
        '{"city":"7","taps":2,"tags":["a","1"],"depot":{"city":"B"}}',
        '{"city":1.50,"taps":"2","tags":["a",1],"depot":{"city":7}}',
        '{"city":"7","taps":2.0,"tags":[],"depot":[{"city":"B"}]}',
        '{"city":"7","taps":9223372036854775808,"tags":"[]","depot":"{}"}',
    )
    new_df = extract_with_added_fields(
        new_lines_df, queries.NEW_FIELDS, keep=["file_name"]
    )
    assert [
        append_with_schema_evolution(new_df, layers.silver, "file_name")
        for _ in range(2)
    ] == [True, False]

    stored_df = read_silver(
        spark, layers.silver, schema=read_evolved_schema(spark, layers.silver)
    )
    null_rows = [(city, None, None, None) for city in ("7", "7", "1.50")]
    populated_rows = [("7", 2, ["a", "1"], "B"), ("7", None, [], None)]
    assert_rows(
        stored_df.select("city", "taps", "tags", "depot_city"),
        null_rows + populated_rows,
    )
    assert mtimes_before.items() <= get_file_mtimes(layers.silver).items()
    with pytest.raises(ValueError, match="taps is stored as bigint"):
        append_with_schema_evolution(
            new_df.withColumn("taps", F.lit("many")), layers.silver, "file_name"
        )


def test_city_partition_report(spark, data_dir):
    report_df = queries.silver_by_city(spark, data_dir)
    assert_matches_sql(
        report_df.drop("file_count"), queries.CITY_PARTITION_ROWS_SQL, data_dir
    )
    assert report_df.filter("file_count <> 1").isEmpty()


def test_compaction_report(spark, data_dir):
    report_df = queries.silver_compaction(spark, data_dir).cache()
    row_stats_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(row_stats_df, queries.STATE_PARTITION_ROWS_SQL, data_dir)
    assert report_df.filter("files_before < snapshots OR files_after <> 1").isEmpty()
    report_df.unpersist()
