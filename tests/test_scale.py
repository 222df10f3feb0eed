"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kegstack.operators import counts, history, monitoring
from kegstack.operators.cleaning import curate, drop_null_cities
from kegstack.operators.estimates import stratified_sample
from kegstack.operators.fetch_log import get_fetched_pages
from kegstack.operators.joins import except_all_chunked, with_group_aggregates
from kegstack.operators.raw_records import extract_records
from kegstack.operators.schema_discovery import infer_field_types
from kegstack.operators.snapshots import get_current_records
from kegstack.queries.inputs import brewery_records
from kegstack.session import session_options
from kegstack.sources import files, scratch
from kegstack.sources.silver import read_silver, write_silver
from kegstack.sources.tables import read_table
from tests.comparing import assert_rows, get_physical_plan

# Simulate a skewed table that is too large to broadcast using only a few megabytes of data.
LARGE_DATA_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def records(spark, sample_dir):
    return brewery_records(spark, sample_dir)


@pytest.fixture
def hot_records(spark):
    """Return skewed records in which a third of the rows share one brewery_id."""
    return spark.range(150_000, numPartitions=10).selectExpr(
        "id AS record_id",
        "if(id % 3 = 0, -1, id DIV 3) AS brewery_id",
        "TIMESTAMP_NTZ '2025-03-01' AS snapshot_at",
        *(f"string(id) AS {name}" for name in ("name", "type", "city", "state")),
    )


def test_gold_prunes_columns_and_shuffles_only_partial_counts(records):
    plan = get_physical_plan(counts.count_by_type(drop_null_cities(records)))
    assert "ReadSchema: struct<type:string,city:string>" in plan
    assert "PushedFilters: [IsNotNull(city)]" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_city_filter_prunes_silver_partitions(spark, make_records, layers):
    write_silver(curate(make_records([{"city": "A"}, {"city": "B"}])), layers.silver)
    plan = get_physical_plan(
        read_silver(spark, layers.silver).filter(F.col("city") == "A")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= A", plan)


def test_each_line_is_parsed_once(spark, sample_dir):
    lines = read_table(spark, sample_dir, "bronze_lines")
    plan = get_physical_plan(curate(extract_records(lines)))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert (
        get_physical_plan(infer_field_types(lines)).count("regexp_replace(line_text")
        == 1
    )


def test_latest_record_selection_uses_partial_aggregation(records):
    plan = get_physical_plan(get_current_records(records, ["city"]))
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "Window" not in plan


@pytest.mark.parametrize("operator", [history.validity_periods, history.change_feed])
def test_history_windows_share_one_shuffle(records, operator):
    assert get_physical_plan(operator(records)).count("Exchange hashpartitioning") == 2


def test_rankings_apply_group_limit_before_shuffle(records):
    sample = stratified_sample(records, "state", "record_id", size=20, seed=0)
    for ranking in (sample, counts.top_cities(records)):
        assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(ranking))


@pytest.mark.parametrize(
    "operator",
    [
        monitoring.repeated_ids,
        lambda df: with_group_aggregates(
            df, ["brewery_id"], F.count("*").alias("row_count")
        ),
    ],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, hot_records, operator, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    with session_options(spark, LARGE_DATA_OPTIONS):
        result = operator(hot_records)
        assert max(result.toArrow()["row_count"].to_pylist()) == 50_000
        assert "skew=true" in get_physical_plan(result)


def test_except_all_chunked_spreads_duplicates_across_partitions(spark):
    left_df = spark.range(3_000).selectExpr("if(id % 3 = 0, NULL, id % 500) AS value")
    right_df = spark.range(700).selectExpr("if(id % 100 = 0, NULL, id % 50) AS value")
    result = except_all_chunked(left_df, right_df, chunk=64)

    assert_rows(result, left_df.exceptAll(right_df).collect())
    rows_with_partition_id = result.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition_id if row.value is None}) > 1


def test_truncated_string_with_many_quotes_is_skipped_quickly(make_table):
    # This synthetic malformed line would take hours to scan if matching restarted at every quote.
    line = {
        "line_id": 1,
        "file_name": "a",
        "line_text": '{"name":"' + '\\"' * 1_000_000,
    }
    assert infer_field_types(make_table("bronze_lines", [line])).isEmpty()


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    def is_broadcast(row_count: int) -> bool:
        lookup = scratch.materialise_lookup(
            spark.range(row_count, numPartitions=1), "lookup"
        )
        return "Broadcast" in get_physical_plan(spark.range(10**9).join(lookup, "id"))

    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 20_000)
    with session_options(spark, LARGE_DATA_OPTIONS):
        assert is_broadcast(10)
        assert not is_broadcast(100_000)


def test_broadcast_limit_applies_to_uncompressed_lookup_size(spark):
    texts = F.array(F.struct(F.lit("x" * 3_000)))
    lookup = scratch.materialise_lookup(
        spark.range(50_000).select("id", texts.alias("texts")), "lookup"
    )
    with session_options(spark, LARGE_DATA_OPTIONS):
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**9).join(lookup, "id")
        )


def test_bronze_ingestion_does_not_sort_or_shuffle_response_bodies(spark, sample_dir):
    with session_options(spark, LARGE_DATA_OPTIONS):
        plan = get_physical_plan(
            get_fetched_pages(read_table(spark, sample_dir, "api_responses"))
        )
    assert "body" in plan and not re.search("Sort|Exchange hashpartitioning", plan)


def test_workspace_cleanup_deletes_only_its_own_tables(spark):
    with scratch.workspace(spark, "steps") as stage:
        staged = stage(spark.range(3))
        result, [path, *_] = scratch.materialise(staged, "result"), staged.inputFiles()
    assert result.count() == 3 and not files.exists(spark, path)


def test_materialise_writes_to_shared_checkpoint_directory(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 9, 2, 30),)], "at timestamp_ntz")
    staged = scratch.materialise(df, "rows")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in staged.inputFiles()
    )
    assert staged.collect() == df.collect()


def test_session_options_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), session_options(spark, LARGE_DATA_OPTIONS):
        raise OSError("the storage went away")
    assert spark.conf.getAll == original_conf
