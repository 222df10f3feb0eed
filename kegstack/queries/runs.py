"""End-to-end pipeline runs. Each query returns the data it wrote."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.times import time_literal
from kegstack.operators.raw_records import extract_records
from kegstack.operators.snapshots import get_snapshot_range
from kegstack.plans.archive import archive_bronze, summarise_archive
from kegstack.plans.backfill import backfill
from kegstack.plans.gated import run_with_quality_gates
from kegstack.plans.landing import land_responses
from kegstack.plans.transform import (
    build_layers,
    run_from_responses,
    run_silver,
    run_transform,
)
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import (
    api_responses,
    brewery_records,
    create_scratch_layers,
    restore_layers,
)
from kegstack.settings import CurationSettings, Layers, RunSettings
from kegstack.sources import files
from kegstack.sources.bronze import read_lines
from kegstack.sources.gold import read_gold
from kegstack.sources.scratch import materialise
from kegstack.sources.silver import read_silver


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land successful API responses in bronze as one JSON snapshot per run.

    Downstream layers can be rebuilt from these snapshots, so nothing is cleaned or deduplicated.
    Returns the curated fields of each record with its ``snapshot_name``.
    """
    bronze_path = create_scratch_layers(spark).bronze
    land_responses(api_responses(spark, data_dir), bronze_path)
    records_df = extract_records(
        read_lines(spark, bronze_path, missing_ok=True), keep=["file_name"]
    )
    return records_df.withColumnRenamed("file_name", "snapshot_name")


LAND_SNAPSHOTS_SQL = f"""
SELECT 'bronze_layer_breweries_' || strftime(run_at, '%Y%m%d%H%M%S') || '.json' AS snapshot_name,
       {sql.RECORD_FIELDS}
FROM (SELECT run_at, unnest(records) AS record FROM {sql.FIRST_SUCCESSFUL_ATTEMPTS})
"""


def fetch_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline from API responses through bronze and silver to gold.

    Returns the gold table: the ``count`` of landed records per type and city.
    """
    layers = create_scratch_layers(spark)
    run_from_responses(
        api_responses(spark, data_dir), RunSettings(layers), missing_ok=True
    )
    return read_gold(spark, layers.gold)


FETCH_TO_GOLD_RUN_SQL = f"""
SELECT type, city, count(*) AS count FROM ({LAND_SNAPSHOTS_SQL}) WHERE city IS NOT NULL GROUP BY ALL
"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from all JSON snapshots, partitioned by city.

    Returns the silver table, one row per record with a city. An empty city reads back as null.
    """
    layers = restore_layers(spark, data_dir)
    run_silver(RunSettings(layers), spark, missing_ok=True)
    return read_silver(spark, layers.silver)


BRONZE_TO_SILVER_SQL = f"""
SELECT name, type, state, nullif(city, '') AS city
FROM {sql.SNAPSHOT_RECORDS} AS records WHERE records.city IS NOT NULL
"""


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from all JSON snapshots, failing if no snapshots exist.

    Returns the gold table: the ``count`` of records per type and city.
    """
    layers = restore_layers(spark, data_dir)
    run_transform(RunSettings(layers), spark)
    return read_gold(spark, layers.gold)


BRONZE_TO_GOLD_SQL = f"""
SELECT type, city, count(*) AS count FROM {sql.SNAPSHOT_RECORDS} WHERE city IS NOT NULL GROUP BY ALL
"""


def configured_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform by state, with fallbacks for two fields that the API renamed.

    Without the fallbacks, entire snapshots would have a null type or be dropped for a null city.
    Returns the gold table: the ``count`` of records per type and state.
    """
    paths = astuple(restore_layers(spark, data_dir))
    layers = Layers(*(files.qualify_path(spark, path) for path in paths))
    curation = CurationSettings(
        field_sources={"type": ["type", "category"], "city": ["city", "locality"]},
        location="state",
    )
    storage_options = {"io.file.buffer.size": "131072"}
    settings = RunSettings(layers, curation, "breweries-by-state", storage_options)
    run_transform(settings, spark, missing_ok=True)
    return read_gold(spark, layers.gold, curation.location)


CONFIGURED_RUN_SQL = f"""
SELECT coalesce(type, record ->> 'category') AS type, state, count(*) AS count
FROM {sql.SNAPSHOT_RECORDS} WHERE coalesce(city, record ->> 'locality') IS NOT NULL GROUP BY ALL
"""


def typed_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform, casting silver fields to numeric, boolean and timestamp types.

    Returns the silver table. Values that fail to cast become null and are counted in the row's
    ``failed_fields``. Casting does not affect gold.
    """
    layers = restore_layers(spark, data_dir)
    double_fields = dict.fromkeys(["latitude", "longitude", "rating"], "double")
    field_types = {
        "founded_year": "int",
        **double_fields,
        "tours": "boolean",
        "updated_at": "timestamp_ntz",
    }
    curation = CurationSettings(typed_fields={"id": "bigint", **field_types})
    run_transform(RunSettings(layers, curation), spark, missing_ok=True)
    silver_df = read_silver(spark, layers.silver, schema=curation.silver_schema)
    return silver_df.select(
        "id", "name", "type", "state", "city", *field_types, "failed_fields"
    )


TYPED_SILVER_RUN_SQL = f"""
WITH sent AS (
    SELECT *, json_extract_string(record, ['id', 'founded_year', 'latitude', 'longitude', 'rating',
                                           'tours', 'updated_at']) AS texts
    FROM {sql.SNAPSHOT_RECORDS} WHERE city IS NOT NULL)
SELECT {sql.plain_integer("texts[1]", "BIGINT")} AS id, name, type, state, nullif(city, '') AS city,
       {sql.plain_integer("texts[2]", "INT")} AS founded_year,
       {sql.plain_decimal("texts[3]")} AS latitude, {sql.plain_decimal("texts[4]")} AS longitude,
       {sql.plain_decimal("texts[5]")} AS rating,
       CASE trim(texts[6], ' ') WHEN 'true' THEN true WHEN 'false' THEN false END AS tours,
       {sql.utc_time("texts[7]")} AS updated_at,
       (list_count(texts) - list_count([id, founded_year, latitude, longitude, rating, tours::INT,
                                        year(updated_at)]))::INT AS failed_fields
FROM sent
"""


def full_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and gold from the combined snapshot files, loaded records and fetch log.

    Returns the gold table: the record count, snapshot count, and first and last snapshot
    timestamps per type and city.
    """
    settings = RunSettings(restore_layers(spark, data_dir))
    return backfill(
        brewery_records(spark, data_dir), api_responses(spark, data_dir), settings
    )


FULL_HISTORY_BACKFILL_SQL = f"""
SELECT type, city, count(*) AS count, count(DISTINCT snapshot_at) AS snapshots,
       min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
FROM (
    SELECT snapshot_at, type, city FROM brewery_records
    UNION ALL SELECT {sql.SNAPSHOT_TIME}, type, city FROM {sql.SNAPSHOT_RECORDS}
    UNION ALL SELECT run_at, record ->> 'type', record ->> 'city'
    FROM (SELECT run_at, unnest(records) AS record FROM {sql.FIRST_SUCCESSFUL_ATTEMPTS}))
WHERE city IS NOT NULL AND snapshot_at IS NOT NULL GROUP BY type, city
"""


def raw_parquet_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw records as Parquet and count the non-null fields in each archived record.

    The archive keeps the fields that silver drops, in a format that is cheap to query. Returns one
    row per archived record: its id, its curated fields and its ``field_count``.
    """
    bronze_path = restore_layers(spark, data_dir).bronze
    return summarise_archive(
        archive_bronze(spark, bronze_path, f"{bronze_path}_archive", missing_ok=True)
    )


RAW_PARQUET_COPY_SQL = f"""
SELECT record ->> 'id' AS id, name, type, city, state,
       len(list_filter(json_extract(record, '$.*'), lambda v: json_type(v) <> 'NULL'))::INT
           AS field_count
FROM {sql.SNAPSHOT_RECORDS}
"""


def daily_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold without the latest snapshot, then overwrite both with a full rerun.

    Returns the gold counts per type and city after each run, identified by ``run_no``.
    """
    records_df = brewery_records(spark, data_dir)
    layers = create_scratch_layers(spark)

    def read_gold_with_run_no(run_no: int) -> DataFrame:
        return read_gold(spark, layers.gold).select(F.lit(run_no).alias("run_no"), "*")

    _, latest_ts = get_snapshot_range(records_df)
    build_layers(
        records_df.filter(F.col("snapshot_at") < time_literal(latest_ts)),
        RunSettings(layers),
    )
    first_run_df = materialise(read_gold_with_run_no(1), "replaced-gold")
    build_layers(records_df, RunSettings(layers, mode="overwrite"))
    return first_run_df.union(read_gold_with_run_no(2))


DAILY_RERUN_SQL = f"""
SELECT 1 AS run_no, type, city, count(*) AS count
FROM {sql.RECORDS_WITH_CITY} WHERE snapshot_at < {sql.LATEST_SNAPSHOT_AT} GROUP BY type, city
UNION ALL
SELECT 2, type, city, count(*) FROM {sql.RECORDS_WITH_CITY} GROUP BY type, city
"""


def quality_gated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality gates to each snapshot, rejecting any that is empty or has no cities.

    Returns one row per snapshot, with its bronze and silver row counts, failed check (if any) and
    published gold total. A rejected snapshot is never published and does not block the others.
    """
    return run_with_quality_gates(spark, RunSettings(restore_layers(spark, data_dir)))


QUALITY_GATED_RUN_SQL = f"""
SELECT file_name, count(record) AS bronze_rows, count(city) AS silver_rows,
       CASE WHEN bronze_rows = 0 THEN 'bronze_not_empty'
            WHEN silver_rows = 0 THEN 'silver_not_empty' END AS failed_check,
       nullif(silver_rows, 0) AS published_count
FROM (SELECT DISTINCT file_name FROM {sql.SNAPSHOT_LINES})
LEFT JOIN {sql.SNAPSHOT_RECORDS} USING (file_name)
GROUP BY file_name
"""
