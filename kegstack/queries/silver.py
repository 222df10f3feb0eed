"""Silver layer queries: record cleaning, partitioning by location and table maintenance."""

from collections.abc import Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.times import time_literal
from kegstack.operators.cleaning import (
    CONVERSIONS,
    convert_types,
    curate,
    drop_null_cities,
)
from kegstack.operators.counts import count_by_type
from kegstack.operators.joins import join_null_safe
from kegstack.operators.raw_records import (
    AddedField,
    extract_records,
    extract_with_added_fields,
)
from kegstack.operators.snapshots import get_snapshot_range
from kegstack.plans.silver_upkeep import (
    append_snapshots,
    append_with_schema_evolution,
    compact,
    expire_snapshots,
    read_evolved_schema,
    write_by_snapshot,
)
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records, restore_layers
from kegstack.sources.bronze import read_entries, snapshot_names
from kegstack.sources.scratch import cached, make_scratch_path, materialise
from kegstack.sources.silver import (
    DATED_SILVER_SCHEMA,
    get_partition_stats,
    read_locations,
    read_silver,
    replace_partitions,
    write_silver,
)
from kegstack.sources.tables import store_table
from kegstack.sources.versions import VersionedTable

DEFAULT_CITIES = ("Quellmoor", "São Brevim/Norte", "0123", "Nowhere Vale")
RETENTION = timedelta(hours=168)

# Fields that the API introduced in the latest snapshot file.
NEW_FIELDS = (
    AddedField("taps", ("taps",), "bigint"),
    AddedField("tags", ("tags",), "array<string>"),
    AddedField("depot_city", ("depot", "city"), "string"),
)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four curated columns from records with a city, leaving values unchanged.

    Returns one row per record, including duplicates. Only records with a null city are dropped.
    """
    return curate(brewery_records(spark, data_dir))


SILVER_CLEAN_SQL = f"SELECT name, type, city, state FROM {sql.RECORDS_WITH_CITY}"


def silver_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim the curated columns, dropping records with a null or blank city."""
    return curate(brewery_records(spark, data_dir), standardise=True)


SILVER_STANDARDISED_SQL = f"""
SELECT {sql.standardised("name")} AS name, {sql.standardised("type")} AS type,
       {sql.standardised("city")} AS city, {sql.standardised("state")} AS state
FROM brewery_records WHERE trim(city, ' ') <> ''
"""


def silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the coordinates, founding year and update timestamp; invalid values become null.

    Returns one row per record with a city. ``failed_fields`` counts the row's failed casts.
    """
    records_df = drop_null_cities(brewery_records(spark, data_dir))
    return convert_types(records_df.select("record_id", "city", *CONVERSIONS))


SILVER_TYPED_SQL = f"""
WITH converted AS (
    SELECT *, {sql.plain_decimal("latitude")} AS lat, {sql.plain_decimal("longitude")} AS lon,
           {sql.plain_integer("founded_year", "INT")} AS founded,
           {sql.utc_time("updated_at")} AS updated
    FROM {sql.RECORDS_WITH_CITY})
SELECT record_id, city, lat AS latitude, lon AS longitude, founded AS founded_year,
       updated AS updated_at,
       (c.latitude IS NOT NULL AND lat IS NULL)::INT
       + (c.longitude IS NOT NULL AND lon IS NULL)::INT
       + (c.founded_year IS NOT NULL AND founded IS NULL)::INT
       + (c.updated_at IS NOT NULL AND updated IS NULL)::INT AS failed_fields
FROM converted AS c
"""


def silver_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history partitioned by city and report row and file counts per partition.

    Returns one row per city. ``row_share``, its fraction of all rows, indicates partition skew.
    """
    path = make_scratch_path(spark, "silver")
    write_silver(curate(brewery_records(spark, data_dir)), path)
    stats_df = materialise(get_partition_stats(read_silver(spark, path)), "layout")
    row_share = F.col("row_count") / stats_df.agg(F.sum("row_count")).scalar()
    return stats_df.select(
        "city", "row_count", row_share.alias("row_share"), "file_count"
    )


CITY_PARTITION_ROWS_SQL = f"""
SELECT nullif(city, '') AS city, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS row_share
FROM {sql.RECORDS_WITH_CITY} AS kept GROUP BY kept.city
"""


def silver_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by state instead of city, and read it back.

    This creates far fewer partitions. A city is still required; a missing or empty state is null.
    """
    path = make_scratch_path(spark, "silver")
    write_silver(curate(brewery_records(spark, data_dir)), path, location="state")
    return read_silver(spark, path, location="state")


SILVER_BY_STATE_SQL = (
    f"SELECT name, type, city, nullif(state, '') AS state FROM {sql.RECORDS_WITH_CITY}"
)


def silver_city_lookup(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = DEFAULT_CITIES
) -> DataFrame:
    """Write silver, then read only the partitions for the given cities.

    City names must match exactly. A city with no rows does not raise an error.
    """
    path = make_scratch_path(spark, "silver")
    write_silver(curate(brewery_records(spark, data_dir)), path)
    return read_locations(spark, path, cities)


SILVER_CITY_LOOKUP_SQL = f"""
SELECT name, type, state, city FROM brewery_records WHERE city IN {DEFAULT_CITIES}
"""


def silver_append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest snapshot to silver, retry the idempotent append and count the stored rows.

    Appending lets a daily run process one snapshot instead of the full history. Returns one row
    per snapshot and city.
    """
    records_df = brewery_records(spark, data_dir)
    path = make_scratch_path(spark, "silver")
    curated_df = curate(records_df, keep=["snapshot_at"])
    _, latest_ts = get_snapshot_range(records_df)
    is_latest = F.col("snapshot_at") == time_literal(latest_ts)
    history_df = curated_df.filter(~is_latest)
    latest_df = curated_df.filter(is_latest)
    for batch_df in (history_df, latest_df, latest_df):
        append_snapshots(batch_df, path)
    silver_df = read_silver(spark, path, schema=DATED_SILVER_SCHEMA)
    return silver_df.groupBy("snapshot_at", "city").agg(F.count("*").alias("row_count"))


SILVER_APPEND_SNAPSHOT_SQL = f"""
SELECT snapshot_at, nullif(city, '') AS city, count(*) AS row_count
FROM {sql.RECORDS_WITH_CITY} GROUP BY ALL
"""


def silver_replace_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest snapshot to silver, then overwrite only the city partitions in the latest.

    If the latest snapshot is incomplete, cities missing from it keep their existing rows. Returns
    all stored rows with their ``snapshot_at``.
    """
    records_df = brewery_records(spark, data_dir)
    path = make_scratch_path(spark, "silver")
    curated_df = curate(records_df, keep=["snapshot_at"])
    earliest_ts, latest_ts = get_snapshot_range(records_df)
    write_silver(
        curated_df.filter(F.col("snapshot_at") == time_literal(earliest_ts)), path
    )
    replace_partitions(
        curated_df.filter(F.col("snapshot_at") == time_literal(latest_ts)), path
    )
    silver_df = read_silver(spark, path, schema=DATED_SILVER_SCHEMA)
    return silver_df.select("name", "type", "state", "city", "snapshot_at")


SILVER_REPLACE_CITIES_SQL = f"""
SELECT name, type, state, nullif(city, '') AS city, snapshot_at FROM {sql.RECORDS_WITH_CITY} AS kept
WHERE snapshot_at IN ({sql.LATEST_SNAPSHOT_AT}, (SELECT min(snapshot_at) FROM brewery_records))
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY kept.city)
"""


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-snapshot files in each silver state partition and report partition stats.

    Daily appends create many small files, which slow down reads. Returns one row per state, with
    its row, snapshot and distinct name counts and its file count before and after compaction.
    """
    curated_df = curate(brewery_records(spark, data_dir), keep=["snapshot_at"])
    table = VersionedTable(
        spark, make_scratch_path(spark, "silver"), DATED_SILVER_SCHEMA
    )
    table.publish_with(
        lambda path: write_by_snapshot(curated_df, path, "state"), "daily"
    )
    stats_before_df = compact(table, "state").select(
        "state", F.col("file_count").alias("files_before")
    )
    stats_after_df = (
        table.read()
        .groupBy("state")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("snapshot_at").alias("snapshots"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_distinct("_metadata.file_name").alias("files_after"),
        )
    )
    return join_null_safe(stats_after_df, stats_before_df, ["state"]).select(
        "state",
        "row_count",
        "snapshots",
        "distinct_names",
        "files_before",
        "files_after",
    )


STATE_PARTITION_ROWS_SQL = f"""
SELECT nullif(state, '') AS state, count(*) AS row_count,
       count(DISTINCT snapshot_at) AS snapshots, count(DISTINCT name) AS distinct_names
FROM {sql.RECORDS_WITH_CITY} GROUP BY ALL
"""


def silver_expiry(
    spark: SparkSession, data_dir: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Expire silver snapshots outside the retention period, which defaults to one week.

    Gold retains the counts for all snapshots. Returns one row per snapshot, type and city in gold,
    with the number of rows and distinct names remaining in silver.
    """
    records_df = brewery_records(spark, data_dir)
    curated_df = curate(records_df, keep=["snapshot_at"])
    group_keys = ["snapshot_at", "type", "city"]
    table = VersionedTable(
        spark, make_scratch_path(spark, "silver"), DATED_SILVER_SCHEMA
    )
    table.publish_with(lambda path: write_silver(curated_df, path), "history")
    gold_df = store_table(
        count_by_type(curated_df, per=["snapshot_at"]), make_scratch_path(spark, "gold")
    )
    if latest_ts := get_snapshot_range(records_df)[1]:
        expire_snapshots(table, gold_df, before=latest_ts - retention)
    # Null cities were dropped before writing, so any null read back was an empty string.
    retained_df = table.read().fillna({"city": ""}).select(*group_keys, "name")
    return (
        gold_df.unionByName(retained_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("count"),
            F.count_if(F.isnull("count")).alias("silver_rows"),
            F.count_distinct("name").alias("distinct_names"),
        )
    )


SILVER_EXPIRY_SQL = f"""
SELECT snapshot_at, type, city, count(*) AS count, count(*) FILTER (is_kept) AS silver_rows,
       count(DISTINCT name) FILTER (is_kept) AS distinct_names
FROM (SELECT *, snapshot_at >= {sql.LATEST_SNAPSHOT_AT} - INTERVAL 168 HOUR AS is_kept FROM {sql.RECORDS_WITH_CITY})
GROUP BY ALL
"""


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest snapshot file to silver with three new columns, without rewriting files.

    Returns the full table with the evolved schema. The new columns are null in earlier rows, and
    the ``tags`` array is returned as a comma-separated string.
    """
    bronze_path = restore_layers(spark, data_dir).bronze
    silver_path = make_scratch_path(spark, "silver")
    file_names = sorted(snapshot_names(spark, bronze_path), key=unquote)
    history_df, latest_df = (
        read_entries(spark, bronze_path, batch)
        for batch in (file_names[:-1], file_names[-1:])
    )
    write_silver(
        drop_null_cities(extract_records(history_df, keep=["file_name"])), silver_path
    )
    with cached(
        drop_null_cities(
            extract_with_added_fields(latest_df, NEW_FIELDS, ["file_name"])
        )
    ) as new_df:
        append_with_schema_evolution(new_df, silver_path, key="file_name")
    silver_df = read_silver(
        spark, silver_path, schema=read_evolved_schema(spark, silver_path)
    )
    return silver_df.withColumn("tags", F.array_join("tags", ",")).select(
        "file_name", "name", "type", "state", "city", "taps", "tags", "depot_city"
    )


SILVER_SCHEMA_EVOLUTION_SQL = f"""
WITH sent AS (
    SELECT *, if(file_name = (SELECT max(file_name) FROM {sql.SNAPSHOT_LINES}), record, NULL) AS new
    FROM {sql.SNAPSHOT_RECORDS} WHERE city IS NOT NULL)
SELECT file_name, name, type, state, nullif(city, '') AS city,
       {sql.plain_integer("(new -> 'taps')::VARCHAR", "BIGINT")} AS taps,
       CASE WHEN json_type(new, '$.tags') = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(new, '$.tags[*]'))
            THEN coalesce(array_to_string(new ->> '$.tags[*]', ','), '') END AS tags,
       CASE WHEN json_type(new, '$.depot.city') = 'VARCHAR' THEN new ->> '$.depot.city' END
           AS depot_city
FROM sent
"""
