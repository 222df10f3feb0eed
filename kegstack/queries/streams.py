"""Queries that replay a table through a streaming job in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.fields import CURATED_FIELDS
from kegstack.operators.snapshots import RECENCY_ORDER
from kegstack.queries import sql_parts as sql
from kegstack.queries.bronze import BRONZE_QUARANTINE_SQL
from kegstack.queries.gold import GOLD_TYPE_CITY_SQL
from kegstack.queries.inputs import api_responses, brewery_records
from kegstack.queries.runs import BRONZE_TO_SILVER_SQL
from kegstack.sources.silver import read_silver
from kegstack.sources.tables import SCHEMAS, read_parquet, read_table
from kegstack.streaming import jobs
from kegstack.streaming.replay import replay_files, replay_rows


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by streaming the bronze folder and appending each new snapshot exactly once.

    Returns the same rows as the batch job ``bronze_to_silver``.
    """
    lines_df = read_table(spark, data_dir, "bronze_lines")
    return read_silver(spark, replay_files(lines_df, jobs.append_to_silver))


STREAM_BRONZE_TO_SILVER_SQL = BRONZE_TO_SILVER_SQL


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each incoming snapshot line that does not parse as records, exactly once.

    Returns the same rows as the batch job ``bronze_quarantine``.
    """
    output_path = replay_rows(
        read_table(spark, data_dir, "bronze_lines"), jobs.append_to_quarantine
    )
    return read_parquet(spark, output_path, f"{SCHEMAS['bronze_lines']}, reason string")


STREAM_QUARANTINE_SQL = BRONZE_QUARANTINE_SQL


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold counts by type and city as records arrive.

    Returns the latest published version, which matches the batch query ``gold_type_city``.
    """
    records_df = brewery_records(spark, data_dir).select("type", "city")
    return jobs.live_gold_table(
        spark, replay_rows(records_df, jobs.maintain_gold)
    ).read()


STREAM_GOLD_COUNTS_SQL = GOLD_TYPE_CITY_SQL


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of curated records so that redelivered records are written only once.

    Returns the stored output, one row per ``record_id`` with a non-null city.
    """
    records_df = brewery_records(spark, data_dir).select(
        *RECENCY_ORDER, *CURATED_FIELDS
    )
    output_path = replay_rows(records_df, jobs.append_unique_records)
    return read_parquet(spark, output_path, jobs.UNIQUE_RECORDS_SCHEMA)


STREAM_DROP_REDELIVERIES_SQL = f"""
SELECT DISTINCT record_id, snapshot_at, name, type, city, state FROM {sql.RECORDS_WITH_CITY}
"""


def stream_current_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming brewery counts, counting each brewery under its latest type and city.

    Returns the latest published version, one row per type and city with a current brewery.
    """
    records_df = brewery_records(spark, data_dir).select(
        "brewery_id", *RECENCY_ORDER, "type", "city"
    )
    return jobs.current_gold_table(
        spark, replay_rows(records_df, jobs.maintain_current_gold)
    ).read()


STREAM_CURRENT_GOLD_SQL = f"""
SELECT type, city, count(*) AS breweries FROM {sql.CURRENT_RECORDS} WHERE city IS NOT NULL GROUP BY ALL
"""


def stream_fetch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fetch log into five-minute windows and flag those where every attempt failed.

    An attempt fails if its status is not 200. Returns the latest published version, one row per
    window with at least one attempt.
    """
    attempts_df = api_responses(spark, data_dir).select(
        "fetched_at", "try_no", "status_code"
    )
    return jobs.fetch_windows_table(
        spark, replay_rows(attempts_df, jobs.maintain_fetch_windows)
    ).read()


STREAM_FETCH_ALERTS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS tries,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed_tries,
       count(*) FILTER (try_no > 1) AS retries, failed_tries = tries AS all_failed
FROM api_responses GROUP BY window_start
"""
