"""Queries on source API reliability, based on the fetch log."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.operators.fetch_log import (
    classify_attempts,
    get_pending_requests,
    summarise_retries,
    compute_run_completeness,
)
from kegstack.plans.alerting import alert_on_failed_fetches
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import api_responses, create_scratch_layers


def fetch_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each run in which a request still failed after three retries.

    Returns one row per affected run, with counts of total, failed and manually recovered requests,
    and the time of the last failed automatic attempt.
    """
    return alert_on_failed_fetches(
        api_responses(spark, data_dir), create_scratch_layers(spark).alerts
    )


FETCH_FAILURE_ALERTS_SQL = f"""
WITH requests AS (
    SELECT run_at, count(records) FILTER (try_no <= 4) = 0 AS failed,
           count(records) FILTER (try_no > 4) > 0 AS good_later,
           max(fetched_at) FILTER (try_no <= 4) AS last_at
    FROM {sql.ATTEMPTS} GROUP BY run_at, page_no)
SELECT run_at, count(*) AS requests, count(*) FILTER (failed) AS failed_requests,
       count(*) FILTER (failed AND good_later) AS recovered_requests,
       bool_and(failed) AS all_failed, max(last_at) FILTER (failed) AS last_failed_at
FROM requests GROUP BY run_at HAVING bool_or(failed)
"""


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes and response times by attempt, to show whether retries are effective.

    Returns one row per run, attempt number and ``outcome``, which is 'no_response', 'http_error',
    'bad_body', 'empty' or 'ok'.
    """
    return summarise_retries(api_responses(spark, data_dir))


FETCH_RETRY_SUMMARY_SQL = f"""
SELECT run_at, try_no,
       CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code <> 200 THEN 'http_error'
            WHEN log.records IS NULL THEN 'bad_body' WHEN len(log.records) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       count(*) AS tries, coalesce(sum(len(log.records)), 0)::BIGINT AS records,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM {sql.ATTEMPTS} AS log GROUP BY ALL
"""


def unlanded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that cannot be landed in bronze and need refetching, with their last status."""
    return get_pending_requests(classify_attempts(api_responses(spark, data_dir)))


UNLANDED_REQUESTS_SQL = f"""
SELECT run_at, page_no, last(status_code ORDER BY try_no, response_id) AS last_status,
       count(*) AS tries
FROM {sql.ATTEMPTS} GROUP BY ALL HAVING count(records) = 0
"""


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and breweries fetched in each run, to detect partial snapshots.

    Returns one row per run, including runs that fetched nothing.
    """
    return compute_run_completeness(api_responses(spark, data_dir))


FETCH_COMPLETENESS_SQL = f"""
WITH ids AS (
    SELECT run_at, record ->> 'id' AS id, count(*) AS copies, count(DISTINCT page_no) AS pages
    FROM (SELECT run_at, page_no, unnest(records) AS record FROM {sql.FIRST_SUCCESSFUL_ATTEMPTS})
    GROUP BY ALL),
runs AS (
    SELECT run_at, count(DISTINCT page_no) AS requests,
           count(DISTINCT page_no) FILTER (records IS NOT NULL) AS landed_pages
    FROM {sql.ATTEMPTS} GROUP BY run_at)
SELECT run_at, requests, landed_pages, coalesce(sum(copies), 0)::BIGINT AS records,
       count(id) AS breweries, count(id) FILTER (pages > 1) AS on_several_pages,
       count(id) / nullif(max(count(id)) OVER earlier, 0) AS coverage
FROM runs LEFT JOIN ids USING (run_at) GROUP BY run_at, requests, landed_pages
WINDOW earlier AS (ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
