"""Incremental runs against a single data lake. Each query reports layer metrics after each step."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.json_text import record_count
from kegstack.functions.times import time_literal
from kegstack.operators.fetch_log import MAX_AUTOMATIC_ATTEMPTS, REQUEST_KEYS
from kegstack.plans.incremental import IncrementalLake
from kegstack.plans.landing import read_classified_attempts, list_landed_files
from kegstack.plans.run_gate import RunRejectedError
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import api_responses, create_scratch_layers, restore_layers
from kegstack.settings import RunSettings
from kegstack.sources import bronze
from kegstack.sources.scratch import materialise

_OUTCOMES = {
    "fetch_delivered": "fetch_failed",
    "bronze_not_empty": "empty",
    "silver_not_empty": "no_city",
    None: "published",
}
_RUN_LOG_SCHEMA = (
    "run_no int, file_name string, run_at timestamp_ntz, records bigint, city_records bigint, "
    "outcome string, silver_rows bigint, gold_total bigint"
)


def scheduled_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each snapshot file, then each API fetch, with quality gates enabled.

    A failed fetch, or a snapshot without records or cities, fails its run and leaves silver and
    gold unchanged. Returns one row per run: input counts, ``outcome`` and resulting layer totals.
    """
    layers = restore_layers(spark, data_dir)
    responses_df = api_responses(spark, data_dir)
    lake = IncrementalLake(spark, RunSettings(layers, gated=True))
    file_names = bronze.snapshot_names(spark, layers.bronze)
    runs = [(unquote(name), None, name) for name in sorted(file_names, key=unquote)]
    for (run_at,) in sorted(responses_df.select("run_at").distinct().collect()):
        runs.append(
            (None, run_at, responses_df.filter(F.col("run_at") == time_literal(run_at)))
        )

    run_log = []
    for run_no, (file_name, run_at, source) in enumerate(runs, 1):
        try:
            delivery = lake.run(source, add_to_foreign=True)
        except RunRejectedError as exc:
            delivery = exc.delivery
        run_summary = (
            delivery.records,
            delivery.city_records,
            _OUTCOMES[delivery.failed_check],
        )
        run_log.append(
            (
                run_no,
                file_name,
                run_at,
                *run_summary,
                lake.count_silver(),
                _gold_total(lake),
            )
        )
    return spark.createDataFrame(run_log, _RUN_LOG_SCHEMA)


SCHEDULED_RUN_LOG_SQL = f"""
WITH texts AS (
    SELECT file_name, records FROM {sql.SNAPSHOT_LINES}
    UNION ALL BY NAME SELECT run_at, records FROM {sql.FIRST_SUCCESSFUL_ATTEMPTS}
    UNION ALL BY NAME SELECT run_at FROM api_responses),
runs AS (
    SELECT file_name, run_at, count(records) AS sound,
           coalesce(sum(len(records)), 0)::BIGINT AS held,
           coalesce(sum({sql.CITY_RECORD_COUNT}), 0)::BIGINT AS city_records
    FROM texts GROUP BY file_name, run_at)
SELECT (row_number() OVER so_far)::INT AS run_no, file_name, run_at, held AS records, city_records,
       CASE WHEN run_at IS NOT NULL AND sound = 0 THEN 'fetch_failed' WHEN held = 0 THEN 'empty'
            WHEN city_records = 0 THEN 'no_city' ELSE 'published' END AS outcome,
       (sum(city_records) OVER so_far)::BIGINT AS silver_rows, silver_rows AS gold_total
FROM runs WINDOW so_far AS (ORDER BY file_name NULLS LAST, run_at)
"""


def refetched_pages_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and publish in three passes: first attempts, automatic retries and manual retries.

    A page that succeeds on retry is added to its run's existing snapshot and propagated to gold.
    Returns one row per pass and run: the landed and pending request counts, the bronze row count
    and the overall gold total.
    """
    layers = create_scratch_layers(spark)
    responses_df = api_responses(spark, data_dir)
    lake = IncrementalLake(spark, RunSettings(layers))
    automatic_pass_dfs = [
        responses_df.filter(F.col("try_no") <= limit)
        for limit in (1, MAX_AUTOMATIC_ATTEMPTS)
    ]
    progress_dfs = []
    for pass_no, attempts_df in enumerate([*automatic_pass_dfs, responses_df], 1):
        lake.run(attempts_df)
        gold_total = F.lit(_gold_total(lake)).cast("bigint").alias("gold_total")
        progress_df = _summarise_landing_progress(spark, layers.bronze).select(
            F.lit(pass_no).alias("pass_no"), "*"
        )
        progress_dfs.append(materialise(progress_df.select("*", gold_total), "pass"))
    return reduce(DataFrame.union, progress_dfs)


REFETCHED_PAGES_RUN_SQL = f"""
WITH requests AS (
    SELECT pass_no, run_at,
           first(log.records ORDER BY try_no, response_id) FILTER (log.records IS NOT NULL)
               AS records
    FROM {sql.ATTEMPTS} AS log JOIN (VALUES (1, 1), (2, 4), (3, NULL)) AS passes(pass_no, last_try)
    ON try_no <= coalesce(last_try, try_no) GROUP BY pass_no, run_at, page_no)
SELECT pass_no, run_at, count(records) AS landed_requests,
       count(*) - count(records) AS open_requests,
       coalesce(sum(len(records)), 0)::BIGINT AS bronze_rows,
       coalesce(sum(sum({sql.CITY_RECORD_COUNT})) OVER (PARTITION BY pass_no), 0)::BIGINT AS gold_total
FROM requests GROUP BY pass_no, run_at
"""


def _gold_total(lake: IncrementalLake) -> int:
    return lake.gold().agg(F.sum("count")).first()[0] or 0


def _summarise_landing_progress(spark: SparkSession, folder: str) -> DataFrame:
    progress_df = (
        read_classified_attempts(spark, folder)
        .groupBy(*REQUEST_KEYS)
        .agg(F.bool_or("is_good").alias("is_landed"))
        .select("run_at", "is_landed", F.lit(0).alias("records"))
    )
    records_per_line = record_count(F.col("line_text"))
    for run_at, entries in list_landed_files(spark, folder).items():
        lines_df = bronze.read_entries(spark, folder, entries)
        progress_df = progress_df.union(
            lines_df.select(time_literal(run_at), F.lit(None), records_per_line)
        )
    return progress_df.groupBy("run_at").agg(
        F.count_if("is_landed").alias("landed_requests"),
        F.count_if(~F.col("is_landed")).alias("open_requests"),
        F.sum("records").alias("bronze_rows"),
    )
