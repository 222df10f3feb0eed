"""Operators for the fetch log: one row per request attempt, where a request is one page of a run.

An attempt is successful if its status is 200 and its body is a JSON object or an array of objects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegstack.fields import text_schema
from kegstack.functions.json_text import parse_records, record_count
from kegstack.sources.scratch import materialise_lookup

HTTP_OK = 200
REQUEST_KEYS = ("run_at", "page_no")
ATTEMPT_ORDER = ("try_no", "response_id")

# The initial attempt plus three retries. Later attempts were triggered manually.
MAX_AUTOMATIC_ATTEMPTS = 4


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Return each attempt with an ``is_good`` success flag and without its response body."""
    return _with_success_flag(responses).select(
        *REQUEST_KEYS, *ATTEMPT_ORDER, "status_code", "is_good"
    )


def get_first_successful_attempts(
    attempts: DataFrame, order_by: Sequence[str] = ATTEMPT_ORDER
) -> DataFrame:
    """Return the ``order_by`` columns of each request's first success, given classified attempts."""
    earliest = (
        attempts.filter("is_good")
        .groupBy(*REQUEST_KEYS)
        .agg(F.min(F.struct(*order_by)).alias("first"))
    )
    return earliest.select("first.*")


def get_pending_requests(attempts: DataFrame) -> DataFrame:
    """Return ``last_status`` and ``tries`` for requests whose classified attempts all failed."""
    return (
        attempts.groupBy(*REQUEST_KEYS)
        .agg(
            F.max(F.struct(*ATTEMPT_ORDER, "status_code"))["status_code"].alias(
                "last_status"
            ),
            F.count("*").alias("tries"),
            F.bool_or("is_good").alias("is_answered"),
        )
        .filter(~F.col("is_answered"))
        .drop("is_answered")
    )


def get_fetched_pages(
    responses: DataFrame, selected_attempts: DataFrame | None = None
) -> DataFrame:
    """Return ``run_at`` and ``body`` for ``selected_attempts`` (default: first success per request).

    Nearly all HTTP 200 responses are selected, so this anti-joins on the few excluded ids. As long
    as those are small enough to broadcast, response bodies are never sorted or shuffled.
    """
    ok_responses = responses.filter(F.col("status_code") == HTTP_OK)
    if selected_attempts is None:
        selected_attempts = get_first_successful_attempts(
            classify_attempts(ok_responses)
        )
    excluded_ids = ok_responses.select("response_id").join(
        selected_attempts, "response_id", "anti"
    )
    pages = ok_responses.join(
        materialise_lookup(excluded_ids, "losing-tries"), "response_id", "anti"
    )
    return pages.select("run_at", "body")


def compute_run_completeness(responses: DataFrame) -> DataFrame:
    """Compute directory completeness per run from each request's first successful attempt.

    ``breweries`` counts distinct ids, and ``coverage`` divides it by the maximum over earlier runs.
    Ids counted in ``on_several_pages`` suggest that pagination shifted during the fetch.
    """
    ids = F.when(
        F.col("status_code") == HTTP_OK,
        parse_records(F.col("body"), text_schema(["id"])),
    )
    is_first_of_page = F.coalesce("position", F.lit(0)) == 0
    id_stats = (
        responses.withColumn("ids", ids)
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.min(F.when(F.isnotnull("ids"), F.struct(*ATTEMPT_ORDER, "ids")))[
                "ids"
            ].alias("ids")
        )
        .select(
            *REQUEST_KEYS,
            F.isnotnull("ids").alias("is_landed"),
            F.posexplode_outer("ids").alias("position", "record"),
        )
        .groupBy("run_at", "record.id")
        .agg(
            F.count_if(is_first_of_page).alias("requests"),
            F.count_if(is_first_of_page & F.col("is_landed")).alias("landed_pages"),
            F.count("position").alias("records"),
            (F.min("page_no") < F.max("page_no")).alias("is_spread"),
        )
    )
    # An unpartitioned window is safe here because its input has only one row per run.
    earlier_runs = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        id_stats.groupBy("run_at")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "landed_pages", "records")
            ),
            F.count("id").alias("breweries"),
            F.count_if(F.isnotnull("id") & F.col("is_spread")).alias(
                "on_several_pages"
            ),
        )
        .withColumn(
            "coverage", F.try_divide("breweries", F.max("breweries").over(earlier_runs))
        )
    )


def find_failed_runs(
    responses: DataFrame, max_automatic_attempts: int = MAX_AUTOMATIC_ATTEMPTS
) -> DataFrame:
    """Find runs in which at least one request exhausted its automatic attempts without success."""
    is_automatic = F.col("try_no") <= max_automatic_attempts
    requests = (
        _with_success_flag(responses)
        .groupBy("run_at", "page_no")
        .agg(
            (~F.bool_or(F.col("is_good") & is_automatic)).alias("failed"),
            F.bool_or("is_good").alias("delivered"),
            F.max(F.when(is_automatic, F.col("fetched_at"))).alias("last_tried_at"),
        )
    )
    failed = F.col("failed")
    return (
        requests.groupBy("run_at")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(failed).alias("failed_requests"),
            F.count_if(failed & F.col("delivered")).alias("recovered_requests"),
            F.bool_and(failed).alias("all_failed"),
            F.max(F.when(failed, F.col("last_tried_at"))).alias("last_failed_at"),
        )
        .filter(F.col("failed_requests") > 0)
    )


def summarise_retries(responses: DataFrame) -> DataFrame:
    """Aggregate attempts, record counts and response times by run, attempt number and outcome."""
    status = F.col("status_code")
    num_records = F.col("delivered")
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(num_records.isNull(), "bad_body")
        .when(num_records == 0, "empty")
        .otherwise("ok")
    )
    return (
        responses.withColumn("delivered", _response_record_count())
        .groupBy("run_at", "try_no", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("tries"),
            F.coalesce(F.sum(num_records), F.lit(0)).alias("records"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def count_failures_by_window(
    responses: DataFrame, duration: str = "5 minutes"
) -> DataFrame:
    """Count attempts, non-200 failures and retries per ``fetched_at`` window. Supports streaming."""
    has_failed = ~F.col("status_code").eqNullSafe(HTTP_OK)
    return (
        responses.groupBy(
            F.window("fetched_at", duration)["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("tries"),
            F.count_if(has_failed).alias("failed_tries"),
            F.count_if(F.col("try_no") > 1).alias("retries"),
        )
        .withColumn("all_failed", F.col("failed_tries") == F.col("tries"))
    )


def _response_record_count() -> Column:
    return F.when(F.col("status_code") == HTTP_OK, record_count(F.col("body")))


def _with_success_flag(responses: DataFrame) -> DataFrame:
    return responses.withColumn("is_good", _response_record_count().isNotNull())
