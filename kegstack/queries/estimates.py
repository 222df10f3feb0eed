"""Approximate aggregations and sampling. The SQL provides the exact values for comparison."""

from pyspark.sql import DataFrame, SparkSession

from kegstack.functions.text import standardised
from kegstack.operators import estimates
from kegstack.operators.snapshots import get_current_records
from kegstack.queries import sql_parts as sql
from kegstack.queries.inputs import brewery_records
from kegstack.sources.scratch import make_scratch_path, materialise
from kegstack.sources.tables import store_table


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time distinct breweries per type and city from stored per-snapshot sketches.

    Distinct counts are not additive across snapshots, but sketches can be merged. The estimate is
    exact for small groups and has about 1% error for large ones.
    """
    sketches = estimates.build_brewery_sketches(brewery_records(spark, data_dir))
    return estimates.estimate_breweries(
        store_table(sketches, make_scratch_path(spark, "sketches"))
    )


DISTINCT_BREWERIES_SQL = f"""
SELECT type, city, count(DISTINCT snapshot_at) AS snapshots,
       count(DISTINCT brewery_id) AS approx_breweries
FROM {sql.RECORDS_WITH_CITY} WHERE brewery_id IS NOT NULL GROUP BY ALL
"""


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with at least 1% of the rows, which would skew a partitioned write.

    Returns one row per city, with ``approx_rows`` and ``total_rows``, the exact count of rows that
    have a city. Cities just below the threshold may appear as false positives.
    """
    return estimates.find_frequent_cities(brewery_records(spark, data_dir))


CITY_SIZES_SQL = f"SELECT city, count(*) FROM {sql.RECORDS_WITH_CITY} GROUP BY city"


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load latency per snapshot, to help schedule the transform.

    Returns one row per snapshot with three approximate percentiles and the exact maximum, in
    seconds.
    """
    return estimates.load_latency_percentiles(brewery_records(spark, data_dir))


SORTED_DELAYS_SQL = """
SELECT snapshot_at, list_sort(list((epoch_us(loaded_at) - epoch_us(snapshot_at)) / 1e6))
FROM brewery_records GROUP BY snapshot_at
"""


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of current breweries, stratified by state, for manual review.

    Returns ``size`` random breweries per standardised state, or all of them if a state has fewer.
    """
    current = get_current_records(
        brewery_records(spark, data_dir), ["name", "city", "state"]
    )
    population = materialise(
        current.withColumn("state", standardised("state")), "current"
    )
    return estimates.stratified_sample(
        population, "state", "brewery_id", size, seed
    ).select("state", "sample_no", "brewery_id", "name", "city", "stratum_size")


AUDIT_POPULATION_SQL = f"""
SELECT {sql.standardised("state")}, brewery_id, name, city FROM {sql.CURRENT_RECORDS}
"""
