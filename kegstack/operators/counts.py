"""Gold-layer aggregations: counts per type and location, and reports derived from them.

Each report pre-aggregates rows into counts, so a skewed city key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegstack.functions.aggregates import most_frequent, sum_if
from kegstack.functions.text import standardised_columns
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.snapshots import (
    get_current_records,
    filter_with_brewery_id,
    build_run_calendar,
)
from kegstack.sources.scratch import materialise

# Types with a dedicated column in the pivoted report.
MATRIX_TYPES = ("micro", "brewpub", "nano", "regional", "large")


def count_by_type(
    df: DataFrame, location_col: str = "city", per: Sequence[str] = ()
) -> DataFrame:
    """Return the row ``count`` grouped by type, location and any extra columns in ``per``.

    Strings are compared exactly, and null types form their own group.
    """
    return df.groupBy("type", location_col, *per).count()


def standardised_counts(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows by standardised ``keys`` as ``count_col``, excluding blank cities."""
    standardised_df = drop_null_cities(df.withColumns(standardised_columns(*keys)))
    return standardised_df.groupBy(*keys).agg(F.count("*").alias(count_col))


def count_records_and_breweries(records: DataFrame) -> DataFrame:
    """Count both records across all snapshots and current breweries, per type and city."""
    all_records = records.select("type", "city", F.lit(False).alias("is_current"))
    current_records = get_current_records(records, ["type", "city"]).select(
        "type", "city", F.lit(True)
    )
    return (
        drop_null_cities(all_records.union(current_records))
        .groupBy("type", "city")
        .agg(
            F.count_if(~F.col("is_current")).alias("record_count"),
            F.count_if("is_current").alias("breweries"),
        )
    )


def current_counts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count current ``breweries`` by standardised ``keys``, excluding those without a city."""
    return standardised_counts(get_current_records(records, keys), keys, "breweries")


def location_rollup(records: DataFrame) -> DataFrame:
    """Count current breweries per city, per state and overall, by type and across all types."""
    keys = ("state", "city", "type")
    levels = [("state", "city"), ("state",), ()]
    grouping_sets = [
        level + type_keys for level in levels for type_keys in [("type",), ()]
    ]
    level_name = F.when(F.grouping("city") == 0, "city").when(
        F.grouping("state") == 0, "state"
    )
    return (
        drop_null_cities(get_current_records(records, keys))
        .groupBy(*keys)
        .count()
        .groupingSets(grouping_sets, *keys)
        .agg(
            level_name.otherwise("all").alias("location_level"),
            (F.grouping("type") == 1).alias("all_types"),
            F.sum("count").alias("breweries"),
        )
        .select("location_level", "all_types", *keys, "breweries")
    )


def type_matrix(records: DataFrame, types: Sequence[str] = MATRIX_TYPES) -> DataFrame:
    """Pivot current brewery counts by type for each state and city, with the most frequent type."""
    brewery_type = F.col("type")
    return (
        current_counts(records, ("state", "city", "type"))
        .groupBy("state", "city")
        .agg(
            *(sum_if(brewery_type == name, "breweries").alias(name) for name in types),
            sum_if(~brewery_type.isin(*types), "breweries").alias("other_types"),
            sum_if(brewery_type.isNull(), "breweries").alias("untyped"),
            F.sum("breweries").alias("breweries"),
            most_frequent("type", "breweries").alias("leading_type"),
        )
    )


def top_cities(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cities for each type, ranked by current brewery count.

    ``concentration`` is the location quotient: the city's share of the type divided by its share
    of all breweries. A value above 1 means the city specialises in that type.
    """
    counts = materialise(
        current_counts(records, ("type", "city")).dropna(subset="type"), "counts"
    )
    total = F.sum("breweries")
    # Spark pushes the row number limit down into each task, before the window's shuffle.
    rank_window = Window.partitionBy("type").orderBy(F.desc("breweries"), "city")
    ranked = counts.withColumn("city_rank", F.row_number().over(rank_window))
    share_of_type = F.col("breweries") / F.col("type_total")
    share_of_all = F.col("city_total") / counts.agg(total).scalar()
    return (
        ranked.filter(F.col("city_rank") <= top_n)
        .join(counts.groupBy("type").agg(total.alias("type_total")), "type")
        .join(counts.groupBy("city").agg(total.alias("city_total")), "city")
        .select(
            "type",
            "city_rank",
            "city",
            "breweries",
            share_of_type.alias("share_of_type"),
            (share_of_type / share_of_all).alias("concentration"),
        )
    )


def snapshot_trend(records: DataFrame, smoothing_runs: int = 7) -> DataFrame:
    """Count breweries per snapshot, type and state, with the run-over-run change and moving mean.

    Gaps are zero-filled so that every group has a row in every snapshot: each count row is
    exploded to cover the missing runs after it, and a group's first row also covers earlier runs.
    """
    calendar = build_run_calendar(records)
    series_window = Window.partitionBy("type", "state").orderBy("run_no")
    run_no = F.col("run_no")
    breweries = F.col("breweries")
    start_run = F.when(F.lag(run_no).over(series_window).isNull(), 1).otherwise(run_no)
    end_run = F.coalesce(F.lead(run_no).over(series_window) - 1, "runs")
    rolling_window = series_window.rowsBetween(1 - smoothing_runs, Window.currentRow)
    return (
        drop_null_cities(filter_with_brewery_id(records))
        .groupBy("snapshot_at", "type", "state")
        .agg(F.count_distinct("brewery_id").alias("breweries"))
        .join(calendar, "snapshot_at")
        .withColumns({"counted_in": run_no, "covers": F.sequence(start_run, end_run)})
        .select(
            "type",
            "state",
            "breweries",
            "counted_in",
            F.explode("covers").alias("run_no"),
        )
        .withColumn(
            "breweries", F.when(run_no == F.col("counted_in"), breweries).otherwise(0)
        )
        .withColumn("difference", breweries - F.lag(breweries).over(series_window))
        .withColumn("moving_mean", F.avg(breweries).over(rolling_window))
        .join(calendar, "run_no")
        .select(
            "snapshot_at", "type", "state", "breweries", "difference", "moving_mean"
        )
    )
