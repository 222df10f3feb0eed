"""Data quality checks that each layer is non-empty and reconciles with the others."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_layer_report(
    bronze: DataFrame, silver: DataFrame | None = None, gold: DataFrame | None = None
) -> DataFrame:
    """Return one row per check with ``check_name``, ``observed``, ``expected`` and ``passed``.

    Pass the layers built so far, in order. Each is scanned once, reading at most one column.
    """
    row_count = F.count("*")
    metrics = [
        bronze.agg(row_count.alias("bronze_rows"), F.count("city").alias("city_rows"))
    ]
    checks = [_check_not_empty("bronze_not_empty", "bronze_rows")]
    if silver is not None:
        metrics.append(silver.agg(row_count.alias("silver_rows")))
        checks.append(_check_not_empty("silver_not_empty", "silver_rows"))
        checks.append(_check_equal("silver_matches_bronze", "silver_rows", "city_rows"))
    if gold is not None:
        total = F.coalesce(F.sum("count"), F.lit(0))
        metrics.append(
            gold.agg(row_count.alias("gold_rows"), total.alias("gold_total"))
        )
        checks.append(_check_not_empty("gold_not_empty", "gold_rows"))
        checks.append(_check_equal("gold_sums_to_silver", "gold_total", "silver_rows"))

    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics
    )
    summary = unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
    return summary.select(F.inline(F.array(*checks)))


def get_failed_checks(report: DataFrame) -> list[str]:
    """Return the names of the failed checks in a layer report."""
    return [check.check_name for check in report.collect() if not check.passed]


def reconcile(
    silver: DataFrame, gold: DataFrame, location: str = "city", per: Sequence[str] = ()
) -> DataFrame:
    """Compare silver row counts with gold counts for every group in either layer."""
    keys = [*per, "type", location]
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    from_silver = silver.select(*keys, one.alias("rows"), zero.alias("count"))
    from_gold = gold.select(*keys, zero.alias("rows"), "count")
    return (
        from_silver.unionByName(from_gold)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("silver_rows"), F.sum("count").alias("gold_count"))
        .withColumn("agrees", F.col("silver_rows") == F.col("gold_count"))
    )


def totals_by_type(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each type's totals per layer: ``bronze_rows``, ``silver_rows`` and ``gold_count``."""
    layers = {
        "bronze_rows": bronze.withColumn("count", F.lit(1)),
        "silver_rows": silver.withColumn("count", F.lit(1)),
        "gold_count": gold,
    }
    layer_counts = [
        df.select("type", F.col("count").alias(name)) for name, df in layers.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_counts
    )
    return (
        unioned.fillna(0)
        .groupBy("type")
        .agg(*(F.sum(name).alias(name) for name in layers))
    )


def _check_not_empty(name: str, observed: str) -> Column:
    return _build_check(name, F.col(observed), F.lit(1), F.col(observed) >= 1)


def _check_equal(name: str, observed: str, expected: str) -> Column:
    return _build_check(
        name, F.col(observed), F.col(expected), F.col(observed) == F.col(expected)
    )


def _build_check(
    name: str, observed: Column, expected: Column, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        expected.cast("bigint").alias("expected"),
        passed.alias("passed"),
    )
