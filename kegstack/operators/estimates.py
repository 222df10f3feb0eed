"""Approximate aggregations using bounded-size mergeable sketches and samples."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegstack.functions.times import seconds_between
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.joins import join_null_safe
from kegstack.operators.snapshots import filter_with_brewery_id

# A Theta sketch retains 2^13 hashes: exact up to that cardinality, about 1.1% standard error above.
SKETCH_LG_NOM_ENTRIES = 13

# Per-task sketches are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 1024


def build_brewery_sketches(records: DataFrame) -> DataFrame:
    """Build a ``sketch`` of brewery ids (at most 64 KB) per snapshot, type and city.

    A Theta sketch depends only on the set of ids, so duplicates and row order do not affect estimates.
    """
    return (
        drop_null_cities(filter_with_brewery_id(records))
        .groupBy("snapshot_at", "type", "city")
        .agg(F.theta_sketch_agg("brewery_id", SKETCH_LG_NOM_ENTRIES).alias("sketch"))
    )


def estimate_breweries(sketches: DataFrame) -> DataFrame:
    """Merge ``build_brewery_sketches`` output across snapshots into an estimate per type and city."""
    merged = F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
    return sketches.groupBy("type", "city").agg(
        F.count("*").alias("snapshots"),
        F.theta_sketch_estimate(merged).alias("approx_breweries"),
    )


def find_frequent_cities(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find cities with at least ``min_share`` of the rows, using a frequent-items sketch.

    The estimation error is at most 3.5 / num_counters of the total row count. The sketch is sized
    to keep this under 10% of ``min_share``, and the threshold is lowered by 10%, so there are no
    false negatives.
    """
    tolerance = min_share / 10
    num_counters = math.ceil(3.5 / tolerance)
    max_cities = math.ceil(1 / (min_share - 2 * tolerance))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("city"), F.lit(num_counters)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_cities = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_cities)
    )
    return (
        drop_null_cities(records)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant: without a key, Spark fails to combine sketches on an empty partition.
        .groupBy(F.lit(True))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_cities).alias("city", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= (min_share - tolerance) * F.col("total_rows"))
    )


def load_latency_percentiles(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute snapshot-to-load latency percentiles in seconds, with rank error 1 / ``accuracy``."""
    latency = seconds_between("snapshot_at", "loaded_at")
    percentiles = (50, 90, 99)
    values = F.percentile_approx(
        latency, [percent / 100 for percent in percentiles], accuracy
    )
    return records.groupBy("snapshot_at").agg(
        F.count("*").alias("row_count"),
        *(
            values[index].alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        ),
        F.max(latency).alias("max_delay"),
    )


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``size`` rows per stratum, keeping all rows of smaller strata.

    Selects the rows with the smallest hashes of the unique ``key``, so the sample is deterministic
    for a given seed and each task emits at most ``size`` rows per stratum. Adds ``sample_no``, in
    key order, and ``stratum_size``.
    """
    stratum_window = Window.partitionBy(stratum)
    hash_rank = F.row_number().over(
        stratum_window.orderBy(F.xxhash64(F.lit(seed), key), key)
    )
    sampled = (
        df.withColumn("sample_no", hash_rank)
        .filter(F.col("sample_no") <= size)
        .withColumn("sample_no", F.row_number().over(stratum_window.orderBy(key)))
    )
    stratum_sizes = df.groupBy(stratum).agg(F.count("*").alias("stratum_size"))
    return join_null_safe(sampled, stratum_sizes, [stratum])
