"""Snapshot profiling and monitoring to detect data quality issues in the source."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegstack.fields import CURATED_FIELDS, TEXT_FIELDS
from kegstack.functions.aggregates import most_frequent, sum_if
from kegstack.functions.text import standardised
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.snapshots import filter_with_brewery_id
from kegstack.sources.scratch import materialise_lookup

HEALTH_FLAGS = ("low_volume", "few_cities", "loaded_late", "after_gap")


def profile_fields(
    records: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Profile each field per snapshot: missing and exact distinct counts, max length and top value.

    All metrics are derived from one value frequency table, so the input is scanned once.
    """
    value = F.col("value")
    return (
        records.unpivot("snapshot_at", list(fields), "field_name", "value")
        .groupBy("snapshot_at", "field_name", "value")
        .count()
        .groupBy("snapshot_at", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            sum_if(F.trim(value) == "", "count").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(value.isNotNull(), F.col("count")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )


def build_health_report(
    records: DataFrame,
    baseline_runs: int = 7,
    late_threshold: timedelta = timedelta(hours=24),
    gap_threshold: timedelta = timedelta(hours=36),
) -> DataFrame:
    """Return one row per snapshot with the ``HEALTH_FLAGS`` and their underlying metrics.

    A snapshot is flagged if its row count is below half the median of the preceding runs, if under
    half of its rows have a city, if over half were loaded late, or if it follows a missed run.
    """
    snapshot_at = F.col("snapshot_at")
    row_count = F.col("row_count")
    # An unpartitioned window is safe here: its input has only one row per run.
    run_window = Window.orderBy(snapshot_at)
    median_rows = F.percentile(row_count, 0.5).over(
        run_window.rowsBetween(-baseline_runs, -1)
    )
    flags = {
        "low_volume": 2 * row_count < F.col("usual_rows"),
        "few_cities": 2 * F.col("city_rows") < row_count,
        "loaded_late": 2 * F.col("late_rows") > row_count,
        "after_gap": snapshot_at - F.lag(snapshot_at).over(run_window)
        > F.lit(gap_threshold),
    }
    return (
        records.groupBy(snapshot_at)
        .agg(
            F.count("*").alias("row_count"),
            F.count("city").alias("city_rows"),
            F.count_if(F.col("loaded_at") - snapshot_at > F.lit(late_threshold)).alias(
                "late_rows"
            ),
        )
        .withColumn("usual_rows", median_rows)
        .withColumns(flags)
        .fillna(False, list(HEALTH_FLAGS))
    )


def compute_cutoff_impact(
    records: DataFrame, wait_hours: Sequence[int] = (1, 6, 24, 72)
) -> DataFrame:
    """Measure how late-arriving rows would affect each snapshot's gold at each cutoff.

    Cutoffs fall ``wait_hours`` after the run. Of the ``row_count`` rows with a city,
    ``missing_rows`` arrived after the cutoff. Of all (type, city) ``groups``, ``wrong_groups``
    would be undercounted and ``absent_groups`` would be missing entirely.
    """
    delay = F.col("loaded_at") - F.col("snapshot_at")
    missing = F.col("missing")
    cutoff_counts = [
        F.struct(
            F.lit(hours).alias("wait_hours"),
            F.count_if(delay > F.lit(timedelta(hours=hours))).alias("missing"),
        )
        for hours in wait_hours
    ]
    return (
        drop_null_cities(records)
        .groupBy("snapshot_at", "type", "city")
        .agg(F.count("*").alias("rows"), F.array(*cutoff_counts).alias("waits"))
        .select("snapshot_at", "rows", F.inline("waits"))
        .groupBy("snapshot_at", "wait_hours")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(missing).alias("missing_rows"),
            F.count("*").alias("groups"),
            F.count_if(missing > 0).alias("wrong_groups"),
            F.count_if(missing == F.col("rows")).alias("absent_groups"),
        )
    )


def compute_type_drift(records: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Compute the total variation distance between consecutive snapshots' type distributions.

    Proportions are scaled to the common denominator of the two snapshot sizes and summed as
    integers, so rounding error cannot push a distance equal to the threshold above it.
    """
    counts = records.groupBy("snapshot_at", standardised("type").alias("type")).count()
    run_window = Window.orderBy("snapshot_at")
    size = F.col("size")
    previous_size = F.col("previous_size")
    terms = F.array(
        F.struct(
            F.col("snapshot_at").alias("counted_at"), previous_size.alias("factor")
        ),
        F.struct(F.col("previous_at").alias("counted_at"), (-size).alias("factor")),
    )
    snapshot_pairs = (
        counts.groupBy("snapshot_at")
        .agg(F.sum("count").cast("decimal(18, 0)").alias("size"))
        .withColumn("previous_at", F.lag("snapshot_at").over(run_window))
        .withColumn("previous_size", F.lag(size).over(run_window))
        .dropna()
        .withColumn("denominator", (size * previous_size).cast("double"))
        .select("snapshot_at", "previous_at", "denominator", F.inline(terms))
    )
    pair_keys = ("snapshot_at", "previous_at", "denominator")
    return (
        counts.withColumnRenamed("snapshot_at", "counted_at")
        .join(snapshot_pairs, "counted_at")
        .groupBy(*pair_keys, "type")
        .agg(F.abs(F.sum(F.col("count") * F.col("factor"))).alias("shift"))
        .groupBy(*pair_keys)
        .agg(
            (F.sum("shift") / F.col("denominator") / 2).alias("distance"),
            (F.max("shift") / F.col("denominator")).alias("largest_shift"),
        )
        .withColumn("drifted", F.col("distance") > threshold)
        .drop("denominator")
    )


def repeated_ids(records: DataFrame) -> DataFrame:
    """Find brewery IDs that are duplicated within a snapshot.

    ``repeat_kind`` is 'conflict' if the rows differ in a curated field, 'listed_again' if they are
    different records with equal values, and 'redelivered' if they are copies of one record.

    Duplicates are rare, so they are detected on the two key columns before any text is compared.
    """
    keys = ["snapshot_at", "brewery_id"]
    key_counts = (
        filter_with_brewery_id(records)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    duplicate_keys = materialise_lookup(
        key_counts.filter(F.col("row_count") > 1), "repeated-ids"
    )
    repeat_kind = (
        F.when(F.col("variants") > 1, "conflict")
        .when(F.col("records") > 1, "listed_again")
        .otherwise("redelivered")
    )
    return (
        records.join(duplicate_keys, keys)
        .groupBy(*keys, "row_count")
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.count_distinct(F.struct(*CURATED_FIELDS)).alias("variants"),
        )
        .withColumn("repeat_kind", repeat_kind)
    )
