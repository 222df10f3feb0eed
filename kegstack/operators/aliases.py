"""Apply and validate the manually maintained alias table for types and states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.functions.aggregates import most_frequent, sum_if
from kegstack.functions.text import standardised_columns
from kegstack.operators.counts import standardised_counts


def count_with_aliases(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count rows per standardised type, state and city, after resolving aliases non-recursively.

    ``aliased_count`` is the number of rows in a group whose type or state came from an alias.
    """
    counts = standardised_counts(records, ("type", "state", "city"), "count")
    for field in ("type", "state"):
        counts = counts.join(_get_latest_aliases(aliases, field), field, "left")
    is_aliased = F.coalesce("standard_type", "standard_state").isNotNull()
    return counts.groupBy(
        F.coalesce("standard_type", "type").alias("type"),
        F.coalesce("standard_state", "state").alias("state"),
        "city",
    ).agg(
        F.sum("count").alias("count"),
        sum_if(is_aliased, "count").alias("aliased_count"),
    )


def check_state_aliases(
    records: DataFrame, known_cities: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Infer the canonical state for each state value missing from ``known_cities``.

    A row counts as a vote if its city is known in exactly one state. ``verdict`` compares the
    top-voted state with the alias table: 'confirmed', 'contradicted' or 'unlisted', or
    'no_evidence' if there are no votes.
    """
    location_cols = standardised_columns("state", "city")
    reference_df = known_cities.withColumns(location_cols).dropna(
        subset=list(location_cols)
    )
    unambiguous_cities = (
        reference_df.groupBy("city")
        .agg(F.min("state").alias("home"), F.max("state").alias("last_home"))
        .filter(F.col("home") == F.col("last_home"))
    )
    votes = (
        records.withColumns(location_cols)
        .dropna(subset="state")
        .groupBy(*location_cols)
        .count()
        .join(reference_df, "state", "anti")
        .join(unambiguous_cities, "city", "left")
        .groupBy("state", "home")
        .agg(F.sum("count").alias("rows"))
    )
    suggested_state = F.col("suggested_state")
    listed_state = F.col("listed_state")
    verdict = (
        F.when(suggested_state.isNull(), "no_evidence")
        .when(listed_state.isNull(), "unlisted")
        .when(listed_state == suggested_state, "confirmed")
        .otherwise("contradicted")
    )
    supporting_rows = F.when(F.col("home").isNotNull(), F.col("rows")).otherwise(0)
    return (
        votes.groupBy("state")
        .agg(
            F.sum("rows").alias("row_count"),
            most_frequent("home", "rows").alias("suggested_state"),
            F.max(supporting_rows).alias("supporting_rows"),
        )
        .join(
            _get_latest_aliases(aliases, "state").toDF("state", "listed_state"),
            "state",
            "left",
        )
        .withColumn("verdict", verdict)
    )


def _get_latest_aliases(aliases: DataFrame, field: str) -> DataFrame:
    """Return the latest replacement, by ``alias_id``, for each raw value of ``field``."""
    return (
        aliases.filter(F.col("field_name") == field)
        .withColumns(standardised_columns("raw_value", "standard_value"))
        .dropna()
        .groupBy(F.col("raw_value").alias(field))
        .agg(F.max_by("standard_value", "alias_id").alias(f"standard_{field}"))
    )
