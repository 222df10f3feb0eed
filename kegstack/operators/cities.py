"""Correct and impute the city field, which silver partitioning and gold aggregations rely on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.functions import geo
from kegstack.functions.aggregates import most_frequent, sum_if
from kegstack.functions.parsing import plain_decimal
from kegstack.functions.text import (
    blank_to_null,
    normalised_text_key,
    standardised,
    standardised_columns,
)
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.edit_join import find_fuzzy_matches
from kegstack.operators.joins import join_null_safe, with_group_aggregates
from kegstack.operators.snapshots import RECENCY_ORDER, filter_with_brewery_id
from kegstack.sources.scratch import materialise, materialise_lookup

SEARCH_RADIUS_KM = 50.0

# Blocking key for matching against all known cities. A standardised state is never empty.
_ANY_STATE = ""

# City names are short, so comparing against this many is cheaper than splitting the bucket.
_BUCKET_LIMIT = 512

# Grid cell width, as a multiple of the search radius.
_CELL_SIDE = 2.01


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find city spellings differing only in case, spacing or accents, and the most frequent one."""
    spellings = (
        drop_null_cities(records)
        .groupBy("city")
        .agg(F.count("*").alias("row_count"))
        .select("city", normalised_text_key("city").alias("city_key"), "row_count")
        .filter(F.col("city_key") != "")
    )
    preferred_city = most_frequent("city", "row_count").alias("preferred_city")
    return (
        with_group_aggregates(
            spellings, ["city_key"], preferred_city, F.count("*").alias("spellings")
        )
        .filter(F.col("spellings") > 1)
        .drop("spellings")
    )


def match_known_cities(
    records: DataFrame, known_cities: DataFrame, max_edits: int = 2, min_length: int = 5
) -> DataFrame:
    """Fuzzy-match each standardised state and city to the closest known city; null if unmatched.

    A city is matched within its state, or across all states if its state is not in
    ``known_cities``. Names shorter than ``min_length`` must match exactly. Ties are broken by the
    lowest ``city_id``.
    """
    reference_df = known_cities.select(
        standardised("state").alias("block"),
        standardised("city").alias("text"),
        F.struct("city_id", F.col("city").alias("known_city")).alias("listed"),
    )
    entries = (
        reference_df.withColumn("block", F.explode(F.array("block", F.lit(_ANY_STATE))))
        .dropna()
        .groupBy("block", "text")
        .agg(F.min("listed").alias("listed"))
    )
    locations = materialise(
        records.select(
            standardised("state").alias("state"), standardised("city").alias("text")
        )
        .dropna(subset="text")
        .groupBy("state", "text")
        .agg(F.count("*").alias("row_count"))
        .join(
            reference_df.select("block").distinct(),
            F.col("state").eqNullSafe(F.col("block")),
            "left",
        )
        .fillna({"block": _ANY_STATE}),
        "places",
    )
    shorter_length = F.least(F.length("probe.text"), F.length("entry.text"))
    matches = (
        find_fuzzy_matches(locations, entries, max_edits, _BUCKET_LIMIT)
        .filter((F.col("edit_distance") == 0) | (shorter_length >= min_length))
        .select("probe.*", F.struct("edit_distance", "entry.listed.*").alias("match"))
    )
    return (
        matches.unionByName(locations, allowMissingColumns=True)
        .groupBy("state", F.col("text").alias("city"), "row_count")
        .agg(F.min("match").alias("best"))
        .select("*", "best.city_id", "best.known_city", "best.edit_distance")
        .drop("best")
    )


def recover_missing_cities(
    records: DataFrame, known_cities: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Impute a city for every brewery whose current record has none.

    ``basis`` is 'history' for the brewery's last recorded city, else 'coordinates' for the
    nearest known city within ``radius_km``, else 'none'.
    """
    missing_city_df = _with_last_city(records).filter(blank_to_null("city").isNull())
    basis = (
        F.when(F.isnotnull("last_city"), "history")
        .when(F.isnotnull("nearest"), "coordinates")
        .otherwise("none")
    )
    return _with_nearest_city(missing_city_df, known_cities, radius_km).select(
        "brewery_id",
        F.coalesce("last_city", "nearest.city").alias("recovered_city"),
        basis.alias("basis"),
        "nearest.distance_km",
    )


def count_with_repaired_cities(
    records: DataFrame, known_cities: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Count current breweries per standardised type and city, after imputing and correcting cities.

    ``recovered`` counts those that had no city, and ``respelt`` those whose city had a typo.
    """
    counts = materialise(
        _with_nearest_city(
            _with_last_city(records, "type", "state"), known_cities, radius_km
        )
        .withColumn("is_recovered", blank_to_null("city").isNull())
        .withColumn("city", F.coalesce("last_city", "nearest.city"))
        .withColumns(standardised_columns("type", "state", "city"))
        .groupBy("type", "state", "city", "is_recovered")
        .count(),
        "counts",
    )
    return (
        join_null_safe(
            counts, match_known_cities(counts, known_cities), ["state", "city"]
        )
        .groupBy("type", F.coalesce(standardised("known_city"), "city").alias("city"))
        .agg(
            F.sum("count").alias("breweries"),
            sum_if(F.col("is_recovered"), "count").alias("recovered"),
            sum_if(F.col("edit_distance") > 0, "count").alias("respelt"),
        )
    )


def _with_last_city(records: DataFrame, *columns: str) -> DataFrame:
    """Return each brewery's current record, with its latest non-blank city as ``last_city``."""
    city_by_recency = F.when(
        blank_to_null("city").isNotNull(), F.struct(*RECENCY_ORDER, "city")
    )
    return (
        filter_with_brewery_id(records)
        .groupBy("brewery_id")
        .agg(
            F.max(
                F.struct(*RECENCY_ORDER, *columns, "city", "latitude", "longitude")
            ).alias("current"),
            F.max(city_by_recency)["city"].alias("last_city"),
        )
        .select("brewery_id", "current.*", "last_city")
        .drop(*RECENCY_ORDER)
    )


def _with_nearest_city(
    df: DataFrame, known_cities: DataFrame, radius_km: float
) -> DataFrame:
    """Replace the coordinates with the ``nearest`` known city, set only if ``last_city`` is null.

    Each city is replicated to every grid cell within the search radius, so a point only needs to
    join on its own cell.
    """
    coordinate_cols = ("latitude", "longitude")
    latitude, longitude = map(F.col, coordinate_cols)
    cartesian_cols = geo.to_cartesian(
        latitude, longitude, unit_km=geo.chord_km(radius_km)
    )
    centres = (
        known_cities.filter(geo.is_in_range(latitude, longitude))
        .withColumns(cartesian_cols)
        .select(
            F.explode(geo.neighbouring_cells(_CELL_SIDE, 1.0)).alias("cell"),
            F.struct("city_id", "city", *coordinate_cols).alias("centre"),
        )
    )
    centre = F.col("centre")
    distance = geo.great_circle_km(
        latitude, longitude, centre["latitude"], centre["longitude"]
    )
    candidate = F.struct("distance_km", "centre.city_id", "centre.city")
    needs_lookup = F.isnull("last_city") & geo.is_valid_location(latitude, longitude)
    return (
        df.withColumns({name: plain_decimal(name) for name in coordinate_cols})
        .withColumns(cartesian_cols)
        .withColumn("cell", F.when(needs_lookup, geo.grid_cell(_CELL_SIDE)))
        .join(materialise_lookup(centres, "city-centres"), "cell", "left")
        .withColumn("distance_km", distance)
        .groupBy(*df.drop(*coordinate_cols).columns)
        .agg(
            F.min(F.when(F.col("distance_km") <= radius_km, candidate)).alias("nearest")
        )
    )
