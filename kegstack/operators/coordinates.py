"""Validate brewery coordinates against the city, and fix decimal commas and swapped values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions import geo
from kegstack.functions.parsing import plain_decimal
from kegstack.functions.text import blank_to_null, concat_matching_names, standardised
from kegstack.operators.snapshots import get_current_records
from kegstack.sources.scratch import materialise_lookup

_COORDINATE_COLUMNS = ("latitude", "longitude")


def repair_coordinates(
    records: DataFrame, known_cities: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Return each current brewery's repaired ``latitude`` and ``longitude``, or null if unusable.

    Decimal commas are parsed as points. The two values are swapped when only the swapped position
    is within ``radius_km`` of a known city matching the brewery's city name. ``repairs`` lists the
    fixes applied. ``finding`` is 'near_city' or 'far_from_city' based on ``distance_km``,
    'unverified' if no matching city has a centre, 'unusable' if the coordinates are invalid, or
    'missing' if none were provided.
    """
    latitude, longitude = map(F.col, _COORDINATE_COLUMNS)
    centres = known_cities.filter(geo.is_in_range(latitude, longitude)).select(
        standardised("city").alias("city"),
        F.struct(*_COORDINATE_COLUMNS).alias("centre"),
    )
    raw_coordinates = F.concat_ws("", *_COORDINATE_COLUMNS)
    points = get_current_records(records, ["city", *_COORDINATE_COLUMNS]).select(
        "brewery_id",
        standardised("city").alias("city"),
        blank_to_null(raw_coordinates).isNull().alias("is_missing"),
        raw_coordinates.contains(",").alias("has_comma"),
        *(
            plain_decimal(F.translate(name, ",", ".")).alias(name)
            for name in _COORDINATE_COLUMNS
        ),
    )
    distances = (
        points.join(materialise_lookup(centres, "city-centres"), "city", "left")
        .groupBy(*points.columns)
        .agg(
            _min_distance(latitude, longitude).alias("as_sent_km"),
            _min_distance(longitude, latitude).alias("swapped_km"),
        )
    )

    original_km = F.col("as_sent_km")
    swapped_km = F.col("swapped_km")
    is_swapped = (swapped_km <= radius_km) & (
        original_km.isNull() | (original_km > radius_km)
    )
    best_candidate = F.when(
        is_swapped, _coordinate_candidate(longitude, latitude, swapped_km)
    ).when(
        geo.is_valid_location(latitude, longitude),
        _coordinate_candidate(latitude, longitude, original_km),
    )
    has_point = F.col("best").isNotNull()
    repairs = concat_matching_names(
        {"decimal_comma": has_point & F.col("has_comma"), "swapped": is_swapped}
    )
    status = (
        F.when(F.col("best.distance_km") <= radius_km, "near_city")
        .when(F.col("best.distance_km") > radius_km, "far_from_city")
        .when(has_point, "unverified")
        .when(F.col("is_missing"), "missing")
        .otherwise("unusable")
    )
    return distances.withColumn("best", best_candidate).select(
        "brewery_id",
        "best.*",
        F.nullif(repairs, F.lit("")).alias("repairs"),
        status.alias("finding"),
    )


def _min_distance(latitude: Column, longitude: Column) -> Column:
    centre = F.col("centre")
    distance = geo.great_circle_km(
        latitude, longitude, centre["latitude"], centre["longitude"]
    )
    return F.min(F.when(geo.is_valid_location(latitude, longitude), distance))


def _coordinate_candidate(
    latitude: Column, longitude: Column, distance: Column
) -> Column:
    return F.struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        distance.alias("distance_km"),
    )
