"""Coordinates and distances on a spherical Earth.

Spatial searches use a cubic grid over 3D Cartesian coordinates. Unlike a latitude/longitude grid,
it has no discontinuity at the antimeridian and its cells do not shrink towards the poles.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_in_range(latitude: Column, longitude: Column) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_valid_location(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates are in range and not the placeholder (0, 0)."""
    return is_in_range(latitude, longitude) & ((latitude != 0) | (longitude != 0))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the distance between two points using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def to_cartesian(
    latitude: Column, longitude: Column, unit_km: float
) -> dict[str, Column]:
    """Convert a point to Earth-centred x, y and z columns, in units of ``unit_km``."""
    radius = EARTH_RADIUS_KM / unit_km
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": radius * F.cos(lat_rad) * F.cos(lon_rad),
        "y": radius * F.cos(lat_rad) * F.sin(lon_rad),
        "z": radius * F.sin(lat_rad),
    }


def grid_cell(cell_size: float) -> Column:
    """Return the grid cell containing the point given by the x, y and z columns."""
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES))


def neighbouring_cells(cell_size: float, radius: float) -> Column:
    """Return the cells (at most eight) that may contain a point within ``radius`` of x, y, z."""
    # Pad the radius slightly so that floating-point rounding cannot exclude a cell.
    radius *= 1 + 1e-6
    if cell_size < 2 * radius:
        raise ValueError("a cell must be more than twice as wide as the reach")
    axis_bounds = [
        [
            F.floor((F.col(axis) + offset) / cell_size).alias(axis)
            for offset in (-radius, radius)
        ]
        for axis in AXES
    ]
    return F.array_distinct(
        F.array(*(F.struct(*corner) for corner in product(*axis_bounds)))
    )
