"""Cluster breweries into districts using exact DBSCAN on the sphere (Ester et al., KDD 1996).

Three optimisations avoid generating all pairs in dense areas:

* breweries with identical coordinates are aggregated into one weighted site;
* a grid cell small enough that all its breweries are neighbours, and dense enough that all are
  core points, becomes a single graph node (Gan and Tao, "DBSCAN revisited", SIGMOD 2015);
* an oversized cell is split into bounding boxes. Boxes fully inside the radius are counted in
  bulk, boxes fully outside are pruned, and only those crossing the boundary are subdivided.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions import geo
from kegstack.functions.geo import AXES
from kegstack.functions.parsing import plain_decimal
from kegstack.operators.components import connected_components
from kegstack.operators.snapshots import get_current_records
from kegstack.sources.scratch import materialise, materialise_lookup

MAX_SITES_PER_CELL = 128

# Search radius in scaled coordinates. It is greater than the diagonal of a unit cell and less
# than half the side of an initial cell (4).
_REACH = 1.75
_INITIAL_CELL_SIDE = 4.0
_MIN_CELL_SIDE = 1e-9


def find_districts(
    records: DataFrame,
    radius_km: float = 0.5,
    min_neighbours: int = 3,
    cell_limit: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Return ``neighbours``, ``standing`` and ``district_id`` for each current, geolocated brewery.

    A brewery with at least ``min_neighbours`` within the radius is a 'core' point. Neighbouring
    core points share a district, identified by its minimum core brewery id. A 'border' point gets
    the minimum district id of its core neighbours; the rest are noise, labelled 'outside'.
    ``cell_limit`` affects performance only.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    points = materialise(
        get_current_records(records, ["latitude", "longitude"])
        .withColumns({name: plain_decimal(name) for name in ("latitude", "longitude")})
        .filter(geo.is_valid_location(latitude, longitude))
        .withColumns(
            geo.to_cartesian(latitude, longitude, geo.chord_km(radius_km) / _REACH)
        )
        .select("brewery_id", *AXES),
        "located",
    )
    sites = materialise(
        _find_neighbour_weights(_aggregate_sites(points, min_neighbours), cell_limit)
        .groupBy(*AXES, "node", "other")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*AXES, "node")
        # The list is bounded: the radius covers a fixed number of unit cells, each with few nodes.
        .agg(
            (F.sum("weight") - 1).alias("neighbours"),
            F.collect_list("other").alias("in_reach"),
        ).withColumn("is_core", F.col("neighbours") >= min_neighbours),
        "neighbourhoods",
    )
    point_type = (
        F.when(F.col("is_core"), "core")
        .when(F.col("district_id").isNotNull(), "border")
        .otherwise("outside")
    )
    return points.join(
        materialise_lookup(_with_district(sites), "districts"), list(AXES)
    ).select("brewery_id", "neighbours", point_type.alias("standing"), "district_id")


def _aggregate_sites(points: DataFrame, min_neighbours: int) -> DataFrame:
    """Return one row per location with its ``weight`` and ``node`` (the node's minimum brewery id)."""
    aggregates = F.count("*").alias("weight"), F.min("brewery_id").alias("node")
    dense_cells = (
        points.groupBy(geo.grid_cell(1.0).alias("cell"))
        .agg(*aggregates)
        .filter(F.col("weight") > min_neighbours)
        .select("cell", F.col("node").alias("cell_node"))
    )
    return materialise(
        points.groupBy(*AXES)
        .agg(*aggregates)
        .withColumn("cell", geo.grid_cell(1.0))
        .join(materialise_lookup(dense_cells, "full-cells"), "cell", "left")
        .select(*AXES, "weight", F.coalesce("cell_node", "node").alias("node")),
        "sites",
    )


def _find_neighbour_weights(sites: DataFrame, cell_limit: int) -> DataFrame:
    """Return partial brewery counts (``weight``) per node (``other``) within each site's radius."""
    cell_side = _INITIAL_CELL_SIDE
    cells = F.explode(geo.neighbouring_cells(cell_side, _REACH)).alias("cell")
    probes = sites.select(*AXES, "node", cells)
    targets = sites
    is_within = _squared_distance_to_box(farthest=True) <= _REACH**2
    crosses_boundary = ~is_within & (
        _squared_distance_to_box(farthest=False) <= _REACH**2
    )
    candidates = []
    while True:
        targets = targets.withColumn("cell", geo.grid_cell(cell_side))
        cell_sizes = targets.groupBy("cell").count()
        oversized = materialise_lookup(
            cell_sizes.filter(F.col("count") > cell_limit), "crowded-cells"
        )
        if cell_side < _MIN_CELL_SIDE or oversized.isEmpty():
            candidates.append(probes.join(_point_boxes(targets), "cell"))
            break
        candidates.append(
            probes.join(_point_boxes(targets.join(oversized, "cell", "anti")), "cell")
        )

        cell_side /= 4
        targets = materialise(targets.join(oversized, "cell", "semi"), "residents")
        candidates.append(
            probes.join(
                materialise_lookup(_inner_boxes(targets, cell_side), "boxes"), "cell"
            )
        )
        next_probes = (
            candidates[-1]
            .filter(crosses_boundary)
            .select(*AXES, "node", F.col("inner").alias("cell"))
        )
        probes = materialise(next_probes.hint("rebalance", *AXES), "visitors")
        if probes.isEmpty():
            break
    matches = [
        df.filter(is_within).select(*AXES, "node", "other", "weight")
        for df in candidates
    ]
    return reduce(DataFrame.union, matches)


def _point_boxes(sites: DataFrame) -> DataFrame:
    corners = [
        F.col(axis).alias(f"{end}_{axis}") for axis in AXES for end in ("low", "high")
    ]
    return sites.select("cell", F.col("node").alias("other"), "weight", *corners)


def _inner_boxes(sites: DataFrame, cell_side: float) -> DataFrame:
    """Compute bounding boxes for the sites in each subcell.

    A cell with multiple nodes yields one zero-size box per site. These boxes never cross the
    search boundary, so no probe expands the same cell twice.
    """
    keys = "cell", geo.grid_cell(cell_side).alias("inner"), F.col("node").alias("other")
    return sites.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _squared_distance_to_box(farthest: bool) -> Column:
    total = F.lit(0.0)
    for axis in AXES:
        below = F.col(f"low_{axis}") - F.col(axis)
        above = F.col(axis) - F.col(f"high_{axis}")
        delta = (
            F.least(below, above) if farthest else F.greatest(below, above, F.lit(0.0))
        )
        total += delta * delta
    return total


def _with_district(sites: DataFrame) -> DataFrame:
    node, other = F.col("node"), F.col("other")
    # The neighbour relation is symmetric, so an edge connects two core nodes exactly when core
    # sites emit it in both directions. Self-loops keep isolated core nodes in the graph.
    core_edges = (
        sites.filter("is_core")
        .select(node, F.explode("in_reach").alias("other"))
        .groupBy(F.least(node, other).alias("a"), F.greatest(node, other).alias("b"))
        .agg((F.bool_or(node <= other) & F.bool_or(node >= other)).alias("is_mutual"))
        .filter("is_mutual")
    )
    districts = connected_components(core_edges).withColumnRenamed("node", "other")
    lookup_nodes = F.when(F.col("is_core"), F.array(node)).otherwise(F.col("in_reach"))
    return (
        sites.withColumn("other", F.explode(lookup_nodes))
        .join(materialise_lookup(districts, "core-districts"), "other", "left")
        .groupBy(*AXES, "neighbours", "is_core")
        .agg(F.min("component").alias("district_id"))
    )
