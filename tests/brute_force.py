"""Brute-force reference implementations used to verify the Spark jobs."""

import math
from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current_row = [i]
        for j, char_b in enumerate(b):
            substitution_cost = previous_row[j] + (char_a != char_b)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of the graph as sets of nodes."""
    node_to_component: dict[int, frozenset[int]] = {}
    for a, b in edges:
        if b not in node_to_component.get(a, ()):
            merged = frozenset(
                {a, b, *node_to_component.get(a, ()), *node_to_component.get(b, ())}
            )
            node_to_component.update(dict.fromkeys(merged, merged))
    return set(node_to_component.values())


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in km between two (latitude, longitude) points."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6371 * math.asin(math.sqrt(min(1, haversine)))


def cluster_districts(points: list[tuple[float, float]]) -> list[tuple]:
    """Run all-pairs DBSCAN and return each point's index, neighbour count, type and district."""
    neighbours = [
        {i for i, b in enumerate(points) if distance_km(a, b) <= 0.5} for a in points
    ]
    cores = {
        i for i, neighbourhood in enumerate(neighbours) if len(neighbourhood) - 1 >= 3
    }
    edges = [(core, other) for core in cores for other in neighbours[core] & cores]
    district_by_core = {
        core: min(cluster) for cluster in components(edges) for core in cluster
    }
    rows = []
    for i, neighbourhood in enumerate(neighbours):
        district = min(
            (district_by_core[core] for core in neighbourhood & cores), default=None
        )
        point_type = (
            "core" if i in cores else "outside" if district is None else "border"
        )
        rows.append((i, len(neighbourhood) - 1, point_type, district))
    return rows
