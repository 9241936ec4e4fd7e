"""Geospatial functions using a spherical Earth model.

Neighbour search uses a 3D Cartesian grid rather than a latitude/longitude grid. Cells are the same size
everywhere, so the poles and the antimeridian need no special handling. A point is a struct with ``lat`` and
``lon`` in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether coordinates are in range and not (0, 0), which feeds use as a sentinel for "unknown"."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""

    def haversine(field: str) -> Column:
        return sin(radians(b[field] - a[field]) / 2) ** 2

    squared_half_chord = haversine("lat") + cos(radians(a["lat"])) * cos(
        radians(b["lat"])
    ) * haversine("lon")
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(squared_half_chord, lit(1.0))))


def to_whole_metres(distance: Column | str = "distance_m") -> Column:
    """Round a distance to whole metres, so that floating-point error does not affect neighbour ranking."""
    return F.round(distance).cast("long")


def to_cartesian(point: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres, keyed by axis."""
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def cube(point: Column, cell_size: Column | float, shift: float = 0.0) -> Column:
    """Return a point's grid cell as a struct of indexes. ``shift`` offsets the grid by a fraction of a cell."""
    return struct(
        *[
            floor(value / cell_size + shift).alias(axis)
            for axis, value in to_cartesian(point).items()
        ]
    )
