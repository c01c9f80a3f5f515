"""Distance metrics for latitude/longitude positions in degrees."""

import math
from typing import NamedTuple, Protocol

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, sqrt, struct

EARTH_RADIUS_KM = 6371


class Position(NamedTuple):
    """A row's latitude and longitude, given as column names or numeric SQL expressions."""

    latitude: str = "latitude"
    longitude: str = "longitude"

    @classmethod
    def fixed(cls, latitude: float, longitude: float) -> "Position":
        return cls(f"({latitude!r}D)", f"({longitude!r}D)")


class DistanceMetric(Protocol):
    """A distance metric that also provides Cartesian coordinates for grid-based spatial search.

    The Euclidean distance between two positions' coordinates is a lower bound on the metric's distance and
    increases monotonically with it. Every coordinate lies between 0 and ``extent``.
    """

    extent: float

    def coordinates(self, position: Position) -> list[Column]: ...

    def distance(self, a: Position, b: Position) -> Column: ...

    def ranking(self, a: Position, b: Position) -> Column:
        """Return the sort key used to compare distances. Equal keys are ties."""


class PlanarDegrees:
    """Euclidean distance on the latitude-longitude plane, without wrapping at the antimeridian."""

    extent = 384.0

    def coordinates(self, position: Position) -> list[Column]:
        return [expr(f"{position.latitude} + 90"), expr(f"{position.longitude} + 180")]

    def distance(self, a: Position, b: Position) -> Column:
        return sqrt(self.ranking(a, b))

    def ranking(self, a: Position, b: Position) -> Column:
        delta_lat = f"({a.latitude} - {b.latitude})"
        delta_lon = f"({a.longitude} - {b.longitude})"
        return expr(f"{delta_lat} * {delta_lat} + {delta_lon} * {delta_lon}")


class GreatCircle:
    """Great-circle distance in kilometres on a spherical Earth.

    Coordinates are 3-D, so the poles and the antimeridian need no special handling.
    With ``rank_in_millimetres``, distances that round to the same millimetre are ties.
    """

    extent = 16384.0

    def __init__(self, rank_in_millimetres: bool = False) -> None:
        self.rank_in_millimetres = rank_in_millimetres

    def coordinates(self, position: Position) -> list[Column]:
        lat_rad = f"radians({position.latitude})"
        lon_rad = f"radians({position.longitude})"
        unit_vector = (
            f"cos({lat_rad}) * cos({lon_rad})",
            f"cos({lat_rad}) * sin({lon_rad})",
            f"sin({lat_rad})",
        )
        return [
            expr(f"({component} + 1) * {EARTH_RADIUS_KM}") for component in unit_vector
        ]

    def distance(self, a: Position, b: Position) -> Column:
        return great_circle_km(a, b)

    def ranking(self, a: Position, b: Position) -> Column:
        distance_km = great_circle_km(a, b)
        return (
            floor(distance_km * 1e6 + 0.5) if self.rank_in_millimetres else distance_km
        )


def great_circle_km(a: Position, b: Position) -> Column:
    """Return the distance in kilometres using the haversine formula, which stays accurate for nearby positions."""
    lat_term = f"sin(radians({b.latitude} - {a.latitude}) / 2)"
    lon_term = f"sin(radians({b.longitude} - {a.longitude}) / 2)"
    haversine = f"pow({lat_term}, 2) + cos(radians({a.latitude})) * cos(radians({b.latitude})) * pow({lon_term}, 2)"
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def grid_cube_key(position: Position, max_distance_km: float) -> Column:
    """Return a position's 3-D grid cell key. Any two positions in the same cell are within ``max_distance_km``."""
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(max_distance_km / (2 * EARTH_RADIUS_KM))
    cell_size_km = 0.999 * chord_km / math.sqrt(3)
    x, y, z = (
        floor(coordinate / cell_size_km)
        for coordinate in GreatCircle().coordinates(position)
    )
    return struct(x.alias("x"), y.alias("y"), z.alias("z"))
