"""Sensor coverage analysis: cluster co-located sensors into sites and select places for new sensors."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit

from airstrata import schemas
from airstrata.functions.geo import (
    EARTH_RADIUS_KM,
    GreatCircle,
    Position,
    grid_cube_key,
    great_circle_km,
)
from airstrata.operators.components import connected_components, with_component
from airstrata.operators.nearest import NearestNeighbourSearch
from airstrata.sources.scratch import checkpoint, materialize

SHORTLIST_SIZE = 4096

_SELECTION_SCHEMA = pa.schema(
    {
        "pick_no": "int32",
        "place_id": "int64",
        "city": "string",
        "country_code": "string",
        "gap_km": "double",
    }
)


def cluster_into_sites(locations: DataFrame, link_km: float = 0.1) -> DataFrame:
    """Assign each sensor to a site using single-linkage clustering with a threshold of ``link_km``.

    All sensors in one small grid cube are connected, so the graph uses cubes as vertices. Two cubes share an
    edge if a sensor in one has its nearest neighbour in the other within ``link_km``, which avoids comparing
    all pairs in dense areas. A site's ID is its lowest ``sensor_index``.
    """
    sensor_cubes = locations.select(
        "sensor_index",
        *schemas.POSITION,
        grid_cube_key(Position(), link_km).alias("cube")
    )
    positions = materialize(
        sensor_cubes.groupBy(*schemas.POSITION, "cube").agg(
            F.min("sensor_index").alias("spot")
        )
    )
    search = NearestNeighbourSearch(
        positions.toDF("lat", "lon", "b", "other"),
        "other",
        GreatCircle(),
        within=link_km,
        per=["b"],
    )
    edges = search.join(positions, "spot").select(col("cube").alias("a"), "b")
    members = materialize(
        with_component(sensor_cubes, "cube", connected_components(edges)).select(
            "sensor_index", "component"
        )
    )
    sites = members.groupBy("component").agg(
        F.min("sensor_index").alias("site_id"), count("*").alias("site_size")
    )
    return members.join(materialize(sites), "component").drop("component")


def select_k_centre_places(
    places: DataFrame,
    locations: DataFrame,
    k: int = 20,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Select ``k`` places for new sensors, each the furthest from all existing sensors and earlier selections.

    This is the greedy k-centre algorithm, computed exactly. Each distributed pass collects the
    ``shortlist_size`` places with the largest gap (distance to the nearest sensor). Gaps can only decrease,
    so selections from the shortlist are valid until they rank below its last entry's original gap; then
    another pass runs. If there are no sensors, the first gap is infinite.
    """
    remaining, selected = _with_nearest_sensor_distance(places, locations), []
    while len(selected) < k:
        remaining = checkpoint(remaining)
        shortlist = (
            remaining.orderBy(desc("gap_km"), "place_id")
            .limit(shortlist_size)
            .toArrow()
        )
        if shortlist.num_rows == 0:
            break
        batch = list(islice(_select_from_shortlist(shortlist), k - len(selected)))
        selected += batch
        distances = (
            great_circle_km(
                Position(), Position.fixed(place["latitude"], place["longitude"])
            )
            for place in batch
        )
        is_selected = col("place_id").isin([place["place_id"] for place in batch])
        remaining = remaining.filter(~is_selected).withColumn(
            "gap_km", least("gap_km", *distances)
        )
    rows = [{"pick_no": rank, **place} for rank, place in enumerate(selected, 1)]
    return places.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _SELECTION_SCHEMA)
    )


def _with_nearest_sensor_distance(places: DataFrame, locations: DataFrame) -> DataFrame:
    candidates = places.withColumnsRenamed(
        {"lat": "latitude", "lon": "longitude"}
    ).drop("admin_area")
    sensors = locations.select("sensor_index", *schemas.POSITION).toDF(
        "sensor_index", "lat", "lon"
    )
    search = NearestNeighbourSearch(
        sensors, "sensor_index", GreatCircle(), cell_capacity=256
    )
    nearest = search.join(
        candidates.select("place_id", *schemas.POSITION), "place_id"
    ).select("place_id", "distance")
    gap = coalesce("distance", lit(float("inf")))
    return candidates.join(nearest, "place_id", "left").select(
        *candidates.columns, gap.alias("gap_km")
    )


def _select_from_shortlist(shortlist: pa.Table) -> Iterator[dict]:
    """Yield greedy selections from a shortlist sorted by descending gap, until an unlisted place could rank higher."""
    ids, gaps, latitudes, longitudes = (
        shortlist[name].to_numpy() for name in ("place_id", "gap_km", *schemas.POSITION)
    )
    cutoff = (-gaps[-1], ids[-1])
    while True:
        best_index = np.lexsort((ids, -gaps))[0]
        if (-gaps[best_index], ids[best_index]) > cutoff:
            return
        yield {
            **shortlist.slice(best_index, 1).to_pylist()[0],
            "gap_km": gaps[best_index],
        }
        gaps = np.minimum(gaps, _haversine_km_from(best_index, latitudes, longitudes))
        gaps[best_index] = -np.inf


def _haversine_km_from(
    origin_index: int, latitudes: np.ndarray, longitudes: np.ndarray
) -> np.ndarray:
    hav_lat, hav_lon = (
        np.sin(np.radians(degrees[origin_index] - degrees) / 2) ** 2
        for degrees in (latitudes, longitudes)
    )
    cos_lat = np.cos(np.radians(latitudes))
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(
            np.sqrt(np.minimum(hav_lat + cos_lat * cos_lat[origin_index] * hav_lon, 1))
        )
    )
