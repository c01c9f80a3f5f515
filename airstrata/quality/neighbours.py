"""Compare outdoor sensors with their nearest neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number

from airstrata import schemas
from airstrata.functions.geo import GreatCircle
from airstrata.operators.mart import filter_outdoor_sensors
from airstrata.operators.nearest import NearestNeighbourSearch
from airstrata.sources.scratch import materialize


def find_nearest_neighbours(
    positions: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Find each sensor's ``k`` nearest neighbours within ``radius_km``, ranked by whole millimetres, then by index."""
    candidates = positions.select("sensor_index", *schemas.POSITION).toDF(
        "neighbour_index", "lat", "lon"
    )
    search = NearestNeighbourSearch(
        candidates,
        "neighbour_index",
        GreatCircle(rank_in_millimetres=True),
        k + 1,
        radius_km,
    )
    neighbours = search.join(positions, "sensor_index").filter(
        col("neighbour_index") != col("sensor_index")
    )
    ranked = neighbours.select(
        "sensor_index",
        "neighbour_index",
        row_number()
        .over(Window.partitionBy("sensor_index").orderBy("rank"))
        .alias("neighbour_rank"),
        col("distance").alias("distance_km"),
    )
    return ranked.filter(col("neighbour_rank") <= k)


def compute_neighbour_aqi_differences(
    mart: DataFrame, sensors: DataFrame, k: int = 3, radius_km: float = 25.0
) -> DataFrame:
    """Compute the mean absolute AQI difference between each outdoor sensor and its neighbours over shared windows."""
    outdoor_mart = materialize(
        filter_outdoor_sensors(mart, sensors).select(
            *schemas.MART_KEY, *schemas.POSITION, "aqi"
        )
    )
    positions = materialize(
        outdoor_mart.select("sensor_index", *schemas.POSITION).distinct()
    )
    pairs = find_nearest_neighbours(positions, k, radius_km)
    sensor_aqi = outdoor_mart.select(*schemas.MART_KEY, "aqi")
    neighbour_aqi = sensor_aqi.toDF("neighbour_index", "window_start", "neighbour_aqi")
    aqi_diff = F.abs(col("aqi") - col("neighbour_aqi"))
    return (
        pairs.join(sensor_aqi, "sensor_index")
        .join(neighbour_aqi, ["neighbour_index", "window_start"], "left")
        .groupBy(*pairs.columns)
        .agg(
            count(aqi_diff).alias("shared_windows"), avg(aqi_diff).alias("aqi_gap_avg")
        )
    )
