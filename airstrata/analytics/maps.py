"""Spatial analytics: grid aggregation, interpolation between sensors and regional pollution event detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    struct,
    transform,
    unix_date,
)

from airstrata.functions.clock import period_number, period_time, utc_date
from airstrata.functions.geo import GreatCircle
from airstrata.operators.components import connected_components, with_component
from airstrata.operators.keyed import skew_join
from airstrata.operators.mart import filter_outdoor_sensors
from airstrata.operators.nearest import NearestNeighbourSearch
from airstrata.sources.scratch import materialize, save_with_metrics, scratch_tables

CELL_KEY = ("cell_y", "cell_x")

_PLACE_DAY_KEY = ["place_id", "utc_date"]
_SENSOR_LOCATION_COLUMNS = ["sensor_index", "lat", "lon"]

# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def aggregate_daily_cells(
    mart: DataFrame, cell_minutes: Sequence[int] = (15, 60, 240)
) -> DataFrame:
    """Aggregate AQI per UTC day and grid cell, for each cell size in arc minutes.

    Rows are pre-aggregated per sensor and day, so fewer rows are exploded across the zoom levels.
    """
    cell_degrees = col("cell_minutes") / 60
    return (
        _aggregate_sensor_days(mart)
        .withColumn("cell_minutes", explode(lit(list(cell_minutes))))
        .groupBy(
            "cell_minutes",
            floor(col("lat") / cell_degrees).cast("int").alias("cell_y"),
            floor(col("lon") / cell_degrees).cast("int").alias("cell_x"),
            "utc_date",
        )
        .agg(
            count("*").alias("sensors"),
            F.sum("mart_rows").alias("mart_rows"),
            (F.sum("aqi_sum") / F.sum("mart_rows")).alias("aqi_avg"),
            F.max("aqi_max").alias("aqi_max"),
        )
    )


def interpolate_places(
    mart: DataFrame,
    sensors: DataFrame,
    places: DataFrame,
    k: int = 5,
    within_km: float = 50.0,
) -> DataFrame:
    """Estimate each place's daily AQI from the ``k`` nearest outdoor sensors in range that reported that day.

    Daily sensor means are weighted by inverse squared distance, with distances clamped to at least 1 km.
    """
    points = places.select(
        "place_id", col("lat").alias("latitude"), col("lon").alias("longitude")
    )
    return interpolate_sensor_days(
        _aggregate_sensor_days(filter_outdoor_sensors(mart, sensors)),
        points,
        k,
        within_km,
    )


def interpolate_sensor_days(
    sensor_days: DataFrame, points: DataFrame, k: int, within_km: float
) -> DataFrame:
    """Compute the ``interpolate_places`` estimates from each sensor's ``aqi_sum`` and ``mart_rows`` per ``utc_date``.

    Sensors are stationary, so one search finds ``2 * k`` candidates per place for all dates. A place-day is
    resolved if ``k`` candidates reported, or if no other sensor is in range. Only unresolved place-days
    fall back to a per-date search.
    """
    with scratch_tables(sensor_days.sparkSession) as save:
        sensor_days, input_metrics = save_with_metrics(
            sensor_days, save, dates=collect_set(unix_date("utc_date"))
        )
        search = NearestNeighbourSearch(
            sensor_days.select(*_SENSOR_LOCATION_COLUMNS).distinct(),
            "sensor_index",
            GreatCircle(),
            2 * k,
            within_km,
        )
        candidates = save(search.join(points, "place_id"))
        daily_rank = row_number().over(
            Window.partitionBy(*_PLACE_DAY_KEY).orderBy("rank")
        )
        active_candidates = skew_join(
            candidates, sensor_days, _SENSOR_LOCATION_COLUMNS, ["place_id"]
        ).withColumn("turn", daily_rank)
        estimates = materialize(
            _inverse_distance_weighted_means(active_candidates.filter(col("turn") <= k))
        )

        dates = transform(
            lit(sorted(input_metrics["dates"])).cast("array<int>"), date_from_unix_date
        )
        dense_place_days = candidates.filter(col("rank") == 2 * k).select(
            *points.columns, explode(dates).alias("utc_date")
        )
        unresolved = dense_place_days.join(
            estimates.filter(col("sensors_used") == k), _PLACE_DAY_KEY, "left_anti"
        )
        unresolved, unresolved_metrics = save_with_metrics(
            unresolved, save, rows=count("*")
        )
        if not unresolved_metrics["rows"]:
            return estimates
        search = NearestNeighbourSearch(
            sensor_days, "sensor_index", GreatCircle(), k, within_km, per=["utc_date"]
        )
        fallback_estimates = _inverse_distance_weighted_means(
            search.join(unresolved, "place_id")
        )
        return materialize(
            estimates.join(unresolved, _PLACE_DAY_KEY, "left_anti").unionByName(
                fallback_estimates
            )
        )


def detect_regional_events(mart: DataFrame, above_aqi: int = 100) -> DataFrame:
    """Detect pollution events as connected components of polluted one-degree cells and half-hour windows.

    A cell is polluted in a window if its mean AQI exceeds ``above_aqi``. Two cell-windows are adjacent if
    they are at most one step apart on each spatial axis and in time. An event is identified by its first
    cell-window, ordered by time and then by cell.
    """
    gridded = materialize(
        mart.select(
            floor("latitude").cast("int").alias("cell_y"),
            floor("longitude").cast("int").alias("cell_x"),
            period_number("window_start").alias("window"),
            "sensor_index",
            "aqi",
        )
    )
    polluted = materialize(_find_polluted_runs(gridded, above_aqi))
    members = materialize(
        with_component(
            polluted, "spell", connected_components(_find_adjacent_runs(polluted))
        )
    )
    events = members.groupBy("component").agg(
        F.min(struct("window", *CELL_KEY)).alias("origin"),
        period_time(F.max("window") + 1).alias("event_end"),
        count("*").alias("cell_windows"),
        count_distinct(*CELL_KEY).alias("cells"),
    )
    sensor_stats = (
        gridded.join(members, [*CELL_KEY, "window"])
        .groupBy("component")
        .agg(
            count_distinct("sensor_index").alias("sensors"),
            F.max("aqi").alias("peak_aqi"),
        )
    )
    return events.join(sensor_stats, "component").select(
        period_time(col("origin.window")).alias("event_start"),
        col("origin.cell_y").alias("origin_y"),
        col("origin.cell_x").alias("origin_x"),
        "event_end",
        "cell_windows",
        "cells",
        "sensors",
        "peak_aqi",
    )


def _aggregate_sensor_days(mart: DataFrame) -> DataFrame:
    position = col("latitude").alias("lat"), col("longitude").alias("lon")
    return mart.groupBy(
        "sensor_index", *position, utc_date("window_start").alias("utc_date")
    ).agg(
        count("*").alias("mart_rows"),
        F.sum("aqi").alias("aqi_sum"),
        F.max("aqi").alias("aqi_max"),
    )


def _inverse_distance_weighted_means(neighbours: DataFrame) -> DataFrame:
    weight = 1 / F.pow(greatest("distance", lit(1.0)), 2)
    return neighbours.groupBy(*_PLACE_DAY_KEY).agg(
        count("*").cast("int").alias("sensors_used"),
        F.min("distance").alias("nearest_km"),
        (F.sum(weight * col("aqi_sum") / col("mart_rows")) / F.sum(weight)).alias(
            "aqi_estimate"
        ),
    )


def _find_polluted_runs(gridded: DataFrame, above_aqi: int) -> DataFrame:
    """Return the polluted cell-windows with a run ID in ``spell``.

    Consecutive windows of a cell share a run ID, which avoids long paths in the graph.
    """
    cell_means = gridded.groupBy(*CELL_KEY, "window").agg(avg("aqi").alias("aqi_avg"))
    offset = col("window") - row_number().over(
        Window.partitionBy(*CELL_KEY).orderBy("window")
    )
    polluted = cell_means.filter(col("aqi_avg") > above_aqi)
    return polluted.select(
        *CELL_KEY, "window", struct(*CELL_KEY, offset.alias("offset")).alias("spell")
    )


def _find_adjacent_runs(polluted: DataFrame) -> DataFrame:
    offsets = [
        [dy, dx, dt] for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS for dt in (-1, 0, 1)
    ]
    join_keys = [*CELL_KEY, "window"]
    neighbours = polluted.withColumn("step", explode(lit(offsets))).select(
        *(
            (col(name) + col("step")[axis]).alias(name)
            for axis, name in enumerate(join_keys)
        ),
        col("spell").alias("a")
    )
    return neighbours.join(polluted, join_keys).select("a", col("spell").alias("b"))
