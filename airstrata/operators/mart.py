"""Aggregate readings into the mart: particle and weather statistics and AQI per sensor and window."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from airstrata import schemas
from airstrata.functions.aqi import (
    EPA_2012,
    EXCEEDANCE_LIMIT,
    AqiScale,
    aqi_from_mean,
    category,
    aqi_from_tenths,
    tenths,
    thousandths,
)
from airstrata.functions.clock import (
    WINDOW_SECONDS,
    Interval,
    period_number,
    period_start,
    add_seconds,
)
from airstrata.operators.detail import DetailStore, fill_missing_labels


@cache
def reading_measures() -> tuple[Column, ...]:
    """Return the aggregate expressions for valid readings. ``pm2_5_thousandths`` is the exact sum used for the AQI."""
    pm2_5 = col("pm2_5")
    return (
        count("*").alias("measurements"),
        count_if(pm2_5 > EXCEEDANCE_LIMIT).alias("exceed_35_cnt"),
        F.sum(thousandths(pm2_5)).alias("pm2_5_thousandths"),
        F.max(pm2_5).alias("pm2_5_max"),
        F.min(pm2_5).alias("pm2_5_min"),
        *(
            avg(name).alias(f"{name}_avg")
            for name in (*schemas.PARTICLE_VALUES, *schemas.WEATHER_VALUES)
        ),
    )


@cache
def mean_aqi(scale: AqiScale = EPA_2012) -> Column:
    """Return the AQI of the mean PM2.5, computed from ``pm2_5_thousandths`` and ``measurements``."""
    return aqi_from_mean(col("pm2_5_thousandths"), col("measurements"), scale)


def window_stats(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate readings by sensor and window. Windows without readings produce no row."""
    window_start = period_start("time_stamp", window_seconds).alias("window_start")
    stats = readings.groupBy("sensor_index", window_start).agg(*reading_measures())
    return stats.withColumn(
        "window_end", add_seconds(col("window_start"), window_seconds)
    )


def enrich_window_stats(
    stats: DataFrame, sensors: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add location, stored confidence and AQI. Sensors missing from either dimension are dropped.

    The dimensions are joined after aggregation to avoid skew: even a high-volume sensor has one row per window.
    """
    confidences = sensors.select(
        "sensor_index", col("confidence").cast("double").alias("confidence_avg")
    )
    dimensions = confidences.join(fill_missing_labels(locations), "sensor_index")
    return stats.join(dimensions, "sensor_index").withColumn("aqi", mean_aqi())


def scored_windows(
    store: DetailStore, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the mart rows plus ``pm2_5_thousandths``, for jobs that recompute the AQI from exact means."""
    return enrich_window_stats(
        window_stats(store.readings(), window_seconds), store.sensors, store.locations
    )


def mart_rows(store: DetailStore, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute the 23 mart columns from the records that have a match in all five tables."""
    return scored_windows(store, window_seconds).select(*schemas.MART)


def get_window_span(df: DataFrame, time_column: str = "time_stamp") -> Interval:
    """Return the interval from the first to the last half-hour window of ``time_column``; empty if there are no rows."""
    window = period_number(time_column)
    first, last = df.agg(F.min(window), F.max(window)).first()
    return (
        Interval(0, 0)
        if first is None
        else Interval(first * WINDOW_SECONDS, (last + 1) * WINDOW_SECONDS)
    )


def filter_outdoor_sensors(mart: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the mart rows of outdoor sensors. The mart contains both indoor and outdoor sensors."""
    return mart.join(
        sensors.filter(col("location_type") == schemas.OUTDOOR),
        "sensor_index",
        "left_semi",
    )


def add_aqi_columns(readings: DataFrame, scale: AqiScale = EPA_2012) -> DataFrame:
    """Add ``aqi`` and ``aqi_category`` from ``pm2_5``. They are 0 and null if the AQI cannot be computed."""
    return (
        readings.withColumn("_tenths", tenths(col("pm2_5")))
        .withColumn("aqi", aqi_from_tenths(col("_tenths"), scale))
        .withColumns(
            {"aqi": coalesce("aqi", lit(0)), "aqi_category": category(col("aqi"))}
        )
        .drop("_tenths")
    )
