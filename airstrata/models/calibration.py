"""Estimate systematic sensor errors, both between a sensor's two channels and relative to its city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    log1p,
    try_divide,
    var_pop,
    when,
)

from airstrata.functions.stats import correlation, has_variation
from airstrata.operators.mart import filter_outdoor_sensors
from airstrata.operators.validation import build_validity_filter
from airstrata.schemas import CITY_KEY, MART_KEY
from airstrata.sources.scratch import SaveFn, materialize, scratch_tables


def fit_channel_regressions(raw: DataFrame, min_readings: int = 10) -> DataFrame:
    """Regress channel B on channel A per sensor by least squares. A healthy sensor has slope 1 and intercept 0.

    Only the two channels have to be in range, since faulty sensors tend to fail other validation rules too.
    """
    a, b = col("pm2_5_a"), col("pm2_5_b")
    slope = when(has_variation(a), try_divide(covar_pop(a, b), var_pop(a)))
    fits = (
        raw.filter(build_validity_filter("sensor_index", "pm2_5_a", "pm2_5_b"))
        .groupBy("sensor_index")
        .agg(
            count("*").alias("readings"),
            slope.alias("slope"),
            (avg(b) - slope * avg(a)).alias("intercept"),
            F.pow(correlation(a, b, constant_below=0.0), 2).alias("r_squared"),
        )
    )
    return fits.filter(col("readings") >= min_readings)


def estimate_sensor_biases(
    mart: DataFrame, sensors: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each outdoor sensor's multiplicative bias relative to its city's PM2.5 level.

    ``ln(1 + PM2.5)`` is decomposed into a level per city and window and a bias per sensor by backfitting: each
    is set in turn to the mean residual of the other. The two are identifiable only in windows where the city
    has at least two sensors. Levels are aggregated and materialized, so Spark can broadcast them if they are
    small, or otherwise split the skewed join partitions of large cities.
    """
    city_window_key = ["first_sensor", "window_start"]
    y = col("y")
    bias = avg(y - col("level"))
    with scratch_tables(mart.sparkSession) as save:
        observations = _filter_multi_sensor_windows(
            filter_outdoor_sensors(mart, sensors), save
        )
        levels = save(observations.groupBy(*city_window_key).agg(avg(y).alias("level")))
        for _ in range(iterations - 1):
            with_bias = observations.join(levels, city_window_key).withColumn(
                "bias", bias.over(Window.partitionBy("sensor_index"))
            )
            levels = save(
                with_bias.groupBy(*city_window_key).agg(
                    avg(y - col("bias")).alias("level")
                )
            )
        by_sensor = observations.join(levels, city_window_key).groupBy("sensor_index")
        return materialize(
            by_sensor.agg(
                count("*").alias("window_count"), exp(bias).alias("bias_factor")
            )
        )


def _filter_multi_sensor_windows(mart: DataFrame, save: SaveFn) -> DataFrame:
    """Keep city-windows with at least two sensors, using the lowest sensor index as a compact surrogate city key."""
    observations = save(
        mart.select(*CITY_KEY, *MART_KEY, log1p("pm2_5_avg").alias("y"))
    )
    city_window_key = [*CITY_KEY, "window_start"]
    groups = observations.groupBy(*city_window_key).agg(
        F.min("sensor_index").alias("first_sensor"), count("*").alias("sensors")
    )
    filtered = observations.join(
        save(groups.filter(col("sensors") >= 2)), city_window_key
    )
    return save(filtered.select("first_sensor", *MART_KEY, "y"))
