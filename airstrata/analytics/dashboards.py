"""Aggregations for the overview, sensor and city dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from airstrata import schemas
from airstrata.functions.aqi import category
from airstrata.functions.clock import HOUR, period_start
from airstrata.functions.stats import correlation
from airstrata.operators.keyed import last_per_key
from airstrata.schemas import CITY_KEY


def network_totals(mart: DataFrame) -> DataFrame:
    """Return one row with the mean AQI, the number of distinct sensors in the mart and the total measurements."""
    return mart.agg(
        avg("aqi").alias("aqi_avg"),
        count_distinct("sensor_index").alias("active_sensors"),
        coalesce(F.sum("measurements"), lit(0)).alias("total_measurements"),
    )


def latest_per_sensor(mart: DataFrame) -> DataFrame:
    """Return each sensor's place, position and latest window, regardless of age, for the sensor map."""
    map_rows = mart.select(
        "sensor_index",
        *schemas.PLACE_LABELS,
        *schemas.POSITION,
        "window_start",
        "pm2_5_avg",
        "aqi"
    )
    return last_per_key(map_rows, ["sensor_index"], ["window_start"]).withColumn(
        "aqi_category", category(col("aqi"))
    )


def sensors_per_category(mart: DataFrame) -> DataFrame:
    """Return the number and share of sensors in each AQI category, based on their latest window."""
    latest = mart.groupBy("sensor_index").agg(
        max_by("aqi", "window_start").alias("aqi")
    )
    counts = latest.groupBy(category(col("aqi")).alias("aqi_category")).agg(
        count("*").alias("sensors")
    )
    # There are only six categories, so it is safe to collect them into one row with their total.
    collected = counts.agg(
        collect_list(struct(*counts.columns)).alias("counts"),
        F.sum("sensors").alias("total"),
    )
    with_total = collected.select(inline("counts"), "total")
    return with_total.select(
        *counts.columns, (col("sensors") / col("total")).alias("sensor_share")
    )


def channel_gaps(mart: DataFrame) -> DataFrame:
    """Return each sensor's mean and maximum absolute difference between its two channels' window means.

    The difference is small on healthy hardware.
    """
    abs_diff = F.abs(col("pm2_5_a_avg") - col("pm2_5_b_avg"))
    return mart.groupBy("sensor_index").agg(
        count("*").alias("window_count"),
        avg(abs_diff).alias("gap_avg"),
        F.max(abs_diff).alias("gap_max"),
    )


def humidity_correlation(mart: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation between humidity and AQI, null if either is constant."""
    return mart.agg(
        count("*").alias("pair_count"),
        correlation("humidity_avg", "aqi", constant_below=0.0).alias("correlation"),
    )


def city_exceedances(mart: DataFrame) -> DataFrame:
    """Return the count and share of readings above the PM2.5 limit for each city with at least one."""
    totals = mart.groupBy(*CITY_KEY).agg(
        F.sum("exceed_35_cnt").alias("exceedances"),
        F.sum("measurements").alias("measurements"),
    )
    affected_cities = totals.filter(col("exceedances") > 0)
    return affected_cities.withColumn(
        "exceedance_share", col("exceedances") / col("measurements")
    )


def rank_cities(mart: DataFrame, worst_first: bool, k: int = 10) -> DataFrame:
    """Return the ``k`` cities with the highest or lowest mean AQI, ranked from 1, breaking ties by name."""
    cities = mart.groupBy(*CITY_KEY).agg(
        avg("aqi").alias("aqi_avg"), count("*").alias("mart_rows")
    )
    scored = cities.withColumn(
        "score", -col("aqi_avg") if worst_first else col("aqi_avg")
    )
    top_k = scored.orderBy("score", *CITY_KEY).limit(k)
    collected = top_k.agg(
        sort_array(collect_list(struct("score", *cities.columns))).alias("cities")
    )
    ranked = collected.select(posexplode("cities").alias("position", "entry"))
    return ranked.select((col("position") + 1).alias("city_rank"), "entry.*").drop(
        "score"
    )


def aqi_trend(
    mart: DataFrame, grain_seconds: int = HOUR, by: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Return the mean AQI per place and UTC period. Periods without mart rows are omitted."""
    return mart.groupBy(
        *by, period_start("window_start", grain_seconds).alias("period_start")
    ).agg(
        avg("aqi").alias("aqi_avg"),
        count("*").alias("mart_rows"),
        count_distinct("sensor_index").alias("sensors"),
    )
