"""Compare cities, areas and countries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    lag,
    lit,
    percentile,
    rank,
    try_divide,
    when,
)

from airstrata import schemas
from airstrata.analytics.dashboards import aqi_trend
from airstrata.functions.aqi import EXCEEDANCE_LIMIT
from airstrata.functions.clock import DAY, solar_hour, utc_date
from airstrata.functions.stats import correlation
from airstrata.operators.keyed import union_all
from airstrata.operators.mart import filter_outdoor_sensors
from airstrata.schemas import CITY_KEY, INDOOR, OUTDOOR
from airstrata.sources.scratch import checkpoint


def daily_country_trend(mart: DataFrame) -> DataFrame:
    """Return each country's mean AQI per UTC day and its change from the previous calendar day."""
    country_days = aqi_trend(mart, DAY, by=["country_code"]).withColumn(
        "period_start", utc_date("period_start")
    )
    country_days = country_days.withColumnRenamed("period_start", "utc_date")
    return country_days.withColumn(
        "aqi_change", col("aqi_avg") - _previous_day_value("aqi_avg", ["country_code"])
    )


def rank_cities_daily(mart: DataFrame) -> DataFrame:
    """Rank cities by daily mean AQI within each country, worst first, with the day-over-day rank change.

    Ranking runs on one row per city and day, so partition size is bounded by the gazetteer rather than
    by the number of readings.
    """
    city_days = mart.groupBy(*CITY_KEY, utc_date("window_start").alias("utc_date")).agg(
        avg("aqi").alias("aqi_avg")
    )
    rank_window = Window.partitionBy("country_code", "utc_date").orderBy(
        desc("aqi_avg")
    )
    return (
        city_days.withColumn("city_rank", rank().over(rank_window))
        .withColumn("previous_rank", _previous_day_value("city_rank", CITY_KEY))
        .withColumn("rank_change", col("previous_rank") - col("city_rank"))
    )


def rollup_regions(mart: DataFrame) -> DataFrame:
    """Roll up totals to city, area, country and network level; labels finer than a row's level are null.

    Each sensor has one stored place, so pre-aggregating per sensor makes the sensor counts additive.
    """
    sensor_totals = mart.groupBy("sensor_index", *CITY_KEY).agg(
        count("*").alias("mart_rows"),
        F.sum("measurements").alias("measurements"),
        F.sum("exceed_35_cnt").alias("exceedances"),
        F.sum("aqi").alias("aqi_sum"),
        F.max("aqi").alias("aqi_max"),
    )
    sensor_totals = checkpoint(sensor_totals)
    agg_exprs = [
        count("*").alias("sensors"),
        F.sum("measurements").alias("measurements"),
        F.sum("exceedances").alias("exceedances"),
        (F.sum("aqi_sum") / F.sum("mart_rows")).alias("aqi_avg"),
        F.max("aqi_max").alias("aqi_max"),
    ]
    levels = array(*map(lit, ("city", "area", "country", "network")))
    geo_level = levels[bit_count(grouping_id())].alias("geo_level")
    # Rollup returns no rows for empty input, so compute the network row separately to always include it.
    grand_total = sensor_totals.agg(lit("network").alias("geo_level"), *agg_exprs)
    subtotals = (
        sensor_totals.rollup(*CITY_KEY)
        .agg(geo_level, *agg_exprs)
        .filter(col("geo_level") != "network")
    )
    return union_all([subtotals, grand_total]).select(
        "geo_level", *CITY_KEY, *grand_total.columns[1:]
    )


def solar_hour_profile(mart: DataFrame) -> DataFrame:
    """Return each city's mean and exact median AQI per local solar hour, across all days.

    The median is computed from a histogram, which has at most 501 bins regardless of city size.
    """
    hour = solar_hour("window_start", col("longitude")).alias("solar_hour")
    histogram = mart.groupBy(*CITY_KEY, hour, "aqi").agg(count("*").alias("rows"))
    return histogram.groupBy(*CITY_KEY, "solar_hour").agg(
        F.sum("rows").alias("mart_rows"),
        (F.sum(col("aqi") * col("rows")) / F.sum("rows")).alias("aqi_avg"),
        percentile("aqi", 0.5, col("rows")).alias("aqi_median"),
    )


def compare_indoor_outdoor(mart: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare each city's mean indoor and outdoor PM2.5 over the windows that have both."""
    enriched = mart.join(
        sensors.select("sensor_index", "location_type"), "sensor_index"
    )
    indoor_avg, outdoor_avg = (
        avg(when(col("location_type") == location_type, col("pm2_5_avg")))
        for location_type in (INDOOR, OUTDOOR)
    )
    city_windows = enriched.groupBy(*CITY_KEY, "window_start").agg(
        indoor_avg.alias("indoor"), outdoor_avg.alias("outdoor")
    )
    cities = (
        city_windows.filter(col("indoor").isNotNull() & col("outdoor").isNotNull())
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("paired_windows"),
            avg("indoor").alias("indoor_pm2_5"),
            avg("outdoor").alias("outdoor_pm2_5"),
        )
    )
    return cities.withColumn(
        "indoor_ratio", try_divide("indoor_pm2_5", "outdoor_pm2_5")
    )


def days_over_limit(
    windows: DataFrame,
    sensors: DataFrame,
    limit: float = EXCEEDANCE_LIMIT,
    min_windows: int = 36,
) -> DataFrame:
    """Count the UTC days per city on which an outdoor sensor's daily mean PM2.5 exceeded ``limit``.

    Air-quality standards apply to daily means, not single readings. A sensor-day is valid only if it has
    at least ``min_windows`` scored windows. A city's daily value is the maximum over its valid sensor-days.
    """
    sensor_days = (
        filter_outdoor_sensors(windows, sensors)
        .groupBy(*CITY_KEY, "sensor_index", utc_date("window_start").alias("utc_date"))
        .agg(
            count("*").alias("windows"),
            (F.sum("pm2_5_thousandths") / (F.sum("measurements") * 1000)).alias("mean"),
        )
    )
    valid_sensor_days = sensor_days.filter(col("windows") >= min_windows)
    city_days = valid_sensor_days.groupBy(*CITY_KEY, "utc_date").agg(
        F.max("mean").alias("mean")
    )
    return city_days.groupBy(*CITY_KEY).agg(
        count("*").alias("days_judged"),
        count_if(col("mean") > limit).alias("days_over_limit"),
        F.max("mean").alias("worst_daily_pm2_5"),
    )


def weather_correlations(mart: DataFrame) -> DataFrame:
    """Return the Pearson correlation of AQI with humidity, temperature and pressure for each city."""
    return mart.groupBy(*CITY_KEY).agg(
        count("*").alias("mart_rows"),
        *(
            correlation("aqi", f"{name}_avg").alias(f"{name}_corr")
            for name in schemas.WEATHER_VALUES
        ),
    )


def _previous_day_value(value_col: str, partition_cols: Sequence[str]) -> Column:
    """Return ``value_col`` for the previous calendar day in the same partition, or null if that day has no row."""
    date_window = Window.partitionBy(*partition_cols).orderBy("utc_date")
    return when(
        datediff("utc_date", lag("utc_date").over(date_window)) == 1,
        lag(value_col).over(date_window),
    )
