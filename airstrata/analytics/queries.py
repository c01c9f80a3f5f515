"""Query entry points that run each analysis on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import coverage, dashboards, maps, regions, sketches, timelines
from airstrata.functions.aqi import EPA_2024, AqiScale
from airstrata.functions.clock import HOUR
from airstrata.operators.mart import scored_windows
from airstrata.sources.snapshot import Snapshot
from airstrata.sources.warehouse import Warehouse


def network_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's mean AQI, active sensor count and total measurements."""
    return dashboards.network_totals(Snapshot(spark, folder).mart())


def aqi_category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sensors in each AQI category, based on their latest window."""
    return dashboards.sensors_per_category(Snapshot(spark, folder).mart())


def sensor_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return every active sensor with its place, position and latest AQI."""
    return dashboards.latest_per_sensor(Snapshot(spark, folder).mart())


def channel_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and maximum absolute difference between each sensor's A and B channels."""
    return dashboards.channel_gaps(Snapshot(spark, folder).mart())


def humidity_aqi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network-wide correlation between humidity and AQI."""
    return dashboards.humidity_correlation(Snapshot(spark, folder).mart())


def exceedances_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of PM2.5 readings above 35 for each city with at least one."""
    return dashboards.city_exceedances(Snapshot(spark, folder).mart())


def worst_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the ``k`` cities with the highest mean AQI."""
    return dashboards.rank_cities(Snapshot(spark, folder).mart(), worst_first=True, k=k)


def best_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the ``k`` cities with the lowest mean AQI."""
    return dashboards.rank_cities(
        Snapshot(spark, folder).mart(), worst_first=False, k=k
    )


def city_aqi_trend(
    spark: SparkSession, folder: str, grain_seconds: int = HOUR
) -> DataFrame:
    """Return each city's mean AQI over time, hourly by default."""
    return dashboards.aqi_trend(Snapshot(spark, folder).mart(), grain_seconds)


def country_aqi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's daily mean AQI and its day-over-day change."""
    return regions.daily_country_trend(Snapshot(spark, folder).mart())


def city_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's daily AQI rank within its country and its day-over-day change."""
    return regions.rank_cities_daily(Snapshot(spark, folder).mart())


def geographic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for the network and for each country, area and city."""
    return regions.rollup_regions(Snapshot(spark, folder).mart())


def city_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's diurnal profile: AQI by local solar hour."""
    return regions.solar_hour_profile(Snapshot(spark, folder).mart())


def indoor_outdoor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare indoor and outdoor PM2.5 per city over the same windows."""
    snapshot = Snapshot(spark, folder)
    return regions.compare_indoor_outdoor(
        snapshot.mart(), snapshot.table("dds_sensors")
    )


def city_weather_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation of AQI with humidity, temperature and pressure in each city."""
    return regions.weather_correlations(Snapshot(spark, folder).mart())


def city_limit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days per city on which an outdoor sensor's daily mean PM2.5 exceeded 35."""
    store = Snapshot(spark, folder).store()
    return regions.days_over_limit(scored_windows(store), store.sensors)


def nowcast_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's hourly NowCast, the value that public air-quality maps show as the current AQI."""
    return timelines.compute_nowcast(Snapshot(spark, folder).mart())


def humidity_corrected_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mart row's PM2.5 and AQI, corrected for sensor overestimation at high humidity."""
    return timelines.correct_for_humidity(Snapshot(spark, folder).mart())


def rolling_24h_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's rolling 24-hour PM2.5 mean and its AQI at half-hour intervals."""
    return timelines.trailing_day(scored_windows(Snapshot(spark, folder).store()))


def rescore_revised_bands(
    spark: SparkSession, folder: str, scale: AqiScale = EPA_2024
) -> DataFrame:
    """Recompute historical AQI with revised bands and flag the rows whose category changes."""
    return timelines.rescore(scored_windows(Snapshot(spark, folder).store()), scale)


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's runs of consecutive windows with AQI above 100, with their length and peak."""
    return timelines.detect_episodes(Snapshot(spark, folder).mart())


def fill_window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor's PM2.5 to a regular half-hour grid, interpolating short gaps."""
    return timelines.resample_and_interpolate(Snapshot(spark, folder).mart())


def aqi_map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily AQI into map grid cells at three zoom levels."""
    return maps.aggregate_daily_cells(Snapshot(spark, folder).mart())


def estimate_place_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily AQI of each gazetteer place from nearby outdoor sensors."""
    snapshot = Snapshot(spark, folder)
    return maps.interpolate_places(
        snapshot.mart(), snapshot.table("dds_sensors"), snapshot.places()
    )


def smog_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect regional pollution events spanning adjacent grid cells and time windows."""
    return maps.detect_regional_events(Snapshot(spark, folder).mart())


def sensor_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-located sensors into sites."""
    return coverage.cluster_into_sites(Snapshot(spark, folder).table("dds_locations"))


def plan_new_sensor_places(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Select the ``k`` places where new sensors would close the largest coverage gaps."""
    snapshot = Snapshot(spark, folder)
    return coverage.select_k_centre_places(
        snapshot.places(), snapshot.table("dds_locations"), k
    )


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Write a HyperLogLog sketch per country and day, and return the estimated active sensor counts with totals."""
    table = Warehouse.sandbox(spark).table(sketches.ACTIVITY_SKETCHES)
    table.append(
        sketches.activity_sketches(
            **Snapshot(spark, folder).detail("records", "locations")
        )
    )
    return sketches.merge_activity_sketches(table.read())


def approx_pm25_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median, 90th and 98th percentile of each city's PM2.5 readings."""
    return sketches.approx_city_quantiles(Snapshot(spark, folder).store())


def sample_humidity_aqi(
    spark: SparkSession, folder: str, per_category: int = 500
) -> DataFrame:
    """Return a deterministic sample for the humidity/AQI scatter plot, stratified to keep rare categories visible."""
    return sketches.stratified_sample(Snapshot(spark, folder).mart(), per_category)
