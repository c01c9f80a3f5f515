"""Queries that run the models on a snapshot folder. Trained models are saved in the shared checkpoint folder."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.clock import TimestampLike
from airstrata.models import (
    anomalies,
    calibration,
    faults,
    forecasts,
    profiles,
    weather,
)
from airstrata.sources.scratch import new_scratch_folder
from airstrata.sources.snapshot import Snapshot
from airstrata.sources.warehouse import Warehouse


def fit_aqi_weather_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of AQI on humidity, temperature and pressure."""
    return weather.fit_weather_regression(Snapshot(spark, folder).mart())


def calibrate_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Regress channel B on channel A for each sensor to expose gain and offset errors."""
    return calibration.fit_channel_regressions(Snapshot(spark, folder).raw())


def sensor_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each outdoor sensor's systematic bias, controlling for city-wide changes in air quality."""
    snapshot = Snapshot(spark, folder)
    return calibration.estimate_sensor_biases(
        snapshot.mart(), snapshot.table("dds_sensors")
    )


def forecast_pm25(
    spark: SparkSession, folder: str, cutoff: TimestampLike = "2026-07-01T00:00Z"
) -> DataFrame:
    """Return each sensor's forecast and actual PM2.5 two hours ahead, training on data before ``cutoff``."""
    return forecasts.forecast_concentration(
        Snapshot(spark, folder).mart(), cutoff, _create_model_folder(spark)
    ).rows


def predict_exceedance(
    spark: SparkSession, folder: str, cutoff: TimestampLike = "2026-07-01T00:00Z"
) -> DataFrame:
    """Predict the probability of PM2.5 exceeding 35 within two hours, training on data before ``cutoff``."""
    return forecasts.forecast_exceedance(
        Snapshot(spark, folder).mart(), cutoff, _create_model_folder(spark)
    ).rows


def classify_channel_faults(
    spark: SparkSession, folder: str, cutoff: TimestampLike = "2026-07-02T00:00Z"
) -> DataFrame:
    """Predict the probability of a channel fault for each reading, training on data before ``cutoff``."""
    return faults.detect_faults(
        Snapshot(spark, folder).raw(), cutoff, _create_model_folder(spark)
    ).rows


def cluster_daily_profiles(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Cluster sensors by their daily PM2.5 cycle, write the mean profiles and return the cluster assignments."""
    clusters = profiles.cluster_profiles(Snapshot(spark, folder).mart(), k)
    Warehouse.sandbox(spark).table(profiles.MEAN_PROFILES).append(clusters.means)
    return clusters.members


def score_sensor_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sensor-days by an anomaly score based on their particulate, weather and channel readings."""
    return anomalies.rank_anomalous_days(Snapshot(spark, folder).raw())


def _create_model_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "model").path
