"""Forecast each sensor's PM2.5 and exceedance probability over a two-hour horizon.

A single global model covers all sensors, so a new sensor can be scored from its first window. To avoid leakage,
features use no future data, and training excludes rows whose targets reach the cutoff.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, expm1, greatest, lit, log1p, sin

from airstrata.functions.aqi import EXCEEDANCE_LIMIT
from airstrata.functions.clock import (
    DAY,
    HOUR,
    WINDOW_SECONDS,
    TimestampLike,
    timestamp_literal,
    period_number,
    add_seconds,
    solar_hour,
)
from airstrata.functions.stats import clip
from airstrata.models.training import (
    ScoringResult,
    fit_predict_classification,
    fit_predict_regression,
    report_metrics,
    with_features,
)
from airstrata.schemas import MART_KEY
from airstrata.sources.scratch import materialize

HORIZON_SECONDS = 2 * HOUR
MAX_PM2_5 = 500.0

_HORIZON_WINDOWS = HORIZON_SECONDS // WINDOW_SECONDS
_WINDOWS_PER_DAY = DAY // WINDOW_SECONDS


def forecast_concentration(
    mart: DataFrame, cutoff: TimestampLike, model_folder: str
) -> ScoringResult:
    """Forecast the mean PM2.5 two hours after each window from ``cutoff`` on.

    The model predicts the change in log PM2.5, so that a few sensors with very high readings do not dominate
    the fit. The metrics are the mean absolute errors of the model and of a persistence (no-change) baseline.
    """
    actual = _range_aggregate(F.max("pm2_5_avg"), _HORIZON_WINDOWS, _HORIZON_WINDOWS)
    targets = {
        "current_pm2_5": col("pm2_5_avg"),
        "actual_pm2_5": actual,
        "label": log1p(actual) - _level(),
    }
    train_df, test_df = _build_train_test_sets(mart, targets, cutoff)
    predictions = fit_predict_regression(train_df, test_df, model_folder)
    forecast = clip(expm1(log1p("current_pm2_5") + col("prediction")), 0.0, MAX_PM2_5)
    forecast_df = predictions.select(
        *MART_KEY, "current_pm2_5", forecast.alias("forecast_pm2_5"), "actual_pm2_5"
    )
    errors = forecast_df.agg(
        avg(F.abs(col("forecast_pm2_5") - col("actual_pm2_5"))).alias("model_error"),
        avg(F.abs(col("current_pm2_5") - col("actual_pm2_5"))).alias("baseline_error"),
    )
    return report_metrics(forecast_df, model_folder, **errors.first().asDict())


def forecast_exceedance(
    mart: DataFrame, cutoff: TimestampLike, model_folder: str
) -> ScoringResult:
    """Predict the probability of a reading above the limit in the two hours after each window from ``cutoff`` on."""
    label = (_range_aggregate(F.max("exceed_35_cnt"), 1, _HORIZON_WINDOWS) > 0).cast(
        "int"
    )
    scored, metrics = fit_predict_classification(
        *_build_train_test_sets(mart, {"label": label}, cutoff), model_folder
    )
    return ScoringResult(scored.select(*MART_KEY, "label", "probability"), metrics)


def _build_train_test_sets(
    mart: DataFrame, targets: dict[str, Column], cutoff: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    """Add targets and features, then split at ``cutoff`` into a labelled training set and a test set."""
    labelled = mart.withColumn("window", period_number("window_start")).withColumns(
        targets
    )
    examples = materialize(
        with_features(labelled, _history_features()).select(
            *MART_KEY, *targets, "features"
        )
    )
    window_start = col("window_start")
    is_train = col("label").isNotNull() & (
        add_seconds(window_start, HORIZON_SECONDS) < timestamp_literal(cutoff)
    )
    return examples.filter(is_train), examples.filter(
        window_start >= timestamp_literal(cutoff)
    )


def _history_features() -> dict[str, Column]:
    level = _level()
    hour_angle = solar_hour("window_start", col("longitude")) * (2 * math.pi / 24)
    return {
        "level": level,
        "above_limit": greatest(level - math.log1p(EXCEEDANCE_LIMIT), lit(0.0)),
        "trough": log1p("pm2_5_min") - level,
        "peak": log1p("pm2_5_max") - level,
        "previous_window": _range_aggregate(avg(level), -1, -1) - level,
        "past_two_hours": _range_aggregate(avg(level), -_HORIZON_WINDOWS, -1) - level,
        "past_day": _range_aggregate(avg(level), -_WINDOWS_PER_DAY, -1) - level,
        "change_yesterday": _range_aggregate(
            avg(level),
            _HORIZON_WINDOWS - _WINDOWS_PER_DAY - 1,
            _HORIZON_WINDOWS - _WINDOWS_PER_DAY + 1,
        )
        - _range_aggregate(avg(level), -_WINDOWS_PER_DAY - 1, -_WINDOWS_PER_DAY + 1),
        "exceeding_share": _range_aggregate(
            avg((col("exceed_35_cnt") > 0).cast("int")), -_WINDOWS_PER_DAY, 0
        ),
        "humidity": col("humidity_avg") / 100,
        "daily_sine": sin(hour_angle),
        "daily_cosine": cos(hour_angle),
        "twice_daily_sine": sin(2 * hour_angle),
        "twice_daily_cosine": cos(2 * hour_angle),
    }


def _level() -> Column:
    return log1p("pm2_5_avg")


def _range_aggregate(aggregate: Column, start: int, end: int) -> Column:
    """Apply an aggregate per sensor over a range frame ``start`` to ``end`` half-hour windows from the current row."""
    return aggregate.over(
        Window.partitionBy("sensor_index").orderBy("window").rangeBetween(start, end)
    )
