"""Unsupervised anomaly detection for sensor-days.

Each sensor-day is summarised by a few features. The baseline is estimated robustly: features are scaled by their
median and interdecile range, and their covariance is computed from inliers only. The score is the Mahalanobis
distance, which captures unusual combinations of features as well as unusual individual values.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from airstrata.functions.clock import utc_date
from airstrata.operators.ordered import assign_row_numbers
from airstrata.operators.validation import is_valid, build_validity_filter
from airstrata.sources.scratch import materialize

# Days with any feature beyond this many standard deviations are excluded from the covariance estimate.
INLIER_THRESHOLD = 3.5

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
# Lower bound on a feature's scale. Without it, any deviation in a near-constant feature has an infinite z-score.
_MIN_SCALE = 0.05
# Added to the diagonal of the covariance matrix to keep it invertible.
_RIDGE = 0.1
_MAX_PRESSURE = 2000.0


def compute_daily_features(raw: DataFrame) -> DataFrame:
    """Aggregate features per sensor and UTC day. In-range values are used even if the rest of the row is invalid."""
    return (
        raw.filter(build_validity_filter("sensor_index"))
        .groupBy("sensor_index", utc_date("time_stamp").alias("utc_date"))
        .agg(
            count("*").alias("readings"),
            *(expr.alias(name) for name, expr in _feature_expressions().items()),
        )
    )


def rank_anomalous_days(raw: DataFrame) -> DataFrame:
    """Return each sensor-day with its ``anomaly_score``, 1-based ``anomaly_rank`` and most anomalous feature."""
    feature_names = list(_feature_expressions())
    daily_features = materialize(compute_daily_features(raw))
    scaled = daily_features.withColumns(_robust_z_scores(daily_features, feature_names))
    max_deviation = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("trait"))
            for name in feature_names
        )
    )
    whitening = _compute_whitening_matrix(
        scaled.filter(max_deviation["size"] <= INLIER_THRESHOLD), feature_names
    )
    whitened_exprs = (
        " + ".join(f"{weight!r}D * {name}" for weight, name in zip(row, feature_names))
        for row in whitening.tolist()
    )
    score = F.round(
        sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))), 6
    )
    scored = scaled.select(
        "sensor_index",
        "utc_date",
        "readings",
        score.alias("anomaly_score"),
        max_deviation["trait"].alias("main_trait"),
    )
    sort_cols = ["normality", "sensor_index", "utc_date"]
    ranked = assign_row_numbers(
        scored.withColumn("normality", -col("anomaly_score")), sort_cols, "anomaly_rank"
    )
    return ranked.rows.drop("normality")


def _feature_expressions() -> dict[str, Column]:
    def valid_or_null(field: str) -> Column:
        return when(build_validity_filter(field), col(field))

    log_pm2_5 = log1p(valid_or_null("pm2_5"))
    return {
        "pm2_5_level": avg(log_pm2_5),
        "pm2_5_variation": stddev_pop(log_pm2_5),
        "pm2_5_peak": F.max(log_pm2_5) - avg(log_pm2_5),
        "fine_share": avg(
            try_divide(
                valid_or_null("pm2_5"), valid_or_null("pm2_5") + valid_or_null("pm10_0")
            )
        ),
        "channel_gap": avg(
            F.abs(log1p(valid_or_null("pm2_5_a")) - log1p(valid_or_null("pm2_5_b")))
        ),
        "humidity_level": avg(valid_or_null("humidity")),
        "temperature_level": avg(valid_or_null("temperature")),
        "temperature_variation": stddev_pop(valid_or_null("temperature")),
        "pressure_variation": stddev_pop(
            when(col("pressure") < _MAX_PRESSURE, valid_or_null("pressure"))
        ),
        "invalid_share": avg((~is_valid()).cast("double")),
    }


def _robust_z_scores(
    daily_features: DataFrame, feature_names: list[str]
) -> dict[str, Column]:
    """Build a median-centred z-score expression for each feature. Missing values get a z-score of 0."""
    quantiles = daily_features.agg(
        *(
            percentile_approx(name, [0.1, 0.5, 0.9]).alias(name)
            for name in feature_names
        )
    ).first()
    z_scores = {}
    for name in feature_names:
        p10, median, p90 = quantiles[name] or (0.0, 0.0, 0.0)
        scale = max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, _MIN_SCALE)
        z_scores[name] = coalesce((col(name) - median) / scale, lit(0.0))
    return z_scores


def _compute_whitening_matrix(
    inliers: DataFrame, feature_names: list[str]
) -> np.ndarray:
    """Compute the matrix that transforms scaled features into uncorrelated features with unit variance."""
    second_moments = inliers.selectExpr(
        *(
            f"coalesce(avg({x} * {y}), 0)"
            for i, x in enumerate(feature_names)
            for y in feature_names[: i + 1]
        )
    )
    lower = np.zeros((len(feature_names), len(feature_names)))
    lower[np.tril_indices(len(feature_names))] = second_moments.first()
    covariance = lower + np.tril(lower, -1).T + _RIDGE * np.eye(len(feature_names))
    return np.linalg.inv(np.linalg.cholesky(covariance))
