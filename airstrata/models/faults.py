"""Classify channel faults from a reading's measurements, using the service's channel flags as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log1p, sqrt, when

from airstrata.functions.clock import TimestampLike, timestamp_literal
from airstrata.models.training import (
    ScoringResult,
    fit_predict_classification,
    with_features,
)
from airstrata.operators.validation import build_validity_filter


def detect_faults(
    raw: DataFrame, cutoff: TimestampLike, model_folder: str
) -> ScoringResult:
    """Train on readings before ``cutoff`` and predict the probability of a downgraded channel for the rest.

    Only the two channels have to be in range, since faulty sensors tend to fail other validation rules too.
    """
    flags = col("channel_flags")
    valid_readings = raw.filter(
        flags.between(0, 3) & build_validity_filter("pm2_5_a", "pm2_5_b")
    )
    examples = with_features(
        valid_readings.withColumn("label", (flags > 0).cast("int")), _fault_features()
    )
    is_train = col("time_stamp") < timestamp_literal(cutoff)
    scored, metrics = fit_predict_classification(
        examples.filter(is_train), examples.filter(~is_train), model_folder
    )
    return ScoringResult(scored.select("record_id", "label", "probability"), metrics)


def _fault_features() -> dict[str, Column]:
    log_a = log1p("pm2_5_a")
    log_b = log1p("pm2_5_b")
    return {
        "absolute_gap": log1p(F.abs(col("pm2_5_a") - col("pm2_5_b"))),
        "relative_gap": F.abs(log_a - log_b),
        "relative_gap_root": sqrt(F.abs(log_a - log_b)),
        "lower_channel": least(log_a, log_b),
        "humidity": when(
            build_validity_filter("humidity"), (col("humidity") - 50) / 50
        ),
        "temperature": when(
            build_validity_filter("temperature"), (col("temperature") - 68) / 50
        ),
        "weather_unusable": ~coalesce(
            build_validity_filter("humidity", "temperature", "pressure"), lit(False)
        ),
    }
