import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from airstrata.functions.aqi import (
    EPA_2012,
    EPA_2024,
    aqi,
    category,
    tenths,
    thousandths,
)
from airstrata.operators.mart import mart_rows, add_aqi_columns
from tests.building import NAN, make_df, make_reading, store, tuples


def apply_column_function(spark, values, column_fn):
    df = make_df(spark, {"position": "int", "value": "double"}, enumerate(values))
    return [
        value for _, value in tuples(df.withColumn("value", column_fn(col("value"))))
    ]


def reference_aqi(concentration: Fraction, scale) -> int:
    for band in scale.bands:
        low = Fraction(str(band.low))
        high = Fraction(str(band.high))
        if low <= concentration <= high:
            return round(
                (band.high_index - band.low_index)
                * (concentration - low)
                / (high - low)
                + band.low_index
            )
    return scale.beyond or 0


@pytest.mark.parametrize("scale", [EPA_2012, EPA_2024], ids=["2012", "2024"])
def test_aqi_matches_rational_arithmetic_at_every_tenth(spark, scale):
    scores = apply_column_function(
        spark, [step / 10 for step in range(5100)], lambda value: aqi(value, scale)
    )
    assert scores == [reference_aqi(Fraction(step, 10), scale) for step in range(5100)]
    assert scores[:5005] == sorted(scores[:5005])


def test_aqi_for_known_concentrations(spark):
    expected_aqi = {
        0.0: 0,
        0.6: 2,
        1.8: 8,
        3.0: 12,
        12.09: 50,
        12.1: 51,
        20.0: 68,
        35.49: 100,
        35.5: 101,
        500.49: 500,
    }
    assert apply_column_function(spark, list(expected_aqi), aqi) == list(
        expected_aqi.values()
    )


def test_invalid_concentrations_return_zero_aqi_and_null_category(spark):
    values = [None, NAN, -0.01, -math.inf, 500.5, 1e308, math.inf]
    scored_df = add_aqi_columns(
        make_df(spark, {"pm2_5": "double"}, [(value,) for value in values])
    )
    assert tuples(scored_df, "aqi", "aqi_category") == [(0, None)] * len(values)


def test_tenths_matches_decimal_truncation_at_float_boundaries(spark):
    values = [
        math.nextafter(step / 10, towards)
        for step in range(1, 5005)
        for towards in (0, step / 10, 999)
    ]
    assert apply_column_function(spark, values, tenths) == [
        int(Decimal(repr(value)) * 10) for value in values
    ]


def test_thousandths_matches_decimal_half_up_rounding(spark):
    values = [
        math.nextafter(step / 2000, towards)
        for step in range(1, 10**6, 197)
        for towards in (0, step / 2000)
    ]
    expected = [
        int((Decimal(repr(value)) * 1000).quantize(1, ROUND_HALF_UP))
        for value in values
    ]
    assert apply_column_function(spark, values, thousandths) == expected


def test_category_boundaries(spark):
    names = [
        "Good",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
    ]
    assert (
        apply_column_function(spark, [50, 100, 150, 200, 300, 500], category) == names
    )
    assert apply_column_function(
        spark, [0, 51, 101, 151, 201, 301, None], category
    ) == [*names, None]


def test_window_aqi_uses_exact_mean(spark):
    assert (0.1 + 0.7) / 2 < 0.4
    readings = [make_reading(1, pm2_5=0.1), make_reading(2, pm2_5=0.7)]
    assert tuples(mart_rows(store(spark, readings)), "aqi") == [(2,)]
