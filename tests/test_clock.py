from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from airstrata.functions.clock import (
    Interval,
    as_utc,
    month_key,
    period_start,
    solar_hour,
    utc_date,
)
from tests.building import at, make_df, tuples


def create_timestamp_df(spark, *values):
    return make_df(spark, {"time": "timestamp"}, [(value,) for value in values])


def test_windows_dates_and_months_use_utc(spark):
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)
    df = create_timestamp_df(spark, before_1970, at(30, -0.5), at(30))
    result_df = df.select(
        period_start("time"), utc_date("time"), month_key("time")
    ).toDF("start", "date", "month")
    assert tuples(result_df) == [
        (datetime(1969, 12, 31, 23, 30, tzinfo=UTC), date(1969, 12, 31), 196912),
        (at(0), date(2024, 1, 31), 202401),
        (at(30), date(2024, 2, 1), 202402),
    ]


def test_interval_includes_start_and_excludes_end(spark):
    df = create_timestamp_df(spark, at(0, -1), at(0), at(30, -0.001), at(30))
    assert tuples(df.filter(Interval.between(at(0), at(30)).contains(col("time")))) == [
        (at(0),),
        (at(30, -0.001),),
    ]


def test_interval_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Interval.between(at(30), at(0))


def test_naive_timestamp_is_treated_as_utc():
    assert as_utc("2024-01-31T23:30") == as_utc("2024-02-01T01:30+02:00") == at(0)


def test_solar_hour_wraps_in_both_directions(spark):
    df = make_df(
        spark, {"longitude": "double"}, [(-180.0,), (-7.6,), (-7.5,), (7.5,), (180.0,)]
    )
    hours_df = df.withColumn("hour", solar_hour(lit(at(30)), col("longitude")))
    assert [hour for _, hour in tuples(hours_df)] == [12, 23, 0, 1, 12]
