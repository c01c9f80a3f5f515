"""Approximate aggregations using bounded-size sketches, and stratified sampling for charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from airstrata.functions.aqi import category
from airstrata.functions.clock import utc_date
from airstrata.operators.detail import DetailStore, fill_missing_labels
from airstrata.operators.keyed import join_dimension, union_all
from airstrata.schemas import CITY_KEY, MART_KEY
from airstrata.sources.layout import Layout
from airstrata.sources.scratch import materialize

ACTIVITY_SKETCHES = Layout(
    "mart/activity_sketches",
    {
        "country_code": "string",
        "utc_date": "date",
        "record_count": "bigint",
        "sensors_sketch": "binary",
    },
    key=("country_code", "utc_date"),
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of readings divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

_SAMPLE_SALT_BUCKETS = 64


def activity_sketches(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the exact record count and a mergeable HyperLogLog sketch of sensors per country and UTC day."""
    sensor_days = records.groupBy(
        "sensor_index", utc_date("time_stamp").alias("utc_date")
    ).count()
    return (
        sensor_days.join(fill_missing_labels(locations), "sensor_index")
        .groupBy("country_code", "utc_date")
        .agg(
            F.sum("count").alias("record_count"),
            hll_sketch_agg("sensor_index", SKETCH_BITS).alias("sensors_sketch"),
        )
    )


def merge_activity_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate active sensors per country and day, per country, per day and overall; a null key marks a total."""
    agg_exprs = [
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        hll_sketch_estimate(hll_union_agg("sensors_sketch")).alias("active_sensors"),
    ]
    country_col, date_col = ACTIVITY_SKETCHES.key
    subtotals = sketches.groupingSets(
        [[country_col, date_col], [country_col], [date_col]], country_col, date_col
    ).agg(*agg_exprs)
    return union_all([subtotals, sketches.agg(*agg_exprs)])


def approx_city_quantiles(store: DetailStore) -> DataFrame:
    """Return the approximate median, 90th and 98th percentile of each city's PM2.5 readings, without interpolation."""
    sensor_locations = fill_missing_labels(store.locations).join(
        store.sensors, "sensor_index", "left_semi"
    )
    readings = join_dimension(
        store.readings(), sensor_locations, "sensor_index", spread_by="record_id"
    )
    summaries = readings.groupBy(*CITY_KEY).agg(
        count("*").alias("measurements"),
        percentile_approx("pm2_5", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summaries.select(*CITY_KEY, "measurements", *quantile_cols)


def stratified_sample(
    mart: DataFrame, per_category: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_category`` mart rows per AQI category, weighted to represent the whole category.

    The rows with the lowest key hashes are selected, so the result does not depend on row order. Rows are
    first sampled within salt buckets, so no single task sorts a whole category.
    """
    population = materialize(
        mart.select(
            *MART_KEY, "humidity_avg", "aqi", category(col("aqi")).alias("aqi_category")
        )
    )
    key_hash = xxhash64(lit(seed), *MART_KEY)
    sampled = population.withColumns(
        {"ticket": key_hash, "salt": pmod(key_hash, lit(_SAMPLE_SALT_BUCKETS))}
    )
    for partition_cols in (["aqi_category", "salt"], ["aqi_category"]):
        row_num = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("ticket", *MART_KEY)
        )
        sampled = sampled.withColumn("turn", row_num).filter(
            col("turn") <= per_category
        )
    weight = greatest(count("*") / per_category, lit(1.0))
    weights = population.groupBy("aqi_category").agg(weight.alias("sample_weight"))
    return sampled.join(weights, "aqi_category").select(
        *population.columns, "sample_weight"
    )
