"""Streaming aggregations. Each micro-batch upserts the rows it changes, so open windows can be queried too."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, window
from pyspark.sql.streaming import StreamingQuery

from airstrata import schemas
from airstrata.functions.aqi import aqi
from airstrata.functions.clock import HOUR, WINDOW_SECONDS
from airstrata.operators.detail import fill_missing_labels
from airstrata.operators.documents import is_late, parse_documents, filter_well_formed
from airstrata.operators.keyed import join_dimension
from airstrata.operators.mart import enrich_window_stats, mean_aqi, reading_measures
from airstrata.operators.validation import (
    DOCUMENT_RULES,
    build_validity_filter,
    valid_readings,
)
from airstrata.schemas import CITY_KEY
from airstrata.sources.layout import Layout, by_id, by_period
from airstrata.sources.scratch import scratch_tables
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import (
    MAX_DELAY_SECONDS,
    with_arrival_watermark,
    prepare_live_mart,
    build_upsert_writer,
    start,
    filter_on_time_readings,
)

CITY_WINDOWS = Layout(
    "live/city_windows",
    {
        **dict.fromkeys(CITY_KEY, "string"),
        "window_start": "timestamp",
        "window_end": "timestamp",
        "measurements": "bigint",
        "exceed_35_cnt": "bigint",
        "pm2_5_avg": "double",
        "aqi": "int",
    },
    key=(*CITY_KEY, "window_start"),
    partitions=(by_period("window_start", "hour", HOUR),),
    order=("window_start",),
)
LATEST_READINGS = Layout(
    "live/latest_readings",
    {
        "sensor_index": "bigint",
        "record_id": "bigint",
        "time_stamp": "timestamp",
        **schemas.POSITION,
        "pm2_5": "double",
        "aqi": "int",
        "readings": "bigint",
    },
    key=("sensor_index",),
    partitions=(by_id("sensor_index"),),
)


def aggregate_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate documents that arrive in ``fetched_at`` order directly into the mart, for known sensors only.

    A document that lands after its half-hour window has ended is dropped, as a scheduled run would also miss it.
    """
    prepare_live_mart(warehouse.mart)
    valid_df = filter_well_formed(parse_documents(documents)).filter(
        build_validity_filter(rules=DOCUMENT_RULES) & ~is_late()
    )
    stats_df = (
        with_arrival_watermark(valid_df, "fetched_at", WINDOW_SECONDS)
        .groupBy("sensor_index", window("time_stamp", f"{WINDOW_SECONDS} seconds"))
        .agg(*reading_measures())
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch first: a join may stop reading early, but state is only committed once it is fully read.
        with scratch_tables(warehouse.spark) as save:
            warehouse.mart.put(enrich_window_stats(save(batch_df), sensors, locations))

    writer = (
        _with_window_bounds(stats_df)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return start(writer, warehouse, "aggregate_documents", every)


def monitor_cities(
    warehouse: Warehouse,
    raw: DataFrame,
    locations: DataFrame,
    every: str | None = None,
    length: str = "60 minutes",
    slide: str = "10 minutes",
) -> StreamingQuery:
    """Maintain each city's PM2.5 and AQI over sliding windows in ``live/city_windows``.

    Readings must arrive in ``load_ts`` order. Sensors missing from ``locations`` are excluded.
    """
    readings_df = with_arrival_watermark(
        filter_on_time_readings(raw), "load_ts", MAX_DELAY_SECONDS
    )
    cities_df = fill_missing_labels(locations).select("sensor_index", *CITY_KEY)
    stats_df = (
        join_dimension(readings_df, cities_df, "sensor_index", spread_by="record_id")
        .groupBy(*CITY_KEY, window("time_stamp", length, slide))
        .agg(*reading_measures())
    )
    city_windows_df = (
        _with_window_bounds(stats_df)
        .withColumn("aqi", mean_aqi())
        .select(*CITY_WINDOWS.schema)
    )
    return start(
        build_upsert_writer(warehouse.table(CITY_WINDOWS), city_windows_df),
        warehouse,
        "monitor_cities",
        every,
    )


def track_latest_readings(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each sensor's latest valid reading and its AQI in ``live/latest_readings``, regardless of arrival order."""
    latest_reading = F.max(
        struct("time_stamp", "record_id", *schemas.POSITION, "pm2_5")
    )
    per_sensor_df = (
        valid_readings(raw)
        .groupBy("sensor_index")
        .agg(latest_reading.alias("latest"), count("*").alias("readings"))
    )
    latest_df = per_sensor_df.select("sensor_index", "latest.*", "readings").withColumn(
        "aqi", aqi(col("pm2_5"))
    )
    return start(
        build_upsert_writer(warehouse.table(LATEST_READINGS), latest_df),
        warehouse,
        "track_latest_readings",
        every,
    )


def _with_window_bounds(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    ).drop("window")
