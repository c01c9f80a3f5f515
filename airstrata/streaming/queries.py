"""Streaming jobs exposed as queries over a snapshot folder.

The snapshot's tables are replayed into a sandbox warehouse in arrival order, split into several batches with
a job restart after each one. Each query returns the final output of its job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airstrata import schemas
from airstrata.functions.clock import TimestampLike
from airstrata.operators.detail import Gazetteer
from airstrata.sources.replay import split_into_batches, replay
from airstrata.sources.snapshot import DEFAULT_RUN_TIME, Snapshot
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming import alerts, ingest, layers, monitors, sessions

_FACT_TABLES = ("records", "weather", "particles")


def stream_land_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest API responses and return each poll's outcome, with an alert if most of its requests failed."""
    warehouse = Warehouse.sandbox(spark)
    responses = split_into_batches(
        Snapshot(spark, folder).table("api_responses"), "polled_at"
    )
    replay(partial(ingest.land_responses, warehouse), responses)
    return warehouse.table(ingest.POLL_OUTCOMES).read()


def stream_validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate incoming documents and return each one's route: valid, rejected or malformed."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        partial(ingest.route_documents, warehouse),
        _document_batches(Snapshot(spark, folder)),
    )
    return ingest.read_document_routes(warehouse)


def stream_dedupe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered documents and return the distinct documents."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        partial(ingest.drop_repeated_documents, warehouse),
        _document_batches(Snapshot(spark, folder)),
    )
    return warehouse.table(ingest.DISTINCT_DOCUMENTS).read().drop("digest")


def incremental_refresh(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Incrementally update the raw table, detail store and mart from incoming documents and return the mart."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, **snapshot.detail("sensors", "locations"))
    job = partial(
        layers.follow_documents,
        warehouse,
        gazetteer=Gazetteer(snapshot.places()),
        clock=lambda: run_time,
    )
    replay(job, _document_batches(snapshot))
    return warehouse.mart.read()


def stream_detail_store(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge each batch of raw readings into the three fact tables and return all records with their measurements."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, **snapshot.detail(*_FACT_TABLES))
    replay(
        partial(layers.follow_readings, warehouse, clock=lambda: run_time),
        _reading_batches(snapshot),
    )
    return warehouse.store().readings("left").select(*schemas.COMPLETE_READINGS)


def stream_join_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Join the records, weather and particles streams into complete readings."""
    warehouse = Warehouse.sandbox(spark)
    fact_batches = [
        split_into_batches(table, "load_ts")
        for table in Snapshot(spark, folder).detail(*_FACT_TABLES).values()
    ]
    replay(partial(layers.reassemble_readings, warehouse), *fact_batches)
    return warehouse.table(layers.WHOLE_READINGS).read()


def stream_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the document stream directly into half-hour mart rows, dropping documents too late for their window."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    job = partial(
        monitors.aggregate_documents,
        warehouse,
        **snapshot.detail("sensors", "locations")
    )
    replay(job, _document_batches(snapshot))
    return warehouse.mart.read()


def stream_city_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's PM2.5 and AQI over a one-hour window that slides every ten minutes."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    replay(
        partial(monitors.monitor_cities, warehouse, **snapshot.detail("locations")),
        _reading_batches(snapshot),
    )
    return warehouse.table(monitors.CITY_WINDOWS).read()


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's latest valid reading and its AQI."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        partial(monitors.track_latest_readings, warehouse),
        _reading_batches(Snapshot(spark, folder)),
    )
    return warehouse.table(monitors.LATEST_READINGS).read()


def stream_sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's sessions of continuous reporting, including open sessions."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        partial(sessions.track_sessions, warehouse),
        _reading_batches(Snapshot(spark, folder)),
    )
    sessions.publish_open_sessions(warehouse)
    return sessions.read_all_sessions(warehouse)


def stream_exceedance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert each time a sensor's PM2.5 exceeds 35. The alert clears when PM2.5 drops back to 25."""
    warehouse = Warehouse.sandbox(spark)
    replay(
        partial(alerts.raise_alerts, warehouse),
        _reading_batches(Snapshot(spark, folder)),
    )
    return alerts.read_all_alerts(warehouse)


def _document_batches(snapshot: Snapshot) -> list[DataFrame]:
    return split_into_batches(snapshot.table("sensor_docs"), "fetched_at")


def _reading_batches(snapshot: Snapshot) -> list[DataFrame]:
    return split_into_batches(snapshot.raw(), "load_ts")
