"""Data quality report queries that run on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from airstrata import schemas
from airstrata.operators.detail import Gazetteer
from airstrata.quality import feed, loads, neighbours, screening, sensors, spikes
from airstrata.sources.snapshot import Snapshot
from airstrata.sources.warehouse import Warehouse


def late_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late-arriving documents, which landed after their 30-minute window ended."""
    return feed.summarize_late_documents(Snapshot(spark, folder).documents())


def document_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count malformed, rejected and valid documents per 30-minute window."""
    return feed.summarize_document_validity(Snapshot(spark, folder).documents())


def document_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and value types sent by each API version."""
    return feed.profile_json_keys(Snapshot(spark, folder).documents())


def poll_list_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the poll list with the requests made to find dead, duplicate and unlisted sensor ids."""
    snapshot = Snapshot(spark, folder)
    return feed.classify_poll_list(snapshot.table("poll_list"), snapshot.responses())


def dominant_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that account for at least one percent of the feed."""
    return feed.find_heavy_hitter_sensors(Snapshot(spark, folder).raw())


def window_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load status and row counts of each scheduled 30-minute window."""
    return loads.summarize_window_loads(Snapshot(spark, folder).raw())


def reject_rates_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rejection rate of each validation rule."""
    return loads.compute_rule_failure_rates(Snapshot(spark, folder).raw())


def dedupe_replayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw table without the duplicates from replayed loads and return each remaining row's copy count."""
    table = Warehouse.sandbox(spark).table(loads.DISTINCT_READINGS)
    table.append(loads.distinct_readings(Snapshot(spark, folder).raw()))
    return table.read().select(*schemas.RECORD_FIELDS, "copies", "last_load_ts")


def reconcile_raw_and_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw rows with the detail store per 30-minute window, to find windows that need a rerun."""
    snapshot = Snapshot(spark, folder)
    return loads.reconcile(
        snapshot.raw(), **snapshot.detail("records", "weather", "particles")
    )


def key_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, orphaned foreign keys and incomplete records in the detail store."""
    return loads.find_key_violations(Snapshot(spark, folder).store())


def sensor_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each sensor's name, location type and position."""
    table = Warehouse.sandbox(spark).table(sensors.SENSOR_HISTORY)
    table.append(sensors.build_attribute_history(Snapshot(spark, folder).valid()))
    return table.read()


def moved_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors whose latest position is more than a kilometre from their stored location."""
    snapshot = Snapshot(spark, folder)
    return sensors.find_relocated_sensors(
        snapshot.valid(), snapshot.table("dds_locations"), Gazetteer(snapshot.places())
    )


def outdated_place_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors whose stored city, area or country differs from the current gazetteer lookup."""
    snapshot = Snapshot(spark, folder)
    return sensors.find_outdated_labels(
        snapshot.table("dds_locations"), Gazetteer(snapshot.places())
    )


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's reporting gaps longer than 30 minutes, including ongoing ones."""
    return sensors.find_outages(Snapshot(spark, folder).raw())


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of at least an hour in which both channels of a sensor report constant values."""
    return sensors.report_stuck_runs(Snapshot(spark, folder).valid())


def sensor_health_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily health scorecard for each sensor."""
    return sensors.build_daily_scorecard(Snapshot(spark, folder).raw())


def pm25_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated PM2.5 spikes that inflate exceedance counts."""
    return spikes.find_spikes(Snapshot(spark, folder).valid())


def neighbour_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outdoor sensor's AQI with that of its three nearest outdoor neighbours."""
    snapshot = Snapshot(spark, folder)
    return neighbours.compute_neighbour_aqi_differences(
        snapshot.mart(), snapshot.table("dds_sensors")
    )


def publish_screened_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw feed without invalid, duplicate, stuck or spike readings; return the daily sensor summary."""
    warehouse = Warehouse.sandbox(spark)
    screening.publish_screened(warehouse, Snapshot(spark, folder).raw())
    return warehouse.table(screening.DAILY_SUMMARY).read()
