"""Load jobs exposed as queries over a snapshot folder.

Queries that write use a sandbox warehouse with copies of the tables they need, and return the result read
back from it. The snapshot is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airstrata import schemas
from airstrata.functions.clock import Interval, TimestampLike
from airstrata.operators.detail import Gazetteer, denormalise, get_first_seen_positions
from airstrata.operators.documents import (
    filter_documents_by_interval,
    flatten,
    malformed,
    parse_documents,
)
from airstrata.operators.keyed import union_all
from airstrata.operators.mart import add_aqi_columns, get_window_span
from airstrata.operators.responses import classify_responses, select_fetch_failures
from airstrata.operators.validation import get_rejected_readings
from airstrata.plans.detail_store import (
    insert_locations,
    insert_sensors,
    load_detail,
    upsert_values,
)
from airstrata.plans.landing import land_documents, land_poll
from airstrata.plans.mart_table import (
    load_mart,
    filter_loaded_before,
    refresh_mart_since,
)
from airstrata.plans.publishing import publish_dashboards
from airstrata.plans.raw_layer import load_raw
from airstrata.plans.retention import archive_raw, erase_unlisted, count_rows_per_owner
from airstrata.plans.runs import backfill, run_interval, run_poll
from airstrata.session import cached, repartition_small_scan
from airstrata.sources.json_lines import read_readings, write_readings
from airstrata.sources.scratch import materialize, new_scratch_folder
from airstrata.sources.service import RecordedService
from airstrata.sources.snapshot import DEFAULT_RUN_TIME, Snapshot
from airstrata.sources.warehouse import Warehouse


def fetch_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return every recorded request that failed, with its failure class."""
    return select_fetch_failures(
        classify_responses(Snapshot(spark, folder).responses())
    )


def poll_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the recorded polls for every listed sensor and return the landed responses."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    land_poll(
        warehouse,
        snapshot.table("poll_list"),
        RecordedService(snapshot.table("api_responses")),
    )
    return warehouse.landing.read().select(
        col("fetched_at").alias("polled_at"), "sensor_index", "payload"
    )


def scan_documents_by_time(
    spark: SparkSession,
    folder: str,
    start: TimestampLike = "2026-07-02T20:00Z",
    end: TimestampLike = "2026-07-03T00:30Z",
) -> DataFrame:
    """Return the full landed documents with an event time in ``[start, end)``."""
    return filter_documents_by_interval(
        Snapshot(spark, folder).documents(), Interval.between(start, end)
    )


def flatten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every well-formed document into its 19 typed fields."""
    return flatten(Snapshot(spark, folder).documents())


def quarantine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed documents with their failure reason and return the quarantine table."""
    quarantine = Warehouse.sandbox(spark).quarantine
    quarantine.insert_missing(
        malformed(parse_documents(Snapshot(spark, folder).documents()))
    )
    return quarantine.read()


def load_raw_layer(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the documents into the raw table twice (the load is idempotent) and return the appended rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, raw=snapshot.raw())
    with cached(parse_documents(snapshot.documents())) as parsed:
        load_raw(warehouse, parsed, run_time)
        load_raw(warehouse, parsed, run_time)
    return warehouse.raw.read().filter(col("doc_id").isNotNull())


def scan_raw_by_time(
    spark: SparkSession,
    folder: str,
    start: TimestampLike = "2026-07-01T06:00Z",
    end: TimestampLike = "2026-07-02T06:00Z",
) -> DataFrame:
    """Return the raw rows with an event time in ``[start, end)``, including invalid ones."""
    return (
        Snapshot(spark, folder)
        .raw()
        .filter(Interval.between(start, end).contains(col("time_stamp")))
    )


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw readings that pass every field validation rule."""
    return Snapshot(spark, folder).valid()


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log every invalid raw reading with all its failing fields and return the rejects table."""
    rejects = Warehouse.sandbox(spark).rejects
    rejects.insert_missing(get_rejected_readings(Snapshot(spark, folder).raw()))
    return rejects.read()


def export_valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Export the valid readings as JSON Lines and return the data read back from the export."""
    export_path = new_scratch_folder(spark, "export").path
    write_readings(repartition_small_scan(Snapshot(spark, folder).valid()), export_path)
    return read_readings(spark, export_path)


def geocode_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's first-seen position and the nearest gazetteer place."""
    snapshot = Snapshot(spark, folder)
    return Gazetteer(snapshot.places()).locate(
        get_first_seen_positions(snapshot.valid())
    )


def insert_new_sensors(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Insert new sensors into the sensor dimension and return the dimension."""
    snapshot = Snapshot(spark, folder)
    sensors = Warehouse.sandbox(spark, **snapshot.detail("sensors")).sensors
    insert_sensors(sensors, snapshot.valid(), run_time)
    return sensors.read()


def insert_new_locations(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Geocode and insert the sensors that have no stored location, and return the location dimension."""
    snapshot = Snapshot(spark, folder)
    locations = Warehouse.sandbox(spark, **snapshot.detail("locations")).locations
    insert_locations(
        locations, snapshot.valid(), Gazetteer(snapshot.places()), run_time
    )
    return locations.read()


def upsert_weather(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the valid readings' humidity, temperature and pressure, and return the weather table."""
    snapshot = Snapshot(spark, folder)
    weather = Warehouse.sandbox(spark, **snapshot.detail("weather")).weather
    upsert_values(weather, snapshot.valid(), run_time)
    return weather.read()


def upsert_particles(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the valid readings' six particle values and return the particles table."""
    snapshot = Snapshot(spark, folder)
    particles = Warehouse.sandbox(spark, **snapshot.detail("particles")).particles
    upsert_values(particles, snapshot.valid(), run_time)
    return particles.read()


def load_detail_store(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge the raw table into the five detail tables and return the denormalised records."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, **snapshot.detail())
    load_detail(warehouse, snapshot.raw(), Gazetteer(snapshot.places()), run_time)
    return denormalise(warehouse.store())


def score_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AQI and category from each raw reading's PM2.5, or 0 and null if it cannot be scored."""
    return add_aqi_columns(Snapshot(spark, folder).raw().select("record_id", "pm2_5"))


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write particle and weather statistics and the AQI per sensor and half-hour window, and return the mart."""
    mart = Warehouse.sandbox(spark).mart
    load_mart(mart, Snapshot(spark, folder).store())
    return mart.read()


def refresh_mart_windows(
    spark: SparkSession, folder: str, last_refresh: TimestampLike = "2026-07-01T04:30Z"
) -> DataFrame:
    """Build the mart as of ``last_refresh``, refresh it, and return it with each row's ``refresh_action``."""
    store = Snapshot(spark, folder).store()
    mart = Warehouse.sandbox(spark).mart
    load_mart(mart, filter_loaded_before(store, last_refresh))
    actions = refresh_mart_since(mart, store, last_refresh)
    refreshed = (
        mart.read()
        .join(actions, list(schemas.MART_KEY), "left")
        .fillna({"refresh_action": "kept"})
    )
    return refreshed.select(*schemas.MART, "refresh_action")


def refresh_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, publish the nine dashboard datasets from it and return their row counts."""
    warehouse = Warehouse.sandbox(spark)
    load_mart(warehouse.mart, Snapshot(spark, folder).store())
    return publish_dashboards(warehouse)


def documents_to_mart(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rebuild every layer from the landed documents in an empty warehouse and return the mart."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    run_interval(
        warehouse, snapshot.documents(), Gazetteer(snapshot.places()), None, run_time
    )
    return warehouse.mart.read()


def poll_to_mart(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run all four stages on the recorded polls, with sensors and locations preloaded, and return the mart."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, **snapshot.detail("sensors", "locations"))
    service = RecordedService(snapshot.table("api_responses"))
    run_poll(
        warehouse,
        snapshot.table("poll_list"),
        service,
        Gazetteer(snapshot.places()),
        run_time,
    )
    return warehouse.mart.read()


def run_scheduled_window(
    spark: SparkSession,
    folder: str,
    start: TimestampLike = "2026-07-02T20:00Z",
    end: TimestampLike = "2026-07-02T20:30Z",
    run_time: TimestampLike = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run one scheduled interval against the existing raw table and detail store, and return its mart rows."""
    snapshot = Snapshot(spark, folder)
    interval = Interval.between(start, end)
    warehouse = Warehouse.sandbox(spark, raw=snapshot.raw(), **snapshot.detail())
    run_interval(
        warehouse,
        snapshot.documents(),
        Gazetteer(snapshot.places()),
        interval,
        run_time,
    )
    return warehouse.mart.scan(interval)


def backfill_windows(
    spark: SparkSession, folder: str, run_time: TimestampLike = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backfill every half-hour window in the raw table's time range and return the mart rows for that range."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, **snapshot.detail())
    backfill(
        warehouse,
        snapshot.raw(),
        Gazetteer(snapshot.places()),
        get_window_span(snapshot.raw()),
        run_time,
    )
    return warehouse.mart.read()


def archive_raw_readings(
    spark: SparkSession, folder: str, cutoff: TimestampLike = "2026-07-01T06:00Z"
) -> DataFrame:
    """Archive old, fully processed raw rows twice (the job is idempotent) and return every row with its tier."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(
        spark, raw=snapshot.raw(), **snapshot.detail("records", "weather", "particles")
    )
    for _ in range(2):
        archive_raw(warehouse, cutoff)
    tiers = {"live": warehouse.raw, "archive": warehouse.raw_archive}
    rows = union_all(
        [table.read().withColumn("tier", lit(tier)) for tier, table in tiers.items()]
    )
    return rows.select(*schemas.RAW_READINGS, "tier")


def erase_delisted_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Erase sensors not on the poll list from all layers and return before/after row counts per table and sensor."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark, raw=snapshot.raw(), **snapshot.detail())
    land_documents(warehouse, snapshot.documents())
    load_mart(warehouse.mart, warehouse.store())
    export_names = {name: f"dds_{name}" for name in snapshot.detail()}
    export_names |= {"landing": "sensor_docs", "raw": "raw_readings"}
    counts_before = materialize(
        count_rows_per_owner(warehouse, [*export_names, "mart"])
    ).withColumnRenamed("rows", "before")
    erase_unlisted(warehouse, snapshot.table("poll_list"))
    counts = union_all(
        [counts_before, count_rows_per_owner(warehouse, [*export_names, "mart"])]
    ).replace(export_names)
    return counts.groupBy("table_name", col("owner").alias("sensor_index")).agg(
        F.sum("before").alias("rows_before"),
        coalesce(F.sum("rows"), lit(0)).alias("rows_after"),
    )
