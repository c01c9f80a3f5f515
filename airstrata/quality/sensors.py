"""Per-sensor health checks and attribute history, derived from raw readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    struct,
    when,
)

from airstrata import schemas
from airstrata.functions.clock import (
    DAY,
    HOUR,
    POLL_SECONDS,
    WINDOW_SECONDS,
    period_number,
    add_seconds,
    seconds_between,
    utc_date,
)
from airstrata.functions.geo import Position, great_circle_km
from airstrata.operators.detail import Gazetteer
from airstrata.operators.keyed import last_per_key
from airstrata.operators.ordered import Measure, find_runs
from airstrata.operators.validation import is_valid, build_validity_filter
from airstrata.sources.layout import Layout
from airstrata.sources.scratch import SaveFn, materialize

TRACKED_ATTRIBUTES = {"name": "string", "location_type": "int", **schemas.POSITION}

SENSOR_HISTORY = Layout(
    "detail/sensor_history",
    {
        "sensor_index": "bigint",
        "version_no": "int",
        **TRACKED_ATTRIBUTES,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "readings": "bigint",
    },
    key=("sensor_index", "version_no"),
    order=("sensor_index", "version_no"),
)


def build_attribute_history(valid: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of sensor name, location type and position, which the dimensions do not keep."""
    return find_runs(valid, struct(*TRACKED_ATTRIBUTES)).select(
        "sensor_index",
        col("run_no").cast("int").alias("version_no"),
        "value.*",
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("rows").alias("readings"),
    )


def find_stuck_runs(
    valid: DataFrame,
    min_readings: int = 6,
    min_seconds: int = HOUR,
    save: SaveFn = materialize,
    **measures: Measure,
) -> DataFrame:
    """Find runs in which both channels of a sensor report constant values. Reporting gaps do not end a run."""
    runs = find_runs(valid, struct("pm2_5_a", "pm2_5_b"), measures, min_readings, save)
    return runs.filter(seconds_between("first_time", "last_time") >= min_seconds)


def report_stuck_runs(
    valid: DataFrame, min_readings: int = 6, min_seconds: int = HOUR
) -> DataFrame:
    """Format the output of ``find_stuck_runs`` as a report."""
    return find_stuck_runs(valid, min_readings, min_seconds).select(
        "sensor_index",
        col("first_time").alias("run_start"),
        col("last_time").alias("run_end"),
        col("rows").alias("readings"),
        "value.*",
    )


def find_relocated_sensors(
    valid: DataFrame,
    locations: DataFrame,
    gazetteer: Gazetteer,
    threshold_km: float = 1.0,
) -> DataFrame:
    """Find sensors last seen over ``threshold_km`` from their stored location and reverse geocode the new position."""
    reported_positions = valid.select(*schemas.RECORD_FIELDS, *schemas.POSITION)
    latest_positions = last_per_key(
        reported_positions, ["sensor_index"], ["time_stamp", "record_id"]
    )
    stored_locations = locations.select(
        "sensor_index",
        *(col(name).alias(f"stored_{name}") for name in (*schemas.POSITION, "city")),
    )
    distance = great_circle_km(
        Position("stored_latitude", "stored_longitude"), Position()
    )
    with_distance = latest_positions.join(stored_locations, "sensor_index").select(
        "sensor_index", *schemas.POSITION, distance.alias("moved_km"), "stored_city"
    )
    relocated = with_distance.filter(col("moved_km") > threshold_km)
    return gazetteer.locate(relocated).select(
        *relocated.columns, "place_id", col("city").alias("new_city")
    )


def find_outdated_labels(locations: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Find stored locations whose labels differ from the current gazetteer's labels for the same position."""
    rename_map = {label: f"stored_{label}" for label in schemas.PLACE_LABELS}
    geocoded = gazetteer.locate(
        locations.drop("load_ts").withColumnsRenamed(rename_map)
    )
    return geocoded.filter(struct(*rename_map) != struct(*rename_map.values()))


def find_outages(raw: DataFrame, threshold_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Find each sensor's reporting gaps longer than ``threshold_seconds``; ``next_seen`` is null for an ongoing gap.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps need sorting, regardless of how many readings it holds.
    """
    buckets = (
        raw.filter(build_validity_filter("sensor_index"))
        .groupBy(
            "sensor_index",
            period_number("time_stamp", threshold_seconds).alias("period"),
        )
        .agg(
            F.min("time_stamp").alias("first_seen"),
            F.max("time_stamp").alias("last_seen"),
        )
    )
    next_seen = lead("first_seen").over(
        Window.partitionBy("sensor_index").orderBy("period")
    )
    max_timestamp = raw.agg(F.max("time_stamp")).scalar()
    return (
        buckets.select("sensor_index", "last_seen", next_seen.alias("next_seen"))
        .withColumn(
            "silent_seconds",
            seconds_between("last_seen", coalesce("next_seen", max_timestamp)),
        )
        .filter(col("silent_seconds") > threshold_seconds)
    )


def build_daily_scorecard(
    raw: DataFrame, stale_after_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Compute poll coverage, valid, stale and flagged reading counts, and mean confidence per sensor and UTC day."""
    confidence = col("confidence")
    is_stale = col("data_time_stamp") < add_seconds(
        col("time_stamp"), -stale_after_seconds
    )
    return (
        raw.filter(build_validity_filter("sensor_index"))
        .groupBy("sensor_index", utc_date("time_stamp").alias("utc_date"))
        .agg(
            count("*").alias("readings"),
            count_if(is_valid()).alias("valid_readings"),
            (
                count_distinct(period_number("time_stamp", POLL_SECONDS))
                / (DAY // POLL_SECONDS)
            ).alias("coverage"),
            count_if(is_stale).alias("stale_readings"),
            count_if(col("channel_flags") > 0).alias("flagged_readings"),
            avg(when(confidence.between(0, 100), confidence)).alias("confidence_avg"),
        )
    )
