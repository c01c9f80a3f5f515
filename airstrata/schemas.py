"""Table schemas for every layer, as ordered ``{name: SQL type}`` mappings. Timestamps are UTC instants."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SENSOR_ATTRIBUTES = {
    "name": "string",
    "location_type": "int",
    "channel_flags": "int",
    "confidence": "int",
}
POSITION = {"latitude": "double", "longitude": "double"}
PLACE_LABELS = {"city": "string", "admin_area": "string", "country_code": "string"}
WEATHER_VALUES = {"humidity": "int", "temperature": "int", "pressure": "double"}
PARTICLE_VALUES = dict.fromkeys(
    ("pm1_0", "pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt", "pm10_0"), "double"
)
LOAD_TIME = {"load_ts": "timestamp"}

# Allowed values of location_type.
OUTDOOR, INDOOR = 0, 1

# City names are not unique across areas and countries, so the key needs all three labels.
CITY_KEY = ("country_code", "admin_area", "city")

POLL_LIST = {"sensor_index": "bigint"}
PLACES = {"place_id": "bigint", "lat": "double", "lon": "double", **PLACE_LABELS}

REQUEST = {"request_id": "bigint", "polled_at": "timestamp", "sensor_index": "bigint"}
RESPONSES = {**REQUEST, "status": "int", "error_kind": "string", "body": "string"}
FETCH_FAILURES = {**REQUEST, "status": "int", "failure_class": "string"}

DOCUMENTS = {"doc_id": "string", "payload": "string", "fetched_at": "timestamp"}
QUARANTINE = {
    "doc_id": "string",
    "fetched_at": "timestamp",
    "reason": "string",
    "payload": "string",
}

SENSOR_FIELDS = {
    "sensor_index": "bigint",
    "name": "string",
    "location_type": "int",
    **POSITION,
    "channel_flags": "int",
    "confidence": "int",
    **WEATHER_VALUES,
    **PARTICLE_VALUES,
}
FLAT_FIELDS = {
    "api_version": "string",
    "time_stamp": "timestamp",
    "data_time_stamp": "timestamp",
    **SENSOR_FIELDS,
}
RAW_READINGS = {"record_id": "bigint", **FLAT_FIELDS, **LOAD_TIME}
VALID_READINGS = {"record_id": "bigint", **SENSOR_FIELDS, "time_stamp": "timestamp"}

RECORD_FIELDS = {
    "record_id": "bigint",
    "sensor_index": "bigint",
    "time_stamp": "timestamp",
}
REJECTS = {**RECORD_FIELDS, "failed_fields": "string", "failed_count": "int"}
COMPLETE_READINGS = {**RECORD_FIELDS, **WEATHER_VALUES, **PARTICLE_VALUES}

SENSORS = {"sensor_index": "bigint", **SENSOR_ATTRIBUTES, **LOAD_TIME}
LOCATIONS = {"sensor_index": "bigint", **POSITION, **PLACE_LABELS, **LOAD_TIME}
RECORDS = {**RECORD_FIELDS, **LOAD_TIME}
WEATHER = {"record_id": "bigint", **WEATHER_VALUES, **LOAD_TIME}
PARTICLES = {"record_id": "bigint", **PARTICLE_VALUES, **LOAD_TIME}

MART_KEY = ("sensor_index", "window_start")
MART = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "sensor_index": "bigint",
    **PLACE_LABELS,
    **POSITION,
    "measurements": "bigint",
    "pm2_5_avg": "double",
    "pm2_5_a_avg": "double",
    "pm2_5_b_avg": "double",
    "pm2_5_alt_avg": "double",
    "pm2_5_max": "double",
    "pm2_5_min": "double",
    "exceed_35_cnt": "bigint",
    "pm1_0_avg": "double",
    "pm10_0_avg": "double",
    "temperature_avg": "double",
    "humidity_avg": "double",
    "pressure_avg": "double",
    "confidence_avg": "double",
    "aqi": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
