"""Parse landed JSON documents into typed rows and flag malformed documents with a reason."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from airstrata import schemas
from airstrata.functions.clock import Interval, period_number
from airstrata.functions.json_values import (
    conform,
    epoch_to_timestamp,
    parse_json_with_checksum,
    extract_verified_json,
)
from airstrata.session import configure

# The API's JSON keys for the particle columns. All other keys match their column names.
PARTICLE_KEYS = {
    "pm1_0": "pm1.0",
    "pm2_5": "pm2.5",
    "pm2_5_a": "pm2.5_a",
    "pm2_5_b": "pm2.5_b",
    "pm2_5_alt": "pm2.5_alt",
    "pm10_0": "pm10.0",
}
SENSOR_KEYS = {
    column: PARTICLE_KEYS.get(column, column) for column in schemas.SENSOR_FIELDS
}

SENSOR_JSON_SCHEMA = (
    f"struct<{schemas.to_ddl(dict.fromkeys(SENSOR_KEYS.values(), 'string'))}>"
)
_DOCUMENT_JSON_SCHEMA = f"struct<api_version string, time_stamp variant, data_time_stamp variant, sensor {SENSOR_JSON_SCHEMA}>"


def with_parsed_json(
    df: DataFrame, json_column: str, output_column: str, schema: str
) -> DataFrame:
    """Parse ``json_column`` into ``output_column``; null unless it is one complete JSON value matching ``schema``."""
    configure(df.sparkSession)
    raw_json = col(json_column)
    parsed = df.withColumn("_sealed", parse_json_with_checksum(raw_json)).withColumn(
        output_column, extract_verified_json(col("_sealed"), raw_json, schema)
    )
    return _add_pushdown_barrier(parsed.drop("_sealed"), output_column)


def with_event_time(df: DataFrame, json_column: str) -> DataFrame:
    """Add ``is_json_object`` and the event time ``time_stamp``, which is null if missing or invalid."""
    parsed = with_parsed_json(
        df, json_column, "_document", "struct<time_stamp variant>"
    )
    document = col("_document")
    return parsed.select(
        *df.columns,
        document.isNotNull().alias("is_json_object"),
        epoch_to_timestamp(document["time_stamp"]).alias("time_stamp"),
    )


def with_sensor_index(documents: DataFrame, output_column: str) -> DataFrame:
    """Extract the sensor index from each ``payload``, even if its other fields are invalid."""
    parsed = with_parsed_json(
        documents,
        "payload",
        output_column,
        "struct<sensor struct<sensor_index string>>",
    )
    return parsed.withColumn(
        output_column, conform(col(output_column)["sensor"]["sensor_index"], "bigint")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add the 19 flattened fields and ``reason`` (null if well-formed). Never raises on a malformed payload."""
    parsed = with_parsed_json(
        documents.select(*schemas.DOCUMENTS),
        "payload",
        "_document",
        _DOCUMENT_JSON_SCHEMA,
    )
    return parsed.select(*schemas.DOCUMENTS, *_parsed_columns())


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fetched_at`` and the flattened fields of the well-formed documents."""
    return parsed.filter(col("reason").isNull()).select(
        "doc_id", "fetched_at", *schemas.FLAT_FIELDS
    )


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed documents unchanged, with their quarantine reason."""
    return parsed.filter(col("reason").isNotNull()).select(*schemas.QUARANTINE)


def flatten(documents: DataFrame) -> DataFrame:
    """Return one typed row per well-formed document. Values are not validated."""
    return filter_well_formed(parse_documents(documents)).drop("fetched_at")


def filter_documents_by_interval(documents: DataFrame, interval: Interval) -> DataFrame:
    """Return the raw documents whose event time is in the interval, even if their other fields are invalid."""
    timestamped = with_event_time(documents.select("doc_id", "payload"), "payload")
    return timestamped.filter(interval.contains(col("time_stamp"))).select(
        "doc_id", "time_stamp", "payload"
    )


def event_or_arrival_time() -> Column:
    """Return the event time, falling back to the arrival time. This determines which run processes a document."""
    return coalesce("time_stamp", "fetched_at")


def is_late() -> Column:
    """Return whether a document arrived at or after the end of its half-hour event-time window."""
    return period_number("fetched_at") > period_number("time_stamp")


@cache
def _parsed_columns() -> tuple[Column, ...]:
    document = col("_document")
    sensor = col("_document.sensor")
    time_stamp = epoch_to_timestamp(document["time_stamp"])
    data_time_stamp = epoch_to_timestamp(document["data_time_stamp"])
    reason = (
        when(document.isNull(), "not_json_object")
        .when(sensor.isNull(), "bad_sensor")
        .when(time_stamp.isNull(), "bad_time_stamp")
        .when(data_time_stamp.isNull(), "bad_data_time_stamp")
    )
    return (
        reason.alias("reason"),
        document["api_version"].alias("api_version"),
        time_stamp.alias("time_stamp"),
        data_time_stamp.alias("data_time_stamp"),
        *(
            conform(sensor[SENSOR_KEYS[name]], sql_type).alias(name)
            for name, sql_type in schemas.SENSOR_FIELDS.items()
        ),
    )


def _add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown with a generator, so an expensive column is not re-evaluated in every filter."""
    return df.withColumn(column, explode(array(column)))
