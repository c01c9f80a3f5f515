"""Landing zone backed by a document database, with one document per API response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    struct,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)

from airstrata.functions.clock import Interval
from airstrata.operators.documents import SENSOR_JSON_SCHEMA, with_event_time
from airstrata.sources.databases import Database
from airstrata.sources.layout import Layout

_RESPONSE_SCHEMA = {
    "api_version": "string",
    "time_stamp": "bigint",
    "data_time_stamp": "bigint",
    "sensor": SENSOR_JSON_SCHEMA,
}

# Connectors put a document's raw text in _corrupt_record when one of its values does not match the schema.
COLLECTION = Layout(
    "landing/documents",
    {
        "_id": "string",
        **_RESPONSE_SCHEMA,
        "_text": "string",
        "_fetched_micros": "bigint",
        "_corrupt_record": "string",
    },
    key=("_id",),
)


def land_in_collection(database: Database, documents: DataFrame) -> None:
    """Insert landed documents idempotently, storing the raw payload and the event time used for filtering."""
    timestamped = with_event_time(documents, "payload")
    column_mapping = {
        "_id": col("doc_id"),
        "time_stamp": unix_seconds("time_stamp"),
        "_text": col("payload"),
        "_fetched_micros": unix_micros("fetched_at"),
    }
    columns = (
        column_mapping.get(name, lit(None)).alias(name) for name in COLLECTION.schema
    )
    database.insert_missing(
        COLLECTION, COLLECTION.conform(timestamped.select(*columns))
    )


def read_collection(database: Database, interval: Interval | None = None) -> DataFrame:
    """Read the collection as landed documents. The ``interval`` filter is pushed down and keeps null event times.

    Other tools store a response's fields instead of its raw text, under an ObjectId whose first eight hex digits are
    the insert time in epoch seconds. Sensor values are read as strings, so one bad value does not drop the document.
    """
    responses = database.read(COLLECTION)
    event_time = col("time_stamp")
    if interval is not None:
        responses = responses.filter(
            event_time.isNull()
            | ((event_time >= interval.start) & (event_time < interval.end))
        )
    is_native_format = col("_text").isNotNull() | col("_fetched_micros").isNotNull()
    rebuilt_payload = coalesce("_corrupt_record", to_json(struct(*_RESPONSE_SCHEMA)))
    inserted_at = timestamp_seconds(conv(substring("_id", 1, 8), 16, 10).cast("bigint"))
    return responses.select(
        col("_id").alias("doc_id"),
        when(is_native_format, col("_text"))
        .otherwise(rebuilt_payload)
        .alias("payload"),
        when(is_native_format, timestamp_micros("_fetched_micros"))
        .otherwise(inserted_at)
        .alias("fetched_at"),
    )
