"""Split sensor API responses into landing documents and fetch failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    unix_micros,
    when,
)

from airstrata import schemas
from airstrata.operators.documents import event_or_arrival_time, with_event_time

# Failure classes by transport error and by HTTP status.
TRANSPORT_FAILURE_CLASSES = {"connect_failed": "connection", "timed_out": "timeout"}
STATUS_FAILURE_CLASSES = {
    400: "bad_request",
    403: "forbidden",
    404: "not_found",
    429: "rate_limited",
}

_SIGN_BIT = -(2**63)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``failure_class`` (null on success) and the ``time_stamp`` parsed from the response body."""
    error = col("error_kind")
    status = col("status")
    has_document = coalesce(
        status.between(200, 399) & col("is_json_object"), lit(False)
    )
    failure_class = (
        when(
            error.isNotNull(),
            _map_values(error, TRANSPORT_FAILURE_CLASSES, "request_error"),
        )
        .when(
            status.between(400, 599),
            _map_values(status, STATUS_FAILURE_CLASSES, "http_error"),
        )
        .when(~has_document, "request_error")
    )
    return (
        with_event_time(responses, "body")
        .withColumn("failure_class", failure_class)
        .drop("is_json_object")
    )


def select_fetch_failures(classified: DataFrame) -> DataFrame:
    return classified.filter(col("failure_class").isNotNull()).select(
        *schemas.FETCH_FAILURES
    )


def to_landing_documents(classified: DataFrame) -> DataFrame:
    """Convert successful responses to landing rows, leaving their bodies unchanged.

    ``doc_id`` is derived from the request, so a replayed response can be deduplicated. It sorts by
    poll time, then by the requested sensor.
    """
    request_key = (
        unix_micros("fetched_at"),
        col("sensor_index"),
        coalesce("request_id", lit(0)),
    )
    documents = classified.filter(col("failure_class").isNull()).withColumnRenamed(
        "polled_at", "fetched_at"
    )
    return documents.select(
        concat(*map(_sortable_hex, request_key)).alias("doc_id"),
        col("body").alias("payload"),
        "fetched_at",
        "sensor_index",
        event_or_arrival_time().alias("filed_at"),
    )


def poll_outcomes(requests: DataFrame) -> DataFrame:
    """Summarise each poll: landed and failed counts, the most common failure, and an alert if over half failed."""
    is_failure = col("failure_class").isNotNull()
    count = col("count")
    polls = (
        requests.groupBy("polled_at", "failure_class")
        .count()
        .groupBy("polled_at")
        .agg(
            F.sum(count).alias("requests"),
            F.sum(when(is_failure, count).otherwise(0)).alias("failed"),
            min_by(
                "failure_class", when(is_failure, struct(-count, "failure_class"))
            ).alias("top_failure"),
        )
    )
    return polls.select(
        "polled_at",
        "requests",
        (col("requests") - col("failed")).alias("landed"),
        "failed",
        (col("failed") * 2 > col("requests")).alias("alert"),
        "top_failure",
    )


def _map_values(column: Column, mapping: dict, default: str) -> Column:
    return coalesce(
        *(when(column == key, label) for key, label in mapping.items()), lit(default)
    )


def _sortable_hex(number: Column) -> Column:
    return lpad(lower(F.hex(number.bitwiseXOR(_SIGN_BIT))), 16, "0")
