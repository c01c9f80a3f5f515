"""Streaming ingestion jobs: land API responses, then route and deduplicate documents."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from airstrata import schemas
from airstrata.functions.clock import HOUR
from airstrata.operators.documents import malformed, parse_documents, filter_well_formed
from airstrata.operators.keyed import union_all
from airstrata.operators.responses import classify_responses, poll_outcomes
from airstrata.operators.validation import DOCUMENT_RULES, failed_fields
from airstrata.plans.landing import land_answers
from airstrata.session import run_concurrently
from airstrata.sources.layout import Layout, by_date, by_period
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import foreach_deduplicated_batch, start

log = logging.getLogger(__name__)

REQUEST_LOG = Layout(
    "landing/request_log",
    {**schemas.REQUEST, "failure_class": "string"},
    key=tuple(schemas.REQUEST),
    partitions=(by_period("polled_at", "hour", HOUR),),
)
POLL_OUTCOMES = Layout(
    "landing/poll_outcomes",
    {
        "polled_at": "timestamp",
        "requests": "bigint",
        "landed": "bigint",
        "failed": "bigint",
        "alert": "boolean",
        "top_failure": "string",
    },
    key=("polled_at",),
    partitions=(by_date("polled_at"),),
)
VALID_DOCUMENTS = Layout(
    "live/valid_documents",
    {"doc_id": "string", **schemas.FLAT_FIELDS},
    key=("doc_id",),
    partitions=(by_date("time_stamp"),),
)
REJECTED_DOCUMENTS = Layout(
    "live/rejected_documents",
    {**VALID_DOCUMENTS.schema, "failed_fields": "string"},
    key=("doc_id",),
    partitions=(by_date("time_stamp"),),
)
DISTINCT_DOCUMENTS = Layout(
    "live/distinct_documents",
    {
        "digest": "binary",
        "payload": "string",
        "doc_id": "string",
        "sensor_index": "bigint",
        "time_stamp": "timestamp",
    },
    key=("digest",),
    partitions=(by_date("time_stamp"),),
    order=("time_stamp",),
)


def log_alert(poll: Row) -> None:
    log.warning(
        "poll %s: %d of %d requests failed, mostly %s",
        poll.polled_at,
        poll.failed,
        poll.requests,
        poll.top_failure,
    )


def land_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    on_alert: Callable[[Row], None] = log_alert,
) -> StreamingQuery:
    """Land successful responses, log failures and record each poll's outcome in ``landing/poll_outcomes``.

    Outcomes are recomputed from the matching hourly partitions of a narrow request log, so batch cost does not
    grow with history. After each batch, ``on_alert`` is called for each of its polls in which most requests so
    far have failed.
    """
    requests_table = warehouse.table(REQUEST_LOG)
    outcomes_table = warehouse.table(POLL_OUTCOMES)

    def write_batch(classified_df: DataFrame) -> None:
        land_answers(warehouse, classified_df)
        poll_scope = REQUEST_LOG.partitions[0].extent(classified_df)
        requests_table.insert_missing(classified_df, extent=poll_scope)
        outcomes_df = poll_outcomes(requests_table.read(poll_scope)).join(
            classified_df.select("polled_at").distinct(), "polled_at"
        )
        outcomes_table.replace(outcomes_df)
        for poll in outcomes_df.filter("alert").collect():
            on_alert(poll)

    writer = foreach_deduplicated_batch(
        classify_responses(responses), schemas.REQUEST, write_batch
    )
    return start(writer, warehouse, "land_responses", every)


def route_documents(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse and validate incoming documents, and route each to the valid, rejected or quarantine table."""
    valid_table = warehouse.table(VALID_DOCUMENTS)
    rejected_table = warehouse.table(REJECTED_DOCUMENTS)

    def write_batch(parsed_df: DataFrame) -> None:
        validated_df = filter_well_formed(parsed_df).withColumn(
            "failed_fields", failed_fields(DOCUMENT_RULES)
        )
        is_valid = col("failed_fields") == ""
        run_concurrently(
            warehouse.spark,
            lambda: valid_table.insert_missing(validated_df.filter(is_valid)),
            lambda: rejected_table.insert_missing(validated_df.filter(~is_valid)),
            lambda: warehouse.quarantine.insert_missing(malformed(parsed_df)),
        )

    return start(
        foreach_deduplicated_batch(parse_documents(documents), ["doc_id"], write_batch),
        warehouse,
        "route_documents",
        every,
    )


def read_document_routes(warehouse: Warehouse) -> DataFrame:
    """Return the route that :func:`route_documents` assigned to each document, with any failure reason."""
    dfs_by_route = {
        "valid": warehouse.table(VALID_DOCUMENTS).read(),
        "rejected": warehouse.table(REJECTED_DOCUMENTS)
        .read()
        .withColumnRenamed("failed_fields", "detail"),
        "malformed": warehouse.quarantine.read().withColumnRenamed("reason", "detail"),
    }
    routed_df = union_all(
        [df.withColumn("route", lit(route)) for route, df in dfs_by_route.items()]
    )
    return routed_df.select("doc_id", "route", "detail", "sensor_index", "time_stamp")


def drop_repeated_documents(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate well-formed payloads into ``live/distinct_documents``, however late a duplicate arrives.

    Payload digests are checked against the output table. A duplicate has the same ``time_stamp`` as its original,
    so only that day's partition is read, and there is no streaming state that grows with history or has to expire.
    """
    table = warehouse.table(DISTINCT_DOCUMENTS)
    parsed_df = parse_documents(documents).filter(col("reason").isNull())
    hashed_df = parsed_df.withColumn("digest", unhex(sha2("payload", 256))).select(
        *table.layout.schema, "fetched_at"
    )
    writer = foreach_deduplicated_batch(
        hashed_df,
        ["doc_id"],
        lambda batch_df: table.insert_missing(batch_df, order=["fetched_at", "doc_id"]),
    )
    return start(writer, warehouse, "drop_repeated_documents", every)
