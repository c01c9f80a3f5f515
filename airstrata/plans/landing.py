"""Stage 1: land the sensor service's responses unchanged and log failed requests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airstrata.operators.documents import event_or_arrival_time, with_event_time
from airstrata.operators.responses import (
    classify_responses,
    select_fetch_failures,
    to_landing_documents,
)
from airstrata.plans.reports import LoadReport, failing_as, stage
from airstrata.session import run_concurrently
from airstrata.sources.scratch import scratch_tables
from airstrata.sources.service import SensorService
from airstrata.sources.warehouse import Warehouse


@contextmanager
def polled(poll_list: DataFrame, service: SensorService) -> Iterator[DataFrame]:
    """Poll every listed sensor and yield the classified responses, materialized so that reuse sends no new requests."""
    with scratch_tables(poll_list.sparkSession) as save:
        with failing_as("landing"):
            responses = save(classify_responses(service.ask(poll_list)))
        yield responses


@stage("landing")
def land_answers(warehouse: Warehouse, classified: DataFrame) -> int:
    """Append successful responses to the landing table and the rest to the failure log. Reports the rows landed."""
    landed_count, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.landing.insert_missing(to_landing_documents(classified)),
        lambda: warehouse.fetch_failures.insert_missing(
            select_fetch_failures(classified)
        ),
    )
    return landed_count


@stage("landing")
def land_documents(warehouse: Warehouse, documents: DataFrame) -> int:
    """Ingest externally collected documents into the landing table, preserving their ids."""
    landing_rows = with_event_time(documents, "payload").withColumns(
        {"filed_at": event_or_arrival_time(), "sensor_index": lit(None)}
    )
    return warehouse.landing.insert_missing(
        landing_rows, may_stay=not warehouse.landing.folder.has_data()
    )


def land_poll(
    warehouse: Warehouse, poll_list: DataFrame, service: SensorService
) -> LoadReport:
    """Poll every listed sensor and land the responses. Failed requests are tolerated; a failed write fails the stage."""
    with polled(poll_list, service) as responses:
        return land_answers(warehouse, responses)
