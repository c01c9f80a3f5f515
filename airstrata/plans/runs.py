"""Pipeline entry points that chain the stages. Each stage reads the previous stage's output.

They return one report per stage. A failing stage raises ``StageFailed`` with its name, and downstream
stages do not run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airstrata.functions.clock import Interval, TimestampLike
from airstrata.operators.detail import Gazetteer
from airstrata.operators.documents import (
    event_or_arrival_time,
    parse_documents,
    filter_well_formed,
)
from airstrata.operators.responses import to_landing_documents
from airstrata.operators.validation import valid_readings
from airstrata.plans.detail_store import load_detail
from airstrata.plans.landing import land_answers, polled
from airstrata.plans.mart_table import load_mart, refresh_windows, get_affected_windows
from airstrata.plans.raw_layer import load_raw
from airstrata.plans.reports import LoadReport, failing_as
from airstrata.session import cached
from airstrata.sources.scratch import scratch_tables
from airstrata.sources.service import SensorService
from airstrata.sources.warehouse import Warehouse


def run_interval(
    warehouse: Warehouse,
    documents: DataFrame,
    gazetteer: Gazetteer,
    interval: Interval | None,
    run_time: TimestampLike,
) -> list[LoadReport]:
    """Load the documents in a half-hour-aligned ``interval`` (all if None) into the raw table, detail store and mart.

    Every stage filters on ``time_stamp``. Rows outside the interval are unchanged.
    """
    require_aligned_interval(interval)
    warehouse.create_tables()
    parsed = parse_documents(documents)
    with cached(
        parsed
        if interval is None
        else parsed.filter(interval.contains(event_or_arrival_time()))
    ) as parsed:
        raw_report = load_raw(warehouse, parsed, run_time)
    return [
        raw_report,
        *backfill(
            warehouse, warehouse.raw.scan(interval), gazetteer, interval, run_time
        ),
    ]


def backfill(
    warehouse: Warehouse,
    raw: DataFrame,
    gazetteer: Gazetteer,
    interval: Interval | None,
    run_time: TimestampLike,
) -> list[LoadReport]:
    """Load the raw rows in a half-hour-aligned ``interval`` (all if None) into the detail store and the mart.

    A single job covers the range and produces the same tables as running each window in chronological order.
    """
    require_aligned_interval(interval)
    warehouse.create_tables()
    if interval is not None:
        raw = raw.filter(interval.contains(col("time_stamp")))
    detail_report = load_detail(warehouse, raw, gazetteer, run_time)
    with failing_as("mart"):
        store = warehouse.store(interval)
    return [detail_report, load_mart(warehouse.mart, store)]


def run_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    gazetteer: Gazetteer,
    run_time: TimestampLike,
) -> list[LoadReport]:
    """Load a batch of documents with any event times through to the mart, recomputing only the affected windows.

    Downstream stages process all of the batch's raw rows, not just the newly appended ones, so that a retry
    completes a partially failed run.
    """
    warehouse.create_tables()
    with cached(parse_documents(documents)) as parsed, scratch_tables(
        warehouse.spark
    ) as save:
        raw_report = load_raw(warehouse, parsed, run_time)
        with failing_as("detail"):
            raw = save(warehouse.raw.matching(filter_well_formed(parsed)))
        detail_report = load_detail(warehouse, raw, gazetteer, run_time)
        with failing_as("mart"):
            affected_keys = save(get_affected_windows(valid_readings(raw)))
            store = warehouse.store_around(affected_keys)
        return [
            raw_report,
            detail_report,
            refresh_windows(warehouse.mart, store, affected_keys),
        ]


def run_poll(
    warehouse: Warehouse,
    poll_list: DataFrame,
    service: SensorService,
    gazetteer: Gazetteer,
    run_time: TimestampLike,
) -> list[LoadReport]:
    """Run all four stages: poll every listed sensor, land the responses and load them through to the mart."""
    with polled(poll_list, service) as responses:
        landing_report = land_answers(warehouse, responses)
        with failing_as("raw"):
            documents = warehouse.landing.matching(to_landing_documents(responses))
        return [
            landing_report,
            *run_documents(warehouse, documents, gazetteer, run_time),
        ]


def require_aligned_interval(interval: Interval | None) -> None:
    if interval is not None and not interval.is_whole_windows:
        raise ValueError(
            "a run must start and end on a UTC half hour, or it would write partial windows"
        )
