"""Stage 3: validate raw readings and merge them into the five tables of the detail store."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from airstrata.functions.clock import TimestampLike
from airstrata.operators.detail import (
    Gazetteer,
    get_first_seen_attributes,
    get_first_seen_positions,
    filter_new_sensors,
    with_load_time,
)
from airstrata.operators.validation import get_rejected_readings, valid_readings
from airstrata.plans.raw_layer import reserve_record_ids
from airstrata.plans.reports import stage
from airstrata.session import cached, run_concurrently
from airstrata.sources.layout import TableScope
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse

DimensionLoad = Callable[[DataFrame], int]


@stage("detail")
def load_detail(
    warehouse: Warehouse, raw: DataFrame, gazetteer: Gazetteer, run_time: TimestampLike
) -> int:
    """Merge raw readings into all five tables and log the rejects. Reports the valid row count."""
    return _load_detail_tables(
        warehouse,
        raw,
        run_time,
        lambda valid: insert_sensors(warehouse.sensors, valid, run_time),
        lambda valid: insert_locations(warehouse.locations, valid, gazetteer, run_time),
    )


@stage("facts")
def load_facts(warehouse: Warehouse, raw: DataFrame, run_time: TimestampLike) -> int:
    """Merge raw readings into the three fact tables only and log the rejects. Reports the valid row count."""
    return _load_detail_tables(warehouse, raw, run_time)


def insert_sensors(sensors: Table, valid: DataFrame, run_time: TimestampLike) -> int:
    """Insert new sensors. Existing rows are never updated."""
    with cached(
        get_first_seen_attributes(filter_new_sensors(valid, sensors.read()))
    ) as new_sensors:
        return (
            sensors.append(with_load_time(new_sensors, run_time))
            if new_sensors.count()
            else 0
        )


def insert_locations(
    locations: Table, valid: DataFrame, gazetteer: Gazetteer, run_time: TimestampLike
) -> int:
    """Reverse geocode and insert sensors with no stored location. Existing rows are not updated if a sensor moves."""
    with cached(
        get_first_seen_positions(filter_new_sensors(valid, locations.read()))
    ) as new_positions:
        return (
            locations.append(with_load_time(gazetteer.locate(new_positions), run_time))
            if new_positions.count()
            else 0
        )


def upsert_values(
    table: Table,
    valid: DataFrame,
    run_time: TimestampLike,
    ids: TableScope | None = None,
) -> int:
    """Upsert weather or particle values, preserving the original ``load_ts`` of existing rows."""
    return table.upsert(with_load_time(valid, run_time), keep=["load_ts"], extent=ids)


def _load_detail_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    run_time: TimestampLike,
    *dimension_loaders: DimensionLoad
) -> int:
    with cached(raw.drop("doc_id", "api_version", "data_time_stamp")) as raw:
        reserve_record_ids(warehouse, raw, run_time)
        valid_count, _ = run_concurrently(
            warehouse.spark,
            lambda: _merge(warehouse, valid_readings(raw), run_time, dimension_loaders),
            lambda: warehouse.rejects.insert_missing(get_rejected_readings(raw)),
        )
    return valid_count


def _merge(
    warehouse: Warehouse,
    valid: DataFrame,
    run_time: TimestampLike,
    dimension_loaders: Sequence[DimensionLoad],
) -> int:
    """Merge valid readings, writing the records table last because there are no multi-table transactions.

    The mart's inner joins exclude a reading until its record is written. Every write is idempotent,
    so a load that fails at any point can be completed by rerunning it.
    """
    id_scope = warehouse.by_record_id.extent(valid)
    if id_scope.batch_rows:
        run_concurrently(
            warehouse.spark,
            *(partial(loader, valid) for loader in dimension_loaders),
            partial(upsert_values, warehouse.weather, valid, run_time, id_scope),
            partial(upsert_values, warehouse.particles, valid, run_time, id_scope),
        )
        warehouse.records.insert_missing(
            with_load_time(valid, run_time), extent=id_scope
        )
    return id_scope.batch_rows
