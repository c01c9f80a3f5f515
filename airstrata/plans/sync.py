"""Run the pipeline against external databases, which hold all state.

The landing layer is in a document database, the raw and detail tables in a relational database, and the mart in a
columnar database. Each stage reads the previous stage's output, and every write is idempotent.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from airstrata import schemas
from airstrata.functions.clock import Interval, TimestampLike
from airstrata.operators.detail import (
    DetailStore,
    Gazetteer,
    get_first_seen_attributes,
    get_first_seen_positions,
    filter_new_sensors,
    with_load_time,
)
from airstrata.operators.documents import (
    event_or_arrival_time,
    malformed,
    parse_documents,
    filter_well_formed,
)
from airstrata.operators.keyed import anti_join_null_safe, union_all
from airstrata.operators.mart import mart_rows
from airstrata.operators.ordered import assign_row_numbers
from airstrata.operators.ranges import any_of
from airstrata.operators.validation import get_rejected_readings, valid_readings
from airstrata.plans.reports import LoadReport, stage
from airstrata.plans.runs import require_aligned_interval
from airstrata.session import repartition_small_scan
from airstrata.sources import warehouse as layouts
from airstrata.sources.collection import read_collection
from airstrata.sources.databases import Database
from airstrata.sources.layout import by_id
from airstrata.sources.mart import MART
from airstrata.sources.scratch import save_with_metrics, scratch_tables

# Legacy rows have no doc_id, so the external raw table is keyed by record_id.
RAW = replace(layouts.RAW, key=("record_id",), partitions=(by_id("record_id"),))
DETAIL_LAYOUTS = DetailStore(
    layouts.SENSORS,
    layouts.LOCATIONS,
    layouts.RECORDS,
    layouts.WEATHER,
    layouts.PARTICLES,
)

# Tolerance for floating-point differences between means caused by summation order.
_MEAN_TOLERANCE = 1e-12


class Databases(NamedTuple):
    documents: Database
    relational: Database
    columnar: Database


def sync_databases(
    databases: Databases,
    gazetteer: Gazetteer,
    interval: Interval | None,
    run_time: TimestampLike,
) -> list[LoadReport]:
    """Sync the documents in a half-hour-aligned ``interval`` (all if None) through to the mart. Idempotent."""
    require_aligned_interval(interval)
    return [
        _load_raw(databases, interval, run_time),
        _load_detail(databases.relational, gazetteer, interval, run_time),
        _publish_mart(databases, interval),
    ]


@stage("raw")
def _load_raw(
    databases: Databases, interval: Interval | None, run_time: TimestampLike
) -> int:
    """Append new documents with ids above the maximum across all tables, since old raw rows may have been purged."""
    store = databases.relational
    parsed = parse_documents(
        repartition_small_scan(read_collection(databases.documents, interval))
    )
    with scratch_tables(store.spark) as save:
        parsed = save(
            parsed
            if interval is None
            else parsed.filter(interval.contains(event_or_arrival_time()))
        )
        store.insert_missing(layouts.QUARANTINE, malformed(parsed))
        layouts_with_ids = (
            RAW,
            DETAIL_LAYOUTS.records,
            DETAIL_LAYOUTS.weather,
            DETAIL_LAYOUTS.particles,
            layouts.REJECTS,
        )
        ids = union_all(
            [store.read(layout).select("record_id") for layout in layouts_with_ids]
        )
        last_id = ids.agg(greatest(F.max("record_id"), lit(0))).first()[0]
        new_rows = anti_join_null_safe(
            filter_well_formed(parsed),
            _filter_by_interval(store.read(RAW), interval),
            ["doc_id"],
        )
        numbered = assign_row_numbers(
            new_rows.dropDuplicates(["doc_id"]),
            ["time_stamp", "doc_id"],
            "record_id",
            last_id + 1,
            save,
        )
        store.insert_missing(RAW, with_load_time(numbered.rows, run_time))
    return numbered.count


@stage("detail")
def _load_detail(
    store: Database,
    gazetteer: Gazetteer,
    interval: Interval | None,
    run_time: TimestampLike,
) -> int:
    """Load the detail tables, parents before children, so that the database can enforce foreign keys.

    The mart joins all five tables, so it excludes readings that a failed load left partially written.
    """
    with scratch_tables(store.spark) as save:
        raw = save(
            _filter_by_interval(store.read(RAW), interval).select(
                *schemas.VALID_READINGS
            )
        )
        valid_rows = with_load_time(valid_readings(raw), run_time)
        store.insert_missing(layouts.REJECTS, get_rejected_readings(raw))
        new_sensors = get_first_seen_attributes(
            filter_new_sensors(valid_rows, store.read(DETAIL_LAYOUTS.sensors))
        )
        store.insert_missing(
            DETAIL_LAYOUTS.sensors, with_load_time(new_sensors, run_time)
        )
        positions = save(
            get_first_seen_positions(
                filter_new_sensors(valid_rows, store.read(DETAIL_LAYOUTS.locations))
            )
        )
        store.insert_missing(
            DETAIL_LAYOUTS.locations,
            with_load_time(gazetteer.locate(positions), run_time),
        )
        store.insert_missing(DETAIL_LAYOUTS.records, valid_rows)
        for layout in (DETAIL_LAYOUTS.weather, DETAIL_LAYOUTS.particles):
            store.upsert(layout, valid_rows, keep=["load_ts"])
        return valid_rows.count()


@stage("mart")
def _publish_mart(databases: Databases, interval: Interval | None) -> int:
    """Upsert new and changed mart rows into the columnar database. Reports the rows upserted."""
    store = DetailStore(*map(databases.relational.read, DETAIL_LAYOUTS))
    key_cols = list(schemas.MART_KEY)
    if interval is not None:
        store = store.narrowed_to(interval.contains(col("time_stamp")))
    published = _filter_by_interval(
        databases.columnar.read(MART), interval, "window_start"
    )
    published = published.select(*key_cols, struct("*").alias("old"))
    change_conditions = [
        (
            F.abs(col(name) - col("old")[name])
            > _MEAN_TOLERANCE * greatest(F.abs(name), lit(1))
            if sql_type == "double"
            else ~col(name).eqNullSafe(col("old")[name])
        )
        for name, sql_type in schemas.MART.items()
    ]
    changed_rows = (
        mart_rows(store)
        .join(published, key_cols, "left")
        .filter(any_of(change_conditions))
        .drop("old")
    )
    with scratch_tables(databases.columnar.spark) as save:
        changed_rows, metrics = save_with_metrics(changed_rows, save, rows=count("*"))
        databases.columnar.upsert(MART, changed_rows)
    return metrics["rows"]


def _filter_by_interval(
    rows: DataFrame, interval: Interval | None, time_col: str = "time_stamp"
) -> DataFrame:
    return rows if interval is None else rows.filter(interval.contains(col(time_col)))
