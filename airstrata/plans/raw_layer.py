"""Stage 2: assign record ids to flattened documents and append them to the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from airstrata.functions.clock import TimestampLike
from airstrata.operators.detail import with_load_time
from airstrata.operators.documents import malformed, filter_well_formed
from airstrata.operators.keyed import anti_join_null_safe, union_all
from airstrata.operators.ordered import assign_row_numbers
from airstrata.plans.reports import stage
from airstrata.session import run_concurrently
from airstrata.sources.scratch import scratch_tables
from airstrata.sources.warehouse import Warehouse


@stage("raw")
def load_raw(warehouse: Warehouse, parsed: DataFrame, run_time: TimestampLike) -> int:
    """Load parsed documents that are not in the raw table yet, and quarantine the malformed ones.

    New ids are consecutive, greater than every existing id and ordered by ``time_stamp``, then ``doc_id``.
    ``parsed`` is read several times, so callers should cache it. Reports the rows appended.
    """
    appended_count, _ = run_concurrently(
        warehouse.spark,
        lambda: _append_new_readings(warehouse, filter_well_formed(parsed), run_time),
        lambda: warehouse.quarantine.insert_missing(malformed(parsed)),
    )
    return appended_count


def last_record_id(warehouse: Warehouse) -> int:
    """Return the highest record id allocated so far, with a minimum of 0.

    The id is read from the load log. Only the first load scans the tables for it, including the detail store,
    since old raw rows may have been purged.
    """
    if warehouse.raw_loads.folder.has_data():
        ids = warehouse.raw_loads.read().select(
            col("last_record_id").alias("record_id")
        )
    else:
        tables = [
            table
            for table in warehouse.tables().values()
            if "record_id" in table.layout.schema
        ]
        ids = union_all([table.read().select("record_id") for table in tables])
    return ids.agg(greatest(F.max("record_id"), lit(0))).first()[0]


def reserve_record_ids(
    warehouse: Warehouse, readings: DataFrame, run_time: TimestampLike
) -> None:
    """Reserve the externally assigned ids in ``readings`` so that later loads do not reuse them."""
    if warehouse.raw_loads.folder.has_data():
        max_incoming_id, last_id = run_concurrently(
            warehouse.spark,
            lambda: readings.agg(F.max("record_id")).first()[0],
            lambda: last_record_id(warehouse),
        )
        if (max_incoming_id or 0) > last_id:
            _log_id_range(warehouse, last_id + 1, max_incoming_id, run_time)


def _log_id_range(
    warehouse: Warehouse, first_id: int, last_id: int, run_time: TimestampLike
) -> None:
    """Log an id range before it is used, so that a crash in between leaves a gap rather than duplicate ids."""
    range_columns = {"first_record_id": lit(first_id), "last_record_id": lit(last_id)}
    warehouse.raw_loads.append(
        with_load_time(
            warehouse.spark.range(1, numPartitions=1).withColumns(range_columns),
            run_time,
        )
    )


def _filter_not_loaded(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    new_rows = warehouse.raw.missing(rows)
    archive = warehouse.raw_archive
    if not archive.folder.has_data():
        return new_rows
    return anti_join_null_safe(
        new_rows, archive.read(archive.layout.partitions[0].extent(rows)), ["doc_id"]
    )


def _append_new_readings(
    warehouse: Warehouse, rows: DataFrame, run_time: TimestampLike
) -> int:
    warehouse.raw.create()
    new_rows, last_id = run_concurrently(
        warehouse.spark,
        lambda: _filter_not_loaded(warehouse, rows),
        lambda: last_record_id(warehouse),
    )
    with scratch_tables(warehouse.spark) as save:
        numbered = assign_row_numbers(
            new_rows, ["time_stamp", "doc_id"], "record_id", last_id + 1, save
        )
        if numbered.count:
            _log_id_range(warehouse, last_id + 1, last_id + numbered.count, run_time)
            warehouse.raw.append(with_load_time(numbered.rows, run_time))
    return numbered.count
