"""Data retention: archive old raw rows and erase the data of delisted sensors."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from airstrata.functions.clock import TimestampLike, timestamp_literal
from airstrata.operators.documents import with_sensor_index
from airstrata.operators.keyed import (
    first_per_key,
    join_dimension,
    union_all,
    anti_join_by_id_range,
)
from airstrata.plans.reports import stage
from airstrata.quality.loads import with_reconciliation_outcome
from airstrata.session import run_concurrently
from airstrata.sources.scratch import scratch_tables
from airstrata.sources.warehouse import Warehouse

# These tables have no sensor column and resolve their owner via record_id, so erase them before their parent records.
_RECORD_KEYED_TABLES = ("weather", "particles")
_DOCUMENT_TABLES = ("landing", "quarantine")


@stage("archive")
def archive_raw(warehouse: Warehouse, cutoff: TimestampLike) -> int:
    """Move fully processed raw rows older than ``cutoff`` to the archive. Reports the rows archived.

    A row is fully processed if it was rejected or matches the detail store. Rows are archived before they are
    deleted from the raw table, so an interrupted run loses no data, and the next run deletes the leftover raw copies.
    """
    raw = warehouse.raw
    archive = warehouse.raw_archive
    raw.create()
    expired_rows = raw.read().filter(col("time_stamp") < timestamp_literal(cutoff))
    id_filter = warehouse.ids_near(expired_rows.filter(col("record_id").isNotNull()))
    reconciled = with_reconciliation_outcome(
        expired_rows,
        warehouse.records.read(id_filter),
        warehouse.weather.read(id_filter),
        warehouse.particles.read(id_filter),
    )
    with scratch_tables(warehouse.spark) as save:
        archived_count = archive.insert_missing(
            save(reconciled.filter(col("outcome").isin("matches", "rejected")))
        )
    max_archived_micros = (
        archive.read().agg(F.max(unix_micros("time_stamp"))).first()[0]
    )
    is_newer = coalesce(
        unix_micros("time_stamp") > lit(max_archived_micros), lit(False)
    )
    older_rows = raw.read().filter(~is_newer)
    newer_rows = raw.read().filter(is_newer)
    if not archive.matching(older_rows).isEmpty():
        raw.overwrite(archive.missing(older_rows).unionByName(newer_rows))
    return archived_count


@stage("erase")
def erase_unlisted(
    warehouse: Warehouse, poll_list: DataFrame, despite_streams: bool = False
) -> int:
    """Erase all rows of sensors not in ``poll_list`` from every layer. Reports the number of tables changed.

    Rows with no known sensor are kept. Each table is replaced by a complete staged copy, so an interrupted erasure
    can be rerun. Streams reprocess a rewritten table as new rows. That is harmless for ``follow_documents``, but
    makes aggregates double count, so callers must opt in with ``despite_streams``.
    """
    warehouse.create_tables()
    listed_sensors = (
        poll_list.select(col("sensor_index").alias("owner"))
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    should_keep = col("owner").isNull() | col("is_listed").isNotNull()

    def erase_by_record_id(table_name: str, record_ids: DataFrame) -> bool:
        table = warehouse.tables()[table_name]
        if table.read().join(record_ids, "record_id", "left_semi").isEmpty():
            return False
        table.overwrite(
            anti_join_by_id_range(table.read(), record_ids, "record_id"),
            despite_streams,
        )
        return True

    def erase_by_owner(table_name: str) -> bool:
        rows = read_with_owner(warehouse, table_name).withColumn(
            "row_hash", F.hash(*warehouse.tables()[table_name].layout.key)
        )
        flagged_rows = join_dimension(
            rows, listed_sensors, "owner", spread_by="row_hash", how="left"
        )
        if flagged_rows.filter(~should_keep).isEmpty():
            return False
        warehouse.tables()[table_name].overwrite(
            flagged_rows.filter(should_keep), despite_streams
        )
        return True

    with scratch_tables(warehouse.spark) as save:
        owners = _get_record_owners(warehouse).filter(col("owner") > 0)
        ids_to_erase = save(
            join_dimension(
                owners, listed_sensors, "owner", spread_by="record_id", how="left_anti"
            ).select("record_id")
        )
        changed_flags = run_concurrently(
            warehouse.spark,
            *(
                partial(erase_by_record_id, name, ids_to_erase)
                for name in _RECORD_KEYED_TABLES
            )
        )
    remaining_tables = [
        name
        for name in list_sensor_data_tables(warehouse)
        if name not in _RECORD_KEYED_TABLES
    ]
    return sum(
        changed_flags
        + run_concurrently(
            warehouse.spark,
            *(partial(erase_by_owner, name) for name in remaining_tables)
        )
    )


def list_sensor_data_tables(warehouse: Warehouse) -> list[str]:
    """Return the names of the populated tables that can contain sensor data."""
    return [
        name
        for name, table in warehouse.tables().items()
        if name != "raw_loads" and table.folder.has_data()
    ]


def read_with_owner(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table and add an ``owner`` column with each row's sensor index, or null if it is not positive."""
    rows = warehouse.tables()[table_name].read()
    if table_name in _DOCUMENT_TABLES:
        rows = with_sensor_index(rows, "owner")
    elif table_name in _RECORD_KEYED_TABLES:
        rows = rows.join(_get_record_owners(warehouse), "record_id", "left")
    else:
        rows = rows.withColumn("owner", col("sensor_index"))
    return rows.withColumn("owner", when(col("owner") > 0, col("owner")))


def count_rows_per_owner(warehouse: Warehouse, table_names: list[str]) -> DataFrame:
    """Count the ``rows`` per ``table_name`` and ``owner``."""
    owners = [
        read_with_owner(warehouse, name).select(lit(name).alias("table_name"), "owner")
        for name in table_names
    ]
    return (
        union_all(owners).groupBy("table_name", "owner").agg(count("*").alias("rows"))
    )


def _get_record_owners(warehouse: Warehouse) -> DataFrame:
    """Return the ``owner`` of each record id, up to the highest id in the weather and particles tables.

    Ids are unique within each source, so rows are shuffled without partial aggregation, which would only widen them.
    """
    ids = union_all(
        [
            warehouse.tables()[name].read().select("record_id")
            for name in _RECORD_KEYED_TABLES
        ]
    )
    in_id_range = col("record_id") <= lit(ids.agg(F.max("record_id")).first()[0])
    candidates = [
        source.read().select(
            "record_id", col("sensor_index").alias("owner"), lit(priority).alias("turn")
        )
        for priority, source in enumerate(
            (warehouse.records, warehouse.raw, warehouse.raw_archive)
        )
    ]
    repartitioned = union_all(candidates).filter(in_id_range).repartition("record_id")
    return first_per_key(repartitioned, ["record_id"], ["turn", "owner"]).drop("turn")
