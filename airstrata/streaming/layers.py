"""Streaming jobs that incrementally update the warehouse layers, using the same stages as the batch runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from airstrata import schemas
from airstrata.functions.clock import MINUTE, TimestampLike, now
from airstrata.operators.detail import Gazetteer
from airstrata.operators.keyed import union_all
from airstrata.plans.detail_store import load_facts
from airstrata.plans.runs import run_documents
from airstrata.sources.layout import Layout, by_date
from airstrata.sources.scratch import save_with_metrics, scratch_tables
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import (
    foreach_deduplicated_batch,
    prepare_live_mart,
    start,
)

WHOLE_READINGS = Layout(
    "live/whole_readings",
    schemas.COMPLETE_READINGS,
    key=("record_id",),
    partitions=(by_date("time_stamp"),),
)
PENDING_PARTS = Layout(
    "live/waiting_parts",
    {
        "part": "string",
        "batch_id": "bigint",
        **schemas.COMPLETE_READINGS,
        **schemas.LOAD_TIME,
    },
)


def follow_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    gazetteer: Gazetteer,
    every: str | None = None,
    clock: Callable[[], TimestampLike] = now,
) -> StreamingQuery:
    """Load each micro-batch of landed documents into the raw table, the detail store and the mart.

    All state is stored in the tables, so a document updates its window however late it arrives.
    """
    prepare_live_mart(warehouse.mart)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        run_documents(
            warehouse, batch_df.dropDuplicates(["doc_id"]), gazetteer, clock()
        )

    return start(
        documents.writeStream.foreachBatch(process_batch),
        warehouse,
        "follow_documents",
        every,
    )


def follow_readings(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    clock: Callable[[], TimestampLike] = now,
) -> StreamingQuery:
    """Validate each micro-batch of raw readings and merge it into the three fact tables. Idempotent on redelivery."""
    writer = foreach_deduplicated_batch(
        raw, ["record_id"], lambda batch_df: load_facts(warehouse, batch_df, clock())
    )
    return start(writer, warehouse, "follow_readings", every)


def reassemble_readings(
    warehouse: Warehouse,
    records: DataFrame,
    weather: DataFrame,
    particles: DataFrame,
    every: str | None = None,
    tolerance_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Join three streams, each in ``load_ts`` order, into ``live/whole_readings``.

    Weather and particle rows match a record if they were loaded within the tolerance of it. Each micro-batch is
    joined together with the rows buffered in ``live/waiting_parts``, which are retained until the slowest stream
    has passed them. Neither a large batch nor a lagging stream therefore has to fit in executor memory.
    """
    readings_table = warehouse.table(WHOLE_READINGS)
    pending_table = warehouse.table(PENDING_PARTS)
    streams = {"records": records, "weather": weather, "particles": particles}
    load_micros = unix_micros("load_ts")
    max_load_aggs = {
        name: F.max(when(col("part") == name, load_micros)) for name in streams
    }
    # Retain three tolerances: weather and particles can be two apart, and a stream can be out of order by one more.
    retention_micros = 3 * tolerance_seconds * 10**6

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write completed readings before evicting their buffered parts, so a batch can be retried after any failure."""
        pending_df = pending_table.read().filter(col("batch_id") < batch_id)
        with scratch_tables(warehouse.spark) as save:
            parts_df = union_all(
                [batch_df.withColumn("batch_id", lit(batch_id)), pending_df]
            )
            parts_df, max_load_micros = save_with_metrics(
                parts_df, save, **max_load_aggs
            )
            date_scope = WHOLE_READINGS.partitions[0].extent(
                parts_df.filter(col("time_stamp").isNotNull())
            )
            readings_table.insert_missing(
                _get_completed_readings(parts_df, batch_id, tolerance_seconds),
                extent=date_scope,
            )
            if None not in max_load_micros.values():
                parts_df = parts_df.filter(
                    load_micros >= min(max_load_micros.values()) - retention_micros
                )
            pending_table.overwrite(parts_df)

    tagged_df = union_all(
        [df.withColumn("part", lit(name)) for name, df in streams.items()]
    )
    return start(
        tagged_df.writeStream.foreachBatch(join_batch),
        warehouse,
        "reassemble_readings",
        every,
    )


def _get_completed_readings(
    parts_df: DataFrame, batch_id: int, tolerance_seconds: int
) -> DataFrame:
    """Return the readings whose last part arrived in the given micro-batch."""
    tolerance = expr(f"INTERVAL {tolerance_seconds} SECONDS")
    is_within_tolerance = col("part_ts").between(
        col("load_ts") - tolerance, col("load_ts") + tolerance
    )
    joined_df = parts_df.filter(col("part") == "records").select(
        *schemas.RECORDS, "batch_id"
    )
    for name, value_cols in (
        ("weather", schemas.WEATHER_VALUES),
        ("particles", schemas.PARTICLE_VALUES),
    ):
        part_df = parts_df.filter(col("part") == name)
        part_df = part_df.selectExpr(
            "record_id", *value_cols, "load_ts AS part_ts", "batch_id AS part_batch"
        )
        joined_df = joined_df.join(part_df, "record_id").filter(is_within_tolerance)
        joined_df = joined_df.withColumn(
            "batch_id", greatest("batch_id", "part_batch")
        ).drop("part_ts", "part_batch")
    return joined_df.filter(col("batch_id") == batch_id)
