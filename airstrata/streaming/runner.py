"""Helpers for starting streaming queries and setting the watermarks that expire their state."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airstrata.functions.clock import HOUR, add_seconds
from airstrata.operators.validation import build_validity_filter
from airstrata.session import cached
from airstrata.sources.mart import MART_PARTITIONS, Mart
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The live monitors only count readings loaded less than this many seconds after their event time.
MAX_DELAY_SECONDS = 2 * HOUR


def checkpoint_folder(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.root.path}/checkpoints/{job_name}"


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a job. Trigger it at the ``every`` interval if set; otherwise process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_folder(warehouse, job_name))
        .trigger(**trigger)
        .start()
    )


def prepare_live_mart(mart: Mart) -> None:
    """Partition an empty mart by half hour, so that each micro-batch rewrites only the affected windows."""
    if not mart.folder.has_data():
        mart.partition_by("half_hour")
    elif mart.layout.partitions != (MART_PARTITIONS["half_hour"],):
        log.warning(
            "each batch will rewrite whole days or months of the mart; run init with --mart-by half_hour"
        )


def foreach_deduplicated_batch(
    stream: DataFrame,
    key_columns: Iterable[str],
    write_fn: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Call ``write_fn`` on each non-empty micro-batch of a stateless stream, cached for writes to multiple tables.

    A source may deliver a row twice within one batch, so each batch is deduplicated on ``key_columns``.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(list(key_columns))) as deduplicated_df:
            if not deduplicated_df.isEmpty():
                write_fn(deduplicated_df)

    return stream.writeStream.foreachBatch(process_batch)


def build_upsert_writer(
    table: Table, aggregates: DataFrame, output_mode: str = "update"
) -> DataStreamWriter:
    """Build a writer that upserts the output of a stateful stream into ``table`` by key."""
    return aggregates.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _batch_id: table.replace(batch_df)
    )


def with_arrival_watermark(
    stream: DataFrame, arrival_column: str, delay_seconds: int
) -> DataFrame:
    """Expire state keyed by ``time_stamp`` once it is ``delay_seconds`` behind ``arrival_column``, which is dropped.

    Watermarking ``time_stamp`` directly would let one sensor whose clock is years ahead close the windows of all
    sensors. Instead, the watermark tracks arrival time, and its column metadata is copied to ``time_stamp``.
    """
    watermarked = stream.withWatermark(arrival_column, f"{delay_seconds} seconds")
    return watermarked.withMetadata(
        "time_stamp", watermarked.schema[arrival_column].metadata
    ).drop(arrival_column)


def filter_on_time_readings(raw: DataFrame) -> DataFrame:
    """Keep valid readings that were loaded on time. The filter is stateless, so batch boundaries do not affect it."""
    return raw.filter(
        build_validity_filter()
        & (col("load_ts") < add_seconds(col("time_stamp"), MAX_DELAY_SECONDS))
    )
