"""Exceedance alerts with hysteresis: raised above one PM2.5 threshold and cleared at a lower one.

Alerts use event time, so readings must be buffered until no earlier one can arrive. Keyed state would put all
pending readings of a skewed sensor in one task, so they are appended to a table partitioned by hour instead. Each
micro-batch reads the hours that are still open, and sorts only the sensors with a high reading or an open alert.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airstrata import schemas
from airstrata.functions.aqi import EXCEEDANCE_LIMIT
from airstrata.functions.clock import HOUR, add_seconds
from airstrata.operators.keyed import join_dimension, union_all
from airstrata.operators.ordered import Measure, find_runs
from airstrata.session import cached, run_concurrently
from airstrata.sources.layout import Layout, by_date, by_period
from airstrata.sources.scratch import SaveFn, scratch_tables
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import MAX_DELAY_SECONDS, start, filter_on_time_readings

CLEAR_THRESHOLD = 25

ALERTS = {
    "sensor_index": "bigint",
    "record_id": "bigint",
    "opened_at": "timestamp",
    "cleared_at": "timestamp",
    "readings": "bigint",
    "peak_pm2_5": "double",
}
FINALIZED_ALERTS = Layout(
    "live/settled_alerts",
    ALERTS,
    key=("record_id",),
    partitions=(by_date("cleared_at"),),
)
RECENT_ALERTS = Layout("live/recent_alerts", ALERTS)

_READING_SCHEMA = {**schemas.RECORD_FIELDS, "pm2_5": "double", "readings": "bigint"}
ALERT_READINGS = Layout(
    "live/alert_readings",
    _READING_SCHEMA,
    ("record_id",),
    (by_period("time_stamp", "hour", HOUR),),
)

# State carried over between micro-batches: one row per open alert, plus one with the watermark (``horizon``).
# Batches alternate between two tables, so a retried batch finds its input state unchanged.
_CARRYOVER_LAYOUTS = [
    Layout(f"live/alert_handover_{parity}", {**_READING_SCHEMA, "horizon": "timestamp"})
    for parity in ("even", "odd")
]


def raise_alerts(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track alerts from readings that arrive in ``load_ts`` order.

    An alert appears in ``live/recent_alerts`` in the micro-batch that raises it. It moves to
    ``live/settled_alerts`` once it is cleared and no late reading can change it.
    """
    readings_df = (
        filter_on_time_readings(raw)
        .withColumn("readings", lit(1).cast("bigint"))
        .select(*_READING_SCHEMA, "load_ts")
    )
    return start(
        readings_df.writeStream.foreachBatch(partial(_process_alert_batch, warehouse)),
        warehouse,
        "raise_alerts",
        every,
    )


def read_all_alerts(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table(FINALIZED_ALERTS)
        .read()
        .unionByName(warehouse.table(RECENT_ALERTS).read())
    )


def _process_alert_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    spark = warehouse.spark
    readings_table = warehouse.table(ALERT_READINGS)
    prev_state_table, next_state_table = (
        warehouse.table(_CARRYOVER_LAYOUTS[i % 2]) for i in (batch_id - 1, batch_id)
    )
    prev_state_df = (
        prev_state_table.read() if batch_id else prev_state_table.read().limit(0)
    )
    with cached(batch) as batch:
        readings_table.insert_missing(batch)
        watermark_cols = (
            F.col("horizon"),
            add_seconds(F.col("load_ts"), -MAX_DELAY_SECONDS),
        )
        watermark_aggs = (F.max(unix_micros(col)) for col in watermark_cols)
        watermark_micros = (
            union_all([prev_state_df, batch]).agg(*watermark_aggs).first()
        )
    prev_watermark, batch_watermark = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in watermark_micros
    )
    watermark = greatest(prev_watermark, batch_watermark)

    pending_df = _read_open_hours(readings_table, watermark_micros[0]).filter(
        ~_is_behind_watermark("time_stamp", prev_watermark)
    )
    readings_df = pending_df.unionByName(
        prev_state_df.filter(F.col("horizon").isNull()).drop("horizon")
    )
    exceeding_sensors_df = (
        readings_df.filter(F.col("pm2_5") > EXCEEDANCE_LIMIT)
        .select("sensor_index")
        .distinct()
    )
    readings_df = join_dimension(
        readings_df, exceeding_sensors_df, "sensor_index", spread_by="record_id"
    )
    with scratch_tables(spark) as save, cached(
        _compute_alerts(readings_df, watermark, save)
    ) as alerts_df:
        is_finalized = _is_behind_watermark("cleared_at", watermark)
        recent_df = alerts_df.filter(~is_finalized)
        # Collapse each unfinalized alert's readings behind the watermark into one, which reopens it in the next batch.
        open_alerts_df = recent_df.filter(
            _is_behind_watermark("opened_at", watermark)
        ).select(
            "record_id", "sensor_index", "opened_at", "settled_peak", "settled_readings"
        )
        watermark_df = spark.range(1, numPartitions=1).select(
            watermark.alias("horizon")
        )
        next_state_df = union_all([open_alerts_df.toDF(*_READING_SCHEMA), watermark_df])
        run_concurrently(
            spark,
            lambda: warehouse.table(FINALIZED_ALERTS).insert_missing(
                alerts_df.filter(is_finalized)
            ),
            lambda: warehouse.table(RECENT_ALERTS).overwrite(recent_df),
            lambda: next_state_table.overwrite(next_state_df),
        )


def _read_open_hours(readings_table: Table, watermark_micros: int | None) -> DataFrame:
    if watermark_micros is None:
        return readings_table.read()
    hours = [
        hour
        for hour in readings_table.partition_values()
        if int(hour) >= watermark_micros // (HOUR * 1_000_000)
    ]
    return readings_table.read(readings_table.layout.partitions[0].whole(hours))


def _compute_alerts(
    readings_df: DataFrame, watermark: Column, save: SaveFn
) -> DataFrame:
    """Return one row per alert. A high reading raises it, a low one clears it, and one in between keeps the state."""
    pm2_5 = F.col("pm2_5")
    reading_count = F.col("readings")
    is_raised = when(pm2_5 > EXCEEDANCE_LIMIT, True).when(
        pm2_5 <= CLEAR_THRESHOLD, False
    )
    is_finalized = _is_behind_watermark("time_stamp", watermark)
    measures = {
        "readings": Measure(F.sum, reading_count),
        "peak_pm2_5": Measure(F.max, pm2_5),
        "settled_readings": Measure(F.sum, when(is_finalized, reading_count)),
        "settled_peak": Measure(F.max, when(is_finalized, pm2_5)),
    }
    alerts_df = find_runs(readings_df, is_raised, measures, save=save).filter("value")
    return alerts_df.withColumnsRenamed(
        {"first_id": "record_id", "first_time": "opened_at", "next_time": "cleared_at"}
    )


def _is_behind_watermark(time_col: str, watermark: Column) -> Column:
    """Return whether ``time_col`` is at or before the watermark, so no earlier reading can arrive. False if either is null."""
    return coalesce(F.col(time_col) <= watermark, lit(False))
