"""Track each sensor's periods of continuous reporting with session windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.clock import WINDOW_SECONDS
from airstrata.session import session_settings
from airstrata.sources.layout import Layout, by_date
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.runner import (
    MAX_DELAY_SECONDS,
    checkpoint_folder,
    with_arrival_watermark,
    build_upsert_writer,
    start,
    filter_on_time_readings,
)

SESSIONS = {
    "sensor_index": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "readings": "bigint",
    "pm2_5_avg": "double",
}
CLOSED_SESSIONS = Layout(
    "live/closed_sessions",
    SESSIONS,
    ("sensor_index", "last_seen"),
    (by_date("last_seen"),),
)
OPEN_SESSIONS = Layout("live/open_sessions", SESSIONS)

_JOB_NAME = "track_sessions"
_MERGE_BEFORE_SHUFFLE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def track_sessions(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    gap_seconds: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Append sessions to ``live/closed_sessions`` once no reading arriving in ``load_ts`` order can extend them.

    A gap of more than ``gap_seconds`` starts a new session. Readings are merged into sessions before the shuffle
    to limit skew: a high-volume sensor sends only a few rows per task to its state partition.
    """
    sessions = (
        with_arrival_watermark(
            filter_on_time_readings(raw), "load_ts", MAX_DELAY_SECONDS
        )
        .groupBy("sensor_index", session_window("time_stamp", f"{gap_seconds} seconds"))
        .agg(
            F.min("time_stamp").alias("min"),
            F.max("time_stamp").alias("max"),
            count("*").alias("count"),
            F.sum("pm2_5").alias("sum"),
        )
    )
    writer = build_upsert_writer(
        warehouse.table(CLOSED_SESSIONS), _to_session_rows(sessions), "append"
    )
    with session_settings(warehouse.spark, _MERGE_BEFORE_SHUFFLE_SETTINGS):
        return start(writer, warehouse, _JOB_NAME, every)


def publish_open_sessions(warehouse: Warehouse) -> int:
    """Overwrite ``live/open_sessions`` with the open sessions in the state store and return the row count."""
    state = warehouse.spark.read.format("statestore").load(
        checkpoint_folder(warehouse, _JOB_NAME)
    )
    return warehouse.table(OPEN_SESSIONS).overwrite(
        _to_session_rows(state.select("value.*"))
    )


def read_all_sessions(warehouse: Warehouse) -> DataFrame:
    """Return closed and open sessions. The result is exact if open sessions were published after the last batch."""
    return (
        warehouse.table(CLOSED_SESSIONS)
        .read()
        .unionByName(warehouse.table(OPEN_SESSIONS).read())
    )


def _to_session_rows(aggregates: DataFrame) -> DataFrame:
    """Convert to the session schema. Input columns are named after their aggregate functions, as in the state store."""
    return aggregates.select(
        "sensor_index", "min", "max", "count", col("sum") / col("count")
    ).toDF(*SESSIONS)
