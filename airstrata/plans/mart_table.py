"""Stage 4: write and refresh the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from airstrata.functions.clock import (
    TimestampLike,
    timestamp_literal,
    month_key,
    period_start,
)
from airstrata.operators.detail import DetailStore
from airstrata.operators.keyed import skew_join
from airstrata.operators.mart import scored_windows
from airstrata.operators.ranges import any_of, find_covering_intervals
from airstrata.plans.reports import stage
from airstrata.schemas import MART_KEY
from airstrata.sources.mart import Mart
from airstrata.sources.scratch import materialize


@stage("mart")
def load_mart(mart: Mart, store: DetailStore) -> int:
    """Overwrite the mart's half-hour windows that have records in ``store``. Reports the rows written."""
    return mart.put(scored_windows(store), on=["window_start"])


@stage("mart")
def refresh_windows(mart: Mart, store: DetailStore, touched: DataFrame) -> int:
    """Recompute the (sensor, window) keys in ``touched`` from all their records. Other rows are unchanged."""
    return mart.put(
        scored_windows(
            store._replace(records=get_records_in_windows(store.records, touched))
        )
    )


def get_records_in_windows(records: DataFrame, touched: DataFrame) -> DataFrame:
    """Return the records of the given (sensor, window) keys, using a skew join to spread hot sensors across tasks."""
    windowed = records.withColumn("window_start", period_start("time_stamp"))
    return skew_join(
        windowed, touched.select(*MART_KEY), MART_KEY, ["record_id"], "left_semi"
    ).drop("window_start")


def get_affected_windows(readings: DataFrame) -> DataFrame:
    """Return the distinct (sensor, window) keys of the readings."""
    return readings.select(
        "sensor_index", period_start("time_stamp").alias("window_start")
    ).distinct()


def filter_loaded_before(store: DetailStore, cutoff: TimestampLike) -> DetailStore:
    """Return the store with only the records loaded before ``cutoff``."""
    return store._replace(
        records=store.records.filter(col("load_ts") < timestamp_literal(cutoff))
    )


def refresh_mart_since(
    mart: Mart, store: DetailStore, last_refresh: TimestampLike
) -> DataFrame:
    """Incrementally refresh the mart from the records loaded since ``last_refresh``, regardless of event time.

    Returns the affected keys, with ``refresh_action`` set to 'replaced' for existing rows and 'added' for new ones.
    """
    incremental_store = store.narrowed_to(
        col("load_ts") >= timestamp_literal(last_refresh)
    )
    affected_keys = materialize(get_affected_windows(incremental_store.readings()))
    existing_keys = mart.matching(affected_keys).select(
        *MART_KEY, lit("replaced").alias("refresh_action")
    )
    actions = materialize(
        affected_keys.join(existing_keys, list(MART_KEY), "left").fillna(
            {"refresh_action": "added"}
        )
    )
    time_filter = any_of(
        [
            interval.contains(col("time_stamp"))
            for interval in find_covering_intervals(affected_keys, "window_start")
        ]
    )
    refresh_windows(mart, store.narrowed_to(time_filter), affected_keys)
    return actions


def compact_mart(mart: Mart, months: Sequence[int] | None = None) -> DataFrame:
    """Compact the given months (all by default) in the table's sort order. Returns the compacted mart's manifest."""
    mart.compact(months)
    mart.sums.compact(months)
    return build_month_manifest(mart.read())


def build_month_manifest(mart: DataFrame) -> DataFrame:
    """Compute control totals per month and country. Compaction must not change them."""
    return mart.groupBy(
        month_key("window_start").alias("month_key"), "country_code"
    ).agg(
        count("*").alias("mart_rows"),
        count_distinct("sensor_index").alias("sensors"),
        F.sum("measurements").alias("measurements"),
        F.sum("aqi").alias("aqi_sum"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
