"""Detect isolated PM2.5 spikes: readings much higher than those shortly before and after them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, unix_seconds, when

from airstrata import schemas
from airstrata.functions.aqi import EXCEEDANCE_LIMIT
from airstrata.functions.clock import MINUTE


def find_spikes(
    valid: DataFrame,
    near: int = 5 * MINUTE,
    far: int = 30 * MINUTE,
    factor: float = 4.0,
) -> DataFrame:
    """Find exceedances that are at least ``factor`` times the maximum value in their context.

    The context is the same sensor's readings ``near`` to ``far`` seconds before and after; neither side may be empty.
    """
    readings = valid.select(
        *schemas.RECORD_FIELDS, "pm2_5", unix_seconds("time_stamp").alias("second")
    )
    exceedances = readings.filter(col("pm2_5") > EXCEEDANCE_LIMIT)
    candidates = exceedances.groupBy("sensor_index", "second").agg(
        F.max("pm2_5").alias("highest")
    )
    second = col("second")
    context_spans = candidates.withColumn(
        "start", explode(array(second - far, second + near))
    )
    context_stats = (
        _aggregate_spans(readings, context_spans, length=far - near + 1)
        .groupBy(*candidates.columns)
        .agg(
            F.max("peak").alias("context_max"),
            F.sum("rows").alias("context_rows"),
            (F.min("start") < F.max("start")).alias("has_both_sides"),
        )
    )
    threshold = col("context_max") * factor
    spike_contexts = context_stats.filter(
        col("has_both_sides") & (col("highest") >= threshold)
    )
    spikes = exceedances.join(spike_contexts, ["sensor_index", "second"]).filter(
        col("pm2_5") >= threshold
    )
    return spikes.select(*schemas.RECORD_FIELDS, "pm2_5", "context_max", "context_rows")


def _aggregate_spans(readings: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Return up to two partial aggregates (``peak``, ``rows``) for each sensor span ``[start, start + length)``.

    Time is bucketed into blocks of ``length`` seconds, so a span is a suffix of one block plus a prefix of the next.
    Both are running aggregates over per-second statistics. This avoids a self-join of the readings and bounds
    the window partition size by the block length, regardless of the sensor's reporting rate.
    """
    per_second_stats = readings.groupBy("sensor_index", col("second").alias("at")).agg(
        F.max("pm2_5").alias("peak"), count("*").alias("rows")
    )
    start, at = col("start"), col("at")
    boundaries = spans.withColumn("at", explode(array(start, start + length)))
    timeline = per_second_stats.unionByName(
        boundaries, allowMissingColumns=True
    ).withColumn("block", floor(at / length))
    block_window = Window.partitionBy("sensor_index", "block")
    suffix_window = block_window.orderBy(at.desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = block_window.orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        name: when(at == start, agg_fn(name).over(suffix_window)).otherwise(
            agg_fn(name).over(prefix_window)
        )
        for name, agg_fn in (("peak", F.max), ("rows", F.sum))
    }
    partial_aggs = timeline.withColumns(running_aggs).filter(
        start.isNotNull() & col("rows").isNotNull()
    )
    return partial_aggs.select(*spans.columns, "peak", "rows")
