"""Order-dependent operators that avoid shuffling a whole table or key to a single task.

Rows are range-partitioned into chunks of roughly equal size, regardless of key or time skew. Each chunk
is processed independently, and a small per-chunk summary carries state across chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from airstrata.operators.keyed import temp_column_name
from airstrata.sources.scratch import SaveFn, materialize

ROWS_PER_CHUNK = 250_000

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id above them.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


class Measure(NamedTuple):
    """An aggregate that can be reapplied to its own partial results, such as sum, min or max."""

    combine: Callable[[Column | str], Column]
    value: Column


def assign_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_column: str,
    first: int = 1,
    save: SaveFn = materialize,
) -> NumberedRows:
    """Assign consecutive row numbers starting at ``first``. ``order`` must define a total ordering.

    The sorted rows are materialized before they are counted, so task retries cannot change the numbering.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_column = temp_column_name()
    with_ids = save(sorted_df.withColumn(id_column, monotonically_increasing_id()))
    chunk = shiftright(id_column, _POSITION_BITS).cast("int")
    chunk_sizes = dict(with_ids.groupBy(chunk).count().collect())
    offsets = list(
        accumulate(
            (chunk_sizes.get(i, 0) for i in range(max(chunk_sizes, default=0) + 1)),
            initial=first,
        )
    )
    chunk_offsets = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_number = chunk_offsets[chunk] + col(id_column).bitwiseAND(2**_POSITION_BITS - 1)
    return NumberedRows(
        with_ids.withColumn(output_column, row_number).drop(id_column),
        offsets[-1] - first,
    )


def find_runs(
    readings: DataFrame,
    value: Column,
    measures: Mapping[str, Measure] | None = None,
    min_rows: int = 1,
    save: SaveFn = materialize,
) -> DataFrame:
    """Group each sensor's readings, ordered by ``time_stamp`` then ``record_id``, into runs of equal ``value``.

    A null value extends the preceding run; nulls before a sensor's first run are ignored.
    Returns the runs of at least ``min_rows`` readings: ``sensor_index``, ``run_no`` (1-based, assigned before
    short runs are dropped), ``value``, ``first_id``, ``first_time``, ``last_time``, ``next_time`` (the start
    of the next run, null for the last), ``rows`` and the measures.
    """
    measures = {
        "first_time": Measure(F.min, col("time_stamp")),
        "last_time": Measure(F.max, col("time_stamp")),
        "rows": Measure(F.sum, lit(1)),
        **(measures or {}),
    }
    is_boundary = (col("piece") <= 1) | col("next_time").isNull()
    is_needed = col("sensor_index").isNotNull() & (
        is_boundary | (col("rows") >= min_rows)
    )
    partial_runs = save(
        _find_runs_within_chunks(readings, value, measures).filter(is_needed)
    )
    links = broadcast(_build_chunk_links(partial_runs.filter(is_boundary)))
    global_run_no = col("runs_before") + greatest(
        col("piece") - col("continues"), lit(0)
    )
    linked = partial_runs.join(links, ["sensor_index", "chunk"], "left").withColumns(
        {
            "may_be_cut": is_boundary & col("runs_before").isNotNull(),
            "run_no": coalesce(global_run_no, "piece"),
            "next_time": coalesce("next_time", "next_chunk_time"),
        }
    )
    # At most six partial runs per chunk are shuffled and sorted again. All others are already complete.
    boundary_runs = linked.filter("may_be_cut")
    complete_runs = linked.filter("NOT may_be_cut")
    merged_runs = boundary_runs.groupBy("sensor_index", "run_no").agg(
        min_by("value", "chunk").alias("value"),
        min_by("first_id", "chunk").alias("first_id"),
        _group_next_time().alias("next_time"),
        *(measure.combine(name).alias(name) for name, measure in measures.items()),
    )
    runs = merged_runs.union(complete_runs.select(*merged_runs.columns))
    return runs.filter((col("run_no") > 0) & (col("rows") >= min_rows))


def _partition_into_chunks(readings: DataFrame) -> DataFrame:
    """Assign each reading to a ``chunk`` of up to roughly ``ROWS_PER_CHUNK`` rows, with one partition per chunk.

    By default Spark sizes partitions by compressed bytes, leaving each task millions of these narrow rows to sort.
    """
    order = ("sensor_index", "time_stamp", "record_id")
    row_count = readings.count()
    if row_count <= ROWS_PER_CHUNK:
        return readings.repartitionByRange(*order).withColumn(
            "chunk", spark_partition_id()
        )
    num_chunks = max(
        ceil(row_count / ROWS_PER_CHUNK),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    chunked = readings.repartitionByRange(num_chunks, *order).withColumn(
        "chunk", spark_partition_id()
    )
    return chunked.repartitionById(num_chunks, "chunk")


def _find_runs_within_chunks(
    readings: DataFrame, value: Column, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return partial runs, with ``piece`` numbered from 1 per sensor and chunk. Piece 0 holds any leading nulls."""
    chunked = _partition_into_chunks(readings).withColumn("_own", value)
    chunk_window = Window.partitionBy("sensor_index", "chunk").orderBy(
        "time_stamp", "record_id"
    )
    current_value = col("_own")
    previous_value = col("_earlier")
    is_run_start = current_value.isNotNull() & ~current_value.eqNullSafe(previous_value)
    numbered = chunked.withColumns(
        {
            "_earlier": last(current_value, ignorenulls=True).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_time": lead("time_stamp").over(chunk_window),
        }
    ).withColumn(
        "piece",
        count_if(is_run_start).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return numbered.groupBy(
        "sensor_index",
        "chunk",
        "piece",
        coalesce(current_value, previous_value).alias("value"),
    ).agg(
        F.min(when(is_run_start, col("record_id"))).alias("first_id"),
        _group_next_time().alias("next_time"),
        *(
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        ),
    )


def _build_chunk_links(partial_runs: DataFrame) -> DataFrame:
    """Link adjacent chunks, with a row for each chunk's first and last sensor, as only those can span a boundary."""
    boundary_sensors = partial_runs.groupBy("chunk").agg(
        array(F.min("sensor_index"), F.max("sensor_index")).alias("sensors")
    )
    boundary_sensors = boundary_sensors.select(
        "chunk", explode("sensors").alias("sensor_index")
    )
    boundary_runs = partial_runs.join(
        broadcast(boundary_sensors), ["sensor_index", "chunk"], "left_semi"
    )
    chunk_stats = boundary_runs.groupBy("sensor_index", "chunk").agg(
        F.max("piece").alias("pieces"),
        F.max(when(col("piece") == 1, col("value"))).alias("first_value"),
        max_by("value", "piece").alias("last_value"),
        F.min("first_time").alias("first_time"),
    )
    sensor_window = Window.partitionBy("sensor_index").orderBy("chunk")
    preceding_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_run = col("first_value") == last("last_value", ignorenulls=True).over(
        preceding_window
    )
    return chunk_stats.withColumn(
        "continues", when(continues_run, 1).otherwise(0)
    ).select(
        "sensor_index",
        "chunk",
        "continues",
        coalesce(
            F.sum(col("pieces") - col("continues")).over(preceding_window), lit(0)
        ).alias("runs_before"),
        lead("first_time").over(sensor_window).alias("next_chunk_time"),
    )


def _group_next_time() -> Column:
    """Return the ``next_time`` of a group's last row: the maximum, or null if any row has no successor."""
    return when(F.count("next_time") == F.count("*"), F.max("next_time"))
