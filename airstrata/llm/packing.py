"""Pack documents into training sequences using best-fit decreasing over a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The plan therefore
assigns whole ranges of both at a time, so its size is bounded by the capacity regardless of corpus size. Pieces are
then ranked within each length and joined to their slots. (Ding et al., "Fewer truncations improve language modeling",
2024; Krell et al., "Efficient sequence packing without cross-contamination", 2021.)
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from airstrata.llm.arrays import Ragged, concat_ranges
from airstrata.llm.bpe import Tokenizer
from airstrata.llm.runtime import workspace
from airstrata.operators.keyed import is_broadcastable, temp_column_name, skew_join
from airstrata.operators.ordered import assign_row_numbers

SEQUENCE_CAPACITY = 2048


class SlotRange(NamedTuple):
    """Maps ``pieces`` consecutive ranks of one length to consecutive sequences, ``each`` per sequence from ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``; other
    columns are dropped. A null or empty text yields only ``end_id``. Each row is a separate document regardless of id.
    """
    broadcast_tokenizer = tokenizer.broadcast(docs.sparkSession)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = broadcast_tokenizer.value.encode(batch["text"])
            piece_counts = ids.sizes // capacity + 1
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                ids.sizes[row_indices] + 1 - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": Ragged.of_sizes(
                        np.insert(ids.values, ids.offsets[1:], end_id), lengths
                    ).to_binary(),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_slots(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to every piece, filling each sequence without gaps.

    Pieces of equal length are assigned in ``doc_id``, ``piece`` order. Ranking uses a range-partitioned sort, so a
    hot length or id does not cause skew. Other columns pass through. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    row_id_col = temp_column_name()
    row_num_col = temp_column_name()
    slot_col = temp_column_name()
    with workspace(spark) as save:
        # Materialize the row ids so that a retried sort breaks ties the same way.
        with_row_id_df = save(
            pieces_df.withColumn(row_id_col, monotonically_increasing_id())
        )
        numbered_df = assign_row_numbers(
            with_row_id_df,
            ["length", "doc_id", "piece", row_id_col],
            row_num_col,
            first=0,
        ).rows
    histogram = dict(sorted(numbered_df.groupBy("length").count().collect()))
    shorter_counts = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    plan_rows = [
        {**slots._asdict(), "shorter": shorter_counts[slots.length]}
        for slots in plan_slots(histogram, capacity)
    ]
    plan = pa.Table.from_pylist(
        plan_rows, pa.schema(dict.fromkeys([*SlotRange._fields, "shorter"], pa.int64()))
    )
    plan = spark.createDataFrame(plan).select("length", struct("*").alias(slot_col))

    if is_broadcastable(len(plan_rows)):
        candidates_df = numbered_df.join(broadcast(plan), "length")
    else:
        candidates_df = skew_join(numbered_df, plan, ["length"], [row_num_col])
    slot_index_sql = f"({row_num_col} - {slot_col}.shorter - {slot_col}.first_rank)"
    assigned_df = candidates_df.filter(
        f"{slot_index_sql} BETWEEN 0 AND {slot_col}.pieces - 1"
    )
    return assigned_df.withColumns(
        {
            "sequence_id": expr(
                f"{slot_col}.first_sequence + {slot_index_sql} div {slot_col}.each"
            ),
            "offset": expr(
                f"{slot_col}.offset + {slot_index_sql} % {slot_col}.each * length"
            ),
        }
    ).drop(row_id_col, row_num_col, slot_col)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Each length adds at most two sequence ranges, and each range holds at most sqrt(2 * capacity) distinct lengths.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    plan, open_ranges, total_sequences = [], [], 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := num_pieces - rank:
            best_fit_index = bisect_left(open_ranges, (length,))
            if best_fit_index < len(open_ranges):
                free_space, first_sequence, num_sequences = open_ranges.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = total_sequences
                num_sequences = -(-remaining // (capacity // length))
                total_sequences += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(
                open_ranges,
                (free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_sequences:
                insort(
                    open_ranges,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def build_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        assigned_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
