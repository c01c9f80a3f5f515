"""Shared vector search utilities: input validation and blockwise processing of queries and data.

A vector table has an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Rows with a null id,
a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Vectors shorter than the longest are padded with zeros.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from airstrata.llm.arrays import concat_ranges
from airstrata.operators.keyed import first_per_key

_TILE_KEY = ("group", "query_block", "data_block")

# A query's id, and the ids and scores of its best candidates.
Candidates = tuple[int, np.ndarray, np.ndarray]


def filter_valid_vectors(
    df: DataFrame, squared_norm_limit: float = float("inf")
) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and add ``squared_length``."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    with_norm_df = df.select(
        col("vec_id").cast("long"), "embedding", squared_norm.alias("squared_length")
    )
    valid_df = with_norm_df.filter(
        col("vec_id").isNotNull() & (col("squared_length") < squared_norm_limit)
    )
    return first_per_key(valid_df, ["vec_id"], ["embedding"])


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows."""
    return df.orderBy(xxhash64("vec_id")).limit(size)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type = np.float64
) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros(len(sizes) * dimensions, dtype)
    padded[concat_ranges(np.arange(len(sizes)) * dimensions, sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return padded.reshape(len(sizes), dimensions)


def smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest costs, breaking ties by lower index."""
    if len(costs) <= k:
        return np.arange(len(costs))
    candidate_idx = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
    return candidate_idx[np.argsort(costs[candidate_idx], kind="stable")[:k]]


def search_in_tiles(
    queries: DataFrame,
    data: DataFrame,
    query_blocks: Column,
    data_blocks: Column,
    search: Callable[[pa.Table, pa.Table], Iterable[Candidates]],
    score_type: str,
) -> DataFrame:
    """Run ``search`` on every pair of query block and data block within a ``group``, with the data sorted by id.

    Rows are assigned to blocks by a hash of their id, so duplicate vectors do not skew block sizes.
    """

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_block_col: str,
        num_other_blocks: Column,
    ):
        bucketed_df = df.toDF(*df.columns).withColumn(
            block_col, pmod(xxhash64("vec_id"), num_blocks.cast("long"))
        )
        return bucketed_df.withColumn(
            other_block_col,
            explode(sequence(lit(0), num_other_blocks.cast("long") - 1)),
        ).groupBy(*_TILE_KEY)

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        candidates = (
            list(search(query_table, data_table.sort_by("vec_id")))
            if len(query_table) and len(data_table)
            else []
        )
        query_ids, ids, scores = zip(
            (0, np.empty(0, np.int64), np.empty(0, score_type)), *candidates
        )
        columns = [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    left = group_by_tile(
        queries, "query_block", query_blocks, "data_block", data_blocks
    )
    right = group_by_tile(data, "data_block", data_blocks, "query_block", query_blocks)
    return left.cogroup(right).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(candidates: DataFrame, k: int, order: Column) -> DataFrame:
    """Return each query's top ``k`` candidates across tiles. Spark also applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
