"""Exact top-k inner product search using a Voronoi kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce" (VLDB 2012). An
extra coordinate maps all data onto a sphere, reducing maximum inner product search to nearest neighbour search.
Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance from a pivot
to its queries' neighbours, and each group of cells receives only the data within those bounds.

Pruning depends on the distribution: clustered vectors are replicated to few groups, uniformly distributed ones to all.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, expr, size
from pyspark.sql.types import IntegralType

from airstrata.llm.runtime import workspace
from airstrata.llm.vectors import (
    Candidates,
    top_k_per_query,
    smallest_k_indices,
    hash_sample,
    to_padded_matrix,
    search_in_tiles,
    filter_valid_vectors,
)
from airstrata.sources.scratch import materialize, save_with_metrics

MAX_PIVOTS = 1024
BLOCK_VALUES = 1 << 20

# Unit-sphere distances are derived from inner products, so they may be off by the square root of the rounding error.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class _VoronoiCells:
    """Voronoi cell pivots on the unit sphere. Data vectors are divided by ``radius`` when lifted onto it."""

    pivots: np.ndarray
    radius: float

    def distances(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        points = _lift_to_unit_sphere(
            to_padded_matrix(vectors, self.pivots.shape[1]),
            None if as_queries else self.radius,
        )
        return _pairwise_distances(points, self.pivots)


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` inner products, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by smaller id, and a query with fewer than ``k`` candidates gets all of them. If both tables hold
    integers, scores are exact longs and vectors whose squared norm overflows a long are dropped; otherwise scores are
    doubles. See ``vectors`` for other invalid rows. A task holds about ``block_values`` components from each side.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    score_type, squared_norm_limit = (
        ("long", 2.0**63) if is_integral else ("double", float("inf"))
    )
    with workspace(data.sparkSession) as save:
        metrics = {
            "rows": count("*"),
            "dimensions": F.max(size("embedding")),
            "square": F.max("squared_length"),
        }
        queries, query_stats = save_with_metrics(
            filter_valid_vectors(queries, squared_norm_limit), save, **metrics
        )
        data, data_stats = save_with_metrics(
            filter_valid_vectors(data, squared_norm_limit), save, **metrics
        )
        if not (query_stats["rows"] and data_stats["rows"]):
            return data.sparkSession.createDataFrame(
                [], f"query_id long, rank int, vec_id long, score {score_type}"
            )
        dimensions = max(query_stats["dimensions"], data_stats["dimensions"], 1)
        block_rows = max(block_values // dimensions, 1)
        cells = _select_pivots(
            queries,
            data,
            dimensions,
            sqrt(data_stats["square"]) or 1.0,
            isqrt(data_stats["rows"]),
        )

        queries = save(_assign_cells(queries, cells, as_queries=True))
        query_counts, search_radii = _compute_cell_bounds(
            queries, _assign_cells(data, cells, as_queries=False), cells, k
        )
        cell_to_group = _group_cells(cells, query_counts, block_rows)
        replicas_df = save(
            _with_candidate_groups(data, cells, search_radii, cell_to_group)
        )
        replicas_df = replicas_df.select(
            "vec_id", "embedding", explode("groups").alias("group")
        )
        group_query_counts = np.bincount(cell_to_group, query_counts)
        group_data_counts = dict(replicas_df.groupBy("group").count().collect())

        # float64 multiplication is much faster, and is exact for integers as long as no sum can exceed 2**53.
        compute_dtype = (
            np.int64
            if is_integral and query_stats["square"] * data_stats["square"] >= 2.0**104
            else np.float64
        )
        candidates_df = search_in_tiles(
            queries.select(
                "vec_id",
                "embedding",
                _array_lookup(cell_to_group, "cell").alias("group"),
            ),
            replicas_df,
            _array_lookup(np.ceil(group_query_counts / block_rows), "group"),
            _array_lookup(
                [
                    ceil(group_data_counts.get(group, 1) / block_rows)
                    for group in range(len(group_query_counts))
                ],
                "group",
            ),
            lambda query_table, data_table: _search(
                query_table, data_table, k, dimensions, compute_dtype, score_type
            ),
            score_type,
        )
        return materialize(top_k_per_query(candidates_df, k, desc("score")))


def _lift_to_unit_sphere(padded: np.ndarray, radius: float | None) -> np.ndarray:
    """Lift data onto the unit sphere using the spare last coordinate, or normalize queries if ``radius`` is None."""
    norms = np.linalg.norm(padded, axis=1, keepdims=True)
    if radius is None:
        return padded / np.where(norms > 0, norms, 1)
    return np.hstack(
        [padded[:, :-1] / radius, np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))]
    )


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def _array_lookup(values, position: str) -> Column:
    return expr(f"array({', '.join(str(int(value)) for value in values)})[{position}]")


def _select_pivots(
    queries: DataFrame,
    data: DataFrame,
    dimensions: int,
    radius: float,
    sample_size: int,
) -> _VoronoiCells:
    """Sample pivots from both queries and data, since low-norm data vectors are lifted far from all queries."""
    samples = (
        hash_sample(df, min(sample_size, MAX_PIVOTS // 2)).toArrow()["embedding"]
        for df in (queries, data)
    )
    lifted = [
        _lift_to_unit_sphere(to_padded_matrix(sample, dimensions + 1), scale)
        for sample, scale in zip(samples, (None, radius))
    ]
    return _VoronoiCells(np.vstack(lifted), radius)


def _assign_cells(rows: DataFrame, cells: _VoronoiCells, as_queries: bool) -> DataFrame:
    @arrow_udf("cell long, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = cells.distances(vectors, as_queries)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    return rows.withColumn("nearest", find_nearest_pivot("embedding")).select(
        "vec_id", "embedding", "nearest.*"
    )


def _compute_cell_bounds(
    queries: DataFrame, data: DataFrame, cells: _VoronoiCells, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and the radius around its pivot that contains all those queries' neighbours.

    The bound uses each cell's farthest query and its k + 1 nearest data points, one of which may be the query itself.
    If k + 1 data points lie within t of a pivot and its queries within u, their neighbours lie within t + 2u of it.
    """
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_points = (
        data.select("cell", "distance", row_number.alias("number"))
        .filter(col("number") <= k + 1)
        .toArrow()
    )
    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    query_counts = np.zeros(len(pivot_distances))
    search_radii = np.full(len(pivot_distances), -np.inf)
    for cell, query_count, max_query_distance in (
        queries.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        upper_bounds = (
            pivot_distances[cell, nearest_points["cell"].to_numpy()]
            + nearest_points["distance"].to_numpy()
        )
        knn_bound = (
            np.partition(upper_bounds, k)[k] if len(upper_bounds) > k else np.inf
        )
        query_counts[cell], search_radii[cell] = (
            query_count,
            knn_bound + 2 * max_query_distance + _DISTANCE_TOLERANCE,
        )
    return query_counts, search_radii


def _group_cells(
    cells: _VoronoiCells, query_counts: np.ndarray, block_rows: int
) -> np.ndarray:
    """Pack nearby cells into groups of up to ``block_rows`` queries. A larger cell forms its own multi-block group."""
    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    cell_to_group = np.zeros(len(query_counts), np.int64)
    unassigned = np.flatnonzero(query_counts)
    group_id = 0
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[-1], unassigned], kind="stable")
        ]
        num_cells = max(
            np.searchsorted(np.cumsum(query_counts[unassigned]), block_rows, "right"), 1
        )
        cell_to_group[unassigned[:num_cells]], unassigned, group_id = (
            group_id,
            unassigned[num_cells:],
            group_id + 1,
        )
    return cell_to_group


def _with_candidate_groups(
    data: DataFrame,
    cells: _VoronoiCells,
    search_radii: np.ndarray,
    cell_to_group: np.ndarray,
) -> DataFrame:
    """Add a ``groups`` column listing the groups whose queries may have each row as a neighbour."""

    @arrow_udf("array<int>")
    def find_candidate_groups(vectors: pa.Array) -> pa.Array:
        membership = (
            cell_to_group[:, None] == np.arange(cell_to_group.max() + 1)
        ).astype(np.float32)
        rows, groups = np.nonzero(
            (cells.distances(vectors, as_queries=False) <= search_radii).astype(
                np.float32
            )
            @ membership
        )
        offsets = np.searchsorted(rows, np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), groups.astype(np.int32)
        )

    return data.select(
        "vec_id", "embedding", find_candidate_groups("embedding").alias("groups")
    )


def _search(
    queries: pa.Table,
    data: pa.Table,
    k: int,
    dimensions: int,
    compute_dtype: type,
    score_type: str,
) -> Iterator[Candidates]:
    ids = data["vec_id"].to_numpy()
    vectors = to_padded_matrix(data["embedding"], dimensions, compute_dtype)
    for batch in queries.to_batches(max(_SCORE_BATCH_SIZE // len(ids), 1)):
        inner_products = (
            to_padded_matrix(batch["embedding"], dimensions, compute_dtype) @ vectors.T
        )
        for query_id, scores in zip(batch["vec_id"].to_pylist(), inner_products):
            top_idx = smallest_k_indices(-scores, k + 1)
            top_idx = top_idx[ids[top_idx] != query_id]
            yield query_id, ids[top_idx], scores[top_idx].astype(score_type)
