"""Approximate nearest neighbour search by multi-index hashing of learned binary codes.

Codes are the sign bits after a rotation learned by iterative quantization (Gong and Lazebnik, CVPR 2011). Each code
is split into substrings, with one hash table per substring. Two codes within a Hamming radius agree closely in at
least one substring, so probing around the query's substrings finds every such code (Norouzi, Punjani and Fleet,
CVPR 2012). These candidates are then re-ranked by exact distance.

The radius is calibrated to reach the target recall on a sample of queries, against their true neighbours among all
rows. It is small for clustered vectors; for uniformly distributed ones, probes reach most of the table entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    lit,
)

from airstrata.llm.arrays import Ragged, concat_ranges, running_offsets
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
from airstrata.operators.keyed import union_all
from airstrata.sources.scratch import materialize, save_with_metrics

NUM_SUBSTRINGS = 8
MAX_TRAINING_ROWS = 5_000
NUM_CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.98
BLOCK_VALUES = 1 << 21

_SUBSTRING_BITS = 16
_ROTATION_ITERATIONS = 30


@dataclass(frozen=True)
class HashIndex:
    """An index of vectors by binary code.

    ``rows`` is a materialized table of ``vec_id``, ``embedding`` and ``code``, and ``size`` is its row count.
    ``centre`` and ``rotation`` are used to encode queries.
    """

    rows: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


class SubstringTables:
    """Hash tables over a block's codes, one per 16-bit substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._columns = np.ascontiguousarray(codes.T)
        self._rows = [np.argsort(column, kind="stable") for column in self._columns]
        bucket_sizes = (
            np.bincount(column, minlength=1 << _SUBSTRING_BITS)
            for column in self._columns
        )
        self._buckets = list(map(running_offsets, bucket_sizes))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all rows within Hamming distance ``radius`` of ``code``.

        The per-substring radii, each plus one, sum to ``radius + 1``, so by the pigeonhole principle no matching
        code can exceed all of them.
        """
        candidates = np.zeros(self._columns.shape[1], bool)
        for table_idx, (substring, row_indices, offsets) in enumerate(
            zip(code.tolist(), self._rows, self._buckets)
        ):
            probes = _bit_flip_masks((radius - table_idx) // len(code)) ^ substring
            candidates[
                row_indices[
                    concat_ranges(
                        offsets[probes], offsets[probes + 1] - offsets[probes]
                    )
                ]
            ] = True
        candidates = np.flatnonzero(candidates)
        return candidates[
            np.bitwise_count(
                self._columns.take(candidates, axis=1) ^ code[:, None]
            ).sum(axis=0)
            <= radius
        ]


def build_hash_index(
    df: DataFrame,
    num_substrings: int = NUM_SUBSTRINGS,
    training_rows: int = MAX_TRAINING_ROWS,
) -> HashIndex:
    """Learn the rotation from at most ``training_rows`` vectors and encode every vector.

    Zero vectors are excluded from both the index and the queries. See the ``vectors`` module for how other invalid
    rows are handled.
    """
    with workspace(df.sparkSession) as save:
        df, metrics = save_with_metrics(
            _filter_nonzero_vectors(df),
            save,
            rows=count("*"),
            dimensions=F.max(F.size("embedding")),
        )
        sample = to_padded_matrix(
            hash_sample(df, training_rows).toArrow()["embedding"],
            metrics["dimensions"] or 1,
        )
        centre = sample.sum(axis=0) / max(len(sample), 1)
        rotation = _learn_rotation(sample - centre, num_substrings * _SUBSTRING_BITS)
        return HashIndex(
            materialize(_with_hash_codes(df, centre, rotation)),
            metrics["rows"],
            centre,
            rotation,
        )


def find_approximate_neighbours(
    queries: DataFrame, index: HashIndex, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding rows with the query's own id.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact Euclidean distance, with
    ties broken by the smaller id. The radius is calibrated to reach ``recall`` on at most ``NUM_CALIBRATION_QUERIES``
    queries, then increased for each query until it has ``k`` neighbours or the whole index has been searched.
    """
    num_bits = index.rotation.shape[1]
    with workspace(queries.sparkSession) as save:
        pending = save(
            _with_hash_codes(
                _filter_nonzero_vectors(queries), index.centre, index.rotation
            )
        )
        radius, results = (
            _calibrate_radius(
                save(hash_sample(pending, NUM_CALIBRATION_QUERIES)), index, k, recall
            ),
            [],
        )
        while True:
            neighbours = save(_search_nearest(pending, index, k, radius))
            completed_ids = neighbours.filter(col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            pending, pending_metrics = save_with_metrics(
                pending, save, queries=count("*")
            )
            if radius >= num_bits or not pending_metrics["queries"]:
                return materialize(union_all([*results, neighbours]))
            results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
            radius = min(radius + max(radius // 4, num_bits // 8), num_bits)


def measure_recall(
    neighbours: DataFrame, queries: DataFrame, index: HashIndex, k: int
) -> float | None:
    """Return recall@k of ``neighbours`` against a brute-force search, or None if there are no true neighbours."""
    ground_truth = _search_nearest(
        _filter_nonzero_vectors(queries), index, k, radius=None
    )
    hits = neighbours.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .select(avg(coalesce("hit", lit(0))))
        .first()[0]
    )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df.filter(exists("embedding", lambda x: x != 0))).drop(
        "squared_length"
    )


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all substring-width masks with at most ``radius`` bits set."""
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << _SUBSTRING_BITS)).astype(np.int64) <= radius
    )


def _learn_rotation(centred: np.ndarray, num_bits: int) -> np.ndarray:
    """Run iterative quantization on the principal components, alternately updating the codes and the rotation."""
    scaled = centred / (np.abs(centred).max(initial=0) or 1)
    principal_axes = np.linalg.eigh(scaled.T @ scaled).eigenvectors[:, -num_bits:]
    projected = scaled @ principal_axes
    target = np.random.default_rng(0).standard_normal(
        (principal_axes.shape[1], num_bits)
    )
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vh = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vh
        target = projected.T @ np.sign(projected @ rotation)
    return principal_axes @ rotation


def _with_hash_codes(
    df: DataFrame, centre: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    @arrow_udf("binary")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        packed = np.packbits(
            (to_padded_matrix(vectors, len(centre)) - centre) @ rotation > 0, axis=1
        )
        return Ragged.of_sizes(
            packed.ravel(), np.full(len(packed), packed.shape[1])
        ).to_binary()

    return df.withColumn("code", encode_vectors(F.slice("embedding", 1, len(centre))))


def _codes_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_binary(column, np.uint16).values.reshape(len(column), -1)


def _calibrate_radius(
    sample_queries: DataFrame, index: HashIndex, k: int, recall: float
) -> int:
    ground_truth = broadcast(_search_nearest(sample_queries, index, k, radius=None))
    query_codes = broadcast(
        sample_queries.select("vec_id", "code").toDF("query_id", "query_code")
    )
    pairs = (
        index.rows.join(ground_truth, "vec_id")
        .join(query_codes, "query_id")
        .select("code", "query_code")
        .toArrow()
    )
    if not len(pairs):
        return index.rotation.shape[1]
    distances = np.bitwise_count(
        _codes_to_numpy(pairs["code"]) ^ _codes_to_numpy(pairs["query_code"])
    ).sum(axis=1)
    return int(np.quantile(distances, recall, method="higher"))


def _search_nearest(
    queries: DataFrame, index: HashIndex, k: int, radius: int | None
) -> DataFrame:
    """Return each query's ``k`` nearest rows within Hamming distance ``radius``, or among all rows if it is None."""
    rows_per_block = max(BLOCK_VALUES // len(index.centre), 1)
    block_counts = (
        lit(max(ceil(num_rows / rows_per_block), 1))
        for num_rows in (queries.count(), index.size)
    )
    inputs = (df.withColumn("group", lit(0)) for df in (queries, index.rows))
    candidates = search_in_tiles(
        *inputs,
        *block_counts,
        lambda query_block, data_block: _search(query_block, data_block, k, radius),
        "double",
    )
    return top_k_per_query(candidates, k, asc("score"))


def _search(
    queries: pa.Table, data: pa.Table, k: int, radius: int | None
) -> Iterator[Candidates]:
    dimensions = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (queries, data)
    )
    ids = data["vec_id"].to_numpy()
    vectors = to_padded_matrix(data["embedding"], dimensions)
    if radius is None:
        candidates_per_query = [np.arange(len(ids))] * len(queries)
    else:
        hash_tables = SubstringTables(_codes_to_numpy(data["code"]))
        candidates_per_query = (
            hash_tables.within(code, radius)
            for code in _codes_to_numpy(queries["code"])
        )
    query_vectors = to_padded_matrix(queries["embedding"], dimensions)
    for query_id, query, candidates in zip(
        queries["vec_id"].to_pylist(), query_vectors, candidates_per_query
    ):
        candidates = candidates[ids[candidates] != query_id]
        differences = vectors[candidates]
        differences -= query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        top_k = smallest_k_indices(distances, k)
        yield query_id, ids[candidates[top_k]], distances[top_k]
