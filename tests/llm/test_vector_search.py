from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from airstrata.llm import voronoi_search
from airstrata.llm.hash_search import (
    SubstringTables,
    find_approximate_neighbours,
    build_hash_index,
    measure_recall,
)
from airstrata.llm.queries import approximate_top_k, exact_top_k
from airstrata.llm.voronoi_search import top_k_inner_products
from tests.llm.corpora import (
    get_sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [nan, 1.0]),
    (903, [inf, 1.0]),
    (None, [1.0, 1.0]),
]


def create_vector_df(spark, rows, element_type: pa.DataType = pa.float64()):
    ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)), "score", "code", "group"
    )


def brute_force_top_k(vectors: dict, query_stride: int, k: int, cost_fn) -> list[tuple]:
    """Return (query_id, rank, neighbour_id, cost) for the k lowest-cost neighbours of each query, by brute force."""
    return sorted(
        (query_id, rank, neighbour_id, cost)
        for query_id in vectors
        if query_id % query_stride == 0
        for rank, (cost, neighbour_id) in enumerate(
            sorted(
                (cost_fn(vectors[query_id], vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            1,
        )
    )


def top_k_by_inner_product(vectors: dict, query_stride: int, k: int) -> list[tuple]:
    return [
        (*row, -cost)
        for *row, cost in brute_force_top_k(
            vectors, query_stride, k, lambda a, b: -int(a @ b)
        )
    ]


def nearest(vectors: dict, query_stride: int, k: int) -> list[tuple]:
    return brute_force_top_k(
        vectors, query_stride, k, lambda a, b: float(np.sqrt(((a - b) ** 2).sum()))
    )


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", [1, 2**27 + 1], ids=["small", "beyond doubles"])
def test_top_k_is_exact_with_ties_zero_vectors_and_skew(spark, scale):
    points = np.random.default_rng(0).integers(-4, 5, (450, 3)) * scale
    points[::3], points[10] = points[0], 0
    vectors_df = create_vector_df(spark, list(enumerate(points.tolist())), pa.int64())
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 7, block_values=150
    )
    assert collect_sorted(result_df) == top_k_by_inner_product(
        dict(enumerate(points)), 2, 7
    )


def test_clustered_vectors_are_replicated_only_to_relevant_groups(spark, monkeypatch):
    points = 1000 * np.eye(8, dtype=np.int64).repeat(
        100, axis=0
    ) + np.random.default_rng(1).integers(-5, 6, (800, 8))
    original_search = voronoi_search.search_in_tiles
    recorded_counts = []

    def count_and_search(queries_df, replicas_df, *args):
        recorded_counts.extend(
            [queries_df.select("group").distinct().count(), replicas_df.count()]
        )
        return original_search(queries_df, replicas_df, *args)

    monkeypatch.setattr(voronoi_search, "search_in_tiles", count_and_search)
    vectors_df = create_vector_df(spark, list(enumerate(points.tolist())), pa.int64())
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, block_values=200
    )
    assert collect_sorted(result_df) == top_k_by_inner_product(
        dict(enumerate(points)), 4, 5
    )
    num_groups, num_replicas = recorded_counts
    assert num_groups == 8 and num_replicas <= len(points)


def test_top_k_handles_edge_cases_and_empty_tables(spark):
    vectors_df = create_vector_df(
        spark,
        [
            *INVALID_VECTOR_ROWS,
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (1, [5.0, 5.0]),
            (2, [3.0]),
            (3, []),
        ],
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert collect_sorted(top_k_inner_products(vectors_df, vectors_df, 20)) == expected
    assert (
        top_k_inner_products(vectors_df, create_vector_df(spark, []), 20).collect()
        == []
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 4, 11, 20, 48])
def test_probing_finds_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    codes = np.packbits(
        rng.random((3000, 48)) < rng.random((3000, 1)) ** 3, axis=1
    ).view(np.uint16)
    tables = SubstringTables(codes)
    for code in codes[:20]:
        expected = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
        assert tables.within(code, radius).tolist() == expected.tolist()


def test_recall_across_blocks_with_skewed_data(spark, monkeypatch):
    monkeypatch.setattr("airstrata.llm.hash_search.BLOCK_VALUES", 24 * 200)
    rng = np.random.default_rng(2)
    points = (
        5
        + rng.normal(size=(30, 24)).repeat(50, axis=0)
        + 0.4 * rng.normal(size=(1500, 24))
    )
    points[::3] = points[0]
    vectors_df = create_vector_df(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    index = build_hash_index(vectors_df, training_rows=500)
    result_df = find_approximate_neighbours(queries_df, index, 10)
    ground_truth = nearest(dict(enumerate(points)), 25, 10)
    rows = collect_sorted(result_df)
    recall = len({row[::2] for row in rows} & {row[::2] for row in ground_truth}) / len(
        ground_truth
    )
    assert len(rows) == len(ground_truth) and rows[:10] == ground_truth[:10]
    assert (
        0.9 <= recall == pytest.approx(measure_recall(result_df, queries_df, index, 10))
    )


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_rows(spark):
    valid_vectors = {
        1: np.array([1.0, 0.0]),
        2: np.array([-1.0, 0.0]),
        3: np.array([1.0, 0.5]),
    }
    rows = [
        *INVALID_VECTOR_ROWS,
        (4, [0.0, 0.0]),
        (5, []),
        (1, [1.0]),
        *((vec_id, vector.tolist()) for vec_id, vector in valid_vectors.items()),
    ]
    vectors_df = create_vector_df(spark, rows)
    assert collect_sorted(
        find_approximate_neighbours(
            vectors_df, build_hash_index(vectors_df), 10, recall=0.4
        )
    ) == nearest(valid_vectors, 1, 10)
    assert (
        find_approximate_neighbours(
            vectors_df, build_hash_index(create_vector_df(spark, [])), 10
        ).collect()
        == []
    )


def test_queries_match_reference_on_sample_data(spark):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in read_sample_rows("embeddings", "vec_id", "embedding")
    }
    quantized = {
        vec_id: np.floor(64 * vector).astype(np.int64)
        for vec_id, vector in vectors.items()
    }
    assert collect_sorted(
        exact_top_k(spark, get_sample_folder())
    ) == top_k_by_inner_product(quantized, 20, 20)
    rows = collect_sorted(approximate_top_k(spark, get_sample_folder()))
    ground_truth = nearest(vectors, 100, 10)
    assert [row[:2] for row in rows] == [row[:2] for row in ground_truth]
    assert len(
        {(row[0], *row[2:]) for row in rows}
        & {(row[0], *row[2:]) for row in ground_truth}
    ) >= 0.9 * len(ground_truth)
