"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration,
every node is contracted into its leader: the node with the lowest hash among itself and its neighbours. This
removes a constant fraction of the nodes regardless of graph topology, so even a long chain needs only a
logarithmic number of iterations over a shrinking edge list.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from airstrata.operators.keyed import ROWS_PER_SALT, skew_join
from airstrata.sources.scratch import (
    SaveFn,
    materialize,
    save_with_metrics,
    scratch_tables,
)


def connected_components(
    edges: DataFrame, save_result: SaveFn = materialize
) -> DataFrame:
    """Return ``(node, component)`` labels for an undirected graph with edges ``(a, b)``.

    Each component is labelled with one of its nodes. Nodes without an edge to another node are omitted. The
    result is persisted with ``save_result``; intermediate tables are deleted.
    """
    with scratch_tables(edges.sparkSession) as save:
        contractions = []
        for seed in count():
            edges, edge_metrics = save_with_metrics(
                _deduplicate_edges(edges), save, edges=F.count("*")
            )
            if edge_metrics["edges"] == 0:
                break
            leaders, degree_metrics = save_with_metrics(
                _elect_leaders(edges, seed), save, degree=F.max("degree")
            )
            leaders, is_skewed = (
                leaders.drop("degree"),
                degree_metrics["degree"] > ROWS_PER_SALT,
            )
            contractions.append((leaders, is_skewed))
            for endpoint, other_endpoint in ("ab", "ba"):
                joined = _skew_aware_left_join(
                    edges,
                    leaders.toDF(endpoint, "leader"),
                    endpoint,
                    other_endpoint,
                    is_skewed,
                )
                edges = joined.select(col("leader").alias(endpoint), other_endpoint)
        labels = edges.toDF("node", "component")
        for leaders, is_skewed in reversed(contractions):
            labelled = _skew_aware_left_join(
                leaders, labels.toDF("leader", "component"), "leader", "node", is_skewed
            )
            labels = labelled.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return save_result(labels)


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column. Unlabelled nodes are treated as singleton components."""
    labelled = df.join(labels.toDF(node_col, "component"), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def _skew_aware_left_join(
    df: DataFrame, labels: DataFrame, join_key: str, salt_col: str, is_skewed: bool
) -> DataFrame:
    return (
        skew_join(df, labels, [join_key], [salt_col], "left")
        if is_skewed
        else df.join(labels, join_key, "left")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", "hash").alias("leader"), F.count("*").alias("degree")
    )
