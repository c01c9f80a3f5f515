"""An exact Jaccard similarity self-join on word shingles, using prefix filtering.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008). With shingles
ordered rarest first, two similar sets must share a token in their prefixes. Sets are joined on prefix tokens and
pruned by the length and positional filters. Each remaining pair goes through the suffix filter and is verified once.

Documents with identical sets form an equivalence *class*, which enters the join once. Grouping avoids enumerating
all pairs within a cluster of near duplicates: each class is first verified against one leader per prefix token, and
the join then pairs only classes that these links leave in different connected components.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
)

from airstrata.llm.arrays import Ragged, concat_ranges
from airstrata.llm.corpus import KEY, NULL_ID_SENTINEL, Corpus
from airstrata.llm.runtime import workspace
from airstrata.llm.shingle_sets import SET_KEY, build_ordered_sets
from airstrata.operators.components import connected_components, with_component
from airstrata.operators.keyed import first_per_key, skew_join
from airstrata.sources.scratch import SaveFn, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

_SUFFIX_FILTER_DEPTH = 2


class SimilarPairs(NamedTuple):
    members: DataFrame
    links: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``docs`` with ``n_shingles`` and ``component_id``, the smallest id in each connected component.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``similarity``. Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words forms a
    single shingle; a text that is null or has no words is never linked. Long texts are not truncated.

    A null id is treated as the largest, so ``component_id`` is null only if every id in the group is null. A shared
    id does not link documents, and duplicate rows get the same result. An empty corpus gives an empty result.
    """
    corpus = Corpus(docs)
    return corpus.with_findings(
        _find_group_representatives(corpus, _to_fraction(similarity), words),
        lambda finding: {
            "n_shingles": finding["size"],
            "component_id": nullif(finding["first"]["id"], lit(NULL_ID_SENTINEL)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``group_near_duplicates`` group; duplicate rows are dropped."""
    corpus = Corpus(docs)
    groups = _find_group_representatives(corpus, _to_fraction(similarity), words)
    return corpus.one_row_per_key(groups.filter(col("first") == struct(*KEY)))


def find_similar_pairs(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Return every link defined by ``group_near_duplicates``, between classes rather than individual documents.

    ``members`` is ``docs`` with ``n_shingles`` and ``class_id``, the smallest id with the same shingle set.
    ``links`` has one row per similar pair of classes: ``class_a``, ``class_b`` and their ``similarity``.
    """
    threshold = _to_fraction(similarity)
    corpus = Corpus(docs)
    with workspace(corpus.spark) as save:
        shingle_sets, classes = _build_sets_and_classes(corpus, threshold, words, save)
        prefixes = save(_explode_prefix_tokens(classes, threshold)).withColumn(
            "component", col("node")
        )
        links = _verify(
            save(_find_cross_component_pairs(prefixes, threshold, save)),
            classes,
            threshold,
        )
        endpoints = [
            nullif(select_fn("id_a", "id_b"), lit(NULL_ID_SENTINEL))
            for select_fn in (least, greatest)
        ]
        links = materialize(
            links.select(*endpoints, "similarity").toDF(
                "class_a", "class_b", "similarity"
            )
        )
        class_assignments = materialize(
            _with_representative(
                shingle_sets, classes.withColumn("first", struct(*KEY))
            )
        )
    members = corpus.with_findings(
        class_assignments,
        lambda finding: {
            "n_shingles": finding["size"],
            "class_id": nullif(finding["first"]["id"], lit(NULL_ID_SENTINEL)),
        },
    )
    return SimilarPairs(members, links)


def _to_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(10**6)


def _find_group_representatives(
    corpus: Corpus, threshold: Fraction, words: int
) -> DataFrame:
    """Return each document's key, its shingle set ``size`` and ``first``, the smallest key in its group."""
    with workspace(corpus.spark) as save:
        shingle_sets, classes = _build_sets_and_classes(corpus, threshold, words, save)
        leader_pairs = save(
            _find_leader_pairs(
                save(_explode_prefix_tokens(classes, threshold)), threshold
            )
        )
        initial_components = connected_components(
            _verify(leader_pairs, classes, threshold).select("a", "b"), save
        )
        classes = save(with_component(classes, "node", initial_components))

        remaining_pairs = save(
            _find_cross_component_pairs(
                save(_explode_prefix_tokens(classes, threshold)), threshold, save
            )
        )
        component_edges = (
            _verify(remaining_pairs, classes, threshold)
            .select("component_a", "component_b")
            .toDF("a", "b")
        )
        merged_components = connected_components(component_edges, save).toDF(
            "component", "merged"
        )
        grouped = skew_join(
            classes.drop("shared"), merged_components, ["component"], ["node"], "left"
        )
        grouped = save(grouped.withColumn("component", coalesce("merged", "component")))
        representatives = grouped.groupBy("component").agg(
            F.min(struct(*KEY)).alias("first")
        )
        return materialize(
            _with_representative(
                shingle_sets,
                skew_join(grouped, representatives, ["component"], ["node"]),
            )
        )


def _build_sets_and_classes(
    corpus: Corpus, threshold: Fraction, words: int, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return all shingle sets, and the distinct sets that may have a match, each with a unique ``node`` id."""
    shingle_sets = save(build_ordered_sets(corpus.texts(), words, threshold))
    classes = first_per_key(
        shingle_sets.filter(col("shared").isNotNull()), SET_KEY, KEY
    )
    return shingle_sets, save(classes.withColumn("node", monotonically_increasing_id()))


def _with_representative(shingle_sets: DataFrame, classes: DataFrame) -> DataFrame:
    joined = skew_join(
        shingle_sets.drop("shared"),
        classes.select(*SET_KEY, "first"),
        SET_KEY,
        KEY,
        "left",
    )
    return joined.select(*KEY, "size", coalesce("first", struct(*KEY)).alias("first"))


def _explode_prefix_tokens(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix ``token``, i.e. each token that could be the first a class shares with a match.

    ``rest`` is the number of tokens from that token to the end of the set, inclusive.
    """
    passthrough_cols = [
        name for name in ("node", "size", "component") if name in classes.columns
    ]

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_tokens = Ragged.from_binary(batch["shared"], np.int64)
            min_overlap = -(
                -batch["size"].to_numpy() * threshold.numerator // threshold.denominator
            )
            prefix_lengths = shared_tokens.sizes - min_overlap + 1
            row_indices, positions = np.repeat(
                np.arange(len(batch)), prefix_lengths
            ), concat_ranges(shared_tokens.offsets[:-1], prefix_lengths)
            token_cols = {
                "token": shared_tokens.values[positions],
                "rest": shared_tokens.offsets[row_indices + 1] - positions,
            }
            yield pa.record_batch(
                {
                    **token_cols,
                    **{
                        name: batch[name].take(row_indices) for name in passthrough_cols
                    },
                }
            )

    schema = ", ".join(f"{name} long" for name in ("token", "rest", *passthrough_cols))
    return classes.select("shared", *passthrough_cols).mapInArrow(
        explode_batches, schema
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _passes_filters(threshold: Fraction) -> Column:
    """Build the length and positional filter predicate for a prefix row joined to another's ``other_*`` columns."""
    min_size = least("size", "other_size")
    max_size = greatest("size", "other_size")
    length_filter = min_size * threshold.denominator >= max_size * threshold.numerator
    return length_filter & _meets_threshold(
        least("rest", "other_rest"), min_size + max_size, threshold
    )


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    endpoints = least("node", "other_node").alias("a"), greatest(
        "node", "other_node"
    ).alias("b")
    return joined.filter(col("node") != col("other_node")).select(*endpoints).distinct()


def _find_leader_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each class with the leader of each of its prefix tokens.

    The leader is the class with the token at the earliest relative position: among near duplicates, the least edited.
    """
    leader_struct = struct(
        *(col(name).alias(f"other_{name}") for name in ("node", "size", "rest"))
    )
    sort_key = struct(col("rest") / col("size"), "node")
    leaders = prefixes.groupBy("token").agg(
        max_by(leader_struct, sort_key).alias("top")
    )
    joined = skew_join(prefixes, leaders.select("token", "top.*"), ["token"], ["node"])
    return _distinct_pairs(joined.filter(_passes_filters(threshold)))


def _find_cross_component_pairs(
    prefixes: DataFrame, threshold: Fraction, save: SaveFn
) -> DataFrame:
    """Return all candidate pairs whose classes are in different components.

    A pair's first common token lies within a shorter indexing prefix of the smaller set. These prefixes are
    aggregated into bounds per token and component. Each class is joined to the bounds first, and to a component's
    members only if the bounds allow a match.
    """
    indexed = prefixes.filter(_meets_threshold(col("rest"), 2 * col("size"), threshold))
    indexed = indexed.select(
        "token",
        *(col(name).alias(f"other_{name}") for name in indexed.drop("token").columns),
    )
    component_bounds = indexed.groupBy("token", "other_component").agg(
        F.min("other_size").alias("least_size"), F.max("other_rest").alias("most_rest")
    )
    candidates = skew_join(prefixes, component_bounds, ["token"], ["node"]).filter(
        (col("component") != col("other_component"))
        & (col("least_size") <= col("size"))
        & _meets_threshold(
            least("rest", "most_rest"), col("size") + col("least_size"), threshold
        )
    )
    joined = skew_join(
        save(candidates), indexed, ["token", "other_component"], ["node"]
    )
    return _distinct_pairs(
        joined.filter((col("other_size") <= col("size")) & _passes_filters(threshold))
    )


def _verify(pairs: DataFrame, classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``similarity`` and class columns suffixed _a and _b."""

    @arrow_udf("long")
    def count_overlaps(
        left: pa.Array, right: pa.Array, total_sizes: pa.Array
    ) -> pa.Array:
        left, right = Ragged.from_binary(left, np.uint64), Ragged.from_binary(
            right, np.uint64
        )
        min_overlaps = -(
            -total_sizes.to_numpy()
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        return pa.array(
            [
                _count_overlap(left[i], right[i], min_overlap)
                for i, min_overlap in enumerate(min_overlaps)
            ],
            pa.int64(),
        )

    for side, other_side in ("ab", "ba"):
        side_classes = classes.toDF(
            *(side if name == "node" else f"{name}_{side}" for name in classes.columns)
        )
        pairs = skew_join(pairs, side_classes, [side], [other_side])
    total_size = col("size_a") + col("size_b")
    overlap = col("overlap")
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in the filter below.
    scored_pairs = pairs.withColumn(
        "overlap",
        count_overlaps.asNondeterministic()("shared_a", "shared_b", total_size),
    )
    return scored_pairs.filter(
        _meets_threshold(overlap, total_size, threshold)
    ).withColumn("similarity", overlap / (total_size - overlap))


def _count_overlap(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the number of common tokens, or 0 if the suffix filter proves there are fewer than ``min_overlap``."""
    if _overlap_upper_bound(left, right, _SUFFIX_FILTER_DEPTH) < min_overlap:
        return 0
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def _overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Bound the overlap of two sorted sets by recursively splitting both at the median token of ``left``.

    The overlap on each side of the split is at most the size of the smaller part.
    """
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    mid = len(left) // 2
    split_idx = right.searchsorted(left[mid])
    return _overlap_upper_bound(
        left[:mid], right[:split_idx], depth - 1
    ) + _overlap_upper_bound(left[mid:], right[split_idx:], depth - 1)
