"""Data skew tests on corpora dominated by duplicate rows with the same id and text."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from airstrata.llm.corpus import Corpus
from airstrata.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from airstrata.llm.packing import assign_slots
from airstrata.llm.substring_dedup import remove_duplicate_passages
from airstrata.llm.suffix_dedup import remove_repeated_bytes
from airstrata.operators.keyed import ROWS_PER_SALT
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    make_docs_df,
    to_sorted_tuples,
    make_random_text,
    with_conflicting_columns,
)

# Synthetic test texts.
_RNG = random.Random(0)
QUOTED, ALONE, CLEAN = (make_random_text(_RNG, 120) for _ in range(3))
HOT_DOCS = [(5, QUOTED), (6, ALONE), (None, None)]
DOCS = [
    (1, apply_random_edits(_RNG, QUOTED, 1)),
    (5, CLEAN),
    (9, f"{QUOTED} {make_random_text(_RNG, 200)}"),
    *HOT_DOCS * (ROWS_PER_SALT + 1),
]


def max_partition_share(df: DataFrame, partition_col) -> float:
    return (
        df.groupBy(partition_col)
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.fixture
def docs(spark) -> DataFrame:
    return with_conflicting_columns(make_docs_df(spark, DOCS)).withColumn(
        "tags", create_map(lit("not"), lit("sortable"))
    )


def test_hot_key_is_spread_across_partitions(spark, many_partitions):
    doc_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    corpus = Corpus(
        spark.range(0, 30_000, 1, 20).select(
            doc_id.alias("doc_id"), doc_id.cast("string").alias("text")
        )
    )
    assert corpus.texts(hot_copies=2).select(
        count("*"), count_if(col("id") == 0)
    ).first() == (20_002, 2)
    joined_df = corpus.with_findings(
        corpus.texts(), lambda row: {"echo": row["text"].cast("string")}
    )
    joined_df = joined_df.filter("echo <=> text")
    assert joined_df.count() == 30_000
    assert max_partition_share(joined_df, spark_partition_id()) < 0.15


def test_removes_repeated_bytes_under_skew(docs):
    rows = remove_repeated_bytes(docs).collect()
    actual = (
        (row.doc_id, [tuple(span) for span in row.removed_spans], bytes(row.kept))
        for row in rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.dedupe_repeated_bytes(DOCS, 400)
    )
    assert_conflicting_columns_preserved(rows)


def test_removes_duplicate_passages_under_skew(docs):
    expected = (
        (doc_id, kept_text)
        for doc_id, *_, kept_text in brute_force.dedupe_repeated_passages(DOCS, 50)
    )
    assert to_sorted_tuples(
        remove_duplicate_passages(docs).select("doc_id", "kept").collect()
    ) == to_sorted_tuples(expected)


def test_groups_and_drops_near_duplicates_under_skew(docs):
    groups_df = group_near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        brute_force.find_duplicate_groups(DOCS, "0.75", 5)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(set(DOCS) - {(5, QUOTED)})


def test_chunks_with_null_ids_are_ranked_in_balanced_partitions(spark, many_partitions):
    chunks_df = spark.range(6000).selectExpr(
        "CAST(NULL AS long) AS doc_id", "0 AS piece", "1L AS length"
    )
    assigned_df = assign_slots(
        with_conflicting_columns(chunks_df, "_number", "_slots", "_place"), 100
    )
    rows = assigned_df.collect()
    assert sorted((row.sequence_id, row.offset) for row in rows) == [
        divmod(rank, 100) for rank in range(6000)
    ]
    assert {(row["_number"], row["_slots"], row["_place"]) for row in rows} == {
        ("extra",) * 3
    }
    assert (
        max_partition_share(
            spark.read.parquet(*assigned_df.inputFiles()), input_file_name()
        )
        < 0.15
    )
    assert max_partition_share(assigned_df, spark_partition_id()) < 0.25
