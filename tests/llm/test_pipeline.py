import random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from airstrata.llm.queries import WORD_TOKENIZER
from airstrata.sources.scratch import materialize
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic test documents.
_RNG = random.Random(0)
ORIGINAL, PASSAGE, FIRST, SECOND, CLEAN, NAMELESS = (
    make_random_text(_RNG, 150) for _ in range(6)
)
TEXTS = [
    (1, ORIGINAL),
    (2, ORIGINAL),
    (3, apply_random_edits(_RNG, ORIGINAL, 1)),
    (4, f"{FIRST}:{PASSAGE}"),
    (5, f"{PASSAGE};{SECOND}"),
    (6, CLEAN),
    (6, CLEAN),
    (7, None),
    (8, "12 34"),
    (9, PASSAGE),
    (None, NAMELESS),
]
EXPECTED_TEXTS = {
    1: ORIGINAL,
    4: f"{FIRST}:",
    5: f";{SECOND}",
    6: CLEAN,
    None: NAMELESS,
}


@pytest.fixture
def docs(spark):
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, text and len(text))
        for doc_id, text in TEXTS
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_filters_previous_output_and_preserves_schema(spark, docs):
    docs, doc_ids_per_stage = (
        with_conflicting_columns(docs, "score", "kept", "component_id"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        doc_ids_per_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_per_stage == [
        [0, 1, 2, 3, 4, 5, 6, 6, 9],
        [0, 1, 4, 5, 6, 9],
        [0, 1, 4, 5, 6],
    ]
    rows = docs.collect()
    assert {row.doc_id: row.text for row in rows} == EXPECTED_TEXTS
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_conflicting_columns_preserved(rows)


def test_removes_duplicate_passage_over_word_threshold_but_under_400_bytes(spark):
    passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("é", 55), ("x", 49))
    )
    assert len(passage.encode()) < 400
    texts = [
        f"one {passage} {short_passage}",
        f"zwö\n\n{passage}\tend",
        passage,
        f"own  {short_passage}\n",
        None,
    ]
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, "xx", None, text and len(text))
            for doc_id, text in enumerate(texts)
        ],
        SCHEMA,
    )
    rows = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused").collect()
    assert {row.doc_id: row.text for row in rows} == {
        0: texts[0],
        1: "zwö\n\n\tend",
        3: texts[3],
        4: None,
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)


def test_run_recovers_from_shuffle_output_loss_before_each_write(
    spark, docs, tmp_path, monkeypatch
):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    original_write = DataFrameWriter.parquet

    def drop_shuffle_outputs_and_write(writer, *args, **kwargs):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", drop_shuffle_outputs_and_write)
    expected_lengths = [
        len(ids) + 1
        for ids in reference_token_ids(WORD_TOKENIZER, list(EXPECTED_TEXTS.values()))
    ]
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.length for row in packed_rows} == dict(
        zip(EXPECTED_TEXTS, expected_lengths)
    )


def test_every_stage_handles_empty_corpus(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, "unused").collect() == []
