import random
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length, lit, upper

from airstrata.llm import suffix_dedup
from airstrata.llm.queries import suffix_array_dedup
from airstrata.llm.suffix_dedup import drop_repeated_text, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    to_sorted_tuples,
    get_sample_folder,
    read_sample_rows,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)


def normalize_results(rows) -> list:
    return to_sorted_tuples(
        (row.doc_id, [tuple(span) for span in row.removed_spans], bytes(row.kept))
        for row in rows
    )


@pytest.fixture
def files_per_table(monkeypatch) -> list[int]:
    file_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        file_counts.append(len(list(Path(path.removeprefix("file:")).glob("part-*"))))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return file_counts


@pytest.mark.parametrize(("window", "words"), [(400, 60), (70, 11)])
def test_matches_brute_force_across_partition_and_batch_boundaries(
    spark, many_partitions, tiny_batches, window, words
):
    docs = make_corpus_with_duplicates(window, words)
    rows = remove_repeated_bytes(
        with_conflicting_columns(make_docs_df(spark, docs), "kept", "n_bytes"), window
    ).collect()
    assert normalize_results(rows) == to_sorted_tuples(
        brute_force.dedupe_repeated_bytes(docs, window)
    )
    assert all(
        row.n_bytes == len((row.text or "").encode()) == row.n_removed + len(row.kept)
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_small_corpus_is_coalesced_to_one_file_per_table(
    spark, many_partitions, files_per_table, tmp_path
):
    remove_repeated_bytes(
        make_docs_df(spark, make_corpus_with_duplicates(3, 60))
    ).write.parquet(str(tmp_path / "cut"))
    assert set(files_per_table) == {1}


@pytest.mark.parametrize("files", [3, 23])
def test_file_count_scales_with_corpus_size(
    spark, many_partitions, tiny_batches, files_per_table, monkeypatch, files
):
    docs = make_corpus_with_duplicates(4, 60)
    total_bytes = sum(len((text or "").encode()) for _, text in docs)
    monkeypatch.setattr(suffix_dedup, "TEXT_BYTES_PER_FILE", total_bytes // files + 1)
    rows = remove_repeated_bytes(make_docs_df(spark, docs)).collect()
    assert normalize_results(rows) == to_sorted_tuples(
        brute_force.dedupe_repeated_bytes(docs, 400)
    )
    assert max(files_per_table) == files


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "short")]])
def test_coalesces_empty_partitions(spark, many_partitions, docs):
    assert normalize_results(
        remove_repeated_bytes(make_docs_df(spark, docs)).collect()
    ) == brute_force.dedupe_repeated_bytes(docs, 400)


def test_min_duplicate_length_is_one_window_even_at_end_of_long_text(spark):
    rng = random.Random(1)
    short_text, window_text, long_text = (
        rng.randbytes(size).hex() for size in (200, 200, 400_000)
    )
    docs = [
        (1, f"{long_text}<{short_text[1:]}>{window_text}"),
        (2, f"({short_text[1:]})"),
        (3, window_text),
        (4, "z" * 400),
        (5, "y" * 401),
    ]
    spans_by_doc = {
        doc_id: spans
        for doc_id, spans, _ in normalize_results(
            remove_repeated_bytes(make_docs_df(spark, docs)).collect()
        )
    }
    assert spans_by_doc == {
        1: [(800_401, 800_801)],
        2: [],
        3: [(0, 400)],
        4: [],
        5: [(0, 401)],
    }


def test_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    shared_text = random.Random(2).randbytes(20).hex()
    docs_df = make_docs_df(
        spark,
        [
            (1, f"1ä{shared_text}é1"),
            (2, f"2Ĥ{shared_text}è2"),
            (3, shared_text),
            (4, None),
            (5, ""),
            (6, "own"),
        ],
    )
    deduped_df = drop_repeated_text(
        docs_df.withColumn("n_chars", lit(-1)), 32, {"n_chars": length, "absent": upper}
    )
    assert to_sorted_tuples(deduped_df.collect()) == [
        (1, "11", 2),
        (2, "22", 2),
        (4, None, -1),
        (5, "", -1),
        (6, "own", -1),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "short")]])
def test_handles_corpus_shorter_than_window(spark, docs):
    assert normalize_results(
        remove_repeated_bytes(make_docs_df(spark, docs)).collect()
    ) == brute_force.dedupe_repeated_bytes(docs, 400)


def test_query_matches_reference_on_sample_data(spark):
    expected = brute_force.dedupe_repeated_bytes(
        read_sample_rows("documents", "doc_id", "text"), 400
    )
    rows = (
        suffix_array_dedup(spark, get_sample_folder())
        .select("doc_id", "n_spans", "kept_sha256")
        .collect()
    )
    expected_rows = [
        (doc_id, len(spans), sha256(deduped_bytes).hexdigest())
        for doc_id, spans, deduped_bytes in expected
    ]
    assert to_sorted_tuples(rows) == to_sorted_tuples(expected_rows)
