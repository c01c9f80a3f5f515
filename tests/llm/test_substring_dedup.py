import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm.arrays import Ragged
from airstrata.llm.fm_index import FMIndex
from airstrata.llm.queries import substring_dedup
from airstrata.llm.substring_dedup import remove_duplicate_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    to_sorted_tuples,
    make_random_text,
    get_sample_folder,
    read_sample_rows,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)


def normalize_results(rows) -> list:
    return to_sorted_tuples(
        (row.doc_id, [tuple(span) for span in row.removed_spans], row.kept)
        for row in rows
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("\1\2\3", min_size=1, max_size=20)),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_equal_brute_force(docs):
    doc_ids, texts = zip(*docs)
    sequences = Ragged.of_sizes(
        np.array(list("".join(texts).encode())), np.array(list(map(len, texts)))
    )
    expected = []
    for doc_id, text in docs:
        earlier_text = "|".join(
            other_text for other_id, other_text in docs if other_id < doc_id
        )
        suffixes = (text[start:] for start in range(len(text)))
        expected += [
            max(
                size for size in range(len(suffix) + 1) if suffix[:size] in earlier_text
            )
            for suffix in suffixes
        ]
    index = FMIndex(sequences, np.array(doc_ids))
    assert index.matching_statistics(sequences, np.array(doc_ids)).tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_words"),
    [(50, 250_000), (8, 100)],
    ids=["roomy shards", "crowded anchors"],
)
def test_matches_brute_force_across_partition_and_batch_boundaries(
    spark, many_partitions, tiny_batches, window, shard_words
):
    docs = make_corpus_with_duplicates(window, window)
    rows = remove_duplicate_passages(
        with_conflicting_columns(make_docs_df(spark, docs), "kept", "n_words"),
        window,
        shard_words,
    ).collect()
    assert normalize_results(rows) == to_sorted_tuples(
        brute_force.dedupe_repeated_passages(docs, window)
    )
    for row in rows:
        assert (
            row.n_words
            == len(brute_force.split_words(row.text))
            == row.n_removed + len(brute_force.split_words(row.kept))
        )
    assert_conflicting_columns_preserved(rows)


def test_min_duplicate_length_is_one_window_even_at_end_of_long_text(spark):
    rng = random.Random(1)
    short_text, window_text, long_text = (
        make_random_text(rng, num_words) for num_words in (49, 50, 150_000)
    )
    docs = [
        (1, f"< {short_text} > {window_text} ."),
        (2, f"{long_text} ( {short_text} ) {window_text}"),
        (3, "la " * 500),
        (4, "la " * 60),
    ]
    spans_by_doc = {
        doc_id: spans
        for doc_id, spans, _ in normalize_results(
            remove_duplicate_passages(make_docs_df(spark, docs)).collect()
        )
    }
    assert spans_by_doc == {1: [], 2: [(150_051, 150_101)], 3: [], 4: [(0, 60)]}


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " a  short\ntext ")]])
def test_handles_corpus_shorter_than_window(spark, docs):
    assert normalize_results(
        remove_duplicate_passages(make_docs_df(spark, docs)).collect()
    ) == brute_force.dedupe_repeated_passages(docs, 50)


def test_query_matches_reference_on_sample_data(spark):
    expected = brute_force.dedupe_repeated_passages(
        read_sample_rows("documents", "doc_id", "text"), 50
    )
    rows = (
        substring_dedup(spark, get_sample_folder())
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert to_sorted_tuples(rows) == to_sorted_tuples(
        (doc_id, sha256(deduped_text.encode()).hexdigest())
        for doc_id, _, deduped_text in expected
    )
