import random

import numpy as np

from airstrata.llm.queries import BYTE_TOKENIZER, token_counts
from airstrata.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import (
    make_docs_df,
    to_sorted_tuples,
    make_random_text,
    get_sample_folder,
    read_sample_rows,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)


def reference_token_lengths(docs) -> np.ndarray:
    return np.array(
        [
            len(ids)
            for ids in reference_token_ids(BYTE_TOKENIZER, [text for _, text in docs])
        ]
    )


def build_histogram(lengths: np.ndarray) -> list:
    def build_row(length: int) -> list:
        counts = [
            (lengths == length).sum(),
            (lengths >= length).sum(),
            lengths[lengths >= length].sum(),
        ]
        totals = [len(lengths), lengths.sum(), np.minimum(lengths, length).sum()]
        return [length, *map(int, counts + totals), float(np.mean(lengths <= length))]

    return to_sorted_tuples(map(build_row, set(lengths.tolist())))


def test_totals_quantiles_and_truncation_handle_edge_cases(spark, byte_tokenizer):
    docs = [
        *make_corpus_with_duplicates(0, 10),
        *(
            (num_words, make_random_text(random.Random(0), num_words))
            for num_words in (1500, 1501, 60_000)
        ),
    ]
    lengths = reference_token_lengths(docs)
    limits = [0, 1, 100, 4096, 10**9]
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    histogram_df = length_histogram(
        with_conflicting_columns(make_docs_df(spark, docs), "n_tokens", "band"),
        byte_tokenizer,
    )
    assert to_sorted_tuples(histogram_df.collect()) == build_histogram(lengths)
    assert list(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (limit, np.minimum(lengths, limit).sum(), (lengths > limit).sum())
        for limit in limits
    ]
    quantiles = [
        row.n_tokens for row in length_quantiles(histogram_df, probabilities).collect()
    ]
    assert (
        quantiles == np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    )


def test_handles_empty_corpus(spark, byte_tokenizer):
    histogram_df = length_histogram(make_docs_df(spark, []), byte_tokenizer)
    assert histogram_df.collect() == []
    assert tuple(truncated_totals(histogram_df, [8]).first()) == (8, 0, 0)
    assert tuple(length_quantiles(histogram_df, [0.5]).first()) == (0.5, None)


def test_query_matches_reference_on_sample_data(spark):
    expected = build_histogram(
        reference_token_lengths(read_sample_rows("documents", "doc_id", "text"))
    )
    assert (
        to_sorted_tuples(token_counts(spark, get_sample_folder()).collect()) == expected
    )
