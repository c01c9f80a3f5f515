import random

import pytest

from airstrata.llm import jaccard_join
from airstrata.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from airstrata.llm.queries import ngram_jaccard_join
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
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
        (row.doc_id, row.n_shingles, row.component_id) for row in rows
    )


def make_small_set_docs(num_docs: int) -> brute_force.Documents:
    """Generate documents of a few one-letter words, so that many pairs fall at or near any similarity threshold."""
    rng = random.Random(3)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 9))))
        for doc_id in range(num_docs)
    ]


def test_groups_match_brute_force_on_edge_cases(spark, many_partitions, tiny_batches):
    rng = random.Random(4)
    long_text = make_random_text(rng, 100_000)
    docs = [
        *make_corpus_with_duplicates(5, 20),
        (5001, long_text),
        (5002, apply_random_edits(rng, long_text, 50)),
        (5003, long_text[: len(long_text) // 2]),
    ]
    rows = group_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, docs), "component_id")
    ).collect()
    assert normalize_results(rows) == to_sorted_tuples(
        brute_force.find_duplicate_groups(docs, "0.75", 5)
    )
    assert_conflicting_columns_preserved(rows)


def test_groups_include_edges_missed_by_leader_comparison(spark):
    docs = make_small_set_docs(600)
    rows = group_near_duplicates(make_docs_df(spark, docs), words=1).collect()
    assert normalize_results(rows) == to_sorted_tuples(
        brute_force.find_duplicate_groups(docs, "0.75", 1)
    )


def test_similar_pairs_and_class_members_cover_all_edges(spark):
    docs = make_small_set_docs(300)
    shingle_sets = [brute_force.build_shingles(text, 1) for _, text in docs]
    members_df, edges_df = find_similar_pairs(
        make_docs_df(spark, docs), similarity=0.6, words=1
    )
    class_by_doc = {row.doc_id: row.class_id for row in members_df.collect()}
    assert class_by_doc == {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
    }
    expected = brute_force.links_between(shingle_sets, "0.6").items()
    assert to_sorted_tuples(edges_df.collect()) == to_sorted_tuples(
        (a, b, similarity)
        for (a, b), similarity in expected
        if (class_by_doc[a], class_by_doc[b]) == (a, b)
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    source_text = make_random_text(rng, 200)
    original_verify = jaccard_join._verify
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    docs = [
        (doc_id, apply_random_edits(rng, source_text, doc_id % 3))
        for doc_id in range(1, 1200)
    ]
    edge_cases = [
        (1, docs[0][1]),
        (1, source_text),
        (None, source_text),
        (2000, None),
        (2001, None),
        (2002, "alone"),
        (2002, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, docs + edge_cases))
    assert deduplicated_df.columns == ["doc_id", "text"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2000,
        2001,
        2002,
    ]
    assert sum(pair_counts) < 3 * len(docs)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (3, "")]])
def test_handles_corpora_without_words(spark, docs):
    assert normalize_results(
        group_near_duplicates(make_docs_df(spark, docs)).collect()
    ) == [(doc_id, 0, doc_id) for doc_id, _ in docs]


def test_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force.find_duplicate_groups(
        read_sample_rows("documents", "doc_id", "text"), "0.75", 5
    )
    assert normalize_results(
        ngram_jaccard_join(spark, get_sample_folder()).collect()
    ) == to_sorted_tuples(expected)
