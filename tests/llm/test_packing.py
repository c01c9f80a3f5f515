import random
from collections import Counter
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm.packing import (
    assign_slots,
    build_sequences,
    tokenize_and_split,
    plan_slots,
)
from airstrata.llm.queries import WORD_TOKENIZER, best_fit_packing
from tests.llm.brute_force import reference_token_ids, packed
from tests.llm.corpora import (
    make_docs_df,
    to_sorted_tuples,
    make_random_text,
    get_sample_folder,
    read_sample_rows,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)


def best_fit_bin_sizes(lengths, capacity: int) -> list[int]:
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    return sorted(bin_sizes)


def contiguous_bin_sizes(placements) -> list[int]:
    bin_sizes = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    return sorted(bin_sizes.values())


def split_into_chunks(docs, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, packed([*ids, 0][start : start + capacity]))
        for (doc_id, _), ids in zip(
            docs, reference_token_ids(WORD_TOKENIZER, [text for _, text in docs])
        )
        for start in range(0, len(ids) + 1, capacity)
    ]


def assert_best_fit(rows, capacity: int) -> None:
    bin_sizes = contiguous_bin_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert bin_sizes == best_fit_bin_sizes([row.length for row in rows], capacity)


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_reference_best_fit_decreasing(histogram):
    plan = plan_slots(histogram, 24)
    ranks = [
        (slots.length, slots.first_rank + i)
        for slots in plan
        for i in range(slots.pieces)
    ]
    assert sorted(ranks) == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    assert best_fit_bin_sizes(
        Counter(histogram).elements(), 24
    ) == contiguous_bin_sizes(
        (
            slots.first_sequence + i // slots.each,
            slots.offset + i % slots.each * slots.length,
            slots.length,
        )
        for slots in plan
        for i in range(slots.pieces)
    )


def test_plan_stays_small_for_billions_of_chunks():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randint(1, 10**8) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packs_edge_case_documents_without_losing_tokens(
    spark, many_partitions, word_tokenizer
):
    boundary_docs = [
        (1000 + num_words, "a " * num_words) for num_words in (62, 63, 64, 127)
    ]
    docs = [
        *make_corpus_with_duplicates(0, 5),
        *boundary_docs,
        (2000, make_random_text(random.Random(0), 20_000)),
    ]
    assigned_df = assign_slots(
        tokenize_and_split(
            with_conflicting_columns(make_docs_df(spark, docs), "length", "ids"),
            word_tokenizer,
            64,
        ),
        64,
    )
    rows = sorted(assigned_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    chunks = [(row.doc_id, row.piece, row.start, row.ids) for row in rows]
    assert to_sorted_tuples(chunks) == to_sorted_tuples(split_into_chunks(docs, 64))
    assert_best_fit(rows, 64)
    sequences = sorted(build_sequences(assigned_df).collect())
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        row.ids for row in rows
    )
    assert [doc_id for sequence in sequences for doc_id in sequence.doc_ids] == [
        row.doc_id for row in rows
    ]


def test_handles_empty_corpus(spark, word_tokenizer):
    assert (
        assign_slots(
            tokenize_and_split(make_docs_df(spark, []), word_tokenizer)
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark):
    rows = best_fit_packing(spark, get_sample_folder()).collect()
    expected_chunks = split_into_chunks(
        read_sample_rows("documents", "doc_id", "text"), 2048
    )
    expected_rows = [
        (*chunk_key, len(ids) // 4, crc32(ids)) for *chunk_key, ids in expected_chunks
    ]
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected_rows)
    assert_best_fit(rows, 2048)
