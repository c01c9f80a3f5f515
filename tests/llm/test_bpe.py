import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm.bpe import Tokenizer, decode_ids, encode_texts
from airstrata.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm.brute_force import reference_token_ids, library_tokenizer, packed
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    to_sorted_tuples,
    make_random_text,
    get_sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aB1²!' \n\t\x1c\x85\xa0İΣß中😀",
    "the",
    "  ",
    "'s",
    "'re",
    "'LL",
    "é",
    "=" * 70,
    "aaaa",
]
SPECIAL_TOKEN_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<|endof",
    "text|>",
]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKEN_FRAGMENTS)
            | st.text(max_size=3)
        ).map("".join),
        max_size=8,
    )
)
def test_encode_matches_reference_on_arbitrary_text(
    byte_tokenizer, word_tokenizer, texts
):
    for tokenizer, file_name in (
        (byte_tokenizer, BYTE_TOKENIZER),
        (word_tokenizer, WORD_TOKENIZER),
    ):
        ids = tokenizer.encode(pa.array(texts, pa.string()))
        assert [ids[i].tolist() for i in range(len(ids))] == reference_token_ids(
            file_name, texts
        )


def test_token_pair_is_compatible_iff_it_encodes_to_itself(byte_tokenizer):
    reference = library_tokenizer(BYTE_TOKENIZER)
    left, right = np.random.default_rng(0).integers(3000, size=(2, 5000))
    right[:1000] = left[:1000]
    expected = [
        [
            token.id
            for token in reference.model.tokenize(
                reference.id_to_token(a) + reference.id_to_token(b)
            )
        ]
        == [a, b]
        for a, b in zip(left.tolist(), right.tolist())
    ]
    assert byte_tokenizer.merges.compatible(left, right).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_round_trips_edge_case_rows(spark, byte_tokenizer):
    rng = random.Random(0)
    long_word = make_random_text(rng, 3000).replace(" ", "")
    docs = [(1, None), (2, ""), (3, "twice"), (3, "twice")]
    docs += [(None, make_random_text(rng, 100_000)), (4, long_word), (5, "a" * 5001)]
    encoded_df = encode_texts(
        with_conflicting_columns(make_docs_df(spark, docs), "ids", "decoded"),
        byte_tokenizer,
    )
    rows = decode_ids(encoded_df, byte_tokenizer).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (doc_id, text or "") for doc_id, text in docs
    ]
    for row, ids in zip(
        rows, reference_token_ids(BYTE_TOKENIZER, [row.text for row in rows])
    ):
        assert (row.ids, row.n_tokens) == (packed(ids), len(ids))
    assert_conflicting_columns_preserved(rows)
    assert (
        decode_ids(
            encode_texts(make_docs_df(spark, []), byte_tokenizer), byte_tokenizer
        ).collect()
        == []
    )


def test_decode_matches_reference_on_arbitrary_ids(spark, byte_tokenizer):
    rng = random.Random(1)
    sequences = [rng.choices([*range(300), 50256, 70_000], k=8) for _ in range(300)]
    ids_df = spark.createDataFrame(pa.table({"ids": [*map(packed, sequences), None]}))
    expected = library_tokenizer(BYTE_TOKENIZER).decode_batch(
        sequences, skip_special_tokens=False
    )
    assert [row.decoded for row in decode_ids(ids_df, byte_tokenizer).collect()] == [
        *expected,
        "",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        Tokenizer(tmp_path / "other.json")


def test_query_matches_reference_on_sample_data(spark):
    doc_ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    assert to_sorted_tuples(
        bpe_round_trip(spark, get_sample_folder()).collect()
    ) == to_sorted_tuples(
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(BYTE_TOKENIZER, texts)
        )
    )
