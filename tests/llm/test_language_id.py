import random
from zlib import crc32

import numpy as np
import pytest

from airstrata.llm.language_id import (
    MAX_LANGUAGES,
    build_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from airstrata.llm.queries import language_id
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    get_sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic languages with overlapping six-letter alphabets.
ALPHABETS = {
    f"l{number}": "abcdefghijklmnopqrstuvwxyzäжλ中"[3 * number :][:6]
    for number in range(9)
}


def make_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_identifies_multiple_languages_and_handles_edge_cases(spark):
    training_rows = [
        (language, make_text(language, 60, seed))
        for language in ALPHABETS
        for seed in range(1, 30)
    ]
    model = fit_language_model(
        make_labelled_df(
            spark, [*training_rows, (None, "abc"), ("none", None), ("digits", "123")]
        ),
        20,
    )
    assert model.languages == tuple(ALPHABETS)
    docs = [
        (doc_id, make_text(language, 30)) for doc_id, language in enumerate(ALPHABETS)
    ]
    docs += [
        (20, None),
        (21, ""),
        (22, "12 + 3 …"),
        (None, make_text("l0", 5000) + make_text("l8", 200_000)),
        docs[3],
    ]
    rows = identify_languages(
        with_conflicting_columns(make_docs_df(spark, docs), "lang", "score"), model
    ).collect()
    assert [row.lang_pred for row in rows] == [
        *ALPHABETS,
        "und",
        "und",
        "und",
        "l8",
        "l3",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert not any(row.ambiguous for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert identify_languages(make_docs_df(spark, []), model).collect() == []


def test_tied_prediction_is_flagged_ambiguous_and_dropped(spark):
    shared_text = make_text("l0", 200)
    other_text = make_text("l5", 200)
    model = fit_language_model(
        make_labelled_df(
            spark,
            [("twin_b", shared_text), ("twin_a", shared_text), ("other", other_text)],
        )
    )
    docs_df = make_docs_df(
        spark, [(1, shared_text), (2, other_text), (3, None), (4, "!!!")]
    )
    rows = identify_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.ambiguous) for row in rows[:2]] == [
        ("twin_a", True),
        ("other", False),
    ]
    assert [row.doc_id for row in drop_unidentified(docs_df, model).collect()] == [2]


@pytest.mark.parametrize(
    ("lessons", "verdict"),
    [([], ("und", 0.0)), ([("only", "some text")], ("only", 1.0))],
)
def test_handles_fewer_than_two_languages(spark, lessons, verdict):
    model = fit_language_model(make_labelled_df(spark, lessons))
    docs_df = make_docs_df(spark, [(1, "words"), (2, None)])
    assert [
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, model).collect()
    ] == [verdict, ("und", 0.0)]
    assert [row.doc_id for row in drop_unidentified(docs_df, model).collect()] == [1]


def test_fit_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="distinct labels"):
        fit_language_model(
            make_labelled_df(
                spark, [(f"l{i}", "text") for i in range(MAX_LANGUAGES + 1)]
            )
        )


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = language_id(spark, get_sample_folder()).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
