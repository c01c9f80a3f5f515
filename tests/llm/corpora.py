"""Small synthetic corpora for tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Documents

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "rank",
    "start",
    "spans",
    "size",
    "block",
    "node",
    "cell",
    "count",
    "_salt",
    "a.b",
)


def get_sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{get_sample_folder()}/{table}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def make_docs_df(spark: SparkSession, docs: Documents) -> DataFrame:
    ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def to_sorted_tuples(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def make_random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "né", "ßu", "Ta", "ri", "中", "o", "ve"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(1, 2)
        ).split(" ")
    return " ".join(words)


def make_corpus_with_duplicates(seed: int, num_words: int) -> Documents:
    """Generate exact and near-duplicates, shared passages of about ``num_words`` words, periodic texts and edge cases."""
    rng = random.Random(seed)
    sources = [make_random_text(rng, 4 * num_words) for _ in range(4)]
    passage = make_random_text(rng, 2 * num_words)
    texts = [
        *sources,
        sources[0],
        sources[1].replace(" ", " \t\n"),
        sources[2].upper(),
        f"{passage} {passage}",
    ]
    texts += [
        apply_random_edits(rng, rng.choice(sources), rng.randint(1, 6))
        for _ in range(25)
    ]
    texts += [
        f"{make_random_text(rng, rng.randint(0, num_words))} {passage} {make_random_text(rng, rng.randint(0, num_words))}"
        for _ in range(30)
    ]
    for _ in range(30):
        original = make_random_text(rng, 3 * num_words)
        start = rng.randrange(len(original) // 2)
        texts += [
            original,
            make_random_text(rng, 3)
            + original[
                start : start + rng.randint(len(original) // 4, len(original) // 2)
            ]
            + make_random_text(rng, 3),
        ]
    texts += [
        "a" * 9 * num_words,
        "ab " * 3 * num_words,
        "ab " * 2 * num_words,
        "x\0y z " * num_words,
        None,
        "",
        " \n",
        "one",
        "One",
    ]
    rng.shuffle(texts)
    docs = [(7 * index - 100, text) for index, text in enumerate(texts)]
    duplicate_text = make_random_text(rng, 2 * num_words)
    null_id_text = make_random_text(rng, 2 * num_words)
    edge_cases = [
        (2**40, duplicate_text),
        (2**40, duplicate_text),
        (2**40, sources[3]),
        (None, sources[0]),
        (None, null_id_text),
        (None, None),
    ]
    return docs + edge_cases
