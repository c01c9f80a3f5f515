"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except
the last preserve their input columns. Each result is materialized as Parquet in shared storage and read back,
so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airstrata.llm.jaccard_join import drop_near_duplicates
from airstrata.llm.language_id import drop_unidentified, fit_language_model
from airstrata.llm.queries import packing_manifest
from airstrata.llm.substring_dedup import WINDOW_WORDS
from airstrata.llm.suffix_dedup import drop_repeated_text
from airstrata.session import repartition_small_scan
from airstrata.sources.scratch import materialize, scratch_tables


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that are null, ambiguous or have no letters.

    Unlabeled documents can still be kept. Duplicate rows are either all kept or all dropped.
    """
    docs = repartition_small_scan(docs)
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact duplicates, near-duplicates or repeated rows.

    Texts without words never match other documents. Null ids sort last.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of every repeated 400-byte substring and drop documents that become empty.

    A shared passage of at least 50 words but under 400 bytes is kept only in the document with the smallest id.
    ``n_chars`` is recomputed for modified texts. All other rows, including null texts, pass through unchanged.
    """
    derived_columns = {"n_chars": lambda text: length(text).cast("long")}
    return drop_repeated_text(
        repartition_small_scan(docs),
        derived=derived_columns,
        passage_words=WINDOW_WORDS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null texts are treated as empty documents."""
    return packing_manifest(repartition_small_scan(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as save:
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
