"""Queries that run the corpus operators with production parameters on the Parquet tables in a directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, sha2, size, transform, when

from airstrata.llm.bpe import Tokenizer, decode_ids, encode_texts
from airstrata.llm.hash_search import find_approximate_neighbours, build_hash_index
from airstrata.llm.jaccard_join import group_near_duplicates
from airstrata.llm.language_id import fit_language_model, identify_languages
from airstrata.llm.packing import assign_slots, tokenize_and_split
from airstrata.llm.substring_dedup import remove_duplicate_passages
from airstrata.llm.suffix_dedup import remove_repeated_bytes
from airstrata.llm.token_counts import length_histogram
from airstrata.llm.voronoi_search import top_k_inner_products
from airstrata.llm.web_archives import archive_pages, list_archived_pages
from airstrata.session import repartition_small_scan
from airstrata.sources.scratch import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a digest of the rest."""
    return remove_repeated_bytes(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th id, over all embeddings quantized in steps of 1/64."""
    quantized = transform(
        "embedding", lambda x: when(F.abs(x) < 2.0**56, floor(64 * x.cast("double")))
    )
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tokenized length's document count, quantile and the tokens retained at that context length."""
    return length_histogram(
        _read_table(spark, data_dir, "documents"), Tokenizer.named(BYTE_TOKENIZER)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(_read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's token id checksum and its position in the packed 2048-token sequences."""
    pieces_df = tokenize_and_split(docs, Tokenizer.named(WORD_TOKENIZER))
    assigned_df = assign_slots(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return assigned_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return group_near_duplicates(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training by id hash."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = Tokenizer.named(BYTE_TOKENIZER)
    return decode_ids(
        encode_texts(_read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def approximate_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th id, using a hash index of all embeddings."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return find_approximate_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), build_hash_index(vectors), k=10
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared scratch storage, with duplicate payloads as revisit records, and list the contents."""
    archive_uri = new_scratch_folder(spark, "archives").uri()
    archive_pages(_read_table(spark, data_dir, "pages"), archive_uri, datetime.now(UTC))
    return list_archived_pages(spark, archive_uri)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and return per-document word counts and a digest of the rest."""
    deduplicated_df = remove_duplicate_passages(
        _read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )
