"""Exact token statistics for a corpus, computed from a single histogram of document lengths.

The corpus is tokenized once and only partial counts are shuffled. A corpus of T tokens has at most sqrt(2 T) distinct
lengths, and all other statistics are derived from the histogram's suffix sums without rescanning the corpus.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from airstrata.llm.bpe import Tokenizer, encode_texts
from airstrata.sources.scratch import materialize, save_with_metrics

# Suffix sums are computed in two levels: within length buckets of this width, and across the bucket totals.
_LENGTH_BUCKET_WIDTH = 4096


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text and apply ``summarize_lengths``. Null and empty texts have length 0; duplicates count."""
    return summarize_lengths(encode_texts(docs.select("text"), tokenizer))


def summarize_lengths(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with its ``n_documents``. An empty input returns no rows.

    ``documents_at_least`` and ``tokens_at_least`` are the suffix sums over this and all greater lengths.
    ``truncated_tokens`` is the corpus size after truncating to this context limit, and ``share_at_most`` is the fraction
    of documents that fit without truncation. ``total_documents`` and ``total_tokens`` are the same in every row.
    """
    n_tokens = col("n_tokens")
    n_documents = col("n_documents")
    measures = {"documents": n_documents, "tokens": n_documents * n_tokens}
    counts_df = df.groupBy(
        "n_tokens", floor(n_tokens / _LENGTH_BUCKET_WIDTH).alias("band")
    ).agg(count("*").alias("n_documents"))
    counts_df, totals = save_with_metrics(
        counts_df,
        materialize,
        **{name: F.sum(measure) for name, measure in measures.items()},
    )

    longer_buckets_window = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals_df = counts_df.groupBy("band").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    bucket_offsets_df = bucket_totals_df.withColumns(
        {
            name: coalesce(F.sum(name).over(longer_buckets_window), lit(0))
            for name in measures
        }
    )
    bucket_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    cumulative_df = counts_df.join(bucket_offsets_df, "band").select(
        n_tokens,
        n_documents,
        *(
            (F.sum(measure).over(bucket_window) + col(name)).alias(f"{name}_at_least")
            for name, measure in measures.items()
        ),
        *(lit(totals[name]).cast("long").alias(f"total_{name}") for name in measures),
    )
    return cumulative_df.withColumns(
        {
            "truncated_tokens": expr(
                "total_tokens - tokens_at_least + n_tokens * documents_at_least"
            ),
            "share_at_most": expr(
                "(total_documents - documents_at_least + n_documents) / total_documents"
            ),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, return the ``tokens_kept`` after truncation and the number of ``documents_cut``."""

    def aggregate_for_limit(limit: int):
        truncated_docs, tokens_in_truncated_docs = (
            coalesce(
                F.max(when(col("n_tokens") > limit, col(f"{name}_at_least"))), lit(0)
            )
            for name in ("documents", "tokens")
        )
        tokens_kept = (
            coalesce(F.max("total_tokens"), lit(0))
            - tokens_in_truncated_docs
            + limit * truncated_docs
        )
        return struct(lit(limit).cast("long"), tokens_kept, truncated_docs)

    totals_df = histogram.select(
        array(*map(aggregate_for_limit, limits)).alias("answers")
    )
    return totals_df.select(inline("answers")).toDF(
        "context_limit", "tokens_kept", "documents_cut"
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents; null if there are none."""

    def aggregate_quantile(probability: float):
        cumulative_docs = (
            col("total_documents") - col("documents_at_least") + col("n_documents")
        )
        reaches_quantile = cumulative_docs >= lit(Decimal(str(probability))) * col(
            "total_documents"
        )
        return struct(
            lit(float(probability)), F.min(when(reaches_quantile, col("n_tokens")))
        )

    quantiles_df = histogram.select(
        array(*map(aggregate_quantile, probabilities)).alias("answers")
    )
    return quantiles_df.select(inline("answers")).toDF("share", "n_tokens")
