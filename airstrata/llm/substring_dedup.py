"""Remove word sequences that occur in an earlier document, using a compressed FM-index per shard.

Querying every shard with every document would take quadratic work, so the data is sharded by content:

1. Each word window selects an *anchor*: its minimizer, the word n-gram with the lowest hash. Consecutive windows with
   the same anchor form an *excerpt*. Equal windows have equal anchors, so anchors that occur once can be dropped.
2. Identical excerpts are deduplicated, with the earliest document as *owner*. Later documents have it removed in full.
3. All distinct excerpts of an anchor go to one shard, which indexes them and queries the index with each of them.
   Matching statistics of at least the window length against earlier owners give the spans to remove.

A hot anchor has more distinct excerpts than fit in a shard, e.g. at the boundaries of a widely quoted passage.
It is split by running its excerpts through the same steps again, with each window as its own anchor.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from airstrata.llm.arrays import (
    Ragged,
    adjacent_flag_mask,
    equals_next,
    concat_ranges,
    run_start_mask,
    gather_slices,
)
from airstrata.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Corpus,
    collect_document_spans,
    text_bytes,
)
from airstrata.llm.fingerprints import Words, ngram_fingerprints, find_minimizers, mix64
from airstrata.llm.fm_index import FMIndex
from airstrata.llm.runtime import sort_balanced, workspace
from airstrata.operators.keyed import first_per_key, skew_join
from airstrata.sources.scratch import SaveFn, materialize, save_with_metrics

WINDOW_WORDS = 50
SHARD_WORDS = 250_000

_EXCERPT_KEY = ("anchor", "content")
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start long, end long"


def remove_duplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns ``docs`` with ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal half-open ranges of word indices) and ``kept`` (the remaining words,
    joined by single spaces). ``shard_words`` sets the size of each index and does not affect the result.

    A null text has no words. Null ids sort last. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Texts are never truncated. An empty corpus returns an empty result.
    """
    corpus = Corpus(docs)
    spans_df = find_duplicate_passages(corpus, window, shard_words)

    def build_result_columns(findings: Column) -> dict[str, Column]:
        schema = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"
        result = arrow_udf(_remove_spans, schema)(text_bytes(), findings["spans"])
        stats_columns = {
            name: result[name] for name in ("n_words", "n_removed", "removed_spans")
        }
        return {**stats_columns, "kept": result["kept"].cast("string")}

    return corpus.with_findings(spans_df, build_result_columns)


def find_duplicate_passages(
    corpus: Corpus, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the word index ``spans`` that ``remove_duplicate_passages`` removes, for each affected document."""
    if window < 1:
        raise ValueError("the window must hold at least one word")
    with workspace(corpus.spark) as save:
        spans = _find_duplicate_spans(
            corpus.texts(), window, ceil(0.4 * window), shard_words, save
        )
        return materialize(collect_document_spans(spans))


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int, save: SaveFn
) -> DataFrame:
    """Find word spans of keyed texts covered by windows that also occur in a text with a smaller id. Spans may overlap."""
    schema = f"anchor long, content long, {_SPAN_SCHEMA}"
    occurrences_df = texts.mapInArrow(
        lambda batches: _find_excerpts(batches, window, anchor_words), schema
    )
    occurrences_df = save(
        sort_balanced(occurrences_df, ["anchor"], [*KEY, "start"]).mapInArrow(
            _drop_singleton_anchors, schema
        )
    )
    excerpts_df = save(first_per_key(occurrences_df, _EXCERPT_KEY, [*KEY, "start"]))

    matches_df = collect_document_spans(
        _match_excerpts(texts, excerpts_df, window, anchor_words, shard_words, save)
    )
    owners_df = excerpts_df.join(
        matches_df.toDF("id", "content", "spans"), ["id", "content"], "left"
    )
    joined_df = skew_join(
        occurrences_df,
        owners_df.select(*_EXCERPT_KEY, col("id").alias("owner"), "spans"),
        _EXCERPT_KEY,
        [*KEY, "start"],
    )
    start = col("start")
    matched_spans = transform(
        "spans",
        lambda span: struct(
            *((start + span[name]).alias(name) for name in ("start", "end"))
        ),
    )
    duplicate_spans = when(
        col("id") > col("owner"), array(struct("start", "end"))
    ).otherwise(matched_spans)
    return joined_df.select(*KEY, inline(duplicate_spans))


def _match_excerpts(
    texts: DataFrame,
    excerpts_df: DataFrame,
    window: int,
    anchor_words: int,
    shard_words: int,
    save: SaveFn,
) -> DataFrame:
    """Find word spans within distinct excerpts that match an earlier owner's excerpt, keyed by owner and content hash."""
    anchor_counts_df = (
        excerpts_df.groupBy("anchor")
        .agg(count("*").alias("rivals"))
        .filter(col("rivals") > 1)
    )
    is_hot_anchor = (col("rivals") * 2 * window > shard_words) & lit(
        anchor_words < window
    )
    requests = skew_join(
        excerpts_df, anchor_counts_df, ["anchor"], ["content"]
    ).groupBy(*KEY)
    request = struct(*_EXCERPT_KEY, "start", "end", is_hot_anchor.alias("crowded"))
    requests = requests.agg(collect_list(request).alias("wanted"))
    excerpt_texts_df, metrics = save_with_metrics(
        texts.join(requests, list(KEY))
        .dropDuplicates(list(KEY))
        .mapInArrow(
            _extract_excerpt_texts,
            f"{KEY_SCHEMA}, text binary, anchor long, words long, crowded boolean",
        ),
        save,
        words=F.sum("words"),
        crowded=count_if("crowded"),
    )
    num_shards = max(
        ceil((metrics["words"] or 0) / shard_words),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shard_id = pmod(xxhash64("anchor"), lit(num_shards))
    sharded_df = excerpt_texts_df.filter("NOT crowded").select(
        *KEY, "text", shard_id.alias("shard")
    )
    matches_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window), _SPAN_SCHEMA
    )
    if not metrics["crowded"]:
        return matches_df
    hot_excerpts_df = excerpt_texts_df.filter("crowded").select(*KEY, "text")
    return matches_df.union(
        _find_duplicate_spans(hot_excerpts_df, window, window, shard_words, save)
    )


def _find_excerpts(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.of(Ragged.from_binary(batch["text"]))
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(window_starts):
            continue
        ngram_hashes = ngram_fingerprints(words.fingerprints(), anchor_words)
        minimizers, first_windows = find_minimizers(
            ngram_hashes, window - anchor_words + 1
        )
        anchors = np.repeat(
            minimizers, np.diff(first_windows, append=len(words.starts))
        )[window_starts]
        is_excerpt_start = run_start_mask(anchors)
        first = window_starts[is_excerpt_start]
        last = window_starts[np.append(is_excerpt_start[1:], True)]
        # At most ``window`` windows share an anchor, so the first and last windows together cover the excerpt.
        window_hashes = ngram_fingerprints(ngram_hashes, window - anchor_words + 1)
        content_hashes = mix64(mix64(window_hashes[first]) + window_hashes[last]).view(
            np.int64
        ) + (last - first)
        row_indices = np.searchsorted(words.offsets, first, "right") - 1
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchors[is_excerpt_start]].view(np.int64),
                "content": content_hashes,
                **{name: batch[name].take(row_indices) for name in KEY},
                "start": first - words.offsets[row_indices],
                "end": last + window - words.offsets[row_indices],
            }
        )


def _drop_singleton_anchors(
    in_order: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, in_order):
        yield batch.filter(
            adjacent_flag_mask(equals_next(batch, ["anchor"]), at_ends=True)
        )


def _extract_excerpt_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each requested excerpt as a separate text, using its content hash as the ``variant``."""
    for batch in batches:
        words = Words.of(Ragged.from_binary(batch["text"]))
        requests, row_indices = (
            batch["wanted"].flatten(),
            batch["wanted"].value_parent_indices().to_numpy(),
        )
        start, end = (
            requests.field(name).to_numpy() + words.offsets[row_indices]
            for name in ("start", "end")
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "variant": requests.field("content"),
                "text": gather_slices(
                    words.data,
                    words.starts[start],
                    words.ends[end - 1] - words.starts[start],
                ).to_binary(),
                "anchor": requests.field("anchor"),
                "words": end - start,
                "crowded": requests.field("crowded"),
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    words = Words.of(Ragged.from_binary(shard["text"]))
    word_bytes = gather_slices(
        words.data, words.starts, words.ends - words.starts
    ).to_binary()
    excerpts = Ragged(
        word_bytes.dictionary_encode().indices.to_numpy() + 1, words.offsets
    )
    owners = np.unique(shard["id"].to_numpy(), return_inverse=True)[1].astype(np.int32)
    lengths = FMIndex(excerpts, owners).matching_statistics(
        excerpts, below=owners, at_least=window
    )
    # Skip matches that are already contained in the match at the previous position.
    starts = np.flatnonzero(
        (lengths >= window) & (np.append(0, lengths[:-1]) <= lengths)
    )
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    start = starts - words.offsets[row_indices]
    return pa.table(
        {
            **{name: shard[name].take(row_indices) for name in KEY},
            "start": start,
            "end": start + lengths[starts],
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(Ragged.from_binary(texts))
    doc_offsets, num_words = words.offsets[
        spans.value_parent_indices().to_numpy()
    ], len(words.starts)
    start_counts, end_counts = (
        np.bincount(bounds.to_numpy() + doc_offsets, minlength=num_words + 1)
        for bounds in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    continues_span = np.append(False, is_removed) & np.append(is_removed, False)
    continues_span[words.offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, words.offsets)
    doc_offsets = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    merged_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )

    kept_indices = np.flatnonzero(~is_removed)
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    columns = {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "removed_spans": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), merged_spans
        ),
        "kept": _join_words(words, kept_indices, kept_offsets).to_binary(),
    }
    return pa.record_batch(columns).to_struct_array()


def _join_words(
    words: Words, word_indices: np.ndarray, group_offsets: np.ndarray
) -> Ragged:
    """Join the selected words in each group with single spaces."""
    needs_separator = np.ones(len(word_indices) + 1, bool)
    needs_separator[group_offsets] = False
    starts = words.starts[word_indices] - needs_separator[:-1]
    word_slices = gather_slices(words.data, starts, words.ends[word_indices] - starts)
    word_slices.values[word_slices.offsets[needs_separator]] = 0x20
    return word_slices.joined(group_offsets)
