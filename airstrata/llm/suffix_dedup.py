"""Remove repeated byte strings with a sparse suffix array, built by distributed prefix doubling.

1. Suffixes are sampled at minimizers (*anchors*), so equal windows have their first anchor at the same offset.
2. Spark sorts the suffixes by their first block, then by pairs of ranks 1, 2, 4, ... anchors apart. A suffix is
   finalized when its rank is unique, or when its ranked prefix (its *stem*) cannot grow without passing the end of
   a window anchored at it. This is doubling with discarding (Dementiev et al., "Better external memory suffix
   array construction", 2008).
3. Two windows are equal if their stems have the same rank and the few bytes around the stems match. Three more
   sorts check this: for all windows of an anchor at once, then eight at a time, then individually. Each pass
   processes only the windows that are still unresolved.

No step groups by content. Sorts use balanced range partitions, so a passage shared by every document causes no skew.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    least,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from airstrata.llm.arrays import (
    Ragged,
    adjacent_flag_mask,
    equals_next,
    merge_spans,
    concat_ranges,
    gather_slices,
)
from airstrata.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Corpus,
    collect_document_spans,
    text_bytes,
)
from airstrata.llm.fingerprints import (
    Words,
    sliding_uint64_view,
    find_minimizers,
    mix64,
)
from airstrata.llm.runtime import sort_balanced, workspace
from airstrata.llm.substring_dedup import find_duplicate_passages
from airstrata.operators.keyed import temp_column_name, union_all
from airstrata.sources.scratch import SaveFn, materialize, save_with_metrics

WINDOW_BYTES = 400
TEXT_BYTES_PER_FILE = 8 << 20

# In a run of one character every byte is an anchor, so cap the stem length. The context comparison covers the rest.
_MAX_STEM_BLOCKS = 8
_STEM_BATCH_SIZE = 4096

# A rank packs the partition id into the high bits and the run index within that partition into this many low bits.
_RUN_BITS = 33
_DOUBLING_BITS = 5
_SPANS_TYPE = "array<struct<start: long, end: long>>"

# When both settings are enabled, AQE coalesces small partitions automatically.
_AQE_COALESCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
# Coalescing costs a shuffle, so only do it if it reduces the partition count by at least this factor.
_MIN_COALESCE_FACTOR = 4

_CoalesceFn = Callable[[DataFrame], DataFrame]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones within a document; matches never cross documents. Returns
    ``docs`` with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept``
    (the remaining bytes).

    Null text is treated as empty. Every row is a document regardless of its id, so duplicate rows match each other.
    Texts are processed in full, whatever their length. An empty corpus returns an empty result.
    """

    def build_output_columns(removal: Column) -> dict[str, Column]:
        n_bytes = octet_length(text_bytes()).cast("long")
        kept_bytes = F.coalesce(removal["kept"], text_bytes())
        spans = F.coalesce(removal["spans"], array().cast(_SPANS_TYPE))
        return {
            "n_bytes": n_bytes,
            "n_removed": n_bytes - octet_length(kept_bytes),
            "removed_spans": spans,
            "kept": kept_bytes,
        }

    corpus = Corpus(docs)
    coalesce = _make_coalescer(corpus)
    spans_df = _find_repeated_spans(corpus, window, coalesce)
    return coalesce(
        corpus.with_findings(
            spans_df,
            build_output_columns,
            partial(_remove_spans, whole_characters=False),
        )
    )


def drop_repeated_text(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Apply ``remove_repeated_bytes`` to the ``text`` column, and drop documents that become empty.

    A character is removed entirely if any of its bytes is. The ``derived`` columns present in ``docs`` are
    recomputed for modified texts. Rows without repeats pass through unchanged.

    A long passage of short words can be smaller than the window. If ``passage_words`` is set, any sequence of that many
    words that also occurs in a document with a smaller id is removed too. Both rules are evaluated on the input text.
    """
    corpus = Corpus(docs)
    emptied_col = temp_column_name()

    def build_output_columns(removal: Column) -> dict[str, Column]:
        new_text = removal["kept"].cast("string")
        updates = {"text": new_text} | {
            name: derive(new_text)
            for name, derive in (derived or {}).items()
            if name in docs.columns
        }
        columns = {
            name: when(new_text.isNull(), col(name)).otherwise(value)
            for name, value in updates.items()
        }
        return {**columns, emptied_col: new_text.eqNullSafe("")}

    spans_df = _find_repeated_spans(corpus, window, _make_coalescer(corpus))
    by_words = passage_words is not None
    if by_words:
        passages_df = find_duplicate_passages(corpus, passage_words).withColumnRenamed(
            "spans", "word_spans"
        )
        spans_df = spans_df.join(passages_df, list(KEY), "full")
    deduped_df = corpus.with_findings(
        spans_df,
        build_output_columns,
        partial(_remove_spans, whole_characters=True, by_words=by_words),
    )
    return deduped_df.filter(~col(emptied_col)).drop(emptied_col)


def _make_coalescer(corpus: Corpus) -> _CoalesceFn:
    """Return a pre-write transform that avoids small files when the corpus has little text per partition.

    Each file costs an executor writer buffers and, on a mounted directory, several child processes. Partitions are
    coalesced after they are computed, so sorts and joins keep the session's parallelism. Whole partitions are moved,
    because a retried task may order equal rows differently and therefore keep a different subset of them.
    """
    conf = corpus.spark.conf
    if not all(conf.get(name).lower() == "true" for name in _AQE_COALESCE_CONF_KEYS):
        total_bytes = corpus.texts().agg(F.sum(octet_length("text"))).first()[0] or 0
        num_files = total_bytes // TEXT_BYTES_PER_FILE + 1
        if num_files * _MIN_COALESCE_FACTOR <= int(
            conf.get("spark.sql.shuffle.partitions")
        ):
            return lambda df: df.repartitionById(num_files, spark_partition_id())
    return lambda df: df


def _find_repeated_spans(
    corpus: Corpus, window: int, coalesce: _CoalesceFn
) -> DataFrame:
    # Two copies of a row are enough to mark all its windows as repeated.
    sampler = _SuffixSampler(window)
    texts_df = corpus.texts(hot_copies=2)
    with workspace(corpus.spark) as save:
        stems_df = _find_repeated_stems(texts_df, sampler, coalesce, save)
        return materialize(
            coalesce(
                collect_document_spans(
                    _find_repeated_windows(texts_df, stems_df, sampler, coalesce, save)
                )
            )
        )


class _SampledSuffixes(NamedTuple):
    """Sampled suffixes of a batch of texts, in order. Positions are relative to the text indexed by ``rows``."""

    rows: np.ndarray
    anchors: np.ndarray
    gaps: np.ndarray
    stem_blocks: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


@dataclass(frozen=True)
class _SuffixSampler:
    window: int

    def __post_init__(self) -> None:
        if self.window < 32:
            raise ValueError("the window must be at least 32 bytes")

    @property
    def block(self) -> int:
        """Block size in bytes. A window's first anchor lies within this distance, so anchored blocks leave no gaps."""
        return self.window // 24 * 8

    @property
    def core(self) -> int:
        """Number of bytes, starting at an anchor, that are shared by every window anchored there."""
        return self.window - self.block + 1

    def suffixes(self, texts: Ragged) -> _SampledSuffixes:
        """Sample suffixes at minimizers. A stem includes only blocks determined by the core bytes alone."""
        minimizers, first_windows = find_minimizers(
            sliding_uint64_view(np.pad(texts.values, (0, 7))), self.block
        )
        rows = np.searchsorted(texts.offsets, minimizers, "right") - 1
        starts = texts.offsets[rows]
        ends = texts.offsets[rows + 1]
        last_windows = np.append(first_windows[1:], len(texts.values)) - 1
        first_windows = np.maximum(first_windows, starts)
        # An anchor must be selected by a window within its own text, and have a full block and a next anchor there.
        valid_idx = np.flatnonzero(
            first_windows <= np.minimum(last_windows, ends - self.block - 7)
        )
        current_idx = valid_idx[:-1]
        next_idx = valid_idx[1:]
        is_complete = (rows[current_idx] == rows[next_idx]) & (
            minimizers + self.block <= ends
        )[current_idx]
        current_idx = current_idx[is_complete]
        next_idx = next_idx[is_complete]
        anchors = minimizers[current_idx]
        starts = starts[current_idx]
        stem_blocks = np.searchsorted(anchors, anchors + (self.core - self.block - 7))
        stem_blocks = np.minimum(
            stem_blocks, np.searchsorted(anchors, ends[current_idx])
        ) - np.arange(len(current_idx))
        return _SampledSuffixes(
            rows[current_idx],
            anchors - starts,
            minimizers[next_idx] - anchors,
            np.minimum(stem_blocks, _MAX_STEM_BLOCKS),
            first_windows[current_idx] - starts,
            np.minimum(last_windows, ends - self.window)[current_idx] - starts,
        )


def _find_repeated_stems(
    texts_df: DataFrame, sampler: _SuffixSampler, coalesce: _CoalesceFn, save: SaveFn
) -> DataFrame:
    """Run prefix doubling and return the suffixes that never became unique, each with its ``stem`` id."""
    schema = f"{KEY_SCHEMA}, suffix long, blocks long, first_block long"
    suffixes_df = texts_df.mapInArrow(
        lambda batches: _fingerprint_first_blocks(batches, sampler), schema
    )
    key = ["first_block"]
    finished_dfs = []
    for doublings in count():
        prefix_blocks = 2**doublings
        ranked_df, max_blocks = _rerank(suffixes_df, key, coalesce, save)
        stem = shiftleft("rank", _DOUBLING_BITS) + doublings
        finished_dfs.append(
            ranked_df.filter(col("blocks") <= prefix_blocks).select(
                *KEY, "suffix", stem.alias("stem")
            )
        )
        if max_blocks <= prefix_blocks:
            return union_all(finished_dfs)
        # Shorten the last step so that the two halves overlap and end exactly at the end of the stem.
        step = least(lit(prefix_blocks), col("blocks") - prefix_blocks)
        active_df = ranked_df.filter(col("blocks") > prefix_blocks).withColumns(
            {"step": step, "ahead": col("suffix") + step}
        )
        next_ranks_df = ranked_df.filter(col("blocks") >= prefix_blocks).select(
            *KEY, "suffix", "rank"
        )
        next_ranks_df = next_ranks_df.toDF(*KEY, "ahead", "next_rank").dropDuplicates(
            [*KEY, "ahead"]
        )
        suffixes_df = active_df.join(next_ranks_df, [*KEY, "ahead"])
        key = ["rank", "next_rank", "step"]


def _fingerprint_first_blocks(
    batches: Iterator[pa.RecordBatch], sampler: _SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Emit one row per sampled suffix, with a fingerprint of its first block and the gap to the next anchor."""
    for batch in batches:
        texts = Ragged.from_binary(batch["text"])
        suffixes = sampler.suffixes(texts)
        if len(suffixes.rows):
            uint64_view = sliding_uint64_view(texts.values)
            starts = texts.offsets[suffixes.rows] + suffixes.anchors
            fingerprints = suffixes.gaps.view(np.uint64)
            for offset in range(0, sampler.block, 8):
                fingerprints = mix64(fingerprints) + uint64_view[starts + offset]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(suffixes.rows) for name in KEY},
                    "suffix": concat_ranges(0, np.bincount(suffixes.rows)),
                    "blocks": suffixes.stem_blocks,
                    "first_block": fingerprints.view(np.int64),
                }
            )


def _rerank(
    suffixes_df: DataFrame, key: Sequence[str], coalesce: _CoalesceFn, save: SaveFn
) -> tuple[DataFrame, int]:
    """Sort suffixes, give equal keys the same ``rank`` and drop unique ones. Also return the max remaining ``blocks``."""
    sorted_df = sort_balanced(
        suffixes_df.select(*key, *KEY, "suffix", "blocks"), key, [*KEY, "suffix"]
    )
    schema = f"{KEY_SCHEMA}, suffix long, blocks long, rank long, border_key string"
    ranked_df, metrics = save_with_metrics(
        coalesce(
            sorted_df.mapInArrow(lambda batches: _rank_runs(batches, key), schema)
        ),
        save,
        longest=F.max("blocks"),
        borders=collect_set(
            when(col("border_key").isNotNull(), struct("rank", "border_key"))
        ),
    )
    # A run that crosses a partition boundary keeps its initial rank. Each partition has two boundary rows.
    rank_by_key, rank_by_partition = {}, {}
    for rank, border_key in sorted(metrics["borders"]):
        rank_by_partition.setdefault(
            rank >> _RUN_BITS, rank_by_key.setdefault(border_key, rank)
        )
    first_ranks = ", ".join(
        f"{rank_by_partition.get(partition, 0)}L"
        for partition in range(max(rank_by_partition, default=0) + 1)
    )
    first_rank = expr(f"array({first_ranks})")[
        shiftright("rank", _RUN_BITS).cast("int")
    ]
    rank = when(col("rank").bitwiseAND(2**_RUN_BITS - 1) == 0, first_rank).otherwise(
        col("rank")
    )
    return (
        ranked_df.withColumn("rank", rank).drop("border_key"),
        metrics["longest"] or 0,
    )


def _rank_runs(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rank one sorted partition. Its first and last rows are always emitted, with their key in ``border_key``."""

    def build_ranked_batch(
        rows: pa.RecordBatch, ranks: np.ndarray, at_boundary: bool = False
    ) -> pa.RecordBatch:
        border_keys = (
            pa.array([str(rows.select(key).to_pylist())])
            if at_boundary
            else pa.nulls(len(rows), pa.string())
        )
        columns = {name: rows[name] for name in (*KEY, "suffix", "blocks")}
        return pa.record_batch({**columns, "rank": ranks, "border_key": border_keys})

    rank = np.array([TaskContext.get().partitionId() << _RUN_BITS])
    last_row = None
    last_is_duplicate = False
    last_emitted = True
    for batch in filter(len, batches):
        if last_row is None:
            last_row, batch = batch[:1], batch[1:]
            yield build_ranked_batch(last_row, rank, at_boundary=True)
        if len(batch):
            rows = pa.concat_batches([last_row, batch])
            matches_next = equals_next(rows, key)
            ranks = rank + np.append(0, np.cumsum(~matches_next))
            is_duplicate = matches_next | np.append(
                last_is_duplicate, matches_next[:-1]
            )
            is_duplicate[0] &= not last_emitted
            yield build_ranked_batch(
                rows[:-1].filter(is_duplicate), ranks[:-1][is_duplicate]
            )
            last_row = rows[-1:]
            last_is_duplicate = matches_next[-1]
            last_emitted = False
            rank = ranks[-1:]
    if not last_emitted:
        yield build_ranked_batch(last_row, rank, at_boundary=True)


def _find_repeated_windows(
    texts_df: DataFrame,
    stems_df: DataFrame,
    sampler: _SuffixSampler,
    coalesce: _CoalesceFn,
    save: SaveFn,
) -> DataFrame:
    """Return the spans of repeated windows. Each intermediate row represents up to ``size`` windows around one stem.

    ``inner`` is a hash of the bytes outside the stem that any ``size`` such windows share. ``before`` and ``after``
    hold the additional bytes covered by the row's own windows, which start between ``len(before)`` and
    ``size - 1 - len(after)`` bytes before ``origin``.
    """
    doc_stems_df = stems_df.groupBy(*KEY).agg(
        collect_set(struct("suffix", "stem")).alias("stems")
    )
    schema = f"{KEY_SCHEMA}, origin long, stem long, inner binary, before binary, after binary"
    windows_df = texts_df.join(doc_stems_df, list(KEY)).mapInArrow(
        lambda batches: _extract_stem_contexts(batches, sampler), schema
    )
    windows_df = windows_df.withColumn("inner", xxhash64("inner"))
    span_dfs = []
    for size, next_size in pairwise([*dict.fromkeys([sampler.block, 8, 1]), None]):
        sorted_df = sort_balanced(
            windows_df, ["stem", "inner", "before", "after"], [*KEY, "origin"]
        )
        flagged_df = save(
            coalesce(_flag_adjacent_duplicates(sorted_df, size, sampler.window))
        )
        span_dfs.append(flagged_df.filter("repeated"))
        windows_df = flagged_df.filter(col("before").isNotNull())
        if next_size:
            windows_df = _subdivide_windows(windows_df, size, next_size)
    # Among single windows, only those at a batch boundary have not been compared with both neighbours.
    boundary_df = windows_df.withColumn(
        "repeated", F.count("*").over(Window.partitionBy("stem", "inner")) > 1
    )
    return union_all([*span_dfs, boundary_df.filter("repeated")]).select(
        *KEY, "start", "end"
    )


def _extract_stem_contexts(
    batches: Iterator[pa.RecordBatch], sampler: _SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """For each entry in ``stems``, extract the surrounding bytes covered by the windows anchored at that stem."""
    for batch in batches:
        texts = Ragged.from_binary(batch["text"])
        suffixes = sampler.suffixes(texts)
        stem_entries = batch["stems"].flatten()
        first_suffixes = np.searchsorted(suffixes.rows, np.arange(len(batch)))
        suffix_idx = (
            first_suffixes[batch["stems"].value_parent_indices().to_numpy()]
            + stem_entries.field("suffix").to_numpy()
        )
        has_window = (
            suffixes.first_windows[suffix_idx] <= suffixes.last_windows[suffix_idx]
        )
        suffix_idx = suffix_idx[has_window]
        stems = stem_entries.field("stem").filter(has_window)
        for offset in range(0, len(suffix_idx), _STEM_BATCH_SIZE):
            chunk_idx = suffix_idx[offset : offset + _STEM_BATCH_SIZE]
            rows, anchors = suffixes.rows[chunk_idx], suffixes.anchors[chunk_idx]
            context_ranges = {
                "inner": (
                    suffixes.anchors[chunk_idx + suffixes.stem_blocks[chunk_idx] - 1]
                    + sampler.block,
                    anchors + sampler.core,
                ),
                "before": (suffixes.first_windows[chunk_idx], anchors),
                "after": (
                    anchors + sampler.core,
                    suffixes.last_windows[chunk_idx] + sampler.window,
                ),
            }
            columns = {name: batch[name].take(rows) for name in KEY}
            columns |= {"origin": anchors, "stem": stems.slice(offset, len(chunk_idx))}
            for name, (starts, ends) in context_ranges.items():
                columns[name] = gather_slices(
                    texts.values, texts.offsets[rows] + starts, ends - starts
                ).to_binary()
            yield pa.record_batch(columns)


def _flag_adjacent_duplicates(
    sorted_df: DataFrame, size: int, window: int
) -> DataFrame:
    """Flag rows equal to an adjacent row as ``repeated``. Rows that may match partially keep their context bytes."""

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            same_group = equals_next(batch, ["stem", "inner"])
            exact_match = same_group & equals_next(batch, ["before", "after"])
            repeated, unresolved = adjacent_flag_mask(
                exact_match, at_ends=False
            ), adjacent_flag_mask(same_group & ~exact_match, at_ends=True)
            origin = batch["origin"].to_numpy()
            columns = {
                **{name: batch[name] for name in (*KEY, "origin", "stem", "inner")},
                **{
                    name: pc.if_else(unresolved, batch[name], None)
                    for name in ("before", "after")
                },
                "start": origin - pc.binary_length(batch["before"]).to_numpy(),
                "end": origin
                + (window - size + 1)
                + pc.binary_length(batch["after"]).to_numpy(),
                "repeated": repeated,
            }
            yield pa.record_batch(columns).filter(repeated | unresolved)

    window_schema = "origin long, stem long, inner long, before binary, after binary, start long, end long"
    return sorted_df.mapInArrow(
        flag_batches, f"{KEY_SCHEMA}, {window_schema}, repeated boolean"
    )


def _subdivide_windows(windows_df: DataFrame, size: int, next_size: int) -> DataFrame:
    """Split rows of up to ``size`` windows into rows of up to ``next_size``, keeping equal windows aligned."""
    before = col("before")
    after = col("after")
    shift = col("shift")
    min_shift = size - 1 - length(after)
    max_shift = length(before)
    shifted_df = windows_df.withColumn(
        "shift",
        explode(sequence(min_shift - min_shift % next_size, max_shift, lit(next_size))),
    )
    before_len = least(max_shift - shift, lit(next_size - 1))
    shared_after_len = size - next_size - shift
    shared_context = [
        substring(before, max_shift - shift + 1, shift),
        substring(after, 1, shared_after_len),
    ]
    return shifted_df.select(
        *KEY,
        (col("origin") - shift).alias("origin"),
        "stem",
        xxhash64("inner", shift, *shared_context).alias("inner"),
        substring(before, max_shift - shift - before_len + 1, before_len).alias(
            "before"
        ),
        substring(after, shared_after_len + 1, next_size - 1).alias("after"),
    )


def _remove_spans(
    found: Column, whole_characters: bool, by_words: bool = False
) -> Column:
    """Return the ``kept`` bytes and merged ``spans``; null for texts without spans, which are not sent to Python."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_from_text(
        text: bytes, spans: pa.ListScalar, word_spans: pa.ListScalar
    ) -> tuple[bytes, list[tuple[int, int]]]:
        starts, ends = (field.to_numpy() for field in spans.values.flatten())
        if len(word_spans):
            words = Words.of(Ragged.from_binary(pa.array([text])))
            word_starts, word_ends = (
                field.to_numpy() for field in word_spans.values.flatten()
            )
            starts, ends = np.append(starts, words.starts[word_starts]), np.append(
                ends, words.ends[word_ends - 1]
            )
        if whole_characters:
            char_bounds = np.flatnonzero(
                np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
            )
            starts, ends = (
                char_bounds[char_bounds.searchsorted(starts, "right") - 1],
                char_bounds[char_bounds.searchsorted(ends)],
            )
        starts, ends = (offsets.tolist() for offsets in merge_spans(starts, ends))
        return b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        ), list(zip(starts, ends))

    @arrow_udf(f"struct<kept: binary, spans: {_SPANS_TYPE}>")
    def remove_spans_udf(
        texts: pa.Array, spans: pa.Array, word_spans: pa.Array
    ) -> pa.Array:
        inputs = zip(texts.to_pylist(), spans, word_spans)
        rows = [
            remove_from_text(text, *span_lists) if text else (None, None)
            for text, *span_lists in inputs
        ]
        return pa.array(rows, pa.struct({"kept": pa.binary(), "spans": span_type}))

    empty_spans = array().cast(_SPANS_TYPE)
    span_cols = F.coalesce(found["spans"], empty_spans), (
        F.coalesce(found["word_spans"], empty_spans) if by_words else empty_spans
    )
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into a filter on its result.
    return remove_spans_udf.asNondeterministic()(
        when(found.isNotNull(), text_bytes()), *span_cols
    )
