"""Build each document's set of word shingles, ordered by ascending document frequency across the corpus.

A corpus has about as many shingles as words, and most occur once, so they are not shuffled row by row. Documents
are hash-partitioned into blocks. Each block sends every counter partition one packed list of its distinct shingles
and receives one byte per shingle in response. A shingle that occurs in every document costs one entry per block.

A shingle is identified by a *token*: its quantized log document frequency in the high bits, then a 58-bit fingerprint.
Counters use a shorter fingerprint, so a frequency may be overestimated, but it is the same for every occurrence.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from airstrata.llm.arrays import Ragged, concat_ranges, run_start_mask, running_offsets
from airstrata.llm.corpus import KEY, KEY_SCHEMA
from airstrata.llm.fingerprints import Words, ngram_fingerprints, mix64

BLOCK_BYTES = 6 << 20
SET_KEY = ("size", "digest_a", "digest_b")

_FREQUENCY_BITS = 6
_ROW_BYTES = 32
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def build_ordered_sets(
    texts: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per distinct keyed text with its shingle set's ``size``, two digests and ``shared`` tokens.

    ``shared`` holds the tokens that also occur in other documents, in ascending order; the remaining shingles
    implicitly sort before them. It is null if there are too few to reach the similarity ``threshold`` with any set.
    """
    corpus_bytes = (
        texts.select(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        ceil(corpus_bytes / block_bytes),
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = (
        texts.withColumn("block", pmod(xxhash64(*KEY), lit(num_blocks)))
        .repartition("block")
        .distinct()
    )
    requests_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: _build_count_requests(block, shingle_size, num_blocks),
        "counter long, asker long, tags binary, holders binary",
    )
    responses_df = requests_df.groupBy("counter").applyInArrow(
        _count_shingle_frequencies, "counter long, asker long, frequencies binary"
    )
    return (
        blocks_df.toDF(*blocks_df.columns)
        .groupBy("block")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(
            lambda block, responses: _sort_sets_by_frequency(
                block, responses, shingle_size, threshold
            ),
            f"{KEY_SCHEMA}, size long, digest_a long, digest_b long, shared binary",
        )
    )


def _build_shingle_sets(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, Ragged]:
    """Return the block's sorted distinct fingerprints and each text's shingle set as indices into them."""
    fingerprints, counts = _fingerprint_shingles(
        Ragged.from_binary(block["text"]), shingle_size
    )
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    is_first = run_start_mask(fingerprints)
    members = np.repeat(np.arange(len(counts)) << 32, counts)[order] | (
        np.cumsum(is_first) - 1
    )
    members.sort()
    members = members[run_start_mask(members)]
    return fingerprints[is_first], Ragged(
        members & 0xFFFFFFFF, np.searchsorted(members, np.arange(len(counts) + 1) << 32)
    )


def _fingerprint_shingles(
    texts: Ragged, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle fingerprints and the count per text. Short texts with any words are padded to one shingle."""
    words = Words.of(Ragged(_LOWERCASE_TABLE[texts.values], texts.offsets))
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    padded = np.insert(words.fingerprints(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - shingle_size + 1, 0)
    return (
        ngram_fingerprints(padded, shingle_size)[
            concat_ranges(running_offsets(words.counts + padding)[:-1], counts)
        ],
        counts,
    )


def _build_count_requests(
    block: pa.Table, shingle_size: int, num_counters: int
) -> pa.Table:
    fingerprints, sets = _build_shingle_sets(block, shingle_size)
    doc_counts = np.minimum(np.bincount(sets.values), 0xFFFF).astype(np.uint16)
    counter_ids = ((fingerprints >> 32) * np.uint64(num_counters) >> 32).view(np.int64)
    starts = np.flatnonzero(run_start_mask(counter_ids))
    offsets = np.append(starts, len(fingerprints))
    return pa.table(
        {
            "counter": counter_ids[starts],
            "asker": np.full(len(starts), block["block"][0].as_py()),
            "tags": Ragged(fingerprints.astype(np.uint32), offsets).to_binary(),
            "holders": Ragged(doc_counts, offsets).to_binary(),
        }
    )


def _count_shingle_frequencies(asked: pa.Table) -> pa.Table:
    """Return the frequency bucket of each requested shingle. Bucket 0 means it occurs in only one document."""
    tags = Ragged.from_binary(asked["tags"], np.uint32)
    entries = tags.values.astype(np.int64) << 32 | np.arange(len(tags.values))
    entries.sort()
    order = entries & 0xFFFFFFFF
    shingle_ids = np.cumsum(run_start_mask(entries >> 32)) - 1
    doc_counts = np.bincount(
        shingle_ids, Ragged.from_binary(asked["holders"], np.uint16).values[order]
    )
    buckets = np.empty(len(order), np.uint8)
    buckets[order] = np.minimum(
        1.5 * np.log2(doc_counts), 2**_FREQUENCY_BITS - 1
    ).astype(np.uint8)[shingle_ids]
    return asked.select(["counter", "asker"]).append_column(
        "frequencies", Ragged(buckets, tags.offsets).to_binary()
    )


def _sort_sets_by_frequency(
    block: pa.Table, responses: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    fingerprints, sets = _build_shingle_sets(block, shingle_size)
    buckets = Ragged.from_binary(responses.sort_by("counter")["frequencies"]).values
    tokens = (
        buckets.astype(np.uint64) << (64 - _FREQUENCY_BITS)
        | fingerprints >> _FREQUENCY_BITS
    )
    is_shared = Ragged(buckets[sets.values] > 0, sets.offsets)
    is_candidate = (
        is_shared.sums().view(np.int64) * threshold.denominator
        >= sets.sizes * threshold.numerator
    )
    shared_tokens = [None] * len(sets)
    for row in np.flatnonzero(is_candidate & (sets.sizes > 0)):
        shared_tokens[row] = np.sort(tokens[sets[row][is_shared[row]]]).tobytes()
    return pa.table(
        {
            **{name: block[name] for name in KEY},
            "size": sets.sizes,
            "digest_a": Ragged(mix64(fingerprints)[sets.values], sets.offsets)
            .sums()
            .view(np.int64),
            "digest_b": Ragged(mix64(~fingerprints)[sets.values], sets.offsets)
            .sums()
            .view(np.int64),
            "shared": pa.array(shared_tokens, pa.binary()),
        }
    )
