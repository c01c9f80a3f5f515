"""Word splitting, 64-bit fingerprints and minimizers for batches of texts."""

from dataclasses import dataclass

import numpy as np

from airstrata.llm.arrays import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Words:
    """Byte ranges of words delimited by ASCII whitespace (space and 0x09 to 0x0D).

    Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        data = texts.values
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per word, hashing all of its bytes in 8-byte blocks."""
        blocks = sliding_uint64_view(np.concatenate([self.data, np.zeros(8, np.uint8)]))
        sizes = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        )
        hashes[long_words] += Ragged.of_sizes(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)), tail_counts
        ).sums()
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset with at least eight bytes left."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def ngram_fingerprints(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a fingerprint for each window of ``ngram_size`` consecutive hashes, computed by doubling."""
    span = 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span += step
    return hashes


def find_minimizers(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the position with the minimum hash in each window of ``window_size`` values, leftmost on ties.

    Selection depends only on content, so identical windows select the same relative position. Returns the selected
    positions in order and, for each, the first of the consecutive windows that select it.
    """
    positions = [np.empty(0, np.int64)]
    first_windows = [np.empty(0, np.int64)]
    prev_minimum = -1
    for start in range(0, len(values) - window_size + 1, _WINDOW_BATCH_SIZE):
        minima = (
            values[start : start + _WINDOW_BATCH_SIZE + window_size - 1]
            * GOLDEN_RATIO_64
        )
        minima &= ~_LOW_32_MASK
        minima |= np.arange(start, start + len(minima), dtype=np.uint64)
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        run_starts = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        if int(minima[0]) != prev_minimum:
            run_starts = np.concatenate([[0], run_starts])
        prev_minimum = int(minima[-1])
        positions.append((minima[run_starts] & _LOW_32_MASK).view(np.int64))
        first_windows.append(run_starts + start)
    return np.concatenate(positions), np.concatenate(first_windows)
