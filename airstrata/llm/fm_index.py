"""An FM-index over the word sequences of one shard. Search is vectorized across all of the shard's queries.

Matching statistics follow Ohlebusch, Gog and Kuegel, "Computing matching statistics and maximal exact matches on
compressed full-text indexes" (SPIRE 2010): extend a match to the left by backward search, and fall back to the
parent LCP interval when that fails.
"""

import numpy as np

from airstrata.llm.arrays import Ragged, run_start_mask, running_offsets

_LOW_BIT_MASKS = np.array([(1 << bit) - 1 for bit in range(64)], np.uint64)


class WaveletTree:
    """A wavelet tree using log2(alphabet size) packed bits per symbol, with one bit vector per level.

    Uses the wavelet matrix layout of Claude and Navarro (SPIRE 2012). Ranges are arrays of shape (2, n).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            bit_vector = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = running_offsets(np.bitwise_count(bit_vector))
            self._levels.append(
                (bit, bit_vector, block_ranks, len(symbols) - block_ranks[-1])
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def follow(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the leaves of ``symbols``, returning each symbol's rank plus a per-symbol offset."""
        for bit, bit_vector, block_ranks, num_zeros in self._levels:
            one_ranks = _rank(bit_vector, block_ranks, positions)
            positions = np.where(
                symbols >> bit & 1, num_zeros + one_ranks, positions - one_ranks
            )
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each non-empty range."""
        min_symbols = np.zeros(ranges.shape[1], np.int64)
        for _, bit_vector, block_ranks, num_zeros in self._levels:
            one_ranks = _rank(bit_vector, block_ranks, ranges)
            zero_ranks = ranges - one_ranks
            all_ones = zero_ranks[0] == zero_ranks[1]
            min_symbols = 2 * min_symbols + all_ones
            ranges = np.where(all_ones, num_zeros + one_ranks, zero_ranks)
        return min_symbols


class FMIndex:
    """An FM-index over sequences of symbols >= 1, each sequence tagged with an owner id >= 0.

    Neither the sequences nor their suffix array are retained.
    """

    def __init__(self, sequences: Ragged, owner_ids: np.ndarray) -> None:
        text = np.insert(sequences.values, sequences.offsets[1:], 0)
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(
            np.repeat(owner_ids, sequences.sizes + 1)[suffix_array]
        )
        alphabet = np.arange(text.max() + 1)
        leaf_offsets = self._preceding.follow(alphabet, np.zeros_like(alphabet))
        self._leaf_to_row = running_offsets(np.bincount(text))[:-1] - leaf_offsets
        self._enclosing = np.stack(
            [
                _previous_smaller_indices(self._common),
                len(text) - _previous_smaller_indices(self._common[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, queries: Ragged, below: np.ndarray, at_least: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        Only sequences with an owner id less than the query's ``below`` value are matched. Queries must use the
        index's alphabet. Lengths under ``at_least`` may be reported as 0.
        """
        statistics = np.zeros(len(queries.values), np.int64)
        starts = queries.offsets[:-1]
        positions = queries.offsets[1:]
        lengths = np.zeros(len(queries), np.int64)
        intervals = np.stack([lengths, lengths + len(self._common) - 1])
        while (
            active := (positions > starts) & (positions - starts + lengths >= at_least)
        ).any():
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            below = below[active]
            intervals = intervals[:, active]
            symbols = queries.values[positions - 1]
            extended = (
                self._preceding.follow(symbols, intervals) + self._leaf_to_row[symbols]
            )
            can_extend = (extended[0] < extended[1]) & (
                self._owners.minimum(extended) < below
            )
            advance = can_extend | (lengths == 0)
            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(can_extend, extended, self._enclosing[:, boundary])
            lengths = np.where(
                can_extend, lengths + 1, np.maximum(self._common[boundary], 0)
            )
            positions = positions - advance
            statistics[positions[advance]] = lengths[advance]
        return statistics


def _rank(
    bit_vector: np.ndarray, block_ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    block_idx = positions >> 6
    return block_ranks[block_idx] + np.bitwise_count(
        bit_vector[block_idx] & _LOW_BIT_MASKS[positions & 63]
    )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array, the latter padded with -1 at both ends.

    Each 0 is treated as a unique sentinel, so no comparison reads past the end of a sequence.
    """
    size = len(text)
    sort_keys = np.where(text == 0, np.arange(size) - size, text)
    rank_levels = []
    while True:
        suffix_array = np.argsort(sort_keys)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = np.cumsum(run_start_mask(sort_keys[suffix_array]))
        if ranks[suffix_array[-1]] == size:
            break
        step = 1 << len(rank_levels)
        rank_levels.append(ranks)
        sort_keys = ranks.astype(np.int64) << 32
        sort_keys[:-step] |= ranks[step:]
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1, constant_values=-1).astype(
        np.min_scalar_type(-(1 << len(rank_levels)))
    )


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none, using pointer jumping."""
    prev_idx = np.maximum(np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.arange(len(values))
    while len(
        pending := pending[
            (values[prev_idx[pending]] >= values[pending]) & (prev_idx[pending] > 0)
        ]
    ):
        prev_idx[pending] = prev_idx[prev_idx[pending]]
    return prev_idx
