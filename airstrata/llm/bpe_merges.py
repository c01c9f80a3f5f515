"""Vectorized BPE merging for a batch of words, using speculative tokenization followed by verification.

A token sequence is the BPE encoding of its word if and only if every adjacent pair, encoded on its own, yields that
same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap greedy longest match therefore
proposes tokens, all pairs are verified at once, and only words with an incompatible pair are merged step by step.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from airstrata.llm.arrays import Ragged, concat_ranges

# Vectorized merging is quadratic in word length, so longer words are merged individually using a heap.
_LONG_WORD_THRESHOLD = 128
_SENTINEL = -1


class MergeTable:
    """BPE merge rules as (left, right, merged) token id rows in rank order. All ids must be less than ``size``."""

    def __init__(self, rules: np.ndarray, size: int) -> None:
        self._size, self._never = size, len(rules)
        self._left, self._right, self._result = rules.T.copy()
        self._pairs = pd.Index(self._left * size + self._right)
        self._made_at = np.full(size, _SENTINEL)
        self._made_at[self._result] = ranks = np.arange(len(rules))
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must be made by one merge, after its two parts"
            )
        self._trie, self._token_of_node = self._build_trie(rules)

    def apply(self, words: Ragged) -> Ragged:
        """Return the BPE tokens of each word. Words must be non-empty sequences of single-byte token ids."""
        tokens = np.full(len(words.values), _SENTINEL)
        is_short = words.sizes <= _LONG_WORD_THRESHOLD
        self._propose(
            words.values,
            words.offsets[:-1][is_short],
            words.offsets[1:][is_short],
            tokens,
        )

        positions = np.flatnonzero(tokens != _SENTINEL)
        word_idx = np.repeat(np.arange(len(words)), words.sizes)[positions]
        pairs = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        fallback = ~is_short
        fallback[
            word_idx[
                pairs[
                    ~self.compatible(
                        tokens[positions[pairs]], tokens[positions[pairs + 1]]
                    )
                ]
            ]
        ] = True
        self._merge_exactly(words, np.flatnonzero(fallback), tokens)

        positions = np.flatnonzero(tokens != _SENTINEL)
        return Ragged(
            tokens[positions].astype("<u4"), np.searchsorted(positions, words.offsets)
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair re-encodes to itself.

        Undoes both tokens' merges, latest first, and checks for an earlier merge across the token boundary.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = self._never
        while len(pending):
            is_compatible[pending] = no_conflict = self._rank(left, right) >= rank_limit
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            active = no_conflict & (np.maximum(left_rank, right_rank) != _SENTINEL)
            pending = pending[active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._right[left_rank], left)[active]
            right = np.where(undo_left, right, self._left[right_rank])[active]
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left * self._size + right).ravel())
        ranks[ranks < 0] = self._never
        return ranks.reshape(left.shape)

    def _propose(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Tokenize each word by greedy longest match, writing each match to ``tokens`` at its start position."""
        while len(starts):
            longest_match = symbols[starts]
            match_ends = starts + 1
            pending = np.arange(len(starts))
            nodes = 0
            cursor = starts
            while len(pending):
                nodes = self._trie.get_indexer(nodes * self._size + symbols[cursor]) + 1
                cursor = cursor + 1
                node_tokens = self._token_of_node[nodes]
                hits = np.flatnonzero(node_tokens != _SENTINEL)
                longest_match[pending[hits]], match_ends[pending[hits]] = (
                    node_tokens[hits],
                    cursor[hits],
                )
                active = np.flatnonzero((nodes > 0) & (cursor < ends[pending]))
                pending = pending[active]
                nodes = nodes[active]
                cursor = cursor[active]
            tokens[starts] = longest_match
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]

    def _merge_exactly(
        self, words: Ragged, word_indices: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Write the exact BPE encoding of the selected words to ``tokens``.

        Words of equal length are stacked into a matrix, which shrinks by one column per merge.
        """
        starts = words.offsets[word_indices]
        sizes = words.sizes[word_indices]
        tokens[concat_ranges(starts, sizes)] = _SENTINEL
        for word_idx in word_indices[sizes > _LONG_WORD_THRESHOLD]:
            merged = self._merge_long_word(words[word_idx].tolist())
            tokens[words.offsets[word_idx] :][: len(merged)] = merged
        max_size = sizes.max(initial=1, where=sizes <= _LONG_WORD_THRESHOLD)
        offsets = starts[:0]
        parts = np.empty((0, max_size), np.int64)
        ranks = np.empty((0, max_size - 1), np.int64)
        for size in range(max_size, 0, -1):
            new_rows = words.values[starts[sizes == size, None] + np.arange(size)]
            offsets = np.append(offsets, starts[sizes == size])
            parts = np.vstack([parts, new_rows])
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])
            done = ranks.min(axis=1, initial=self._never) == self._never
            tokens[offsets[done, None] + np.arange(size)] = parts[done]
            if size > 1:
                offsets, (parts, ranks) = offsets[~done], self._merge_once(
                    parts[~done], ranks[~done]
                )

    def _merge_once(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's leftmost pair of lowest rank, then recompute the ranks on either side of the new token."""
        rows = np.arange(len(parts))
        size = parts.shape[1] - 1
        merge_pos = ranks.argmin(axis=1)
        parts[rows, merge_pos] = self._result[ranks[rows, merge_pos]]
        parts = parts[np.arange(size + 1) != merge_pos[:, None] + 1].reshape(
            len(rows), size
        )
        ranks = ranks[np.arange(size) != merge_pos[:, None]].reshape(
            len(rows), size - 1
        )
        for pair_pos in (merge_pos - 1, merge_pos):
            valid = np.flatnonzero((pair_pos >= 0) & (pair_pos < size - 1))
            ranks[valid, pair_pos[valid]] = self._rank(
                parts[valid, pair_pos[valid]], parts[valid, pair_pos[valid] + 1]
            )
        return parts, ranks

    @cached_property
    def _rule_of_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return dict(
            zip(
                zip(self._left.tolist(), self._right.tolist()),
                enumerate(self._result.tolist()),
            )
        )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge a single word using a min-heap of candidate merges, skipping stale heap entries.

        The tokens form a doubly linked list in which both ends point to a sentinel.
        """
        parts = [*symbols, _SENTINEL]
        rules = self._rule_of_pair
        heap = []
        next_pos = [*range(1, len(parts)), 0]
        prev_pos = list(range(-1, len(symbols)))

        def push_candidate(pos: int) -> None:
            if rule := rules.get((parts[pos], parts[next_pos[pos]])):
                heapq.heappush(heap, (rule, pos))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((parts[pos], parts[right_pos])) == rule:
                parts[pos], parts[right_pos] = rule[1], _SENTINEL
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [part for part in parts if part != _SENTINEL]

    def _build_trie(self, rules: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Return the trie's edges, keyed by node and symbol, and each node's token. Edge ``i`` leads to node ``i + 1``.

        Tokens whose own symbols encode to something else can never appear in a valid encoding, so they are excluded.
        """
        expanded = {}
        for left, right, result in rules.tolist():
            expanded[result] = expanded.get(left, [left]) + expanded.get(right, [right])
        words = Ragged.of_sizes(
            np.concatenate(list(expanded.values())),
            np.array(list(map(len, expanded.values()))),
        )
        encoded = np.empty_like(words.values)
        self._merge_exactly(words, np.arange(len(words)), encoded)
        edges = {}
        node_tokens = np.full(len(words.values) + 1, _SENTINEL)
        for token in self._result[encoded[words.offsets[:-1]] == self._result].tolist():
            node = 0
            for symbol in expanded[token]:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            node_tokens[node] = token
        return pd.Index(list(edges)), node_tokens[: len(edges) + 1]
