"""Pure-Python reference implementations of the corpus operators. Documents are ``(id, text)`` pairs."""

import os
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby
from math import inf

import tokenizers

Documents = list[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_flag_runs(flags: list[bool]) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, group in groupby(flags):
        run_length = len(list(group))
        runs += [(start, start + run_length)] * flag
        start += run_length
    return runs


def dedupe_repeated_bytes(docs: Documents, window_size: int) -> list[tuple]:
    """Return ``(id, removed spans, kept bytes)`` for each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removed = [False] * len(text)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                removed[start : start + window_size] = [True] * window_size
        results.append(
            (
                doc_id,
                find_flag_runs(removed),
                bytes(
                    byte for byte, is_removed in zip(text, removed) if not is_removed
                ),
            )
        )
    return results


def dedupe_repeated_passages(docs: Documents, window_size: int) -> list[tuple]:
    """Return ``(id, removed spans, kept words)`` for each document."""
    texts = [
        (inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in docs
    ]
    min_key_by_window = {}
    for sort_key, words in sorted(texts):
        for start in range(len(words) - window_size + 1):
            min_key_by_window.setdefault(words[start : start + window_size], sort_key)
    results = []
    for (doc_id, _), (sort_key, words) in zip(docs, texts):
        removed = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if min_key_by_window[words[start : start + window_size]] < sort_key:
                removed[start : start + window_size] = [True] * window_size
        results.append(
            (
                doc_id,
                find_flag_runs(removed),
                " ".join(
                    word for word, is_removed in zip(words, removed) if not is_removed
                ),
            )
        )
    return results


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    )


def links_between(
    sets: list[frozenset], min_similarity: str
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of sets that meets the threshold, keyed by their indices."""
    threshold = Fraction(min_similarity)
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): float(similarity)
        for a, b, similarity in similarities
        if similarity >= threshold
    }


def find_duplicate_groups(
    docs: Documents, min_similarity: str, shingle_size: int
) -> list[tuple]:
    """Return ``(id, shingle count, smallest id in its connected component)`` for each document."""
    shingle_sets = [build_shingles(text, shingle_size) for _, text in docs]
    labels = list(range(len(docs)))
    for a, b in links_between(shingle_sets, min_similarity):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, docs):
        ids_by_label[label] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
    ]


@cache
def library_tokenizer(file_name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )


def reference_token_ids(file_name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = library_tokenizer(file_name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
