"""Pre-tokenize a batch of texts into words, reproducing a tokenizer's split pattern with character classes."""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from airstrata.llm.arrays import Ragged, gather_slices

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _WHITE_SPACE = range(4)
_SPACE, _APOSTROPHE = b" '"


def split_chunks(
    texts: Ragged, special_tokens: Collection[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Split texts into chunks at guaranteed word boundaries.

    Splits occur before a space adjacent to a visible ASCII character, and around special tokens. Chunks repeat
    often and can be encoded independently. Returns the chunks and the offsets of each text's chunks.
    """
    data = texts.values
    is_visible = (data > _SPACE) & (data < 0x7F)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-2] = (data[1:-1] == _SPACE) & (is_visible[:-2] | is_visible[2:])
    special_pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    if special_tokens and special_pattern.search(data):
        for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
            for match in special_pattern.finditer(data, start, end):
                split_mask[match.start() : match.end()] = False
                split_mask[list(match.span())] = True
    split_mask[texts.offsets] = True
    offsets = np.flatnonzero(split_mask)
    return Ragged(data, offsets), np.searchsorted(offsets, texts.offsets)


def split_words(chunks: Ragged, keep_white_space: bool) -> tuple[Ragged, np.ndarray]:
    """Split chunks into contractions and runs of letters, numbers or other characters.

    With ``keep_white_space``, a run includes its leading space and any remaining whitespace forms separate words.
    Otherwise, whitespace is dropped and each numeric character is a word. Returns the words and the offsets of
    each chunk's words.
    """
    code_points = np.frombuffer(
        chunks.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.append(
        np.flatnonzero(chunks.values & 0xC0 != 0x80), len(chunks.values)
    )
    char_classes = _classify_code_points(code_points)
    is_chunk_boundary = np.zeros(len(code_points) + 1, bool)
    is_chunk_boundary[np.searchsorted(byte_offsets, chunks.offsets)] = True
    splits = is_chunk_boundary.copy()
    splits[1:-1] |= char_classes[1:] != char_classes[:-1]
    if keep_white_space:
        last_spaces = np.flatnonzero(
            (char_classes == _WHITE_SPACE) & splits[1:] & ~is_chunk_boundary[1:]
        )
        splits[last_spaces], splits[last_spaces + 1] = (
            True,
            code_points[last_spaces] != _SPACE,
        )
    else:
        splits[:-1] |= char_classes == _NUMBER
    apostrophes = np.flatnonzero((code_points == _APOSTROPHE) & splits[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_chunk_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        splits[matches + 1], splits[matches + 1 + len(suffix)] = False, True

    splits = np.flatnonzero(splits)
    keep_mask = (char_classes[splits[:-1]] != _WHITE_SPACE) | keep_white_space
    starts = byte_offsets[splits[:-1]][keep_mask]
    sizes = np.diff(byte_offsets[splits])[keep_mask]
    return gather_slices(chunks.values, starts, sizes), np.searchsorted(
        starts, chunks.offsets
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    distinct_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_points] = list(
        map(_classify_code_point, distinct_points.tolist())
    )
    return class_lookup[code_points]


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return _WHITE_SPACE
