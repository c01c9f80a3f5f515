"""BPE encoding and decoding of a corpus, producing the same token ids as the tokenizers library.

Encoding needs no shuffle. The words in each batch are deduplicated, then merged with vectorized array operations (see
``bpe_merges``). Token ids are stored in binary columns as little-endian uint32, the format training data loaders read.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8
from tokenizers import normalizers

from airstrata.llm.arrays import Ragged
from airstrata.llm.bpe_merges import MergeTable
from airstrata.llm.bpe_words import split_chunks, split_words
from airstrata.llm.runtime import prepare_session

TOKEN_ID_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer config expected in the file of a tokenizer with an end-of-word suffix.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class Tokenizer:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Supports byte-level BPE and lowercased BPE with an end-of-word suffix. Other configurations raise ``ValueError``.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported_tokenizer(config):
            raise ValueError(
                f"{path} is neither a plain byte-level BPE nor a lower-cased BPE with word ends"
            )
        model = config["model"]
        alphabet = _build_byte_alphabet()
        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._inner_bytes = np.array([vocab[char] for char in alphabet])
        self._last_bytes = np.array([vocab[char + self._word_end] for char in alphabet])
        vocab_size = max([*vocab.values(), *self._special.values()]) + 1
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]), vocab_size
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (vocab_size + 1)
        for token, token_id in vocab.items():
            text = token.removesuffix(self._word_end) + " " * bool(
                self._word_end and token.endswith(self._word_end)
            )
            token_bytes[token_id] = text.translate(char_to_byte).encode("latin-1")
        for token, token_id in self._special.items():
            token_bytes[token_id] = token
        self._spellings = Ragged.from_binary(pa.array(token_bytes))

    @classmethod
    def named(cls, file_name: str, directory: str | None = None) -> "Tokenizer":
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"]) / file_name)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the lookup tables (about 150 bytes per token), so executors do not need access to the file."""
        prepare_session(spark)
        return spark.sparkContext.broadcast(self)

    def encode(self, texts: pa.Array) -> Ragged:
        chunks, text_offsets = split_chunks(Ragged.from_binary(texts), self._special)
        chunks = chunks.to_binary().dictionary_encode()
        special_idx = (
            pc.index_in(chunks.dictionary, pa.array(list(self._special), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        words, chunk_offsets = split_words(
            self._normalized(chunks.dictionary), keep_white_space=not self._word_end
        )
        chunk_tokens = self._encode_words(words).joined(chunk_offsets)
        lookup_table = Ragged.of_sizes(
            np.append(
                np.array(list(self._special.values()), TOKEN_ID_DTYPE),
                chunk_tokens.values,
            ),
            np.append(np.ones(len(self._special), np.int64), chunk_tokens.sizes),
        )
        lookup_idx = np.where(
            special_idx >= 0,
            special_idx,
            len(self._special) + np.arange(len(chunk_tokens)),
        )
        return lookup_table.take(lookup_idx[chunks.indices.to_numpy()]).joined(
            text_offsets
        )

    def decode(self, ids: Ragged) -> pa.Array:
        binary = (
            self._spellings.take(np.minimum(ids.values, len(self._spellings) - 1))
            .joined(ids.offsets)
            .to_binary()
        )
        return pa.array(
            [text_bytes.decode(errors="replace") for text_bytes in binary.to_pylist()],
            pa.string(),
        )

    def _normalized(self, chunks: pa.Array) -> Ragged:
        if self._word_end:
            chunks = chunks.cast(pa.string())
            is_non_ascii = pc.invert(pc.string_is_ascii(chunks))
            normalize = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            ).normalize_str
            normalized = pa.array(
                list(map(normalize, chunks.filter(is_non_ascii).to_pylist())),
                pa.string(),
            )
            chunks = pc.replace_with_mask(
                pc.ascii_lower(chunks), is_non_ascii, normalized
            )
        return Ragged.from_binary(chunks)

    def _encode_words(self, words: Ragged) -> Ragged:
        dict_encoded = words.to_binary().dictionary_encode()
        distinct_words = Ragged.from_binary(dict_encoded.dictionary)
        symbols = self._inner_bytes[distinct_words.values]
        last_positions = distinct_words.offsets[1:] - 1
        symbols[last_positions] = self._last_bytes[
            distinct_words.values[last_positions]
        ]
        return self.merges.apply(Ragged(symbols, distinct_words.offsets)).take(
            dict_encoded.indices.to_numpy()
        )


def encode_texts(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding the token ``ids`` and their count ``n_tokens``.

    No special tokens are added, but those that appear literally in the text are recognised. Null text is treated as
    empty and yields no ids. Rows are encoded independently, so document ids, duplicate rows and other columns
    do not affect the result.
    """
    broadcast_tokenizer = tokenizer.broadcast(docs_df.sparkSession)

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts).to_binary()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each downstream use of the ids.
    encoded_df = docs_df.withColumn(
        "ids", encode.asNondeterministic()(make_valid_utf8("text"))
    )
    return encoded_df.withColumn(
        "n_tokens", expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}")
    )


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the token ``ids`` of each row into a ``decoded`` text column, keeping special tokens.

    Null ids decode to an empty string and unknown ids are skipped. Invalid UTF-8 becomes U+FFFD, and an
    end-of-word suffix becomes a space.
    """
    broadcast_tokenizer = tokenizer.broadcast(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(Ragged.from_binary(ids, TOKEN_ID_DTYPE))

    return df.withColumn("decoded", decode("ids"))


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if that is visible, otherwise to the next unused code point from U+0100."""
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(256)
    ]


def _is_supported_tokenizer(config: dict) -> bool:
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model.get("end_of_word_suffix"):
        steps_supported = (normalizer or {}).get(
            "normalizers"
        ) == _WORD_END_NORMALIZERS and splits == [_WORD_END_SPLIT]
    else:
        steps_supported = normalizer is None and not splits
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        steps_supported
        and (model["type"], last_step.get("type")) == ("BPE", "ByteLevel")
        and (last_step["add_prefix_space"], last_step.get("use_regex", True))
        == (False, not splits)
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
