"""Language identification using error-correcting output codes.

Each language is assigned a codeword. Each bit partitions the languages into two groups and is predicted by a naive
Bayes classifier over hashed byte n-grams. Decoding selects the codeword with the lowest loss, weighting each bit by
its accuracy on that language's training texts (Escalera, Pujol and Radeva, "On the decoding process
in ternary error-correcting output codes", 2010). Prediction is a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from airstrata.llm.corpus import text_bytes
from airstrata.llm.runtime import prepare_session, workspace

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 2000
MIN_ODDS = 1.1
MAX_LANGUAGES = 500

_FEATURE_BITS = 16
_NGRAM_MASKS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 14
_SMOOTHING_WEIGHT = 0.05
_MAX_EXHAUSTIVE_LANGUAGES = 6

# Lowercase ASCII letters and map all other ASCII to a space; non-ASCII bytes are unchanged.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``code`` and ``reliability`` have shape (languages, bits), ``weights`` (features, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: bytes) -> np.ndarray:
        """Return each bit's log odds, divided by sqrt(n-gram count) because the n-grams are highly correlated."""
        log_odds = sum(
            np.ones(len(chunk), np.float32) @ self.weights.take(chunk, axis=0)
            for chunk in _extract_features(text)
        )
        return log_odds / np.sqrt(len(_NGRAM_MASKS) * (len(text) + 1.0))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of margins to language probabilities using each codeword's weighted logistic loss."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame, sample_per_language: int = SAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Train on ``text`` and ``lang``, hash-sampling at most ``sample_per_language`` distinct texts per language.

    Rows with no label or no letters are ignored. If no rows remain, the model has no languages. The model is
    broadcast and grows with the number of labels, so more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    with workspace(labelled_df.sparkSession) as save:
        sample_df = save(_sample_per_language(labelled_df, sample_per_language))
        feature_counts = sample_df.mapInArrow(
            _count_features, "lang string, feature long, occurrences long"
        )
        feature_counts = (
            feature_counts.groupBy("lang", "feature")
            .agg(F.sum("occurrences").alias("occurrences"))
            .toArrow()
        )
        languages, language_indices = np.unique(
            feature_counts["lang"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
        counts[language_indices, feature_counts["feature"].to_numpy()] = feature_counts[
            "occurrences"
        ].to_numpy()
        probs = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
            axis=1, keepdims=True
        ) + _SMOOTHING_WEIGHT / counts.shape[1]
        code = build_codewords(len(languages))
        pos_probs, neg_probs = (
            probs.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
        )
        model = LanguageModel(
            tuple(languages),
            code,
            np.log(pos_probs / neg_probs).astype(np.float32),
            np.ones(code.shape),
        )
        return (
            replace(model, reliability=_estimate_bit_reliability(sample_df, model))
            if code.size
            else model
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_odds: float = MIN_ODDS
) -> DataFrame:
    """Return ``docs`` with ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Each row is classified independently, using only its full ``text``. A prediction is ambiguous if the top language
    is less than ``min_odds`` times as likely as the runner-up; ties are broken alphabetically. Null texts and texts
    with no letters get ``und`` with score 0, as does every text if the model has no languages.
    """
    prediction = _predict_language(docs, model, min_odds)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_odds: float = MIN_ODDS
) -> DataFrame:
    """Filter out texts that have no letters or are ambiguous. A model with no languages flags none as ambiguous."""
    return docs.filter(
        _has_letter() & ~_predict_language(docs, model, min_odds)["ambiguous"]
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best-separated random one."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None], ceil(10 * log2(num_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_features(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashed 1- to 4-grams at every position, in chunks of bounded size."""
    padded = b" " + text.translate(_BYTE_NORMALIZATION_TABLE) + b"   "
    four_grams = np.ndarray(len(text) + 1, "<u4", padded, strides=(1,))
    for start in range(0, len(four_grams), _CHUNK_BYTES):
        ngrams = four_grams[start : start + _CHUNK_BYTES].copy() & _NGRAM_MASKS[:, None]
        yield (ngrams * _FIBONACCI_MULTIPLIER >> 32 - _FEATURE_BITS).ravel()


def _sample_per_language(labelled_df: DataFrame, max_samples: int) -> DataFrame:
    """Sample texts by hash, prefiltering to about twice the limit so that ranking never shuffles a whole language."""
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter())
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    hashed_df = valid_df.select(
        col("lang").cast("string"),
        uniform_hash.alias("draw"),
        text_bytes().alias("text"),
    )
    rates = hashed_df.groupBy("lang").agg(
        (2 * max_samples / approx_count_distinct("draw")).alias("rate")
    )
    rates = rates.limit(MAX_LANGUAGES + 1).toArrow()
    if len(rates) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} distinct labels")
    rates = broadcast(labelled_df.sparkSession.createDataFrame(rates))
    sampled_df = (
        hashed_df.join(rates, "lang").filter(col("draw") <= col("rate")).distinct()
    )
    ranked_df = sampled_df.withColumn(
        "number", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked_df.filter(col("number") <= max_samples).select("lang", "text")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for chunk in _extract_features(text):
                np.add.at(counts[language], chunk, 1)
    for language, occurrences in counts.items():
        feature_ids = np.flatnonzero(occurrences)
        columns = [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            occurrences[feature_ids],
        ]
        yield pa.record_batch(columns, ["lang", "feature", "occurrences"])


def _estimate_bit_reliability(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy on each language's texts, smoothed and scaled to a mean of 1 per language."""
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<boolean>")
    def predict_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.margins(text) > 0 for text in texts.to_pylist()],
            pa.list_(pa.bool_()),
        )

    bit_counts_df = (
        sample_df.select("lang", posexplode(predict_bits("text")))
        .groupBy("lang", "pos", "col")
        .count()
    )
    correct_counts = np.ones(model.code.shape)
    for language, bit, is_set, num_texts in bit_counts_df.collect():
        language_index = model.languages.index(language)
        correct_counts[language_index, bit] += num_texts * (
            is_set == (model.code[language_index, bit] > 0)
        )
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)


def _predict_language(docs: DataFrame, model: LanguageModel, min_odds: float) -> Column:
    prepare_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        # Column 0 is the undetermined label, which argmax selects when every language has zero probability.
        probs = np.zeros((len(texts), len(local_model.languages) + 2))
        if local_model.languages and texts.null_count < len(texts):
            margins = np.array(
                [local_model.margins(text) for text in texts.drop_null().to_pylist()]
            )
            probs[texts.is_valid().to_numpy(zero_copy_only=False), 1:-1] = (
                local_model.decode(margins)
            )
        runner_up, best = np.sort(probs, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, *local_model.languages]).take(
            probs.argmax(axis=1)
        )
        ambiguous = best < min_odds * runner_up
        return pa.StructArray.from_arrays(
            [labels, best, ambiguous], ["lang_pred", "score", "ambiguous"]
        )

    return predict(when(_has_letter(), text_bytes()))
