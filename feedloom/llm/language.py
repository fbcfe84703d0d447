"""Language identification with a byte-level RNN that needs no tokenizer or vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from feedloom.llm.descent import optimise_with_adam
from feedloom.llm.gru import PADDING, ByteGRU
from feedloom.llm.relational import sample_per_label
from feedloom.llm.texts import decode, map_text_batches

UNDETERMINED = "und"

# Enough windows for efficient matrix multiplication, but few enough to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier over `window`-byte windows. `network` is None if `languages` is empty."""

    languages: tuple[str, ...]
    network: ByteGRU | None
    window: int

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its mean per-byte probability."""
        if self.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        symbols, offsets = _concat_bytes(texts)
        num_windows = -(-np.diff(offsets) // self.window)
        text_idx = np.repeat(np.arange(len(texts)), num_windows)
        window_idx = (
            np.arange(len(text_idx)) - (np.cumsum(num_windows) - num_windows)[text_idx]
        )
        starts = offsets[text_idx] + window_idx * self.window
        ends = offsets[text_idx + 1]

        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(symbols, starts[batch], ends[batch], self.window)
            np.add.at(
                prob_sums,
                text_idx[batch],
                self.network.probabilities(windows).sum(axis=0).T,
            )

        has_letter = np.array([_has_letter(text) for text in texts])
        labels = np.where(
            has_letter, np.array(self.languages)[prob_sums.argmax(axis=1)], UNDETERMINED
        )
        scores = has_letter * prob_sums.max(axis=1) / np.maximum(1, np.diff(offsets))
        return labels.tolist(), scores.clip(0, 1).round(5)


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8000,
    example_bytes: int = 1024,
    max_languages: int = 256,
    hidden_size: int = 8,
    window: int = 64,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample of the rows whose `lang` is known and whose text has a letter.

    Sampling depends only on the ids, so the model is independent of row order and partitioning.
    If no rows qualify, the returned model has no languages.

    Args:
        docs: DataFrame with `doc_id`, `text` and `lang` columns.
        max_examples: Maximum number of training documents, split evenly across languages.
        example_bytes: Maximum excerpt size per document, taken from anywhere in its text.
        max_languages: Maximum number of languages, keeping the most frequent.
        hidden_size: Hidden state size per direction. Increase it and `steps` for many languages.
        window: Number of bytes the network reads before its hidden state is reset.
        steps: Number of gradient updates.
        seed: Random seed for weight initialisation and batch sampling.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label")).filter(
        col("label") != UNDETERMINED
    )
    label_counts = labelled.groupBy("label").count().orderBy(desc("count"), "label")
    top_counts = dict(label_counts.limit(max_languages).collect())

    num_starts = greatest(octet_length("text") - example_bytes + 1, lit(1))
    start = pmod(xxhash64("doc_id"), num_starts).cast("int") + 1
    excerpt = substring(col("text").cast("binary"), start, example_bytes).alias(
        "excerpt"
    )
    excerpts = labelled.filter(col("text") != "").select("doc_id", "label", excerpt)
    sample = sample_per_label(
        excerpts, top_counts, max(1, max_examples // max(1, len(top_counts)))
    )
    examples = sorted(
        (label, bytes(text)) for _, label, text in sample.collect() if _has_letter(text)
    )
    if not examples:
        return LanguageModel((), None, window)

    languages, label_starts, example_counts = np.unique(
        [label for label, _ in examples], return_index=True, return_counts=True
    )
    symbols, offsets = _concat_bytes([text for _, text in examples])
    rng = np.random.default_rng(seed)
    network = ByteGRU.untrained(hidden_size, len(languages), rng)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        example_idx = label_starts[labels] + rng.integers(example_counts[labels])
        text_starts = offsets[example_idx]
        text_ends = offsets[example_idx + 1]
        starts = text_starts + rng.integers(
            np.maximum(1, text_ends - text_starts - window // 4)
        )
        return network.gradients(
            _extract_windows(symbols, starts, text_ends, window), labels
        )

    optimise_with_adam(network.weights, compute_gradients, steps, _LEARNING_RATE)
    return LanguageModel(tuple(languages.tolist()), network, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), based only on the `text` column.

    The network classifies every byte, one window at a time, without truncation. A language's score
    is its mean probability over all bytes. Ties go to the language name that sorts first.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has
    no languages. Duplicate rows are labelled independently, and empty input returns no rows. Other
    columns pass through unchanged, including nulls.
    """
    return map_text_batches(
        docs, lambda: model.predict, "lang_pred string, score double"
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, decode(text)))


def _concat_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one flat byte array, plus the offsets of their boundaries."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _extract_windows(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of `length` bytes per start offset, padded past the end of its text."""
    positions = np.arange(length)[:, None] + starts
    return np.where(
        positions < ends, symbols.take(positions, mode="clip"), np.int16(PADDING)
    )
