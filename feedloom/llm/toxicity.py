"""Tag toxic words with a conditional random field (CRF) and score documents from its marginals."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from feedloom.llm.crf import (
    CrfTagger,
    build_feature_table,
    fit_tagger,
    compute_marginals,
)
from feedloom.llm.descent import optimise_with_adam
from feedloom.llm.relational import sample_per_label
from feedloom.llm.texts import Columns, decode
from feedloom.llm.words import (
    WORD_PATTERN,
    WordProcessor,
    exact_words,
    map_words,
    rough_words,
)

_RESULT_SCHEMA = "score double, spans array<struct<start: bigint, end: bigint>>"

# The CRF trains on passages of this many words: all with a toxic word, and about as many without.
_PASSAGE_WORDS = 8

# Minimum lift in toxic documents and minimum G-test statistic for a word or stem to count as
# discriminative. About one word in 50,000 reaches this significance by chance.
_MIN_LIFT, _MIN_SIGNIFICANCE = 5.0, 18.0

# Smoothing term added to a text's word count, so a single word cannot dominate its toxic fraction.
_PRIOR_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its marginal summary to a score."""

    tagger: CrfTagger
    calibration: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    spans_column: str | None = None,
    max_documents: int = 2000,
    max_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents.

    The CRF needs word-level tags. If annotated spans are given, the words in them are tagged toxic.
    Otherwise, a word is tagged if it or its stem is far more common in toxic documents than others.

    Null labels are skipped, conflicting labels resolve to toxic, and duplicate rows count once.
    If the sample has no toxic words, the model scores every text 0.

    Args:
        docs: Rows of `doc_id` and `text`.
        labels: Rows of `doc_id` and `toxic` (0 or 1).
        spans_column: A column of `labels` with arrays of `start` and `end`, in code points.
        max_documents: The maximum number of training documents per label.
        max_bytes: The maximum bytes of training text per label.
    """
    sample = _sample_labelled_documents(
        docs, labels, spans_column, max_documents, max_bytes
    )
    texts = [decode(row["text"]) for row in sample]
    toxic = np.array([row["label"] for row in sample], bool)
    words = [
        [sys.intern(word.lower()) for word in WORD_PATTERN.findall(text)]
        for text in texts
    ]
    if spans_column:
        tags = [
            _spans_to_tags(text, row["spans"] or ()) for text, row in zip(texts, sample)
        ]
    else:
        toxic_words = _find_discriminative_words(words, toxic)
        lexicons = (toxic_words if is_toxic else () for is_toxic in toxic)
        tags = [
            [word in lexicon for word in doc_words]
            for doc_words, lexicon in zip(words, lexicons)
        ]

    tagger = fit_tagger(_sample_passages(words, tags))
    if not tagger.weights:
        return ToxicityModel(tagger, np.array([-30.0, 0.0, 0.0]))
    odds = np.fromiter(map(cache(tagger.odds), chain.from_iterable(words)), float)
    text_marginals = _compute_text_marginals(
        odds, np.cumsum([0, *map(len, words)]), tagger
    )
    return ToxicityModel(
        tagger, _calibrate(_summarise_marginals(*text_marginals), toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the toxic `spans`, using only the `text` column.

    The score increases with the expected fraction of toxic words and with the highest marginal. A
    span is a run of words that each have a toxic probability strictly above 0.5, given as `start`
    and `end` in code points.

    Null and empty texts have no spans and score the same as a text with no toxic words.
    Forward-backward runs over the full text without truncation. Duplicate rows are each scored, and
    empty input returns no rows. Other columns pass through unchanged, including nulls.
    """

    def compute_odds(pre_tokens: list[bytes]) -> Iterator[bytes]:
        for words in map(exact_words, pre_tokens):
            yield array("d", map(model.tagger.odds, words)).tobytes()

    def score_batch(texts: pa.Array, odds: np.ndarray, bounds: np.ndarray) -> Columns:
        marginals, starts = _compute_text_marginals(odds, bounds, model.tagger)
        scores = _sigmoid(_summarise_marginals(marginals, starts) @ model.calibration)
        return scores.round(6), list(
            map(_tags_to_spans, texts, np.split(marginals > 0.5, starts[1:]))
        )

    return map_words(
        docs,
        lambda: WordProcessor(rough_words, compute_odds, "float64", score_batch),
        _RESULT_SCHEMA,
    )


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    spans_column: str | None,
    max_documents: int,
    max_bytes: int,
) -> list[Row]:
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(col("toxic").cast("boolean")).cast("int").alias("label"),
            F.max(spans_column or lit(0)).alias("spans"),
        )
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    sampled_labels = broadcast(
        sample_per_label(doc_labels, label_counts, max_documents)
    )

    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    n_bytes = octet_length("text")
    labelled = (
        docs.select("doc_id", text)
        .filter(n_bytes <= max_bytes)
        .join(sampled_labels, "doc_id")
    )
    label_window = Window.partitionBy("label").orderBy(
        xxhash64("doc_id"), "doc_id", "text"
    )
    with_running_bytes = labelled.distinct().withColumn(
        "filled", F.sum(n_bytes).over(label_window)
    )
    rows = with_running_bytes.filter(col("filled") <= max_bytes).collect()
    return sorted(rows, key=lambda row: (row["doc_id"], row["text"]))


def _spans_to_tags(text: str, spans: Sequence[Row]) -> list[bool]:
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span["start"] : span["end"]] = True
    return [
        bool(covered[slice(*word.span())].any()) for word in WORD_PATTERN.finditer(text)
    ]


def _find_discriminative_words(docs: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Return the words that are overrepresented in toxic documents, directly or through a stem."""
    word_ids: dict[str, int] = {}
    tokens = np.array(
        [word_ids.setdefault(word, len(word_ids)) for word in chain(*docs)], np.int64
    )
    doc_indices = np.repeat(np.arange(len(docs)), list(map(len, docs)) or 0)

    # Count a word once per document and once per trigram context, so that duplicates and
    # shared passages do not inflate the counts.
    contexts = (np.roll(tokens, 1) * len(word_ids) + np.roll(tokens, -1)) * len(
        word_ids
    ) + tokens
    first_occurrences = np.unique(2 * contexts + toxic[doc_indices], return_index=True)[
        1
    ]
    doc_indices, tokens = np.divmod(
        np.unique((doc_indices * len(word_ids) + tokens)[first_occurrences]),
        len(word_ids),
    )
    in_toxic = toxic[doc_indices]
    if in_toxic.all() or not in_toxic.any():
        return set()
    tokens_by_class = tokens[~in_toxic], tokens[in_toxic]
    word_counts = np.array(
        [
            np.bincount(class_tokens, minlength=len(word_ids))
            for class_tokens in tokens_by_class
        ]
    )
    _, word_indices, feature_indices = build_feature_table(word_ids)
    feature_counts = np.array(
        [np.bincount(feature_indices, counts[word_indices]) for counts in word_counts]
    )

    class_priors = word_counts.sum(axis=1, keepdims=True) / word_counts.sum()
    expected = class_priors * feature_counts.sum(axis=0)
    g_statistic = 2 * (
        feature_counts * np.log(feature_counts.clip(min=1e-9) / expected)
    ).sum(axis=0)
    feature_rates = feature_counts / class_priors
    word_rates = word_counts / class_priors
    is_discriminative = (g_statistic >= _MIN_SIGNIFICANCE) & (
        feature_rates[1] >= _MIN_LIFT * feature_rates[0]
    )
    is_selected = (
        np.bincount(word_indices, is_discriminative[feature_indices]) > 0
    ) & (word_rates[1] > word_rates[0])
    return {word for word, word_id in word_ids.items() if is_selected[word_id]}


def _sample_passages(
    docs: list[list[str]], tags: list[list[bool]]
) -> list[list[tuple[str, bool]]]:
    positives, negatives = [], []
    for words, doc_tags in zip(docs, tags):
        for start in range(0, len(words), _PASSAGE_WORDS):
            passage = slice(start, start + _PASSAGE_WORDS)
            (positives if any(doc_tags[passage]) else negatives).append(
                (words, doc_tags, passage)
            )
    stride = max(1, len(negatives) // max(1, len(positives)))
    sampled = positives + negatives[::stride]
    return [
        list(zip(words[passage], doc_tags[passage]))
        for words, doc_tags, passage in sampled
    ]


def _compute_text_marginals(
    odds: np.ndarray, bounds: np.ndarray, tagger: CrfTagger
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated marginals, with a 0 after each text, and each text's start offset."""
    marginals, _ = compute_marginals(np.insert(odds, bounds[1:], 0), tagger.coupling)
    return marginals, bounds[:-1] + np.arange(len(bounds) - 1)


def _summarise_marginals(marginals: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, sqrt of expected toxic word percentage, max marginal."""
    word_counts = np.diff(starts, append=len(marginals)) - 1
    percentage = 100 * np.add.reduceat(marginals, starts) / (word_counts + _PRIOR_WORDS)
    max_marginal = np.maximum.reduceat(marginals, starts)
    return np.column_stack([np.ones(len(starts)), np.sqrt(percentage), max_marginal])


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty.

    Feature weights are constrained to be non-negative, so toxic words never lower a score.
    """
    weights = np.zeros(features.shape[1])

    def compute_gradients() -> tuple[np.ndarray]:
        weights[1:] = weights[1:].clip(min=0)
        return (features.T @ (_sigmoid(features @ weights) - toxic) + 0.02 * weights,)

    optimise_with_adam((weights,), compute_gradients, steps=1000, rate=0.3)
    return np.array([weights[0], *weights[1:].clip(min=0)])


def _tags_to_spans(text: pa.Scalar, toxic: np.ndarray) -> list[tuple[int, int]]:
    if not toxic.any():
        return []
    word_spans = [word.span() for word in WORD_PATTERN.finditer(decode(text.as_py()))]
    run_bounds = np.flatnonzero(np.diff(toxic, prepend=False)).reshape(-1, 2)
    return [(word_spans[start][0], word_spans[end - 1][1]) for start, end in run_bounds]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
