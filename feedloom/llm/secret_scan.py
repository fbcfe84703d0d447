"""Detect credentials in text, using only DataFrame functions.

Three regexes match common credential formats. Other long tokens are scored by two character-level
Markov models, one for random strings and one for ordinary identifiers. A token is flagged as a
secret if it is much more likely under the random model.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from feedloom.llm.relational import nested_literal, sample_per_label, with_struct_fields
from feedloom.llm.spans import find_all, let, array_or_empty, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
REDACTED = "[REDACTED]"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# Weight of the character-class prior, in pseudo-counts, when smoothing the bigram counts.
_SMOOTHING = 20


@dataclass(frozen=True)
class MarkovModels:
    """Log2 likelihood ratios (random / ordinary) for each character bigram, in `_ALPHABET` order."""

    pair_bits: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits, which is positive if it looks random."""
        log_ratios = nested_literal(
            [round(bits, 2) for bits in self.pair_bits], "array<double>"
        )
        return aggregate(
            _bigram_ids(token), lit(0.0), lambda acc, idx: acc + log_ratios[idx]
        )


def fit_markov_models(samples: DataFrame) -> MarkovModels:
    """Fit both models from the character bigram counts of `token`, grouped by `is_random`.

    Rows with nulls and characters outside the alphabet are skipped. If either label is missing,
    the models cannot be compared and every token scores zero.
    """
    token = regexp_replace("token", f"[^{_TOKEN_CHARACTERS}]", "")
    label = col("is_random").cast("boolean")
    bigrams = samples.select(label, explode(_bigram_ids(token)).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for is_random, bigram_id, count in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram_id] = count
    if not all(counts.values()):
        return MarkovModels((0.0,) * len(_ALPHABET) ** 2)
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return MarkovModels(
        tuple(math.log2(p_random / p_ordinary) for p_random, p_ordinary in probs)
    )


def samples_from_corpus(
    docs: DataFrame, max_documents: int = 2000, words_per_document: int = 12
) -> DataFrame:
    """Generate synthetic training samples (`token`, `is_random`) from an unlabelled corpus.

    Ordinary identifiers are built from the words of a bounded sample of documents, so the model
    learns the corpus's own languages. Random strings are hash digests in common key encodings.
    """
    words = regexp_extract_all(
        "text", lit(r"(?<![A-Za-z0-9])[A-Za-z][a-z]+(?![A-Za-z0-9])"), 0
    )
    texts = docs.select("doc_id", "text", lit("any").alias("label"))
    sample = sample_per_label(texts, {"any": max(1, docs.count())}, max_documents)
    doc_words = sample.select(
        F.slice(array_distinct(words), 1, words_per_document).alias("words")
    )
    exploded = doc_words.select(posexplode(col("words")).alias("at", "word"), "words")

    word = lower("word")
    next_word = lower(col("words")[(col("at") + 1) % size("words")])
    digits = (crc32(concat(word, next_word)) % 10_000).cast("string")
    ordinary_tokens = (
        word,
        upper(word),
        concat(word, initcap(next_word)),
        concat(initcap(word), initcap(next_word), digits),
        concat_ws("_", word, next_word),
        upper(concat_ws("_", word, next_word)),
        concat_ws("/", word, concat_ws("-", next_word, digits, word)),
        repeat(substring(lit("-_+/"), col("at") % 4 + 1, 1), 3),
    )
    digest = sha2(concat_ws(" ", word, next_word), 256)
    base64 = F.base64(unhex(digest))
    random_tokens = (
        F.left(digest, lit(32)),
        concat_ws("-", *(substring(digest, start, 6) for start in (33, 39, 45))),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(translate(base64, "+/", "")),
    )
    labelled = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for tokens, is_random in ((ordinary_tokens, False), (random_tokens, True))
        for token in tokens
    ]
    return exploded.select(inline(array(*labelled)))


def find_secrets(
    docs: DataFrame,
    models: MarkovModels,
    min_length: int = 16,
    min_bits: float = 20.0,
    min_bits_per_character: float = 0.75,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add `secrets`: an array of spans sorted by `start`, then by `kind` in the order below.

    - `assign`: a value of six or more characters assigned to a password, token or key
    - `access`: an access key id, `AKIA` followed by 16 or more uppercase letters and digits
    - `hex`: 24 or more lowercase hexadecimal digits
    - `random`: a token of at least `min_length` characters whose score meets both bit thresholds

    An `assign` span covers only the value, so redaction preserves the variable name. With
    `whole_assignments` it runs from that name, such as `token`, to the end of the value.

    Spans of different kinds may overlap. Null or empty text has no spans, and long text is never
    truncated. Duplicate rows are scanned independently, and empty input returns no rows. Other
    columns pass through unchanged, including nulls.
    """
    token_pattern = f"(?<![{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]{{{min_length},}}"

    def is_random(token: Column) -> Column:
        threshold = greatest(lit(min_bits), min_bits_per_character * length(token))
        return models.evidence(token) >= threshold

    def find_random_tokens(text: Column) -> Column:
        # Offsets require a second scan, so skip it in the common case where no token is random.
        return let(
            transform(regexp_extract_all(text, lit(token_pattern), 0), is_random),
            lambda random_flags: array_or_empty(
                array_contains(random_flags, True),
                F.filter(
                    find_all(text, token_pattern), lambda _, idx: random_flags[idx]
                ),
            ),
        )

    def scan(text: Column) -> Column:
        spans_by_kind = (
            array_or_empty(
                text.contains("=") | text.contains(":"),
                _find_assignments(text, whole_assignments),
            ),
            array_or_empty(text.contains("AKIA"), find_all(text, _ACCESS_KEY)),
            find_all(text, _HEX),
            find_random_tokens(text),
        )
        ranked = concat(
            *(_with_rank(spans, rank) for rank, spans in enumerate(spans_by_kind))
        )
        return transform(
            sort_array(ranked),
            lambda span: struct(
                lit(list(KINDS))[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    return with_struct_fields(
        docs, struct(let(coalesce("text", lit("")), scan).alias("secrets"))
    )


def redact_secrets(scanned: DataFrame, replacement: str = REDACTED) -> DataFrame:
    """Redact the spans found by `find_secrets` from `text`. Text without secrets is unchanged."""
    redacted = replace_spans(make_valid_utf8("text"), col("secrets"), replacement)
    text = when(size("secrets") > 0, redacted).otherwise(col("text"))
    return scanned.withColumn("text", text)


def _find_assignments(text: Column, whole_assignments: bool) -> Column:
    def value_length(match: Column) -> Column:
        return length(regexp_extract(match["match"], _ASSIGNMENT, 2))

    def to_span(match: Column) -> Column:
        start = (
            match["start"] if whole_assignments else match["end"] - value_length(match)
        )
        return struct(start.alias("start"), match["end"].alias("end"))

    matches = find_all(text, _ASSIGNMENT)
    valid_matches = F.filter(
        matches, lambda match: value_length(match) >= _MIN_ASSIGNED_LENGTH
    )
    return transform(valid_matches, to_span)


def _with_rank(spans: Column, rank: int) -> Column:
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            lit(rank).alias("rank"),
            span["end"].alias("end"),
        ),
    )


def _bigram_ids(token: Column) -> Column:
    """Return the id of each character bigram in the token."""

    def encode_bigrams(codes: Column) -> Column:
        num_bigrams = greatest(size(codes) - 1, lit(0))
        left = F.slice(codes, 1, num_bigrams)
        right = F.slice(codes, 2, num_bigrams)
        return zip_with(
            left, right, lambda first, second: first * len(_ALPHABET) + second
        )

    char_codes = nested_literal(
        [_ALPHABET.find(chr(codepoint)) for codepoint in range(128)], "array<int>"
    )
    return let(
        transform(split(token, ""), lambda char: char_codes[F.ascii(char)]),
        encode_bigrams,
    )


def _transition_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Return P(second | first) for each bigram, smoothing rare ones with character-class counts."""
    bigrams = [(first, second) for first in _ALPHABET for second in _ALPHABET]
    char_totals = Counter()
    class_totals = Counter()
    class_bigram_counts = Counter()
    for bigram_id, count in counts.items():
        first, second = bigrams[bigram_id]
        char_totals[first] += count
        class_totals[_CHAR_TO_CLASS[first]] += count
        class_bigram_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count

    def estimate_prior(source: str, target: str) -> float:
        prob = (class_bigram_counts[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES)
        )
        return prob / len(target)

    return [
        (
            counts.get(bigram_id, 0)
            + _SMOOTHING * estimate_prior(_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second])
        )
        / (char_totals[first] + _SMOOTHING)
        for bigram_id, (first, second) in enumerate(bigrams)
    ]
