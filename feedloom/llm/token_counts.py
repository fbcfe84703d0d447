"""Compute exact token counts, skipping BPE merges for words known to be a single token."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.vocabulary import Vocabulary, vocabulary_loader
from feedloom.llm.words import WordProcessor, map_words

# A pre-token's contribution to `n_tokens` and `n_whole_tokens`, packed as two int32 values.
_COUNTS_FORMAT = "<2i"
_WHOLE_TOKEN_COUNTS = struct.pack(_COUNTS_FORMAT, 1, 1)


def find_whole_tokens(vocabulary: Vocabulary) -> frozenset[bytes]:
    """Return the vocabulary strings that encode to a single token on their own.

    Vocabulary membership is not sufficient, because the merge order may produce a different
    segmentation. Each string is therefore encoded once to check.
    """
    strings = vocabulary.strings()
    encoded = zip(strings, vocabulary.encode(strings))
    return frozenset(word for word, ids in encoded if len(ids) == 1)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens` and `n_whole_tokens` (the number of tokens counted without merging).

    The count matches the tokenizer library's count for the full text, without added special
    tokens. A pre-token returned by `find_whole_tokens` counts as one. Only the rest go through BPE
    merges, once per distinct pre-token in each batch.

    Null and empty texts have zero tokens. Texts are never truncated, duplicate rows are each
    counted, and empty input returns no rows. Other columns pass through unchanged, including nulls.
    """
    load_vocabulary = vocabulary_loader(tokenizer_file)
    whole_tokens = find_whole_tokens(load_vocabulary())

    def make_processor() -> WordProcessor:
        vocabulary = load_vocabulary()

        def pack_counts(pre_tokens: list[bytes]) -> Iterator[bytes]:
            encoded = vocabulary.encode(
                list(filterfalse(whole_tokens.__contains__, pre_tokens))
            )
            for word in pre_tokens:
                yield (
                    _WHOLE_TOKEN_COUNTS
                    if word in whole_tokens
                    else struct.pack(_COUNTS_FORMAT, len(next(encoded)), 0)
                )

        return WordProcessor(vocabulary.cut, pack_counts, "<i4", _sum_counts_per_text)

    return map_words(docs, make_processor, "n_tokens bigint, n_whole_tokens bigint")


def _sum_counts_per_text(
    _: pa.Array, counts: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    prefix_sums = (
        np.append(0, np.cumsum(counts[offset::2], dtype=np.int64)) for offset in (0, 1)
    )
    return [np.diff(prefix_sum[bounds // 2]) for prefix_sum in prefix_sums]
