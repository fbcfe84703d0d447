"""Encode words as numeric values, processing each distinct word only once in Python.

Arrow splits the texts, dictionary-encodes the words and gathers their values in text order, which
avoids creating a Python object per occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedloom.llm.texts import (
    Columns,
    as_list,
    decode,
    release_memory,
    slice_by_bytes,
    map_text_partitions,
)

# A word is a run of letters and digits, or a single character in scripts written without spaces.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

# Bytes of text that share one word dictionary, and bytes of distinct words encoded per batch.
_SHARING_BYTES = 48 << 20
_TRANSLATED_BYTES = 1 << 18


@dataclass(frozen=True)
class WordProcessor:
    """A pipeline that splits texts, encodes their words and computes output columns.

    Attributes:
        cut: Splits each text into a list of words.
        translate: Encodes each word as zero or more values, as the bytes of a `dtype` array.
        dtype: The NumPy dtype of the encoded values.
        judge: Computes the output columns from the texts, their flattened values and the
            per-text offsets into those values.
    """

    cut: Callable[[pa.Array], pa.ListArray]
    translate: Callable[[list[bytes]], Iterable[bytes]]
    dtype: str
    judge: Callable[[pa.Array, np.ndarray, np.ndarray], Columns]

    def results(self, texts: pa.Array) -> Iterator[Columns]:
        """Yield the output columns for each chunk of `texts`."""
        chunks = slice_by_bytes(texts)
        item_size = np.dtype(self.dtype).itemsize
        dictionary, chunk_indices = _dictionary_encode_words(map(self.cut, chunks))
        batches = map(
            self.translate, map(as_list, slice_by_bytes(dictionary, _TRANSLATED_BYTES))
        )
        encoded_words = pa.chunked_array(batches, pa.binary()).combine_chunks()
        release_memory()
        for chunk, (word_indices, text_offsets) in zip(chunks, chunk_indices):
            data, byte_offsets = flatten_binary(encoded_words.take(word_indices))
            yield self.judge(
                chunk, data.view(self.dtype), byte_offsets[text_offsets] // item_size
            )


def map_words(
    docs: DataFrame, start: Callable[[], WordProcessor], schema: str
) -> DataFrame:
    """Add the columns of `schema` to each row. `start` creates the processor once per task."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        processor = start()
        for batch in batches:
            for texts in slice_by_bytes(batch, _SHARING_BYTES):
                yield from processor.results(texts)

    return map_text_partitions(docs, process_partition, schema)


def rough_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split on ASCII whitespace and punctuation. `exact_words` splits further."""
    data, offsets = flatten_binary(texts)
    return at_white_space(
        _build_binary_array(data.tobytes().translate(_NORMALISATION_TABLE), offsets)
    )


def exact_words(rough: bytes) -> list[str]:
    """Return the matches of `WORD_PATTERN` in one token from `rough_words`."""
    return [rough.decode()] if rough.isalnum() else WORD_PATTERN.findall(decode(rough))


def at_white_space(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace. This may produce an empty word at either end of a text."""
    return pc.ascii_split_whitespace(texts.view(pa.string()))


def split_between_bytes(
    texts: pa.Array, is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split between adjacent bytes wherever `is_boundary` is true, preserving every byte."""
    data, text_offsets = flatten_binary(texts)
    start_mask = np.zeros(len(data) + 1, bool)
    start_mask[1:-1] = is_boundary(data[:-1], data[1:])
    start_mask[text_offsets] = True
    split_offsets = np.flatnonzero(start_mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(split_offsets, text_offsets),
        _build_binary_array(data, split_offsets),
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a binary array and its zero-based value offsets."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _dictionary_encode_words(
    chunks: Iterable[pa.ListArray],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a shared word dictionary, plus each chunk's word indices and text offsets.

    Each chunk is dictionary-encoded separately first, so only one split chunk is held in memory.
    """
    chunk_dictionaries = []
    chunk_indices = []
    base_index = 0
    for chunk in chunks:
        encoded = chunk.values.view(pa.binary()).dictionary_encode()
        chunk_dictionaries.append(encoded.dictionary)
        chunk_indices.append(
            (encoded.indices.to_numpy() + base_index, chunk.offsets.to_numpy())
        )
        base_index += len(encoded.dictionary)
    merged = pa.concat_arrays(chunk_dictionaries).dictionary_encode()
    for word_indices, _ in chunk_indices:
        word_indices[:] = merged.indices.to_numpy()[word_indices]
    return merged.dictionary, chunk_indices
