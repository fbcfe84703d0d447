"""Pack documents into training sequences using harmonic bin packing.

A piece longer than 1/(k+1) and at most 1/k of a sequence belongs to size class k, and a sequence
of that class holds exactly k pieces. A piece's placement therefore follows from its position
within its class, so workers need no coordination.

    pieces = chunk_documents(docs, "tokenizer.json", end_id=2)
    sequences = assemble_sequences(pack_pieces(pieces))
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    when,
)

from feedloom.llm.relational import nested_literal, with_position
from feedloom.llm.vocabulary import vocabulary_loader
from feedloom.llm.words import WordProcessor, map_words
from feedloom.storage.workspace import materialise

ID_BYTES = 4

_PIECES_SCHEMA = "pieces array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = "_piece bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class SequenceLayout:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        classes: Number of size classes. The last class also includes all smaller pieces, and
            fills its sequences by token count rather than piece count.
        max_padding: Maximum padding a document may cause, as a fraction of its tokens, before it
            is split further. At 1, only documents longer than a sequence are split.
    """

    capacity: int = 4096
    classes: int = 32
    max_padding: float = 0.03

    def __post_init__(self) -> None:
        if not 2 <= self.classes <= self.capacity:
            raise ValueError("classes must lie between 2 and the capacity")

    def piece_lengths(self, num_tokens: int) -> Iterator[int]:
        """Yield piece lengths, splitting at 1/(k+1) when a 1/k slot would need too much padding."""
        num_full, remaining = divmod(num_tokens, self.capacity)
        yield from [self.capacity] * num_full
        while remaining:
            num_slots = self.capacity // remaining
            padding = self.capacity // num_slots - remaining
            fits = num_slots >= self.classes or padding <= self.max_padding * num_tokens
            length = remaining if fits else self.capacity // (num_slots + 1)
            yield length
            remaining -= length


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: SequenceLayout = SequenceLayout(),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces that fit the size classes.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers).

    Null or empty text yields only `end_id`, and long text yields multiple pieces. Duplicate rows
    and rows with a null id are processed like any other. Extra columns are ignored.
    """
    load_vocabulary = vocabulary_loader(tokenizer_file)

    def chunk_ids(ids: np.ndarray) -> list[tuple[int, int, int, bytes]]:
        lengths = list(layout.piece_lengths(len(ids)))
        return [
            (start, length, len(ids), ids[start : start + length].tobytes())
            for start, length in zip(accumulate(lengths, initial=0), lengths)
        ]

    def chunk_batch(_: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> tuple[list]:
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        return (
            list(
                map(
                    chunk_ids,
                    np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]),
                )
            ),
        )

    def create_processor() -> WordProcessor:
        vocabulary = load_vocabulary()
        return WordProcessor(
            vocabulary.cut,
            lambda words: map(_ids_to_bytes, vocabulary.encode(words)),
            "<u4",
            chunk_batch,
        )

    chunked = map_words(docs.select("doc_id", "text"), create_processor, _PIECES_SCHEMA)
    return chunked.select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame, layout: SequenceLayout = SequenceLayout()
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, both contiguous from 0.

    Lengths must be between 1 and the capacity. Placement depends only on `doc_id`, `start` and
    `length`, not on row order; other columns are shuffled once. Ties in length are broken by a hash
    of the id, and duplicate pieces are placed separately. Empty input returns no rows.

    Each size class leaves at most one partially filled sequence. These leftover pieces, at most
    `classes` sequences' worth, are packed together using first-fit decreasing.
    """
    indexed = pieces.withColumn("_piece", monotonically_increasing_id())
    materialised = materialise(indexed.drop("sequence_id", "offset"), "pieces")

    # Each sequence covers `step` units of its class's weight: pieces, or tokens in the last class,
    # whose step reserves room for a piece that crosses the boundary.
    steps = [
        *range(1, layout.classes),
        layout.capacity - layout.capacity // layout.classes + 1,
    ]
    size_class = least(floor(layout.capacity / col("length")), lit(layout.classes))
    weight = when(col("class") == layout.classes, col("length")).otherwise(1)
    key_cols = ["doc_id", "start", "length", "_piece"]
    classified = materialised.select(*key_cols, size_class.cast("int").alias("class"))

    class_totals = dict(classified.groupBy("class").agg(F.sum(weight)).collect())
    full_counts = [
        class_totals.get(class_id, 0) // step for class_id, step in enumerate(steps, 1)
    ]
    class_offsets = list(accumulate(full_counts, initial=0))
    step, class_start, class_end = (
        element_at(nested_literal(values, "array<bigint>"), col("class"))
        for values in (steps, class_offsets, class_offsets[1:])
    )
    binned = with_position(
        classified, key_cols, by=["class"], weight=weight
    ).withColumn("sequence_id", class_start + floor(col("position") / step))

    sequence_window = Window.partitionBy("sequence_id").orderBy("position")
    offset = F.sum("length").over(sequence_window) - col("length")
    in_full_sequence = col("sequence_id") < class_end
    full_placements = binned.where(in_full_sequence).select(
        "_piece", "sequence_id", offset.alias("offset")
    )
    leftover_placements = (
        binned.where(~in_full_sequence)
        .groupBy()
        .applyInPandas(
            lambda pdf: _first_fit(pdf, layout.capacity, class_offsets[-1]),
            _PLACEMENT_SCHEMA,
        )
    )
    return materialised.join(
        full_placements.unionByName(leftover_placements), "_piece"
    ).drop("_piece")


def assemble_sequences(
    packed: DataFrame, layout: SequenceLayout = SequenceLayout(), pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets`, padded `ids`."""
    parts = array_sort(collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        rpad(ids, layout.capacity * ID_BYTES, lit(_ids_to_bytes([pad_id]))).alias(
            "ids"
        ),
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _first_fit(
    pieces: pd.DataFrame, capacity: int, first_sequence_id: int
) -> pd.DataFrame:
    sorted_pieces = pieces.sort_values(["length", "position"], ascending=False)
    bin_loads, placements = [0], []
    for piece_id, length in zip(sorted_pieces["_piece"], sorted_pieces["length"]):
        bin_idx = next(
            idx for idx, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((piece_id, first_sequence_id + bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += length
        if bin_loads[-1]:
            bin_loads.append(0)
    return pd.DataFrame(placements, columns=["_piece", "sequence_id", "offset"])
