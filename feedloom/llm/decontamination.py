"""Detect benchmark contamination in documents by approximate word-level matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, any match
contains at least one segment unchanged. Only the text around these exact hits is compared with the
item, using Myers' bit-parallel edit distance (1999).
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, octet_length

from feedloom.llm.relational import with_position
from feedloom.llm.texts import decode
from feedloom.llm.words import (
    WORD_PATTERN,
    WordProcessor,
    exact_words,
    map_words,
    rough_words,
)
from feedloom.operators.joins import hint_by_size
from feedloom.storage.workspace import materialise

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)

# Maximum number of leading words in the rolling hash used to look up a segment.
_HASHED_WORDS = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFILTER_BITS = 22


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `distance`, `start`, `end`.

    Texts are compared word by word, ignoring case and punctuation. `distance` is the minimum
    word-level edit distance; `start` and `end` are the code point offsets of the best passage.
    Ties go to the passage that ends first.

    Null and empty texts never match, and long texts are not truncated. Duplicate documents or
    items each produce their own rows, null ids are preserved, and extra columns are ignored.
    The result is empty if either input is empty.

    Args:
        docs: Documents with `doc_id` and `text` columns.
        items: Benchmark items with `item_id` and `text` columns.
        error_rate: Edits allowed per word of an item. The total is rounded down per item.
        min_words: Skip shorter items, such as "yes", which are not evidence of contamination.
        block_bytes: Maximum bytes of item text per task, exceeded by at most one item. Larger
            benchmarks are split into blocks, each requiring one scan of the documents.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select("item_id", col("text").cast("binary")).filter(
        col("text").isNotNull()
    )
    item_bytes = octet_length("text") + 1
    num_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    item_blocks = [items]
    if num_blocks > 1:
        items_with_offsets = materialise(
            with_position(items, ["item_id", "text"], weight=item_bytes), "items"
        )
        block_id = floor(col("position") / block_bytes)
        item_blocks = [
            items_with_offsets.filter(block_id == i) for i in range(num_blocks)
        ]

    def search_block(item_block: DataFrame) -> DataFrame:
        item_texts = [
            (row["item_id"], decode(row["text"])) for row in item_block.collect()
        ]

        def create_processor() -> WordProcessor:
            index = _SegmentIndex(item_texts, error_rate, min_words)
            return WordProcessor(rough_words, index.numbers, "uint32", index.search)

        doc_matches = map_words(
            docs.select("doc_id", "text"), create_processor, _MATCHES_SCHEMA
        )
        return materialise(
            doc_matches.select("doc_id", inline("matches")), "benchmark-matches"
        )

    return reduce(DataFrame.union, map(search_block, item_blocks))


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents whose id appears in `matches`. Rows with a null id are kept."""
    contaminated_ids = hint_by_size(matches.select("doc_id"))
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def find_closest_passage(
    pattern: Sequence[int], text: Iterable[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` in `text`.

    The current column of the distance matrix is stored as bit vectors of its +1 and -1 deltas.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for row, word in enumerate(pattern):
        match_masks[word] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    distance = best_distance = len(pattern)
    best_end = 0
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            if distance < best_distance:
                best_distance, best_end = distance, end
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return best_distance, best_end


class _SegmentIndex:
    """A hash index of item segments. Word ids start at 1; out-of-vocabulary words map to 0."""

    def __init__(
        self, items: list[tuple[int, str]], error_rate: float, min_words: int
    ) -> None:
        self._numbers: dict[str, int] = {}
        self._items: list[tuple[int, list[int], int]] = []
        self._pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self._hashed_lengths: set[int] = set()
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        for item_id, text in items:
            words = map(str.casefold, WORD_PATTERN.findall(text))
            word_ids = [
                self._numbers.setdefault(word, len(self._numbers) + 1) for word in words
            ]
            if len(word_ids) >= max(1, min_words):
                self._add(item_id, word_ids, int(error_rate * len(word_ids)))

    def _add(self, item_id: int, word_ids: list[int], max_edits: int) -> None:
        boundaries = [
            len(word_ids) * i // (max_edits + 1) for i in range(max_edits + 2)
        ]
        for start, end in pairwise(boundaries):
            prefix = word_ids[start:end][:_HASHED_WORDS]
            digest = reduce(
                lambda acc, word_id: (acc + word_id) * _HASH_MULTIPLIER % 2**64,
                prefix,
                0,
            )
            self._pieces[digest].append((len(self._items), start, end))
            self._hashed_lengths.add(len(prefix))
            self._screen[digest >> 64 - _PREFILTER_BITS] = True
        self._items.append((item_id, word_ids, max_edits))

    def numbers(self, raw_tokens: list[bytes]) -> Iterator[bytes]:
        """Yield the packed word ids for each token produced by `rough_words`."""
        vocab = self._numbers
        for words in map(exact_words, raw_tokens):
            yield array(
                "I", [vocab.get(word.casefold(), 0) for word in words]
            ).tobytes()

    def search(
        self, texts: pa.Array, word_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[list]]:
        """Return the benchmark matches in each text."""
        docs = np.split(word_ids, doc_offsets[1:-1])
        candidate_starts: dict[int, dict[int, set[int]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for doc_idx, position, digest in self._hash_hits(word_ids, doc_offsets):
            for item_idx, start, end in self._pieces.get(digest, ()):
                segment = self._items[item_idx][1][start:end]
                if (
                    docs[doc_idx][position : position + len(segment)].tolist()
                    == segment
                ):
                    candidate_starts[doc_idx][item_idx].add(position - start)

        matches: list[list[tuple[int, int, int, int]]] = [[] for _ in docs]
        for doc_idx, starts_by_item in candidate_starts.items():
            verified = (
                self._verify(item_idx, docs[doc_idx], starts_by_item[item_idx])
                for item_idx in sorted(starts_by_item)
            )
            if passages := list(filter(None, verified)):
                spans = [
                    word.span()
                    for word in WORD_PATTERN.finditer(decode(texts[doc_idx].as_py()))
                ]
                matches[doc_idx] = [
                    (item_id, distance, spans[start][0], spans[end - 1][1])
                    for item_id, distance, start, end in passages
                ]
        return (matches,)

    def _hash_hits(
        self, word_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the document index, word position and hash of each n-gram passing the prefilter."""
        word_ids = np.append(word_ids, np.zeros(_HASHED_WORDS, word_ids.dtype))
        positions = np.flatnonzero(word_ids)
        digests = np.zeros(len(positions), np.uint64)
        for length in range(1, max(self._hashed_lengths, default=0) + 1):
            next_ids = word_ids[positions + length - 1]
            in_vocab = next_ids != 0
            positions = positions[in_vocab]
            digests = (digests + next_ids)[in_vocab] * np.uint64(_HASH_MULTIPLIER)
            if length in self._hashed_lengths:
                is_hit = self._screen[digests >> np.uint64(64 - _PREFILTER_BITS)]
                doc_indices = (
                    np.searchsorted(doc_offsets, positions[is_hit], "right") - 1
                )
                local_positions = positions[is_hit] - doc_offsets[doc_indices]
                yield from zip(
                    doc_indices.tolist(),
                    local_positions.tolist(),
                    digests[is_hit].tolist(),
                )

    def _verify(
        self, item_idx: int, doc: np.ndarray, candidate_starts: set[int]
    ) -> tuple[int, int, int, int] | None:
        """Return the item's best match near `candidate_starts`, or None if over the edit limit."""
        item_id, pattern, max_edits = self._items[item_idx]
        windows: list[list[int]] = []
        for start in sorted(candidate_starts):
            low, high = max(0, start - max_edits), start + len(pattern) + max_edits
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        window_matches = (
            (find_closest_passage(pattern, doc[low:high].tolist()), low)
            for low, high in windows
        )
        distance, end = min(
            (distance, low + end) for (distance, end), low in window_matches
        )
        if distance > max_edits:
            return None
        reversed_window = reversed(
            doc[max(0, end - len(pattern) - max_edits) : end].tolist()
        )
        return (
            item_id,
            distance,
            end - find_closest_passage(pattern[::-1], reversed_window)[1],
            end,
        )
