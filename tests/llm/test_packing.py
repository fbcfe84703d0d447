"""Tests for harmonic bin packing: lossless round trips, size class fill and padding overhead."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from feedloom.llm import jobs
from feedloom.llm.packing import (
    SequenceLayout,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from feedloom.llm.vocabulary import tokenizer_path
from tests.llm.support import make_documents, make_edge_case_documents
from tests.support import collect_dicts, make_df, run_sql, values


def encode_token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def validate_and_group_sequences(chunks, capacity):
    """Group chunks by sequence in offset order, asserting that IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert offsets == [chunk["offset"] for chunk in sequence_chunks]
        assert total_length <= capacity
    return sequences


@given(strategies.integers(1, 20_000))
def test_chunking_keeps_padding_within_limit(n_tokens):
    lengths = list(SequenceLayout().piece_lengths(n_tokens))
    assert sum(lengths) == n_tokens
    assert sum(4096 // (4096 // n) - n for n in lengths if n > 128) <= 0.03 * n_tokens
    assert len(list(SequenceLayout(max_padding=1).piece_lengths(n_tokens))) == -(
        -n_tokens // 4096
    )


def test_size_classes_pack_fixed_chunk_counts_regardless_of_row_order(spark):
    lengths = [60] * 3 + [40] * 41 + [34] * 4 + [26] * 31 + [7] * 100
    rows = [
        {"doc_id": doc_id, "start": 0, "length": length}
        for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id bigint, start bigint, length bigint"
    layout = SequenceLayout(100, classes=5)
    packed, packed_reversed = (
        collect_dicts(pack_pieces(make_df(spark, input_rows, schema), layout))
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(map(str, packed)) == sorted(map(str, packed_reversed))

    class_counts = Counter(
        tuple(min(5, 100 // chunk["length"]) for chunk in sequence_chunks)
        for sequence_chunks in validate_and_group_sequences(packed, 100).values()
    )
    assert (class_counts[1,], class_counts[2, 2], class_counts[3, 3, 3]) == (3, 22, 10)
    assert class_counts.total() == 3 + 22 + 10 + 8 + 2


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = make_edge_case_documents(spark)
    layout = SequenceLayout(512, classes=8)
    packed_df = pack_pieces(
        chunk_documents(docs, tokenizer_path(jobs.PACKING_TOKENIZER), 2, layout), layout
    )
    sequences = validate_and_group_sequences(collect_dicts(packed_df), 512)
    input_rows = collect_dicts(docs)
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in input_rows),
            encode_token_ids(row["text"] for row in input_rows),
        )
    )

    coverage = {
        doc_id: np.zeros(len(tokens), int) for doc_id, tokens in tokens_by_doc.items()
    }
    for sequence in collect_dicts(assemble_sequences(packed_df, layout, pad_id=7)):
        packed_tokens = np.frombuffer(sequence["ids"], "<u4")
        assert packed_tokens[sequence["n_tokens"] :].tolist() == [7] * (
            512 - sequence["n_tokens"]
        )
        for chunk in sequences.pop(sequence["sequence_id"]):
            doc_slice = slice(chunk["start"], chunk["start"] + chunk["length"])
            chunk_tokens = packed_tokens[chunk["offset"] :][: chunk["length"]]
            assert (chunk_tokens == tokens_by_doc[chunk["doc_id"]][doc_slice]).all()
            coverage[chunk["doc_id"]][doc_slice] += 1
    doc_counts = Counter(row["doc_id"] for row in input_rows)
    assert all(
        (coverage[doc_id] == count).all() for doc_id, count in doc_counts.items()
    )


def test_empty_input_returns_no_chunks(spark):
    chunks = chunk_documents(
        make_documents(spark, []), tokenizer_path(jobs.PACKING_TOKENIZER), 2
    )
    assert values(pack_pieces(chunks), "sequence_id") == []


def test_layout_requires_size_class_for_small_chunks():
    with pytest.raises(ValueError, match="classes"):
        SequenceLayout(classes=1)


def test_job_packs_every_token_with_low_padding_overhead(spark, sample_dir):
    docs = run_sql(sample_dir, "FROM documents").to_pydict()
    tokens_by_doc = dict(zip(docs["doc_id"], encode_token_ids(docs["text"])))
    chunks = collect_dicts(jobs.packed_pieces(spark, sample_dir))
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        tokens = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(tokens),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            tokens[chunk["start"] :][: chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.98 * 4096 * len(
        validate_and_group_sequences(chunks, 4096)
    )
