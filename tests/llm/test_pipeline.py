"""End-to-end pipeline tests on a corpus that exercises every stage. The credential in it is fake."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedloom.llm.jobs import PACKING_TOKENIZER
from feedloom.llm.vocabulary import tokenizer_path
from feedloom.storage.workspace import materialise
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, values, write_parquet_file

BENCHMARK_TEXT = generate_text(77, 25)
CASES = {
    "null": None,
    "empty": "",
    "no letter": "12345 !!!",
    "original": generate_text(50, 3000),
    "copy": generate_text(50, 3000),
    "near copy": generate_text(50, 3000).upper() + " ta",
    "leak": f"{generate_text(51, 40)}. {BENCHMARK_TEXT.title()}. {generate_text(52, 40)}",
    "secret": f"{generate_text(53, 40)} password: hunter2hunter2 {generate_text(54, 40)}",
    "long": generate_text(55, 30_000),
}
TEXTS = [*CASES.values(), *(generate_text(seed, 60) for seed in range(10))]
DOC_ID_BY_CASE = {name: doc_id for doc_id, name in enumerate(CASES)}


@pytest.fixture
def folder(spark, tmp_path):
    items = [{"item_id": 1, "text": BENCHMARK_TEXT}]
    write_parquet_file(
        tmp_path / "benchmark.parquet", items, "item_id bigint, text string"
    )
    write_parquet_file(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    ids = [*range(len(TEXTS)), DOC_ID_BY_CASE["original"]]
    docs = with_conflicting_columns(
        make_documents(spark, [TEXTS[doc_id] for doc_id in ids], ["xx"] * len(ids), ids)
    )
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(docs)}
    dropped_ids = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialise(stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(
            set(values(docs, "doc_id")) - set(values(filtered_df, "doc_id"))
        )
        docs = filtered_df
    expected = [("null", "empty", "no letter"), ("copy", "near copy"), ("leak",), ()]
    assert dropped_ids == [
        {DOC_ID_BY_CASE[name] for name in names} for names in expected
    ]

    redacted_text = CASES["secret"].replace("hunter2hunter2", "[REDACTED]")
    rows_by_id[DOC_ID_BY_CASE["secret"]] |= {
        "text": redacted_text,
        "n_chars": len(redacted_text),
    }
    output_rows = sorted(collect_dicts(docs), key=lambda row: row["doc_id"])
    assert output_rows == [
        row
        for doc_id, row in rows_by_id.items()
        if doc_id not in set().union(*dropped_ids)
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    chunks = values(pack(spark, docs, folder), "doc_id", "start", "ids")
    packed_tokens = np.frombuffer(
        b"".join(chunk[2] for chunk in chunks), "<u4"
    ).tolist()
    assert packed_tokens == [
        token
        for row in output_rows
        for token in (*tokenizer.encode(row["text"]).ids, 2)
    ]


def test_keeps_bilingual_text_and_drops_text_mixing_all_languages(spark, folder):
    alphabets = ["abc", "def", "ghi", "jkl"]
    texts = [generate_text(1, 400, alphabet) for alphabet in alphabets]
    docs = make_documents(
        spark, [*texts, " ".join(texts[:2]), " ".join(texts)], [*alphabets, None, None]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert values(filtered_df, "doc_id") == [0, 1, 2, 3, 4]


def test_keeps_texts_with_letters_when_corpus_has_no_language_labels(spark, folder):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_edge_case_documents(spark), folder
    )
    assert values(filtered_df, "doc_id") == [None, 4, 4, 5, 7, 8, 9, 10, 11, 12]


def test_empty_corpus_returns_no_chunks(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
