"""Token counts and pre-tokenization, checked against the reference tokenizer libraries."""

import string
from functools import cache
from itertools import chain

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings, strategies

from feedloom.llm import jobs, words
from feedloom.llm.token_counts import count_tokens, find_whole_tokens
from feedloom.llm.vocabulary import JsonVocabulary, tokenizer_path, vocabulary_loader
from tests.llm.support import (
    make_documents,
    apply_and_assert_passthrough,
    generate_text,
)
from tests.support import collect_dicts, run_sql, values

TOKENIZER_FILES = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENT_STRATEGY = strategies.one_of(
    strategies.sampled_from(
        [" ", " ", "  ", "\n", "▁", ".", ",", "'s", "the", "Été", "<|endoftext|>"]
    ),
    strategies.text(strategies.characters(max_codepoint=0x36F), max_size=4),
    strategies.text(string.punctuation, max_size=3),
    strategies.text(max_size=2),
)


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def vocabulary(name):
    return vocabulary_loader(tokenizer_path(name))()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300)
@given(strategies.lists(FRAGMENT_STRATEGY, max_size=12).map("".join))
def test_pre_tokens_encode_to_same_ids_as_full_text(name, text):
    pre_tokens = (
        vocabulary(name).cut(pa.array([text], pa.binary())).flatten().cast(pa.binary())
    )
    assert list(
        chain(*vocabulary(name).encode(pre_tokens.to_pylist()))
    ) == library_encoder(name)(text)


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges():
    vocab = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocab, merges))
    whole_tokens = find_whole_tokens(JsonVocabulary(tokenizer.to_str().encode()))
    assert whole_tokens == {b"a", b"b", b"c", b"ab", b"bc"}


def test_edge_case_counts_match_reference_tokenizer(spark):
    for row in apply_and_assert_passthrough(
        spark, lambda docs: count_tokens(docs, tokenizer_path(TOKENIZER_FILES[0]))
    ):
        assert row["n_tokens"] == len(
            library_encoder(TOKENIZER_FILES[0])(row["text"] or "")
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_common_words_are_counted_without_bpe_merges(spark, name):
    counts_df = count_tokens(
        make_documents(spark, ["the house of zxqvk"]), tokenizer_path(name)
    )
    expected = len(library_encoder(name)("the house of zxqvk"))
    assert values(counts_df, "n_tokens", "n_whole_tokens") == [(expected, 3)]


def test_counts_are_independent_of_batch_slicing(spark, monkeypatch):
    monkeypatch.setattr(words, "_SHARING_BYTES", 3 << 20)
    texts = [
        generate_text(1, 300) * 700,
        "",
        generate_text(2, 300) * 1500,
        generate_text(3, 5),
        generate_text(4, 300) * 300,
    ]
    counts_df = count_tokens(
        make_documents(spark, texts).coalesce(1), tokenizer_path(TOKENIZER_FILES[0])
    )
    expected = [len(library_encoder(TOKENIZER_FILES[0])(text)) for text in texts]
    assert values(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match=".model or .json"):
        vocabulary_loader("ranks.txt")


def test_job_counts_tokens_for_every_document(spark, sample_dir):
    rows_by_id = {
        row.pop("doc_id"): row
        for row in collect_dicts(jobs.document_token_counts(spark, sample_dir))
    }
    for doc in run_sql(sample_dir, "FROM documents").to_pylist():
        num_tokens = len(library_encoder(TOKENIZER_FILES[0])(doc["text"]))
        row = rows_by_id.pop(doc["doc_id"])
        assert list(row.values())[:3] == [
            len(doc["text"].encode()),
            num_tokens,
            num_tokens > 4096,
        ]
    assert not rows_by_id
