"""Adapters for public tokenizers that split text into independently encodable pre-tokens."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from feedloom.llm.texts import decode
from feedloom.llm.words import at_white_space, split_between_bytes

_SPACE = ord(" ")

# Latin letters, and the punctuation that may follow a Latin word.
_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_PUNCTUATION = string.punctuation.replace("'", "")

# Sample texts used to detect whether tokenization depends on context across whitespace.
_PROBE_TEXTS = (
    " ",
    " a  b ",
    "Straße, Été.!) ØY " + " ".join(f"word{mark}" for mark in _PUNCTUATION),
    "It's 12 3.\n\n\tEnd\r\nof\vit\f",
    "e \N{COMBINING ACUTE ACCENT} \N{LATIN SMALL LIGATURE FI} \N{NO-BREAK SPACE} x  ",
)


class Vocabulary(Protocol):
    """A tokenizer whose ids for a text are the concatenated ids of its pre-tokens."""

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens at boundaries that no token spans."""

    def encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token, without adding special tokens."""

    def strings(self) -> list[bytes]:
        """Return the vocabulary entries in pre-token form."""


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_loader(path: str) -> Callable[[], Vocabulary]:
    """Return a loader that embeds a `.model` or `.json` file, so executors need no local copy."""
    classes_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    file = Path(path)
    if file.suffix not in classes_by_suffix:
        raise ValueError(f"a tokenizer file ends in .model or .json, unlike {path}")
    return partial(classes_by_suffix[file.suffix], file.read_bytes())


class SentencePieceVocabulary:
    """A vocabulary backed by a SentencePiece model.

    Text is split before each space that follows a non-space character, provided that no piece has
    a space in that position. The model prepends a space to every input, so the first pre-token
    gets one too, and each pre-token's leading space is stripped before encoding.
    """

    _MARK = "▁"

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._lone_space = [self._model.piece_to_id(self._MARK)]
        preserves_text = all(
            self._model.normalize(probe) == f" {probe}".replace(" ", self._MARK)
            for probe in _PROBE_TEXTS
        )
        has_cross_word_pieces = any(
            self._MARK in piece.lstrip(self._MARK) for piece in self._pieces
        )
        self._cuts = preserves_text and not has_cross_word_pieces

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens at boundaries that no token spans."""
        normalised = (
            pc.replace_substring(texts, self._MARK, " ") if self._cuts else texts
        )
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(normalised, 0, 0, " ")
        )
        if not self._cuts:
            return _no_split(prefixed)
        return split_between_bytes(
            prefixed, lambda left, right: (left != _SPACE) & (right == _SPACE)
        )

    def encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token, without adding special tokens."""
        encoded = self._model.encode([word[1:] for word in pre_tokens], num_threads=1)
        return (
            self._lone_space if word == b" " else ids
            for word, ids in zip(pre_tokens, encoded)
        )

    def strings(self) -> list[bytes]:
        """Return the pieces that start a word."""
        word_start_pieces = (
            piece for piece in self._pieces if piece.startswith(self._MARK)
        )
        return [piece.replace(self._MARK, " ").encode() for piece in word_start_pieces]


class JsonVocabulary:
    """A vocabulary backed by the `tokenizers` library.

    Text is split on whitespace if the tokenizer drops it, before spaces if it attaches them to the
    next word, and otherwise not at all.

    Normalisation and pre-tokenization cost far more than the merge step. As a fast path, the
    normalised form of each Latin letter is precomputed and Latin words go directly to the model.
    Like the split strategy, this is used only if it reproduces the tokenizer's ids on the probes.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._whole = partial(_encode_text, self._tokenizer)
        self._merged = partial(_encode_word, self._tokenizer.model)
        self._ending = lru_cache(1 << 10)(self._whole)
        self._spelling = self._letter_spellings()
        fast_path_pattern = self._plain_words()

        strategies = [(_no_split, None)]
        if len(self._pre_tokens("of the")) == 2:
            strategies[:0] = [
                (at_white_space, fast_path_pattern),
                (at_white_space, None),
                (_split_before_spaces, None),
            ]
        for strategy in strategies:
            self._cut, self._plain = strategy
            if self._keeps_ids():
                break

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens at boundaries that no token spans."""
        return self._cut(texts)

    def encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token, without adding special tokens."""
        for word in map(decode, pre_tokens):
            if match := self._plain and self._plain.fullmatch(word):
                yield self._merged(match[1].translate(self._spelling)) + self._ending(
                    match[2]
                )
            else:
                yield self._whole(word)

    def strings(self) -> list[bytes]:
        """Return the decoded vocabulary entries without their end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        token_ids = range(self._tokenizer.get_vocab_size())
        return [
            self._tokenizer.decode([token_id]).removesuffix(suffix).encode()
            for token_id in token_ids
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normaliser.normalize_str(text) if normaliser else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter that doesn't split a word to the form the model receives."""
        pre_tokens_by_code = {
            ord(letter): self._pre_tokens(f"a{letter}a") for letter in _LETTERS
        }
        return {
            code: words[0][1:-1]
            for code, words in pre_tokens_by_code.items()
            if len(words) == 1
        }

    def _plain_words(self) -> re.Pattern[str] | None:
        """Build a letters-then-punctuation regex, unless a match could contain an added token."""
        letters = "".join(map(chr, self._spelling))
        punctuation = re.escape(_PUNCTUATION)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if not letters or any(
            re.fullmatch(f"[{letters}]*[{punctuation}]*", token)
            for token in added_tokens
        ):
            return None
        return re.compile(f"([{letters}]+)([{punctuation}]*)")

    def _keeps_ids(self) -> bool:
        split_probes = (
            self.cut(pa.array(_PROBE_TEXTS, pa.binary()))
            .cast(pa.list_(pa.binary()))
            .to_pylist()
        )
        return all(
            list(chain.from_iterable(self.encode(words))) == self._whole(probe)
            for probe, words in zip(_PROBE_TEXTS, split_probes)
        )


def _encode_text(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_word(model: tokenizers.models.Model, spelled: str) -> list[int]:
    return [token.id for token in model.tokenize(spelled)]


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split before each space that follows a visible ASCII character."""
    return split_between_bytes(
        texts, lambda left, right: (left > _SPACE) & (left < 127) & (right == _SPACE)
    )


def _no_split(texts: pa.Array) -> pa.ListArray:
    return split_between_bytes(texts, lambda *_: False)
