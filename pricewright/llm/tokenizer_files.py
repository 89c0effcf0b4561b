"""Common encoder interface for `tokenizers` files (.json) and SentencePiece files (.model)."""

from __future__ import annotations

import re
from itertools import batched, product
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricewright.llm.words import WHITE_SPACE, blocks, split_words

_BLOCK_BYTES = 32 << 20
_SPACE_MARK = "▁"


class Encoder(Protocol):
    """A tokenizer that does not add special tokens, truncate or pad.

    `margin` is an upper bound on the length of any token that a chunk boundary could split.
    """

    margin: int

    def __init__(self, tokenizer_bytes: bytes): ...

    def tokens(self, text: str) -> np.ndarray:
        """Return one row per token: its id, start and end character offsets, and a word-start flag."""

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null and short enough to encode at once."""


class JsonEncoder:
    """Encoder for a `tokenizers` file. The pre-tokenizer determines word boundaries."""

    def __init__(self, tokenizer_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.margin = max(map(len, added_tokens), default=1)
        self._by_word = self._encodes_words_alone(added_tokens)

    def tokens(self, text: str) -> np.ndarray:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        is_word_start = np.diff(np.array(encoding.word_ids, np.int64), prepend=-1) != 0
        return _token_rows(encoding.ids, encoding.offsets, is_word_start)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. If whitespace is only a delimiter, encode each distinct word once per block."""
        if not self._by_word:
            return np.array([len(self._ids(text.as_py())) for text in texts], np.int64)
        counts = []
        for words in map(split_words, blocks(texts, _BLOCK_BYTES)):
            tokens_per_word = [np.zeros(0, np.int64)]
            for batch in batched(words.vocabulary.to_numpy(zero_copy_only=False), 128):
                encoding = self._tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                tokens_per_word.append(
                    np.bincount(
                        np.array(encoding.word_ids, np.int64), minlength=len(batch)
                    )
                )
            counts.append(words.sums(np.concatenate(tokens_per_word)))
        return np.concatenate(counts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _words(self, text: str) -> list[str]:
        return [
            word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encodes_words_alone(self, added_tokens: list[str]) -> bool:
        """Check whether whitespace is only a delimiter, testing each kind between samples of each character class."""
        if self._tokenizer.pre_tokenizer is None or any(
            space in token for token in added_tokens for space in WHITE_SPACE
        ):
            return False
        samples = [
            "",
            "of",
            "The",
            "19",
            "!",
            "'s",
            "\N{COMBINING ACUTE ACCENT}",
            "Σ",
            "語",
            *added_tokens[:1],
        ]
        return all(
            encode(before + space + after) == encode(before) + encode(after)
            for encode, before, space, after in product(
                [self._words, self._ids], samples, [*WHITE_SPACE, "  "], samples
            )
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece model. A run of spaces starts a word, provided no piece spans such a boundary."""

    def __init__(self, tokenizer_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=tokenizer_bytes)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.margin = max(map(len, pieces))
        has_word_boundaries = not any(
            re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces
        )
        self._starts_blank = np.array(
            [has_word_boundaries and piece.startswith(_SPACE_MARK) for piece in pieces]
        )
        self._ends_blank = np.array([piece.endswith(_SPACE_MARK) for piece in pieces])

    def tokens(self, text: str) -> np.ndarray:
        encoding = self._model.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        is_word_start = self._starts_blank[ids]
        is_word_start[1:] &= ~self._ends_blank[ids[:-1]]
        return _token_rows(encoding["ids"], encoding["offsets"], is_word_start)

    def counts(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._model.encode(text.as_py())) for text in texts], np.int64
        )


def encoder_for(path: str) -> type[Encoder]:
    """Return the encoder class for the file's extension. Raise ValueError unless it is .json or .model."""
    match Path(path).suffix:
        case ".json":
            return JsonEncoder
        case ".model":
            return SentencePieceEncoder
    raise ValueError(f"A tokenizer file must end in .json or .model, unlike {path}")


def _token_rows(
    ids: list[int], offsets: list[tuple[int, int]], is_word_start: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.array(ids, np.int64),
            np.array(offsets, np.int64).reshape(-1, 2),
            is_word_start,
        ]
    )
