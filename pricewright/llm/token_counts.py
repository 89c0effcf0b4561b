"""Exact token counts for texts of any length, computed by encoding and splicing overlapping chunks.

A tokenizer needs around a hundred bytes of working memory per character, so very large documents cannot be
encoded at once. Splitting at arbitrary offsets would change the tokens at each boundary. Chunks therefore
overlap, and are spliced only at a token boundary that the full text's encoding is guaranteed to share.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.rows import pack_row, unpack_row
from pricewright.llm.tokenizer_files import Encoder, encoder_for
from pricewright.llm.words import text_or_empty

# Pre-tokenizer lookahead is shorter than this many words, so a chunk boundary affects at most this many.
_STABLE_WORDS = 3


class _Chunk(NamedTuple):
    """Encoding of `text[start:end]`. Each token row holds its id, offsets in the full text and a word-start flag."""

    start: int
    end: int
    tokens: np.ndarray

    def word_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and character offsets of the tokens that start a word."""
        indices = np.flatnonzero(self.tokens[:, 3])
        return indices, self.tokens[indices, 1]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `n_tokens` (the full-text count) and `n_chunks`, using the .json or .model file at `tokenizer_path`.

    No special tokens are added, and nothing is truncated or padded. Texts longer than `chunk_chars` are
    encoded in chunks that overlap by `overlap_chars`. If two chunks cannot be aligned, the overlap doubles until
    they can. A tokenizer that does not split words has no splice points, so it ends up encoding the full text.

    Shorter texts form a single chunk and need no offsets. If the tokenizer drops whitespace and encodes each
    word independently, each distinct word in these texts is encoded once and reused within the batch.

    Null and empty texts have 0 tokens. Rows are processed independently in a single scan, without a shuffle.
    The tokenizer file is read on the driver and broadcast.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    encoder_cls = encoder_for(tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    @F.arrow_udf("struct<n_tokens: bigint, n_chunks: bigint>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or encoder_cls(tokenizer_broadcast.value)
            is_long = pc.utf8_length(texts).to_numpy() > chunk_chars
            n_tokens, n_chunks = np.ones((2, len(texts)), np.int64)
            n_tokens[~is_long] = encoder.counts(texts.filter(~is_long))
            for row in np.flatnonzero(is_long):
                n_tokens[row], n_chunks[row] = count_tokens_chunked(
                    encoder, texts[row].as_py(), chunk_chars, overlap_chars
                )
            yield pa.StructArray.from_arrays(
                [n_tokens, n_chunks], ["n_tokens", "n_chunks"]
            )

    packed_df = pack_row(docs, counted=count_tokens_udf(text_or_empty("text")))
    return unpack_row(
        packed_df, n_tokens="counted.n_tokens", n_chunks="counted.n_chunks"
    )


def count_tokens_chunked(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> tuple[int, int]:
    """Return the token count and chunk count of `text`, keeping only two chunks in memory at a time."""
    left = _encode_chunk(encoder, text, 0, chunk_chars)
    n_tokens, n_chunks, start_token = 0, 1, 0
    overlap = overlap_chars
    while left.end < len(text):
        right = _encode_chunk(
            encoder, text, max(left.start, left.end - overlap), left.end + chunk_chars
        )
        if splice_point := _find_splice_point(left, right, start_token, encoder.margin):
            n_tokens = n_tokens + splice_point[0] - start_token
            n_chunks = n_chunks + 1
            left = right
            start_token = splice_point[1]
            overlap = overlap_chars
        else:
            left = _encode_chunk(encoder, text, left.start, left.end + overlap)
            overlap = 2 * overlap
    return n_tokens + len(left.tokens) - start_token, n_chunks


def _find_splice_point(
    left: _Chunk, right: _Chunk, start_token: int, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk from which `right` matches the full text's encoding, or None.

    `left` matches that encoding from `start_token` on, except for its last few words. Words are split left to
    right and encoded independently, so `right` stays aligned once it shares a word start with the full text.
    To verify this, both chunks must also agree on the next few words, at least `margin` characters away from
    chunk boundaries that could split a special token.
    """
    (left_words, left_offsets), (right_words, right_offsets) = (
        left.word_starts(),
        right.word_starts(),
    )
    for offset, left_word, right_word in zip(
        *np.intersect1d(left_offsets, right_offsets, return_indices=True)
    ):
        end_word = left_word + _STABLE_WORDS
        if end_word >= len(left_words) or left_offsets[end_word] > left.end - margin:
            return None
        left_token = left_words[left_word]
        right_token = right_words[right_word]
        expected_tokens = left.tokens[left_token : left_words[end_word]]
        if left_token >= start_token and offset >= right.start + margin:
            if np.array_equal(
                expected_tokens,
                right.tokens[right_token : right_token + len(expected_tokens)],
            ):
                return int(left_token), int(right_token)
    return None


def _encode_chunk(encoder: Encoder, text: str, start: int, end: int) -> _Chunk:
    return _Chunk(
        start,
        min(end, len(text)),
        encoder.tokens(text[start:end]) + [0, start, start, 0],
    )
