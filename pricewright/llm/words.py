"""Utilities for splitting text into words on ASCII whitespace, for Spark columns and for arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_into_words(text: Column | str) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one integer per vocabulary entry, over the words of each text."""
        return np.diff(
            np.cumulative_sum(word_values[self.codes], include_initial=True)[
                self.offsets
            ]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into dictionary-encoded words. Texts must be non-null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    offsets = np.cumulative_sum(
        word_lists.value_lengths().fill_null(0).to_numpy(), include_initial=True
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def blocks(texts: pa.Array, n_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `n_bytes` to bound memory usage. Longer texts are not split."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]
        pa.default_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 that mixes every input bit across the output."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
