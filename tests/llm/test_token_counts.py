"""Tests for chunked token counting against tokenizing each text in a single pass."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricewright.llm import queries
from pricewright.llm.token_counts import count_tokens_chunked, count_tokens
from pricewright.llm.tokenizer_files import encoder_for
from tests.llm.support import collect_by_doc_id, documents, prose
from tests.support import load

PIECES = [
    "the",
    "Zebra",
    "'s",
    "'",
    "ll",
    "2024",
    " ",
    " ",
    "   ",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "!?",
    "é",
    "́",
]
PIECES += [
    "ΟΔΟΣ",
    "İ",
    "日本語",
    "😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "x" * 70,
    "</s>",
    "▁",
    "𐍈",
]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(4)
    random_texts = ("".join(rng.choices(PIECES, k=n)) for n in range(0, 400, 4))
    return ["a" * 3000, " " * 3000 + "end", "7" * 900, prose(1, 2000), *random_texts]


@pytest.fixture(
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def count_tokens_unchunked(path, texts):
    if path.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=path).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(("chunk", "overlap"), [(16, 1), (50, 30), (200, 90)])
def test_chunked_counts_are_exact_regardless_of_overlap(path, chunk, overlap):
    encoder = encoder_for(path)(Path(path).read_bytes())
    texts = make_edge_case_texts()
    assert [
        count_tokens_chunked(encoder, text, chunk, overlap)[0] for text in texts
    ] == count_tokens_unchunked(path, texts)


def test_counts_are_exact_for_short_and_long_texts(spark, path):
    texts = [None, *make_edge_case_texts()]
    counts_df = count_tokens(
        documents(spark, texts), path, chunk_chars=1000, overlap_chars=100
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == count_tokens_unchunked(
        path, texts
    )
    assert collect_by_doc_id(counts_df, "n_chunks")[4] >= 10


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, ["text"]), "vocabulary.txt")


def test_token_counts_query_matches_unchunked_counts(spark, small_tables):
    texts = load(small_tables, "documents").sort_values("doc_id").text.tolist()
    expected = count_tokens_unchunked(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE), texts
    )
    actual = sorted(queries.token_counts(spark, small_tables).collect())
    assert [row[1:4] for row in actual] == [
        (len(t.encode()), n, n > 2048) for t, n in zip(texts, expected)
    ]
