"""Edge-case tests for every operator: nulls, long texts, duplicate rows, column name collisions and empty input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricewright.llm import queries
from pricewright.llm.decontamination import decontaminate
from pricewright.llm.extraction import extract_articles
from pricewright.llm.jaccard_join import link_similar
from pricewright.llm.line_dedup import drop_repeated_lines
from pricewright.llm.mixing import sample_mix
from pricewright.llm.quality import assess_quality
from pricewright.llm.rows import with_duplicate_key_totals
from pricewright.llm.scoring import score_documents
from pricewright.llm.sharding import assign_shards
from pricewright.llm.token_counts import count_tokens
from pricewright.llm.urls import fit_reputation, classify_urls
from tests.llm.support import make_edge_case_documents, prose
from tests.support import frame, collect_sorted_rows


def against_one_item(docs):
    return decontaminate(
        docs, frame(docs.sparkSession, "item_id bigint, text string", [(1, prose(1))])
    )


OPERATORS = {
    "n_lines": drop_repeated_lines,
    "copies": lambda docs: sample_mix(docs, queries.cycled_weights(docs)),
    "score": lambda docs: score_documents(docs, F.col("doc_id") == 1, table_bits=12),
    "kept": assess_quality,
    "text": extract_articles,
    "shard": lambda docs: assign_shards(docs, 4),
    "n_tokens": lambda docs: count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    ),
    "verdict": lambda docs: classify_urls(
        docs, fit_reputation(docs.selectExpr("url", "doc_id > 2 AS bad"))
    ),
    "n_hit": against_one_item,
    "n_links": link_similar,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_handles_edge_case_rows_and_preserves_columns(spark, result):
    docs = make_edge_case_documents(spark)
    output_df = OPERATORS[result](docs)
    rows = output_df.collect()
    assert len(rows) == docs.count()
    assert all(row[result] not in (None, "mine") for row in rows)
    assert len({name.lower() for name in output_df.columns}) == len(output_df.columns)
    assert result == "score" or all(
        row["row"] == row["a.b"] == row["hash"] == "mine" for row in rows
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_returns_empty_result_for_empty_input(spark, result):
    output_df = OPERATORS[result](make_edge_case_documents(spark).limit(0))
    assert result in output_df.columns and not output_df.collect()


@pytest.mark.parametrize("n_rows", [100, 5 << 16])
def test_duplicate_key_totals_match_for_hot_and_cold_keys(spark, n_rows):
    df = frame(spark, "id int, key bigint", enumerate([7] * 20 + [8, 8, 9]))
    totals_df = with_duplicate_key_totals(df, "key", {"first": "min(id)"}, n_rows)
    assert sorted(collect_sorted_rows(totals_df)) == [
        *((i, 7, 20, 0) for i in range(20)),
        (20, 8, 2, 20),
        (21, 8, 2, 20),
    ]
