"""Tests for the corpus pipeline end to end, and for each stage on edge-case and empty input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import make_edge_case_documents, prose
from tests.support import frame

QUESTION = prose(500, 15)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write 30 clean documents, one per defect the stages must catch, and a benchmark table; return the directory."""
    texts = [prose(seed, 200) for seed in range(30)]
    texts += ["spam " * 200, texts[0], texts[1].replace(" ", " extra ", 1)]
    texts += [
        f"{prose(40, 200)} {QUESTION}",
        f"Home | News | Contact\n{prose(41, 200)}",
    ]
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    data_dir = tmp_path_factory.mktemp("corpus")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    frame(spark, schema, rows).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, "item_id bigint, text string", [(0, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tables, tmp_path):
    sharded_rows = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    stage_outputs = (
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    cleaned_df, deduped_df, decontaminated_df, mixed_df, _ = stage_outputs
    assert (
        cleaned_df.dtypes
        == deduped_df.dtypes
        == decontaminated_df.dtypes
        == mixed_df.dtypes
    )
    assert cleaned_df.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
    assert {row.doc_id for row in cleaned_df.collect()} == set(range(35)) - {30}
    assert {row.doc_id for row in deduped_df.collect()} == set(range(35)) - {30, 31, 32}
    expected_texts = {seed: prose(seed, 200) for seed in range(30)} | {
        33: f"{prose(40, 200)} .",
        34: prose(41, 200),
    }
    assert dict(decontaminated_df.select("doc_id", "text").collect()) == expected_texts
    assert all(row.n_chars == len(row.text) for row in sharded_rows)
    assert abs(Counter(row.source for row in sharded_rows)["a"] - 32 * 5 / 7) < 2
    assert sorted(row.position for row in sharded_rows) == list(range(mixed_df.count()))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_extra_columns_and_handles_empty_input(
    spark, tables, name, stage
):
    docs = make_edge_case_documents(spark)
    output_df = stage(spark, docs, tables)
    assert name == "sharding" or output_df.dtypes == docs.dtypes
    assert {
        (row["row"], row["Kept"], row["copies"]) for row in output_df.collect()
    } == {("mine",) * 3}
    assert not stage(spark, docs.limit(0), tables).collect()
