"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shuffle.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.decontamination import decontaminate
from pricewright.llm.jaccard_join import drop_similar
from pricewright.llm.mixing import sample_mix, explode_copies
from pricewright.llm.quality import assess_quality
from pricewright.llm.queries import N_SHARDS, cycled_weights, read_corpus_table
from pricewright.llm.rows import pack_row, unpack_row
from pricewright.llm.sharding import assign_shards
from pricewright.runtime import get_checkpoint_dir
from pricewright.sources.folders import Folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are too short, are repetitive or lose too much text."""
    return _select_cleaned_documents(assess_quality(pack_row(docs, text="text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster, using a 0.8 Jaccard threshold on five-word shingles."""
    return drop_similar(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _select_cleaned_documents(
        decontaminate(
            pack_row(docs, text="text"), read_corpus_table(spark, sf_dir, "benchmark")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count."""
    sampled_df = sample_mix(
        pack_row(docs, doc_id="doc_id", text="text", source="source"),
        cycled_weights(docs),
    )
    return unpack_row(explode_copies(sampled_df))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `position` in the training order, a `shard` and a `slot`."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage writes a Parquet table that the next one reads.

    Tables are written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    folder = Folder.for_run(
        spark,
        "corpus",
        output_dir or f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}",
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _select_cleaned_documents(assessed_df: DataFrame) -> DataFrame:
    """Return documents flagged `kept` with their cleaned text, updating `n_chars` where the text changed."""
    column_updates = {"text": F.col("clean_text")}
    if "n_chars" in assessed_df.schema["row"].dataType.names:
        column_updates["n_chars"] = F.expr(
            "if(clean_text <=> row.text, row.n_chars, length(clean_text))"
        )
    return unpack_row(assessed_df.filter("kept"), **column_updates)
