"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query takes a Spark session and the directory and returns one row per document or page. Where the result
can be expressed in plain SQL, `sql/` has an equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

import logging
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.decontamination import decontaminate
from pricewright.llm.extraction import article_without_template, extract_articles
from pricewright.llm.jaccard_join import link_similar
from pricewright.llm.line_dedup import drop_repeated_lines
from pricewright.llm.mixing import sample_mix
from pricewright.llm.quality import assess_quality
from pricewright.llm.scoring import score_documents
from pricewright.llm.sharding import assign_shards
from pricewright.llm.token_counts import count_tokens
from pricewright.llm.urls import UrlRule, fit_reputation, host_of, classify_urls
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import row_numbers
from pricewright.runtime import checkpoint, checkpoint_with_size

log = logging.getLogger(__name__)

N_SHARDS = 24
WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_MARKUP_PATTERN = r"<[^<>]*>|&(?:amp|lt|gt|quot|apos|nbsp|#39|#x27);"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equivalent_sql(name: str) -> str:
    """Return the DuckDB query in `sql/<name>.sql`, which expects views named after the tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Assign `WEIGHT_CYCLE` weights to the sources round-robin, in code point order with nulls last."""
    ranked_sources = row_numbers(
        checkpoint_with_size(docs.select("source").distinct()),
        [],
        [F.asc_nulls_last("source")],
    )
    weight_index = ((F.col("position") - 1) % len(WEIGHT_CYCLE)).cast("int")
    return ranked_sources.select(
        "source", F.get(F.lit(list(WEIGHT_CYCLE)), weight_index).alias("weight")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, either exactly or with a one-word edit."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "clean_text AS text",
        "n_lines",
        "size(removed_lines) AS n_removed",
        "removed_lines",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with at most three repeats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled = sample_mix(docs, cycled_weights(docs))
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus, split by a hash of the id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, F.expr("crc32(binary(string(doc_id))) % 10 = 0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much the line rules remove, and whether it passes the filter."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "lost_share",
        "size(removed_lines) AS n_removed_lines",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "has_template"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, with each document's size and checksum for verification."""
    # Compute the size and checksum first so that Spark can prune the text column before the shuffle.
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "text",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens, and flag documents over the context limit. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), path
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation from labelled content."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    classified = classify_urls(
        pages, fit_reputation(page_labels(pages, docs, labels)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def page_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's `url` and whether its matching document is labelled `bad` (toxic or low quality).

    Pages and documents share no id, so the join key is a hash of the article's letters, with or without its headline.
    A page whose only `article` element matches a document after stripping markup is resolved in SQL. Other pages
    fall back to the decoded text from `extract_articles`. `bad` is null if the page matches no labelled document.
    Logs the number of pages that match no document at all.
    """

    def hash_content(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, r"\P{L}+", "")).alias("content")

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad"))
        .dropna()
    )
    doc_hashes = docs.filter(F.col("text").rlike(r"\p{L}")).select(
        "doc_id", hash_content(F.col("text"))
    )
    label_lookup = (
        doc_hashes.join(doc_labels, "doc_id", "left")
        .groupBy("content")
        .agg(F.bool_or("bad").alias("bad"))
    )
    label_lookup = checkpoint_with_size(label_lookup.withColumn("matched", F.lit(True)))
    article_html = F.substring_index(
        F.substring_index("html", "</article>", 1), "</h1>", -1
    )
    plain_text = F.when(
        F.regexp_count("html", F.lit("</article>")) == 1,
        F.regexp_replace(article_html, _MARKUP_PATTERN, ""),
    )
    # Any remaining HTML entity may encode a letter, so keep its ampersand to prevent a false match.
    content_hash = F.xxhash64(
        F.regexp_replace(plain_text, r"[^\p{L}&]+|&(?![#\w])", "")
    )
    hashed_pages = pages.select(
        "url", "html", host_of("url").alias("host"), content_hash.alias("content")
    )
    results = checkpoint(
        join_lookup(hashed_pages.drop("html"), label_lookup, ["content"])
    )
    fallback_hosts = checkpoint_with_size(
        results.filter("matched IS NULL")
        .selectExpr("host", "true AS unsettled")
        .distinct()
    )
    if fallback_hosts.n_rows:
        # A host's template is inferred from all of its pages, including those already matched.
        hashed_pages = join_lookup(
            join_lookup(hashed_pages, fallback_hosts, ["host"]).filter("unsettled"),
            label_lookup,
            ["content"],
        )
        articles = extract_articles(hashed_pages, after_headline="\n").filter(
            "matched IS NULL"
        )
        # A document repeated across a host's pages looks like its template, so also extract without the template.
        articles = articles.withColumn("alone", article_without_template("html"))
        variants = [
            variant
            for col_name in ("text", "alone")
            for variant in _article_variants(F.col(col_name))
        ]
        page_id = F.monotonically_increasing_id().alias("page")
        candidates = checkpoint(
            articles.select(
                "url",
                "host",
                page_id,
                F.array(*map(hash_content, variants)).alias("contents"),
            )
        )
        candidates = candidates.select(
            "page", "url", "host", F.posexplode("contents").alias("rank", "content")
        )
        matches = join_lookup(candidates, label_lookup, ["content"]).groupBy(
            "page", "url", "host"
        )
        matches = matches.agg(
            F.expr("max_by(bad, if(matched, rank, NULL)) AS bad"),
            F.expr("max(matched) AS matched"),
        )
        results = checkpoint(
            results.filter("matched").drop("content").unionByName(matches.drop("page"))
        )
    n_unmatched, n_pages = results.selectExpr(
        "count_if(matched IS NULL)", "count(1)"
    ).first()
    log.log(
        logging.WARNING if n_unmatched else logging.INFO,
        "%d of %d pages match no document",
        n_unmatched,
        n_pages,
    )
    return results.select("url", "bad")


def _article_variants(article: Column) -> list[Column]:
    """Return the text after the last headline, the text after the first headline, and the full article."""
    return [
        F.substring_index(article, "\n", -1),
        F.regexp_replace(article, r"\A[^\n]*\n", ""),
        article,
    ]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and add a digest of the matching item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    components = link_similar(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")
