"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Deduplicate identical texts. Index the prefix of each text's shingles in hash order, and prune texts
   that share too few prefix shingles with other texts to have a match.
2. Sort the remaining texts' shingles in a global order, rarest first. Shingles that occur in exactly the
   same texts always lie on the same trie edge, so they are merged into one weighted token. Sets with the
   same size and tokens differ only in unique shingles and are collapsed into one representative.
3. Group sets into cells by prefix token; similar texts share at least one. Split large cells into blocks,
   and join each pair of blocks in one trie.
4. Each task returns link counts and a spanning forest rather than all pairs. Connected components are
   computed from the forests.

Shingles are compared by 64-bit hashes and texts by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.functions.sql import aliased, fingerprint
from pricewright.llm.components import connected_components
from pricewright.llm.prefix_tree import OrderedSets, similar_sets
from pricewright.llm.rows import pack_row, unpack_row, with_duplicate_key_totals
from pricewright.llm.words import WORD_PATTERN, blocks, splitmix64, split_words
from pricewright.operators.lookup import join_lookup, shuffle_join_lookup
from pricewright.operators.ranking import get_top_n_per_group
from pricewright.runtime import SizedCheckpoint, checkpoint, checkpoint_with_size

_TEXT_HASH_COLUMNS = list(fingerprint("text"))
# Extend the minimum prefix by this fraction of the set size so a single chance match does not pass the filter.
_PREFIX_EXTENSION = Fraction(1, 12)
_BLOCK_TOKENS = 500_000
_MATCHES_SCHEMA = pa.schema(dict.fromkeys(["set_id", "partner", "n_links"], pa.int64()))


def link_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> DataFrame:
    """Add `n_shingles`, `n_links`, `component_id` and `is_first` to every document.

    Each document is a set of distinct shingles of `shingle_words` words, with A-Z lowercased; a shorter text is one
    shingle. Two documents are linked if their Jaccard similarity is at least `threshold`. `n_links` counts the other
    rows linked to a row, including duplicates, and `component_id` is the smallest id in its connected component.
    `is_first` flags that document; ties between different texts with the same id are broken by hash.

    Null texts and texts without words have no shingles or links. Null ids sort last. Duplicate rows link to each
    other and get the same values. Each trie holds about `block_sets` texts regardless of near-duplicate cluster size.
    Counting a cluster's links is quadratic in its distinct texts, with the work distributed across all tasks.
    """
    rows = _with_fingerprints(docs)
    text_links = _link_texts(rows, shingle_words, threshold, block_sets)
    is_root = " AND ".join(
        f"root.{name} <=> {name}" for name in ("doc_id", *_TEXT_HASH_COLUMNS)
    )
    return unpack_row(
        shuffle_join_lookup(rows, text_links, _TEXT_HASH_COLUMNS),
        "n_shingles",
        n_links="if(n_shingles = 0, 0, n_links)",
        component_id="if(n_shingles = 0, doc_id, root.doc_id)",
        is_first=f"n_shingles = 0 OR ({is_root})",
    )


def drop_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> DataFrame:
    """Keep the rows that `link_similar` flags as `is_first`, deduplicated by id and text."""
    rows = _with_fingerprints(docs)
    text_links = _link_texts(rows, shingle_words, threshold, block_sets)
    roots = text_links.where(
        " AND ".join(f"root.{name} = {name}" for name in _TEXT_HASH_COLUMNS)
    )
    roots = roots.selectExpr(
        *_TEXT_HASH_COLUMNS, "xxhash64(root.doc_id) AS id_hash", "true AS is_first"
    )
    # Including the id in the key avoids skew from duplicate texts and lets the window and join share one shuffle.
    join_keys = [*_TEXT_HASH_COLUMNS, "id_hash"]
    deduplicated = get_top_n_per_group(
        rows.selectExpr("row", *_TEXT_HASH_COLUMNS, "xxhash64(doc_id) AS id_hash"),
        join_keys,
        "id_hash",
        1,
    )
    flagged = deduplicated.join(roots.hint("merge"), join_keys, "left")
    has_words = F.col("row.text").rlike(WORD_PATTERN).eqNullSafe(True)
    return unpack_row(flagged.where(F.col("is_first").isNotNull() | ~has_words))


def _with_fingerprints(docs: DataFrame) -> DataFrame:
    return pack_row(
        docs,
        doc_id="doc_id",
        text="coalesce(text, '')",
        **fingerprint("coalesce(text, '')"),
    )


def _link_texts(
    rows: DataFrame, shingle_words: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return `n_shingles`, `n_links` and the component `root` (an id and text hash) for each distinct text."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    text_counts = rows.groupBy(*_TEXT_HASH_COLUMNS).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
    )
    texts = _screen_candidates(rows, shingle_words, min_jaccard).join(
        text_counts, _TEXT_HASH_COLUMNS
    )
    texts = checkpoint(texts.withColumn("set_id", F.monotonically_increasing_id()))
    texts = texts.withColumn(
        "node",
        F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", *_TEXT_HASH_COLUMNS),
    )
    candidates = checkpoint_with_size(
        texts.where("may_link").select(
            *_TEXT_HASH_COLUMNS, "doc_id", "set_id", "n_shingles", "n_copies"
        )
    )
    sets = _ordered_sets(rows, candidates, shingle_words).join(
        candidates.frame, "set_id"
    )
    matches = checkpoint(
        _join_distinct_sets(
            sets.select("set_id", "n_shingles", "n_copies", "tokens"),
            min_jaccard,
            block_sets,
        )
    )

    nodes = texts.where("may_link").select("set_id", "node")
    edges = (
        matches.where("set_id != partner")
        .join(nodes, "set_id")
        .selectExpr("node AS a", "partner AS set_id")
    )
    roots = connected_components(
        checkpoint(edges.join(nodes, "set_id").selectExpr("a", "node AS b"))
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_texts = texts.join(link_counts, "set_id", "left").join(roots, "node", "left")
    return linked_texts.selectExpr(
        *_TEXT_HASH_COLUMNS,
        "n_shingles",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "coalesce(root, node) AS root",
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for block in blocks(texts):
        words = split_words(pc.ascii_lower(block))
        # Zero-pad each text so shingles never cross text boundaries and a short text still fills one shingle.
        padded = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0
        )
        shingles = np.zeros(max(len(padded) - shingle_words, 0), np.uint64)
        for shift in range(shingle_words):
            shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])
        for text_index, (start, n_words) in enumerate(
            zip(words.offsets, np.diff(words.offsets))
        ):
            offset = start + text_index * shingle_words
            n_shingles = max(n_words - shingle_words + 1, min(n_words, 1))
            sorted_hashes = np.sort(
                shingles[offset : offset + n_shingles].view(np.int64)
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def _screen_candidates(
    rows: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Apply a prefix filter, returning `n_shingles` and a `may_link` flag for each distinct text.

    A set of size `n` indexes its first `n - ceil(t n) + e(n)` shingles, for threshold `t` and prefix extension `e`.
    Any matching set shares at least `ceil(t n)` shingles, of which the first `e(ceil(t n))` lie in both prefixes.
    """

    @F.arrow_udf("struct<n_shingles: int, prefix: array<bigint>>")
    def compute_prefixes(texts: pa.Array) -> pa.Array:
        sizes, prefixes = [], []
        for shingles in _shingle_sets(texts, shingle_words):
            sizes.append(size := len(shingles))
            prefixes.append(
                shingles[
                    : size
                    - _ceil_fraction(size, min_jaccard)
                    + _ceil_fraction(size, _PREFIX_EXTENSION)
                ].copy()
            )
        columns = [
            pa.array(sizes, pa.int32()),
            pa.array(prefixes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "prefix"])

    hash_high, hash_low = _TEXT_HASH_COLUMNS
    # Add each text's own unique hash as a sentinel posting so every text appears in the counts.
    postings = rows.select(
        *_TEXT_HASH_COLUMNS, compute_prefixes("text").alias("posted")
    ).selectExpr(
        *_TEXT_HASH_COLUMNS,
        "posted.n_shingles",
        f"explode(array_append(posted.prefix, {hash_high})) AS shingle",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        *(F.min(name).alias(name) for name in (hash_high, hash_low, "n_shingles")),
        F.max(hash_high).alias("last_owner"),
    )
    unshared_counts = (
        shingle_stats.where(f"{hash_high} = last_owner")
        .groupBy(*_TEXT_HASH_COLUMNS, "n_shingles")
        .count()
    )
    size = F.col("n_shingles").cast("long")
    min_overlap = _ceil_fraction(size, min_jaccard)
    n_shared = F.least(
        size, size - min_overlap + _ceil_fraction(size, _PREFIX_EXTENSION)
    ) - (F.col("count") - 1)
    may_link = (size > 0) & (n_shared >= _ceil_fraction(min_overlap, _PREFIX_EXTENSION))
    return unshared_counts.select(
        *_TEXT_HASH_COLUMNS, size.alias("n_shingles"), may_link.alias("may_link")
    )


def _ordered_sets(
    rows: DataFrame, candidates: SizedCheckpoint, shingle_words: int
) -> DataFrame:
    """Return the `tokens` that each candidate shares with other candidates, rarest first.

    A token groups shingles that occur in exactly the same sets. It stores the number of sets (`n_sharing`), their
    smallest id (`cell`), a hash of all their ids (`holders`) and the number of shingles (`weight`).
    """

    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(list(_shingle_sets(texts, shingle_words)), pa.list_(pa.int64()))

    candidate_texts = join_lookup(
        rows.select(*_TEXT_HASH_COLUMNS, "doc_id", "text"),
        candidates,
        [*_TEXT_HASH_COLUMNS, "doc_id"],
    ).where("set_id IS NOT NULL")
    candidate_texts = candidate_texts.groupBy("set_id").agg(
        F.first("text").alias("text")
    )
    postings = candidate_texts.select(
        "set_id", F.explode(compute_shingles("text")).alias("shingle")
    )
    n_postings = candidates.frame.agg(F.sum("n_shingles")).first()[0] or 0
    aggregations = {"cell": "min(set_id)", "holders": "bit_xor(xxhash64(set_id))"}
    shared_postings = with_duplicate_key_totals(
        postings, "shingle", aggregations, n_postings
    )
    tokens = shared_postings.groupBy("set_id", "n_sharing", *aggregations).agg(
        F.count("*").alias("weight")
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("n_sharing", "holders", "cell", "weight"))
    )
    return tokens.groupBy("set_id").agg(sorted_tokens.alias("tokens"))


def _join_distinct_sets(
    sets: DataFrame, min_jaccard: Fraction, block_sets: int
) -> DataFrame:
    """Run `_join_in_tries` on one representative per (size, tokens) group and propagate its links to the group.

    This collapses any number of pages that differ only in, say, a date or a name into a single set.
    """
    scaled_overlap = f"aggregate(tokens.weight, 0L, (total, weight) -> total + weight) * {min_jaccard.numerator + min_jaccard.denominator}"
    signature = fingerprint("n_shingles", "tokens")
    mutual_match = (
        f"{scaled_overlap} >= n_shingles * {2 * min_jaccard.numerator} AS mutual"
    )
    sets = checkpoint(sets.selectExpr("*", *aliased(signature), mutual_match))
    groups = sets.groupBy(*signature, "n_shingles").agg(
        F.min("set_id").alias("set_id"),
        F.sum("n_copies").alias("n_copies"),
        F.first("tokens").alias("tokens"),
    )
    representatives = checkpoint(groups.withColumn("cells", _prefix_cells(min_jaccard)))
    matches = checkpoint(
        _join_in_tries(representatives.drop(*signature), min_jaccard, block_sets)
    )
    external_links = representatives.join(
        matches.groupBy("set_id").agg(F.sum("n_links").alias("n_outside")),
        "set_id",
        "left",
    )
    external_links = external_links.selectExpr(
        *signature, "set_id AS partner", "n_copies AS n_alike", "n_outside"
    ).fillna(0)
    n_links = "if(mutual, n_alike - n_copies, 0) + if(set_id = partner, 0, n_outside) AS n_links"
    return matches.union(
        sets.join(external_links, list(signature))
        .selectExpr("set_id", "partner", n_links)
        .where("n_links > 0")
    )


def _prefix_cells(min_jaccard: Fraction) -> Column:
    """Return the distinct cells of a set's prefix tokens."""
    min_overlap = _ceil_fraction(F.col("n_shingles"), min_jaccard)

    def count_prefix_tokens(acc: Column, token: Column) -> Column:
        """Count a token as part of the prefix if it and the following tokens weigh at least `min_overlap`."""
        weight = acc["weight"] + token["weight"]
        return F.struct(
            weight.alias("weight"),
            (acc["n"] + (weight >= min_overlap).cast("int")).alias("n"),
        )

    prefix_length = F.aggregate(
        F.reverse("tokens"),
        F.expr("named_struct('weight', 0L, 'n', 0)"),
        count_prefix_tokens,
    )["n"]
    return F.array_distinct(F.slice("tokens.cell", 1, prefix_length))


def _join_in_tries(
    sets: DataFrame, min_jaccard: Fraction, block_sets: int
) -> DataFrame:
    """Replicate each set to its `cells` and join every pair of blocks within each cell."""
    members = sets.withColumn("cell", F.explode("cells"))
    n_blocks = f"int(ceil(greatest(count(1) / {block_sets}, sum(size(tokens)) / {_BLOCK_TOKENS}))) AS n_blocks"
    cells = (
        members.groupBy("cell")
        .agg(F.expr(n_blocks), F.expr("count(1) AS n_sets"))
        .where("n_sets > 1")
    )
    replicated = join_lookup(members, checkpoint_with_size(cells), ["cell"]).selectExpr(
        *members.columns,
        "pmod(xxhash64(set_id), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    paired = replicated.selectExpr(
        "*", "least(block, other) AS left", "greatest(block, other) AS right"
    )
    # Assign block pairs round-robin; hash partitioning would spread a large cell's pairs unevenly across tasks.
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(
        f"int(pmod(hash(cell) + right * (right + 1L) div 2 + left, {n_partitions}))"
    )
    block_pairs = (
        paired.withColumn("task", partition_id)
        .repartitionById(n_partitions, "task")
        .groupBy("task", "cell", "left", "right")
    )
    return block_pairs.applyInArrow(
        lambda pair: _join_blocks(pair, min_jaccard), from_arrow_schema(_MATCHES_SCHEMA)
    )


def _join_blocks(pair: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return each linked set with its smallest reachable set id and linked row count within this block pair."""
    ids, sizes, n_copies, block_ids = (
        pair[name].to_numpy() for name in ("set_id", "n_shingles", "n_copies", "block")
    )
    left, right = (
        np.flatnonzero(block_ids == pair[side][0].as_py()) for side in ("left", "right")
    )
    if not len(left) or not len(right):
        return _MATCHES_SCHEMA.empty_table()
    tokens, weights = _rank_tokens(pair["tokens"].combine_chunks())
    indexed, probes = (
        OrderedSets([tokens[i] for i in side], sizes[side]) for side in (left, right)
    )
    adjacency = np.zeros((len(ids), len(ids)), bool)
    for left_index, right_indices in similar_sets(
        indexed, probes, weights, min_jaccard
    ):
        adjacency[left[left_index], right[right_indices]] = True
    adjacency = (adjacency | adjacency.T) & ~_redundant_pair_mask(
        pair["cells"].combine_chunks(), pair["cell"][0].as_py()
    )

    labels = ids
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = next_labels
    return pa.table([ids, labels, adjacency @ n_copies], schema=_MATCHES_SCHEMA).filter(
        adjacency.any(axis=1)
    )


def _rank_tokens(tokens: pa.ListArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each set as dense, task-local token ranks that preserve the global order, and each rank's weight."""
    flat_tokens = tokens.flatten()
    frequencies, token_hashes, weights = (
        flat_tokens.field(name).to_numpy()
        for name in ("n_sharing", "holders", "weight")
    )
    _, first_indices, inverse = np.unique(
        token_hashes, return_index=True, return_inverse=True
    )
    order = np.argsort(frequencies[first_indices], kind="stable")
    return (
        np.split(np.argsort(order)[inverse], np.cumsum(tokens.value_lengths())[:-1]),
        weights[first_indices][order],
    )


def _redundant_pair_mask(cells: pa.ListArray, cell: int) -> np.ndarray:
    """Return a mask of pairs to skip: self-pairs, and pairs counted in a shared cell with a smaller id."""
    mask = np.eye(len(cells), dtype=bool)
    cell_ids = cells.flatten().to_numpy()
    set_indices = cells.value_parent_indices().to_numpy()
    for earlier_cell in np.unique(cell_ids[cell_ids < cell]):
        members = set_indices[cell_ids == earlier_cell]
        mask[np.ix_(members, members)] = True
    return mask


def _ceil_fraction[Size: (int, Column)](size: Size, fraction: Fraction) -> Size:
    """Compute `ceil(size * fraction)` using integer arithmetic."""
    scaled = size * fraction.numerator + fraction.denominator - 1
    if isinstance(scaled, Column):
        return F.call_function("div", scaled, F.lit(fraction.denominator))
    return scaled // fraction.denominator
