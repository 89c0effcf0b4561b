"""Prefix-tree similarity join between two bounded blocks of weighted sets, run within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from pricewright.llm.words import ranges


class OrderedSets(NamedTuple):
    """Sets encoded as sorted arrays of global token ranks. `sizes` also counts tokens unique to each set."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


def similar_sets(
    indexed: OrderedSets, probes: OrderedSets, weights: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each indexed set and of the probes whose Jaccard similarity to it is at least `threshold`.

    The trie of indexed sets is traversed once, tracking each candidate probe's overlap with the current path,
    so sets with a common prefix share that work. A probe is pruned from a subtree when its overlap upper bound
    is too low for the smallest set there. The bound is the current overlap plus the lesser of the probe's
    remaining weight and the largest remaining weight in the subtree.
    """
    ranks = np.concatenate(probes.tokens)
    probe_ids = np.repeat(
        np.arange(len(probes.sizes)), [len(tokens) for tokens in probes.tokens]
    )
    postings = probe_ids[np.argsort(ranks, kind="stable")]
    posting_counts = np.bincount(ranks, minlength=len(weights))
    posting_offsets = np.cumsum(posting_counts) - posting_counts
    search_keys = probe_ids * len(weights) + ranks
    cum_weights = np.cumulative_sum(weights[ranks], include_initial=True)
    cum_weight_at_end = cum_weights[
        np.cumsum([len(tokens) for tokens in probes.tokens])
    ]
    set_weights = np.array([weights[tokens].sum() for tokens in indexed.tokens])

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    all_probes = np.arange(len(probes.sizes))
    stack = [(_build_trie(indexed.tokens), 0, all_probes, np.zeros_like(all_probes))]
    while stack:
        node, path_weight, candidates, overlap = stack.pop()
        if len(node.edge):
            path_weight, counts = (
                path_weight + weights[node.edge].sum(),
                posting_counts[node.edge],
            )
            matching_probes = postings[ranges(posting_offsets[node.edge], counts)]
            edge_overlap = np.bincount(
                matching_probes, np.repeat(weights[node.edge], counts), len(all_probes)
            )
            overlap = overlap + edge_overlap[candidates].astype(np.int64)
            suffix_starts = np.searchsorted(
                search_keys, candidates * len(weights) + node.edge[-1], "right"
            )
            max_remaining = np.minimum(
                cum_weight_at_end[candidates] - cum_weights[suffix_starts],
                set_weights[node.below].max() - path_weight,
            )
            can_match = meets_threshold(
                overlap + max_remaining,
                probes.sizes[candidates] + indexed.sizes[node.below].min(),
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            for set_id in node.ending:
                yield set_id, candidates[
                    meets_threshold(
                        overlap, probes.sizes[candidates] + indexed.sizes[set_id]
                    )
                ]
            stack.extend(
                (child, path_weight, candidates, overlap)
                for child in node.children.values()
            )


class _TrieNode:
    """A path-compressed trie node, holding its incoming edge's tokens and the sets that end at or below it."""

    def __init__(self, edge: np.ndarray, below: Sequence[int] = ()):
        self.edge, self.below = edge, list(below)
        self.ending: list[int] = []
        self.children: dict[int, _TrieNode] = {}


def _build_trie(sets: Sequence[np.ndarray]) -> _TrieNode:
    root = _TrieNode(np.zeros(0, np.int64))
    for set_id, suffix in enumerate(sets):
        node = root
        while len(suffix):
            child = node.children.setdefault(suffix[0], _TrieNode(suffix))
            min_len = min(len(suffix), len(child.edge))
            prefix_len = np.argmax(
                np.append(suffix[:min_len] != child.edge[:min_len], True)
            )
            if prefix_len < len(child.edge):
                split_node = node.children[suffix[0]] = _TrieNode(
                    child.edge[:prefix_len], child.below
                )
                child.edge = child.edge[prefix_len:]
                split_node.children[child.edge[0]] = child
                child = split_node
            child.below.append(set_id)
            node, suffix = child, suffix[prefix_len:]
        node.ending.append(set_id)
    return root
