"""Jaccard similarity join of two small collections of sorted sets, indexing one side in a path-compressed trie.

Each set is represented by its sorted elements and its size. Elements unique to a set may be omitted but still count
towards its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from gaugecast.llm.words import lengths_to_offsets

PROBE_BITS = 1 << 27


@dataclass
class TrieNode:
    """A node for sets with a common prefix. ``edge`` is the incoming edge label; at a leaf, ``number`` is the set index."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    number: int
    children: list[TrieNode] = field(default_factory=list)


def build_trie(sets: Sequence[np.ndarray], sizes: np.ndarray) -> TrieNode:
    """Build a trie from one or more sets. Each node covers a contiguous range of the sets in lexicographic order."""
    order = sorted(
        range(len(sets)), key=lambda set_id: sets[set_id].astype(">u4").tobytes()
    )
    lengths = np.array([len(sets[set_id]) for set_id in order])
    sizes = sizes[order]
    prefix_lengths = np.array(
        [
            _common_prefix_length(sets[left], sets[right])
            for left, right in pairwise(order)
        ],
        np.int64,
    )
    roots: list[TrieNode] = []
    stack = [(roots, 0, len(sets), 0)]
    while stack:
        siblings, start, stop, parent_depth = stack.pop()
        depth = prefix_lengths[start : stop - 1].min(initial=lengths[start])
        edge = sets[order[start]][parent_depth:depth]
        siblings.append(
            node := TrieNode(
                edge,
                lengths[start:stop].max() - depth,
                sizes[start:stop].min(),
                order[start],
            )
        )
        if stop - start > 1:
            split_points = (
                start + 1 + np.flatnonzero(prefix_lengths[start : stop - 1] == depth)
            )
            stack.extend(
                (node.children, *child_range, depth)
                for child_range in pairwise([start, *split_points, stop])
            )
    return roots[0]


def find_similar_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ids from ``indexed_ids`` with the ``probe_ids`` whose Jaccard similarity is at least ``threshold_pct`` percent.

    An indexed set may be yielded more than once, each time with different matches.
    """
    elements, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    ranked_sets = np.split(
        ranks, lengths_to_offsets([len(members) for members in sets])[1:-1]
    )
    trie = build_trie(
        [ranked_sets[set_id] for set_id in indexed_ids], sizes[indexed_ids]
    )
    batch_size = max(PROBE_BITS // len(elements), 1)
    for batch in np.split(probe_ids, range(batch_size, len(probe_ids), batch_size)):
        probes = _ProbeBitsets([ranked_sets[set_id] for set_id in batch], len(elements))
        for set_index, matches in _traverse(trie, probes, sizes[batch], threshold_pct):
            yield indexed_ids[set_index], batch[matches]


class _ProbeBitsets:
    """Probe sets stored as bitsets for vectorized comparison against a trie edge."""

    def __init__(self, sets: Sequence[np.ndarray], n_elements: int) -> None:
        self.lengths = np.array([len(members) for members in sets])
        self.bits = np.stack([_to_bitset(members, n_elements) for members in sets])
        self.after_word = self.lengths[:, None] - np.bitwise_count(self.bits).cumsum(
            axis=1, dtype=np.int64
        )

    def along(
        self, edge: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each active set's overlap with the edge and the number of its elements that sort after the edge."""
        first_word, (last_word, last_bit) = edge[0] // 64, divmod(int(edge[-1]), 64)
        words = self.bits[active, first_word : last_word + 1]
        overlap = np.bitwise_count(
            words & _to_bitset(edge - 64 * first_word, edge[-1] - 64 * first_word + 1)
        )
        remaining_in_word = np.bitwise_count(
            words[:, -1] >> np.uint64(last_bit) >> np.uint64(1)
        )
        return (
            overlap.sum(axis=1, dtype=np.int64),
            self.after_word[active, last_word] + remaining_in_word,
        )


def _traverse(
    trie: TrieNode, probes: _ProbeBitsets, sizes: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie depth-first, computing each edge's overlap with the probes once for its whole subtree.

    A probe is pruned from a subtree if it would miss the threshold even with a full match of the shorter remaining suffix.
    No suffix remains at a leaf, so the upper bound is exact there.
    """
    stack = [
        (trie, np.arange(len(sizes)), np.zeros(len(sizes), np.int64), probes.lengths)
    ]
    while stack:
        node, active, overlap, remaining = stack.pop()
        if len(node.edge):
            edge_overlap, remaining = probes.along(node.edge, active)
            overlap = overlap + edge_overlap
        max_overlap = overlap + np.minimum(remaining, node.longest_rest)
        is_candidate = (100 + threshold_pct) * max_overlap >= threshold_pct * (
            sizes[active] + node.smallest_size
        )
        if is_candidate.any():
            state = active[is_candidate], overlap[is_candidate], remaining[is_candidate]
            stack.extend((child, *state) for child in node.children)
            if not node.children:
                yield node.number, state[0]


def _to_bitset(elements: np.ndarray, n_elements: int) -> np.ndarray:
    flags = np.zeros(-(-n_elements // 64) * 64, bool)
    flags[elements] = True
    return np.packbits(flags, bitorder="little").view("<u8")


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(one), len(other))
    return int(np.append(one[:min_length] != other[:min_length], True).argmax())
