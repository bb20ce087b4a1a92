"""Forward filtering and backward sampling over the lattice of all subword segmentations (Kudo, 2018).

A node is a byte offset where a piece can end, and an edge is a piece covering the bytes between two nodes. The lattice
splits into independent segments at every node that no edge spans, and processing is vectorized across those segments.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

from featureworks.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    find_runs,
)

NO_PIECE = -1


class PieceTrie:
    """Byte-level trie that finds all matching pieces at every byte offset in a batch of words."""

    def __init__(self, pieces: Mapping[bytes, int]):
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._steps = pd.Index(
            [-1, *(nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix)]
        )
        # The last entry is a sentinel for node -1, which is returned for transitions missing from the trie.
        self._pieces = np.array(
            [*(pieces.get(prefix, NO_PIECE) for prefix in nodes), NO_PIECE], np.int32
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length with its matches' start offsets and piece ids. No match extends past ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length])
            ids, length = self._pieces[nodes], length + 1
            matched = np.flatnonzero(ids != NO_PIECE)
            yield length, starts[matched], ids[matched]
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """Forward-filtered lattices for a batch of distinct words, stored in ``data`` and delimited by ``offsets``.

    A path's probability is proportional to the exponential of its pieces' summed ``log_weights``. Out-of-vocabulary
    characters can fall back to ``byte_pieces``, so every word has at least one path.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        trie: PieceTrie,
        byte_pieces: np.ndarray,
        log_weights: np.ndarray,
    ):
        starts, ends, self._ids = _build_edges(data, offsets, trie, byte_pieces)
        first_edges, edge_counts = find_runs(ends)
        # Node i is at byte offset _bytes[i], and its incoming edges are the range [_incoming[i], _incoming[i + 1]).
        self._bytes = np.append(0, ends[first_edges])
        self._incoming = lengths_to_offsets(np.append(0, edge_counts))
        nodes = np.arange(len(self._bytes))
        offset_to_node = np.zeros(len(data) + 1, np.int64)
        offset_to_node[self._bytes] = nodes
        self._starts = offset_to_node[starts]
        self._words = offset_to_node[offsets]
        min_starts = np.minimum.accumulate(
            np.append(self._starts[first_edges], nodes[-1])[::-1]
        )[::-1]
        self._cuts = np.flatnonzero(min_starts == nodes)
        self._chances = self._filter_forward(log_weights[self._ids])

    def sample(self, word_ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample a path for each of ``word_ids``, using a random stream that depends only on its seed.

        Returns one entry per byte of those words: the id of the piece ending at that byte, or ``NO_PIECE``.
        """
        output_offsets = lengths_to_offsets(np.diff(self._bytes[self._words])[word_ids])
        first_cuts = np.searchsorted(self._cuts, self._words)
        counts = np.diff(first_cuts)[word_ids]
        segments = ranges(first_cuts[word_ids], counts)
        word_starts = self._words[word_ids]
        stop_nodes = self._cuts[segments]
        nodes = self._cuts[segments + 1]
        shifts = np.repeat(output_offsets[:-1] - self._bytes[word_starts] - 1, counts)
        streams = np.repeat(
            seeds - word_starts.astype(np.uint64) * GOLDEN_GAMMA, counts
        )
        sampled_ids = np.full(output_offsets[-1], NO_PIECE, np.int32)
        while len(nodes):
            edges = self._choose(
                nodes,
                (mix64(streams + nodes.astype(np.uint64) * GOLDEN_GAMMA) >> 11)
                / 2.0**53,
            )
            sampled_ids[self._bytes[nodes] + shifts] = self._ids[edges]
            active = np.flatnonzero(self._starts[edges] > stop_nodes)
            nodes = self._starts[edges[active]]
            stop_nodes = stop_nodes[active]
            shifts = shifts[active]
            streams = streams[active]
        return sampled_ids

    def _filter_forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the probability that a path uses each edge, given that it reaches the edge's end node."""
        log_forward = np.zeros(len(self._incoming))
        edge_probs = np.empty(len(log_weights))
        nodes = self._cuts[:-1] + 1
        last_nodes = self._cuts[1:]
        while len(nodes):
            counts = self._incoming[nodes + 1] - self._incoming[nodes]
            edges = ranges(self._incoming[nodes], counts)
            group_offsets = lengths_to_offsets(counts)[:-1]
            scores = log_forward[self._starts[edges]] + log_weights[edges]
            max_scores = np.maximum.reduceat(scores, group_offsets)
            weights = np.exp(scores - np.repeat(max_scores, counts))
            totals = np.add.reduceat(weights, group_offsets)
            edge_probs[edges] = weights / np.repeat(totals, counts)
            # A segment's last node is also the next segment's first node, so its forward score must stay 0.
            active = np.flatnonzero(nodes < last_nodes)
            log_forward[nodes[active]] = (max_scores + np.log(totals))[active]
            nodes = nodes[active] + 1
            last_nodes = last_nodes[active]
        return edge_probs

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select an incoming edge for each node by inverse CDF sampling with its uniform draw."""
        edges = self._incoming[nodes]
        last_edges = self._incoming[nodes + 1] - 1
        draws = draws - self._chances[edges]
        active = np.flatnonzero((draws >= 0) & (edges < last_edges))
        while len(active):
            edges[active] += 1
            draws[active] -= self._chances[edges[active]]
            active = active[(draws[active] >= 0) & (edges[active] < last_edges[active])]
        return edges


def _build_edges(
    data: np.ndarray, offsets: np.ndarray, trie: PieceTrie, byte_pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and piece id of every edge, sorted by end and then by descending length."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    unmatched_lengths = np.zeros(len(data), np.int64)
    unmatched_lengths[char_starts] = np.diff(char_starts, append=len(data))
    matches = []
    for length, starts, ids in trie.matches(
        data, np.repeat(offsets[1:], np.diff(offsets))
    ):
        matches.append((starts, starts + length, ids))
        unmatched_lengths[starts[unmatched_lengths[starts] == length]] = 0
    fallback = ranges(char_starts, unmatched_lengths[char_starts])
    starts, ends, ids = map(
        np.concatenate,
        zip(*reversed(matches), (fallback, fallback + 1, byte_pieces[data[fallback]])),
    )
    order = np.argsort(ends, kind="stable")
    return starts[order], ends[order], ids[order]
