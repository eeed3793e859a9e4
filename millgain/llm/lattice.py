"""Segmentation lattice over vocabulary pieces, with Viterbi decoding and n-best search.

Scores are integers, so sums are exact and ties are broken deterministically.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from millgain.llm.support.arrays import RaggedArray

# Sentinel ids for edges that are not vocabulary pieces. Their scores come last in a score table, in this order.
UNKNOWN, BREAK, NO_EDGE = -3, -2, -1

# This byte never occurs in UTF-8. No piece can span it, so it can separate independent segments.
BREAK_BYTE = 0xFF
UNREACHABLE_SCORE = -(2**60)

# Each vectorized step advances every unfinished text by one byte. With FEW_TEXTS or fewer left, a plain loop
# is faster. That loop processes LOOP_BYTES bytes at a time.
FEW_TEXTS = 16
LOOP_BYTES = 2**14


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that do not start a character."""
    return data & 0xC0 == 0x80


class PieceTrie:
    """A byte-level trie of vocabulary pieces, traversed from every character position of a text at once."""

    def __init__(self, pieces: Mapping[bytes, int]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(children), dtype=np.int64)
        self._piece_at = np.full(len(children) + 1, NO_EDGE, np.int32)
        self._piece_at[terminal_nodes] = list(pieces.values())

    def edges(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[last, n - 1]`` is the id of the ``n``-byte piece ending at position ``last``.

        ``data`` must end with ``BREAK_BYTE``.
        """
        char_starts = np.flatnonzero(~is_continuation_byte(data))
        matches = []
        positions = char_starts
        nodes = np.zeros(len(char_starts), np.int64)
        while len(positions):
            nodes = self._steps.get_indexer(nodes << 8 | data[positions]) + 1
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            matches.append((positions, self._piece_at[nodes]))
            positions = positions + 1

        widths = np.diff(char_starts, append=len(data))
        edges = np.full(
            (len(data), max(len(matches) - 1, widths.max())), NO_EDGE, np.int32
        )
        for depth, (last, piece_ids) in enumerate(matches[:-1]):
            edges[last, depth] = piece_ids
        char_edge_idx = char_starts + widths - 1, widths - 1
        fallback_ids = np.where(data[char_starts] == BREAK_BYTE, BREAK, UNKNOWN)
        edges[char_edge_idx] = np.where(
            edges[char_edge_idx] == NO_EDGE, fallback_ids, edges[char_edge_idx]
        )
        return edges


class DetourPenalty(NamedTuple):
    """A per-byte penalty on every edge other than a node's preferred incoming edge.

    ``usual_widths`` maps a lattice's bytes and edges to the preferred edge's width per node, or 0 if there is none.
    """

    cost: int
    usual_widths: Callable[[np.ndarray, np.ndarray], np.ndarray]


class Lattice:
    """Segmentation lattices for a batch of texts, with their forward Viterbi scores.

    A node is the position of a prefix's last byte; the separator before a text represents its empty prefix.
    ``best`` holds the score of the best path to each node, and ``second`` that of the second-best path.
    """

    def __init__(
        self,
        texts: RaggedArray,
        trie: PieceTrie,
        scores: np.ndarray,
        penalty: DetourPenalty | None = None,
    ) -> None:
        self.data = np.insert(texts.values, texts.offsets, BREAK_BYTE)
        self.origins = texts.starts + np.arange(len(texts))
        self.goals = self.origins + texts.lengths
        self.edges = trie.edges(self.data)
        self.scores = scores
        self.detour_cost = penalty.cost if penalty else 0
        self.usual = (
            penalty.usual_widths(self.data, self.edges)
            if penalty
            else np.zeros(len(self.data), np.int64)
        )
        self.best = np.zeros(len(self.data), np.int64)
        self.second = np.full(len(self.data), UNREACHABLE_SCORE)
        self.last_width = np.zeros(len(self.data), np.int64)

        nodes = self.origins + 1
        while len(nodes := nodes[self.data[nodes] != BREAK_BYTE]) > FEW_TEXTS:
            self._score_abreast(nodes)
            nodes = nodes + 1
        for node, goal in zip(
            nodes, self.goals[np.searchsorted(self.goals, nodes)], strict=True
        ):
            for chunk_start in range(node, goal + 1, LOOP_BYTES):
                self._score_in_turn(
                    chunk_start, min(chunk_start + LOOP_BYTES, goal + 1)
                )

    def _gains(
        self, piece_ids: np.ndarray, nodes: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        return self.scores.take(piece_ids) - (self.usual[nodes] != widths) * (
            self.detour_cost * widths
        )

    def _score_abreast(self, nodes: np.ndarray) -> None:
        """Run one Viterbi step, vectorized over one node per text."""
        widths = np.arange(1, self.edges.shape[1] + 1)
        sources = np.maximum(nodes[:, None] - widths, 0)
        edge_scores = self._gains(self.edges[nodes], nodes[:, None], widths)
        path_scores = self.best.take(sources) + edge_scores
        best_idx = np.arange(len(nodes)), path_scores.argmax(axis=1)
        self.best[nodes], self.last_width[nodes] = (
            path_scores[best_idx],
            best_idx[1] + 1,
        )
        path_scores[best_idx] = self.second[sources[best_idx]] + edge_scores[best_idx]
        self.second[nodes] = path_scores.max(axis=1)

    def _score_in_turn(self, first: int, end: int) -> None:
        """Run the Viterbi steps edge by edge for the nodes of one text in ``[first, end)``."""
        nodes, widths = (np.argwhere(self.edges[first:end] != NO_EDGE) + [first, 1]).T
        edge_scores = self._gains(self.edges[nodes, widths - 1], nodes, widths)
        window = slice(max(first - self.edges.shape[1], 0), end)
        self.best[first:end] = UNREACHABLE_SCORE
        best, second, last_width = (
            array[window].tolist()
            for array in (self.best, self.second, self.last_width)
        )
        for node, width, edge_score in zip(
            (nodes - window.start).tolist(),
            widths.tolist(),
            edge_scores.tolist(),
            strict=True,
        ):
            path_score = best[node - width] + edge_score
            if path_score > best[node]:
                second[node] = max(best[node], second[node - width] + edge_score)
                best[node], last_width[node] = path_score, width
            elif path_score > second[node]:
                second[node] = path_score
        self.best[window], self.second[window], self.last_width[window] = (
            best,
            second,
            last_width,
        )

    def margins(self) -> np.ndarray:
        """Return the score gap between each text's two best paths, which is very large if it has only one path."""
        return self.best[self.goals] - self.second[self.goals]

    def best_path_nodes(self) -> np.ndarray:
        """Return the end nodes of the pieces on each text's best path, in ascending order."""
        on_path = np.zeros(len(self.data), bool)
        nodes = self.goals
        while len(nodes := nodes[self.last_width[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self.last_width[nodes]
        return np.flatnonzero(on_path)

    def paths(
        self, first: int, last: int
    ) -> Iterator[tuple[int, list[list[tuple[int, int]]]]]:
        """Yield every segmentation of texts ``first`` to ``last`` inclusive, best first, using backward A* search.

        Each result holds the path's loss relative to the best path, and its ``(node, width)`` edges per
        text. A partial path runs from a node to the goal, and is ranked by its own score plus that node's
        forward score. This heuristic is exact, so every entry popped from the queue is a suffix of the
        next-best path. Ties favour the path nearest the origin, which avoids expanding equal-scoring
        paths breadth-first.
        """
        origin = int(self.origins[first])
        queue = [(0, int(self.goals[last]), 0, None)]
        n_pushed = 0
        while queue:
            loss, node, _, tail = heapq.heappop(queue)
            if node == origin:
                yield loss, self._unwound(tail)
                continue
            for width, piece_id in enumerate(self.edges[node].tolist(), start=1):
                if piece_id != NO_EDGE:
                    path_score = self.best.item(node - width) + self.scores.item(
                        piece_id
                    )
                    path_score -= (
                        self.detour_cost * width * (width != self.usual.item(node))
                    )
                    edge_loss = (
                        0 if piece_id == BREAK else self.best.item(node) - path_score
                    )
                    n_pushed += 1
                    heapq.heappush(
                        queue,
                        (
                            loss + edge_loss,
                            node - width,
                            n_pushed,
                            (node, width, piece_id, tail),
                        ),
                    )

    def _unwound(self, tail: tuple | None) -> list[list[tuple[int, int]]]:
        edges_by_text: list[list[tuple[int, int]]] = [[]]
        while tail:
            node, width, piece_id, tail = tail
            if piece_id == BREAK:
                edges_by_text.append([])
            else:
                edges_by_text[-1].append((node, width))
        return edges_by_text
