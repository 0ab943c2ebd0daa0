"""Subword segmentation lattices, with Viterbi decoding and N-best path search."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hardwood.llm.arrays import lengths_to_offsets, concat_ranges

# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat(np.int8([1, 0, 2, 3, 4]), [0x80, 0x40, 0x20, 0x10, 0x10])
_WORD_END = 256


class PieceTrie:
    """A trie that finds all piece matches, vectorized over all start positions."""

    def __init__(self, ids: dict[bytes, int], byte_ids: np.ndarray):
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        )
        state_ids = {b"": -1} | {prefix: i for i, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            np.int32([state_ids[p[:-1]] * 257 + p[-1] for p in prefixes])
        )
        self._piece = np.int32([ids.get(prefix, -1) for prefix in prefixes])
        self._byte_ids = byte_ids

    def edges(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield matches as (starts, length, ids), with byte fallback for unknown characters."""
        starts = np.flatnonzero(symbols != _WORD_END).astype(np.int32)
        states = np.int32(-1)
        needs_fallback = symbols != _WORD_END
        for length in count(1):
            states = self._steps.get_indexer(
                states * 257 + symbols[length - 1 :].take(starts)
            )
            active = np.flatnonzero(states >= 0)
            if not len(active):
                break
            starts = starts.take(active)
            states = states.take(active).astype(np.int32)
            piece_ids = self._piece.take(states)
            terminal = np.flatnonzero(piece_ids >= 0)
            matches = starts.take(terminal)
            yield matches, length, piece_ids.take(terminal)
            if length <= 4:
                char_matches = matches[
                    _CHARACTER_BYTES.take(symbols.take(matches)) == length
                ]
                needs_fallback[char_matches[:, None] + np.arange(length)] = False
        starts = np.flatnonzero(needs_fallback).astype(np.int32)
        yield starts, 1, self._byte_ids[symbols[starts]]


class Lattice:
    """Concatenated lattices for a batch of words, with a node at every byte boundary.

    A node's forward score is the score of the best path to it from the start of its word. For each
    word, ``best`` holds the piece ids of the best path, ``scores`` holds that path's score, and
    ``margins`` holds the score gap to the second-best path.
    """

    def __init__(
        self, words: pa.BinaryArray, trie: PieceTrie, piece_scores: np.ndarray
    ):
        lengths = pc.binary_length(words).to_numpy()
        self._first = lengths_to_offsets(lengths + 1)[:-1]
        self._last = self._first + lengths
        symbols = np.full(self._last[-1] + 1, _WORD_END, np.int32)
        symbols[concat_ranges(self._first, lengths)] = np.frombuffer(
            words.buffers()[2], np.uint8, lengths.sum()
        )

        edges = [
            (starts, starts + length, ids)
            for starts, length, ids in trie.edges(symbols)
        ]
        starts, ends, ids = map(np.concatenate, zip(*edges))
        by_end = ends.argsort(kind="stable")
        self._starts = starts.take(by_end)
        ends = ends.take(by_end)
        self._ids = ids.take(by_end)
        self._arriving = lengths_to_offsets(np.bincount(ends, minlength=len(symbols)))

        weights = piece_scores.take(self._ids)
        depths = concat_ranges(np.zeros_like(lengths), lengths + 1)
        forward = self._viterbi(
            ends, weights, depths.astype(np.min_scalar_type(lengths.max()))
        )
        self.scores = forward[self._last]
        # Score loss of taking each edge, relative to the best path to its end node.
        self._losses = forward.take(ends) - (forward.take(self._starts) + weights)
        self._trace_best(ends)

    def _viterbi(
        self, ends: np.ndarray, weights: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Compute forward scores one byte position at a time, vectorized over all words."""
        forward = np.where(depths == 0, 0.0, -np.inf)
        end_depths = depths.take(ends)
        order = end_depths.argsort(kind="stable")
        offsets = np.bincount(end_depths).cumsum().tolist()
        starts = self._starts.take(order)
        ends = ends.take(order)
        weights = weights.take(order)
        for step in map(slice, offsets, offsets[1:]):
            np.maximum.at(
                forward, ends[step], forward.take(starts[step]) + weights[step]
            )
        return forward

    def _trace_best(self, ends: np.ndarray) -> None:
        """Backtrack each word's best path, breaking ties by taking a node's last incoming edge."""
        best_edges = np.flatnonzero(self._losses == 0)
        best_edges = best_edges[np.diff(ends.take(best_edges), append=-1) != 0]
        backpointers = np.full(self._last[-1] + 1, -1)
        backpointers[ends.take(best_edges)] = best_edges
        on_path = np.zeros(len(ends), bool)
        edges = backpointers[self._last]
        while len(edges):
            on_path[edges] = True
            edges = backpointers.take(self._starts.take(edges))
            edges = edges[edges >= 0]
        path = np.flatnonzero(on_path)
        nodes = ends.take(path)
        offsets = np.append(nodes.searchsorted(self._first), len(path))
        self.best = pa.ListArray.from_arrays(offsets, self._ids.take(path))

        margins = np.full(len(backpointers), np.inf)
        alt_losses = np.where(on_path, np.inf, self._losses)
        np.minimum.at(margins, ends, alt_losses)
        self.margins = np.minimum.reduceat(margins.take(nodes), offsets[:-1])

    def paths(self, words: list[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield segmentations of a word sequence, best first, as (score loss, ids per word).

        Uses backward A* search. A partial path's priority is its score plus the forward score of
        its current node. This heuristic is exact, so no path is expanded unnecessarily and
        complete paths are produced in score order. Priorities are stored as the loss relative to
        the best path. Ties are broken in LIFO order, so the newest path is extended immediately.
        """
        start_nodes = self._first[words].tolist()
        end_nodes = self._last[words].tolist()
        tiebreaker = count(0, -1)
        queue = [(0.0, next(tiebreaker), len(words) - 1, end_nodes[-1], None)]
        while queue:
            loss, _, word_idx, node, path = heapq.heappop(queue)
            if node == start_nodes[word_idx] and word_idx:
                word_idx, node = word_idx - 1, end_nodes[word_idx - 1]
            if node != start_nodes[word_idx]:
                for edge in range(
                    self._arriving.item(node), self._arriving.item(node + 1)
                ):
                    priority = loss + self._losses.item(edge), next(tiebreaker)
                    state = word_idx, self._starts.item(edge), (word_idx, edge, path)
                    heapq.heappush(queue, priority + state)
                continue
            ids_per_word = [[] for _ in words]
            while path:
                word_idx, edge, path = path
                ids_per_word[word_idx].append(self._ids.item(edge))
            yield loss, ids_per_word
