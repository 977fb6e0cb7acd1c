"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import RaggedArray


@dataclass(frozen=True)
class PieceTrie:
    """A trie of byte pieces. Node ``i + 1`` is reached by ``edges[i] = 256 * parent + byte``; node 0 is the root."""

    size: int
    edges: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def read(cls, path: str) -> PieceTrie:
        """Read a vocabulary file with one Base64-encoded piece and its rank per line."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie with sequential piece IDs, adding any missing single bytes so every word can be segmented."""
        vocabulary = dict.fromkeys(
            filter(None, [*pieces, *(bytes([byte]) for byte in range(256))])
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary)}
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        edges = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            len(piece_ids),
            edges,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such edge."""
        return self._index.get_indexer(256 * nodes + next_bytes) + 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.edges)


@dataclass(frozen=True)
class Lattice:
    """A segmentation graph with a node at every byte boundary of each word and an arc for each matching piece.

    ``nodes`` holds each node's offset in its word. Arcs are sorted by source offset.
    """

    nodes: RaggedArray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, trie: PieceTrie) -> Lattice:
        """Build the lattice, prefixing each word with the space that vocabularies use as a start-of-word marker."""
        # A trailing padding byte, which no arc consumes, aligns byte indices with node indices.
        word_bytes = RaggedArray.of_bytes(
            pc.binary_join_element_wise("", words, "", " ")
        )
        offsets = (
            np.arange(len(word_bytes.values)) - word_bytes.bounds[word_bytes.owners]
        )
        has_next_byte = offsets + 1 < word_bytes.sizes[word_bytes.owners]
        sources = targets = np.flatnonzero(has_next_byte)
        states, arcs = np.zeros_like(sources), []
        while len(sources) or not arcs:
            states = trie.children(states, word_bytes.values[targets])
            targets = targets + 1
            pieces = trie.piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((states > 0) & has_next_byte[targets])
            arcs.append((sources[matched], targets[matched], pieces[matched]))
            sources = sources[active]
            targets = targets[active]
            states = states[active]
        sources, targets, pieces = map(np.concatenate, zip(*arcs))
        order = _argsort_depths(offsets[sources])
        return cls(
            RaggedArray(offsets, word_bytes.bounds),
            sources[order],
            targets[order],
            pieces[order],
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return (word, model) log-likelihoods marginalized over segmentations, given (piece, model) ``log_probs``."""
        return self._forward(log_probs)[self.nodes.bounds[1:] - 1]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations under one model, weighted by word frequency."""
        log_prob_matrix = log_probs[:, None]
        end_nodes = self.nodes.bounds[1:] - 1
        word_indices = self.nodes.owners[self.sources]
        distance_to_end = end_nodes[word_indices] - self.targets
        order = _argsort_depths(distance_to_end)
        reversed_arcs = (self.targets[order], self.sources[order], self.pieces[order])
        forward = self._forward(log_prob_matrix)[:, 0]
        backward = self._sweep(
            end_nodes, distance_to_end[order], reversed_arcs, log_prob_matrix
        )[:, 0]
        arc_log_weights = (
            forward[self.sources] + log_probs[self.pieces] + backward[self.targets]
        )
        return np.bincount(
            self.pieces,
            np.exp(arc_log_weights - forward[end_nodes][word_indices])
            * frequencies[word_indices],
            len(log_prob_matrix),
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        arcs = (self.sources, self.targets, self.pieces)
        return self._sweep(
            self.nodes.bounds[:-1], self.nodes.values[self.sources], arcs, log_probs
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        depths: np.ndarray,
        arcs: Sequence[np.ndarray],
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its word's start node.

        Arcs leaving the same depth have distinct targets, so they can be processed in one vectorized step.
        """
        log_weights = np.full((len(self.nodes.values), log_probs.shape[1]), -np.inf)
        log_weights[start_nodes] = 0
        for start, end in pairwise([0, *np.cumsum(np.bincount(depths)).tolist()]):
            sources, targets, pieces = (column[start:end] for column in arcs)
            incoming = log_weights.take(sources, 0) + log_probs.take(pieces, 0)
            log_weights[targets] = np.logaddexp(log_weights.take(targets, 0), incoming)
        return log_weights


def _argsort_depths(depths: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``depths``, downcasting to the smallest dtype so NumPy can use radix sort."""
    return np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
