"""A pairwise conditional random field (CRF), with inference and training by loopy belief propagation.

With edges between neighbouring tokens and between distant similar tokens, this is the skip-chain model of Sutton and
McCallum (2004). Arrays hold one row per label and one column per node or edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa

from tillmere.llm.words import mix64

NUM_SWEEPS = 8
# Convergence tolerance: a log message that changes by less than this does not trigger updates from its receiver.
SETTLED = 1e-3
MIN_FEATURE_COUNT = 3
TRAINING_STEPS = 80
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.1
# Prior log odds in favour of the first label, so that nodes with unseen features default to it.
DEFAULT_LABEL_ODDS = 4.0


@dataclass(frozen=True)
class SkipChainGraph:
    """A graph of hashed node ``features`` (one row per feature type) and the endpoints of ``edges`` by edge type."""

    features: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class RandomField:
    """CRF parameters: known ``features``, ``weights`` (last column for unknowns) and a pairwise matrix per edge type."""

    features: pa.Array
    weights: np.ndarray
    couplings: np.ndarray

    def marginals(
        self, graph: SkipChainGraph, num_sweeps: int = NUM_SWEEPS
    ) -> np.ndarray:
        """Return each node's marginal label probabilities. Evidence propagates one edge per sweep."""
        evidence = _evidence(self.weights, self._index.columns(graph))
        messages = Messages(evidence, graph.edges)
        messages.settle(self.couplings, num_sweeps)
        return _normalized(messages.beliefs)

    @classmethod
    def fit(
        cls,
        graph: SkipChainGraph,
        labels: np.ndarray,
        num_labels: int,
        example_ids: np.ndarray,
    ) -> "RandomField":
        """Fit the CRF by maximum likelihood, using Adam with gradients approximated from the beliefs.

        ``example_ids`` maps nodes to examples. Features count once per example to avoid overfitting to repeated words.
        """
        _, first_indices = np.unique(
            mix64(graph.features) ^ example_ids.astype(np.uint64), return_index=True
        )
        hashes, counts = np.unique(
            graph.features.ravel()[first_indices], return_counts=True
        )
        features = pa.array(hashes[counts >= MIN_FEATURE_COUNT])
        columns = FeatureIndex(features).columns(graph)
        one_hot = np.eye(num_labels, dtype=np.float32)[:, labels]
        weights = AdamOptimizer((num_labels, len(features) + 1))
        couplings = AdamOptimizer((len(graph.edges), num_labels, num_labels))
        observed_pairs = np.array(
            [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
        )

        # Warm-start from the previous step's messages. The weights change slowly, so one sweep per step is enough.
        messages = Messages(np.zeros_like(one_hot), graph.edges)
        for _ in range(TRAINING_STEPS):
            messages.set_evidence(_evidence(weights.values, columns))
            messages.sweep(couplings.values)
            couplings.step(observed_pairs - messages.expected_pairs(couplings.values))
            errors = np.tile(one_hot - _normalized(messages.beliefs), len(columns))
            gradient = np.array(
                [
                    np.bincount(columns.ravel(), error, len(features) + 1)
                    for error in errors
                ]
            )
            gradient[:, -1] = 0
            weights.step(gradient)
        return cls(features, weights.values, couplings.values)

    @cached_property
    def _index(self) -> "FeatureIndex":
        return FeatureIndex(self.features)


class FeatureIndex:
    """A hash table mapping feature hashes to weight columns, with a binary search fallback for slot collisions."""

    def __init__(self, features: pa.Array):
        hashes = features.to_numpy().astype(np.uint64)
        self._unknown = len(hashes)
        self._bits = len(hashes).bit_length() + 4
        self._hashes, self._order = np.append(hashes, np.uint64(0)), np.append(
            np.argsort(hashes), self._unknown
        )
        self._sorted, slots = np.sort(hashes), self._slots(hashes)
        self._table = np.full(
            1 << self._bits, self._unknown, np.min_scalar_type(self._unknown + 1)
        )
        self._table[slots] = np.where(
            np.bincount(slots)[slots] > 1, self._unknown + 1, np.arange(len(hashes))
        )

    def columns(self, graph: SkipChainGraph) -> np.ndarray:
        """Return the weight column index of each feature in the graph."""
        columns = np.empty(graph.features.shape, np.intp)
        for indices, hashes in zip(
            columns, graph.features.astype(np.uint64, copy=False)
        ):
            entries = self._table.take(self._slots(hashes))
            indices[:] = entries
            np.maximum(
                entries,
                (self._hashes.take(indices, mode="clip") != hashes) * self._unknown,
                out=indices,
            )
            collisions = np.flatnonzero(entries > self._unknown)
            candidates = self._order[self._sorted.searchsorted(hashes[collisions])]
            indices[collisions] = np.where(
                self._hashes[candidates] == hashes[collisions],
                candidates,
                self._unknown,
            )
        return columns

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits).view(
            np.int64
        )


class Messages:
    """Belief propagation state: the incoming log messages at each edge endpoint and the resulting log ``beliefs``."""

    def __init__(self, evidence: np.ndarray, edges: Sequence[np.ndarray]):
        self._evidence = evidence
        self._edges = edges
        self.beliefs = evidence.copy()
        self._received = [
            np.zeros((2, len(evidence), endpoints.shape[1]), np.float32)
            for endpoints in edges
        ]

    def set_evidence(self, evidence: np.ndarray) -> None:
        """Replace the unary log potentials, keeping the current messages."""
        self.beliefs += evidence - self._evidence
        self._evidence = evidence

    def sweep(self, couplings: np.ndarray) -> None:
        """Update all messages, one edge type and direction at a time."""
        for kind, coupling in enumerate(np.exp(couplings)):
            for end, potential in ((1, coupling.T), (0, coupling)):
                self._send(kind, end, potential)

    def settle(self, couplings: np.ndarray, num_sweeps: int) -> None:
        """Run ``num_sweeps`` sweeps. After the first, only messages whose inputs have changed need updating."""
        # Count changes to each node's incoming messages, and track how many each outgoing message already reflects.
        update_counts = np.zeros(self.beliefs.shape[1], np.intp)
        seen_counts = [np.full(endpoints.shape, -2) for endpoints in self._edges]
        for _, (kind, coupling) in product(
            range(num_sweeps), enumerate(np.exp(couplings))
        ):
            for end, potential in ((1, coupling.T), (0, coupling)):
                sender_counts = update_counts.take(self._edges[kind][1 - end])
                stale_edges = np.flatnonzero(sender_counts != seen_counts[kind][end])
                seen_counts[kind][end] = sender_counts
                if not len(stale_edges):
                    continue
                # When most edges are stale, updating all of them is cheaper than selecting a subset.
                stale_edges = (
                    None if 2 * len(stale_edges) > len(sender_counts) else stale_edges
                )
                delta = self._send(kind, end, potential, stale_edges)
                changed_edges = np.flatnonzero(
                    np.abs(delta, out=delta).max(axis=0) > SETTLED
                )
                changed_edges = (
                    changed_edges if stale_edges is None else stale_edges[changed_edges]
                )
                np.add.at(update_counts, self._edges[kind][end][changed_edges], 1)
                # A message does not affect the reverse message on the same edge.
                seen_counts[kind][1 - end][changed_edges] += 1

    def expected_pairs(self, couplings: np.ndarray) -> np.ndarray:
        """Return the expected count of each label pair for each edge type."""
        expected = []
        for kind, coupling in enumerate(np.exp(couplings)):
            src_probs = self._without_message(kind, 0)
            dst_probs = self._without_message(kind, 1)
            expected.append(
                coupling
                * (
                    src_probs
                    / (src_probs * (coupling @ dst_probs)).sum(axis=0)
                    @ dst_probs.T
                )
            )
        return np.array(expected)

    def _send(
        self,
        kind: int,
        end: int,
        potential: np.ndarray,
        edge_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Update messages to ``end`` on ``edge_indices`` (default: all) of one edge type and return their deltas."""
        endpoints = self._edges[kind]
        received = self._received[kind]
        if edge_indices is not None:
            endpoints = endpoints.take(edge_indices, axis=1)
            received = received.take(edge_indices, axis=2)
        sender_beliefs = self.beliefs.take(endpoints[1 - end], axis=1)
        sender_beliefs -= received[1 - end]
        message = potential @ _normalized(sender_beliefs, out=sender_beliefs)
        np.log(message, out=message)
        delta = np.subtract(message, received[end], out=sender_beliefs)
        for belief, label_delta in zip(self.beliefs, delta):
            np.add.at(belief, endpoints[end], label_delta)
        self._received[kind][end][
            :, slice(None) if edge_indices is None else edge_indices
        ] = message
        return delta

    def _without_message(self, kind: int, end: int) -> np.ndarray:
        return _normalized(
            self.beliefs.take(self._edges[kind][end], axis=1)
            - self._received[kind][end]
        )


class AdamOptimizer:
    """Parameters updated by Adam gradient ascent with L2 regularization (a Gaussian prior)."""

    def __init__(self, shape: tuple[int, ...]):
        self.values, self._mean, self._square = np.zeros((3, *shape), np.float32)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step."""
        gradient, self._steps = gradient - WEIGHT_DECAY * self.values, self._steps + 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        bias_correction = 1 - 0.9**self._steps
        learning_rate = LEARNING_RATE * min(
            1.0, 2 - 2 * (self._steps - 1) / TRAINING_STEPS
        )
        self.values += (
            learning_rate
            * self._mean
            / bias_correction
            / (np.sqrt(self._square / bias_correction) + 1e-3)
        )


def _evidence(weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    # Gather each feature's weights as one contiguous row, which NumPy does fastest for eight elements. Use the scalar
    # type to get a fresh dtype, because ``np.add.at`` is many times slower with an unpickled dtype.
    num_labels = len(weights)
    scalar_type = weights.dtype.type
    feature_weights = np.zeros((weights.shape[1], max(num_labels, 8)), scalar_type)
    feature_weights[:, :num_labels] = weights.T
    node_scores = feature_weights.take(columns[0], axis=0)
    for feature_indices in columns[1:]:
        node_scores += feature_weights.take(feature_indices, axis=0)
    evidence = node_scores.T[:num_labels].copy()
    evidence[0] += DEFAULT_LABEL_ODDS
    return evidence


def _normalized(log_values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    values = np.subtract(log_values, log_values.max(axis=0), out=out)
    np.exp(np.clip(values, -60, 0, out=values), out=values)
    values /= values.sum(axis=0)
    return values
