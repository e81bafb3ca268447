"""A skip-chain conditional random field (Sutton and McCallum 2004) with loopy belief propagation.

Chain edges between adjacent tokens share one potential table, and skip edges between mentions of the same token
share another. Skip edges form a star whose hub is the mention with the strongest local evidence against label 0,
so that evidence is one edge from every mention, regardless of count or distance. Repeated mentions are not
independent, so the hub averages their messages and uninformative mentions cannot outweigh its evidence by sheer
number. Score arrays have shape ``(n_labels, n_tokens)``.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.tokens import mark_run_starts

CHAIN, SKIP = 0, 1
# A message has converged when the log odds between any two labels change by no more than this.
TOLERANCE = 1e-2
# Messages that reverse direction more often than this are increasingly damped, so oscillations in loops converge.
UNDAMPED_ITERATIONS = 4

_FULL_SWEEPS = 4
_LOG_ZERO = np.float32(-60)


@dataclass(frozen=True)
class SkipChainGraph:
    """CRF input for a token sequence.

    ``features`` has one row of feature ids per template. ``skips`` pairs one member of each mention group with
    every other member. ``allowed`` is a mask of the valid labels for each token.
    """

    features: np.ndarray
    skips: tuple[np.ndarray, np.ndarray]
    allowed: np.ndarray


class _Edges:
    """Edges of one type. Axis 0 of ``ends``, ``shares`` and ``messages`` selects the left or right endpoint."""

    def __init__(
        self, endpoints: np.ndarray, message_weights: np.ndarray, potentials: np.ndarray
    ):
        self.ends = endpoints
        self.shares = message_weights.astype(potentials.dtype)
        self.factor = np.exp(potentials)
        self.messages = np.zeros(
            (2, len(potentials), endpoints.shape[1]), potentials.dtype
        )
        self._last_moves, self._turns = np.zeros_like(self.messages), np.zeros_like(
            self.shares
        )

    @classmethod
    def chain(cls, n_tokens: int, potentials: np.ndarray) -> "_Edges":
        """Build linear-chain edges connecting each token to the next."""
        return cls(
            np.arange(n_tokens - 1) + np.arange(2)[:, None],
            np.ones((2, n_tokens - 1)),
            potentials,
        )

    @classmethod
    def stars(
        cls,
        skips: tuple[np.ndarray, np.ndarray],
        beliefs: np.ndarray,
        potentials: np.ndarray,
    ) -> "_Edges":
        """Build skip edges connecting each mention to the hub of its group."""
        roots = np.unique(skips[0])
        groups, members = (np.concatenate([roots, side]) for side in skips)
        member_beliefs = beliefs.take(members, axis=1)
        order = np.lexsort((member_beliefs[0] - member_beliefs[1:].max(axis=0), groups))
        members = members[order]
        is_hub = mark_run_starts(groups[order])
        star_ids = np.cumsum(is_hub)[~is_hub] - 1
        hubs = members[is_hub][star_ids]
        leaves = members[~is_hub]
        endpoints = np.stack([np.minimum(hubs, leaves), np.maximum(hubs, leaves)])
        return cls(
            endpoints,
            np.where(endpoints == hubs, 1 / np.bincount(star_ids)[star_ids], 1),
            potentials,
        )

    def cavities(self, beliefs: np.ndarray) -> list[np.ndarray]:
        """Return the cavity distributions: the beliefs at both endpoints of each edge, excluding its own messages."""
        return [
            _softmax(beliefs.take(nodes, axis=1) - msg)
            for nodes, msg in zip(self.ends, self.messages)
        ]

    def start_chain(self, beliefs: np.ndarray) -> np.ndarray:
        """Run the initial full sweeps over a chain and return the tokens changed by the last sweep.

        These sweeps update nearly every token, so slicing is cheaper than indexing individual edges.
        """
        backward, forward = self.messages
        for _ in range(_FULL_SWEEPS):
            left = _softmax(beliefs[:, :-1] - backward)
            right = _softmax(beliefs[:, 1:] - forward)
            deltas = (
                np.log(self.factor @ right) - backward,
                np.log(self.factor.T @ left) - forward,
            )
            for values, delta in zip(
                (backward, forward, beliefs[:, :-1], beliefs[:, 1:]), deltas * 2
            ):
                values += delta
        return self.ends[
            np.stack([np.ptp(delta, axis=0) > TOLERANCE for delta in deltas])
        ]

    def send(self, beliefs: np.ndarray, is_active: np.ndarray) -> np.ndarray:
        """Update messages and ``beliefs`` in place along the edges of active tokens; return the tokens that changed."""
        edges = np.flatnonzero(is_active.take(self.ends).any(axis=0))
        endpoints, weights, messages = (
            arr.take(edges, axis=-1) for arr in (self.ends, self.shares, self.messages)
        )
        left, right = (
            _softmax(beliefs.take(nodes, axis=1) - msg)
            for nodes, msg in zip(endpoints, messages)
        )
        deltas = (
            weights[:, None] * np.log([self.factor @ right, self.factor.T @ left])
            - messages
        )
        deltas *= (
            UNDAMPED_ITERATIONS
            / np.maximum(self._turns.take(edges, axis=1), UNDAMPED_ITERATIONS)[:, None]
        )
        has_changed = np.ptp(deltas, axis=1) > TOLERANCE
        last_deltas = self._last_moves.take(edges, axis=2)
        sides, reversed_idx = np.nonzero(
            has_changed & ((deltas * last_deltas).min(axis=1) < 0)
        )
        self._turns[sides, edges[reversed_idx]] += 1
        np.copyto(last_deltas, deltas, where=np.abs(deltas) > TOLERANCE)
        for side, label in np.ndindex(deltas.shape[:2]):
            self._last_moves[side, label][edges] = last_deltas[side, label]
            np.add.at(self.messages[side, label], edges, deltas[side, label])
            np.add.at(beliefs[label], endpoints[side], deltas[side, label])
        return endpoints[has_changed]


def _propagate_beliefs(
    beliefs: np.ndarray,
    seed_tokens: np.ndarray,
    new_edges: _Edges,
    *converged_edges: _Edges
) -> None:
    """Pass messages until convergence, first along ``new_edges`` at ``seed_tokens``, then wherever beliefs change."""
    is_active = np.zeros((1 + len(converged_edges), beliefs.shape[1]), dtype=bool)
    is_active[0, seed_tokens] = True
    while is_active.any():
        for edges, token_mask in zip((new_edges, *converged_edges), is_active):
            if token_mask.any():
                changed_tokens = edges.send(beliefs, token_mask)
                token_mask[:] = False
                is_active[:, changed_tokens] = True


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: ``weights`` indexed by feature and label, ``transitions`` by edge type and label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def labels(self, graph: SkipChainGraph) -> np.ndarray:
        """Predict the most probable label for each token."""
        return self._propagate(graph)[0].argmax(axis=0)

    def _propagate(
        self, graph: SkipChainGraph
    ) -> tuple[np.ndarray, tuple[_Edges, _Edges]]:
        """Run belief propagation and return the converged log beliefs with the chain and skip edges."""
        beliefs = np.ascontiguousarray(
            sum(self.weights.take(row, axis=0) for row in graph.features).T
        )
        beliefs[~graph.allowed] = 10 * _LOG_ZERO
        chain_edges = _Edges.chain(beliefs.shape[1], self.transitions[CHAIN])
        _propagate_beliefs(beliefs, chain_edges.start_chain(beliefs), chain_edges)
        skip_edges = _Edges.stars(graph.skips, beliefs, self.transitions[SKIP])
        _propagate_beliefs(beliefs, skip_edges.ends, skip_edges, chain_edges)
        return beliefs, (chain_edges, skip_edges)

    def _gradient(
        self, graph: SkipChainGraph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the negative log-likelihood gradient from the beliefs, as expected minus observed counts."""
        beliefs, edge_sets = self._propagate(graph)
        residuals = _softmax(beliefs) - targets
        feature_ids = graph.features.ravel()
        weight_grads = [
            np.bincount(
                feature_ids, np.tile(row, len(graph.features)), len(self.weights)
            )
            for row in residuals
        ]
        transition_grads = []
        for edges in edge_sets:
            (left, right), (left_cavity, right_cavity), factor = (
                edges.ends,
                edges.cavities(beliefs),
                edges.factor,
            )
            expected = factor * (
                (left_cavity / (left_cavity * (factor @ right_cavity)).sum(axis=0))
                @ right_cavity.T
            )
            transition_grads.append(expected - targets[:, left] @ targets[:, right].T)
        return np.column_stack(weight_grads), np.stack(transition_grads)

    @classmethod
    def fit(
        cls,
        batches: list[tuple[SkipChainGraph, np.ndarray]],
        n_features: int,
        n_labels: int,
        epochs: int = 20,
        l2: float = 0.003,
    ) -> "SkipChainCrf":
        """Maximise the L2-regularised likelihood with AdaGrad, averaging parameters over the last half of training."""
        model = cls(
            np.zeros((n_features, n_labels), np.float32),
            np.zeros((2, n_labels, n_labels), np.float32),
        )
        params = (model.weights, model.transitions)
        grad_sq_sums = [np.ones_like(param) for param in params]
        one_hot = np.eye(n_labels, dtype=np.float32)
        avg_params = [np.zeros_like(param) for param in params]
        for step, (graph, labels) in enumerate(
            batches * epochs, 1 - len(batches) * epochs // 2
        ):
            grads = model._gradient(graph, one_hot[:, labels])
            for param, grad, grad_sq_sum, avg_param in zip(
                params, grads, grad_sq_sums, avg_params
            ):
                grad = np.clip(grad + l2 * param, -5, 5)
                grad_sq_sum += grad**2
                param -= 0.5 * grad / np.sqrt(grad_sq_sum)
                avg_param += (param - avg_param) / max(step, 1)
        return cls(*avg_params)


def _softmax(scores: np.ndarray) -> np.ndarray:
    probabilities = np.exp(np.maximum(scores - scores.max(axis=0), _LOG_ZERO))
    probabilities /= probabilities.sum(axis=0)
    return probabilities
