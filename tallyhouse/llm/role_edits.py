"""Minimum-cost repair of a role sequence into a dialogue: an optional system turn, then alternating user and assistant.

A *signature* has one letter per row: s, u, a or o for its role (uppercase if its text is truncated), or x for a row
that must be deleted; $ ends a conversation. Every range of rows has a transfer matrix holding the minimum cost between
each pair of dialogue states. Concatenating two ranges takes the min-plus product of their matrices, so each rule of a
grammar over many signatures costs one product, regardless of its expanded length or how often it occurs.

An entry's audit string (the initials of its edits) is stored as a rope: the entry records the state between the rule's
two halves. To break ties without materialising audit strings, each entry also stores the rank of its audit string
within its matrix. Inserts are attached to the following row, so no left-half audit string is a prefix of another, and
comparing ranks is equivalent to comparing the full strings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

from .grammar import build_grammar

SYMBOLS = "suaoSUAOx$"
# OUTSIDE is both the initial state and the state after a conversation ends.
OUTSIDE, AFTER_SYSTEM, AFTER_USER, AFTER_REPLY = STATES = range(4)
_NEXT_STATE = {
    (OUTSIDE, "s"): AFTER_SYSTEM,
    (OUTSIDE, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_REPLY,
    (AFTER_REPLY, "u"): AFTER_USER,
}
# Matrix entries are encoded as cost * _RANKS + the rank of the audit string.
_RANKS = len(STATES) ** 2
_INFINITE_COST = 1 << 50


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; `truncated` is added for each truncated row that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insert has to cost something"
            )


class Edit(NamedTuple):
    """An edit operation (Keep, Rerole, Delete or Insert), identified by its initial, with the new role if any."""

    initial: str
    role: str | None = None


def audit_of(edits: Iterable[Edit]) -> str:
    return "".join(edit.initial for edit in edits)


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the role that an edit assigns to the next turn, and the state after that turn."""
    return ("assistant", AFTER_REPLY) if state == AFTER_USER else ("user", AFTER_USER)


def _enumerate_transitions(
    symbol: str, state: int, costs: EditCosts
) -> Iterable[tuple[int, int, list[Edit]]]:
    """Yield (end state, cost, edits) for each way to consume a symbol. A third insert would only revisit a state."""
    inserts: list[Edit] = []
    for _ in range(3):
        insert_cost, (role, next_state) = costs.insert * len(
            inserts
        ), _get_expected_turn(state)
        keep_cost = insert_cost + costs.truncated * symbol.isupper()
        if symbol != "$":
            yield state, insert_cost + costs.delete, [*inserts, Edit("D")]
        elif state in (OUTSIDE, AFTER_REPLY):
            yield OUTSIDE, insert_cost, inserts
        if symbol not in "x$":
            yield next_state, keep_cost + costs.rerole, [*inserts, Edit("R", role)]
        if (state, symbol.lower()) in _NEXT_STATE:
            yield _NEXT_STATE[state, symbol.lower()], keep_cost, [*inserts, Edit("K")]
        inserts = [*inserts, Edit("I", role)]
        state = next_state


def _build_terminal_matrices(
    costs: EditCosts,
) -> tuple[np.ndarray, dict[tuple[int, int, int], list[Edit]]]:
    """Return the transfer matrix of each terminal symbol and the edits for each entry, which form the rope leaves."""
    matrices = np.full(
        (len(SYMBOLS), len(STATES), len(STATES)), _INFINITE_COST * _RANKS
    )
    leaves = {}
    for terminal, symbol in enumerate(SYMBOLS):
        best = {}
        for start in STATES:
            for end, cost, edits in _enumerate_transitions(symbol, start, costs):
                candidate = cost, audit_of(edits), edits
                best[start, end] = min(best.get((start, end), candidate), candidate)
        audits = sorted({audit for _, audit, _ in best.values()})
        for entry, (cost, audit, edits) in best.items():
            matrices[terminal, *entry], leaves[terminal, *entry] = (
                cost * _RANKS + audits.index(audit),
                edits,
            )
    return matrices, leaves


def min_plus_multiply(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min-plus products of two matrix stacks, and the intermediate state on each entry's optimal path."""
    left_costs, left_ranks = divmod(left[..., None], _RANKS)
    right_costs, right_ranks = divmod(right[:, None], _RANKS)
    path_keys = (
        (left_costs + right_costs) * _RANKS + left_ranks
    ) * _RANKS + right_ranks
    costs, audit_keys = divmod(path_keys.min(axis=2), _RANKS**2)
    ranks = (audit_keys[:, None, None] < audit_keys[..., None, None]).sum(axis=(3, 4))
    return np.minimum(costs, _INFINITE_COST) * _RANKS + ranks, path_keys.argmin(
        axis=2
    ).astype(np.int8)


class GrammarRepairSolver:
    """Computes the transfer matrices and audit ropes of many signatures bottom-up over a shared grammar."""

    def __init__(self, signatures: Iterable[str], costs: EditCosts = EditCosts()):
        self.grammar = build_grammar(
            ([*map(SYMBOLS.index, signature)] for signature in signatures), len(SYMBOLS)
        )
        terminal_matrices, self._leaves = _build_terminal_matrices(costs)
        heights = [0] * len(SYMBOLS)
        for left, right in self.grammar.rules:
            heights.append(max(heights[left], heights[right]) + 1)
        self._matrices = np.resize(
            terminal_matrices, (len(heights), *terminal_matrices.shape[1:])
        )
        self._middles = np.zeros(self._matrices.shape, np.int8)
        children = np.array(self.grammar.rules, np.int64).reshape(-1, 2)
        for level in np.split(np.argsort(heights), np.cumsum(np.bincount(heights)))[
            1:-1
        ]:
            operands = self._matrices[children[level - len(SYMBOLS)].T]
            self._matrices[level], self._middles[level] = min_plus_multiply(*operands)

    def matrix(self, signature_index: int) -> np.ndarray:
        """Return a signature's transfer matrix, flattened in row-major order."""
        return self._matrices[self.grammar.roots[signature_index]].ravel()

    def cheapest(
        self, signature_index: int, start: int = OUTSIDE, end: int = OUTSIDE
    ) -> tuple[int, list[Edit]]:
        """Return the cost and edits of a signature's minimum-cost path, breaking ties by the smallest audit string."""
        root = self.grammar.roots[signature_index], start, end
        edits, stack = [], [root]
        while stack:
            symbol, from_state, to_state = node = stack.pop()
            if symbol < len(SYMBOLS):
                edits += self._leaves[node]
            else:
                (left, right), mid_state = self.grammar.rules[
                    symbol - len(SYMBOLS)
                ], self._middles.item(node)
                stack += [(right, mid_state, to_state), (left, from_state, mid_state)]
        return self._matrices.item(root) // _RANKS, edits


def find_boundary_states(matrices: np.ndarray) -> list[int]:
    """Return the optimal path's states before, between and after a conversation's chunks, given their matrices."""
    level = matrices.reshape(-1, len(STATES), len(STATES))
    mid_states_by_level = []
    while len(level) > 1:
        n_paired = len(level) // 2 * 2
        products, mid_states = min_plus_multiply(
            level[0:n_paired:2], level[1:n_paired:2]
        )
        level = np.concatenate([products, level[n_paired:]])
        mid_states_by_level.append(mid_states)
    states = np.array([OUTSIDE, OUTSIDE])
    for mid_states in reversed(mid_states_by_level):
        pair_indices = np.arange(len(mid_states))
        states = np.insert(
            states,
            pair_indices + 1,
            mid_states[pair_indices, states[pair_indices], states[pair_indices + 1]],
        )
    return states.tolist()
