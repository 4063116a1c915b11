"""Reference implementation of conversation repair: one conversation at a time, row by row, with full audit strings."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise


def _is_valid_transition(state: str, role: str) -> bool:
    return state + role[:1] in ("^s", "^u", "su", "ua", "au")


def find_min_cost_repair(rows: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the minimum-cost repair of (role, text, fault) rows.

    Uses dynamic programming, where the state is the first letter of the last role.
    """

    def update_best(best, state, cost, audit, turns):
        best[state] = min(best.get(state, (cost, audit, turns)), (cost, audit, turns))

    def apply_insertions(best):
        for role in ("user", "assistant") * 3:
            for state, (cost, audit, turns) in list(best.items()):
                if _is_valid_transition(state, role):
                    update_best(
                        best, role[0], cost + 2, audit + "I", (*turns, (role, ""))
                    )
        return best

    best = {"^": (0, "", ())}
    for role, text, fault in rows:
        prev_best, best = apply_insertions(best), {}
        candidate_edits = (
            []
            if fault in ("blank", "duplicate")
            else [("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)]
        )
        for state, (cost, audit, turns) in prev_best.items():
            update_best(best, state, cost + 3, audit + "D", turns)
            for edit, new_role, edit_cost in candidate_edits:
                if _is_valid_transition(state, new_role):
                    update_best(
                        best,
                        new_role[0],
                        cost + edit_cost + (fault == "truncated"),
                        audit + edit,
                        (*turns, (new_role, text)),
                    )
    return min(
        repair for state, repair in apply_insertions(best).items() if state in "^a"
    )


def detect_turn_faults(messages: list[tuple[str, str]]) -> list[str]:
    def classify_turn(index: int, text: str) -> str:
        non_whitespace = re.sub("[\x20\x09-\x0d]", "", text)
        if not non_whitespace:
            return "blank"
        return (
            "duplicate"
            if messages[index] in messages[:index]
            else "" if non_whitespace[-1] in ".!?" else "truncated"
        )

    return [classify_turn(index, text) for index, (_, text) in enumerate(messages)]


def compute_reference_repairs(rows) -> tuple[Counter, Counter]:
    """Return the expected report and repaired turns for (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    report = Counter()
    repaired = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for is_numbered, turn, *_ in conv_rows if is_numbered
        }
        faults = detect_turn_faults(messages)
        cost, audit, turns = find_min_cost_repair(
            [(*row, fault) for row, fault in zip(messages, faults)]
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        digest = sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        report[
            conv_id,
            n_gaps,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            n_invalid_transitions,
            cost,
            audit,
            digest,
        ] = 1
        repaired.update((conv_id, index, *turn) for index, turn in enumerate(turns))
    return report, repaired
