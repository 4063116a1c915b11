"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import batched, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    repaired_conversations,
    explode_repaired_turns,
)
from tallyhouse.llm.grammar import Grammar, build_grammar
from tallyhouse.llm.role_edits import (
    EditCosts,
    GrammarRepairSolver,
    audit_of,
    find_boundary_states,
)

from .plain_repair import find_min_cost_repair, compute_reference_repairs
from .samples import collect_row_counts, generate_text

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
signature_strategy = st.lists(
    st.sampled_from([*"suaoSUAOx", "ua", "uaua", "uuuu"]), max_size=30
).map("".join)


def expand_symbol(grammar: Grammar, symbol: int) -> list[int]:
    if symbol < grammar.n_terminals:
        return [symbol]
    return [
        terminal
        for child in grammar.rules[symbol - grammar.n_terminals]
        for terminal in expand_symbol(grammar, child)
    ]


def row_by_row(signature: str) -> tuple[int, str]:
    faults = (
        "blank" if symbol == "x" else "truncated" * symbol.isupper()
        for symbol in signature
    )
    return find_min_cost_repair(
        [(ROLES[symbol.lower()], "", fault) for symbol, fault in zip(signature, faults)]
    )[:2]


def solve_repairs(
    signatures: list[str], costs: EditCosts = EditCosts()
) -> list[tuple[int, str]]:
    solver = GrammarRepairSolver([signature + "$" for signature in signatures], costs)
    return [
        (cost, audit_of(edits))
        for cost, edits in map(solver.cheapest, range(len(signatures)))
    ]


def generate_messy_turns(seed: int, conv_id: int | None, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    edge_case_roles = ["system", "user", "tool", "agent", "", None]
    edge_case_texts = [None, "", " \v\f\r", "Again.", "cut", "é? \n"]
    return [
        (
            conv_id,
            rng.choices([turn, turn + 2, None], [12, 2, 1])[0],
            (
                rng.choice(edge_case_roles)
                if rng.random() < 0.2
                else ("user", "assistant")[turn % 2]
            ),
            (
                rng.choice(edge_case_texts)
                if rng.random() < 0.3
                else generate_text(seed + turn, 5) + rng.choice(".!? ")
            ),
        )
        for turn in range(n_rows)
    ]


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=8))
def test_grammar_expands_to_input_sequences(sequences):
    grammar = build_grammar(sequences, 3)
    assert [expand_symbol(grammar, root) for root in grammar.roots] == sequences


def test_grammar_merges_most_frequent_pair_first_and_shares_rules():
    grammar = build_grammar([[0, 1, 2], [1, 2, 0, 1, 2], [0, 1, 2]], 3)
    assert grammar.rules == [(1, 2), (0, 3), (3, 4)]
    assert grammar.roots == [4, 5, 4]


def test_long_alternating_conversation_compresses_to_few_rules():
    solver = GrammarRepairSolver(["s" + "ua" * 50_000 + "u$", "ua" * 20_000 + "$"])
    assert len(solver.grammar.rules) < 40
    cost, edits = solver.cheapest(0)
    assert (cost, audit_of(edits)) == (2, "K" * 100_002 + "I")


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_short_signature_repairs_match_brute_force(costs):
    def brute_force_repair(signature: str) -> tuple[int, str]:
        inserts = [
            ("I" * len(roles), roles, costs.insert * len(roles))
            for roles in ("", "u", "a", "ua", "au")
        ]
        choices = [inserts]
        for symbol in signature:
            penalty = costs.truncated * symbol.isupper()
            retain_edits = [
                ("K", symbol.lower(), penalty),
                *(("R", role, costs.rerole + penalty) for role in "ua"),
            ]
            choices += [
                [("D", "", costs.delete), *(retain_edits if symbol != "x" else [])],
                inserts,
            ]
        candidates = (zip(*edits) for edits in product(*choices))
        return min(
            (sum(cost), "".join(audit))
            for audit, roles, cost in candidates
            if re.fullmatch(valid_pattern, "".join(roles))
        )

    valid_pattern = "(s?(ua)+)?"
    cases = [
        "".join(symbols)
        for length in range(3)
        for symbols in product("suaoSUAx", repeat=length)
    ]
    cases += ["ssa", "aUa", "Sxo", "uus", "AAA", "sus"]
    assert solve_repairs(cases, costs) == list(map(brute_force_repair, cases))


@settings(max_examples=200)
@given(st.lists(signature_strategy, max_size=10))
def test_grammar_solver_matches_row_by_row_reference(signatures):
    assert solve_repairs(signatures) == list(map(row_by_row, signatures))


@settings(max_examples=200)
@given(signature_strategy, st.integers(1, 9))
def test_parts_solved_between_boundary_states_match_full_repair(signature, part_rows):
    parts = list(map("".join, batched(signature + "$", part_rows)))
    solver = GrammarRepairSolver(parts)
    states = find_boundary_states(
        np.array([solver.matrix(i) for i in range(len(parts))])
    )
    costs, edits = zip(
        *(solver.cheapest(i, *boundary) for i, boundary in enumerate(pairwise(states)))
    )
    assert (sum(costs), "".join(map(audit_of, edits))) == row_by_row(signature)


def test_repairs_match_hand_computed_examples(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello"),
    ]
    rows += [
        (1, 5, "tool", " "),
        (1, 6, "user", "Why?"),
        (2, 1, "assistant", "Because."),
    ]
    parts_df = repair_conversations(table(rows, TURN_SCHEMA))
    first_digest = sha256(b"system:Be brief.\nuser:Hi!\nassistant:Why?").hexdigest()
    second_digest = sha256(b"user:\nassistant:Because.").hexdigest()
    # KKDRDKI also costs 11, but ties are broken lexicographically.
    expected = [
        (1, 2, 1, 1, 1, 4, 11, "KKDDDR", first_digest),
        (2, 0, 0, 0, 0, 0, 2, "IK", second_digest),
    ]
    assert collect_row_counts(build_repair_report(parts_df)) == Counter(expected)
    assert sorted(
        collect_row_counts(
            explode_repaired_turns(parts_df),
            "conv_id",
            "turn",
            "role",
            "edit",
            "source_turn",
        )
    ) == [
        (1, 0, "system", "K", 0),
        (1, 1, "user", "K", 1),
        (1, 2, "assistant", "R", 6),
        (2, 0, "user", "I", None),
        (2, 1, "assistant", "K", 1),
    ]


@pytest.mark.parametrize("part_rows", [1, 7, 1024])
def test_edge_case_repairs_are_independent_of_part_size(table, part_rows):
    rows = [
        row
        for conv_id in range(60)
        for row in generate_messy_turns(conv_id * 100, conv_id, conv_id % 25 + 1)
    ]
    rows += [
        *generate_messy_turns(7, None, 20),
        (70, None, None, None),
        *[(71, 3, "user", "Same.")] * 40,
    ]
    rows += [
        (72, 0, "user", generate_text(1, 120_000)),
        (72, 1, "assistant", "Yes." + " " * 200_000),
    ]
    parts_df = repair_conversations(table(rows, TURN_SCHEMA), part_rows=part_rows)
    expected_report, expected_turns = compute_reference_repairs(rows)
    assert collect_row_counts(build_repair_report(parts_df)) == expected_report
    assert (
        collect_row_counts(
            explode_repaired_turns(parts_df), "conv_id", "turn", "role", "text"
        )
        == expected_turns
    )


def test_skewed_conversation_is_split_into_bounded_parts(table):
    rows = [
        *generate_messy_turns(1, 1, 1500),
        *[(1, 700, "user", "Stuck.")] * 1500,
        *generate_messy_turns(2, 2, 30),
    ]
    parts_df = repair_conversations(table(rows, TURN_SCHEMA), part_rows=100)
    sizes = [
        len(audit.replace("I", ""))
        for (audit,) in parts_df.filter("conv_id = 1").select("audit").collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 200
    assert (
        collect_row_counts(build_repair_report(parts_df))
        == compute_reference_repairs(rows)[0]
    )


def test_unskewed_conversations_are_shuffled_once(spark, sample_dir, sample):
    repaired_df = repaired_conversations(spark, sample_dir)
    assert (
        len(
            re.findall(
                "Exchange hashpartitioning.*REPARTITION",
                repaired_df._jdf.queryExecution().simpleString(),
            )
        )
        == 1
    )
    expected = compute_reference_repairs(
        row.values() for row in sample("conversations")
    )[1]
    assert (
        collect_row_counts(repaired_df, "conv_id", "turn", "role", "text") == expected
    )


def test_handles_empty_conversations(table):
    parts_df = repair_conversations(table([], TURN_SCHEMA))
    assert (
        build_repair_report(parts_df).count()
        == explode_repaired_turns(parts_df).count()
        == 0
    )
    empty_report = (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    expected_ids_df = table([(1,), (1,), (None,)], "conv_id BIGINT")
    assert collect_row_counts(
        build_repair_report(parts_df, expected_ids_df)
    ) == Counter([(1, *empty_report), (None, *empty_report)])


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
