"""Re-Pair grammar compression (Larsson and Moffat, 2000) of multiple sequences, with shared rules for repeats."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import batched, groupby, pairwise
from typing import NamedTuple

_BORDER, _ABSORBED = -1, -2


class Grammar(NamedTuple):
    """Symbol `n_terminals + r` expands to the two earlier symbols `rules[r]`. `roots` has one symbol per sequence."""

    n_terminals: int
    rules: list[tuple[int, int]]
    roots: list[int]


def _replace_repeated_pairs(symbols: list[int], grammar: Grammar) -> None:
    """Replace the most frequent pair in place with the symbol of a new rule, repeating until no pair occurs twice."""
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions: dict[tuple[int, int], set[int]] = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        if _BORDER not in pair:
            pair_positions[pair].add(pos)
    heap = [(-len(positions), pair) for pair, positions in pair_positions.items()]
    heapify(heap)
    while heap and -heap[0][0] > 1:
        priority, pair = heappop(heap)
        if len(pair_positions[pair]) != -priority:
            heappush(heap, (-len(pair_positions[pair]), pair))
            continue
        new_symbol = grammar.n_terminals + len(grammar.rules)
        new_pairs = set()
        grammar.rules.append(pair)
        for pos in sorted(pair_positions.pop(pair)):
            # Pairs overlap in a run of identical symbols, so skip those consumed by the previous replacement.
            if symbols[pos] == _ABSORBED:
                continue
            left = prev_pos[pos]
            absorbed_pos = next_pos[pos]
            right = next_pos[next_pos[pos]]
            pair_positions[symbols[left], pair[0]].discard(left)
            pair_positions[pair[1], symbols[right]].discard(absorbed_pos)
            symbols[pos], symbols[absorbed_pos], next_pos[pos], prev_pos[right] = (
                new_symbol,
                _ABSORBED,
                right,
                pos,
            )
            for start, new_pair in (
                (left, (symbols[left], new_symbol)),
                (pos, (new_symbol, symbols[right])),
            ):
                if _BORDER not in new_pair:
                    pair_positions[new_pair].add(start)
                    new_pairs.add(new_pair)
        for new_pair in new_pairs:
            heappush(heap, (-len(pair_positions[new_pair]), new_pair))


def build_grammar(sequences: Iterable[Sequence[int]], n_terminals: int) -> Grammar:
    """Build a shared grammar for sequences of terminals, all of which must be non-empty.

    After pair replacement, the remaining symbols of each sequence are merged into a balanced binary tree.
    """
    grammar, symbols = Grammar(n_terminals, [], []), [_BORDER]
    for sequence in sequences:
        symbols += [*sequence, _BORDER]
    _replace_repeated_pairs(symbols, grammar)

    def merge_pair(pair: tuple[int, ...]) -> int:
        if len(pair) == 1:
            return pair[0]
        grammar.rules.append(pair)
        return n_terminals + len(grammar.rules) - 1

    for is_border, group in groupby(
        (symbol for symbol in symbols if symbol != _ABSORBED), _BORDER.__eq__
    ):
        if not is_border:
            remaining = list(group)
            while len(remaining) > 1:
                remaining = list(map(merge_pair, batched(remaining, 2)))
            grammar.roots.extend(remaining)
    return grammar
