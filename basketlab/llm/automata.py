"""Compile regular expressions into a single minimal DFA over bytes.

Patterns may use ASCII literals and character classes, groups, alternation, greedy quantifiers and
the ``i`` and ``s`` flags. Anchors, lookarounds and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe delimiter.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_TEXT_BYTES = frozenset(range(SEPARATOR[0]))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """Table-driven deterministic finite automaton (DFA). State 0 is the start state.

    ``classes`` maps each byte to its equivalence class, which is a column of ``transitions``
    (one row per state). ``accepts[state, pattern]`` is true if the state accepts that pattern.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into fixed-size lanes for a vectorized pass that speculatively begins
        each lane in the start state. Lanes that actually begin in another state are then rescanned
        until they converge with the speculative trace, usually within a byte or two.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        symbols = data.ljust(num_lanes * _LANE_BYTES, SEPARATOR).translate(self.classes)
        columns = (
            np.frombuffer(symbols, dtype=np.uint8).reshape(num_lanes, _LANE_BYTES).T
        )
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        trace = np.empty(columns.shape, dtype=np.uint16)
        lane_states = np.zeros(num_lanes, dtype=np.intp)
        for step, column in enumerate(columns):
            trace[step] = lane_states = table.take(lane_states * num_classes + column)

        states = trace.T.ravel()
        states_view = memoryview(states)
        table_view = memoryview(table)
        pos = 0
        for lane in (np.flatnonzero(lane_states[:-1]) + 1).tolist():
            pos = max(pos, lane * _LANE_BYTES)
            while pos < len(data):
                state = table_view[states_view[pos - 1] * num_classes + symbols[pos]]
                if state == states_view[pos]:
                    break
                states_view[pos] = state
                pos += 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the first pattern's longest match at ``start``, or None."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        dead_state = transitions[0, self.classes[SEPARATOR[0]]]
        state, end = 0, start if accepts[0, 0] else None
        for pos in range(start, len(data)):
            state = transitions[state, self.classes[data[pos]]]
            if state == dead_state:
                break
            if accepts[state, 0]:
                end = pos + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile ``pattern`` into a DFA for use with :meth:`Automaton.longest_match`."""
    return _minimize(_determinize(_NFA([pattern], backwards=False), restart=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a single DFA that scans reversed text and accepts at each match's start position."""
    return _minimize(_determinize(_NFA(patterns, backwards=True), restart=True))


class _NFA:
    """Multi-pattern NFA built with Thompson's construction. State 0 is the start state."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        self.free_moves: list[list[int]] = [[]]
        self.byte_moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self._backwards = backwards
        trees = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        self.ends = [
            self._sequence(tree, self._after(0), tree.state.flags) for tree in trees
        ]

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(visited)

    def _after(self, *sources: int) -> int:
        state = len(self.free_moves)
        self.free_moves.append([])
        self.byte_moves.append([])
        for source in sources:
            self.free_moves[source].append(state)
        return state

    def _sequence(self, nodes: Sequence, state: int, flags: int) -> int:
        for opcode, operand in reversed(nodes) if self._backwards else nodes:
            state = self._node(opcode, operand, state, flags)
        return state

    def _node(self, opcode: int, operand: Sequence, state: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, nodes = operand
            return self._sequence(nodes, state, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            return self._after(
                *[self._sequence(nodes, state, flags) for nodes in operand[1]]
            )
        if opcode is syntax.MAX_REPEAT:
            min_count, max_count, nodes = operand
            for _ in range(min_count):
                state = self._sequence(nodes, state, flags)
            if max_count is syntax.MAXREPEAT:
                loop_state = self._after(state)
                self.free_moves[self._sequence(nodes, loop_state, flags)].append(
                    loop_state
                )
                return self._after(loop_state)
            for _ in range(max_count - min_count):
                state = self._after(state, self._sequence(nodes, state, flags))
            return state
        target = self._after()
        self.byte_moves[state].append((_build_byte_set(opcode, operand, flags), target))
        return target


def _build_byte_set(opcode: int, operand: Sequence | int, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - set(b"\n")
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _build_byte_set(syntax.LITERAL, operand, flags)
    if opcode is syntax.IN:
        negated = operand[0][0] is syntax.NEGATE
        charset = frozenset().union(
            *[_build_byte_set(*item, flags) for item in operand[negated:]]
        )
        return _TEXT_BYTES - charset if negated else charset
    if opcode is syntax.LITERAL:
        members = bytes([operand])
    elif opcode is syntax.RANGE:
        members = bytes(range(operand[0], operand[1] + 1))
    elif opcode is syntax.CATEGORY:
        members = b"".join(re.findall(_CATEGORIES[operand], bytes(range(256))))
    else:
        raise ValueError(f"a pattern uses {opcode}, which the automaton cannot express")
    return _TEXT_BYTES & set(
        members + members.swapcase() if flags & re.IGNORECASE else members
    )


def _determinize(nfa: _NFA, restart: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction. With ``restart``, matching is unanchored."""
    byte_sets = list(
        {byte_set: None for edges in nfa.byte_moves for byte_set, _ in edges}
    )
    memberships = np.array(
        [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    )
    classes, representatives = _factorize_rows(memberships)
    columns = {byte_set: {classes[byte] for byte in byte_set} for byte_set in byte_sets}

    subsets = [nfa.closure([0])]
    state_ids = {subsets[0]: 0}
    transitions = []
    for subset in subsets:
        targets = [[0] if restart else [] for _ in representatives]
        for state in subset:
            for byte_set, target in nfa.byte_moves[state]:
                for column in columns[byte_set]:
                    targets[column].append(target)
        successors = [nfa.closure(states) for states in targets]
        for successor in successors:
            if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                subsets.append(successor)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use fewer {{n}} counts"
            )
        transitions.append([state_ids[successor] for successor in successors])
    accepts = np.array(
        [[end in subset for end in nfa.ends] for subset in subsets], dtype=bool
    )
    return Automaton(bytes(classes.tolist()), np.array(transitions), accepts)


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining the state partition until it is stable."""
    groups, representatives = _factorize_rows(dfa.accepts)
    while True:
        new_groups, new_representatives = _factorize_rows(
            np.column_stack([groups, groups[dfa.transitions]])
        )
        if len(new_representatives) == len(representatives):
            transitions = groups[dfa.transitions[representatives]]
            return Automaton(dfa.classes, transitions, dfa.accepts[representatives])
        groups = new_groups
        representatives = new_representatives


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's integer code, in first-seen order, and the first row index of each code."""
    code_by_row: dict[bytes, int] = {}
    codes = np.array(
        [code_by_row.setdefault(row.tobytes(), len(code_by_row)) for row in rows]
    )
    return codes, np.unique(codes, return_index=True)[1]
