"""Byte-level regular expressions compiled into deterministic automata.

`compile_scanner` turns several patterns into one minimal automaton that finds the
ends of all their matches in a single pass; `compile_reversed` turns one pattern
into an automaton that walks back from such an end to the match's start. Patterns
may use literals, character sets, groups, alternation, greedy repetition, `.` and
`(?i:...)`; anything else (anchors, look-around, back-references) is refused.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as regex_syntax

import numpy as np

ALL_BYTES = (1 << 256) - 1


@dataclass(frozen=True)
class Automaton:
    """next[state, byte] is the following state and label[state] a bit per pattern.

    State 0 is the start. In a scanner a label says which patterns' matches ended just
    before the byte that led here; in a reversed automaton, that a match is complete."""

    next: np.ndarray
    label: np.ndarray


class _Nfa:
    """A Thompson automaton: free moves, and moves on sets of bytes held as 256-bit masks."""

    def __init__(self, backwards: bool):
        self.free: list[list[int]] = []
        self.moves: list[tuple[int, int] | None] = []
        self.backwards = backwards

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def on(self, mask: int, at: int) -> int:
        out = self.state()
        mid = self.state()
        self.free[at].append(mid)
        self.moves[mid] = (mask, out)
        return out

    def add(self, items, at: int, fold: bool) -> int:
        """Append a parsed sequence behind state `at`; returns its last state."""
        for op, arg in reversed(list(items)) if self.backwards else items:
            at = self.add_one(str(op), arg, at, fold)
        return at

    def add_one(self, op: str, arg, at: int, fold: bool) -> int:
        if op in ("LITERAL", "NOT_LITERAL", "IN", "ANY"):
            return self.on(_mask(op, arg, fold), at)
        if op == "SUBPATTERN":
            _, added, removed, items = arg
            return self.add(items, at, (fold or bool(added & re.I)) and not removed & re.I)
        if op == "BRANCH":
            out = self.state()
            for items in arg[1]:
                self.free[self.add(items, at, fold)].append(out)
            return out
        if op == "MAX_REPEAT":
            least, most, items = arg
            for _ in range(least):
                at = self.add(items, at, fold)
            if most is regex_syntax.MAXREPEAT:
                loop = self.state()
                self.free[at].append(loop)
                self.free[self.add(items, loop, fold)].append(loop)
                return loop
            out = self.state()
            self.free[at].append(out)
            for _ in range(most - least):
                at = self.add(items, at, fold)
                self.free[at].append(out)
            return out
        raise ValueError(f"unsupported in a scan pattern: {op.lower()}")

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _mask(op: str, arg, fold: bool) -> int:
    if op == "ANY":
        return ALL_BYTES & ~(1 << 10)
    if op == "IN":
        mask, negated = 0, False
        for kind, value in arg:
            if str(kind) == "NEGATE":
                negated = True
            elif str(kind) == "RANGE":
                mask |= sum(1 << c for c in range(value[0], value[1] + 1))
            elif str(kind) == "LITERAL":
                mask |= 1 << value
            else:
                raise ValueError("unsupported in a scan pattern: character category")
    else:
        mask, negated = 1 << arg, op == "NOT_LITERAL"
    if fold:
        for c in range(65, 91):
            if mask >> c & 1 or mask >> (c + 32) & 1:
                mask |= 1 << c | 1 << (c + 32)
    return ALL_BYTES & ~mask if negated else mask


def compile_scanner(patterns: list[str]) -> Automaton:
    """One automaton over all patterns that looks for matches starting anywhere.

    No pattern may match the byte 0: a text followed by it ends every open match."""
    return _determinise(patterns, backwards=False)


def compile_reversed(pattern: str) -> Automaton:
    """The pattern read from its last byte to its first, starting exactly at that last byte.
    Its state without a way on is the one whose label is -1."""
    return _determinise([pattern], backwards=True)


def _determinise(patterns: list[str], backwards: bool) -> Automaton:
    nfa = _Nfa(backwards)
    first, accepts = [], {}
    for bit, pattern in enumerate(patterns):
        parsed = regex_syntax.parse(pattern.encode())
        start = nfa.state()
        first.append(start)
        accepts[nfa.add(parsed, start, bool(parsed.state.flags & re.I))] = 1 << bit
    first = nfa.closure(first)
    always = frozenset() if backwards else first

    # Bytes that every pattern treats alike share one column while states are built.
    masks = sorted({m[0] for m in nfa.moves if m})
    kinds: dict[tuple, int] = {}
    column = np.array([kinds.setdefault(tuple(m >> b & 1 for m in masks), len(kinds)) for b in range(256)])
    sample = [int(np.argmax(column == k)) for k in range(len(kinds))]

    def complete(states) -> int:
        return sum(accepts[s] for s in states if s in accepts)

    # A scanner's state also remembers which patterns stopped matching on the last byte.
    known, todo, rows, labels = {(first, 0): 0}, [(first, 0)], [], []
    for states, ended in todo:
        row, now = [], complete(states)
        for b in sample:
            to = nfa.closure({m[1] for s in states if (m := nfa.moves[s]) and m[0] >> b & 1}) | always
            key = (to, 0 if backwards else now & ~complete(to))
            if key not in known:
                known[key] = len(todo)
                todo.append(key)
            row.append(known[key])
        rows.append(row)
        labels.append((now if states else -1) if backwards else ended)
    return _minimise(np.array(rows), np.array(labels), column)


def _minimise(rows: np.ndarray, labels: np.ndarray, column: np.ndarray) -> Automaton:
    """Merge states that no continuation tells apart, refining the partition by label until it is stable."""
    block = np.unique(labels, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([block, block[rows]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    # Number the blocks so that the start state's comes first.
    order = np.concatenate([[block[0]], np.setdiff1d(np.arange(block.max() + 1), block[0])])
    number = np.argsort(order)
    member = np.array([int(np.argmax(block == b)) for b in order])
    return Automaton(next=number[block[rows[member]]][:, column].astype(np.int32), label=labels[member].astype(np.int64))
