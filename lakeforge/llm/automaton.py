"""Deterministic automata over bytes that match several patterns at once.

Patterns may use literals, escapes, character classes, groups, ``|``, ``?``, ``*``, ``+`` and
``{m,n}``; ``(?i:...)`` ignores case.  They are read into a nondeterministic automaton, made
deterministic by subset construction and reduced to the fewest states.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

Node = tuple  # ("set", bytes) | ("all", nodes) | ("any", nodes) | ("many", node, least, most or None)


def parse(pattern: str) -> Node:
    """The syntax tree of a pattern of ASCII characters."""
    at = 0

    def peek() -> str:
        return pattern[at:at + 1]

    def take(n: int = 1) -> str:
        nonlocal at
        at += n
        return pattern[at - n:at]

    def character() -> int:
        c = take()
        if c != "\\":
            return ord(c)
        c = take()
        return int(take(2), 16) if c == "x" else ord(c)

    def one(fold: bool) -> Node:
        if peek() == "(":
            take()
            inner = fold
            if pattern.startswith("?i:", at) or pattern.startswith("?:", at):
                inner |= len(take(3 if peek() + pattern[at + 1] == "?i" else 2)) == 3
            node = either(inner)
            take()
            return node
        if peek() != "[":
            chosen = {character()}
        else:
            take()
            chosen, negated = set(), peek() == "^"
            take(negated)
            while peek() != "]":
                low = high = character()
                if peek() == "-" and pattern[at + 1] != "]":
                    take()
                    high = character()
                chosen |= set(range(low, high + 1))
            take()
            chosen = set(range(256)) - chosen if negated else chosen
        if fold:
            chosen |= {ord(chr(c).swapcase()) for c in chosen if c < 128}
        return "set", frozenset(chosen)

    def repeated(fold: bool) -> Node:
        node = one(fold)
        while peek() and peek() in "?*+{":
            sign = take()
            if sign == "{":
                low, comma, high = pattern[at:pattern.index("}", at)].partition(",")
                take(len(low + comma + high) + 1)
                node = "many", node, int(low), int(high) if high else None if comma else int(low)
            else:
                node = "many", node, int(sign == "+"), 1 if sign == "?" else None
        return node

    def either(fold: bool) -> Node:
        choices = [[]]
        while peek() and peek() != ")":
            if peek() == "|":
                take()
                choices.append([])
            else:
                choices[-1].append(repeated(fold))
        return "any", tuple(("all", tuple(c)) for c in choices)

    return either(False)


def backwards(node: Node) -> Node:
    """The tree that matches the same strings read from the end."""
    if node[0] == "set":
        return node
    if node[0] == "many":
        return "many", backwards(node[1]), *node[2:]
    parts = tuple(map(backwards, node[1]))
    return node[0], parts[::-1] if node[0] == "all" else parts


@dataclass(frozen=True)
class Automaton:
    """``classes`` maps bytes to columns of ``rows``; state 0 is the start; ``accepts`` has the patterns met."""
    classes: bytes
    rows: tuple[tuple[int, ...], ...]
    accepts: tuple[frozenset[int], ...]

    def longest(self, data: bytes, start: int) -> int:
        """End of the longest match that begins at ``start``, or -1.  Stops once none can follow."""
        state, end = 0, -1
        for i in range(start, len(data)):
            state = self.rows[state][self.classes[data[i]]]
            if self.accepts[state]:
                end = i + 1
            elif not self.live[state]:
                break
        return end

    @cached_property
    def live(self) -> tuple[bool, ...]:
        """Whether a state leads to any other or accepts."""
        return tuple(bool(a) or any(n != s for n in row) for s, (row, a) in enumerate(zip(self.rows, self.accepts)))


def compile_patterns(trees: list[Node], anywhere: bool) -> Automaton:
    """One automaton for all trees; with ``anywhere`` a match may begin at every byte."""
    moves: list[tuple[frozenset[int], int]] = []
    free: dict[int, list[int]] = defaultdict(list)
    n_states = 0

    def state() -> int:
        nonlocal n_states
        n_states += 1
        moves.append((frozenset(), 0))
        return n_states - 1

    def build(node: Node, start: int) -> int:
        if node[0] == "set":
            end = state()
            moves[start] = node[1], end
            return end
        if node[0] == "all":
            for part in node[1]:
                start = build(part, start)
            return start
        end = state()
        if node[0] == "any":
            for part in node[1]:
                first = state()
                free[start].append(first)
                free[build(part, first)].append(end)
            return end
        _, part, least, most = node
        for k in range(least if most is None else most):
            if k >= least:
                free[start].append(end)
            first = state()
            free[start].append(first)
            start = build(part, first)
        if most is None:
            loop, first = state(), state()
            free[start].append(loop)
            free[loop] += [first, end]
            free[build(part, first)].append(loop)
        else:
            free[start].append(end)
        return end

    begin = state()
    finals = {}
    for k, tree in enumerate(trees):
        first = state()
        free[begin].append(first)
        finals[build(tree, first)] = k

    def closed(states: set[int]) -> frozenset[int]:
        seen, waiting = set(states), list(states)
        while waiting:
            for after in free[waiting.pop()]:
                if after not in seen:
                    seen.add(after)
                    waiting.append(after)
        return frozenset(s for s in seen if moves[s][0] or s in finals)

    sets = sorted({chosen for chosen, _ in moves if chosen}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    examples = [classes.index(k) for k in range(len(kinds))]
    start = closed({begin})
    numbers, order, rows = {start: 0}, [start], []
    for own in order:
        row = []
        for b in examples:
            after = closed({to for chosen, to in (moves[s] for s in own) if b in chosen})
            after = after | start if anywhere else after
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = [frozenset(finals[s] for s in own if s in finals) for own in order]
    return _smallest(classes, rows, accepts)


def _smallest(classes: bytes, rows: list[list[int]], accepts: list[frozenset[int]]) -> Automaton:
    """Merge states that no input tells apart, by refining groups until they are stable."""
    groups: dict = {}
    group = [groups.setdefault(a, len(groups)) for a in accepts]
    while True:
        finer: dict = {}
        new = [finer.setdefault((group[s], *(group[t] for t in row)), len(finer)) for s, row in enumerate(rows)]
        if len(finer) == len(set(group)):
            break
        group = new
    first: dict[int, int] = {}
    for s, g in enumerate(new):
        first.setdefault(g, s)
    return Automaton(classes, tuple(tuple(new[t] for t in rows[s]) for s in first.values()),
                     tuple(accepts[s] for s in first.values()))
