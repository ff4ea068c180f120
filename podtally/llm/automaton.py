"""One deterministic byte automaton for many patterns.

Patterns become a nondeterministic automaton, subset construction makes it
deterministic, and partition refinement makes it minimal.  The result is one
row of 256 successors for each state, so that a text is scanned for all
patterns at once with one look-up a byte.

Patterns may hold literals, ``\\`` escapes, classes such as ``[a-z_]``, groups,
``|``, ``?``, ``*``, ``+`` and ``{n}``."""

from __future__ import annotations

from dataclasses import dataclass, field

Node = tuple  # ("set", bytes) | ("all", nodes) | ("any", nodes) | ("opt", node) | ("more", node): none or several


class _Reader:
    """Reads a pattern into nodes."""

    def __init__(self, pattern: str, any_case: bool):
        self.text, self.at, self.any_case = pattern, 0, any_case

    def _next(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _ahead(self) -> str:
        return self.text[self.at : self.at + 1]

    def _bytes(self, letters: str) -> Node:
        both = letters.lower() + letters.upper() if self.any_case else letters
        return ("set", frozenset(both.encode()))

    def _class(self) -> Node:
        letters = ""
        while (c := self._next()) != "]":
            if c == "\\":
                letters += self._next()
            elif c == "-" and letters and self._ahead() != "]":
                letters += "".join(map(chr, range(ord(letters[-1]) + 1, ord(self._next()) + 1)))
            else:
                letters += c
        return self._bytes(letters)

    def _item(self) -> Node:
        c = self._next()
        if c == "(":
            node = self.choice()
            self._next()
        elif c == "[":
            node = self._class()
        else:
            node = self._bytes(self._next() if c == "\\" else c)
        while self._ahead() and self._ahead() in "?*+{":
            c = self._next()
            if c == "{":
                end = self.text.index("}", self.at)
                node, self.at = ("all", [node] * int(self.text[self.at : end])), end + 1
            else:
                node = {"?": ("opt", node), "*": ("more", node), "+": ("all", [node, ("more", node)])}[c]
        return node

    def choice(self) -> Node:
        ways: list[list[Node]] = [[]]
        while self._ahead() and self._ahead() != ")":
            if self._ahead() == "|":
                self._next()
                ways.append([])
            else:
                ways[-1].append(self._item())
        return ("any", [("all", way) for way in ways])


def _backwards(node: Node) -> Node:
    kind, inner = node
    if kind == "set":
        return node
    if kind in ("opt", "more"):
        return (kind, _backwards(inner))
    return (kind, [_backwards(x) for x in (reversed(inner) if kind == "all" else inner)])


@dataclass
class _Graph:
    """A nondeterministic automaton: free moves, and moves on a set of bytes."""

    free: list[list[int]] = field(default_factory=list)
    moves: list[tuple[frozenset[int], int] | None] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node: Node, start: int) -> int:
        """Build ``node`` from ``start`` on; returns the state behind it."""
        kind, inner = node
        if kind == "all":
            for x in inner:
                start = self.add(x, start)
            return start
        first, end = self.state(), self.state()
        self.free[start].append(first)
        if kind == "set":
            self.moves[first] = (inner, end)
        elif kind == "any":
            for x in inner:
                self.free[self.add(x, first)].append(end)
        else:
            self.free[self.add(inner, first)].append(first if kind == "more" else end)
            self.free[first].append(end)
        return end

    def reach(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``rows[s][b]`` is the state after byte ``b`` in state ``s``; ``found[s]``
    the numbers of the patterns that end there.  State 0 comes first."""

    rows: list[list[int]]
    found: list[frozenset[int]]


def _minimal(rows: list[list[int]], found: list[frozenset[int]]) -> Automaton:
    """Merge states that no continuation tells apart."""
    block, count = found, 0
    while True:
        names: dict = {}
        block = [names.setdefault((block[s], *(block[x] for x in row)), len(names)) for s, row in enumerate(rows)]
        if len(names) == count:
            break
        count = len(names)
    first = {b: s for s, b in reversed(list(enumerate(block)))}
    return Automaton([[block[x] for x in rows[first[b]]] for b in range(count)], [found[first[b]] for b in range(count)])


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool, backwards: bool = False) -> Automaton:
    """The minimal automaton for ``patterns``, each with whether letters match in either case.

    With ``anywhere`` a match may start at any byte, else at the first only.
    ``backwards`` gives the automaton that reads matches from their end."""
    graph = _Graph()
    root, ends = graph.state(), {}
    for number, (pattern, any_case) in enumerate(patterns):
        node = _Reader(pattern, any_case).choice()
        ends[graph.add(_backwards(node) if backwards else node, root)] = number
    # Bytes that no pattern tells apart share a column until the end.
    sets = list({move[0] for move in graph.moves if move})
    columns: dict[tuple, int] = {}
    column_of = [columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256)]
    sample = [column_of.index(c) for c in range(len(columns))]

    start = graph.reach([root])
    numbers, todo, rows = {start: 0}, [start], []
    for states in todo:
        row = []
        for byte in sample:
            after = {move[1] for s in states if (move := graph.moves[s]) and byte in move[0]}
            after = graph.reach(after | {root} if anywhere else after)
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    small = _minimal(rows, [frozenset(ends[s] for s in states if s in ends) for states in todo])
    return Automaton([[row[c] for c in column_of] for row in small.rows], small.found)
