"""Secrets in texts, found by one automaton for all rules.

One pass over a text's bytes, from its end, tells for every place which rules match there.
Most texts have no match and are done.  In the others each match runs forward from its
leftmost start to its longest end, and the next one of that rule begins after it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lakeforge.llm.automaton import Automaton, backwards, compile_patterns, parse


@dataclass(frozen=True)
class Rule:
    """A match counts if ``value``, searched in it, leaves at least ``least`` characters after its end."""
    kind: str
    pattern: str
    least: int = 0
    value: str = ""

    def keeps(self, match: str) -> bool:
        return len(match) - (re.search(self.value, match).end() if self.value else 0) >= self.least


#: In the order in which spans with one start are listed.
RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
         8, r"[:=]\x20*[\"']?"),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


@dataclass(frozen=True)
class Scanner:
    """Leftmost, longest, non-overlapping matches of each rule in UTF-8 bytes."""
    rules: tuple[Rule, ...]
    starts: Automaton
    ends: tuple[Automaton, ...]

    @classmethod
    def of(cls, rules: tuple[Rule, ...]) -> Scanner:
        trees = [parse(rule.pattern) for rule in rules]
        return cls(rules, compile_patterns([backwards(t) for t in trees], anywhere=True),
                   tuple(compile_patterns([t], anywhere=False) for t in trees))

    @cached_property
    def _any_match(self) -> tuple[list, list]:
        """The transition arrays as lists that refer to each other, with one last state for any match."""
        met: list = []
        met += [met] * len(self.starts.rows[0])
        linked = [met if accepted else [] for accepted in self.starts.accepts]
        for own, row in zip(linked, self.starts.rows):
            if own is not met:
                own += [linked[state] for state in row]
        return linked[0], met

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every kept match, in characters, sorted."""
        codes = data[::-1].translate(self.starts.classes)
        first, met = self._any_match
        if reduce(getitem, codes, first) is not met:
            return []
        starts: list[list[int]] = [[] for _ in self.rules]
        state, rows, accepts = 0, self.starts.rows, self.starts.accepts
        for place, code in zip(range(len(data) - 1, -1, -1), codes):
            state = rows[state][code]
            for rule in accepts[state]:
                starts[rule].append(place)
        characters = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
        found = []
        for k, (rule, automaton) in enumerate(zip(self.rules, self.ends)):
            end = 0
            for start in reversed(starts[k]):
                if start >= end:
                    end = automaton.longest(data, start)
                    if rule.keeps(data[start:end].decode("ascii")):
                        found.append((int(characters[start]), k, int(characters[end])))
        return sorted(found)


SPANS = ArrayType(StructType().add("start", "long").add("rank", "integer").add("end", "long").add("kind", "string"))


def secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (start, rank, end, kind) for a text column: characters, end exclusive, sorted.

    ``rank`` is the rule's place in ``rules``.  NULL and empty texts have no spans.
    """
    scanner = Scanner.of(rules)

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"start": start, "rank": k, "end": end, "kind": rules[k].kind}
                          for start, k, end in scanner.scan(data or b"")] for data in texts.to_pylist()],
                        to_arrow_type(SPANS))

    return scan(text.cast("binary"))
