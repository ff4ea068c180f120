"""Find credentials in texts with one combined automaton, and take them out.

Every rule is a head, such as a key name with its separator, and a value: a run
of certain characters.  All rules' beginnings are compiled into one minimal
deterministic automaton.  One pass over a text's bytes finds where values begin,
for all rules at once; only there are a match's start and end worked out."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .automaton import compile_patterns


class SecretRule(NamedTuple):
    """``head`` and then one or more ``value`` characters; shorter values than
    ``least`` are taken as matches but not reported."""

    kind: str
    head: str
    value: str
    least: int
    any_case: bool = False


SECRET_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", "[A-Za-z0-9+/_.=\\-]", 8, True),
    SecretRule("access", "AKIA", "[A-Z0-9]", 12),
    SecretRule("hex", "", "[0-9a-f]", 32),
    SecretRule("repository", "gh[opsu]_", "[A-Za-z0-9]", 36),
    SecretRule("chat", "xox[abp]-", "[A-Za-z0-9\\-]", 20),
    SecretRule("private_key", "-----BEGIN ((RSA|EC|DSA|OPENSSH) )?PRIVATE KEY-----", "[A-Za-z0-9+/=\r\n]", 64),
)
SPANS = "array<struct<start:int,end:int,kind:string>>"


class _Scanner:
    """The rules' tables, in the form that a scan reads."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        # A rule without a head begins with its whole shortest value, or every such letter would be a beginning.
        self.first = [1 if rule.head else rule.least for rule in rules]
        starts = compile_patterns([(f"{r.head}{r.value}{{{n}}}", r.any_case) for r, n in zip(rules, self.first)], anywhere=True)
        self.found = starts.found
        # A row ends with its own state's number.  In `quick`, the first match ends the search: that state keeps itself.
        self.rows = [[None] * 256 + [s] for s in range(len(starts.rows))]
        self.quick = [[None] * 256 + [s] for s in range(len(starts.rows))]
        for s, after in enumerate(starts.rows):
            self.rows[s][:256] = [self.rows[x] for x in after]
            self.quick[s][:256] = [self.quick[s if starts.found[s] else x] for x in after]
        self.heads = [compile_patterns([(r.head, r.any_case)], anywhere=False, backwards=True) if r.head else None for r in rules]
        self.values = [compile_patterns([(r.value, r.any_case)], anywhere=False) for r in rules]

    def _head_start(self, rule: int, data: bytes, value: int, least: int) -> int:
        """Where the longest head before ``value`` starts, at ``least`` or later; -1 if there is none."""
        if not self.heads[rule]:
            return value if value >= least else -1
        rows, found = self.heads[rule].rows, self.heads[rule].found
        state, start = 0, -1
        for at in range(value - 1, least - 1, -1):
            state = rows[state][data[at]]
            if found[state]:
                start = at
            elif rows[state] == [state] * 256:
                break
        return start

    def spans(self, data: bytes) -> list[tuple[int, int, str]]:
        """Matches as byte positions, by start and then in the rules' order."""
        row = self.quick[0]
        for byte in data:
            row = row[byte]
        if not self.found[row[256]]:
            return []
        out, done, row = [], [0] * len(self.rules), self.rows[0]
        for at, byte in enumerate(data):
            row = row[byte]
            for rule in self.found[row[256]]:
                if at < done[rule]:
                    continue
                value = at + 1 - self.first[rule]
                start = self._head_start(rule, data, value, done[rule])
                if start < 0:
                    continue
                table, end = self.values[rule], at + 1
                while end < len(data) and table.found[table.rows[0][data[end]]]:
                    end += 1
                done[rule] = end
                if end - value >= self.rules[rule].least:
                    out.append((start, rule, end))
        return [(start, end, self.rules[rule].kind) for start, rule, end in sorted(out)]


_scanner = lru_cache(maxsize=4)(_Scanner)


def find_secrets(text: str | None, rules: tuple[SecretRule, ...] = SECRET_RULES) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret in code points, ``end`` exclusive;
    by start, then in the rules' order.  Spans of different kinds may overlap."""
    data = (text or "").encode()
    spans = _scanner(rules).spans(data)
    if not spans or len(data) == len(text):
        return spans
    places, chars, last = {}, 0, 0
    for at in sorted({at for start, end, _ in spans for at in (start, end)}):
        chars, last = chars + len(data[last:at].decode()), at
        places[at] = chars
    return [(places[start], places[end], kind) for start, end, kind in spans]


def without_secrets(text: str | None) -> str | None:
    """``text`` with each stretch of secrets replaced by ``[kind]``, the first span's."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, done, last = [], 0, -1
    for start, end, kind in spans:
        if start >= last:
            out += [text[done:start], f"[{kind}]"]
        last = done = max(last, end)
    return "".join([*out, text[done:]])


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = SECRET_RULES) -> Column:
    """The secrets in a column of texts, as ``find_secrets`` gives them; a null text has none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text, rules)])

    return spans(text)


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id, text``)."""
    return docs.select("doc_id", secret_spans(F.col("text"), rules).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced; null texts stay null, other columns as they are."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(without_secrets)

    return docs.withColumn("text", redacted(F.col("text")))
