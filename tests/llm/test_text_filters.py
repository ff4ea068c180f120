"""Secrets, toxicity, addresses and quality, against plain Python over made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from podtally.llm.automaton import compile_patterns
from podtally.llm.quality import judge_quality
from podtally.llm.secrets import find_secrets, redact_secrets, scan_secrets
from podtally.llm.toxicity import ToxicityModel, learn_toxicity, score_documents
from podtally.llm.urls import UrlRule, judge_urls

# Made-up credentials: no such key exists.
SECRET_PARTS = [
    "password", "PASSWD", "secret", "token", "api_key", "apikey", "'", '"', " ", "  ", ":", "=", "==", "abc", "deadbeef",
    "0123456789", "AKIA", "ABCDEFGH", "é", "x", "-", "\n", "g", "0" * 30,
]


def expected_secrets(text: str) -> list[tuple[int, int, str]]:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda span: (span[0], ["assign", "access", "hex"].index(span[2])))


def test_secrets_equal_a_regular_expression_search():
    pick = random.Random(1)
    for _ in range(5_000):
        text = "".join(pick.choice(SECRET_PARTS) for _ in range(pick.randint(0, 14)))
        assert [s for s in find_secrets(text) if s[2] in ("assign", "access", "hex")] == expected_secrets(text)


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[a-c]{2}d+", r"x\*y|xz", "(ab?)+c"])
def test_the_automaton_accepts_what_a_regular_expression_does(pattern):
    automaton, pick = compile_patterns([(pattern, False)], anywhere=False), random.Random(2)
    for _ in range(3_000):
        text, state = "".join(pick.choice("abcdexyz*") for _ in range(pick.randint(0, 7))), 0
        for byte in text.encode():
            state = automaton.rows[state][byte]
        assert bool(automaton.found[state]) == bool(re.fullmatch(pattern, text)), text


def test_secrets_are_taken_out_and_the_rest_stays(spark):
    key = "AKIA" + "Z9" * 8  # made up
    rows = [(1, f"é id={key}, token: {'q' * 10}!", "a"), (2, None, "b"), (3, "", "c"), (3, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert {r.doc_id: r.text for r in redact_secrets(docs).collect()} == {1: "é id=[access], [assign]!", 2: None, 3: ""}
    assert scan_secrets(docs).count() == 4
    assert scan_secrets(docs.limit(0)).count() == 0


def test_toxic_words_are_learned_also_in_disguise(spark):
    pick = random.Random(3)
    plain = lambda: " ".join("".join(pick.choice("bcdlmnrst") + pick.choice("aeiou") for _ in range(3)) for _ in range(60))
    rude = ["grumpf", "blargwit", "blargish", "blargous", "blargen"]  # made-up insults: a word and a stem
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = plain().split()
        for _ in range(4 * toxic):
            words.insert(pick.randrange(60), pick.choice(rude))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    model = learn_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (1000, None)], "doc_id long, toxic int"))
    assert {entry for entry, _ in model.entries} == {"grumpf ", "blarg"}
    odd = ["gгumpf".replace("г", "r") + " GRUMPF! bl4rgtastic you", "ungrumpfy grumpfing " + plain(), "", None, plain()]
    tests = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    scores = {r.doc_id: (r.score, r.predicted) for r in score_documents(tests, model).collect()}
    assert [scores[i][1] for i in range(5)] == [1, 0, 0, 0, 0] and all(0 <= s <= 1 for s, _ in scores.values())
    assert score_documents(docs.limit(0), learn_toxicity(docs.limit(0), docs.selectExpr("doc_id", "0 as toxic").limit(0))).count() == 0


def test_exception_phrases_and_lookalikes():
    model = ToxicityModel((("trash ", 5.0), ("blarg", 5.0)), 1.0)
    assert model.score("take the trash can out") == 0
    assert model.score("you are tr4sh") > 0.5
    assert model.score("you are trаsh") > 0.5  # with a Cyrillic letter
    assert model.score("trashy") == 0 < model.score("blargy")


def test_the_longest_rule_decides_and_terms_do_without_one(spark):
    urls = {
        1: "HTTP://A.Example.ORG/es/x?y#z", 2: "https://example.org/en/12", 3: "https://badexample.org/es/", 4: None, 5: "no scheme",
        6: "https://cheap-pills.example.net/", 7: "https://cheapest.example.net/pill", 8: "https://x.casino.net", 9: "a://b://c/d", 10: "http://org",
    }
    rules = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "allow")]
    pages = spark.createDataFrame([(k, v, "own") for k, v in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "allow"),
        3: ("badexample.org", "/es/", "org/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("cheap-pills.example.net", "/", None, "block"), 7: ("cheapest.example.net", "/pill", None, "allow"),
        8: ("x.casino.net", "", None, "block"), 9: ("b:", "//c/d", None, "allow"), 10: ("org", "", None, "allow"),
    }


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows: dict = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_quality_counts_equal_plain_python(spark):
    pick = random.Random(4)
    parts = ["a", "b", "é", "#x", " ", "  ", "\n", "\t", "\u00a0", "a b a b a b a b", "\n\n", "\x0b"]
    texts = ["".join(pick.choice(parts) + pick.choice(["", " "]) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", " ".join(f"word{i % 900}" for i in range(20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as words", "2 as n_words")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == expected_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert judge_quality(docs.limit(0)).count() == 0


def test_prose_is_kept_and_junk_is_not(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("bcdlmnrst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
    prose = " ".join(word() for _ in range(200))
    texts = [prose, prose.upper(), " | ".join(prose.split()), " ".join(w + "%%%" for w in prose.split()), " ".join(w for w in prose.split() for _ in "1234567")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in judge_quality(docs).collect() if r.kept} == {0}
