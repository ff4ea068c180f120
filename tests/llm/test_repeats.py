"""Repeated passages against a plain search through all of them, over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podtally.llm import repeats
from podtally.llm.repeats import PASSAGE, merge_runs, remove_repeats, shared_length, sorted_runs


def expected(texts: list[bytes]) -> list[bytes]:
    starts = Counter(t[i : i + PASSAGE] for t in texts for i in range(len(t) - PASSAGE + 1))
    kept = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - PASSAGE + 1):
            if starts[text[i : i + PASSAGE]] > 1:
                gone[i : i + PASSAGE] = b"\1" * PASSAGE
        kept.append(bytes(b for b, g in zip(text, gone) if not g))
    return kept


def test_runs_merge_in_order_and_tell_shared_lengths():
    pick = random.Random(1)
    for count in (1, 2, 3, 7):
        keys = [["".join(pick.choice("ab") for _ in range(pick.randint(0, 9))).encode() for _ in range(pick.randint(0, 30))] for _ in range(count)]
        coded = lambda own: [(shared_length(a, b), b, None) for a, b in zip([b"", *sorted(own)], sorted(own))]
        assert list(merge_runs([iter(coded(own)) for own in keys])) == coded([k for own in keys for k in own])


@pytest.mark.parametrize("merged_places", [repeats.MERGED_PLACES, 8, 1])
def test_what_is_left_equals_a_plain_search(spark, monkeypatch, merged_places):
    monkeypatch.setattr(repeats, "MERGED_PLACES", merged_places)
    pick = random.Random(2)
    plain = lambda n: "".join(pick.choice("abcdefghij é") for _ in range(n))
    shared = [plain(n) for n in (199, 200, 201, 260, 420, 900)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 450, "ab" * 300, plain(150)]
    for _ in range(120):
        parts = [plain(pick.randint(0, 300))]
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(shared)
            a = pick.choice([0, 0, pick.randrange(60)])
            parts += [passage[a : pick.choice([None, len(passage) - pick.randrange(60)])], plain(pick.randint(0, 250))]
        texts.append("".join(parts))
    texts += [texts[20], texts[20], texts[30][:-1] + "!", texts[31] + "!"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    want = expected([(text or "").encode() for text in texts])
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert bytes(r.kept) == want[r.doc_id], r.doc_id
        assert sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_common_line_in_different_texts_is_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MERGED_PLACES", 50)
    pick = random.Random(3)
    plain = lambda n: "".join(pick.choice("abcdefghij ") for _ in range(n))
    line, passage = plain(150), plain(230)
    texts = [plain(200) + line + plain(200) for _ in range(600)] + [plain(90) + passage + plain(90) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    held = sorted_runs(docs).where("bucket >= 0").groupBy("bucket").agg(F.sum(F.octet_length("docs") / 8).alias("n"))
    sizes = [r.n for r in held.collect()]
    assert max(sizes) < 3 * sum(sizes) / len(sizes)
    want = expected([text.encode() for text in texts])
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == dict(enumerate(want))


def test_texts_are_shuffled_once_for_both_joins(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (None, "b")], "doc_id long, text string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        remove_repeats(docs).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert any("ReusedExchange" in line and "text#" in line for line in capsys.readouterr().out.splitlines())
