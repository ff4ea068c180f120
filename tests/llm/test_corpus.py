"""Near duplicates, benchmark passages and the whole pipeline over made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from podtally.llm import simhash
from podtally.llm.decontamination import find_leaks
from podtally.llm.simhash import build_tree, fingerprint, near_duplicates, shards_of


def words(pick: random.Random, count: int) -> list[str]:
    return ["".join(pick.choice("bcdlmnrst") + pick.choice("aeiou") for _ in range(pick.randint(1, 3))) for _ in range(count)]


def expected_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    pick = random.Random(1)
    texts = [None, "", " \n", "One", "Two WORDS", "É Ä z", "a b c\x0bd", "a a a a a a", *(" ".join(words(pick, n)) for n in range(3, 60))]
    assert [fingerprint(text) for text in texts] == [expected_fingerprint(text) for text in texts]


def near_groups(prints: list[int]) -> list[int]:
    """The smallest position that each fingerprint is linked to, by comparing all."""
    smallest = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and smallest[i] != smallest[j]:
                a, b = sorted((smallest[i], smallest[j]))
                smallest = [a if s == b else s for s in smallest]
    return smallest


@pytest.fixture()
def planted():
    """Random fingerprints, and chains and balls of near ones."""
    pick, prints = random.Random(2), []
    for _ in range(250):
        prints.append(pick.getrandbits(64))
        for _ in range(pick.choice([0, 0, 0, 2, 8])):
            near = prints[-1] if pick.random() < 0.5 else prints[pick.randrange(len(prints))]
            for bit in pick.sample(range(64), pick.randint(0, 4)):
                near ^= 1 << bit
            prints.append(near)
    return prints


def test_every_near_pair_meets_in_a_shard_with_one_of_them_at_home(planted):
    prints = np.array(sorted(set(planted)), np.uint64)
    meet = set()
    for half in range(2):
        halves = (prints >> np.uint64(32 * half)).astype(np.uint32)
        tree = build_tree(halves, 16, 1, iter(range(1000)), np.random.default_rng(1))
        shards, homes = list(shards_of(tree, halves, 1)), np.zeros(len(prints), int)
        assert len(shards) > 8
        for _, rows, home in shards:
            homes[rows[home]] += 1
            meet |= {tuple(sorted((int(a), int(b)))) for a in rows[home] for b in rows}
        assert (homes == 1).all()
    near = {(j, i) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 3}
    assert near and near <= meet


def test_groups_equal_a_comparison_of_all_pairs(spark, planted, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in set(planted)], "fingerprint long")
    parent = {}

    def top(p):
        while p in parent:
            p = parent[p]
        return p

    for row in simhash._links(frame, 3).collect():
        a, b = top(row.hi), top(row.lo)
        if a != b:
            parent[max(a, b)] = min(a, b)
    distinct = sorted(set(planted))
    signed = [p - (1 << 64) if p >> 63 else p for p in distinct]
    groups = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == y) for y in set(labels)}
    assert groups([top(p) for p in signed]) == groups(near_groups(distinct))


def test_copies_and_empty_texts_are_groups(spark):
    pick = random.Random(3)
    own = [" ".join(words(pick, 80)) for _ in range(20)]
    texts = [*own, own[3], own[3].upper(), None, "", " "]
    docs = spark.createDataFrame([(100 - i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = near_groups([fingerprint(text) for text in texts])
    for i in range(len(texts)):
        assert found[100 - i].component_id == min(100 - j for j in range(len(texts)) if want[j] == want[i])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_with_words_replaced_and_others_left(spark):
    pick = random.Random(4)
    items = [words(pick, n) for n in (40, 30, 15, 8, 4)]
    texts = []
    for number, item in enumerate(items):
        for every in (None, 9):
            passage = [w if not every or i % every != 4 else "replaced" for i, w in enumerate(item)]
            texts.append((number if len(item) >= 6 else None, words(pick, 50) + passage + words(pick, 50)))
    texts += [(0, items[0][10:30]), (None, items[0][:7] + words(pick, 30)), (None, items[0][::-1]), (None, words(pick, 30)), (1, items[1])]
    rows = [(i, " ".join(w) + ("." if i % 2 else ""), 1) for i, (_, w) in enumerate(texts)] + [(90, None, 1), (91, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    tests = [(i, ", ".join(item).upper()) for i, item in enumerate(items)] + [(7, None), (8, "")]
    benchmark = spark.createDataFrame([*tests, tests[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, item) for i, (item, _) in enumerate(texts) if item is not None}
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_punctuation_around_short_items_is_no_word(spark):
    pick = random.Random(6)
    items = [words(pick, n) for n in (6, 7, 8, 11, 5)]
    forms = ["{}?", "\"{}\"", "({}).", "{}", "... {} ?!"]
    benchmark = spark.createDataFrame([(i, forms[i].format(" ".join(item))) for i, item in enumerate(items)], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        rows += [(10 * i, " ".join(words(pick, 30) + item)), (10 * i + 1, " ".join(words(pick, 30)) + " " + forms[i].format(" ".join(item)) + " " + " ".join(words(pick, 30)))]
    found = {(r.doc_id, r.item_id, r.common_words) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {(10 * i + k, i, len(items[i])) for i in range(4) for k in (0, 1)}


def test_long_items_are_broadcast_without_their_words(spark):
    pick = random.Random(7)
    items = [words(pick, 1_500) for _ in range(4)]
    benchmark = spark.createDataFrame([(i // 2, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(item[700:800])) for i, item in enumerate(items)], "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "16m")
    try:
        found = {(r.doc_id, r.item_id, r.common_words) for r in find_leaks(docs, benchmark).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {(i, i // 2, 100) for i in range(4)}


def test_the_pipeline_drops_copies_toxic_texts_and_leaks_only(spark, scratch):
    pick = random.Random(5)
    clean = {i: words(pick, 90) for i in range(300)}
    item, rows, labels = words(pick, 30), [], []
    for i, own in clean.items():
        rows.append((i, " ".join(own)))
        labels.append((i, 0))
    for i in range(300, 360):  # made-up insults
        own = words(pick, 90)
        own[10:40:10] = ["grumpf", "blargwit", "grumpf"]
        rows.append((i, " ".join(own)))
        labels.append((i, 1))
    rows += [(400, rows[5][1]), (401, " ".join(words(pick, 40) + item + words(pick, 40))), (402, None), (403, "")]
    key = "AKIA" + "Q7" * 8  # made up
    rows.append((404, " ".join([*words(pick, 60), key])))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert set(kept) == {*clean, 402, 404}
    assert key not in kept[404].text and kept[404].n_chars == len(kept[404].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(kept)


def test_different_texts_with_one_id_or_none_are_documents_of_their_own(spark, scratch):
    pick = random.Random(8)
    item, texts = words(pick, 30), [" ".join(words(pick, 90)) for _ in range(5)]
    leak = " ".join(words(pick, 40) + item + words(pick, 40))
    clean = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
    rows = [*clean, clean[0], clean[2], (None, texts[4]), (9, texts[4]), (None, leak), (7, leak)]
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    by_text = lambda rows: sorted(rows, key=lambda row: (row[1], row[0] or 0))
    assert by_text(map(tuple, stages["near duplicates"](spark, docs, scratch).collect())) == by_text([*clean, (7, leak)])
    assert by_text(map(tuple, stages["benchmark passages"](spark, docs, scratch).collect())) == by_text(rows[:-2])


def test_the_pipeline_takes_empty_tables_long_texts_and_any_column(spark, scratch):
    long_text = " ".join(f"word{i * i % 99_991}" for i in range(120_000))
    docs = spark.createDataFrame([(1, long_text, "a"), (2, None, "b"), (3, "", "c")], "doc_id long, text string, _key string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for name, table in {"some": docs, "none": docs.limit(0)}.items():
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/{name}/benchmark.parquet")
    assert corpus_pipeline.without_near_copies(spark, docs, scratch).columns == docs.columns
    assert {r._key for r in corpus_pipeline.without_near_copies(spark, docs, scratch).collect()} == {"a", "b"}  # 3 is a copy of 2: no words
    packed = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    assert {r.doc_id for r in packed} == {1, 2} and sum(r.length for r in packed if r.doc_id == 1) > 120_000
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
