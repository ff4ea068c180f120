"""Sharding, vector codes and rearranged texts against plain Python, over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from podtally.llm import queries
from podtally.llm.fill_in_middle import fill_in_middle, restored
from podtally.llm.sharding import write_shards
from podtally.llm.vector_codes import compress_vectors, cover_tree, nearest_entries, squared_distances

TEXTS = [
    None, "", "\n", "\n\n", "one", "one\n", "one\ntwo", "one\r\ntwo\n\n\nthree\n", "a <S> b\nc", "<\nP><", "naïve\n𝒳\n\x85   y\n", "same\ntext\n", "same\ntext\n",
    "".join(f"line {i}\n" for i in range(5_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(3, "\n\n", "x", 1), (None, "no\nid", None, 2), (2**60 + 1, "big\nid", None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, shard int")


def _infill(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(draw % (len(lines) + 1) for draw in h[:2])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(docs):
    moved = fill_in_middle(docs)
    expected = sorted(((r.doc_id, *_infill(r.doc_id, r.text or "")) for r in docs.collect()), key=str)
    assert sorted((tuple(r) for r in moved.collect()), key=str) == expected
    back = moved.select("doc_id", restored(moved["output"], moved["form"]))
    assert Counter(tuple(r) for r in back.collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shards_hold_every_row_once_and_differ_by_one_row(docs, scratch):
    shards = write_shards(docs, f"{scratch}/shards", shards=3, bucket_bytes=1_000).collect()
    assert Counter((r.doc_id, r.text) for r in shards) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in shards)
    assert set(sizes) == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in shards if r.shard == shard) == list(range(size))
    assert write_shards(docs.limit(0), f"{scratch}/none").count() == 0


def test_one_repeated_row_is_spread_over_the_buckets_in_random_order(spark, scratch):
    same = spark.range(0, 6_000, 1, 4).selectExpr("if(id % 3 = 0, id, -1) doc_id", "'same text' text")
    first = write_shards(same, f"{scratch}/a", shards=4, seed=1).collect()
    assert Counter(r.doc_id for r in first) == Counter(r.doc_id for r in same.collect())
    assert all(400 < sum(r.doc_id >= 0 for r in first if r.shard == shard) < 600 for shard in range(4))
    ids = [r.doc_id for r in sorted(first, key=lambda r: (r.shard, r.slot)) if r.doc_id >= 0]
    ups = sum(a < b for a, b in zip(ids, ids[1:]))
    assert 900 < ups < 1_100  # of 1,999 neighbours
    place = lambda rows: sorted((r.doc_id, r.shard, r.slot) for r in rows)
    assert place(write_shards(same, f"{scratch}/b", shards=4, seed=1).collect()) == place(first)
    assert place(write_shards(same, f"{scratch}/c", shards=4, seed=2).collect()) != place(first)


@pytest.mark.parametrize("spread", [1, 3, 1_000])
def test_trees_find_the_nearest_entry_of_every_point(spread):
    draw = np.random.default_rng(spread)
    points = draw.integers(-spread, spread, (3_000, 2)) + draw.integers(0, 4, (3_000, 1)) * 5 * spread
    points[:1_000] = points[0]
    entries = points[draw.integers(0, 3_000, 12)]
    tree, found = cover_tree(points), np.full(3_000, -1)
    for begin, end, nearest in zip(*nearest_entries(tree, points, entries)):
        assert (found[tree.order[begin:end]] == -1).all()
        found[tree.order[begin:end]] = nearest
    assert (found == squared_distances(points, entries).argmin(axis=1)).all()
    for node in range(len(tree.begin)):
        own = points[tree.order[tree.begin[node] : tree.end[node]]]
        assert squared_distances(own, own[:1]).max() <= tree.radius[node] ** 2 + 1e-6


def _codes(rows, parts=8, entries=16, rounds=6):
    """``rows`` of (vec_id, embedding) by plain Lloyd rounds."""
    points = np.array([[int(np.floor(float(np.float32(x)) * 4096)) for x in v] for _, v in rows]).reshape(len(rows), parts, -1)
    starts = {}
    for (vec_id, vector), point in sorted(zip(rows, points), key=lambda p: p[0]):
        starts.setdefault(vec_id, point)
    books = np.array(list(starts.values())[:entries])
    assign = lambda: np.stack([squared_distances(points[:, p], books[:, p]).argmin(axis=1) for p in range(parts)], axis=1)
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books)):
                if (own := codes[:, p] == e).any():
                    books[e, p] = points[own, p].sum(axis=0) // own.sum()
    codes = assign()
    error = sum(((points[:, p] - books[codes[:, p], p]) ** 2).sum(axis=1) for p in range(parts))
    return codes, error, books


def test_codes_are_those_of_plain_rounds(spark):
    pick = random.Random(5)
    rows = [(i, [round(pick.gauss(i % 3, 0.3), 3) for _ in range(16)], pick.choice([None, 1, 2])) for i in range(3_000, 0, -1)]
    rows += [(4, rows[-4][1], 1)] * 2 + [(5_000 + i, rows[0][1], 7) for i in range(1_500)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] * 16, 1), (-4, [float("inf")] + [0.0] * 15, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(5)
    coded, books = compress_vectors(table)
    codes, error, expected = _codes([r[:2] for r in rows])
    assert books == expected.transpose(1, 0, 2).tolist()
    got = Counter((r.vec_id, r.label, tuple(r.codes), r.error) for r in coded.collect())
    assert got == Counter((r[0], r[2], tuple(c.tolist()), int(e)) for r, c, e in zip(rows, codes, error))


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, None, 3), (None, [0.25] * 8, 1, 4)], "vec_id long, embedding array<float>, label int, error int")
    assert sorted(r.error for r in compress_vectors(table)[0].collect()) == [0, 0]
    assert compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        compress_vectors(table, parts=8, scale=2**40)


def test_registered_functions_return_these_results(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in queries.document_infills(spark, folder).collect():
        *facts, output = _infill(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *facts, sha(output), sha(texts[r.doc_id]))
    shards = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: r.size for r in shards} == {i: len(t.encode()) + 1 for i, t in texts.items()} and len(shards) == len(texts)

    kept = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, error, books = _codes([(r.vec_id, r.embedding) for r in kept])
    by_label = Counter()
    for r, e in zip(kept, error):
        by_label[r.label] += int(e)
    digest = sha(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())))
    expected = {(r.vec_id, "".join(f"{c:02x}" for c in code), int(e), by_label[r.label], digest) for r, code, e in zip(kept, codes, error)}
    assert {tuple(r) for r in queries.embedding_codes(spark, folder).collect()} == expected
