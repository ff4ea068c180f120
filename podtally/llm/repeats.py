"""Remove passages that occur more than once anywhere in a corpus.

Two equal passages of ``PASSAGE`` bytes contain the same anchor: the place in them
whose next ``GRAM`` bytes have the smallest hash.  So only suffixes that start at
anchors are compared, and of those only the ones whose first ``GRAM`` bytes occur
again.  Each task sorts its suffixes and sends them as front-coded runs: of a
suffix only what differs from the one before, and how much is shared.  The
receiving task merges runs with a loser tree that starts each comparison behind
the prefix that is already known to be equal.  The shared lengths it gives and
the bytes left of the anchors tell which passages are equal.  Copies that a task
finds among its own suffixes are settled there and all but one stay behind, so a
passage that a third of all texts share costs the merge one suffix for each run.

A common line shorter than a passage gives suffixes that begin alike and are no
copies.  If the first ``GRAM`` bytes of an anchor are that frequent, the passages
around it are hashed as wholes instead, and dealt out and counted by their hashes."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 200
GRAM = 48
BEFORE = PASSAGE - GRAM
#: Parts that the places of one frequent hash are dealt over; a part is a bit of a long.
PARTS = 64
#: Places that may begin with the same ``GRAM`` bytes and be merged in one task.
MERGED_PLACES = 20_000
#: Suffixes that a task sorts at a time, and hashed passages that take the room of one.
RUN_ROWS, PASSAGES_A_ROW = 200_000, 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64((1 << 28) - 1)
#: Bytes of a text whose passages are searched for anchors at a time; fewer than there are places.
STRETCH = 1 << 24
RUN_SCHEMA = "bucket int, shared binary, sizes binary, tails binary, before_sizes binary, before binary, copies binary, docs binary, places binary, ends binary"


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    steps = np.ones((2, count), np.uint64)
    steps[0, 1:], steps[1, 1:] = FACTOR, np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return tuple(np.multiply.accumulate(steps, axis=1))


_LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


def _anchor_of_each(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's place for each passage in ``text``, and the hashes at all places."""
    if len(text) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = range(0, len(text) - PASSAGE + 1, STRETCH)
    found = [_anchors_of_stretch(text[at : at + STRETCH + PASSAGE - 1]) for at in starts]
    places = np.concatenate([at + own for at, (own, _) in zip(starts, found)])
    return places, np.concatenate([*(hashes[:STRETCH] for _, hashes in found[:-1]), found[-1][1]])


def _anchors_of_stretch(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse = _powers(1 << (len(text) + 1).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_LETTERS[np.frombuffer(text, np.uint8)] * powers[: len(text)], out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * inverse[: len(text) - GRAM + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTOR
    hashes ^= hashes >> np.uint64(29)
    least, width = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= BEFORE + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = BEFORE + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return (least & PLACE).astype(np.int64), hashes


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages in ``text``."""
    places, hashes = _anchor_of_each(text)
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    return places, hashes[places].view(np.int64)


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes ``a`` and ``b`` share, given that ``known`` of them are equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of ``(shared, key, value)``, ``shared`` being the length
    that ``key`` has in common with the one before it, in the runs as in the result."""
    heads = [next(run, None) for run in runs]
    shared = [0] * len(runs)
    losers: list[int] = [-1] * len(runs)

    def smaller(i: int, j: int) -> tuple[int, int]:
        """Winner and loser of two heads; both know what they share with the last winner."""
        a, b = heads[i], heads[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        same = shared_length(a[1], b[1], shared[i])
        winner, loser = (i, j) if a[1][same:] <= b[1][same:] else (j, i)
        shared[loser] = same
        return winner, loser

    def build(node: int) -> int:
        if node >= len(runs):
            return node - len(runs)
        winner, losers[node] = smaller(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while heads[winner] is not None:
        yield shared[winner], *heads[winner][1:]
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + len(runs)) // 2
        while node:
            winner, losers[node] = smaller(winner, losers[node])
            node //= 2


def _front_coded(bucket: int, found: dict[tuple[bytes, bytes], list[tuple[int, int]]]) -> tuple:
    """One run: the suffixes of ``found`` in order, each without what it shares with the one before."""
    rows, last = sorted(found), b""
    shared = []
    for suffix, _ in rows:
        shared.append(shared_length(last, suffix))
        last = suffix
    owners = [found[row][0] for row in rows]
    return (
        bucket, bytes(shared), bytes(len(s) - n for (s, _), n in zip(rows, shared)), b"".join(s[n:] for (s, _), n in zip(rows, shared)),
        bytes(len(b) for _, b in rows), b"".join(b for _, b in rows), bytes(min(len(found[row]), 2) for row in rows),
        np.array([doc for doc, _ in owners], "<i8").tobytes(), np.array([at for _, at in owners], "<u4").tobytes(), None,
    )


def _settled(task: int, found: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int]]]]) -> tuple:
    """The spans of all copies but the first, in a bucket of the task's own, which is negative."""
    spans = [
        (doc, at - len(before), at + len(suffix))
        for own in found.values() for (suffix, before), owners in own.items() for doc, at in owners[1:]
    ]
    docs, starts, ends = zip(*spans) if spans else ((), (), ())
    return (-1 - task, *[None] * 6, np.array(docs, "<i8").tobytes(), np.array(starts, "<u4").tobytes(), np.array(ends, "<u4").tobytes())


def _hashed(text: bytes, places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 128-bit hashes of the passages whose anchors are at ``places``."""
    starts = np.flatnonzero(np.isin(_anchor_of_each(text)[0], places))
    digests = b"".join(xxhash.xxh3_128_digest(text[at : at + PASSAGE]) for at in starts.tolist())
    return starts, np.frombuffer(digests, "<u8").reshape(-1, 2)


def _covered(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_id, start, end`` of what the passages at ``starts`` cover."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first, last = np.ones(len(docs), bool), np.ones(len(docs), bool)
    first[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + PASSAGE)
    last[:-1] = first[1:]
    return docs[first], starts[first], starts[last] + PASSAGE


def _hash_runs(task: int, buckets: int, hashed: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """The passages of ``hashed``, one of each kind, in buckets behind those of the
    suffixes.  What occurs twice here is settled in the task's own bucket."""
    if not hashed:
        return
    docs = np.repeat(np.array([doc for doc, _, _ in hashed], np.int64), [len(starts) for _, starts, _ in hashed])
    starts, hashes = (np.concatenate([own[i] for own in hashed]) for i in (1, 2))
    bucket, key = (hashes[:, 1] % np.uint64(buckets)).astype(np.int64), hashes[:, 0]
    order = np.lexsort((key, bucket))
    docs, starts, bucket, key = docs[order], starts[order], bucket[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (bucket[1:] != bucket[:-1])
    kinds = np.flatnonzero(new)
    counts = np.diff(kinds, append=len(key))
    several = np.repeat(counts > 1, counts)
    own, begins, ends = _covered(docs[several], starts[several])
    yield (-1 - task, *[None] * 6, own.astype("<i8").tobytes(), begins.astype("<u4").tobytes(), ends.astype("<u4").tobytes())
    copies = np.minimum(counts, 2).astype(np.uint8)
    edges = np.flatnonzero(np.diff(bucket[kinds], prepend=-1))
    for a, b in zip(edges, np.append(edges[1:], len(kinds))):
        rows = kinds[a:b]
        yield (
            buckets + int(bucket[rows[0]]), None, None, key[rows].tobytes(), None, None, copies[a:b].tobytes(),
            docs[rows].astype("<i8").tobytes(), starts[rows].astype("<u4").tobytes(), None,
        )


def _count_hashes(runs: pd.DataFrame) -> pd.DataFrame:
    keys, copies, docs, starts = (
        np.frombuffer(b"".join(runs[name]), kind) for name, kind in (("tails", "<u8"), ("copies", "u1"), ("docs", "<i8"), ("places", "<u4"))
    )
    which = np.unique(keys, return_inverse=True)[1]
    # Those with copies in their own task are settled there.
    found = (np.bincount(which, copies)[which] > 1) & (copies == 1)
    return pd.DataFrame(dict(zip(("doc_id", "start", "end"), _covered(docs[found], starts[found].astype(np.int64)))))


def _read_run(run) -> Iterator[tuple[int, bytes, tuple[bytes, int, int, int]]]:
    docs, places = np.frombuffer(run.docs, "<i8").tolist(), np.frombuffer(run.places, "<u4").tolist()
    suffix, tail, before = b"", 0, 0
    for shared, size, before_size, *owner in zip(run.shared, run.sizes, run.before_sizes, run.copies, docs, places):
        suffix = suffix[:shared] + run.tails[tail : tail + size]
        yield shared, suffix, (run.before[before : before + before_size], *owner)
        tail, before = tail + size, before + before_size


def _repeated(shared: np.ndarray, sizes: np.ndarray, before: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted suffixes how far left of it its first and its last
    repeated passage start; -1 if it has none."""
    left = np.frombuffer(b"".join(b.rjust(BEFORE, b"\0") for b in before), np.uint8).reshape(-1, BEFORE)
    room = np.array([len(b) for b in before])
    # A suffix with copies repeats all its passages; the others are compared.
    several = (copies > 1) & (np.maximum(PASSAGE - sizes, 0) <= room)
    first, last = np.where(several, room, -1), np.where(several, np.maximum(PASSAGE - sizes, 0), -1)
    hashes = np.zeros(len(shared), np.uint64)
    after = np.append(shared[1:], 0)
    for back in range(BEFORE + 1):
        if back:
            hashes = (hashes ^ _LETTERS[left[:, BEFORE - back]]) * FACTOR
            hashes ^= hashes >> np.uint64(31)
        need = PASSAGE - back
        rows = np.flatnonzero(((shared >= need) | (after >= need)) & (room >= back))
        if len(rows):
            group = np.cumsum(shared < need)[rows].astype(np.uint64)
            _, which, count = np.unique(hashes[rows] ^ group * _LETTERS[1], return_inverse=True, return_counts=True)
            rows = rows[count[which] > 1]
            first[rows] = np.maximum(first[rows], back)
            last[rows] = np.where(last[rows] < 0, back, np.minimum(last[rows], back))
    return first, last


def _merge_bucket(runs: pd.DataFrame) -> pd.DataFrame:
    if runs["bucket"].iat[0] < 0:
        columns = {"doc_id": ("docs", "<i8"), "start": ("places", "<u4"), "end": ("ends", "<u4")}
        return pd.DataFrame({name: np.frombuffer(b"".join(runs[own]), kind).astype(np.int64) for name, (own, kind) in columns.items()})
    if runs["shared"].iat[0] is None:
        return _count_hashes(runs)
    merged = list(merge_runs([_read_run(run) for run in runs.itertuples(index=False)]))
    # The same suffix with the same bytes before it may come from several tasks: their copies add up.
    rows: dict[tuple[bytes, bytes], int] = {}
    row_of = [rows.setdefault((suffix, before), len(rows)) for _, suffix, (before, *_) in merged]
    kept = np.unique(row_of, return_index=True)[1]
    copies = np.bincount(row_of, [count for _, _, (_, count, _, _) in merged]).astype(np.int64)
    shared = np.array([s for s, _, _ in merged])
    # Copies of one suffix stand among equal suffixes, so leaving some out keeps all shared lengths but the first of a stretch.
    first_of = np.minimum.reduceat(shared, np.concatenate(([0], kept[:-1] + 1))) if len(kept) > 1 else shared[:1]
    sizes = np.array([len(merged[i][1]) for i in kept])
    first, last = _repeated(first_of, sizes, [merged[i][2][0] for i in kept], copies)
    docs, at = (np.array([value[i] for _, _, value in merged], np.int64) for i in (2, 3))
    first, last = first[row_of], last[row_of]
    found = first >= 0
    return pd.DataFrame({"doc_id": docs, "start": at - first, "end": at + PASSAGE - last})[found]


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.iloc[first : first + 500]
            found = [anchors((text or "").encode()) for text in part["text"]]
            counts = [len(places) for places, _ in found]
            places, grams = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"doc_id": part["doc_id"].repeat(counts).to_numpy(), "place": places, "gram": grams})


def sorted_runs(texts: DataFrame) -> DataFrame:
    """What may repeat in ``texts`` (``doc_id, text``), in buckets that can be searched one by one."""
    buckets = 16 * texts.rdd.getNumPartitions()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, hashed, count = defaultdict(lambda: defaultdict(list)), [], 0

        def coded() -> pd.DataFrame:
            task = TaskContext.get().partitionId()
            rows = [_settled(task, found), *(_front_coded(*own) for own in found.items()), *_hash_runs(task, buckets, hashed)]
            return pd.DataFrame(rows, columns=[f.split()[0] for f in RUN_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                if places is None:
                    continue
                data = text.encode()
                frequent = [-1 - at for at in places.tolist() if at < 0]
                if frequent:
                    hashed.append((doc_id, *_hashed(data, frequent)))
                    count += len(hashed[-1][1]) // PASSAGES_A_ROW
                for at in places[places >= 0].tolist():
                    suffix = data[at : at + PASSAGE]
                    bucket = zlib.crc32(suffix[:GRAM]) % buckets
                    found[bucket][suffix, data[max(0, at - BEFORE) : at]].append((doc_id, at))
                count += len(places)
                if count >= RUN_ROWS:
                    yield coded()
                    found.clear()
                    hashed.clear()
                    count = 0
        yield coded()

    own = texts.mapInPandas(_anchor_rows, "doc_id long, place int, gram long")
    # A hash may belong to a third of all texts: it is joined part by part, and only with the parts it has.
    part = F.pmod(F.hash("doc_id"), F.lit(PARTS))
    taken = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part)).alias("taken")
    again = own.groupBy("gram").agg(F.count("*").alias("n"), taken).where("n > 1")
    parts = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("taken", i) == 1)
    again = again.select(F.col("gram").alias("again"), (F.col("n") > MERGED_PLACES).alias("frequent"), F.explode(parts).alias("part"))
    repeated = own.join(again, (F.col("gram") == F.col("again")) & (part == F.col("part")))
    # Places of frequent hashes are negative from here on.
    place = F.when(F.col("frequent"), -1 - F.col("place")).otherwise(F.col("place"))
    places = repeated.groupBy("doc_id").agg(F.collect_set(place).alias("places"))
    # A left join, as at the end, so that Spark shuffles the texts once for both.
    return texts.join(places, "doc_id", "left").mapInPandas(runs, RUN_SCHEMA)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for each row of ``docs`` (``doc_id, text``).

    A byte goes if a passage of 200 bytes covers it that also starts anywhere
    else, in the same text or another.  Passages are judged on the texts as they
    came, as UTF-8, and never cross texts.  ``removed`` lists the longest spans
    of such bytes (``start, end``), ``kept`` has the others.  A null text is
    empty, and a repeated row is a copy.  Rows without an id are told apart by
    their texts."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, unnamed, text, spans in zip(batch["doc_id"], batch["unnamed"], batch["text"], batch["spans"]):
                data, merged = (text or "").encode(), []
                for span in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append([*span])
                ends = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((doc_id, unnamed, len(data), [{"start": a, "end": b} for a, b in merged], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "unnamed", "n_bytes", "removed", "kept"])

    key = F.coalesce("doc_id", F.xxhash64("text"))
    texts = docs.select(key.alias("doc_id"), "text", F.col("doc_id").isNull().alias("unnamed"))
    # Both joins take the same columns, so Spark shuffles the texts once.
    spans = sorted_runs(texts).groupBy("bucket").applyInPandas(_merge_bucket, "doc_id long, start int, end int")
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, unnamed boolean, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    cut_texts = texts.join(by_doc, "doc_id", "left").mapInPandas(cut, schema)
    return cut_texts.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "n_bytes", "removed", "kept")
