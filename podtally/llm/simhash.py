"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Two fingerprints that differ in at most ``bits`` bits differ in at most half as
many in one of their 32-bit halves.  Each half has a vantage-point tree: a node
keeps the halves within a radius of its vantage point inside and the others
outside.  By the triangle inequality a half needs the other side only if its
distance to the vantage point is that close to the radius, so most branches are
pruned.  The leaves are shards: every fingerprint has one home shard in each
tree and visits those across a near boundary, and whole fingerprints are compared
inside the shards.  A shard returns a chain-free forest of its links, never its
pairs, and the forests are joined to components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import star_forest
from ..session import ensure_checkpoint_dir, new_work_dir, remove_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints that the trees are built from: this share, and no more than about so many.  All are placed in them.
TREE_SHARE, TREE_SAMPLE = 1 / 16, 200_000
#: Distinct fingerprints at home in a shard, about.
SHARD_ROWS = 2_048
HALVES = 2


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is in over half of the hashes of ``text``'s shingles.

    Shingles are runs of ``words`` lower-cased (A to Z) words, repeats
    included; a shorter text is one shingle, one without words gives 0."""
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(own) - words + 1)]
    last = ends[min(words, len(own)) - 1 :]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@dataclass(frozen=True)
class Branch:
    """Halves within ``radius`` of ``point`` are inside."""

    point: int
    radius: int
    inside: Branch | int
    outside: Branch | int


def _half(fingerprints: np.ndarray, half: int) -> np.ndarray:
    return (fingerprints >> np.uint64(32 * half)).astype(np.uint32)


def build_tree(sample: np.ndarray, shard_rows: float, reach: int, numbers: Iterator[int], pick: np.random.Generator) -> Branch | int:
    """A tree over 32-bit halves whose leaves hold about ``shard_rows`` of ``sample``.

    Of a few points and their middle radii, the one with the fewest halves near
    its boundary is taken.  A leaf stays whole if most halves would be near any."""
    best = None
    if len(sample) > max(shard_rows, 8):
        for point in pick.choice(sample, 8):
            far = np.bitwise_count(sample ^ point)
            for radius in {int(np.median(far)), int(np.median(far)) - 1}:
                inside = float((far <= radius).mean())
                near = float(((far > radius - reach) & (far <= radius + reach)).mean())
                if 0.2 <= inside <= 0.8 and near < 0.7 and (best is None or near < best[0]):
                    best = near, int(point), radius, far <= radius
    if best is None:
        return next(numbers)
    _, point, radius, inside = best
    branches = (build_tree(part, shard_rows, reach, numbers, pick) for part in (sample[inside], sample[~inside]))
    return Branch(point, radius, *branches)


def shards_of(tree: Branch | int, halves: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``shard, rows, at home`` for the shards that rows of ``halves`` belong to or visit.

    Of two rows at home on different sides, the outer one visits the inner's
    shard; a visitor goes wherever a row near it may be at home."""
    todo = [(tree, np.arange(len(halves)), np.ones(len(halves), bool))]
    while todo:
        node, rows, home = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, home
            continue
        far = np.bitwise_count(halves[rows] ^ np.uint32(node.point)).astype(np.int16)
        inner, outer = far <= node.radius + reach, (far > node.radius) | (~home & (far > node.radius - reach))
        todo.append((node.inside, rows[inner], (home & (far <= node.radius))[inner]))
        todo.append((node.outside, rows[outer], home[outer]))


def forest_of(fingerprints: np.ndarray, home: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``fingerprints`` (ascending) the smallest one linked to it,
    by links of which at least one end is at ``home``."""
    smallest, homes = np.arange(len(fingerprints)), np.flatnonzero(home)
    rows = max(1, (1 << 21) // max(len(fingerprints), 1))
    for at in range(0, len(homes), rows):
        near = np.bitwise_count(fingerprints[homes[at : at + rows], None] ^ fingerprints) <= bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            linked = np.unique(smallest[near[i]])
            if len(linked) > 1:
                smallest[np.isin(smallest, linked)] = linked[0]
    return fingerprints[smallest]


def _links(distinct: DataFrame, bits: int) -> DataFrame:
    """``hi, lo``: links that connect all of ``distinct`` (``fingerprint``) that are
    within ``bits`` of one another, directly or through others."""
    count, reach = distinct.count(), bits // HALVES
    chosen = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(min(TREE_SHARE, TREE_SAMPLE / max(count, 1)) * (1 << 20)))
    sample = np.array([row[0] for row in chosen.collect()], np.int64).view(np.uint64)
    numbers, pick = iter(range(1 << 31)), np.random.default_rng(SEED)
    rows = SHARD_ROWS * len(sample) / max(count, 1)
    trees = [build_tree(_half(sample, half), rows, reach, numbers, pick) for half in range(HALVES)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for half, tree in enumerate(trees):
                for shard, rows, home in shards_of(tree, _half(own.view(np.uint64), half), reach):
                    yield pd.DataFrame({"shard": shard, "fingerprint": own[rows], "home": home})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(fingerprint=shard["fingerprint"].to_numpy().view(np.uint64)).sort_values("fingerprint")
        own = shard["fingerprint"].to_numpy()
        found = pd.DataFrame({"a": own.view(np.int64), "b": forest_of(own, shard["home"].to_numpy(), bits).view(np.int64)})
        return found[found["a"] != found["b"]]

    placed = distinct.mapInPandas(place, "shard int, fingerprint long, home boolean")
    found = placed.groupBy("shard").applyInPandas(link, "a long, b long")
    return found.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``fingerprint`` is signed; ``component_id`` is the smallest ``doc_id`` that
    links of at most ``bits`` differing bits reach, itself included.  Texts with
    one fingerprint, such as copies or all texts without words, count once in
    the search, however many they are."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    printed = F.pandas_udf(lambda texts: texts.map(lambda text: fingerprint(text, words)).astype("uint64").astype("int64"), "long")
    own = docs.select("doc_id", printed(F.col("text")).alias("fingerprint")).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    work = new_work_dir(spark, "near-duplicates")
    forest = star_forest(_links(distinct.select("fingerprint"), bits), work).select(
        F.col("hi").alias("fingerprint"), F.col("lo").alias("centre")
    )
    placed = distinct.join(forest, "fingerprint", "left").withColumn("centre", F.coalesce("centre", "fingerprint")).checkpoint()
    remove_work_dir(spark, work)
    smallest = placed.groupBy("centre").agg(F.min("first").alias("component_id"))
    classes = placed.join(smallest, "centre").select("fingerprint", "component_id")
    return own.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
