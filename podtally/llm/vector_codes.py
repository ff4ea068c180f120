"""Compress vectors to short codes: product quantisation by Lloyd's rounds over cover trees.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that position's codebook.  Codebooks are learned from all
vectors: every round assigns each part to its nearest entry and moves the entry
to the mean of its parts.

The parts of one batch of vectors lie in a cover tree: a node's children keep half
its radius from one another and cover all it holds.  If the nearest entry of a
node's centre is nearer than any other by more than twice the node's radius, then
by the triangle inequality it is nearest for the whole subtree, which is assigned
at once and adds a difference of two cumulative sums to the entry's total.  Only
other nodes are opened, and only their leaves are compared point by point.  Trees
are built once and stored in the shared folder, and all arithmetic that decides
is on whole numbers, so any split of the vectors gives the same codes."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors whose parts share a tree, and points that a leaf holds.
TREE_VECTORS, LEAF_POINTS = 4_096, 16


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """From each of ``points`` to each of ``entries``, all of them whole numbers."""
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each begin up to its end."""
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class CoverTree(NamedTuple):
    """Node i holds the points ``order[begin[i]:end[i]]``, of which the first is its centre."""

    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def cover_tree(points: np.ndarray, leaf_points: int = LEAF_POINTS) -> CoverTree:
    """A cover tree over ``points``, at least one; equal points end up in one leaf."""
    order, begin, end, radius, first_child, children = np.arange(len(points)), [0], [len(points)], [], [], []
    for node, at in enumerate(begin):  # grows while it is read
        rest = order[at : end[node]]
        away = squared_distances(points[rest], points[rest[:1]])[:, 0]
        reach, parts = away.max(), []
        radius.append(np.sqrt(reach))
        if len(rest) > leaf_points and reach:
            while len(rest):
                near = 4 * away <= reach
                parts.append(rest[near])
                rest = rest[~near]
                away = squared_distances(points[rest], points[rest[:1]]).ravel()
            order[at : end[node]] = np.concatenate(parts)
        first_child.append(len(begin))
        children.append(len(parts))
        ends = at + np.cumsum([len(part) for part in parts], dtype=int)
        begin.extend([at, *ends[:-1]] if parts else [])
        end.extend(ends)
    return CoverTree(order, *map(np.array, (begin, end, radius, first_child, children)))


def nearest_entries(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``tree.order`` as begins, ends and their nearest of ``entries``; of equally near ones the first."""
    own = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # of equal entries only the first can win
    found, nodes = [], np.zeros(1, int)
    while len(nodes):
        away = squared_distances(points[tree.order[tree.begin[nodes]]], entries[own])
        nearest, radius = away.argmin(axis=1), tree.radius[nodes]
        ranked = np.sqrt(np.partition(away, 1, axis=1)[:, :2]) if len(own) > 1 else np.array([[0, np.inf]])
        # A little room for rounding: who is in doubt is compared exactly.
        sure = (radius == 0) | (ranked[:, 0] + 2 * radius < ranked[:, 1] * (1 - 1e-9) - 1e-6)
        found.append((tree.begin[nodes[sure]], tree.end[nodes[sure]], own[nearest[sure]]))
        nodes = nodes[~sure]
        leaf = tree.children[nodes] == 0
        single = _ranges(tree.begin[nodes[leaf]], tree.end[nodes[leaf]])
        exact = squared_distances(points[tree.order[single]], entries[own]).argmin(axis=1)
        found.append((single, single + 1, own[exact]))
        inner = nodes[~leaf]
        nodes = _ranges(tree.first_child[inner], tree.first_child[inner] + tree.children[inner])
    return tuple(np.concatenate(column) for column in zip(*found))


def _whole_numbers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, by vector, part and place in the part."""
    sizes = np.unique(vectors.value_lengths().to_numpy())
    if len(sizes) > 1 or sizes[0] % parts:
        raise ValueError(f"vectors of {sizes.tolist()} components can't be cut into {parts} equal parts each")
    scaled = np.floor(vectors.flatten().to_numpy().astype(float) * scale).reshape(len(vectors), parts, -1)
    if 4 * np.abs(scaled).max(initial=0) ** 2 * scaled.shape[2] >= 2**63:
        raise ValueError("components are too large for exact distances")
    return scaled.astype(np.int64)


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, list[list[list[int]]]]:
    """``vec_id, label, codes, error`` for each row of ``vectors`` (``vec_id, embedding, label``), and the codebooks.

    ``codes`` holds the number of each part's entry, ``error`` the squared distance
    that they leave, in components of ``floor(scale * x)``.  Rows whose vector is
    null or has a null or non-finite component are left out.  Codebooks start as
    the parts of the smallest ids' vectors (an id that repeats counts once, by its
    smallest vector; fewer vectors give fewer entries); an entry that no part is
    nearest to stays.  Without vectors the result is empty.  Vectors of different
    length, or whose length ``parts`` doesn't divide, fail the job."""
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TREE_VECTORS):
                batch = whole.slice(at, TREE_VECTORS)
                points = _whole_numbers(batch["embedding"], parts, scale)
                stored = pickle.dumps((points.astype(np.int32) if np.abs(points).max(initial=0) < 2**31 else points,
                                       [cover_tree(points[:, part]) for part in range(parts)]))
                one = lambda column: pa.ListArray.from_arrays(np.array([0, len(column)], np.int32), column)
                yield pa.RecordBatch.from_arrays([one(batch["vec_id"]), one(batch["label"]), pa.array([stored])], ["vec_id", "label", "trees"])

    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    kept.mapInArrow(plant, f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, trees binary").write.parquet(f"{work}/trees")
    trees = spark.read.parquet(f"{work}/trees")

    smallest = F.col("vec_id").asc_nulls_last()
    ids = kept.select(F.col("vec_id").alias("_id")).distinct().orderBy(F.col("_id").asc_nulls_last()).limit(entries)
    starting = kept.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("_id")), "left_semi")
    first = starting.groupBy("vec_id").agg(F.min("embedding")).orderBy(smallest).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {types['vec_id']}, label {types['label']}, codes array<int>, error long"), []
    books = _whole_numbers(pa.array([row[1] for row in first]), parts, scale).transpose(1, 0, 2)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for stored in batch["trees"]:
                points, grown = pickle.loads(stored.as_py())
                for part, tree in enumerate(grown):
                    own = points[:, part].astype(np.int64)
                    begin, end, nearest = nearest_entries(tree, own, books[part])
                    so_far = np.concatenate([np.zeros((1, own.shape[1]), np.int64), np.cumsum(own[tree.order], axis=0)])
                    np.add.at(sums[part], nearest, so_far[end] - so_far[begin])
                    np.add.at(counts[part], nearest, end - begin)
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *(pa.array(column) for column in sums[part, entry].T)]
        yield pa.RecordBatch.from_arrays(columns, names)

    places = [f"at_{place}" for place in range(books.shape[2])]
    names = ["part", "entry", "n", *places]
    for _ in range(rounds):
        sums = trees.select("trees").mapInArrow(totals, ", ".join(f"{name} long" for name in names)).groupBy("part", "entry")
        moved = books.copy()
        for part, entry, n, *total in sums.agg(*(F.sum(name) for name in names[2:])).collect():  # one row for each entry
            moved[part, entry] = [value // n for value in total]
        books = moved

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                points, grown = pickle.loads(batch["trees"][row].as_py())
                codes, error = np.empty(points.shape[:2], np.int32), np.zeros(len(points), np.int64)
                for part, tree in enumerate(grown):
                    begin, end, nearest = nearest_entries(tree, points[:, part].astype(np.int64), books[part])
                    codes[tree.order[_ranges(begin, end)], part] = np.repeat(nearest, end - begin)
                    error += ((points[:, part] - books[part][codes[:, part]]) ** 2).sum(axis=1)
                listed = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
                columns = [batch["vec_id"][row].values, batch["label"][row].values, listed, pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    coded = trees.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, codes array<int>, error long")
    coded.write.parquet(f"{work}/codes")
    return spark.read.parquet(f"{work}/codes"), books.tolist()


def codebooks_digest(books: list[list[list[int]]]) -> str:
    """Hex digest of all components of the codebooks, by part, entry and place."""
    return hashlib.sha256(",".join(str(value) for book in books for entry in book for value in entry).encode()).hexdigest()
