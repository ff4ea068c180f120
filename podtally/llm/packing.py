"""Pack tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads, online, by best fit: a piece goes into
the open sequence with the least room that still takes it.  A bitset holds
which amounts of free room exist among the open sequences, so the best one is
found by a shift and the lowest set bit.  The number of open sequences is
bounded; beyond it the fullest is closed.  Pieces leave as they are placed, so
a task holds one batch of documents and the fill of its open sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import token_ids

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 2048
PACKED_SCHEMA = "doc_id string, piece int, start long, length long, ids binary, sequence_id long, offset long"
ROWS_OUT = 2_000


class OpenSequences:
    """The open sequences of one task, by their free room."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.free = 0  # bit f is set while a sequence with room for f tokens is open
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        self.free ^= (not self.by_room[room]) << room
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes ``size`` more tokens, and the place there."""
        if fitting := self.free >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.length, self.next_id
            self.next_id += 1
        if left := room - size:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.length - room


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 0, length: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id, text``).

    A document's ids are those of its whole text (null: empty) and ``end_id``.
    Only a document longer than ``length`` is cut; all its pieces but the
    first are full.  ``ids`` holds a piece's ids as little-endian unsigned
    32-bit numbers, ``start`` the ids of its document before it, and
    ``offset`` its place in ``sequence_id``.  Larger pieces of a batch are
    placed first, which lets small ones fill the gaps.  A task that runs again
    packs its rows anew under its own sequence ids, so a lost executor leaves
    no half-filled sequence behind."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text or "", vocabulary), np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                for piece, end in enumerate(ends):
                    start = max(0, end - length) if piece else 0
                    pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            pieces.sort(key=lambda p: -p[3])
            for at in range(0, len(pieces), ROWS_OUT):
                rows = [(*p, *bins.place(p[3])) for p in pieces[at : at + ROWS_OUT]]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    # As text, because pandas turns whole numbers beside a null into floating-point ones.
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    packed = named.mapInPandas(pack, PACKED_SCHEMA)
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
