"""Shuffle documents as a whole and deal them into equal shards.

The first pass scatters the rows at random over buckets that fit in memory, the
second shuffles each bucket by Fisher and Yates.  Together they make every order
of the rows equally likely, though no task ever holds more than one bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir, remove_work_dir

BUCKET_BYTES = 64 * 1024 * 1024
#: Rows that leave a task at once.
ROWS_OUT = 1_000


def write_shards(docs: DataFrame, out: str, shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write each row of ``docs`` (``doc_id, text``) to a folder ``shard=<number>`` in ``out``; return them read back.

    Shards differ by one row at most; ``slot`` numbers a shard's rows from 0 in
    their shuffled order.  Other columns are left out; nulls are kept, and
    repeated rows are rows of their own.  Rows are dealt by a hash of ``seed`` and
    of their place in the input, so neither equal texts nor equal ids meet in one
    bucket.  As another run may number places differently, the dealt rows are
    first written to the shared folder, and tasks that run again read them from
    there.  One seed gives one order as long as the input is split alike."""
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "shuffle")
    ticket = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs.select("doc_id", "text", ticket.alias("ticket"), size.alias("size")).write.option("compression", "zstd").parquet(work)
    dealt = spark.read.parquet(work)

    total_bytes = dealt.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total_bytes // bucket_bytes))
    bucket = F.pmod("ticket", F.lit(buckets)).cast("int")
    # One number for each bucket.
    sizes = np.zeros(buckets, np.int64)
    for row in dealt.groupBy(bucket.alias("bucket")).count().collect():
        sizes[row["bucket"]] = row["count"]
    starts, total = np.cumsum(sizes) - sizes, int(sizes.sum())

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        own = rows["bucket"][0].as_py()
        # In the order of their tickets first, as they arrive in any order.
        order = np.argsort(rows["ticket"].to_numpy())[np.random.default_rng([seed, own]).permutation(rows.num_rows)]
        place = starts[own] + np.arange(rows.num_rows)
        shard = place * shards // total
        slot = place + (-shard * total // shards)
        for at in range(0, rows.num_rows, ROWS_OUT):
            some = slice(at, at + ROWS_OUT)
            taken = rows.select(["doc_id", "text"]).take(pa.array(order[some])).combine_chunks()
            columns = [taken["doc_id"], taken["text"], pa.array(slot[some]), pa.array(shard[some].astype(np.int32))]
            yield from pa.Table.from_arrays(columns, ["doc_id", "text", "slot", "shard"]).to_batches()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text string, slot long, shard int"
    by_bucket = dealt.select("doc_id", "text", "ticket", bucket.alias("bucket")).repartitionById(buckets, "bucket")
    by_bucket.mapInArrow(shuffled, schema).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(out)
    remove_work_dir(spark, work)
    return spark.read.schema(schema).parquet(out)
