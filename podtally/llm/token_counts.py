"""Token counts kept in a cache of content digests.

A text's count depends only on its content and on the vocabulary, so counts
are stored under both digests.  A run joins its texts' digests to the stored
counts, encodes each distinct text that has none once, appends those counts,
and joins again.  Repeated texts and later runs cost a digest instead of an
encoding, and texts whose counts are stored never leave their task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .tokens import file_digest, token_ids

CACHE_SCHEMA = "vocabulary string, digest binary, n_tokens long"
#: A text is frequent if it has more than one in so many rows; there can't be more frequent texts than this.
FREQUENT_TEXTS = 1_000


def _stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` of one vocabulary; empty if there is no cache yet.

    Two runs at once may both append a text's count; one row of it is kept."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    return table.where(F.col("vocabulary") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs`` (``doc_id, text``).

    ``vocabulary`` is the path of a byte-level BPE file on every machine,
    ``cache`` a folder that all machines share; it is made if missing.  A null
    text counts as empty.  That is all the normalising there is, because a
    byte-level vocabulary counts every byte.  Repeated rows stay repeated."""
    spark, version = docs.sparkSession, file_digest(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [len(token_ids(text, vocabulary)) for text in batch["text"]]
            yield pd.DataFrame({"vocabulary": version, "digest": batch["digest"], "n_tokens": counts})

    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    copies = keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    with stored(copies, "text-digests") as seen:
        missing = seen.join(_stored_counts(spark, cache, version), "digest", "left_anti").select("digest")
        with stored(missing, "missing-digests") as misses:
            texts = keyed.groupBy("digest").agg(F.min("text").alias("text")).join(misses, "digest", "left_semi")
            texts.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
        total = seen.agg(F.sum("copies")).first()[0] or 0
        frequent = seen.where(F.col("copies") > total / FREQUENT_TEXTS).join(_stored_counts(spark, cache, version), "digest")
        known = spark.createDataFrame(frequent.select("digest", "n_tokens").collect(), "digest binary, known long")
    # Rows of a frequent text need no second join; a key of their own spreads them over all tasks.
    sizes = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(F.broadcast(known), "digest", "left")
    own = F.xxhash64("doc_id").cast("string").cast("binary")
    spread = sizes.withColumn("digest", F.when(F.col("known").isNull(), F.col("digest")).otherwise(own))
    counted = spread.join(_stored_counts(spark, cache, version), "digest", "left")
    return counted.select("doc_id", "n_bytes", F.coalesce("known", "n_tokens").alias("n_tokens"))
