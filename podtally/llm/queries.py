"""Each text operator applied to the whole of its table.

Every function takes the session and a folder of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .chat import format_conversations, read_marked_turn, unescaped
from .decontamination import find_leaks
from .fill_in_middle import fill_in_middle, restored
from .packing import pack_documents
from .quality import judge_quality
from .repeats import remove_repeats
from .secrets import SECRET_RULES, scan_secrets
from .sharding import write_shards
from .simhash import near_duplicates
from .token_counts import count_tokens
from .tokens import vocabulary_path
from .toxicity import learn_toxicity, score_documents
from .urls import UrlRule, judge_urls
from .vector_codes import codebooks_digest, compress_vectors

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_LIMIT = 1024
URL_RULES = [
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]
BASE_SECRETS = ("assign", "access", "hex")


DIGEST_SCHEMA = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _conversation_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    out = []
    for conv_id, own in groupby(rows, key=lambda row: row.conv_id):
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for row in own:
            role, text = read_marked_turn(row.formatted)
            turns.update(f"{role}\n{text}\n".encode())
            n_turns, chars = n_turns + 1, chars + len(row.formatted)
            if role == "assistant":
                learned = unescaped(row.formatted[row.text_start : row.text_end])
                loss.update(learned.encode())
                loss_chars += len(learned)
        out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if len(out) == 1_000:
            yield pd.DataFrame(out, columns=names)
            out = []
    yield pd.DataFrame(out, columns=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read them back: sizes and digests of the turns and
    of the assistant's texts, which a model learns from, for each conversation."""
    formatted = format_conversations(turns).withColumn("conv_id", F.col("conv_id").cast("string"))
    return formatted.mapInPandas(_conversation_digests, DIGEST_SCHEMA).withColumn("conv_id", F.col("conv_id").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY), new_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and their places."""
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(own([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS]
    spans = scan_secrets(read_table(spark, folder, "documents"), SECRET_RULES)
    return spans.select("doc_id", *counts, F.sha2(told(own(BASE_SECRETS)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's address."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES).drop("term_weight")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return cut.select("doc_id", "n_bytes", removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, read back from the shards written."""
    text = F.coalesce("text", F.lit(""))
    none = F.lit(None).cast("int").alias("grown_shard")  # the place in a ninth shard isn't kept by this law
    shards = write_shards(read_table(spark, folder, "documents"), new_work_dir(spark, "shards"))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    return shards.select("doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", none)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a short code, with the error this leaves by vector and by label."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"))
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code, "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to fill in its middle, with digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, folder, "documents"))
    rebuilt = F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), rebuilt)
