"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the one before has kept, and
the folder of tables, and returns a DataFrame that is written and read again
for the next.  All but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podtally.llm.decontamination import find_leaks
from podtally.llm.packing import pack_documents
from podtally.llm.secrets import redact_secrets
from podtally.llm.simhash import near_duplicates
from podtally.llm.tokens import vocabulary_path
from podtally.llm.toxicity import learn_toxicity, toxicity_score
from podtally.session import new_work_dir, remove_work_dir
from podtally.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def _free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    taken = max(map(len, docs.columns))
    return "k" * (taken + 1)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't call toxic."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(docs["text"], model) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; one row of it if it is repeated.

    Rows without an id, or with the same one, are documents of their own if their texts differ."""
    # Null ids come last.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), F.hash("text").alias("more"))
    name = _free_name(docs)
    keyed = docs.withColumn(name, key)
    classes = near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"))
    kept = classes.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(name))
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    # Ids may be missing or stand for several texts.
    name = _free_name(docs)
    keyed = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    leaks = find_leaks(keyed.select(F.col(name).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias(name)).distinct(), name, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, laid out in training sequences."""
    return pack_documents(docs, vocabulary_path(VOCABULARY))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; returns the packed sequences."""
    work, docs = new_work_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
        if number:
            remove_work_dir(spark, f"{work}/{number - 1}")
    return docs
