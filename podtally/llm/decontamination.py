"""Find benchmark passages in training documents, also with words replaced.

A mask selects five words near one another and ignores those between them.  The
words it selects at every place of every benchmark item are hashed and joined
with the hashes of all places in the documents.  A replaced word spoils only the
masks that select it.  Around each hit the document and the item are laid on one
another and compared word by word.  Everything is a Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: White space and punctuation.
SEPARATORS = r"[\s\p{Punct}\u00A0\u00AB\u00BB\u2000-\u206F\u3000-\u303F]+"
#: Words selected (1) and ignored (0).
MASKS = ("111011", "1101011", "11001101")
#: A passage is a leak if so many words in a row have at least this share in common.
PASSAGE_WORDS, SIMILARITY = 12, 0.8
#: Hashes of benchmark items, of a few bytes each, that every executor may hold; above, both sides are shuffled.
BROADCAST_SEEDS = 2_000_000


def normal_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _with_seeds(rows: DataFrame, key: str) -> DataFrame:
    """``key, at, seed``: for every place and mask the hash of the words selected.

    Only functions that Spark compiles are used here, no lambdas: this part
    runs for every word of the corpus."""
    words = rows.select(key, F.inline(F.array(F.struct(normal_words(F.col("text")).alias("words")))))
    places = words.select(key, "words", F.posexplode("words").alias("at", "_word"))

    def seed(number: int, mask: str) -> Column:
        chosen = [F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(chosen[-1].isNotNull(), F.xxhash64(F.lit(number), *chosen))

    seeds = F.array(*[seed(number, mask) for number, mask in enumerate(MASKS)])
    return places.select(key, "at", F.explode(seeds).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, common_words`` for each document that holds a passage of an item.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.  Items of
    fewer than ``PASSAGE_WORDS`` words must occur whole; those of fewer than
    six, and null or empty texts on either side, give no leaks."""
    # The same id may stand for several texts.  The texts are joined to the hits only, not to every hash.
    items = benchmark.select("item_id", "text").distinct().withColumn("item_key", F.xxhash64("item_id", "text"))
    item_seeds = _with_seeds(items, "item_key").select("item_key", F.col("at").alias("item_at"), "seed").where("seed is not null")
    if item_seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    ensure_checkpoint_dir(docs.sparkSession)
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    hits = _with_seeds(docs, "doc_id").join(item_seeds, "seed").select("doc_id", "item_key", shift).distinct().checkpoint()

    hit = docs.select("doc_id", "text").join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    words = hit.select("doc_id", F.inline(F.array(F.struct(normal_words(F.col("text")).alias("words")))))
    item_words = items.select("item_key", "item_id", F.inline(F.array(F.struct(normal_words(F.col("text")).alias("item")))))
    # All places of one item in a document are compared beside its words, which so are joined once.
    laid = words.join(hits.groupBy("doc_id", "item_key").agg(F.collect_set("shift").alias("shifts")).join(item_words, "item_key"), "doc_id")
    found = laid.select("doc_id", "item_id", F.array_max(F.transform("shifts", _words_in_common)).alias("common_words"))
    return found.where("common_words > 0").groupBy("doc_id", "item_id").agg(F.max("common_words").alias("common_words"))


def _words_in_common(shift: Column) -> Column:
    """Words that ``words`` and ``item`` share if the item begins at ``shift``; 0 if no stretch is alike enough."""
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda count, flag: count + flag)
    least = F.least(F.size("item"), F.lit(PASSAGE_WORDS))
    # The part of the item that lies on the document.
    first = F.greatest(F.lit(0), -shift)
    length = F.least(F.size("item"), F.size("words") - shift) - first
    ours, theirs = F.slice("item", first + 1, length), F.slice("words", shift + first + 1, length)

    def judged(same: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(same) - least + 1)
        alike = F.exists(starts, lambda at: total(F.slice(same, at, least)) >= F.ceil(SIMILARITY * least))
        return F.when((F.size(same) >= least) & alike, total(same)).otherwise(0)

    return F.transform(F.array(F.zip_with(ours, theirs, lambda a, b: (a == b).cast("int"))), judged)[0]
