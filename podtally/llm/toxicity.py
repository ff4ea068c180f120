"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, letters of other scripts that look Latin,
digits that stand for letters.  One Aho-Corasick automaton then finds all
entries.  An entry is a whole word or the beginning of one.  The weights found,
for a thousand characters, give the score.  Exception phrases take back the
entries inside them."""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters, dotless i and long s beside the Latin letters they look like.
LOOKALIKES = str.maketrans("авеікмнорстухѕјԁһԛԝαεικνορτυχıſ", "abeikmhopctyxsjdhqwaeikvoptuxis")
DIGITS = str.maketrans("013457", "oieast")
INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
FOLDING = LOOKALIKES | DIGITS | INVISIBLE
EXCEPTIONS_FILE = Path(__file__).with_name("harmless_phrases.txt")

#: Labelled rows that the lexicon is learned from, at most, by label.
TOXIC_ROWS, CLEAN_ROWS = 4_000, 16_000
#: How unlikely chance must be to explain that an entry occurs in toxic rows only (natural logarithm).
EVIDENCE = 12.0
SHORTEST_ENTRY = 4


def folded(text: str) -> str:
    """``text`` as the lexicon sees it."""
    text = text.lower().translate(FOLDING)
    if "$" in text or "@" in text:
        text = re.sub(r"\$(?=\w)", "s", re.sub(r"@(?=\w)", "a", text))
    return text


@lru_cache(maxsize=4)
def read_phrases(path: Path = EXCEPTIONS_FILE) -> tuple[str, ...]:
    """The phrases of a text file, one a line; lines that begin with ``#`` are notes."""
    lines = path.read_text(encoding="utf-8").splitlines()
    return tuple(line.strip() for line in lines if line.strip() and not line.startswith("#"))


@dataclass(frozen=True)
class ToxicityModel:
    """``entries`` gives the weight of folded words (ending in a space) and word
    beginnings; a text is toxic from ``threshold`` weight per thousand characters on."""

    entries: tuple[tuple[str, float], ...] = ()
    threshold: float = 1.0
    exceptions: tuple[str, ...] = field(default_factory=read_phrases)

    def density(self, text: str | None) -> float:
        """Weight found for each thousand characters of ``text``, counted as a hundred at least."""
        if not text or not self.entries:
            return 0.0
        text = folded(text)
        hits, excused = {}, []
        for last, (entry, weight) in _matcher(self).iter(text):
            first = last - len(entry.rstrip(" ")) + 1
            if text[first - 1 : first].isalnum() if first else False:
                continue
            if weight is None:
                excused.append((first, last))
            elif entry[-1] != " " or not text[last + 1 : last + 2].isalnum():
                hits[first] = max(weight, hits.get(first, 0.0))
        total, reach, excused = 0.0, -1, deque(sorted(excused))
        for at in sorted(hits):
            while excused and excused[0][0] <= at:
                reach = max(reach, excused.popleft()[1])
            total += hits[at] if at > reach else 0
        return 1000 * total / max(len(text), 100)

    def score(self, text: str | None) -> float:
        """0 for a text without entries, 0.5 at the threshold, towards 1 above."""
        density = self.density(text)
        return density / (density + self.threshold)


@lru_cache(maxsize=4)
def _matcher(model: ToxicityModel) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in model.exceptions:
        found.add_word(folded(phrase), (folded(phrase), None))
    for entry, weight in model.entries:
        word = entry.rstrip(" ")
        if not found.exists(word) or entry == word:  # a word's beginning covers the whole word
            found.add_word(word, (entry, weight))
    found.make_automaton()
    return found


def _labelled_sample(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic``: a bounded part of the labelled rows, chosen by a hash of the id."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    part = lambda toxic, most: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return part(1, TOXIC_ROWS).unionByName(part(0, CLEAN_ROWS))


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word with the one before it, once a batch."""
    for batch in batches:
        found = set()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = re.findall(r"\w+", folded(text or ""))
            found.update((word, before, toxic) for before, word in zip(["", *words], words))
        yield pd.DataFrame(list(found), columns=["word", "before", "toxic"])


def _entries(counts: list, toxic_all: int, clean_all: int) -> tuple[tuple[str, float], ...]:
    """Of beginnings with the same support keep the longest, then the shortest that cover the rest."""
    support = {row["entry"]: (row["toxic"], row["clean"]) for row in counts}
    longer: dict[str, int] = {}
    for entry, (toxic, _) in support.items():
        longer[entry[:-1]] = max(toxic, longer.get(entry[:-1], 0))
    kept: dict[str, float] = {}
    for entry in sorted(support, key=len):
        toxic, clean = support[entry]
        covered = any(entry[:n] in kept for n in range(SHORTEST_ENTRY, len(entry)))
        if not covered and longer.get(entry, 0) < 0.9 * toxic:
            kept[entry] = round(math.log((toxic + 0.5) / (toxic_all + 1)) - math.log((clean + 0.5) / (clean_all + 1)), 3)
    return tuple(sorted(kept.items()))


def _threshold(densities: list[tuple[float, int]]) -> float:
    """The density that parts toxic rows from clean ones with the fewest errors."""
    rows = sorted(densities)
    errors = best = sum(1 for _, toxic in rows if not toxic)  # all are called toxic
    threshold = rows[0][0] / 2 if rows else 1.0
    for (density, toxic), (above, _) in zip(rows, rows[1:]):
        errors += 1 if toxic else -1
        if errors < best and above > density:
            best, threshold = errors, (density + above) / 2
    return threshold or 1.0


def learn_toxicity(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] | None = None) -> ToxicityModel:
    """Learn a lexicon and its threshold from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    ``exceptions`` are phrases whose words are harmless together; by default those
    of ``EXCEPTIONS_FILE``, in English, French, German and Spanish.

    At most ``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled rows are used.  An entry's
    support is the number of different words before it, so that many copies of
    one text count once.  Without toxic rows the lexicon is empty."""
    sample = F.broadcast(_labelled_sample(labels))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")
    seen = texts.mapInPandas(_contexts, "word string, before string, toxic int").distinct()
    words = seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).persist()
    try:
        totals = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
        ended = F.concat("word", F.lit(" "))
        begin = F.explode(F.sequence(F.lit(SHORTEST_ENTRY), F.least(F.length(ended), F.lit(24))))
        starts = words.where(F.length("word") >= SHORTEST_ENTRY - 1).select(ended.alias("word"), "toxic", "clean", begin.alias("n"))
        counts = starts.groupBy(F.substring("word", F.lit(1), F.col("n")).alias("entry")).agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
        usual = max(totals[0], 1) / max(totals[0] + totals[1], 1)
        found = counts.where((F.col("toxic") > 0) & (share >= 0.9)).where(F.col("toxic") * F.log(share / usual) >= EVIDENCE)
        phrases = read_phrases() if exceptions is None else exceptions
        model = ToxicityModel(_entries(found.collect(), *totals), exceptions=phrases)
    finally:
        words.unpersist()
    density = F.pandas_udf(lambda texts: texts.map(model.density), "double")
    rows = texts.select(density(F.col("text")).alias("density"), "toxic").collect()
    return ToxicityModel(model.entries, _threshold([tuple(row) for row in rows]), phrases)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each text from 0 to 1; null and empty texts score 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs`` (``doc_id, text``)."""
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
