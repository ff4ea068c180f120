"""The whole-table functions over real tables against plain Python, and texts that are long or repeat themselves."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podtally.llm import queries, repeats
from podtally.llm.chat import format_conversations
from podtally.llm.decontamination import find_leaks
from podtally.llm.packing import pack_documents
from podtally.llm.quality import QualityRule, judge_quality, order_rules
from podtally.llm.repeats import remove_repeats
from podtally.llm.secrets import find_secrets
from podtally.llm.tokens import vocabulary_path
from podtally.llm.toxicity import ToxicityModel
from podtally.llm.urls import read_terms

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BIG = 2**60 + 1


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_conversations_read_back(spark, folder):
    table = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    turns = defaultdict(list)
    for r in sorted(table.collect(), key=lambda r: (r.turn, r.role)):
        turns[r.conv_id].append((r.role, r.text or ""))
    learned = {i: "".join(text for role, text in own if role == "assistant") for i, own in turns.items()}
    expected = {(i, len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(learned[i]), sha(learned[i])) for i, own in turns.items()}
    assert {tuple(r)[:5] for r in queries.conversation_digests(table).collect()} == expected


def test_token_counts_and_packed_ids(spark, folder, texts):
    own = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    ids = {i: own.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    counted = {tuple(r) for r in queries.document_token_counts(spark, folder).collect()}
    assert counted == {(i, len(text.encode()), len(ids[i]), len(ids[i]) > 1024) for i, text in texts.items()}
    places = defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        part = [*ids[r.doc_id], 0][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) and len(part) == r.length
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:])) and min(own)[0] == 0 and sum(n for _, n in own) <= 2048
    assert sum(n for own in places.values() for _, n in own) == sum(len(i) + 1 for i in ids.values())


def _print_of(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    prints = {i: _print_of(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in texts:
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = {(i, f"{prints[i]:016x}", group[i]) for i in texts}
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in queries.document_near_duplicates(spark, folder).collect()} == expected


def _cut(texts):
    """Bytes left and number of spans if passages that start twice go, by plain search."""
    starts = Counter(data[at : at + 200] for data in texts.values() for at in range(len(data) - 199))
    out = {}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for at in range(len(data) - 199):
            if starts[data[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        out[i] = bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", bytes(gone)))
    return out


def test_repeats(spark, folder, texts):
    expected = {(i, len(texts[i].encode()), len(texts[i].encode()) - len(kept), spans, sha(kept)) for i, (kept, spans) in _cut({i: t.encode() for i, t in texts.items()}).items()}
    assert {tuple(r) for r in queries.document_repeats(spark, folder).collect()} == expected


def test_secrets(spark, folder, texts):
    rules = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8), ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32)]
    for r in queries.document_secrets(spark, folder).collect():
        spans = sorted((m.start(), n, m.end()) for n, (_, rule, least) in enumerate(rules) for m in re.finditer(rule, texts[r.doc_id]) if len(m[1]) >= least)
        assert r.base_sha256 == sha(",".join(f"{rules[n][0]}:{start}:{end}" for start, n, end in spans))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(n == rule for _, n, _ in spans) for rule in range(3))


def _plain_leaks(docs, items):
    """Pairs with twelve words in a row, or a whole shorter item, of which four fifths are equal."""
    words = lambda text: [w for w in re.split(r"[\s!-/:-@\[-`{-~ «» -⁯　-〿]+", text.lower()) if w]
    found, split = set(), {i: words(text) for i, text in docs.items()}
    for item, text in items:
        ours = words(text)
        least = min(len(ours), 12)
        own = {w: [i for i, x in enumerate(ours) if x == w] for w in ours}
        for doc, theirs in split.items():
            near = Counter(at - i for at, w in enumerate(theirs) for i in own.get(w, ()))
            for shift, common in near.items():
                if common < 0.8 * least or least < 6:
                    continue
                same = [0 <= shift + i < len(theirs) and theirs[shift + i] == w for i, w in enumerate(ours)]
                inside = range(max(0, -shift), min(len(ours), len(theirs) - shift) - least + 1)
                if any(sum(same[at : at + least]) >= 0.8 * least for at in inside):
                    found.add((doc, item))
    return found


def test_leaks(spark, folder, texts):
    items = [(r.item_id, r.text or "") for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found, plain = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}, _plain_leaks(texts, items)
    assert found <= plain and len(found) >= 0.95 * len(plain) and plain  # masks may miss passages with many replaced words


def test_pages(spark, folder):
    rules, terms = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")], read_terms()
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    blocked = 0
    for r in queries.page_verdicts(spark, folder).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        best = max(fits, key=lambda rule: len(rule[0] + rule[1]), default=None)
        weight = sum(terms.get(word, 0) for word in set(re.split(r"[\W_]+", (urls[r.page_id] or "").lower())))
        verdict = best[2] if best else "block" if weight >= 2 else "allow"
        assert tuple(r) == (r.page_id, host, path, best and best[0] + best[1], verdict)
        blocked += r.rule == "example.org/en/1" and r.verdict == "block"
    assert blocked


def _counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    twice = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)


def test_quality_and_toxicity(spark, folder, texts):
    for r in queries.document_quality(spark, folder).collect():
        counts = _counts(texts[r.doc_id])
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert tuple(r)[1:7] == (*counts, failed) and not (failed and r.kept)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in judged} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in judged)
    known = [r.predicted == toxic[r.doc_id] for r in judged if r.held_out and toxic.get(r.doc_id) in (0, 1)]
    assert sum(known) >= 0.9 * len(known)


def test_ids_stay_whole_beside_rows_without_one(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(BIG, passage), (None, passage), (None, "other"), (2, "x")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in pack_documents(docs, vocabulary_path("byte_bpe_50k.json")).collect()} == {BIG, None, 2}
    assert {(r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect()} == {(BIG, b""), (None, b""), (None, b"other"), (2, b"x")}
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), "text")
    assert {r.conv_id for r in format_conversations(turns).collect()} == {r.conv_id for r in queries.conversation_digests(turns).collect()} == {BIG, None, 2}


def test_texts_longer_than_a_stretch_have_the_same_anchors(monkeypatch):
    text = " ".join(f"{i * i % 9973}" for i in range(3_000)).encode()
    whole = repeats.anchors(text)
    for stretch in (1_000, len(text) - repeats.PASSAGE, len(text) - repeats.PASSAGE + 1, len(text)):
        monkeypatch.setattr(repeats, "STRETCH", stretch)
        assert all((a == b).all() for a, b in zip(repeats.anchors(text), whole))


def _seconds(work) -> float:
    began = time.perf_counter()
    work()
    return time.perf_counter() - began


def test_time_grows_with_the_length_of_repetitive_texts():
    model = ToxicityModel((("idiot", 3.0), ("trash ", 2.0)), 1.0, ("trash can", "idiot proof"))
    assert model.density("trash can, trash. idiot proof idiot") == pytest.approx(1000 * 5.0 / 100)
    secret = "é token=abcdefgh12 "  # made up
    assert [s[:2] for s in find_secrets(secret * 2)] == [(2, 18), (21, 37)]
    for work in (lambda n: model.density("trash can idiot proof " * n), lambda n: find_secrets(secret * n)):
        work(10)
        assert _seconds(lambda: work(40_000)) < 8 * _seconds(lambda: work(10_000)) + 0.2


def test_a_text_of_one_word_is_searched_quickly(spark):
    docs = spark.createDataFrame([(1, "so " * 60_000), (2, "so " * 11 + "it goes")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "so " * 40)], "item_id long, text string")
    assert {(r.doc_id, r.common_words) for r in find_leaks(docs, items).collect()} == {(1, 40), (2, 11)}


def test_rules_are_ordered_by_what_they_reject_and_cost(spark):
    docs = spark.range(300).selectExpr("id doc_id", "repeat(concat('some words ', id, ' '), 400) text")
    never, slow, quick = (QualityRule(name, *rule) for name, rule in {
        "never": (F.lit(False), ()), "slow": (F.col("n_repeat_words") > 0, ("n_repeat_words",)), "quick": (F.length("text") > 9, ()),
    }.items())
    assert [rule.name for rule in order_rules(docs, [never, slow, quick])] == ["quick", "slow", "never"]
    assert judge_quality(docs).where("kept").count() == 0
