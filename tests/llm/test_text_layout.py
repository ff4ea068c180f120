"""Chat formatting, token counts and packing: exact round trips over made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from podtally.llm import token_counts
from podtally.llm.chat import format_conversations, marked_turns, read_marked_turn
from podtally.llm.packing import OpenSequences, pack_documents
from podtally.llm.token_counts import count_tokens
from podtally.llm.tokens import token_ids, vocabulary_path

TEXTS = [
    None, "", " ", "Don't  stop\n\n  here \t now", "a\n b", "<|endoftext|> and <|endoftext|>", "naïve café 𝒳 ５", "x" * 5_000,
    "\x85\x1c \u2028\u3000 y", " 12345 ...!?", "the same text", "the same text",
]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, 7) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_ids_are_those_of_the_vocabularys_own_library(vocabulary):
    own, pick = Tokenizer.from_file(vocabulary), random.Random(1)
    parts = ["a", "The", " ", "  ", "\n", "'s", "'ll", "é", "1", "...", "\u00a0", "\t", "<|endoftext|>", "𝒳", "\x85", "世界", "\r\n"]
    texts = [t for t in TEXTS if t] + ["".join(pick.choice(parts) for _ in range(pick.randint(1, 30))) for _ in range(3_000)]
    for text, expected in zip(texts, own.encode_batch(texts, add_special_tokens=False)):
        assert token_ids(text, vocabulary).tolist() == expected.ids, text


def test_very_long_runs_of_white_space_are_encoded(vocabulary):
    own = Tokenizer.from_file(vocabulary)
    for text in ("a" + " " * 1_500_000 + "b <|endoftext|>", "\n" * 1_500_000):
        assert token_ids(text, vocabulary).tolist() == own.encode(text, add_special_tokens=False).ids


def test_only_texts_without_a_stored_count_are_encoded(docs, vocabulary, scratch, spark):
    own = Tokenizer.from_file(vocabulary)
    expected = {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    cache = os.path.join(scratch, "cache")
    for _ in range(2):
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, vocabulary, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    spark.createDataFrame([("another", b"x", 5)], token_counts.CACHE_SCHEMA).write.mode("append").parquet(cache)
    assert {r.n_tokens for r in count_tokens(docs, vocabulary, cache).collect()} == {n for _, n in expected.values()}
    assert count_tokens(docs.limit(0), vocabulary, cache).count() == 0


@pytest.mark.parametrize("frequent_texts", [token_counts.FREQUENT_TEXTS, 2])
def test_a_text_with_a_third_of_all_rows_is_counted_like_others(spark, vocabulary, scratch, monkeypatch, frequent_texts):
    monkeypatch.setattr(token_counts, "FREQUENT_TEXTS", frequent_texts)
    texts = ["the same notice" if i % 3 else f"text number {i}" for i in range(600)]
    rows = [*enumerate(texts), (None, "the same notice"), (None, None), (2**60 + 1, "")]
    counts = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, os.path.join(scratch, "cache"))
    expected = Counter((i, len((t or "").encode()), len(token_ids(t or "", vocabulary))) for i, t in rows)
    assert Counter(map(tuple, counts.collect())) == expected


def test_packed_ids_give_back_every_document(docs, vocabulary):
    rows = pack_documents(docs, vocabulary, length=16).collect()
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = b"".join(r.ids for r in own)
        assert ids == token_ids(text or "", vocabulary).astype("<u4").tobytes() + bytes(4)
        assert [r.length for r in own[1:]] == [16] * (len(own) - 1)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 16


def test_best_fit_equals_a_search_through_all_open_sequences():
    pick, bins, open_, closed = random.Random(2), OpenSequences(50, 5, 0), {}, set()
    for _ in range(5_000):
        size = pick.randint(1, 50)
        sequence, offset = bins.place(size)
        fitting = [room for room in open_.values() if room >= size]
        assert sequence not in closed
        room = open_.pop(sequence, 50)
        assert (room == min(fitting)) if fitting else (room == 50 and offset == 0)
        assert offset == 50 - room
        if room > size:
            if len(open_) == 5:
                fullest = min(open_.values())
                gone = [s for s, r in open_.items() if r == fullest and s not in {x for own in bins.by_room.values() for x in own}]
                closed.add(gone[0])
                del open_[gone[0]]
            open_[sequence] = room - size


# Made-up turns, some of which hold the template's own control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", r"\### assistant: </turn> ok"), (1, 2, "assistant", "### \\ </turn>\n<"),
    (2, 1, "assistant", None), (2, None, None, "no turn number"), (2, 1, "assistant", "a tie"), (3, 0, "a: b\\", "x"), (3, 0, "a: b\\", "x"),
]


def test_turns_are_read_back_and_their_texts_located(spark):
    turns = spark.createDataFrame([(*row, 0) for row in TURNS], "conv_id long, turn long, role string, text string, position int")
    rows = sorted(format_conversations(turns).collect(), key=lambda r: (r.conv_id, r.position))
    expected = sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS))
    assert [(r.conv_id, *read_marked_turn(r.formatted)) for r in rows] == [(c, r, x) for c, _, r, x in expected]
    for row, (_, _, role, text) in zip(rows, expected):
        whole = marked_turns([(role, text)])
        assert row.formatted == whole and whole[: row.text_start] + whole[row.text_end :] == marked_turns([(role, "")])
    assert format_conversations(turns.limit(0)).count() == 0


def test_long_conversations_and_templates_that_look_back(spark):
    turns = spark.createDataFrame([(1, i, "user", f"text {i}") for i in range(40)], "conv_id long, turn long, role string, text string")
    joined = lambda render, **more: [r.formatted for r in format_conversations(turns, render, **more).orderBy("position").collect()]
    assert "".join(joined(marked_turns, context=4)) == marked_turns([("user", f"text {i}") for i in range(40)])
    numbered = lambda turns: "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))
    assert joined(numbered, context=4)[-1] == "39. text 39\n"


def test_a_template_that_rewrites_history_is_reported(spark):
    turns = spark.createDataFrame([(1, i, "user", f"text {i}") for i in range(3)], "conv_id long, turn long, role string, text string")
    last_only = lambda turns: "".join(f"({text if i == len(turns) - 1 else '...'})" for i, (_, text) in enumerate(turns))
    rows = format_conversations(turns, last_only).orderBy("position").collect()
    assert [(r.rewrites_history, r.formatted) for r in rows] == [(False, "(text 0)"), (True, "(...)(text 1)"), (True, "(...)(...)(text 2)")]


def test_a_template_sees_the_whole_of_a_long_conversation(spark):
    # Made-up turns; the template puts the system prompt before the newest user turn.
    turns = [("system", "Be brief."), *((("user", "assistant")[i % 2], f"text {i}") for i in range(60))]

    def prompt_last(turns):
        newest = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=0)
        prompt = "".join(f"[{text}]" for role, text in turns if role == "system")
        return "".join((prompt if i == newest else "") + f"({text})" for i, (role, text) in enumerate(turns) if role != "system")

    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    whole = [prompt_last(turns[:i]) for i in range(len(turns) + 1)]
    expected = [(not b.startswith(a), b.removeprefix(a)) for a, b in zip(whole, whole[1:])]
    found = format_conversations(rows, prompt_last).orderBy("position").collect()
    assert [(r.rewrites_history, r.formatted) for r in found] == expected
    assert sum(r.rewrites_history for r in found) == 29
