"""Chat formatting is an exact round trip, whatever the texts hold. All turns are made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from locusforge.llm import chat

TURNS = "conv_id long, turn long, role string, text string, ids string"


def hostile(dice):
    parts = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<|", "\\", "|>", "\n", " ", "hello", "é中🙂", "<|endoftext|>", ""]
    return "".join(dice.choice(parts) for _ in range(dice.randrange(12)))


@pytest.mark.parametrize("piece_tokens", [1, 40, 1 << 16])
def test_turns_come_back_and_the_mask_holds_assistant_texts_only(spark, piece_tokens):
    dice = random.Random(7)
    rows = [(conv, turn, dice.choice(["user", "assistant", "system"]), hostile(dice), "x") for conv in range(-1, 12) for turn in range(conv + 2)]
    rows += [(50, 0, None, None, "x"), (50, 1, "assistant", None, "x"), (60, 0, "assistant", "long words " * 30_000, "x")]
    dice.shuffle(rows)
    ranks = chat.load_ranks()
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS), ranks, piece_tokens=piece_tokens)
    start, end = chat.marks(ranks)
    want = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: r[:2]):
        want.setdefault(conv, []).append((role or "", text or ""))
    ids = {conv: [0, 0] for conv in want}
    for r in formatted.collect():
        ids[r.conv_id][0] += r.ids.count(start)
        ids[r.conv_id][1] += r.ids.count(end)
    assert all(ids[conv] == [len(turns)] * 2 for conv, turns in want.items())
    got = {}
    for r in sorted(chat.read_back(formatted, ranks).collect(), key=lambda r: (r.conv_id, r.piece, r.place)):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.trained == (r.text if r.role == "assistant" else None)
        assert r.n_chars == len(f"<|im_start|>{r.role}\n{r.text}<|im_end|>\n") + escapes(r.text)
    assert got == want
    for r in chat.digests(chat.read_back(formatted, ranks)).collect():
        turns = want.pop(r.conv_id)
        trained = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(trained)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert not want


def escapes(text):
    """Control strings begin with < and |, however many backslashes are between."""
    return sum(1 for k, c in enumerate(text) if c == "<" and text[k + 1:].lstrip("\\").startswith("|"))


def test_ties_and_empty_tables(spark):
    ranks = chat.load_ranks()
    rows = [(1, None, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "assistant", "c", ""), (1, 0, "assistant", "c", "")]
    first = chat.digests(chat.read_back(chat.format_conversations(spark.createDataFrame(rows, TURNS), ranks), ranks)).collect()
    again = chat.digests(chat.read_back(chat.format_conversations(spark.createDataFrame(rows[::-1], TURNS), ranks), ranks)).collect()
    assert first == again and first[0].n_turns == 4
    empty = chat.format_conversations(spark.createDataFrame([], TURNS), ranks)
    assert chat.digests(chat.read_back(empty, ranks)).collect() == []
