"""Periodic runs against a plain search, on random texts of few words that are made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from locusforge.llm import periodic


def plainly(words):
    """Every run by comparing the text with itself at every lag."""
    runs = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(12, 2 * q) and not any(
                    all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q)):
                runs.append((i, length, q))
            i = max(j, i) + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts(seed):
    dice = random.Random(seed)
    for _ in range(60):
        kind = dice.randrange(4)
        letters = "ab" if kind < 2 else "abcd"
        if kind == 0:
            yield [dice.choice(letters) for _ in range(dice.randrange(90))]
        elif kind == 1:  # squares of words that are themselves nearly periodic
            root = (list("aab"[:dice.randrange(1, 4)]) * 40)[:dice.randrange(4, 40)]
            yield [dice.choice("ab")] * dice.randrange(4) + root * dice.randrange(1, 4) + root[:dice.randrange(9)] + ["a"] * dice.randrange(9)
        elif kind == 2:
            root = [dice.choice(letters) for _ in range(dice.randrange(1, 30))]
            yield (root * 6)[:dice.randrange(150)] + [dice.choice(letters) for _ in range(20)] + root * 2
        else:
            yield ["a"] * dice.randrange(40) + ["b"] + ["a"] * dice.randrange(40) + ["b"] + ["a"] * dice.randrange(40)


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_a_plain_search(seed):
    every = list(texts(seed))
    codes = np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64)
    first = np.concatenate([[0], np.cumsum([len(t) for t in every])])
    found = [[] for _ in every]
    for text, *run in periodic.find_runs(codes[[ord(w) for t in every for w in t]], first):
        found[text].append(tuple(run))
    for words, runs in zip(every, found):
        assert runs == plainly(words), "".join(words)


def test_texts_are_collapsed_to_first_periods(spark):
    every = [" ".join(t) for t in texts(99)] + [None, "", " \t ", "one", "x " * 12, "x " * 11, "é ß 中 " * 9,
                                                 "of the\tmany words\n" * 3000]
    docs = spark.createDataFrame([(i, t, "r", 0) for i, t in enumerate(every)], "doc_id long, text string, runs string, start int")
    got = {r.doc_id: r for r in periodic.collapse(docs).collect()}
    assert len(got) == len(every)
    for i, text in enumerate(every):
        words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        runs = plainly(words) if len(words) < 5000 else [(0, 12000, 4)]
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == collapsed(words, runs)
    assert periodic.collapse(docs.limit(0)).collect() == []
