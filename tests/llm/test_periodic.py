"""Periodic runs against a plain search over small texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfstat.llm import periodic
from tests.llm.conftest import ROWS


def plain_runs(words, least_length=24, least_times=3):
    """All runs by comparing the words at every distance; of equal stretches, the smallest period counts."""
    runs = {}
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_length, least_times * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive(dice):
    words = []
    for _ in range(dice.randint(0, 6)):
        part = [dice.choice([b"a", b"b", b"c"]) for _ in range(dice.randint(1, 12))]
        words += (part * dice.randint(1, 9))[: dice.randint(1, 60)]
    return words


@pytest.mark.parametrize("least", [(24, 3), (6, 2), (40, 5)])
def test_runs_of_repetitive_words(least):
    dice = random.Random(6)
    for _ in range(400):
        words = repetitive(dice)
        assert periodic.find_runs(words, *least) == plain_runs(words, *least), words


def test_suffixes_are_sorted():
    dice = random.Random(7)
    for _ in range(200):
        words = [dice.randint(0, 2) for _ in range(dice.randint(1, 40))]
        order, common = periodic.sort_suffixes(np.array(words))
        assert order.tolist() == sorted(range(len(words)), key=lambda at: words[at:])
        for one, other, shared in zip(order, order[1:], common):
            assert words[one : one + shared] == words[other : other + shared]
            assert words[one + shared : one + shared + 1] != words[other + shared : other + shared + 1]


def test_long_texts_of_one_word():
    assert periodic.find_runs([b"x"] * 200_000) == [(0, 200_000, 1)]


#: Made-up texts: a line said over and over, two runs of equal exponent, and a run in a run.
REPEATED = [
    (20, "before it " + "one two three four " * 7 + "after"),
    (21, "a b c d e f g h " * 3 + "and then " + "i j k l m n o p\n" * 3),
    (22, ("x " * 30 + "y ") * 4),
]


def test_runs_of_documents(make_docs, nothing):
    rows = ROWS + REPEATED
    found = {}
    for r in periodic.summarize_runs(make_docs(rows)).collect():
        found.setdefault(r.doc_id, []).append(tuple(r)[1:])
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [(9, 6000, 2)]  # the long document says two words again and again
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        left = b" ".join(word for word, stays in zip(words, kept) if stays)
        wanted = (len(runs), *best, runs and 1000 * best[1] // best[2] or None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest())
        assert wanted in found[doc_id], doc_id
    assert sum(map(len, found.values())) == len(rows)
    assert periodic.summarize_runs(nothing).count() == 0
