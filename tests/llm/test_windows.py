"""Removal of repeated word windows against a plain version over small documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfstat.llm import windows
from tests.llm.conftest import ROWS

LAST = 1 << 63


def order(doc_id):
    return LAST if doc_id is None else doc_id


def passages(seed: int, documents: int) -> list[tuple[int, str]]:
    """Documents made of passages of 5 to 40 words, many of which they share."""
    dice = random.Random(seed)
    word = lambda: dice.choice(["alpha", "beta", "Gamma", "delta", "émile", "中文"])
    pool = [" ".join(word() for _ in range(dice.randint(5, 40))) for _ in range(40)]
    return [(dice.randint(0, 2 * documents), "\n ".join(dice.choice(pool) for _ in range(dice.randint(0, 6)))) for _ in range(documents)]


def without_windows(rows, length=13):
    first, out = {}, []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(order(doc_id), first.get(window, LAST))
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - length + 1):
            gone[at : at + length] |= first[tuple(words[at : at + length])] < order(doc_id)
        out.append((doc_id, len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return out


@pytest.mark.parametrize("rows", [ROWS, passages(2, 80)], ids=["odd", "shared"])
def test_words_of_earlier_passages_go(make_docs, monkeypatch, rows):
    monkeypatch.setattr(windows, "CHUNK_BYTES", 4000)  # several chunks and slices
    monkeypatch.setattr(windows, "SLICE_BYTES", 9000)
    found = windows.remove_repeated_words(make_docs(rows)).collect()
    assert sorted(repr((r.doc_id, r.n_words, r.kept)) for r in found) == sorted(map(repr, without_windows(rows)))
    assert all(r.n_words - sum(s.end - s.start for s in r.removed) == len(r.kept.encode().split()) for r in found)


@pytest.mark.parametrize("width_bits", [4, 24], ids=["full", "wide"])
def test_sketches_lose_no_repeated_window(monkeypatch, width_bits):
    monkeypatch.setattr(windows, "WIDTH_BITS", width_bits)
    table = windows.pa.table({"doc": [1, 2], "text": [" ".join(f"w{n}" for n in range(9000)), " ".join(f"w{n}" for n in range(8000, 17000))]})
    chunk = windows.Chunk(table)
    merged = windows._merge_sketches(windows._sketch(0, table, 1))
    found = windows._maybe_repeated(chunk, merged, 1)
    assert found[chunk.shared].all() and chunk.shared.sum() == 1000 - 12
    assert found[~chunk.shared].mean() < 0.01 or width_bits == 4


def test_no_documents_have_no_windows(nothing):
    assert windows.remove_repeated_words(nothing).count() == 0
