"""Find passages that repeat one stretch of words again and again, and keep it once.

A run of period q is a stretch in which words q apart are equal and that can't
be made longer. Its two copies that start q apart are a maximal pair: equal for
as long as the run goes on, with different words before and after. So runs are
read from the maximal pairs of a text's suffixes:

1. The suffixes are put in order, with the number of words that neighbours share.
2. The tree of intervals with a common prefix is walked from the leaves up. An
   interval lists its suffixes by place, each with the class of the word to its
   left. Where two lists are joined, suffixes of different classes are a
   maximal pair.
3. A pair counts if its distance fits into the common prefix often enough. Such
   suffixes are neighbours in the list, since one between them would mean a
   shorter period. So each suffix that joins a list looks at two others only.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.texts import map_rows
from shelfstat.llm.windows import FACTORS, WINDOW, WORD_HASHES, window_hashes

#: The fewest words of a run, and how often it has its period at least.
LEAST_LENGTH, LEAST_TIMES = 24, 3


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and how many words each shares with the next (the last: 0).

    `words` are numbers from 0. Suffixes are sorted by their first 1, 2, 4 ... words.
    """
    n = len(words)
    ranks, size = [np.unique(words, return_inverse=True)[1]], 1
    while size < n and ranks[-1].max() < n - 1:
        behind = np.zeros(n, np.int64)
        behind[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + behind, return_inverse=True)[1])
        size *= 2
    order, common = np.argsort(ranks[-1]), np.zeros(n, np.int64)
    for rank in reversed(ranks):
        rank = np.append(rank, -1)  # of two suffixes, only one can end here
        common[:-1] += size * (rank[order[:-1] + common[:-1]] == rank[order[1:] + common[:-1]])
        size //= 2
    return order, common


def maximal_pairs(order: list[int], common: list[int], left: list[int], least: int) -> list[tuple[int, int, int]]:
    """Maximal pairs of neighbouring suffixes: the place of each, and how many words they share, `least` or more.

    `left` is the class of the word before each place.
    """
    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []  # each in the one before, with more common words

    def join(shared: int, some: list[int], others: list[int]) -> list[int]:
        if len(some) > len(others):
            some, others = others, some
        new = set(some)
        for place in some:
            others.insert(bisect_left(others, place), place)
        for place in some:
            at = bisect_left(others, place)
            for one, other, neighbour in ((at - 1, at, at - 1), (at, at + 1, at + 1)):
                if 0 <= neighbour < len(others) and others[neighbour] not in new and left[others[one]] != left[others[other]]:
                    found.append((others[one], others[other], shared))
        return others

    for place, shared in zip(order, common):
        places = [place]
        while open_intervals and open_intervals[-1][0] > shared:
            places = join(open_intervals[-1][0], places, open_intervals.pop()[1])
        if shared >= least:
            if open_intervals and open_intervals[-1][0] == shared:
                places = join(shared, places, open_intervals.pop()[1])
            open_intervals.append((shared, places))
    return found


def find_runs(words: list[bytes], least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of `least_length` words or more that has its period `least_times`."""
    least = min(max(least_length - period, (least_times - 1) * period) for period in range(1, least_length + 1))
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    windows = window_hashes(hashes, FACTORS[:1])
    if least >= WINDOW and len(np.unique(windows)) == len(windows):
        return []  # no suffixes share as much as a run needs
    number: dict[bytes, int] = {}
    ids = [number.setdefault(word, len(number)) for word in words]
    order, common = sort_suffixes(np.array(ids))
    near = np.flatnonzero((common >= least) | (np.append(0, common[:-1]) >= least))
    runs: dict[tuple[int, int], int] = {}
    for start, again, shared in maximal_pairs(order[near].tolist(), common[near].tolist(), [-1, *ids], least):
        period = again - start
        if shared >= (least_times - 1) * period and shared + period >= least_length:
            stretch = start, shared + period
            runs[stretch] = min(period, runs.get(stretch, period))
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every text's runs, and its words without those that a run only repeats.

    Returns doc_id, n_words, runs (start, length and period, in words, in
    order) and kept (the words left, joined by a space): of every run, its first
    period stays, unless another run repeats it. One row for each row of
    `docs`; repeated rows and null doc_ids stay as they are. A null text has no
    words. Columns other than doc_id and text are ignored.
    """

    def work(rows):
        out = {"doc_id": rows["doc_id"], "n_words": [], "runs": [], "kept": []}
        for text in rows["text"]:
            words = (text or "").encode().split()
            runs = find_runs(words)
            out["n_words"].append(len(words))
            out["runs"].append([{"start": start, "length": length, "period": period} for start, length, period in runs])
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[at] for at in np.flatnonzero(kept).tolist()]
            out["kept"].append(b" ".join(words).decode())
        return out

    return map_rows(docs.select("doc_id", "text"), lambda: work, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of every text, the one that has its period most often, and hashes of all runs and of what is left."""
    times = lambda one, other: one["length"] * other["period"]
    first = lambda one, other: F.when(times(one, other) > times(other, one), -1).when(times(one, other) < times(other, one), 1)
    ordered = F.array_sort("runs", lambda a, b: first(a, b).when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise((a["period"] - b["period"]).cast("int")))
    line = lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string"))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    best = {name: F.col(f"best.{name}") for name in ("start", "length", "period")}
    return collapse_runs(docs).withColumn("best", F.get(ordered, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(column.alias(name) for name, column in best.items()),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )
