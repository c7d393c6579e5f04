"""Line dedup, repeated passages and near copies against plain versions over small documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
import zstandard

from shelfstat.llm import line_dedup, repeats, simhash
from shelfstat.llm.components import connected_components
from shelfstat.llm.suffix_order import first_owners, sort_suffixes
from tests.llm.conftest import ROWS

LAST = 1 << 63


def order(doc_id):
    return LAST if doc_id is None else doc_id


def sentences(seed: int, documents: int) -> list[tuple[int, str]]:
    """Documents that share some of their sentences."""
    dice = random.Random(seed)
    pool = [" ".join(dice.choice(["alpha", "beta", "gamma", "delta", "émile"]) for _ in range(dice.randint(1, 14))) for _ in range(60)]
    return [(n, "\n".join(dice.choice(pool) for _ in range(dice.randint(0, 12)))) for n in range(documents)]


def kept_lines(rows):
    strip = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[strip(line)] = min(order(doc_id), first.get(strip(line), LAST))
    keep = lambda doc_id, line: len(strip(line)) < 10 or first[strip(line)] == order(doc_id)
    return [(doc_id, [line for line in (text or "").split("\n") if keep(doc_id, line)]) for doc_id, text in rows]


def test_line_dedup_shuffles_each_text_once(make_docs):
    plan = line_dedup.drop_seen_lines(make_docs([(1, "a line of text\nanother"), (2, "a line of text")]))._jdf.queryExecution().optimizedPlan().toString()
    assert " AS row#" in plan and " AS text#" not in plan


@pytest.mark.parametrize("rows", [ROWS, sentences(1, 80)], ids=["odd", "shared"])
def test_lines_of_earlier_documents_go(make_docs, rows):
    found = line_dedup.drop_seen_lines(make_docs(rows)).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    wanted = [
        (doc_id, (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept), "\n".join(kept))
        for (doc_id, text), (_, kept) in zip(rows, kept_lines(rows))
    ]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_stored_lines_are_not_sorted_again(spark, tmp_path):
    lines = [spark.range(n, n + 500).selectExpr("xxhash64(id) AS a", "id AS b", "id AS doc") for n in (0, 400, 800)]
    seen = line_dedup.SeenLines(spark, str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch, new, runs in zip(lines, (500, 400, 400), (1, 2, 1)):  # the third run fills the level, which becomes one run
            assert seen.add(batch).count() == new
            with line_dedup.trusted_order(spark):
                plan = seen._unseen(batch)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("SortMergeJoin") == runs and plan.count("Sort [") == 1  # the batch's own
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_line_dedup_keeps_rows_and_columns(docs, nothing):
    left = line_dedup.without_seen_lines(docs)
    assert left.columns == docs.columns and left.count() == len(ROWS)
    third = left.where("doc_id = 3").first()
    assert third.text.endswith("Hund.\n\nshort") and third.n_chars == len(third.text) and third.fingerprint == "f"
    assert line_dedup.without_seen_lines(nothing).count() == 0


def without_repeats(rows, length=50):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            first[string] = min(order(doc_id), first.get(string, LAST))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < order(doc_id):
                gone[at : at + length] = True
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("rows", [ROWS, sentences(2, 60)], ids=["odd", "shared"])
def test_repeated_passages_go(make_docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 4000)  # several chunks and buckets
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 9000)
    found = repeats.remove_repeats(make_docs(rows)).collect()
    assert sorted(repr((r.doc_id, r.n_bytes, bytes(r.kept))) for r in found) == sorted(map(repr, without_repeats(rows)))
    assert all(r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept) for r in found)


def around_one_phrase(documents: int) -> list[tuple[int, str]]:
    """A phrase between random letters, which every twentieth document shares with the one before."""
    dice = random.Random(5)
    letters = lambda: "".join(dice.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60))
    texts = [letters() + " all rights reserved by the publisher of it " + letters() for _ in range(documents)]
    return [(n, texts[n - (n % 20 == 3)][n % 3 :]) for n in range(documents)]


def test_runs_around_a_common_phrase_are_dealt_out(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 8000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 8000)
    monkeypatch.setattr(repeats, "COMMON_RUNS", 40)
    rows = around_one_phrase(400)
    docs = make_docs(rows)
    found = repeats.remove_repeats(docs).collect()
    assert sorted(repr((r.doc_id, r.n_bytes, bytes(r.kept))) for r in found) == sorted(map(repr, without_repeats(rows)))

    size = defaultdict(int)
    for r in repeats.deal_runs(docs.selectExpr("doc_id AS doc", "text", "doc_id % 7 AS chunk").groupBy("chunk"), 10).collect():
        size[r.bucket] += len(zstandard.decompress(r.bytes)) if r.bytes else 0
    assert max(size.values()) < 0.25 * sum(size.values())


def test_no_documents_have_no_repeats(nothing):
    assert repeats.remove_repeats(nothing).count() == 0


def test_suffix_order_and_common_prefixes():
    dice = random.Random(3)
    for _ in range(100):
        strings = [bytes(dice.choice(b"ab ") for _ in range(dice.randint(0, 12))) for _ in range(dice.randint(1, 12))]
        suffixes = sorted(s[i:] for s in strings for i in range(len(s) + 1))
        shared = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:])]
        assert list(sort_suffixes(strings).common[:-1]) == [0, *shared]
        owners = np.array([dice.randint(0, 5) for _ in strings])
        found, begin = first_owners(strings, owners, 3)
        for string, found in zip(strings, np.split(found, begin[1:])):
            assert list(found) == [min(o for o, s in zip(owners, strings) if string[i : i + 3] in s) for i in range(len(string) - 2)]


def plain_simhash(text, shingle=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_of_odd_texts(docs):
    found = {(r.doc_id, r.fingerprint) for r in simhash.near_copies(docs).collect()}
    assert found == {(doc_id, f"{plain_simhash(text):016x}") for doc_id, text in ROWS}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_close_fingerprints_are_grouped(spark, radius):
    dice = random.Random(radius)
    values = [dice.getrandbits(64) for _ in range(30)]
    for _ in range(150):  # chains of near copies
        value = dice.choice(values)
        for bit in dice.sample(range(64), dice.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius)
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() <= radius for a, b in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_components_of_long_chains(spark):
    chain = [(n, n + 1) for n in range(200)] + [(500, 400), (400, 450), (7, 7), (900, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(201)} | {n: 400 for n in (400, 450, 500)}


def test_one_document_of_each_group_stays(docs, nothing):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {r.doc_id: r.component_id for r in simhash.near_copies(docs.where("doc_id IS NOT NULL")).collect()}
    assert groups[5] == groups[6] == 4  # no words
    assert {r.doc_id for r in kept.collect()} == {*groups.values(), None}
    assert simhash.keep_one_of_each(nothing).count() == 0
