"""Remove passages that an earlier document already has, byte by byte.

A byte goes if it is in a string of 50 bytes that also starts in a document
with a smaller doc_id. Which strings repeat is read from the suffix order of
all documents (see suffix_order), split into parts that fit a task:

1. A string's anchor is the smallest hash among its shorter substrings, so
   equal strings have equal anchors. Neighbouring strings mostly share theirs.
   Anchors in one document only can't belong to a repeated string.
2. Runs of strings with an anchor that several documents have are cut out and
   meet by anchor. Each bucket builds the suffix order of its runs. A common
   phrase may be the anchor of any number of different runs, so runs with such
   an anchor are cut into their strings, and these meet by all their bytes.
3. Documents get back where their repeated strings start.

Documents are worked on in chunks of a few megabytes. A chunk sends each
anchor and each run once and settles its own repetitions, so a passage that a
third of all documents have arrives once for each chunk.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.suffix_order import first_owners
from shelfstat.llm.texts import read_documents

LENGTH, ANCHOR = 50, 20
#: Ids sort rows without one last.
LAST_ID = (1 << 63) - 1
CHUNK_BYTES = 4 << 20
#: Text bytes for each bucket of anchors and of runs.
BUCKET_BYTES = 32 << 20
#: Bytes hashed at once, and runs in one suffix order: few enough for a processor's cache.
BLOCK, MOST_RUNS = 1 << 16, 2000
#: An anchor with more runs than this is common: its strings are dealt out one by one.
COMMON_RUNS = 20_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def string_anchors(data: bytes) -> np.ndarray:
    """The anchor of every string of LENGTH bytes in `data`: the least hash of its substrings of ANCHOR bytes."""
    out = np.empty(max(0, len(data) - LENGTH + 1), np.uint64)
    for start in range(0, len(out), BLOCK):
        part = data[start : start + BLOCK + LENGTH - 1]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))  # the 8 bytes from each place
        count = len(part) - ANCHOR + 1
        hashes = words[:count] * MIX[0] + words[8 : 8 + count] * MIX[1] + words[ANCHOR - 8 : ANCHOR - 8 + count] * MIX[2]
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX[3]
        width, least = 1, hashes
        while width < LENGTH - ANCHOR + 1:
            step = min(width, LENGTH - ANCHOR + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        out[start : start + BLOCK] = least
    return out


class Chunk:
    """The documents of one group, in a fixed order, and their runs of strings with one anchor."""

    def __init__(self, table: pa.Table):
        self.table = table.take(pc.sort_indices(table, [("doc", "ascending"), ("text", "ascending")]))
        self.data = b"".join(x.as_buffer() for x in self.table["text"].cast("large_binary"))
        self.docs = self.table["doc"].to_numpy()
        self.ends = np.cumsum(pc.binary_length(self.table["text"]).to_numpy().astype(np.int64))

    def find_runs(self) -> None:
        """Set start, size (number of strings), anchor and owner of every run; a run has at most LENGTH strings."""
        anchors = string_anchors(self.data)
        inside = np.ones(len(anchors) + 1, bool)
        starts = np.concatenate([[0], self.ends[:-1]])
        for back in range(1, LENGTH):  # strings that would reach into the next document
            at = self.ends - back
            inside[at[(at >= starts) & (at < len(inside))]] = False
        inside[-1] = False
        changes = np.flatnonzero((anchors[1:] != anchors[:-1]) | (inside[1:-1] != inside[:-2])) + 1
        start = np.concatenate([[0], changes])[: len(anchors)]
        size = np.diff(np.concatenate([start, [len(anchors)]]))
        start, size = start[inside[start]], size[inside[start]]
        pieces = -(-size // LENGTH)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.start = np.repeat(start, pieces) + LENGTH * within
        self.size = np.minimum(LENGTH, np.repeat(size, pieces) - LENGTH * within)
        # the least of many hashes is small: spread it evenly again
        self.anchor = anchors[self.start] * MIX[0] if len(anchors) else anchors
        self.owner = self.docs[np.searchsorted(self.ends, self.start, "right")]


def to_bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchors >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def string_hashes(data: bytes, starts: np.ndarray) -> np.ndarray:
    """A hash of all LENGTH bytes of the strings that start at `starts`."""
    words, out = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)), np.zeros(len(starts), np.uint64)
    for k, at in enumerate([*range(0, LENGTH - 7, 8), LENGTH - 8]):
        out = (out ^ out >> np.uint64(32) ^ words[starts + at]) * MIX[k % len(MIX)]
    return (out ^ out >> np.uint64(32)) * MIX[0]


def _different_runs(chunk: Chunk, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different runs each anchor has in a chunk; `order` sorts the runs by anchor, whose first ones are at `first`."""
    counts = np.diff(np.concatenate([first, [len(order)]]))
    several = order[np.repeat(counts > 1, counts)]
    seen: set[bytes] = set()
    new = np.ones(len(chunk.start), np.int64)
    for run, start, end in zip(several.tolist(), chunk.start[several].tolist(), (chunk.start + chunk.size)[several].tolist()):
        string = chunk.data[start : end + LENGTH - 1]
        if string in seen:
            new[run] = 0
        seen.add(string)
    return np.add.reduceat(new[order], first) if len(first) else counts


def _send_anchors(chunk_id: int, table: pa.Table, buckets: int) -> pa.Table:
    """Each anchor of a chunk once, by bucket, and how many different runs it has here.

    An anchor is sent as 31 bits of it, and one that tells if several documents here have it.
    """
    chunk = Chunk(table)
    chunk.find_runs()
    order = np.argsort(chunk.anchor)
    anchors, owners = chunk.anchor[order], chunk.owner[order]
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[: len(anchors)])
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first) if len(first) else np.zeros(0, bool)
    counts = np.minimum(_different_runs(chunk, order, first), 0xFFFF).astype(np.uint16)
    anchors = anchors[first]
    low = (anchors & np.uint64(0xFFFFFFFE)).astype(np.uint32) | several.astype(np.uint32)
    bucket = to_bucket(anchors, buckets)
    border = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[: len(bucket)])
    parts = lambda values: pa.array([part.tobytes() for part in np.split(values, border[1:])] if len(border) else [], pa.binary())
    return pa.table({"bucket": bucket[border], "chunk": np.full(len(border), chunk_id), "anchors": parts(low), "counts": parts(counts)})


def _shared_anchors(table: pa.Table, most: int) -> pa.Table:
    """Of each chunk's anchors in one bucket, those that more than one document has; the last bit tells if they have more than `most` runs."""
    parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["anchors"]]
    every = np.concatenate(parts)
    anchors = every & np.uint32(0xFFFFFFFE)
    order = np.argsort(anchors, kind="stable")
    ordered = anchors[order]
    same = ordered[1:] == ordered[:-1]
    shared = (every & np.uint32(1)).astype(bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in table["counts"]])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    common = np.add.reduceat(counts[order], first, dtype=np.int64) > most
    anchors[order] |= np.repeat(common, np.diff(np.concatenate([first, [len(order)]])))
    sizes = np.cumsum([len(p) for p in parts])[:-1]
    found = [a[s].tobytes() for a, s in zip(np.split(anchors, sizes), np.split(shared, sizes))]
    return table.set_column(table.schema.get_field_index("anchors"), "anchors", pa.array(found, pa.binary())).select(["bucket", "chunk", "anchors"])


RUNS = "bucket long, chunk long, known binary, place binary, size binary, owner binary, bytes binary"


def _send_runs(chunk_id: int, table: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The runs of a chunk with a shared anchor, by bucket.

    Those with a common anchor are cut into single strings, which go to the
    buckets of their own hashes, in rows without `size`.
    If documents here have equal runs, only the first one's is sent. The
    strings of the others repeat it, so where these start is `known` already.
    """
    rows: list[dict] = []
    known: list[tuple[int, int]] = []
    if shared.num_rows:
        chunk = Chunk(table)
        chunk.find_runs()
        bucket, low = to_bucket(chunk.anchor, buckets), chunk.anchor & np.uint64(0xFFFFFFFE)
        wanted = [np.frombuffer(a.as_buffer(), np.uint32) | np.uint64(b << 32) for a, b in zip(shared["anchors"], shared["bucket"].to_pylist())]
        wanted, keys = np.concatenate(wanted), low | bucket.astype(np.uint64) << np.uint64(32)
        runs, cut = np.flatnonzero(np.isin(keys, wanted)), np.flatnonzero(np.isin(keys, wanted[wanted & np.uint64(1) > 0] - np.uint64(1)))
        single = np.repeat(chunk.start[cut] - np.cumsum(chunk.size[cut]) + chunk.size[cut], chunk.size[cut]) + np.arange(chunk.size[cut].sum())
        press = zstandard.ZstdCompressor(level=1).compress
        for starts, sizes, owners, to in (
            (chunk.start[runs], chunk.size[runs], chunk.owner[runs], bucket[runs]),
            (single, None, np.repeat(chunk.owner[cut], chunk.size[cut]), to_bucket(string_hashes(chunk.data, single), buckets)),
        ):
            order = np.argsort(to, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1) if len(order) else []:
                first: dict[bytes, int] = {}
                kept, strings = [], []
                lengths = itertools.repeat(1) if sizes is None else sizes[part].tolist()
                for run, start, size, owner in zip(part.tolist(), starts[part].tolist(), lengths, owners[part].tolist()):
                    string = chunk.data[start : start + size + LENGTH - 1]
                    if owner > first.setdefault(string, owner):  # documents are in the order of their ids
                        known.append((start, start + size))
                    else:
                        kept.append(run)
                        strings.append(string)
                columns = {"place": starts[kept].astype(np.uint32), "owner": owners[kept]}
                if sizes is not None:
                    columns["size"] = sizes[kept].astype(np.uint8)
                packed = {name: press(values.tobytes()) for name, values in columns.items()}
                rows.append({"bucket": int(to[part[0]]), "bytes": press(b"".join(strings)), **packed})
    if known:
        rows.append({"bucket": chunk_id % buckets, "known": np.array(known, np.uint32).tobytes()})
    names = ("bucket", "known", "place", "size", "owner", "bytes")
    columns = {name: pa.array([row.get(name) for row in rows], pa.int64() if name == "bucket" else pa.binary()) for name in names}
    return pa.table(columns).add_column(1, "chunk", pa.array([chunk_id] * len(rows), pa.int64()))


def _batches(strings: list[bytes]) -> Iterator[np.ndarray]:
    """Strings to be ordered together: all with the same anchor, and about MOST_RUNS.

    Every column goes over all suffixes so far, and the longest string sets the
    number of columns, so anchors with strings of like length come together.
    """
    _, anchor = np.unique(string_anchors(b"".join(s[:LENGTH] for s in strings))[::LENGTH], return_inverse=True)
    longest = np.zeros(len(strings), np.int64)
    np.maximum.at(longest, anchor, np.fromiter(map(len, strings), np.int64, len(strings)))
    order = np.lexsort((anchor, longest[anchor]))
    border = np.flatnonzero(np.diff(anchor[order])) + 1
    at = 0
    while at < len(order):
        later = np.searchsorted(border, at + MOST_RUNS)
        end = int(border[later]) if later < len(border) else len(order)
        yield order[at:end]
        at = end


def _repeated_starts(table: pa.Table) -> pa.Table:
    """Where strings start, in each chunk, that a document with a smaller id has too: pairs of first and end."""
    unpress = zstandard.ZstdDecompressor().decompress
    number: dict[bytes, int] = {}
    owners: list[int] = []
    single: list[int] = []  # strings without others around them: only equal ones can repeat them
    sent: list[tuple[int, list[int], list[int], list[int], list[int]]] = []
    out: list[tuple[int, bytes]] = []
    for row in table.to_pylist():
        if row["known"] is not None:
            out.append((row["chunk"], row["known"]))
            continue
        data = unpress(row["bytes"])
        place, owner = (np.frombuffer(unpress(row[name]), kind).tolist() for name, kind in (("place", "u4"), ("owner", "i8")))
        size = [1] * len(place) if row["size"] is None else np.frombuffer(unpress(row["size"]), "u1").tolist()
        at, numbers = 0, []
        for n, by in zip(size, owner):
            string = data[at : at + n + LENGTH - 1]
            at += n + LENGTH - 1
            k = number.setdefault(string, len(number))
            if k == len(owners):
                owners.append(by)
            elif by < owners[k]:
                owners[k] = by
            numbers.append(k)
        if row["size"] is None:
            single += numbers
        sent.append((row["chunk"], place, size, owner, numbers))
    strings, first = list(number), np.array(owners, np.int64)
    least: list[tuple[np.ndarray, int]] = [(first, 0)] * len(strings)
    lowest, highest = first.copy(), first.copy()
    others = np.ones(len(strings), bool)
    others[single] = False
    others = np.flatnonzero(others)
    for batch in _batches([strings[k] for k in others.tolist()]):
        batch = others[batch]
        found, begin = first_owners([strings[k] for k in batch.tolist()], first[batch], LENGTH)
        lowest[batch], highest[batch] = np.minimum.reduceat(found, begin), np.maximum.reduceat(found, begin)
        for k, at in zip(batch.tolist(), begin.tolist()):
            least[k] = found, at
    lowest, highest = lowest.tolist(), highest.tolist()
    for chunk, place, size, owner, numbers in sent:
        pairs: list[tuple[int, int]] = []
        for start, n, by, k in zip(place, size, owner, numbers):
            if by > highest[k]:
                pairs.append((start, start + n))
            elif by > lowest[k]:
                found, at = least[k]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], found[at : at + n] < by, [False]]))) + start
                pairs.extend(zip(edges[::2].tolist(), edges[1::2].tolist()))
        out.append((chunk, np.array(pairs, np.uint32).tobytes()))
    return pa.table({"chunk": pa.array([c for c, _ in out], pa.int64()), "starts": pa.array([s for _, s in out], pa.binary())})


def deal_runs(by_chunk: GroupedData, buckets: int) -> DataFrame:
    """The runs and single strings that several documents may have, by the bucket in which equal strings meet."""
    most = COMMON_RUNS
    anchors = by_chunk.applyInArrow(lambda key, table: _send_anchors(key[0].as_py(), table, buckets), "bucket long, chunk long, anchors binary, counts binary")
    shared = anchors.groupBy("bucket").applyInArrow(lambda table: _shared_anchors(table, most), "bucket long, chunk long, anchors binary")
    return by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(lambda key, table, found: _send_runs(key[0].as_py(), table, found, buckets), RUNS)


KEPT = "doc long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _remove(table: pa.Table, found: pa.Table) -> pa.Table:
    """Remove every byte that a repeated string covers."""
    chunk = Chunk(table)
    pairs = np.frombuffer(b"".join(x.as_buffer() for x in found["starts"]), np.uint32).reshape(-1, 2).astype(np.int64)
    depth = np.bincount(pairs[:, 0], minlength=len(chunk.data) + 1) - np.bincount(pairs[:, 1] + LENGTH - 1, minlength=len(chunk.data) + 1)
    covered = np.cumsum(depth) > 0
    data, removed, kept, start = np.frombuffer(chunk.data, np.uint8), [], [], 0
    for end in chunk.ends.tolist():
        gone = covered[start:end]
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(data[start:end][~gone].tobytes())
        else:
            removed.append([])
            kept.append(chunk.data[start:end])
        start = end
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    sizes = np.diff(np.concatenate([[0], chunk.ends]))
    return pa.table({"doc": chunk.docs, "n_bytes": sizes, "removed": pa.array(removed, spans), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte in a string of 50 bytes that also starts in a document with a smaller doc_id.

    Texts are read as UTF-8, and strings are judged on the texts given, not
    on what is left. Returns doc_id, n_bytes, removed (start and end of every
    run of removed bytes) and kept (the other bytes), one row for each row of
    `docs`. A null text counts as empty. Rows without doc_id come after all
    others; rows with the same doc_id, or without one, are one document.
    Columns other than doc_id and text are ignored.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks, buckets = 1 + size // CHUNK_BYTES, 1 + size // BUCKET_BYTES
    by_chunk = rows.withColumn("chunk", F.pmod(F.xxhash64("doc", "text"), F.lit(chunks))).groupBy("chunk")

    starts = deal_runs(by_chunk, buckets).groupBy("bucket").applyInArrow(lambda table: _repeated_starts(table), "chunk long, starts binary")
    kept = by_chunk.cogroup(starts.groupBy("chunk")).applyInArrow(lambda table, found: _remove(table, found), KEPT)
    return kept.select(F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), "n_bytes", "removed", "kept")


def trim_documents(spark: SparkSession, source: str) -> DataFrame:
    """What is left of the documents without passages that earlier documents have, by size and hash."""
    found = remove_repeats(read_documents(spark, source))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
