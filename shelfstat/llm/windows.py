"""Remove words in passages of 13 words or more that an earlier document already has.

A word goes if it is in a window of 13 words that also starts in a document
with a smaller doc_id. Most windows occur once, so they are sorted out first:

1. Every chunk of documents makes count-min sketches of its windows, one for
   each slice of the hashes. The sketches of a slice are merged. As a sketch
   never counts too few, a window counted once is in one document only.
2. The other windows are grouped exactly, by 128 bits of hash, to find the
   first document of each.
3. Documents drop the words of windows that an earlier document has.

The number of chunks and slices grows with the input, so a sketch's error and
size stay the same. A chunk sends each window once, however often it has it.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.texts import read_documents

WINDOW = 13
#: Ids sort rows without one last.
LAST_ID = (1 << 63) - 1
#: Text bytes for each chunk of documents and for each slice of the hashes.
CHUNK_BYTES, SLICE_BYTES = 8 << 20, 32 << 20
#: Counters in each of a sketch's two rows: about three for each window of a slice.
WIDTH_BITS = 24
#: Words whose hashes a task keeps.
CACHE_SIZE = 1_000_000
#: Odd numbers that mix the two hashes of a window.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordHashes(dict):
    """A 64-bit hash of every word, kept for words seen again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


#: One for each Python process, whichever tasks it runs.
WORD_HASHES = WordHashes()


def window_hashes(words: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """A hash of every WINDOW consecutive word hashes, joined from windows of 1, 2, 4 ... words; `factor` is an array of one."""
    count = len(words) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    part, size, weight = words * factor ^ words >> np.uint64(29), 1, factor
    found, done = np.zeros(count, np.uint64), 0
    while size <= WINDOW:
        if WINDOW & size:
            found = found * weight + part[done : done + count]
            done += size
        part, weight, size = part[:-size] * weight + part[size:], weight * weight, 2 * size
    found ^= found >> np.uint64(32)
    found *= FACTORS[0]
    return found ^ found >> np.uint64(29)


class Chunk:
    """The documents of one chunk in a fixed order, their words, and their windows in the order of their hashes.

    `order` sorts the windows; those from `first[k]` on are equal and form
    group k, whose smallest document is `owner[k]`.
    """

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(table, [("doc", "ascending"), ("text", "ascending")]))
        self.docs = table["doc"].to_numpy()
        self.words = [text.as_buffer().to_pybytes().split() for text in table["text"].cast("large_binary")]
        self.ends = np.cumsum([len(words) for words in self.words], dtype=np.int64)
        hashes = np.fromiter(map(WORD_HASHES.__getitem__, chain.from_iterable(self.words)), np.uint64, int(self.ends[-1]))
        a, b = (window_hashes(hashes, factor) for factor in np.split(FACTORS, 2))
        document = np.repeat(np.arange(len(self.docs)), np.diff(self.ends, prepend=0))
        self.start = np.flatnonzero(document[: len(a)] == document[WINDOW - 1 :]) if len(a) else np.zeros(0, np.int64)
        a, b, self.doc = a[self.start], b[self.start], self.docs[document[self.start]]
        self.order = np.argsort(a, kind="stable")  # within a group, documents stay in order
        a, b = a[self.order], b[self.order]
        self.first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
        self.a, self.b = a[self.first], b[self.first]
        self.size = np.diff(self.first, append=len(a))
        self.owner = self.doc[self.order[self.first]]
        self.shared = self.doc[self.order[self.first + self.size - 1]] != self.owner

    def slices(self, count: int) -> list[tuple[int, slice]]:
        """Each slice that has groups here, and which."""
        number = _slice_of(self.a, count)
        borders = np.flatnonzero(np.diff(number, prepend=-1))
        return [(int(number[at]), slice(at, end)) for at, end in zip(borders.tolist(), [*borders[1:].tolist(), len(number)])]


def _slice_of(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(count) >> np.uint64(24)).astype(np.int64)


def _cells(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The counters of windows in the two rows of their slice's sketch."""
    mask = np.uint64((1 << WIDTH_BITS) - 1)
    return np.stack([b & mask, (b >> np.uint64(WIDTH_BITS) & mask) + np.uint64(1 << WIDTH_BITS)]).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers: their first bytes come first, then their second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _rows(chunk: int, slices: list[int], **columns: list[bytes]) -> pa.Table:
    names = {name: pa.array(values, pa.binary()) for name, values in columns.items()}
    return pa.table({"slice": pa.array(slices, pa.int64()), "chunk": pa.array([chunk] * len(slices), pa.int64()), **names})


def _sketched(chunk: Chunk, part: slice) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's sketch of a slice without its zeros: the counters in order, and which of them are more than one.

    A window counts once for each document, and no more than two are told apart.
    """
    cells = _cells(chunk.a[part], chunk.b[part]).ravel()
    cells, counts = np.unique(np.concatenate([cells, cells[np.tile(chunk.shared[part], 2)]]), return_counts=True)
    return cells, counts > 1


def _sketch(chunk_id: int, table: pa.Table, count: int) -> pa.Table:
    chunk = Chunk(table)
    slices = chunk.slices(count)
    sketches = [_sketched(chunk, part) for _, part in slices]
    gaps = [_pack(np.diff(cells, prepend=0).astype(np.uint32)) for cells, _ in sketches]
    return _rows(chunk_id, [number for number, _ in slices], cells=gaps, more=[np.packbits(more).tobytes() for _, more in sketches])


def _merge_sketches(table: pa.Table) -> pa.Table:
    """Add up the sketches of a slice; each chunk learns which of its counters are more than one."""
    total, sent = np.zeros(2 << WIDTH_BITS, np.uint8), []
    for gaps, more in zip(table["cells"], table["more"]):
        cells = np.cumsum(_unpack(gaps.as_buffer(), "u4"), dtype=np.int64)
        counts = np.unpackbits(np.frombuffer(more.as_buffer(), np.uint8), count=len(cells))
        total[cells] = np.minimum(total[cells] + 1 + counts, 2)
        sent.append(cells)
    found = pa.array([np.packbits(total[cells] > 1).tobytes() for cells in sent], pa.binary())
    return table.select(["slice", "chunk"]).append_column("more", found)


def _maybe_repeated(chunk: Chunk, sketches: pa.Table, count: int) -> np.ndarray:
    """The groups of a chunk that the merged sketches count more than once in both rows."""
    merged = dict(zip(sketches["slice"].to_pylist(), sketches["more"]))
    out = np.zeros(len(chunk.a), bool)
    for number, part in chunk.slices(count):
        cells, _ = _sketched(chunk, part)
        more = np.unpackbits(np.frombuffer(merged[number].as_buffer(), np.uint8), count=len(cells)).astype(bool)
        out[part] = more[np.searchsorted(cells, _cells(chunk.a[part], chunk.b[part]))].all(axis=0)
    return out


def _send_windows(chunk_id: int, table: pa.Table, sketches: pa.Table, count: int) -> pa.Table:
    """The windows of a chunk that may be repeated, each with its first document here, and where they belong."""
    chunk = Chunk(table) if sketches.num_rows else None
    if not chunk:
        return _rows(chunk_id, [], a=[], b=[], owner=[], group=[])
    groups = np.flatnonzero(_maybe_repeated(chunk, sketches, count))
    number = _slice_of(chunk.a[groups], count)
    parts = np.split(groups, np.flatnonzero(np.diff(number)) + 1) if len(groups) else []
    gaps = [_pack(np.diff(part, prepend=0).astype(np.uint32)) for part in parts]
    columns = {"a": [chunk.a[part].tobytes() for part in parts], "b": [chunk.b[part].tobytes() for part in parts], "owner": [_pack(chunk.owner[part]) for part in parts]}
    return _rows(chunk_id, _slice_of(chunk.a[[part[0] for part in parts]], count).tolist() if parts else [], **columns, group=gaps)


def _first_owners(table: pa.Table) -> pa.Table:
    """Group equal windows of one slice; each chunk learns which of its groups an earlier document elsewhere has."""
    a, b = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table[name]]) for name in "ab")
    owners = [_unpack(x.as_buffer(), "i8") for x in table["owner"]]
    owner = np.concatenate(owners)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    least = np.empty_like(owner)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(first, append=len(a)))
    earlier = np.split(least < owner, np.cumsum([len(x) for x in owners])[:-1])
    groups = [np.cumsum(_unpack(x.as_buffer(), "u4"), dtype=np.int64)[found] for x, found in zip(table["group"], earlier)]
    return pa.table({"chunk": table["chunk"], "groups": pa.array([_pack(found.astype(np.uint32)) for found in groups], pa.binary())})


KEPT = "doc long, n_words long, removed array<struct<start: long, end: long>>, kept string"


def _remove(table: pa.Table, found: pa.Table) -> pa.Table:
    """Drop every word in a window that an earlier document has, here or in another chunk."""
    chunk = Chunk(table)
    earlier = np.zeros(len(chunk.a), bool)
    for groups in found["groups"]:
        earlier[_unpack(groups.as_buffer(), "u4")] = True
    repeated = chunk.start[chunk.order[np.repeat(earlier, chunk.size) | (chunk.doc[chunk.order] > np.repeat(chunk.owner, chunk.size))]]
    total = int(chunk.ends[-1])
    depth = np.bincount(repeated, minlength=total + 1) - np.bincount(repeated + WINDOW, minlength=total + 1)
    covered = np.cumsum(depth)[:total] > 0
    removed, kept, start = [], [], 0
    for words, end in zip(chunk.words, chunk.ends.tolist()):
        gone = covered[start:end]
        spans = []
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            words = [words[at] for at in np.flatnonzero(~gone).tolist()]
        removed.append(spans)
        kept.append(b" ".join(words))
        start = end
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc": chunk.docs, "n_words": np.diff(chunk.ends, prepend=0), "removed": pa.array(removed, spans), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word in a window of 13 words that also starts in a document with a smaller doc_id.

    Words are separated by ASCII white space. Windows are judged on the texts
    given, not on what is left. Returns doc_id, n_words, removed (start and end
    of every run of removed words, by number) and kept (the other words, joined
    by a space), one row for each row of `docs`. A null text has no words. Rows
    without doc_id come after all others; rows with the same doc_id, or without
    one, are one document. Columns other than doc_id and text are ignored.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks, slices = 1 + size // CHUNK_BYTES, 1 + size // SLICE_BYTES
    by_chunk = rows.withColumn("chunk", F.pmod(F.xxhash64("doc", "text"), F.lit(chunks))).groupBy("chunk")

    sketches = by_chunk.applyInArrow(lambda key, table: _sketch(key[0].as_py(), table, slices), "slice long, chunk long, cells binary, more binary")
    merged = sketches.groupBy("slice").applyInArrow(lambda table: _merge_sketches(table), "slice long, chunk long, more binary")
    windows = by_chunk.cogroup(merged.groupBy("chunk")).applyInArrow(
        lambda key, table, found: _send_windows(key[0].as_py(), table, found, slices), "slice long, chunk long, a binary, b binary, owner binary, group binary"
    )
    repeated = windows.groupBy("slice").applyInArrow(lambda table: _first_owners(table), "chunk long, groups binary")
    kept = by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(lambda table, found: _remove(table, found), KEPT)
    return kept.select(F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), "n_words", "removed", "kept")


def trim_documents(spark: SparkSession, source: str) -> DataFrame:
    """What is left of the documents without passages of words that earlier documents have, by size and hash."""
    found = remove_repeated_words(read_documents(spark, source))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
