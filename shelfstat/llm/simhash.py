"""Find near copies by SimHash fingerprints that differ in a few bits.

Two fingerprints within the radius must meet in some hash table. Every bit
position has a vector over the field of two elements with one more dimension
than the radius; every other vector of that space names a table. A table looks
only at positions whose vector has an odd inner product with its own. As many
positions as the radius can't span the space, so some table sees none of them,
and there the two fingerprints are equal.

Within a bucket no pairs are compared. Each member lists the values within
half the radius of it, among the bits that the table doesn't see. Two members
are linked exactly if their lists meet, and few members can list one value.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.components import connected_components
from shelfstat.llm.texts import map_rows, read_documents

BITS = 64
SEED = 42
#: Shingles whose hashes are unpacked to bits at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space, and A-Z are lower-cased. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)), "<u8", len(last))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def signed(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit number with these bits set."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_tables(radius: int) -> list[tuple[int, list[int]]]:
    """Each table's mask, and the positions that it doesn't see."""
    vectors = (1 << (radius + 1)) - 1
    tables = []
    for table in range(1, vectors + 1):
        unseen = [bit for bit in range(BITS) if ((1 + bit % vectors) & table).bit_count() % 2 == 0]
        tables.append((signed([bit for bit in range(BITS) if bit not in unseen]), unseen))
    return tables


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the different values of `fingerprint` that join all within `radius` bits."""
    tables = covering_tables(radius)
    masks = F.array(*[F.struct(F.lit(n).alias("table"), F.lit(mask).cast("long").alias("mask")) for n, (mask, _) in enumerate(tables)])
    keyed = fingerprints.select("fingerprint", F.explode(masks).alias("t")).select(
        "fingerprint", "t.table", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key")
    )
    shared = keyed.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low != high")
    members = keyed.join(shared, ["table", "key"], "left_semi")
    # With an odd radius one of the two must be nearer to the value where they meet.
    near, far = radius // 2, (radius + 1) // 2
    changes = [
        (n, signed(bits), size <= near) for n, (_, unseen) in enumerate(tables) for size in range(far + 1) for bits in combinations(unseen, size)
    ]
    changes = fingerprints.sparkSession.createDataFrame(changes, "table int, change long, near boolean")
    # a fixed table: its size depends on the radius alone
    around = members.join(F.broadcast(changes), "table").withColumn("meet", F.col("fingerprint").bitwiseXOR(F.col("change")))
    met = around.groupBy("table", "meet").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all"))
    return met.where("a IS NOT NULL AND size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b").distinct()


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most `radius` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the
    smallest doc_id of the group), one row for each row of `docs`. Texts that
    are null, empty or white space have fingerprint 0 and are grouped like any
    other. A component_id is null only if no row of the group has a doc_id.
    Columns other than doc_id and text are ignored. Fingerprints are stored in
    the checkpoint folder, so that texts are read once.
    """

    def make():
        return lambda rows: {"doc_id": rows["doc_id"], "fingerprint": [fingerprint(text, shingle) for text in rows["text"]]}

    prints = map_rows(docs.select("doc_id", "text"), make, "doc_id long, fingerprint long").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_links(first, radius)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(groups, "fingerprint")
    merged = grouped.groupBy("component").agg(F.min("first").alias("component_id")).join(groups, "component")
    classes = first.join(merged.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of `docs`, with all columns, that have the smallest doc_id of their group of near copies.

    Rows with the same doc_id are one document, and so are rows without one:
    these stay if one of them is in a group where no row has a doc_id.
    """
    kept = near_copies(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def group_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of near copies among the documents: three-word shingles, two bits."""
    return near_copies(read_documents(spark, source), shingle=3, radius=2)
