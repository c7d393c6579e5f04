"""Fingerprints that follow the edit distance: order min-hash.

A text's word pairs are numbered by occurrence and hashed, which deals them
to 64 groups at random. In each group the two with the smallest hashes are
selected and, in the order that they have in the text, hashed together. So
two texts agree in a group only if they share both pairs in the same order:
moving passages around changes the fingerprint, which plain min-hash misses.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.llm.texts import let, read_documents, words_of

#: The first bits of a hash name its group.
GROUP_BITS = 6
#: Bits of each group's hash in the fingerprint; with the group's they make six hexadecimal digits.
HASH_BITS = 18
#: Ids sort rows without one last in descending order.
FIRST_ID = -(1 << 63)
CHUNK_ROWS, MOST_CHUNKS = 2048, 100_000


def _word_pairs(words: Column) -> Column:
    """Hashes of neighbouring words; a single word is hashed alone."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda k: F.xxhash64(words[k], words[k + 1]))
    return F.when(F.size(words) >= 2, pairs).otherwise(F.transform(words, lambda word: F.xxhash64(word)))


def _numbered(pairs: Column) -> Column:
    """(hash, place) of every pair, where equal pairs have different hashes by their occurrence."""

    def by_occurrence(ordered: Column) -> Column:
        """Of pairs sorted by hash and place: equal ones are neighbours, and are counted from 0."""
        places = F.sequence(F.lit(0), F.size(ordered) - 1)
        firsts = F.filter(places, lambda k: ~F.coalesce(F.get(ordered, k - 1)["pair"] == ordered[k]["pair"], F.lit(False)))

        def count(starts: Column) -> Column:
            return F.flatten(F.transform(starts, lambda start, n: F.sequence(F.lit(0), F.coalesce(F.get(starts, n + 1), F.size(ordered)) - start - 1)))

        return let(let(firsts, count), lambda number: F.transform(ordered, lambda x, k: F.struct(F.xxhash64(x["pair"], number[k]).alias("hash"), x["at"].alias("at"))))

    once = F.transform(pairs, lambda pair, at: F.struct(F.xxhash64(pair, F.lit(0)).alias("hash"), at.alias("at")))
    ordered = F.sort_array(F.transform(pairs, lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(pairs)) == F.size(pairs), once).otherwise(let(ordered, by_occurrence))


def _selected(numbered: Column) -> Column:
    """One number for each group that isn't empty: the group, and the hash of its two smallest in text order."""
    group = lambda x: F.shiftright(x["hash"], 64 - GROUP_BITS)

    def groups(ordered: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(ordered) - 1)
        firsts = F.filter(places, lambda k: ~F.coalesce(group(F.get(ordered, k - 1)) == group(ordered[k]), F.lit(False)))

        def joined(k: Column) -> Column:
            one, two = ordered[k], F.get(ordered, k + 1)
            both = F.when(one["at"] < two["at"], F.xxhash64(one["hash"], two["hash"])).otherwise(F.xxhash64(two["hash"], one["hash"]))
            hashed = F.when(group(one) == group(two), both).otherwise(F.xxhash64(one["hash"]))
            return F.shiftleft(group(one) + (1 << (GROUP_BITS - 1)), HASH_BITS) + F.shiftrightunsigned(hashed, 64 - HASH_BITS)

        return F.transform(firsts, joined)

    return let(F.sort_array(numbered), groups)


def order_min_hash(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; empty for a text that is null or has no word."""
    none = F.array().cast("array<bigint>")
    numbered = let(words_of(text), lambda words: let(_word_pairs(words), _numbered))
    return F.when(F.size(words_of(text)) == 0, none).otherwise(_selected(numbered))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each group."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), (GROUP_BITS + HASH_BITS) // 4, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the root of the share of groups that agree, as two pairs must be shared in each; 1 for two empty ones."""
    group = lambda x: F.shiftright(x, HASH_BITS)
    groups = F.size(F.array_union(F.transform(a, group), F.transform(b, group)))
    return F.when(groups == 0, 1.0).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / groups))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and what orders them: each row's chunk, and `guest` rows for the chunk's last row to look at.

    Rows are in descending order of doc_id, rows without one last, and equal
    ids in the order of their texts. The first row follows the last. Chunks are
    ranges of ids; each gets a copy of the first row of the chunk below.
    """
    placed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(FIRST_ID)).alias("place"))
    chunks = min(MOST_CHUNKS, 1 + docs.count() // CHUNK_ROWS)
    borders = docs.approxQuantile("doc_id", [n / chunks for n in range(1, chunks)], 1 / (4 * chunks)) if chunks > 1 else []
    splits = [float("-inf"), *sorted(set(borders)), float("inf")]
    chunked = placed.withColumn("position", F.col("place").cast("double"))
    if len(splits) > 2:
        chunked = Bucketizer(splits=splits, inputCol="position", outputCol="chunk").transform(chunked)
    else:
        chunked = chunked.withColumn("chunk", F.lit(0.0))
    chunked = chunked.drop("position")
    # one row for each chunk, of which there are at most MOST_CHUNKS
    tops = sorted(chunked.groupBy("chunk").agg(F.max("place")).collect())
    guests = [(place, tops[(n + 1) % len(tops)][0]) for n, (_, place) in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(guests, "place long, chunk double")
    copies = placed.join(F.broadcast(guests), "place").select("doc_id", "text", "place", "chunk", F.lit(True).alias("guest"))
    return chunked.withColumn("guest", F.lit(False)).unionByName(copies)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, an edited version of it, and compare them and the next document.

    The edited text has its last half replaced by the beginning of the next
    document in descending order of doc_id. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next,
    one row for each row of `docs`. A null text counts as empty. Columns other
    than doc_id and text are ignored.
    """
    order = Window.partitionBy("chunk").orderBy("guest", F.desc("place"), "text")
    rows = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("own", order_min_hash(F.col("text")))
    rows = rows.withColumn("next_own", F.lead("own").over(order)).where(~F.col("guest"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next", half))
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    rows = rows.withColumn("changed", order_min_hash(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of the documents and of their edited versions."""
    return compare_with_edits(read_documents(spark, source))
