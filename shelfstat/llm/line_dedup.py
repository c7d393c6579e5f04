"""Drop lines that an earlier document already had.

Documents come in batches, in the order of their ids. The hashes of all
lines seen so far are kept in sorted runs. A batch's lines are merged with
the runs, what none of them has becomes a run of its own, and a level with
enough runs is compacted into one run of the next level. So a new batch
reads the runs in order, and old lines are sorted again by compaction only.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.texts import SPACE, let, read_documents
from shelfstat.sources.snapshots import shared_folder

#: Ids sort rows without one last.
LAST_ID = (1 << 63) - 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@contextlib.contextmanager
def trusted_order(spark: SparkSession) -> Iterator[None]:
    """Let jobs read bucketed tables in the order that they are stored in, without sorting them again.

    This holds for tables with one file for each bucket, as runs are written.
    """
    name = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Run(NamedTuple):
    path: str
    lines: DataFrame


class SeenLines:
    """Levelled sorted runs of line hashes (a, b), each with the first document that had the line.

    A run is a Parquet table bucketed and sorted by the hash, in `folder`.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[Run]] = []

    def _write(self, lines: DataFrame) -> Run:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_run = lines.repartition("a", "b").write.bucketBy(buckets, "a", "b").sortBy("a", "b")
        sorted_run.option("path", f"{self.folder}/{name}").saveAsTable(name)
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # the catalog's entry only: the files have a path of their own
        return Run(f"{self.folder}/{name}", run)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of lines (a, b, doc) and return its first lines: those that no run has, with their smallest doc."""
        first = lines.groupBy("a", "b").agg(F.min("doc").alias("doc"))
        with trusted_order(self.spark):
            added = self._write(self._unseen(first))
        self._place(added, 0)
        return added.lines

    def _unseen(self, lines: DataFrame) -> DataFrame:
        """The lines that no run has, by merging them with each."""
        return reduce(lambda left, run: left.join(run.lines, ["a", "b"], "left_anti"), (run for level in self.levels for run in level), lines)

    def _place(self, run: Run, level: int) -> None:
        """Put a run on a level; a full level moves up as one run."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) > self.fanout:
            # Read as plain files: Spark takes a union of bucketed tables as dealt out already, and would merge nothing.
            full = self.levels[level]
            merged = self._write(self.spark.read.schema(run.lines.schema).parquet(*(run.path for run in full)))
            self.levels[level] = []
            self._place(merged, level + 1)


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def drop_seen_lines(docs: DataFrame, least_length: int = 10, batches: int = 4) -> DataFrame:
    """Drop every line whose key is also in a document with a smaller doc_id.

    The key is the line without white space at its ends, with A-Z
    lower-cased; keys shorter than `least_length` code points aren't compared.
    Returns one row for each row of `docs`: row (all its columns), n_lines,
    n_dropped and kept (the lines left, joined by a line feed). A null text
    counts as one empty line. Rows without doc_id come after all others, and
    rows with the same doc_id, or without one, are one document.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, f"lines-{uuid.uuid4().hex}")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
        F.xxhash64("text").alias("text_hash"),
    )
    text = F.coalesce("row.text", F.lit(""))  # not a column of its own, as the join below would shuffle each text twice
    borders = sorted(set(docs.approxQuantile("doc_id", [n / batches for n in range(1, batches)], 0.01)))
    batch = reduce(lambda n, border: n + (F.col("doc") > int(border)).cast("int"), borders, F.lit(0))
    lines = rows.select("doc", "text_hash", batch.alias("batch"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    lines = lines.withColumn("line", _line_key(F.col("line"))).where(F.char_length("line") >= least_length)
    # two hashes with different seeds make 128 bits
    hashed = lines.select("batch", "doc", "text_hash", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    hashed.write.partitionBy("batch").parquet(f"{folder}/hashes")
    hashed = spark.read.schema(hashed.schema).parquet(f"{folder}/hashes")

    seen, dropped = SeenLines(spark, folder), []
    for n in range(len(borders) + 1):
        new = hashed.where(F.col("batch") == n)
        # The document is part of the key, so a line that many documents have is spread over all tasks.
        dropped.append(new.join(seen.add(new), ["a", "b", "doc"], "left_anti"))
    gone = reduce(DataFrame.union, dropped).groupBy("doc", "text_hash").agg(F.collect_set("at").alias("gone"))

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(places, lambda at: lines[at]), "\n")

    every = F.split(text, "\n", -1)
    return rows.join(gone, ["doc", "text_hash"], "left").select(
        "row",
        F.size(every).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), text).otherwise(let(every, left)).alias("kept"),
    )


def without_seen_lines(docs: DataFrame, least_length: int = 10) -> DataFrame:
    """All rows and columns of `docs`, their texts without the lines that `drop_seen_lines` drops."""
    found = drop_seen_lines(docs, least_length)
    length = F.col("row").withField("n_chars", F.char_length("kept").cast("long")) if "n_chars" in docs.columns else F.col("row")
    row = F.when(F.col("n_dropped") > 0, length.withField("text", F.col("kept"))).otherwise(F.col("row"))
    return found.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, source: str) -> DataFrame:
    """Line counts and hashes of the documents without the lines that earlier documents have."""
    found = drop_seen_lines(read_documents(spark, source))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
