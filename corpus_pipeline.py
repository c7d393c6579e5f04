"""Turn the raw documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, source folder) and
returns what it leaves of `docs`; the last returns the packed pieces. `run`
stores each step's result in the checkpoint folder and goes on from there, so
that a lost executor never costs more than one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstat.llm import language, line_dedup, packing, secret_scan, simhash
from shelfstat.llm.texts import read_documents
from shelfstat.sources.snapshots import shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents in no language that the labelled ones have, such as those without any letter."""
    return language.keep_identified(docs, language.learn(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop lines that a document with a smaller id has too."""
    return line_dedup.without_seen_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, two bits."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace credentials and random strings in the texts."""
    return secret_scan.redact(docs, packing.default_ranks())


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packing.pack_texts(docs, packing.default_ranks())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, folder = read_documents(spark, source), shared_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
