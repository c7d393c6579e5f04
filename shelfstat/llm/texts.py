"""Shared helpers: reading documents and running a function over their texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Words are separated by the ASCII white space characters; Python's bytes.split() uses the same set.
SPACE = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once for each row, however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def learning_rows(rows: DataFrame, limit: int) -> DataFrame:
    """All of `rows`, or about `limit` of them if there are more, chosen by a hash of their doc_id."""
    share = limit / max(limit, rows.count())
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """`docs` with another text; where it differs, n_chars, if there is such a column, becomes its length."""
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(text.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.char_length(text).cast("long"))
    return docs.withColumns(columns)


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, list]]], schema: str) -> DataFrame:
    """Apply a function of column lists to each Arrow batch of `df`.

    `make` runs once per task and returns the function, so that models and
    vocabularies load once per task. The function gets {column: values} and
    returns {column: values} in the order of `schema`.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                found = work({name: batch.column(name).to_pylist() for name in batch.schema.names})
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
