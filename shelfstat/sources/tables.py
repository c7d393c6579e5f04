"""Typed loading of the nine store tables.

`read_tables` reads each table file, checks that every declared column is
present and conforms each column to its declared type. A Parquet file
found to carry the declared types is read with the declared schema from
then on, without inferring it again. Columns that already
carry the declared type pass through untouched, so Catalyst still prunes
columns and pushes filters into the Parquet scan. Other columns are cast
with `try_cast`, which turns unreadable values into NULL instead of failing
the job; `load_report` counts those values per table.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfstat.sources.files import files_version
from shelfstat.sources.schema import TABLE_NAMES, TABLE_SCHEMAS


@dataclasses.dataclass(frozen=True)
class StoreTables:
    """The nine typed tables of one store database, as lazy DataFrames.

    `by_receipt` says that receipts and distinct sale lines lie in matching
    buckets; see `shelfstat.sources.buckets`.
    """

    departments: DataFrame
    workers: DataFrame
    manufacturers: DataFrame
    goods: DataFrame
    discount_cards: DataFrame
    invoice: DataFrame
    supplies: DataFrame
    receipts: DataFrame
    selling: DataFrame
    by_receipt: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        for name in TABLE_NAMES:
            yield name, self.table(name)

    def replace(self, by_receipt: bool = False, **frames: DataFrame) -> "StoreTables":
        """These tables with some others in their place; new receipts or sale lines aren't stored by receipt unless it is said."""
        return dataclasses.replace(self, by_receipt=by_receipt or self.by_receipt and not {"receipts", "selling"} & frames.keys(), **frames)


class MissingTableError(FileNotFoundError):
    """A table file or one of its declared columns is missing."""


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def _read_raw(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    declared = TABLE_SCHEMAS[name]
    try:
        if fmt == "parquet":
            return spark.read.parquet(path)
        if fmt == "csv":
            text_schema = StructType([StructField(f.name, StringType(), True) for f in declared.fields])
            return spark.read.schema(text_schema).option("header", True).csv(path)
        if fmt == "json":
            return spark.read.json(path, schema=declared)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"table {name!r} has no file at {path}") from exc
        raise
    raise ValueError(f"unsupported table format {fmt!r}")


def conform(raw: DataFrame, name: str) -> tuple[DataFrame, list]:
    """Select the declared columns of `name` from `raw`, cast to their types.

    Returns the typed frame and, per declared column, an expression that is
    1 where a non-null source value could not be conformed (else 0).
    """
    declared = TABLE_SCHEMAS[name]
    present = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingTableError(f"table {name!r} lacks declared columns {missing}")
    typed, bad = [], []
    for field in declared.fields:
        src = F.col(field.name)
        if present[field.name] == field.dataType:
            typed.append(src)
            bad.append(F.lit(0))
        else:
            cast = src.try_cast(field.dataType)
            typed.append(cast.alias(field.name))
            bad.append(F.when(src.isNotNull() & cast.isNull(), 1).otherwise(0))
    return raw.select(*typed), bad


# Versions of Parquet files already found to carry every declared column with its declared type.
# They are read with the declared schema directly, which skips reading their own.
_VERIFIED: set[str] = set()


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = table_path(source, name, fmt)
    declared = TABLE_SCHEMAS[name]
    version = files_version(spark, path) if fmt == "parquet" else ""
    if version in _VERIFIED:
        return spark.read.schema(declared).parquet(path)
    raw = _read_raw(spark, path, name, fmt)
    typed, _ = conform(raw, name)
    present = {f.name: f.dataType for f in raw.schema.fields}
    if fmt == "parquet" and all(present.get(f.name) == f.dataType for f in declared.fields):
        _VERIFIED.add(version)
    return typed


def read_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> StoreTables:
    """Read the nine tables under `source` (one `<table>.<fmt>` file or folder each)."""
    return StoreTables(**{name: read_table(spark, source, name, fmt) for name in TABLE_NAMES})


def register_views(tables: StoreTables, prefix: str = "") -> None:
    """Register the typed tables as temporary views for SQL users."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(prefix + name)


def load_report(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """One row per table: rows read, declared columns and unconformable values.

    Fails with MissingTableError when a file or a declared column is missing.
    """
    parts = []
    for name in TABLE_NAMES:
        raw = _read_raw(spark, table_path(source, name, fmt), name, fmt)
        _, bad = conform(raw, name)
        total_bad = bad[0]
        for b in bad[1:]:
            total_bad = total_bad + b
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(total_bad.cast("bigint")), F.lit(0)).cast("bigint").alias("bad_values"),
            ).select(
                F.lit(name).alias("table"),
                "rows",
                F.lit(len(TABLE_SCHEMAS[name].fields)).cast("int").alias("columns"),
                "bad_values",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
