"""Immutable table snapshots with all-or-nothing visibility.

A snapshot of table T lives in its own folder `<root>/<T>/snapshot=<name>`, and
is never written over. Versions are numbered in commit order by the table's
manifest, `<root>/<T>/_manifest`, a folder with one small file per snapshot. A
snapshot is committed by adding its file, in one step, after its data is
complete. So a reader that goes through the manifest never sees a half-written
snapshot.

The file is named after the run, and can be added only once. If the same run is
on its way in several processes, each writes to a folder of its own, the first
complete one is committed, and all of them return it. A stopped run leaves a
folder that no reader sees. A run that has committed returns its snapshot
instead of writing again, so a rerun neither doubles rows nor applies a
non-idempotent change twice. Derived snapshots record their base version, and a
retry always starts again from that base, never from its own output.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.errors import AnalysisException

from shelfstat.sources.files import write_first

MANIFEST_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("base", LongType(), True),
        StructField("run", StringType(), True),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
    ]
)


@dataclasses.dataclass(frozen=True)
class Snapshot:
    table: str
    version: int
    path: str
    base: int | None = None
    run: str | None = None


def shared_folder(spark: SparkSession, sub: str) -> str:
    """A folder under the cluster's shared checkpoint location (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit snapshot root")
    return f"{root.rstrip('/')}/{sub}"


class SnapshotStore:
    """Versioned snapshots of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest_path(self, table: str) -> str:
        return f"{self.root}/{table}/_manifest"

    def snapshot_path(self, table: str, version: int) -> str:
        """Folder of committed snapshot `version` of `table`."""
        snaps = [s for s in self.committed(table) if s.version == int(version)]
        if not snaps:
            raise FileNotFoundError(f"no committed snapshot of {table!r} at version {version}")
        return snaps[-1].path

    def manifest(self, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def committed(self, table: str) -> list[Snapshot]:
        """All committed snapshots, numbered in the order of their commits (one manifest row each; the manifest is small).

        Writers that commit at the same time take the same next number. Both
        snapshots stay, and the later one and those after it move up by one.
        """
        rows = self.manifest(table).orderBy("version", "committed_at", "path").collect()
        return [Snapshot(table, n, r.path, r.base, r.run) for n, r in enumerate(rows, 1)]

    def latest(self, table: str) -> Snapshot | None:
        snaps = self.committed(table)
        return snaps[-1] if snaps else None

    def read(self, table: str, version: int | None = None) -> DataFrame:
        snaps = self.committed(table)
        if version is not None:
            snaps = [s for s in snaps if s.version == version]
        if not snaps:
            raise FileNotFoundError(f"no committed snapshot of {table!r}" + (f" at version {version}" if version is not None else ""))
        return self.spark.read.parquet(snaps[-1].path)

    def _commit(self, snap: Snapshot) -> str:
        """Add a snapshot to its table's manifest; returns the path of the one that its run has there."""
        name = uuid.uuid4().hex if snap.run is None else hashlib.sha1(snap.run.encode()).hexdigest()
        row = {"version": snap.version, "base": snap.base, "run": snap.run, "path": snap.path, "committed_at": dt.datetime.now().isoformat()}
        return json.loads(write_first(self.spark, f"{self._manifest_path(snap.table)}/{name}", json.dumps(row)))["path"]

    def write(self, df: DataFrame, table: str, run: str | None = None, base: int | None = None, save: Callable[[DataFrame, str], None] | None = None) -> Snapshot:
        """Write `df` as the next version of `table` and commit it; `save` writes it to a path in a way of its own.

        With `run`, a snapshot that the same run has committed, in this process
        or another, is returned as it is.
        """
        done = [s for s in self.committed(table) if run is not None and s.run == run]
        if done:
            return done[-1]
        path = f"{self.root}/{table}/snapshot={uuid.uuid4().hex}"
        (save or (lambda rows, to: rows.write.parquet(to)))(df, path)
        path = self._commit(Snapshot(table, len(self.committed(table)) + 1, path, base, run))
        return next(s for s in self.committed(table) if s.path == path)

    def derive(self, table: str, change, run: str, seed: DataFrame | None = None) -> Snapshot:
        """Apply `change` (DataFrame -> DataFrame) to the latest snapshot and commit the result.

        A retry of the same `run` starts again from the base the run chose the
        first time it got as far as committing, which is always the snapshot
        before its own output. With no snapshot yet, `seed` becomes version 1.
        """
        snaps = self.committed(table)
        done = [s for s in snaps if s.run == run]
        if done:
            return done[-1]
        if not snaps:
            if seed is None:
                raise FileNotFoundError(f"no snapshot of {table!r} to derive from")
            snaps = [self.write(seed, table, run=f"{run}:seed")]
        base = snaps[-1]
        source = self.spark.read.parquet(base.path)
        return self.write(change(source), table, run=run, base=base.version)

    def _schemas_path(self, table: str) -> str:
        return f"{self.root}/{table}/_schemas"

    def record_schema(self, table: str, schema: StructType) -> None:
        """Record `schema` as the table's current schema (appended; the newest record wins)."""
        known = self.recorded_schema(table)
        if known is not None and known.json() == schema.json():
            return
        row = [(dt.datetime.now(), schema.json())]
        self.spark.createDataFrame(row, "recorded_at timestamp_ntz, schema string").coalesce(1).write.mode("append").parquet(
            self._schemas_path(table)
        )

    def recorded_schema(self, table: str) -> StructType | None:
        try:
            rows = self.spark.read.parquet(self._schemas_path(table)).orderBy(F.col("recorded_at").desc()).limit(1).collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return StructType.fromJson(json.loads(rows[0].schema)) if rows else None

    def read_merged(self, table: str, versions: list[int] | None = None) -> DataFrame:
        """Rows of the committed snapshots (all, or `versions`) read together under the recorded schema.

        Files written before a column was added read it as NULL.
        """
        snaps = [s for s in self.committed(table) if versions is None or s.version in versions]
        if not snaps:
            raise FileNotFoundError(f"no committed snapshot of {table!r}")
        schema = self.recorded_schema(table)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[s.path for s in snaps])


def read_back(spark: SparkSession, snap: Snapshot) -> DataFrame:
    return spark.read.parquet(snap.path)


def with_columns_of(df: DataFrame, like: DataFrame) -> DataFrame:
    """`df` with the column order and types of `like`."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])
