"""Small helpers for files in any store that Spark can open."""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def files_version(spark: SparkSession, path: str) -> str:
    """A digest of the path, length and modification time of every file under `path` (a file or a folder)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha1()
    if system.exists(root):
        found, files = system.listFiles(root, True), []
        while found.hasNext():
            status = found.next()
            files.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join(sorted(files)).encode())
    return digest.hexdigest()[:16]


def write_first(spark: SparkSession, path: str, text: str) -> str:
    """Write a small file if there is none yet; returns what the file says, whoever wrote it.

    The text is written aside and moved to `path` in one step that fails if
    another process was first. So of several processes exactly one wins, and no
    one reads half a file.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder, name = path.rsplit("/", 1)
    files, aside = jvm.org.apache.hadoop.fs, f"{folder}/_{name}-{uuid.uuid4().hex}"  # Spark passes over such names
    target = files.Path(path)
    system = target.getFileSystem(conf)
    if not system.exists(target):
        out = system.create(files.Path(aside), False)
        out.write(bytearray(text.encode()))
        out.close()
        options = spark.sparkContext._gateway.new_array(files.Options.Rename, 1)
        options[0] = files.Options.Rename.NONE
        try:
            files.FileContext.getFileContext(system.getUri(), conf).rename(system.makeQualified(files.Path(aside)), system.makeQualified(target), options)
            return text
        except Py4JJavaError:
            if not system.exists(target):
                raise
            system.delete(files.Path(aside), False)
    opened = system.open(target)
    try:
        return bytes(opened.readAllBytes()).decode()
    finally:
        opened.close()
