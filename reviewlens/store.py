"""A folder of named Parquet tables shared by the pipeline's stages.

Each stage reads the stored outputs of the one before and replaces its own.
A store is keyed by a fingerprint of its inputs and of this library's code,
so a resumed run only reuses outputs computed from the same inputs by the
same code.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import ensure_checkpoint_dir, shared_root

# Prefix of a table snapshot's folder name.
VERSION = "version="

# Written last when a factor model is saved.
SAVED_MODEL = "itemFactors/_SUCCESS"


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the library's own source files."""
    digest = hashlib.sha1()
    package = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                digest.update(name.encode())
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a path or glob, expanding folders one level deep."""
    fs, hpath = _hadoop_path(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    out = []
    for status in statuses:
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                name = child.getPath().getName()
                if child.isFile() and not name.startswith(("_", ".")):
                    out.append(child.getPath().toString())
        else:
            out.append(status.getPath().toString())
    return sorted(out)


def file_signatures(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Size and modification time of every file under a path or glob."""
    fs, hpath = _hadoop_path(spark, pattern)
    stack, found = list(fs.globStatus(hpath) or []), {}
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        else:
            found[status.getPath().toString()] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the input files' names, sizes and modification times."""
    digest = hashlib.sha1()
    for pattern in paths:
        for file, signature in sorted(file_signatures(spark, pattern).items()):
            digest.update(f"{file}|{signature}".encode())
    return digest.hexdigest()[:12]


class Store:
    """Named tables below one root folder, each kept as a series of snapshots.

    Every write of a table goes to a new ``version=<n>`` folder, and a
    read resolves the newest complete one. Replacing a table therefore never
    removes files under a reader that resolved an older snapshot, the same
    isolation a table format gives, without one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, paths: list[str], label: str = "data") -> "Store":
        """The store for these input files under the session's shared folder."""
        safe = re.sub(r"[^A-Za-z0-9_.-]+", "_", label)[-40:] or "data"
        key = f"{safe}-{input_fingerprint(spark, paths)}-{code_version()}"
        return cls(spark, f"{shared_root(spark)}/{key}")

    def path(self, name: str) -> str:
        """The folder of a table's snapshots (or of a report or stream output)."""
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        """Folder for a new snapshot of ``name``, newer than every existing one."""
        return f"{self.path(name)}/{VERSION}{time.time_ns():020d}"

    def current(self, name: str, marker: str = "_SUCCESS") -> str | None:
        """The newest snapshot of ``name`` holding ``marker``, or None."""
        return next(self.snapshots(name, marker), None)

    def snapshots(self, name: str, marker: str = "_SUCCESS") -> Iterator[str]:
        """All snapshots of ``name`` holding ``marker``, newest first."""
        fs, hpath = _hadoop_path(self.spark, self.path(name))
        if not fs.exists(hpath):
            return
        jvm = self.spark.sparkContext._jvm
        snapshots = sorted(
            (st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()
             and st.getPath().getName().startswith(VERSION)),
            reverse=True,
        )
        for snapshot in snapshots:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{snapshot}/{marker}")):
                yield snapshot

    def parts(self, name: str, column: str) -> dict[int, str]:
        """Where each part of a table lies: the newest complete snapshot that has it.

        For tables partitioned by the whole number ``column`` whose snapshots
        hold only the parts that changed.
        """
        found: dict[int, str] = {}
        for snapshot in self.snapshots(name):
            fs, hpath = _hadoop_path(self.spark, snapshot)
            for status in fs.listStatus(hpath):
                key, _, value = status.getPath().getName().partition("=")
                if key == column:
                    found.setdefault(int(value), status.getPath().toString())
        return found

    def has(self, name: str) -> bool:
        """True when the table has a complete snapshot."""
        return self.current(name) is not None

    def has_model(self, name: str) -> bool:
        """True when a saved model has a complete snapshot."""
        return self.current(name, SAVED_MODEL) is not None

    def has_files(self, name: str) -> bool:
        """True when a fixed-path output (a report) was written completely."""
        return path_exists(self.spark, self.path(name) + "/_SUCCESS")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new snapshot of the table and return it read back from storage."""
        target = self.new_version(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        """The newest complete snapshot of a table."""
        snapshot = self.current(name)
        if snapshot is None:
            raise FileNotFoundError(f"no complete snapshot of {name} under {self.root}")
        return self.spark.read.parquet(snapshot)

    def checkpoint_ready(self) -> None:
        """Make sure the session has a checkpoint folder."""
        ensure_checkpoint_dir(self.spark)
