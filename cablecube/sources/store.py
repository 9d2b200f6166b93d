"""Versioned Parquet tables under one shared root folder.

Every write lands in a fresh folder; a table's current content is named by
an append-only commit log next to it. A replace therefore never overwrites
a path that a running plan may still be reading, readers never see a
half-written table, and a stopped job leaves the previous version intact.
Nothing is ever deleted: old versions stay until an operator prunes them.
A table can be stored in parts, such as months, that are replaced one by one.

The root must be a folder every executor can reach (HDFS, S3, a shared
mount). ``shared_root`` takes it from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("version", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("folder", StringType(), False),
        StructField("tag", StringType(), True),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``.

    In local mode an unset setting is filled with a fresh private folder, so
    that tests and single-machine runs work; on a cluster it must be set.
    The same folder serves ``DataFrame.checkpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cablecube-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have their shared folder."""
    shared_root(spark)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_root(spark), "cablecube", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def _is_part(folder: str) -> bool:
    return os.path.basename(folder).startswith("part=")


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A namespace of versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Commit logs read or written through this instance. One writer per
        # root is assumed, so the cached log stays current.
        self._logs: dict[str, list] | None = None
        # Loads may run in several driver threads: the log is guarded by a
        # lock, and each thread has its own open batch.
        self._lock = threading.RLock()
        self._local = threading.local()

    @property
    def _pending(self) -> list[tuple] | None:
        return getattr(self._local, "pending", None)

    @_pending.setter
    def _pending(self, value: list[tuple] | None) -> None:
        self._local.pending = value

    def _table_dir(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _log_dir(self) -> str:
        return os.path.join(self.root, "_commits")

    def _all_commits(self) -> dict[str, list]:
        """Every table's commit entries, read once per store instance."""
        with self._lock:
            return self._read_commits()

    def _read_commits(self) -> dict[str, list]:
        if self._logs is None:
            logs: dict[str, list] = {}
            try:
                for row in self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._log_dir()).collect():
                    logs.setdefault(row.table, []).append(row)
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":  # no table written yet
                    raise
            self._logs = {t: sorted(rows, key=lambda r: r.version) for t, rows in logs.items()}
        return self._logs

    def commits(self, name: str) -> list:
        """The commit log of a table, oldest first (small: one row per write)."""
        return self._all_commits().get(name, [])

    def live_folders(self, name: str) -> list[str]:
        folders: list[str] = []
        for commit in self.commits(name):
            if commit.kind == "replace":
                folders = []
            elif commit.kind in ("part", "drop"):
                part = os.path.basename(commit.folder)
                folders = [f for f in folders if _is_part(f) and os.path.basename(f) != part]
            if commit.kind != "drop":
                folders.append(commit.folder)
        return folders

    def exists(self, name: str) -> bool:
        return bool(self.live_folders(name))

    def has_tag(self, name: str, tag: str) -> bool:
        return any(c.tag == tag for c in self.commits(name))

    def read(self, name: str, schema=None) -> DataFrame:
        folders = self.live_folders(name)
        if not folders:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*folders)

    def read_or_empty(self, name: str, schema) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def stage(self, name: str, df: DataFrame, kind: str = "replace", tag: str | None = None, partition_by=None, **options) -> tuple:
        """Write ``df`` to a new version folder without committing it.

        Returns the commit entry; nothing reads the folder until ``commit``
        records it. Safe to call from several threads.
        """
        version = _new_version()
        folder = os.path.join(self._table_dir(name), f"v-{version}")
        writer = df.write.mode("errorifexists").options(**{k: str(v) for k, v in options.items()})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return (name, version, kind, folder, tag)

    def commit(self, entries: list[tuple]) -> None:
        """Make staged versions current, all of them in one log append."""
        with self._lock:
            logs = self._read_commits()
            self._commit(entries)
            for name, version, kind, folder, tag in entries:
                logs[name] = logs.get(name, []) + [Row(table=name, version=version, kind=kind, folder=folder, tag=tag)]

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None, partition_by=None, **options) -> str:
        entry = self.stage(name, df, kind, tag, partition_by, **options)
        self._record([entry])
        return entry[3]

    def _record(self, entries: list[tuple]) -> None:
        """Commit entries now, or with the open batch of this thread."""
        with self._lock:
            logs = self._read_commits()
            if self._pending is not None:
                self._pending.extend(entries)
            else:
                self._commit(entries)
            for name, version, kind, folder, tag in entries:
                logs[name] = logs.get(name, []) + [Row(table=name, version=version, kind=kind, folder=folder, tag=tag)]

    def _commit(self, entries: list[tuple]) -> None:
        """Append commit entries to the log in one small file (atomic on commit)."""
        if entries:
            self.spark.createDataFrame(entries, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_dir())

    @contextlib.contextmanager
    def batch(self):
        """Commit every write made inside the block together at its end.

        Data folders are written as the block runs; the commit entries are
        appended only when the block completes, so a failure inside it
        leaves every table at its previous version.
        """
        self._pending = []
        try:
            yield self
            pending, self._pending = self._pending, None
            with self._lock:
                self._commit(pending)
        finally:
            if self._pending is not None:
                with self._lock:
                    failed = {entry[0] for entry in self._pending}
                    if self._logs is not None:
                        for name in failed:
                            self._logs[name] = [c for c in self._logs.get(name, []) if c.version not in {e[1] for e in self._pending}]
            self._pending = None

    def replace(self, name: str, df: DataFrame, tag: str | None = None, partition_by=None, **options) -> DataFrame:
        """Write ``df`` as the table's new full content and return it as stored.

        Extra keyword arguments are Parquet writer options."""
        self._write(name, df, "replace", tag, partition_by, **options)
        return self.read(name, df.schema if not partition_by else None)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Add ``df``'s rows to the table and return the whole table as stored."""
        self._write(name, df, "append", tag)
        return self.read(name, df.schema)

    def write_parts(self, name: str, df: DataFrame, part: Column, replaced: Collection[str] = (), tag: str | None = None) -> DataFrame:
        """Write rows into one folder per value of ``part``, a text that is never null.

        Parts listed in ``replaced`` get these rows as their whole content, and
        none if there are none; other parts keep what they hold and gain the
        rows. Files of untouched parts stay as they are. Returns the rows
        written, with their part.
        """
        version = _new_version()
        folder = os.path.join(self._table_dir(name), f"v-{version}")
        # Rebalancing writes few files per part and splits a part that is large.
        df.withColumn("part", part).hint("rebalance", F.col("part")).write.mode("errorifexists").partitionBy("part").parquet(folder)
        written = self.spark.read.schema(StructType([*df.schema.fields, StructField("part", StringType())])).parquet(folder)
        found = {unquote(os.path.basename(os.path.dirname(f)))[5:] for f in written.inputFiles()}  # from the listing, without a job
        entries = [(name, version, "part" if p in replaced else "append", f"{folder}/part={p}", tag) for p in sorted(found)]
        entries += [(name, version, "drop", f"{folder}/part={p}", tag) for p in sorted(set(replaced) - found)]
        self._record(entries or [(name, version, "append", folder, tag)])
        return written

    def read_parts(self, name: str, schema: StructType, parts: Collection[str]) -> DataFrame:
        """Rows of some parts, and any rows that were stored without parts."""
        wanted = {f"part={p}" for p in parts}
        folders = [f for f in self.live_folders(name) if not _is_part(f) or os.path.basename(f) in wanted]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def compact(self, name: str, schema: StructType, part: Column, most: int = 16) -> None:
        """Rewrite the parts that many small appends have spread over more than ``most`` folders."""
        spread = Counter(os.path.basename(f)[5:] for f in self.live_folders(name) if _is_part(f))
        crowded = [p for p, n in spread.items() if n > most]
        if crowded:
            self.write_parts(name, self.read_parts(name, schema, crowded), part, crowded)

    def tables(self) -> list[str]:
        """Names of the tables that have at least one committed version."""
        return sorted(name for name in self._all_commits() if self.live_folders(name))
