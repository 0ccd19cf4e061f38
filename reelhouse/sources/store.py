"""Loaded tables kept as Parquet segments under one root, changed by atomic commits.

Parquet has no MERGE, DELETE or multi-table transaction, and overwriting a
folder that the same job reads destroys it. So every write goes to a fresh
segment folder, and a table is the list of segments named by the latest
commit record. A commit record lists every table's segments; it is written
last, with create-if-absent, so readers see either all of a load (say,
reviews with both child tables) or none of it, and a failed job leaves the
previous state in force. Appends add a segment; replacements and upserts
swap the table's list for one new segment.

Commit records are tiny JSON files read on the driver; table data is only
ever read and written by Spark.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.schemas import TABLES

COMMITS = "_commits"
_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _commit_lock(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


class OutdatedTables(RuntimeError):
    """Tables that a commit was computed from have changed in the meantime."""


class TableStore:
    """Named tables under ``root``, read and changed through commits."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(TABLES if schemas is None else schemas)

    # -- file-system helpers (Hadoop FileSystem, so any cluster store works) --
    def _path(self, rel: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def _fs(self):
        return self._path(COMMITS).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _commit_numbers(self) -> list[int]:
        fs, folder = self._fs(), self._path(COMMITS)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def state(self) -> dict:
        """The latest commit record: ``{"seq": n, "tables": {name: [segment, ...]}}``."""
        numbers = self._commit_numbers()
        if not numbers:
            return {"seq": 0, "tables": {}}
        stream = self._fs().open(self._path(f"{COMMITS}/{numbers[-1]:012d}.json"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    # -- reading ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self.state()["tables"]

    def read(self, name: str) -> DataFrame:
        """The table as of the latest commit; empty with its schema if never written."""
        segments = self.state()["tables"].get(name)
        schema = self.schemas.get(name)
        if not segments:
            if schema is None:
                raise KeyError(f"table {name!r} has no schema and was never written")
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{s}" for s in segments]
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    # -- writing ----------------------------------------------------------
    def _write_segment(self, name: str, df: DataFrame) -> str:
        rel = f"tables/{name}/seg-{uuid.uuid4().hex}"
        schema = self.schemas.get(name)
        if schema is not None:
            from reelhouse.schemas import conform

            df = conform(df, schema)
        df.write.mode("errorifexists").parquet(f"{self.root}/{rel}")
        return rel

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        since: Mapping | None = None,
        relies_on: Iterable[str] = (),
    ) -> int:
        """Write new segments, then publish them together in one commit record.

        ``replace`` swaps a table's content; ``append`` adds rows to it. The
        DataFrames may read the current tables: their segments stay in place.
        Returns the new commit number.

        With ``since``, the :meth:`state` from before the inputs were read, the
        commit fails if a table that it replaces or ``relies_on`` has changed
        since then, so that no other writer's rows are lost.
        """
        replace, append = dict(replace or {}), dict(append or {})
        # Segments are written first and in parallel with other loads; only
        # the small record update is serialised among this process's threads.
        written = {name: self._write_segment(name, df) for name, df in {**replace, **append}.items()}
        with _commit_lock(self.root):
            before = self.state()
            tables = {k: list(v) for k, v in before["tables"].items()}
            if since is not None:
                changed = [n for n in {*replace, *relies_on} if tables.get(n) != since["tables"].get(n)]
                if changed:
                    raise OutdatedTables(f"changed since they were read: {', '.join(sorted(changed))}")
            for name in replace:
                tables[name] = [written[name]]
            for name in append:
                tables[name] = tables.get(name, []) + [written[name]]
            seq = before["seq"] + 1
            record = json.dumps({"seq": seq, "tables": tables}, sort_keys=True)
            fs = self._fs()
            # Written under a hidden name, then renamed: readers only ever see
            # complete records. A record number already taken (by a writer in
            # another process) fails this commit rather than overwriting it.
            final = self._path(f"{COMMITS}/{seq:012d}.json")
            staged = self._path(f"{COMMITS}/.{seq:012d}-{uuid.uuid4().hex}.tmp")
            out = fs.create(staged, False)
            try:
                out.write(bytearray(record.encode("utf-8")))
            finally:
                out.close()
            if fs.exists(final) or not fs.rename(staged, final):
                raise RuntimeError(f"commit {seq} of {self.root} was taken by another writer")
        return seq

    def compact(self, name: str) -> int:
        """Merge a table's segments into one, as many small appends leave many small files.

        Earlier segments stay in their folders for readers that still use them.
        """
        since = self.state()
        return self.commit(replace={name: self.read(name)}, since=since)
