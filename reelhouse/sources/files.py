"""Reading feed files from an inbox with declared schemas, and moving them on.

Inbox layout, under a landing root::

    inbox/users/...      headed CSV, a full refresh per file
    inbox/movies/...     headed CSV, a full refresh per file
    inbox/streams/...    headed CSV session files, one batch per file
    inbox/books/...      JSON arrays, one nightly snapshot per file
    inbox/authors/...    JSON arrays, one nightly snapshot per file
    inbox/reviews/...    JSON arrays of review documents, split any way

Each row is tagged with the path of the file it came from, relative to the
landing root (``inbox/streams/20211225/streams_20211225_06_p000.csv``), so a
file's rows can be checked, refused or skipped as one batch. Files that were
dealt with move to ``archive/`` or ``refused/`` beside ``inbox/``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only an unquoted empty field is NULL; a quoted "" stays an empty string. The
# reader's own NULL marker is set to a character that cannot occur in text.
_NO_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "nullValue": _NO_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*"


@dataclass(frozen=True)
class FeedFile:
    """A file waiting in the inbox: its full path, and its path relative to the landing root."""

    path: str
    name: str


def _folder(spark: SparkSession, path: str):
    """A Hadoop path, qualified with its file system, and that file system."""
    raw = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = raw.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(raw), fs


def _prefix_length(spark: SparkSession, root: str) -> int:
    """How many characters of a file's path, its scheme left out, come before the part relative to ``root``."""
    path, _ = _folder(spark, root)
    return len(re.sub(SCHEME, "", path.toString()).rstrip("/")) + 1


def relative_path(spark: SparkSession, root: str) -> Column:
    """The source file's path relative to ``root``, as it is written in the file system."""
    # Spark reports paths URL-encoded; a plus sign stands for itself there.
    encoded = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    return F.substring(F.regexp_replace(F.url_decode(encoded), SCHEME, ""), _prefix_length(spark, root) + 1, 1 << 30)


def feed_dir(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/inbox/{feed}"


def waiting_files(spark: SparkSession, root: str, feed: str, suffix: str) -> list[FeedFile] | None:
    """The feed's files in the inbox, oldest first, or None if the feed has no folder there.

    Only the folder is listed; no file is opened.
    """
    folder, fs = _folder(spark, feed_dir(root, feed))
    if not fs.exists(folder):
        return None
    start = _prefix_length(spark, root)
    found = []
    listed = fs.listFiles(folder, True)
    while listed.hasNext():
        status = listed.next()
        path = status.getPath().toString()
        name = re.sub(SCHEME, "", path)[start:]
        if name.endswith(suffix) and not name.rsplit("/", 1)[-1].startswith((".", "_")):
            found.append((status.getModificationTime(), name, path))
    return [FeedFile(path, name) for _, name, path in sorted(found)]


def move_files(spark: SparkSession, root: str, files: Iterable[FeedFile], to: str) -> None:
    """Move inbox files to the folder ``to`` beside the inbox, keeping their path; a taken name gets a number."""
    for file in files:
        source, fs = _folder(spark, file.path)
        wanted = f"{root.rstrip('/')}/{to}/{file.name.removeprefix('inbox/')}"
        target, copy = _folder(spark, wanted)[0], 1
        while fs.exists(target):
            target, copy = _folder(spark, f"{wanted}.{copy}")[0], copy + 1
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {file.path} to {target.toString()}")


def _paths(where: str | Iterable[FeedFile]) -> str | list[str]:
    """A folder as it is, or single files with the characters escaped that readers take for patterns."""
    return where if isinstance(where, str) else [re.sub(r"([*?{}\[\]\\])", r"\\\1", f.path) for f in where]


def read_csv_feed(
    spark: SparkSession, where: str | Iterable[FeedFile], schema: T.StructType, root: str, multi_line: bool = False
) -> DataFrame:
    """Headed CSV files, all of a folder or the given ones; columns checked against the header by name.

    Files are split across tasks unless ``multi_line`` allows quoted line
    breaks, which forces one task per file.
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .schema(schema)
        .csv(_paths(where))
        .withColumn("source_file", relative_path(spark, root))
    )


def read_json_feed(spark: SparkSession, where: str | Iterable[FeedFile], schema: T.StructType, root: str) -> DataFrame:
    """JSON files holding one array of documents each, all of a folder or the given ones.

    ``FAILFAST``: in permissive mode one bad element would mark every row of
    its file as corrupt, so a malformed file stops the load instead.
    """
    return (
        spark.read.option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json*")
        .schema(schema)
        .json(_paths(where))
        .withColumn("source_file", relative_path(spark, root))
    )
