"""Feed loaders: inbox files in, checked and merged tables out.

Each loader lists the files that wait in ``<root>/inbox/<feed>/``, reads only
those, runs its key checks *before* anything is written, and publishes the
result through one :class:`~reelhouse.sources.store.TableStore` commit, so a
refused or failed batch leaves every table as it was. Loaded files then move
to ``archive/`` and refused ones to ``refused/``, so a run with nothing new
opens no file. Should a run end between its commit and the move, the next one
finds the files again: session files are skipped by the ``loaded_files`` log,
and loading any other file twice changes nothing.

Load modes follow the feeds: users and movies are full refreshes, session
files are appended, book and author snapshots are upserted by key (keeping
what the vendor deleted), and review documents are added under a content id
together with their child rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions import wall_clock
from reelhouse.operators.keys import key_violations, orphans, refused_batches
from reelhouse.operators.merge import replace_children, upsert_by_key
from reelhouse.operators.snapshots import accepted_rows, latest_rows
from reelhouse.plans.catalog import AUTHOR_VALUES, BOOK_VALUES, author_documents, night_of, nationality_rows, not_outdated
from reelhouse.plans.reviews import distinct_documents, flat_reviews, review_books, review_movies
from reelhouse.session import written_once
from reelhouse.sources.files import FeedFile, move_files, read_csv_feed, read_json_feed, waiting_files
from reelhouse.sources.store import TableStore

LOADED_FILES = "loaded_files"
REFUSED_KEYS = "refused_keys"


def _text_columns(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.StringType()) for name in names]


# What the loaders keep beside the nine tables.
RECORDS = {
    LOADED_FILES: T.StructType([*_text_columns("feed", "source_file"), T.StructField("loaded_at", T.TimestampNTZType())]),
    # Every key for which a file was refused.
    REFUSED_KEYS: T.StructType(_text_columns("feed", "source_file", "key", "reason")),
    # The night each row of a vendor catalogue is from, so that an older night arriving late does not replace it.
    "book_nights": T.StructType(_text_columns("name", "night")),
    "author_nights": T.StructType(_text_columns("name", "night")),
}


def open_store(spark: SparkSession, path: str) -> TableStore:
    """The table store at ``path`` with the nine tables and the loaders' records."""
    return TableStore(spark, path, {**schemas.TABLES, **RECORDS})


@dataclass
class LoadReport:
    """What one loader run did; ``refused`` names files, whose bad keys are in the table ``refused_keys``."""

    feed: str
    status: str  # 'loaded', 'refused', 'absent', 'nothing new', 'failed', or 'waiting' for a feed that failed
    refused: list[str] = field(default_factory=list)
    detail: dict = field(default_factory=dict)


def _nothing(feed: str, files: list[FeedFile] | None) -> LoadReport:
    return LoadReport(feed, "absent" if files is None else "nothing new")


def unlogged_rows(store: TableStore, feed: str, rows: DataFrame) -> DataFrame:
    """Rows whose ``source_file`` is not recorded as loaded."""
    done = store.read(LOADED_FILES).where(F.col("feed") == feed).select("source_file")
    return rows.join(done, "source_file", "left_anti")


def file_log(names: DataFrame, feed: str, at: dt.datetime | None = None) -> DataFrame:
    """Log rows for the distinct values of ``source_file``."""
    stamp = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz") if at else F.localtimestamp()
    return names.select("source_file").distinct().select(F.lit(feed).alias("feed"), "source_file", stamp.alias("loaded_at"))


def _names(spark: SparkSession, files: Iterable[FeedFile]) -> DataFrame:
    return spark.createDataFrame([(f.name,) for f in files], "source_file string")


# --- full refreshes ----------------------------------------------------------


def _refresh(
    spark: SparkSession, root: str, store: TableStore, feed: str, at: dt.datetime | None,
    read: Callable[[FeedFile], DataFrame], problems: Callable[[DataFrame], DataFrame], relies_on: tuple[str, ...] = (),
) -> LoadReport:
    """Replace the feed's table by each waiting file in turn, oldest first.

    ``problems`` gives the keys (``key``, ``reason``) that refuse a batch. A
    refused file is set aside, and the next one gets its own chance.
    """
    files = waiting_files(spark, root, feed, ".csv")
    if not files:
        return _nothing(feed, files)
    refused = []
    for file in files:
        since = store.state()
        batch = read(file)
        bad = problems(batch)
        if bad.isEmpty():
            log = file_log(_names(spark, [file]), feed, at)
            store.commit(replace={feed: batch}, append={LOADED_FILES: log}, since=since, relies_on=relies_on)
            move_files(spark, root, [file], "archive")
        else:
            store.commit(append={REFUSED_KEYS: bad.select(F.lit(feed).alias("feed"), F.lit(file.name).alias("source_file"), "key", "reason")})
            move_files(spark, root, [file], "refused")
            refused.append(file.name)
    return LoadReport(feed, "refused" if len(refused) == len(files) else "loaded", refused)


def _bad_keys(batch: DataFrame, key: str) -> DataFrame:
    return key_violations(batch, key).select(F.col("key_value").alias("key"), F.lit("key missing or repeated").alias("reason"))


def load_users(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> LoadReport:
    """Replace users by each new refresh, unless a key is NULL or repeated, or a loaded session would lose its user."""

    def problems(batch: DataFrame) -> DataFrame:
        lost = orphans(store.read("streams").select("user_email"), "user_email", batch, "email").distinct()
        return _bad_keys(batch, "email").unionByName(lost.select(F.col("user_email").alias("key"), F.lit("sessions lose their user").alias("reason")))

    return _refresh(
        spark, root, store, "users", at, lambda file: read_csv_feed(spark, [file], schemas.USERS_CSV, root), problems, relies_on=("streams",)
    )


def load_movies(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> LoadReport:
    """Replace the catalogue by each new refresh, unless a title is NULL or repeated or a number is not numeric."""
    numbers = ["duration_mins", "size_mb"]

    def problems(batch: DataFrame) -> DataFrame:
        unclear = [F.col(n).isNotNull() & F.col(n).try_cast("bigint").isNull() for n in numbers]
        not_numeric = batch.where(unclear[0] | unclear[1]).select(F.col("title").alias("key"), F.lit("not a whole number").alias("reason"))
        return _bad_keys(batch, "title").unionByName(not_numeric)

    # Quoted line breaks are allowed here: the catalogue has a fixed size, so one task can read it.
    return _refresh(
        spark, root, store, "movies", at, lambda file: read_csv_feed(spark, [file], schemas.MOVIES_CSV, root, multi_line=True), problems
    )


# --- session files -----------------------------------------------------------


def parse_sessions(rows: DataFrame) -> DataFrame:
    """Typed session rows with wall-clock times beside the raw text."""
    return rows.select(
        "movie_title",
        "user_email",
        F.col("size_mb").try_cast("double").alias("size_mb"),
        "start_at",
        "end_at",
        wall_clock("start_at").alias("start_ts"),
        wall_clock("end_at").alias("end_ts"),
        F.col("source_file").alias("drop_file"),
    )


def unknown_users(sessions: DataFrame, users: DataFrame, file_col: str) -> DataFrame:
    """The distinct (file, ``user_email``) pairs that name no user; each refuses its file whole."""
    return orphans(sessions.select(file_col, "user_email"), "user_email", users, "email").distinct()


def load_streams(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> LoadReport:
    """Append every new session file whose users are all known; refuse the others whole.

    The check reads the e-mail column alone; then only accepted files are
    read again and written.
    """
    feed = "streams"
    files = waiting_files(spark, root, feed, ".csv")
    if not files:
        return _nothing(feed, files)
    since = store.state()
    fresh = {row.source_file for row in unlogged_rows(store, feed, _names(spark, files)).collect()}
    move_files(spark, root, [f for f in files if f.name not in fresh], "archive")
    files = [f for f in files if f.name in fresh]
    if not files:
        return LoadReport(feed, "nothing new")

    rows = read_csv_feed(spark, files, schemas.STREAMS_CSV, root)
    unknown = written_once(unknown_users(rows, store.read("users"), "source_file"), "unknown-users")
    refused = {row.source_file for row in unknown.select("source_file").distinct().collect()}
    bad = unknown.select(F.lit(feed).alias("feed"), "source_file", F.col("user_email").alias("key"), F.lit("unknown user").alias("reason"))
    accepted = [f for f in files if f.name not in refused]
    if accepted:
        times = Observation("session times")
        sessions = parse_sessions(read_csv_feed(spark, accepted, schemas.STREAMS_CSV, root)).observe(
            times,
            F.count_if(F.col("start_ts").isNull()).alias("unparseable_start"),
            F.count_if(F.col("end_ts").isNull()).alias("unparseable_end"),
        )
        log = file_log(_names(spark, accepted), feed, at)
        store.commit(append={"streams": sessions, LOADED_FILES: log, REFUSED_KEYS: bad}, since=since, relies_on=("users",))
        move_files(spark, root, accepted, "archive")
    else:
        store.commit(append={REFUSED_KEYS: bad})
    move_files(spark, root, [f for f in files if f.name in refused], "refused")
    return LoadReport(feed, "loaded" if accepted else "refused", sorted(refused), times.get if accepted else {})


# --- nightly catalogue snapshots --------------------------------------------


def _snapshot_files(spark: SparkSession, root: str, feed: str, schema: T.StructType) -> tuple[list[FeedFile] | None, DataFrame | None]:
    """Waiting snapshot files and their documents; ``night`` is the file's name, which orders the nights."""
    files = waiting_files(spark, root, feed, ".json")
    if not files:
        return files, None
    docs = read_json_feed(spark, files, schema, root)
    return files, docs.withColumn("night", F.regexp_extract("source_file", r"([^/]+)$", 1)).drop("source_file")


def _not_outdated(snapshots: DataFrame, values: list[str], applied: DataFrame) -> DataFrame:
    """Each name's row from its latest night, unless a later night has been applied already."""
    latest = latest_rows(snapshots, "name", "night", [*values, "night"])
    return not_outdated(latest, "night", applied).withColumn("night", night_of(F.col("night")))


def _settle(spark: SparkSession, root: str, feed: str, files: list[FeedFile], refused: set[str]) -> LoadReport:
    """Move applied nights to the archive and refused ones aside."""
    bad = [f for f in files if f.name.rsplit("/", 1)[-1] in refused]
    move_files(spark, root, [f for f in files if f not in bad], "archive")
    move_files(spark, root, bad, "refused")
    return LoadReport(feed, "refused" if len(bad) == len(files) else "loaded", sorted(refused))


def load_books(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> LoadReport:
    """Upsert each new nightly book snapshot by name, in night order; refuse bad nights whole."""
    feed = "books"
    files, docs = _snapshot_files(spark, root, feed, schemas.BOOK_DOC)
    if not files:
        return _nothing(feed, files)
    since = store.state()
    rows = docs.select("night", "name", F.col("pages").try_cast("int").alias("pages"), "author", "publisher")
    refused = {row.night for row in refused_batches(rows, "name", ["night"]).collect()}
    books = written_once(_not_outdated(accepted_rows(rows, "name", "night"), BOOK_VALUES, store.read("book_nights")), "book-rows")
    store.commit(
        replace={"books": upsert_by_key(store.read("books"), books, "name"), "book_nights": upsert_by_key(store.read("book_nights"), books, "name")},
        append={LOADED_FILES: file_log(_names(spark, files), feed, at)},
        since=since,
    )
    return _settle(spark, root, feed, files, refused)


def load_authors(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> LoadReport:
    """Upsert authors from each new nightly snapshot and replace reloaded authors' nationalities.

    Documents without a name are skipped; a night naming an author twice is
    refused whole. Authors and nationalities change in one commit.
    """
    feed = "authors"
    files, raw = _snapshot_files(spark, root, feed, schemas.AUTHOR_DOC)
    if not files:
        return _nothing(feed, files)
    since = store.state()
    docs = author_documents(raw, "night").where(F.col("name").isNotNull())
    refused = {row.night for row in refused_batches(docs, "name", ["night"]).collect()}
    latest = _not_outdated(accepted_rows(docs, "name", "night"), [*AUTHOR_VALUES, "nationalities"], store.read("author_nights"))
    latest = written_once(latest, "author-documents")
    reloaded = latest.select(F.col("name").alias("author"))
    store.commit(
        replace={
            "authors": upsert_by_key(store.read("authors"), latest, "name"),
            "author_nights": upsert_by_key(store.read("author_nights"), latest, "name"),
            "nationalities": replace_children(store.read("nationalities"), nationality_rows(latest), reloaded, "author"),
        },
        append={LOADED_FILES: file_log(_names(spark, files), feed, at)},
        since=since,
    )
    return _settle(spark, root, feed, files, refused)


# --- review documents -----------------------------------------------------------


def load_reviews(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> LoadReport:
    """Add new review documents under their content id, with their child rows, as one commit.

    The files are parsed once; all three tables are built from the stored documents.
    """
    feed = "reviews"
    files = waiting_files(spark, root, feed, ".json")
    if not files:
        return _nothing(feed, files)
    since = store.state()
    docs = distinct_documents(read_json_feed(spark, files, schemas.REVIEW_DOC, root).drop("source_file"))
    fresh = written_once(unseen_documents(store, docs), "review-documents")
    log = file_log(_names(spark, files), feed, at)
    store.commit(append={**review_rows(fresh), LOADED_FILES: log}, since=since, relies_on=("reviews",))
    move_files(spark, root, files, "archive")
    return LoadReport(feed, "loaded")


def unseen_documents(store: TableStore, docs: DataFrame) -> DataFrame:
    """Documents (distinct by ``review_id``) whose id is not loaded yet.

    An id is the hash of the whole document, so a loaded id's rows already
    equal what re-loading it would write: upserting by id is exactly
    appending the unseen ids, and only the id column of the table is read.
    """
    known = store.read("reviews").select(F.col("id").alias("review_id"))
    return docs.join(known, "review_id", "left_anti")


def review_rows(docs: DataFrame) -> dict[str, DataFrame]:
    """The rows that documents add to the reviews table and both child tables."""
    return {"reviews": flat_reviews(docs), "reviews_books": review_books(docs), "reviews_movies": review_movies(docs)}


# --- everything -------------------------------------------------------------


LOADERS = {
    "users": load_users,
    "movies": load_movies,
    "streams": load_streams,
    "authors": load_authors,
    "books": load_books,
    "reviews": load_reviews,
}


def load_all(spark: SparkSession, root: str, store: TableStore, at: dt.datetime | None = None) -> tuple[DataFrame, list[LoadReport]]:
    """Load whichever feeds have new files, parents first; report every table's row count.

    Sessions need their users, so users then streams run as one chain; the
    other feeds depend on nothing loaded here and run beside it as
    concurrent Spark jobs. An absent feed is skipped, and a refused batch
    leaves its table unchanged. A feed that cannot be read, because a file is
    corrupt for instance, is reported as failed with the error; its files stay
    in the inbox and the other feeds load. Sessions wait in the inbox when
    users failed: without the new users their files would be refused.
    Re-running with no new files changes nothing. Reports come back in the
    feeds' order.
    """

    def load(feed: str) -> LoadReport:
        try:
            return LOADERS[feed](spark, root, store, at)
        except (PySparkException, Py4JJavaError) as error:
            return LoadReport(feed, "failed", detail={"error": str(error)})

    def load_chain(chain: list[str]) -> list[LoadReport]:
        done: list[LoadReport] = []
        for feed in chain:
            blocked = any(report.status in ("failed", "waiting") for report in done)
            done.append(LoadReport(feed, "waiting") if blocked else load(feed))
        return done

    chains = [["users", "streams"], ["movies"], ["authors"], ["books"], ["reviews"]]
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        reports = {r.feed: r for done in pool.map(load_chain, chains) for r in done}
    return table_counts(store), [reports[feed] for feed in LOADERS]


def table_counts(store: TableStore) -> DataFrame:
    """(table_name, row_count) for the nine tables; 0 for a table never loaded."""
    counts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in schemas.LOAD_ORDER
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
