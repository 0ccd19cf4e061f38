"""Structured Streaming jobs over the inbox folders.

Session and review files are read as file streams with declared schemas.
Progress and operator state live in the checkpoint folder, so a job can be
stopped and started again at any point: files already committed are not
read again, and aggregates resume from their state. State is kept in the
RocksDB state store, on local disk with checkpointed snapshots, so large
distinct-count state does not sit in executor memory.

Exact distinct counts (viewers per day, per title, per outage) combine two
branches of one stream in one aggregation: every row for the counts, and a
``dropDuplicates`` branch that lets each (group, viewer) through once. No
watermark is set, because late rows must still update their own hour or
day; state then grows with the number of groups and distinct viewers.

Sinks are idempotent: aggregates replace their table in a
:class:`~reelhouse.sources.store.TableStore` commit after each micro-batch,
append-only outputs are written to a folder named by the batch id, and the
session and review ingest skips files and documents already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelhouse import schemas
from reelhouse.functions import hour_start, review_title, whole_seconds
from reelhouse.operators.keys import distinct_keys
from reelhouse.plans import loads
from reelhouse.plans.reviews import review_id
from reelhouse.plans.sessions import arrivals
from reelhouse.session import written_once
from reelhouse.sources.files import CSV_READ_OPTIONS, feed_dir, move_files, relative_path, waiting_files
from reelhouse.sources.store import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# What a micro-batch takes at most, unless one file alone is larger. A limit on bytes, not on files:
# files that land one by one are dealt with one by one, and a backlog of many small
# ones takes as many batches as its volume needs.
BATCH_BYTES = 1 << 30
# Every partition of state is opened and saved in each micro-batch, however little it holds. A
# query keeps the number that it first started with.
STATE_PARTITIONS = 48
SESSION_KEY = ["movie_title", "user_email", "size_mb", "start_at", "end_at"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    A micro-batch then saves what it changed, not the whole state.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    for option, value in ROCKSDB_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


# --- sources ---------------------------------------------------------------------


def _batches(reader: DataStreamReader, files_per_trigger: int | None) -> DataStreamReader:
    """Micro-batches of so many files, or of ``BATCH_BYTES`` if no number is given."""
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def _session_files(spark: SparkSession, root: str, files_per_trigger: int | None) -> DataFrame:
    """Session rows as they are in files landing under ``<root>/inbox/streams``, with ``source_file``."""
    reader = _batches(spark.readStream.options(**CSV_READ_OPTIONS).schema(schemas.STREAMS_CSV), files_per_trigger)
    # Folders are named, not files, so that a batch lists the days and not every file by itself.
    return reader.option("pathGlobFilter", "*.csv").csv(f"{feed_dir(root, 'streams')}/*").withColumn("source_file", relative_path(spark, root))


def session_file_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Session rows of files landing under ``<root>/inbox/streams``, parsed, with ``drop_file``."""
    raw = _session_files(spark, root, files_per_trigger)
    return loads.parse_sessions(raw).withColumn("seconds", whole_seconds("start_ts", "end_ts"))


def review_file_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Review documents of JSON array files landing under ``<root>/inbox/reviews``."""
    reader = spark.readStream.option("multiLine", "true").option("mode", "FAILFAST").schema(schemas.REVIEW_DOC)
    return _batches(reader, files_per_trigger).json(f"{feed_dir(root, 'reviews')}/*.json").withColumn("source_file", relative_path(spark, root))


def _start(df: DataFrame, name: str, checkpoint: str, mode: str, sink) -> StreamingQuery:
    spark = df.sparkSession
    use_rocksdb_state(spark)
    # A query copies the session's settings when it starts.
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTITIONS)))
    try:
        return (
            df.writeStream.queryName(name)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .start()
        )
    finally:
        spark.conf.set(key, before)


def _replace_table(store: TableStore, table: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.commit(replace={table: batch})

    return sink


def _exact_counts(rows: DataFrame, group: list[str], extra_aggs=()) -> DataFrame:
    """Per group: all rows, and distinct non-NULL viewers, in one stateful aggregation.

    Both branches need the same columns of the same shuffled rows, so the files are read once.
    """
    extra = [c for c, _ in extra_aggs]
    dealt = rows.select(*group, "user_email", *extra).repartition(*group, "user_email")
    # Group columns get names of their own here; otherwise the union renames them below the shuffle, in this branch alone.
    every = dealt.select(*[F.col(c).alias(c) for c in group], F.lit(None).cast("string").alias("viewer"), F.lit(1).alias("row"), *extra)
    once = dealt.dropDuplicates([*group, "user_email"]).select(*group, F.col("user_email").alias("viewer"), F.lit(0).alias("row"), *extra)
    return every.unionByName(once).groupBy(*group).agg(
        F.sum("row").cast("bigint").alias("sessions"),
        F.count("viewer").alias("users"),
        *[agg(c) for c, agg in extra_aggs],
    )


# --- ingest ------------------------------------------------------------------


def ingest_sessions(
    spark: SparkSession, root: str, store: TableStore, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each landed session file once, refusing files that name unknown users.

    Each micro-batch is checked per file against the store's users and
    committed with its file log; a replayed batch finds its files logged
    and adds nothing. Refused files are recorded in ``refused_keys``.
    :func:`archive_ingested` clears the inbox of files that were dealt with.
    """
    raw = _session_files(spark, root, files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The files are parsed once; the checks, the log and the table are made from the stored rows.
        fresh = written_once(loads.unlogged_rows(store, "streams", batch), "landed-sessions")
        unknown = written_once(loads.unknown_users(fresh, store.read("users"), "source_file"), "unknown-users")
        accepted = fresh.join(unknown.select("source_file").distinct(), "source_file", "left_anti")
        refused = unknown.select(
            F.lit("streams").alias("feed"), "source_file", F.col("user_email").alias("key"), F.lit("unknown user").alias("reason")
        )
        log = loads.file_log(accepted, "streams")
        store.commit(append={"streams": loads.parse_sessions(accepted), loads.LOADED_FILES: log, loads.REFUSED_KEYS: refused})

    use_rocksdb_state(spark)
    return (
        raw.writeStream.queryName("ingest_sessions")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .start()
    )


def archive_ingested(spark: SparkSession, root: str, store: TableStore) -> None:
    """Move session files that the ingest has finished out of the inbox: loaded ones to ``archive/``, refused ones to ``refused/``.

    What counts is the store's record, not the stream's progress, so the last
    files of a run move too, and those of a run that ended early with the next call.
    Run it between runs or beside one: files that are not recorded yet stay.
    """
    waiting = waiting_files(spark, root, "streams", ".csv") or []
    names = spark.createDataFrame([(f.name,) for f in waiting], "source_file string")
    for record, folder in ((loads.LOADED_FILES, "archive"), (loads.REFUSED_KEYS, "refused")):
        done = names.join(store.read(record).where("feed = 'streams'"), "source_file", "left_semi").collect()
        found = {row.source_file for row in done}
        move_files(spark, root, [f for f in waiting if f.name in found], folder)
        waiting = [f for f in waiting if f.name not in found]


def ingest_reviews(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Upsert landed review documents by content id, with both child tables, per micro-batch."""
    docs = review_file_stream(spark, root).drop("source_file")

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("review_id", review_id()).dropDuplicates(["review_id"])
        store.commit(append=loads.review_rows(loads.unseen_documents(store, fresh)))

    return _start(docs, "ingest_reviews", checkpoint, "append", sink)


# --- continuously maintained aggregates --------------------------------------------


def hourly_watch_time(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Sessions and watch seconds per hour of start, late rows included."""
    rows = session_file_stream(spark, root).where(F.col("start_ts").isNotNull())
    agg = rows.groupBy(hour_start("start_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("seconds").alias("watch_seconds")
    )
    return _start(agg, "hourly_watch_time", checkpoint, "complete", _replace_table(store, "hourly_watch_time"))


def daily_active_users(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Sessions and exact distinct viewers per day of start."""
    rows = session_file_stream(spark, root).where(F.col("start_ts").isNotNull())
    rows = rows.withColumn("day", F.col("start_ts").cast("date"))
    agg = _exact_counts(rows, ["day"])
    return _start(agg, "daily_active_users", checkpoint, "complete", _replace_table(store, "daily_active_users"))


def title_running_counts(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Per title: sessions, exact distinct viewers and latest valid start."""
    rows = session_file_stream(spark, root).where(F.col("movie_title").isNotNull())
    agg = _exact_counts(rows, ["movie_title"], [("start_ts", lambda c: F.max(c).alias("last_start"))])
    return _start(agg, "title_running_counts", checkpoint, "complete", _replace_table(store, "title_running_counts"))


def outage_monitor(
    spark: SparkSession, root: str, users: DataFrame, store: TableStore, checkpoint: str, title: str, lo, hi
) -> StreamingQuery:
    """Live count of affected sessions and distinct known viewers of ``title`` during [lo, hi)."""
    lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    rows = session_file_stream(spark, root).where(
        (F.col("movie_title") == title) & (F.col("start_ts") < hi_ts) & (F.col("end_ts") > lo_ts)
    )
    known = distinct_keys(users, "email", "user_email").withColumn("known", F.lit(True))
    flagged = rows.join(known, "user_email", "left").withColumn(
        "user_email", F.when(F.col("known"), F.col("user_email"))
    )
    # All rows are of one title. It is grouped by as a column: a literal would be dropped below the shuffle in one of the
    # two branches, which then could not share it.
    agg = _exact_counts(flagged, ["movie_title"]).select("users", "sessions")
    return _start(agg, "outage_monitor", checkpoint, "complete", _replace_table(store, "outage_monitor"))


def session_dedup(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Emit each distinct session once, with the file it first arrived in.

    The state keeps when each session was first and last seen. Within a
    micro-batch all rows have the batch's own time, which a replay keeps, so a
    session is new exactly if both times are equal; of its copies in that batch
    the least file name counts. Each batch's new sessions are written to
    ``out_dir/batch_id=<n>``, replaced on replay.
    """
    rows = session_file_stream(spark, root).withColumn("seen", F.current_timestamp())
    known = rows.groupBy(*SESSION_KEY).agg(
        F.min("drop_file").alias("first_file"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).drop("first_seen", "last_seen")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(known, "session_dedup", checkpoint, "update", sink)


def late_rows_by_delay(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Count sessions and files per arrival day and days since the session's end.

    A file arrives whole in one micro-batch, so files are told apart within the
    batch and no state is kept. Each batch's counts are written to
    ``out_dir/batch_id=<n>``, replaced on replay; :func:`delays_so_far` adds them up.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = arrivals(batch).groupBy("drop_date", "delay_days").agg(
            F.count(F.lit(1)).alias("sessions"), F.count_distinct("drop_file").alias("files")
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(session_file_stream(spark, root), "late_rows_by_delay", checkpoint, "append", sink)


def delays_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """(drop_date, delay_days, sessions, files) over all batches that :func:`late_rows_by_delay` has written."""
    return spark.read.parquet(out_dir).groupBy("drop_date", "delay_days").agg(F.sum("sessions").alias("sessions"), F.sum("files").alias("files"))


def review_ratings(
    spark: SparkSession, root: str, movies: DataFrame, store: TableStore, checkpoint: str
) -> StreamingQuery:
    """Per catalogue title: distinct mentioning documents, rated ones and mean rate."""
    docs = review_file_stream(spark, root).drop("source_file").withColumn("review_id", review_id())
    once = docs.dropDuplicates(["review_id"])
    mentions = once.select(
        "review_id", F.col("rating.rate").alias("rate"), F.explode(F.array_distinct("movies.title")).alias("spelled")
    ).where(F.col("spelled").isNotNull())
    catalogue = movies.select("title", review_title("title").alias("spelled"))
    agg = mentions.join(catalogue, "spelled").groupBy("title").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rate").alias("rated"), F.avg("rate").alias("mean_rate")
    )
    return _start(agg, "review_ratings", checkpoint, "complete", _replace_table(store, "review_ratings"))


def run_until_idle(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
