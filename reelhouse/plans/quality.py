"""Data quality of the session feed: copies, orphans, bad rows, title drift.

These reports explain why rows drop out of exact joins and why a file is
refused, and they implement the clean-up steps (fill, drop, quarantine)
applied before loading.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import fold
from reelhouse.operators.edits import nearest_words
from reelhouse.operators.keys import distinct_keys, orphans
from reelhouse.plans.sessions import end_time, start_time, wall_clock_sql
from reelhouse.session import written_once

SESSION_KEY = ["movie_title", "user_email", "size_mb", "start_at", "end_at"]
SESSION_COLUMNS = SESSION_KEY + ["drop_file"]
SESSION_TYPES = "movie_title string, user_email string, size_mb double, start_at string, end_at string, drop_file string"
# Stands in for the reason of rows that break no rule.
CLEAN = "clean"

# Quarantine rules in the order they are checked; a row is tagged with the first it breaks.
QUARANTINE_RULES = [
    "start_invalid",
    "end_missing",
    "end_invalid",
    "end_before_start",
    "email_missing",
    "email_unknown",
    "title_missing",
    "title_unknown",
]


def session_deduplication(streams: DataFrame) -> DataFrame:
    """One row per distinct session with its copies, files and first file."""
    return streams.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("drop_file").alias("files"),
        F.min("drop_file").alias("first_file"),
    )


def orphan_session_emails(streams: DataFrame, users: DataFrame) -> DataFrame:
    """Per inbox file and unknown email: sessions naming no known user."""
    return (
        orphans(streams.select("drop_file", "user_email"), "user_email", users, "email")
        .groupBy("drop_file", "user_email")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def fill_missing_defaults(streams: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULL (and NaN in numeric columns) with per-column defaults."""
    defaults = dict(defaults or {"size_mb": 0.0, "movie_title": "(unknown)"})
    return streams.select(*SESSION_COLUMNS).na.fill(defaults)


def drop_incomplete_rows(streams: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any required column."""
    required = list(required or SESSION_KEY)
    return streams.select(*SESSION_COLUMNS).na.drop(how="any", subset=required)


def tag_quarantine(streams: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every session with ``reason``: the first rule it breaks, or NULL when clean."""
    known_users = distinct_keys(users, "email", "user_email").withColumn("_known_user", F.lit(True))
    known_titles = distinct_keys(movies, "title", "movie_title").withColumn("_known_title", F.lit(True))
    rows = (
        streams.select(*SESSION_COLUMNS, start_time(streams).alias("_start"), end_time(streams).alias("_end"))
        .join(known_users, "user_email", "left")
        .join(known_titles, "movie_title", "left")
    )
    start, end = F.col("_start"), F.col("_end")
    reason = (
        F.when(start.isNull(), "start_invalid")
        .when(F.col("end_at").isNull(), "end_missing")
        .when(end.isNull(), "end_invalid")
        .when(end < start, "end_before_start")
        .when(F.col("user_email").isNull(), "email_missing")
        .when(F.col("_known_user").isNull(), "email_unknown")
        .when(F.col("movie_title").isNull(), "title_missing")
        .when(F.col("_known_title").isNull(), "title_unknown")
    )
    return rows.select(*SESSION_COLUMNS, reason.alias("reason"))


def session_quarantine(streams: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Sessions that break a rule, each with the first rule it breaks."""
    return tag_quarantine(streams, users, movies).where(F.col("reason").isNotNull())


def write_quarantine(tagged: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows apart; return the count per reason.

    Every row is written once, to ``sessions/reason=<reason>`` or, if it breaks
    no rule, ``sessions/reason=clean``. The counts are also written, to
    ``reason_counts``.
    """
    spark = tagged.sparkSession
    named = tagged.withColumn("reason", F.coalesce("reason", F.lit(CLEAN)))
    # With a writer for each reason, a task need not hold and sort its rows by reason first.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, str(len(QUARANTINE_RULES) + 1))
    try:
        named.write.mode("errorifexists").partitionBy("reason").parquet(f"{out_dir}/sessions")
    finally:
        spark.conf.set(writers, before)
    counts = quarantined_rows(spark, out_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("sessions"))
    counts.write.mode("errorifexists").parquet(f"{out_dir}/reason_counts")
    return spark.read.schema("reason string, sessions long").parquet(f"{out_dir}/reason_counts")


def _split_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(f"{SESSION_TYPES}, reason string").parquet(f"{out_dir}/sessions")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that ``write_quarantine`` put in quarantine, with their reason."""
    return _split_rows(spark, out_dir).where(F.col("reason") != CLEAN)


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that ``write_quarantine`` found clean."""
    return _split_rows(spark, out_dir).where(F.col("reason") == CLEAN).drop("reason")


def session_file_report(streams: DataFrame, users: DataFrame) -> DataFrame:
    """Per inbox file: rows, distinct unknown emails, unparseable times, and whether a load refuses it.

    One aggregation per file after flagging unknown emails with a join on
    the distinct known emails; a file is refused when it names any unknown
    email, exactly as the session loader decides.
    """
    known = distinct_keys(users, "email", "user_email").withColumn("_known", F.lit(True))
    rows = streams.select(
        "drop_file", "user_email", start_time(streams).alias("_start"), end_time(streams).alias("_end")
    ).join(known, "user_email", "left")
    unknown = F.col("user_email").isNotNull() & F.col("_known").isNull()
    report = rows.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(F.when(unknown, F.col("user_email"))).alias("unknown_emails"),
        F.count(F.when(F.col("_start").isNull(), 1)).alias("bad_starts"),
        F.count(F.when(F.col("_end").isNull(), 1)).alias("bad_ends"),
    )
    return report.withColumn("refused", F.col("unknown_emails") > 0)


def title_case_mismatches(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Streamed titles missing the catalogue only by case or surrounding spaces."""
    per_title = (
        streams.where(F.col("movie_title").isNotNull())
        .groupBy("movie_title")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    missing = per_title.join(distinct_keys(movies, "title", "movie_title"), "movie_title", "left_anti")
    catalogue = movies.select(F.col("title").alias("catalogue_title"), fold("title").alias("_fold"))
    return missing.withColumn("_fold", fold("movie_title")).join(catalogue, "_fold").select(
        "movie_title", "catalogue_title", "sessions"
    )


def unknown_streamed_titles(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Streamed titles matching no catalogue title even after folding, with usage."""
    folds = movies.select(fold("title").alias("_fold")).distinct()
    per_title = (
        streams.where(F.col("movie_title").isNotNull())
        .groupBy("movie_title")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_email").alias("users"))
    )
    return per_title.withColumn("_fold", fold("movie_title")).join(folds, "_fold", "left_anti").drop("_fold")


def misspelt_titles(streams: DataFrame, movies: DataFrame, edits: int = 2) -> DataFrame:
    """Each streamed spelling with the catalogue titles it most likely means, and how many sessions have it.

    Titles at the least number of edits count, all of them if several are equally near,
    and none beyond ``edits``. Case and surrounding white space are ignored.
    """
    spelled = streams.where(F.col("movie_title").isNotNull()).groupBy(F.col("movie_title").alias("spelling")).agg(F.count(F.lit(1)).alias("sessions"))
    spelled = spelled.withColumn("spelled", fold("spelling"))
    titles = movies.select("title", fold("title").alias("meant")).distinct()
    near = nearest_words(spelled, "spelled", titles, "meant", edits)
    return near.join(titles, "meant").join(spelled, "spelled").select("spelling", "title", "distance", "sessions")


def redelivered_session_files(streams: DataFrame) -> DataFrame:
    """Pairs of session files that hold the same sessions, wholly or in part.

    Sessions that lie in the same set of files are counted together before any
    pair is formed, so a file that was delivered again costs one pair, not one per session.
    """
    held = streams.groupBy(*SESSION_KEY).agg(F.sort_array(F.collect_set("drop_file")).alias("files"))
    sets = written_once(held.groupBy("files").agg(F.count(F.lit(1)).alias("n")), "file-sets")
    sizes = sets.select(F.explode("files").alias("file"), "n").groupBy("file").agg(F.sum("n").alias("sessions"))
    later = sets.where(F.size("files") > 1).select("files", "n", F.posexplode("files").alias("place", "drop_file"))
    pairs = later.select("drop_file", F.explode(F.slice("files", F.lit(1), F.col("place"))).alias("earlier_file"), "n")
    shared = pairs.groupBy("drop_file", "earlier_file").agg(F.sum("n").alias("shared_sessions"))
    own = sizes.select(F.col("file").alias("drop_file"), "sessions")
    others = sizes.select(F.col("file").alias("earlier_file"), F.col("sessions").alias("earlier_sessions"))
    found = shared.join(own, "drop_file").join(others, "earlier_file")
    return found.select("drop_file", "earlier_file", "sessions", "earlier_sessions", "shared_sessions")


# --- Reference SQL (DuckDB, over the raw feed tables) ---------------------------

REDELIVERED_SESSION_FILES_SQL = """WITH held AS (SELECT DISTINCT drop_file, md5(to_json({t: movie_title, u: user_email, m: size_mb, s: start_at, e: end_at})) AS id FROM streams),
sizes AS (SELECT drop_file, count(*) AS sessions FROM held GROUP BY 1)
SELECT a.drop_file, b.drop_file AS earlier_file, any_value(x.sessions), any_value(y.sessions), count(*) AS shared_sessions
FROM held a JOIN held b ON a.id = b.id AND a.drop_file > b.drop_file
JOIN sizes x ON x.drop_file = a.drop_file JOIN sizes y ON y.drop_file = b.drop_file GROUP BY 1, 2"""

SESSION_DEDUPLICATION_SQL = """SELECT movie_title, user_email, size_mb, start_at, end_at, count(*) AS copies,
       count(DISTINCT drop_file) AS files, min(drop_file) AS first_file
FROM streams GROUP BY ALL"""

ORPHAN_SESSION_EMAILS_SQL = """SELECT drop_file, user_email, count(*) AS sessions FROM streams
WHERE user_email IS NOT NULL AND user_email NOT IN (SELECT email FROM users) GROUP BY 1, 2"""

FILL_MISSING_DEFAULTS_SQL = """SELECT coalesce(movie_title, '(unknown)') AS movie_title, user_email,
       CASE WHEN size_mb IS NULL OR isnan(size_mb) THEN 0.0 ELSE size_mb END AS size_mb,
       start_at, end_at, drop_file FROM streams"""

DROP_INCOMPLETE_ROWS_SQL = """SELECT movie_title, user_email, size_mb, start_at, end_at, drop_file FROM streams
WHERE movie_title IS NOT NULL AND user_email IS NOT NULL AND size_mb IS NOT NULL AND NOT isnan(size_mb)
  AND start_at IS NOT NULL AND end_at IS NOT NULL"""

SESSION_QUARANTINE_SQL = f"""WITH t AS (SELECT *, {wall_clock_sql('start_at')} AS s, {wall_clock_sql('end_at')} AS e FROM streams),
r AS (SELECT movie_title, user_email, size_mb, start_at, end_at, drop_file,
        CASE WHEN s IS NULL THEN 'start_invalid' WHEN end_at IS NULL THEN 'end_missing'
             WHEN e IS NULL THEN 'end_invalid' WHEN e < s THEN 'end_before_start'
             WHEN user_email IS NULL THEN 'email_missing'
             WHEN user_email NOT IN (SELECT email FROM users) THEN 'email_unknown'
             WHEN movie_title IS NULL THEN 'title_missing'
             WHEN movie_title NOT IN (SELECT title FROM movies) THEN 'title_unknown' END AS reason FROM t)
SELECT * FROM r WHERE reason IS NOT NULL"""

_FOLD = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

TITLE_CASE_MISMATCHES_SQL = f"""WITH per AS (SELECT movie_title, count(*) AS sessions FROM streams
  WHERE movie_title IS NOT NULL AND movie_title NOT IN (SELECT title FROM movies) GROUP BY 1)
SELECT p.movie_title, m.title AS catalogue_title, p.sessions FROM per p JOIN movies m
  ON {_FOLD.format('p.movie_title')} = {_FOLD.format('m.title')}"""

UNKNOWN_STREAMED_TITLES_SQL = f"""SELECT movie_title, count(*) AS sessions, count(DISTINCT user_email) AS users
FROM streams WHERE movie_title IS NOT NULL
  AND {_FOLD.format('movie_title')} NOT IN (SELECT {_FOLD.format('title')} FROM movies)
GROUP BY 1"""

SESSION_FILE_REPORT_SQL = f"""WITH t AS (SELECT *, {wall_clock_sql('start_at')} AS s, {wall_clock_sql('end_at')} AS e FROM streams)
SELECT drop_file, count(*) AS sessions,
       count(DISTINCT CASE WHEN user_email IS NOT NULL AND user_email NOT IN (SELECT email FROM users)
                           THEN user_email END) AS unknown_emails,
       count(*) FILTER (WHERE s IS NULL) AS bad_starts, count(*) FILTER (WHERE e IS NULL) AS bad_ends,
       count(DISTINCT CASE WHEN user_email IS NOT NULL AND user_email NOT IN (SELECT email FROM users)
                           THEN user_email END) > 0 AS refused
FROM t GROUP BY drop_file"""
