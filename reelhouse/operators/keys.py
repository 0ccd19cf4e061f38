"""Key checks that stand in for database constraints.

Parquet has no PRIMARY KEY or FOREIGN KEY, so loaders run these checks on a
batch *before* anything is written and refuse the batch when they fail.
Both are single aggregations or anti-joins; they combine partially before
the shuffle, so a hot key costs one row per task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key``, optionally renamed."""
    col = F.col(key).alias(alias or key)
    return df.where(F.col(key).isNotNull()).select(col).distinct()


def key_violations(
    batch: DataFrame,
    key: str,
    batch_cols: Sequence[str] = (),
    null_is_violation: bool = True,
) -> DataFrame:
    """Key values that are NULL or occur more than once within a batch.

    Returns ``batch_cols + [key_value, occurrences]``; every NULL key of a
    batch collapses into one row when ``null_is_violation`` is set, and is
    ignored otherwise.
    """
    groups = [F.col(c) for c in batch_cols] + [F.col(key).alias("key_value")]
    counted = batch.groupBy(*groups).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = F.col("occurrences") > 1
    if null_is_violation:
        bad = bad | F.col("key_value").isNull()
    else:
        bad = bad & F.col("key_value").isNotNull()
    return counted.where(bad)


def refused_batches(batch: DataFrame, key: str, batch_cols: Sequence[str], null_is_violation: bool = True) -> DataFrame:
    """The distinct batch identifiers whose key check fails."""
    return key_violations(batch, key, batch_cols, null_is_violation).select(*batch_cols).distinct()


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` names no parent; a NULL reference passes."""
    parents = distinct_keys(parent, pk, fk)
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")


def primary_key_violations(users: DataFrame, movies: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Every NULL or repeated key per feed batch, before anything is written.

    Users and movies are one batch each; books and authors are checked per
    nightly snapshot. Author documents without a name are skipped by the
    load, so they are not violations.
    """
    date_null = F.lit(None).cast("date").alias("drop_date")

    def tagged(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), *[c for c in df.columns])

    u = key_violations(users, "email").select(date_null, "key_value", "occurrences")
    m = key_violations(movies, "title").select(date_null, "key_value", "occurrences")
    b = key_violations(books, "name", ["drop_date"]).select("drop_date", "key_value", "occurrences")
    a = key_violations(
        authors.select("drop_date", F.col("metadata.name").alias("name")), "name", ["drop_date"], null_is_violation=False
    ).select("drop_date", "key_value", "occurrences")
    return (
        tagged(u, "users")
        .unionByName(tagged(m, "movies"))
        .unionByName(tagged(b, "books"))
        .unionByName(tagged(a, "authors"))
    )


# Reference SQL (DuckDB, over the raw feed tables) stating the violation report.
PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, NULL::DATE AS drop_date, email AS key_value, count(*) AS occurrences
FROM users GROUP BY email HAVING count(*) > 1 OR email IS NULL
UNION ALL
SELECT 'movies', NULL::DATE, title, count(*) FROM movies GROUP BY title HAVING count(*) > 1 OR title IS NULL
UNION ALL
SELECT 'books', drop_date, name, count(*) FROM books GROUP BY drop_date, name HAVING count(*) > 1 OR name IS NULL
UNION ALL
SELECT 'authors', drop_date, metadata.name, count(*) FROM authors WHERE metadata.name IS NOT NULL
GROUP BY drop_date, metadata.name HAVING count(*) > 1"""
