"""Exact deduplication: equal texts found by a 128-bit content hash, confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import WHITE_SPACE, shared_table


def without_spaces(text: Column) -> Column:
    """The text with all ASCII white space deleted; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = without_spaces,
    content_hash: Callable[[Column], Column] = F.md5,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Group rows whose normalised texts are equal and choose the one that stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept``, and the ``extra`` columns computed from the row. Of equal texts
    the one with the most characters before normalisation stays, then the one
    with the smallest id (null ids last). Other input columns are not read, so
    their names never clash.

    Null texts equal empty ones and form one group with them. Rows that repeat
    an id with an equal text are the same document: all carry its ``kept``
    value and all count in ``group_size``. An empty table gives an empty result.

    Only hashes are shuffled to form the groups. The texts of hashes that
    occur more than once are then compared whole; should different texts share
    a hash, they are grouped by the text itself.
    """
    text = normalise(F.col(text_col))
    length = F.coalesce(F.length(text_col), F.lit(0))
    narrow = [F.col(id_col).alias("id"), length.alias("n"), *(c.alias(f"extra_{k}") for k, c in (extra or {}).items())]
    hashed = docs.select(*narrow, F.unhex(content_hash(text)).alias("content"))
    rows = shared_table(hashed, "content-hashes")

    shared = rows.groupBy("content").count().filter("count > 1").select("content")
    texts = docs.select(F.unhex(content_hash(text)).alias("content"), text.alias("body"))
    versions = texts.join(shared, "content", "left_semi").distinct().groupBy("content").count()
    clashing = shared_table(versions.filter("count > 1").select("content"), "hash-collisions")

    settled = _with_keepers(rows.join(clashing, "content", "left_anti"), ["content"])
    by_text = docs.select(*narrow, F.unhex(content_hash(text)).alias("content"), text.alias("body"))
    apart = _with_keepers(by_text.join(clashing, "content", "left_semi"), ["content", "body"])
    columns = [
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col(f"extra_{k}").alias(k) for k in extra or {}),
    ]
    return settled.select(*columns).unionByName(apart.select(*columns))


def _with_keepers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with its group's size and the id that stays; groups are combined before the shuffle."""
    first = F.min(F.struct(-F.col("n"), F.col("id").isNull(), F.col("id").alias("keep_id")))
    groups = rows.groupBy(*keys).agg(first.alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups.select(*keys, "first.keep_id", "group_size"), keys)
