"""Keyed merges for tables without MERGE: upserts and child-set replacement.

Both are an anti-join plus a union, so they shuffle once on the key and
never compare rows pairwise. The caller writes the result as a new version
of the table (see :class:`~reelhouse.sources.store.TableStore`); the old
version stays readable until the commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(old: DataFrame, new: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``new`` replace whole rows of ``old`` with the same key; other old rows stay.

    ``new`` must already be unique on ``key`` (check it with
    :func:`reelhouse.operators.keys.key_violations` first).
    """
    keys = [key] if isinstance(key, str) else list(key)
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new.select(*old.columns))


def replace_children(old_children: DataFrame, new_children: DataFrame, parent_keys: DataFrame, fk: str) -> DataFrame:
    """Swap the whole child set of every parent in ``parent_keys`` (one column named ``fk``).

    A reloaded parent whose new set is empty ends with no children; parents
    not reloaded keep theirs.
    """
    kept = old_children.join(parent_keys.select(fk).distinct(), fk, "left_anti")
    return kept.unionByName(new_children.select(*old_children.columns))


def changed_rows(old: DataFrame, snapshot: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of a full ``snapshot`` that are new or differ from ``old`` in any column (NULL equals NULL).

    Rows that ``old`` holds and the snapshot omits are not touched, so
    applying the result with :func:`upsert_by_key` keeps what the sender
    deleted.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in snapshot.columns if c not in keys]
    prev = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    joined = snapshot.join(prev.withColumn("_had", F.lit(True)), keys, "left")
    return joined.where(F.col("_had").isNull() | ~same).select(*snapshot.columns)
