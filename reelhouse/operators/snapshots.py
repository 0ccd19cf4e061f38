"""Applying full vendor snapshots as keyed upserts, all nights in one pass.

A vendor sends its whole catalogue every night. Applying the nights in
order — refuse a night whose keys are bad, otherwise replace each listed
key's row and keep keys the night omits — has a closed form: a key's current
row is its row in the latest *accepted* night that lists it, and a night's
increment is each listed row compared with the same key's row in the
previous accepted night that listed it. So any number of nights is applied
with one key check (an aggregation), one aggregation per key, and one
window per key whose partitions hold at most one row per night.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.keys import refused_batches

BASE_NIGHT = "0001-01-01"


def accepted_rows(
    snapshots: DataFrame, key: str, night: str, null_is_violation: bool = True
) -> DataFrame:
    """Rows of the nights whose key check passes; NULL keys dropped."""
    refused = refused_batches(snapshots, key, [night], null_is_violation)
    return snapshots.join(refused, night, "left_anti").where(F.col(key).isNotNull())


def with_base(snapshots: DataFrame, current: DataFrame | None, night: str) -> DataFrame:
    """Put an already loaded table in front of the nights as an accepted base night."""
    if current is None:
        return snapshots
    base = current.withColumn(night, F.lit(BASE_NIGHT).cast(snapshots.schema[night].dataType))
    return base.unionByName(snapshots, allowMissingColumns=True)


def latest_rows(accepted: DataFrame, key: str, night: str, values: Sequence[str]) -> DataFrame:
    """Each key's row from the latest night that lists it."""
    latest = accepted.groupBy(key).agg(F.max_by(F.struct(*values), F.col(night)).alias("row"))
    return latest.select(key, *[F.col(f"row.{v}").alias(v) for v in values])


def changes(accepted: DataFrame, key: str, night: str, compare: Sequence[str]) -> DataFrame:
    """Every accepted row tagged 'new', 'changed' or 'unchanged' against the key's previous row.

    ``compare`` columns are compared NULL-safely.
    """
    by_key = Window.partitionBy(key).orderBy(night)
    prev = accepted.select(
        "*",
        F.lag(F.lit(True)).over(by_key).alias("_seen"),
        *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in compare],
    )
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    change = F.when(F.col("_seen").isNull(), "new").when(~same, "changed").otherwise("unchanged")
    return prev.withColumn("change", change).drop("_seen", *[f"_prev_{c}" for c in compare])
