"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import WORD, bucket_of, shared_table

# Documents of one source and size are rounded together, in this many parts, so that no part
# holds a large share of all rows.
PARTS = 32
TOLERANCE = 1e-9
# Newton steps within which the largest gap must shrink by a tenth.
PATIENCE = 20


def word_counts(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with the column ``name``: the number of words between ASCII white space (null text: 0)."""
    return docs.withColumn(name, F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"))


def capped_targets(sources: DataFrame, max_copies: float) -> DataFrame:
    """Share the total size by ``weight``; a source gets at most ``max_copies`` times its own size.

    ``sources`` has one row per source with ``source``, ``source_size`` and
    ``weight``. What a full source leaves over goes to the others by weight,
    until none is above its limit. Sorted by limit per weight, the full
    sources come first, so running sums find them without a loop.
    """
    room = (F.col("source_size") * max_copies / F.col("weight")).alias("room")
    # One row per source: a small table beside the documents.
    order = W.orderBy("room", F.col("source").asc_nulls_last())
    ranked = sources.select("*", room).withColumn("place", F.row_number().over(order))
    upto = W.orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left_size = F.sum("source_size").over(everything) - F.coalesce(F.sum("source_size").over(upto) * max_copies, F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0))
    level = (left_size / left_weight).alias("level")
    # The first source that has room for its share sets the level for all that follow, equally full ones included.
    levels = ranked.select("*", level)
    open_level = F.min(F.when(F.col("room") >= F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(F.col("source_size") * max_copies, F.col("weight") * F.coalesce(open_level, F.lit(float("inf"))))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def balanced_rates(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """How often the words of each cell are to be taken so that every target is met.

    ``cells`` has one row per combination of group columns, with its ``mass``
    in words. ``targets`` maps a group column (``source``, say, or ``lang``
    too) to a table of that column and ``target``. Of all mixes that meet the
    targets, the wanted one is nearest to the corpus in relative entropy,
    counted per word: its rates are the exponential of one multiplier for
    each group a document is in, and the multipliers maximise a concave dual.

    Each Newton step moves the multipliers of one column's groups by slope
    over curvature, both sums of ``mass * rate`` over the group. The sums are
    Spark aggregations, so the number of groups may grow. Groups with a target
    of 0 get the rate 0. Steps go on while they bring the mix nearer to its
    targets; raises when they no longer do, as the targets then exclude each other.
    """
    for name, wanted in targets.items():
        wanted = wanted.select(F.col(name).alias("group"), F.col("target").alias(f"target_{name}"))
        cells = cells.join(wanted, cells[name].eqNullSafe(wanted["group"])).drop("group")
    nothing = F.least(F.col("mass"), *[F.col(f"target_{name}") for name in targets], F.lit(1.0)) <= 0
    cells = shared_table(cells.withColumn("tilt", F.when(nothing, float("-inf")).otherwise(0.0)), "mix-cells")

    def gap(name: str) -> Column:
        taken = F.sum(F.col("mass") * F.exp("tilt")).over(W.partitionBy(name))
        return F.when(taken > 0, F.col(f"target_{name}") / taken - 1).otherwise(0.0)

    gaps: list[float] = []
    while len(gaps) <= PATIENCE or min(gaps[-PATIENCE:]) < 0.9 * min(gaps[:-PATIENCE]):
        worst = cells.select(F.greatest(F.lit(0.0), *[F.abs(gap(name)) for name in targets]).alias("gap")).agg(F.max("gap"))
        gaps.append(worst.first()[0] or 0.0)
        if gaps[-1] < TOLERANCE:
            return cells.select(*targets, F.exp("tilt").alias("rate"))
        for name in targets:
            cells = cells.withColumn("tilt", F.col("tilt") + F.least(gap(name), F.lit(1.0)))
        cells = shared_table(cells, "mix-cells")
    raise ValueError("no mix meets all of these targets together")


def _whole_copies(cells: pd.DataFrame, max_copies: float) -> pd.DataFrame:
    """Copies for each cell of one source: from the longest documents down, each cell settles what rounding left."""
    cells = cells.sort_values(["size", "rate", "part"], ascending=[False, True, True], ignore_index=True)
    carry, copies = 0.0, np.zeros(len(cells), dtype="int64")
    for i, (size, rows, rate) in enumerate(zip(cells["size"], cells["rows"], cells["rate"], strict=True)):
        wanted = rows * rate + (carry / size if size else 0.0)
        copies[i] = min(max(round(wanted), 0), int(rows * max_copies))
        carry = (wanted - copies[i]) * size if size else carry
    return cells.assign(copies=copies)


def source_mix(docs: DataFrame, weights: DataFrame, max_copies: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Mix sources so that each holds its weight's share of the corpus's words.

    ``weights`` has the columns ``source`` and ``weight`` (above 0), a null
    source included if there is one; documents of other sources are left out
    of the result. The mix is as large as the corpus, and no document is taken
    more than ``max_copies`` times.

    Returns the rows and columns of ``docs`` with ``mix_size`` (words),
    ``mix_source_size``, ``mix_target`` (words wanted of the source) and
    ``mix_copies``. Rates become whole copies from the longest documents to the
    shortest, so a source misses its target by about half of its shortest
    document. Which documents of a size are taken depends on a hash of the id
    alone, so reruns agree; repeated rows are mixed as separate documents. Null
    and empty texts have size 0. An empty table gives an empty result. Columns
    of ``docs`` that begin with ``mix_`` are left out.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    rows = word_counts(docs.withColumn("mix_source", F.col(source_col)), text_col, "mix_size")
    rows = rows.withColumn("mix_part", bucket_of(F.col(id_col), PARTS))
    cell = F.struct(F.col("mix_source").alias("source"), F.col("mix_size").alias("size"), F.col("mix_part").alias("part"))
    cells = shared_table(rows.groupBy(cell.alias("cell")).agg(F.count("*").alias("rows")).select("cell.*", "rows"), "mix-sizes")

    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    known = weights.select(F.col("source").alias("weighted"), "weight")
    sources = sizes.join(known, sizes["source"].eqNullSafe(known["weighted"])).drop("weighted")
    targets = shared_table(capped_targets(sources, max_copies), "mix-targets")
    masses = targets.select("source", F.col("source_size").cast("double").alias("mass"))
    rates = balanced_rates(masses, {"source": targets}).withColumnRenamed("source", "rated")

    planned = cells.join(rates, cells["source"].eqNullSafe(rates["rated"])).drop("rated")
    whole = planned.groupBy("source").applyInPandas(
        lambda group: _whole_copies(group, max_copies), "source string, size long, part long, rows long, rate double, copies long"
    )
    about = targets.select(F.col("source").alias("about"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    whole = whole.join(about, whole["source"].eqNullSafe(about["about"])).select(
        F.struct("source", "size", "part").alias("mix_cell"), "rows", "copies", "mix_source_size", "mix_target"
    )
    # Copies beyond an equal number for all go to the first documents of the cell by hash.
    order = W.partitionBy("mix_cell").orderBy(F.xxhash64(id_col), id_col)
    extra = F.when(F.row_number().over(order) <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    mixed = rows.withColumn("mix_cell", cell).join(whole, "mix_cell")
    return mixed.select(
        *[F.col(c) for c in docs.columns], "mix_size", "mix_source_size", "mix_target",
        (F.floor(F.col("copies") / F.col("rows")) + extra).alias("mix_copies"),
    )


def repeating_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), source_col: str = "source") -> DataFrame:
    """Weights for all sources in the order of their names, null last: the given ones over and over."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    # One row per source. Spark compares strings by their UTF-8 bytes, which is code-point order.
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))
