"""Near-duplicate documents: banded MinHash candidates, pruned by sequential Bayesian tests, verified exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import shared_table
from reelhouse.llm.shingles import mixed, shingle_sets
from reelhouse.operators.components import connected_components

BLOCK_SHINGLES = 1024
# A node is first tested against this many leaders of its buckets.
LEADERS = 6
# In buckets of up to so many nodes each is compared with all others.
PAIRED = 64
# So many 64-bit numbers hold a set's parities.
PARITIES = 8


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as near, and how likely a near pair may be missed.

    ``words`` is the length of a shingle, ``percent`` the least Jaccard
    similarity of two shingle sets. A pair of just that similarity shares no
    band of ``rows`` MinHash values with at most the chance ``miss``, and fails the
    test on signatures with at most ``prune_miss``.
    """

    words: int = 5
    percent: int = 80
    rows: int = 8
    miss: float = 1e-4
    prune_miss: float = 1e-6
    signature: int = 256
    batch: int = 32

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.rows)))

    def minhashes(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of a shingle set under each of ``bands * rows`` hash functions."""
        count = max(self.bands * self.rows, self.signature)
        seeds = mixed(np.arange(2 * count, dtype=np.uint64)).astype(np.uint32)
        factors, offsets = seeds[:count, None] | np.uint32(1), seeds[count:, None]
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(count, np.iinfo(np.uint32).max, dtype=np.uint32)
        for start in range(0, len(values), BLOCK_SHINGLES):
            hashed = factors * values[start : start + BLOCK_SHINGLES]
            hashed += offsets
            np.minimum(least, hashed.min(axis=1), out=least)
        return least

    def band_keys(self, least: np.ndarray) -> np.ndarray:
        """One 64-bit key per band, different from band to band."""
        rows = least[: self.bands * self.rows].astype(np.uint64).reshape(self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            keys = mixed(keys ^ rows[:, k], seed=k)
        return keys.view(np.int64)

    def least_matches(self) -> list[int]:
        """After each batch of signature values, how many must have matched for the pair to go on.

        With every similarity equally likely beforehand, fewer matches leave a
        chance below ``prune_miss`` that the pair is near.
        """
        likeness = (np.arange(20_000) + 0.5) / 20_000
        near = likeness >= self.percent / 100
        # Different shingles agree in their kept byte once in 256 times.
        agree = likeness + (1 - likeness) / 256
        needed = []
        for seen in range(self.batch, self.signature + 1, self.batch):
            for matches in range(seen + 1):
                log = matches * np.log(agree) + (seen - matches) * np.log1p(-agree)
                chance = np.exp(log - log.max())
                if chance[near].sum() >= self.prune_miss * chance.sum():
                    needed.append(matches)
                    break
        return needed

    def may_be_near(self, a: Column, b: Column) -> Column:
        """Compare signatures batch by batch, dropping a pair as soon as it is most likely not near."""
        needed, step = self.least_matches(), self.batch

        @F.arrow_udf("boolean")
        def test(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for left, right in batches:
                x, y = (np.frombuffer(b"".join(side.to_pylist()), dtype=np.uint8).reshape(len(side), -1) for side in (left, right))
                going, matches = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
                for k, least in enumerate(needed):
                    part = slice(k * step, (k + 1) * step)
                    matches[going] += (x[going, part] == y[going, part]).sum(axis=1)
                    going = going[matches[going] >= least]
                passed = np.zeros(len(x), dtype=bool)
                passed[going] = True
                yield pa.array(passed)

        return test(a, b)


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that near-duplicate links connect.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id that links reach, its own included) and ``kept`` (whether
    that is its own). Texts without words are linked with nothing, and rows
    without an id stand for no group. Rows that repeat an id share its result.
    Other columns are not read.

    Texts with equal shingle sets count as one node. Nodes that share a band
    are candidates, but not all pairs of a large bucket are compared. First
    every node is tested against the bucket leaders it shares most bands with,
    which joins most of a group. Only candidates that are still in different
    groups are then compared with each other, so that no link is lost: all
    pairs of a small bucket, and those of a large one that share what sets them
    apart from the rest of it.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = shared_table(texts.mapInArrow(_sketching(how), f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>"), "near-sketches")
    nodes = sketches.filter("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("node"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")
    )
    nodes = shared_table(nodes, "near-nodes")

    buckets = nodes.select("node", "size", F.explode("bands").alias("band"))
    shuffled = F.xxhash64("node")
    leaders = buckets.groupBy("band").agg(
        F.min("node").alias("first"), F.max("node").alias("last"),
        F.array(F.min("node"), F.max("node"), F.min_by("node", shuffled), F.max_by("node", shuffled)).alias("leaders"),
    )
    leaders = leaders.filter("first < last").drop("first", "last")
    members = shared_table(buckets.join(leaders, "band"), "near-buckets")

    wanted = members.select(F.col("node").alias("id")).distinct()
    contents = texts.join(wanted, "id", "left_semi").mapInArrow(_contents(how), f"node {kind}, shingles array<long>, signature binary, parities array<long>")
    contents = shared_table(contents, "near-contents")

    led = members.select("node", F.explode("leaders").alias("leader")).filter("node != leader").groupBy("node", "leader").count()
    place = F.row_number().over(W.partitionBy("node").orderBy(F.desc("count"), "leader"))
    nearest = led.withColumn("place", place).filter(F.col("place") <= LEADERS)
    links = shared_table(_verified(nearest.select(F.col("node").alias("a"), F.col("leader").alias("b")), contents, how), "near-links")

    labels = _labels(links)
    placed = members.join(labels, "node", "left").select("band", "node", "size", F.coalesce("label", "node").alias("label"))
    sure, unsure = _links_between_groups(placed.withColumnRenamed("band", "bucket"), contents, how)
    more = shared_table(sure.unionByName(_verified(unsure.distinct(), contents, how)), "near-links")

    labels = _labels(links.unionByName(more))
    groups = nodes.select("set_a", "set_b", "node").join(labels, "node", "left")
    groups = groups.select("set_a", "set_b", F.coalesce("label", "node").alias("component"))
    found = sketches.select("id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _links_between_groups(buckets: DataFrame, contents: DataFrame, how: NearDuplicates) -> tuple[DataFrame, DataFrame]:
    """Links and candidates (a, b) that connect whatever nodes of different labels are near within a bucket.

    ``buckets`` has ``bucket``, ``node``, ``size`` and ``label``; nodes of equal
    label are known to be connected. In buckets of up to ``PAIRED`` nodes each
    is compared with all others, and pairs are made of those that differ little
    enough by their parities. The nodes of a larger one are compared with what most of
    them hold. Two nodes differ by no more than their distances from that add
    up to, so whoever is near enough to it for the nearest node is linked with
    that one. All other near pairs share some of their differences from it.
    Nodes that share one form the next, smaller bucket: no difference that
    counts is shared by more than half of the nodes, so buckets become small after few
    rounds, and no step makes more rows than the nodes have differences.
    """
    near, far = 100 - how.percent, 100 + how.percent  # near: far * differences <= near * (sum of both sizes)
    sure = buckets.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    unsure = sure
    shingles = contents.select("node", "shingles")
    centred = None
    while True:
        # Buckets with the same nodes need one look.
        counted = buckets.groupBy("bucket").agg(
            F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("label").alias("low"), F.max("label").alias("high")
        )
        counted = shared_table(counted.filter("low < high").groupBy("who", "nodes").agg(F.min("bucket").alias("bucket")), "near-apart")
        small = buckets.join(counted.filter(F.col("nodes") <= PAIRED), "bucket", "left_semi").join(contents.select("node", "parities"), "node")
        x, y = (small.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "size", "label", "parities")]) for side in "xy")
        alike_size = F.least("x_size", "y_size") * 100 >= F.greatest("x_size", "y_size") * how.percent
        little_apart = far * _least_differences("x_parities", "y_parities") <= near * (F.col("x_size") + F.col("y_size"))
        pairs = x.join(y, "bucket").filter((F.col("x_label") < F.col("y_label")) & alike_size & little_apart)
        unsure = unsure.unionByName(pairs.select(F.col("x_node").alias("a"), F.col("y_node").alias("b")))
        if counted.filter(F.col("nodes") > PAIRED).isEmpty():
            return sure, unsure

        large = buckets.join(counted.filter(F.col("nodes") > PAIRED), "bucket", "left_semi")
        if centred is None:
            # A node is in many bands with much the same others: bands where the same group has most nodes become one
            # bucket, around the node that the group is named for.
            groups = large.groupBy("bucket", "label").count()
            hubs = groups.groupBy("bucket").agg(F.max_by("label", F.struct("count", "label")).alias("hub"))
            members = large.join(hubs, "bucket").groupBy("hub", "node").agg(F.any_value("size").alias("size"), F.min("label").alias("label"))
            members = members.withColumn("bucket", F.xxhash64("hub")).join(shingles, "node")
            beside = members.join(shingles.select(F.col("node").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
            beside = beside.withColumn("off", _differences("shingles", "of_hub"))
        else:
            # The nodes were compared with what most of the larger bucket hold, and those differences serve again.
            beside = large.join(centred.select(F.col("bucket").alias("within"), "node", "off"), ["within", "node"])
        beside = shared_table(beside.select("bucket", "node", "size", "label", "off"), "near-differences")

        # What most nodes hold is what they were compared with, but for differences that more than half of them share.
        totals = beside.groupBy("bucket").agg(F.count("*").alias("nodes"))
        shared = beside.select("bucket", F.explode("off").alias("shingle")).groupBy("bucket", "shingle").count()
        usual = shared.join(totals, "bucket").filter(F.col("count") * 2 > F.col("nodes")).groupBy("bucket").agg(F.collect_list("shingle").alias("usual"))
        off = _differences("off", F.coalesce("usual", F.array().cast("array<long>")))
        centred = beside.join(usual, "bucket", "left").select("bucket", "node", "size", "label", off.alias("off"))
        centred = shared_table(centred.withColumn("room", near * F.col("size") - far * F.size("off")), "near-differences")
        nearest = centred.groupBy("bucket").agg(F.max(F.struct("room", "node", "label")).alias("nearest"))
        placed = centred.join(nearest, "bucket").withColumn("linked", F.col("room") + F.col("nearest.room") >= 0)
        links = placed.filter(F.col("linked") & (F.col("node") != F.col("nearest.node")))
        sure = sure.unionByName(links.select(F.col("nearest.node").alias("a"), F.col("node").alias("b")))
        known = F.when(F.col("linked"), F.col("nearest.label")).otherwise(F.col("label")).alias("label")

        # So many differences a node must share with whatever is near it: half of what is over the limit with the
        # nearest node, and all that is over it with a node of the greatest size that can be near.
        over = F.ceil(-(F.col("room") + F.col("nearest.room")) / (2 * far))
        own = F.ceil(F.size("off") - F.col("size") * (near * (100 + how.percent) / (far * how.percent)) - 1e-6)
        parts = placed.select("bucket", "node", "size", "room", known, F.greatest(F.lit(1), over, own).alias("needed"), "off")
        parts = parts.filter(F.size("off") >= F.col("needed")).withColumn("shingle", F.explode("off")).drop("off")
        parts = shared_table(parts, "near-differences")
        # Who holds each difference: how many, and the nearest node of each of the two labels that come nearest.
        labels = parts.groupBy("bucket", "shingle", "label").agg(F.count("*").alias("holders"), F.max("room").alias("room"))
        holders = labels.groupBy("bucket", "shingle").agg(F.sum("holders").alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"))
        by_room = W.partitionBy("bucket", "shingle").orderBy(F.desc("room"), "label")
        top = labels.withColumn("k", F.row_number().over(by_room)).filter("k <= 2").groupBy("bucket", "shingle").agg(
            F.max(F.when(F.col("k") == 1, F.col("label"))).alias("first_label"), F.max("room").alias("first_room"), F.min("room").alias("second_room")
        )
        held = holders.filter("low < high").drop("low", "high").join(top, ["bucket", "shingle"])
        useful = parts.join(held, ["bucket", "shingle"])
        # Of two nodes that share so many, each has one of the shared among its rarest when so many are set aside.
        of_node = W.partitionBy("bucket", "node")
        place = F.row_number().over(of_node.orderBy("holders", "shingle"))
        rarest = useful.withColumns({"place": place, "held": F.count("*").over(of_node)}).filter("place <= held - needed + 1")
        # A pair whose first shared difference is this one shares no more than the node holds from here on. That must
        # do for the nearest node of another label that holds it too.
        other = F.when(F.col("label") == F.col("first_label"), F.col("second_room")).otherwise(F.col("first_room"))
        rarest = rarest.filter(F.col("room") + other + 2 * far * (F.col("held") - F.col("place") + 1) >= 0)
        smaller = rarest.select(F.xxhash64("bucket", "shingle").alias("bucket"), F.col("bucket").alias("within"), "node", "size", "label")
        buckets = shared_table(smaller, "near-buckets")


def _differences(a: str | Column, b: str | Column) -> Column:
    """What is in one of two sets only."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITIES`` classes of shingles, one bit: whether the set has an odd number of them."""
    classes = (shingles % np.uint64(64 * PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=64 * PARITIES) & 1).view(np.int64)


def _least_differences(a: str, b: str) -> Column:
    """How many shingles are in one of two sets only, at least: where parities differ there is one, whatever both share."""
    differ = [F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(PARITIES)]
    return reduce(Column.__add__, differ)


def _verified(pairs: DataFrame, contents: DataFrame, how: NearDuplicates) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are near."""
    signatures = contents.select("node", "signature")
    for side in "ab":
        pairs = pairs.join(signatures.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    pairs = pairs.filter(how.may_be_near(F.col("signature_a"), F.col("signature_b"))).select("a", "b")
    for side in "ab":
        pairs = pairs.join(contents.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    sizes = F.size("shingles_a") + F.size("shingles_b")
    counted = pairs.select("a", "b", both.alias("both"), sizes.alias("sizes"))
    return counted.filter(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * how.percent).select("a", "b")


def _labels(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each linked node's group."""
    ends = F.explode(F.array("a", "b")).alias("node")
    return connected_components(links.select(F.col("b").alias("star"), ends), "star", "node")


def _sketching(how: NearDuplicates):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text").to_pylist(), how.words):
                identity = [int(mixed(shingles, seed).sum(dtype=np.uint64).view(np.int64)) for seed in (101, 102)]
                rows.append((len(shingles), *identity, how.band_keys(how.minhashes(shingles)) if len(shingles) else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_shingles", "set_a", "set_b", "bands"])

    return sketch


def _contents(how: NearDuplicates):
    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                sets = list(shingle_sets(batch.column("text").to_pylist(), how.words))
                signatures = [how.minhashes(s)[: how.signature].astype(np.uint8).tobytes() for s in sets]
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32))
                shingles = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))
                parities = pa.array([_parities(s) for s in sets], pa.list_(pa.int64()))
                columns = [batch.column("id"), shingles, pa.array(signatures, pa.binary()), parities]
                yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", "signature", "parities"])

    return content
