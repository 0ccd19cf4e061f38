"""Connected components of items that share a group, by min-label propagation.

Items are linked when some group holds both, so the graph is kept as the
item-group membership table instead of all item pairs: a group listing m
items costs m rows, not m*m. Each round gives every group the least label
of its items, every item the least label of its groups, and then every item
the label of its label (pointer jumping); labels only shrink, and the loop
ends when a round changes none. Each round's labels
are checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def connected_components(membership: DataFrame, group: str, item: str) -> DataFrame:
    """(item, label): label is the least item of the item's component."""
    checkpoint_root(membership.sparkSession)  # rounds are checkpointed to the shared folder
    members = membership.select(group, item).distinct()
    labels = members.select(item).distinct().withColumn("label", F.col(item))
    while True:
        group_labels = members.join(labels, item).groupBy(group).agg(F.min("label").alias("label"))
        spread = members.join(group_labels, group).groupBy(item).agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself an item, so take its label too;
        # long chains then settle in logarithmically many rounds.
        hop = spread.select(F.col(item).alias("label"), F.col("label").alias("hop"))
        fresh = (
            spread.join(hop, "label", "left")
            .select(item, F.least("label", F.coalesce("hop", "label")).alias("label"))
            .checkpoint()
        )
        moved = fresh.alias("n").join(labels.alias("o"), item).where(F.col("n.label") < F.col("o.label")).count()
        labels = fresh
        if moved == 0:
            return labels
