"""Connected components and franchise clusters agree with a brute-force union-find."""

from __future__ import annotations

from collections import Counter

from reelhouse.operators.components import connected_components
from reelhouse.plans.adaptations import adaptation_clusters
from reelhouse.sources.tables import FeedTables


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: min(c) for c in comps.values() for x in c}


def test_long_chain_and_isolated_items(spark):
    # Made-up groups: a chain of 40 items linked pairwise, a star, and loners.
    groups = [(f"g{i}", [f"c{i:02d}", f"c{i + 1:02d}"]) for i in range(40)]
    groups += [("star", ["s0", "s1", "s2", "s3"]), ("alone1", ["x"]), ("alone2", ["y"])]
    rows = [(g, m) for g, ms in groups for m in ms]
    got = {r.item: r.label for r in connected_components(spark.createDataFrame(rows, "grp string, item string"), "grp", "item").collect()}
    assert got == _union_find([ms for _, ms in groups])


def test_adaptation_clusters_match_union_find(spark, sf0001):
    reviews = FeedTables(spark, sf0001).reviews()
    groups = []
    for r in reviews.collect():
        nodes = [f"movie:{m.title}" for m in r.movies if m.title is not None]
        nodes += [f"book:{b.metadata.title}" for b in r.books if b.metadata is not None and b.metadata.title is not None]
        if nodes:
            groups.append(nodes)
    expected = _union_find(groups)
    sizes = Counter(expected.values())
    got = adaptation_clusters(reviews).collect()
    assert len(got) == len(expected)
    for r in got:
        node = f"{r.kind}:{r.title}"
        assert r.cluster == expected[node]
        assert r.size == sizes[expected[node]]
