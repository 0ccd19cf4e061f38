"""Quarantined and clean sessions are written apart, and every row lands in exactly one of them."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelhouse.plans import quality
from reelhouse.sources.tables import FeedTables


def test_write_quarantine_splits_every_row_once(spark, sf0001, scratch):
    t = FeedTables(spark, sf0001)
    tagged = quality.tag_quarantine(t.streams(), t.users(), t.movies())
    counts = {r.reason: r.sessions for r in quality.write_quarantine(tagged, scratch).collect()}
    clean = quality.clean_rows(spark, scratch)
    quarantined = quality.quarantined_rows(spark, scratch)
    total = t.streams().count()
    assert clean.count() + quarantined.count() == total
    assert sum(counts.values()) == quarantined.count()
    assert set(counts) <= set(quality.QUARANTINE_RULES)
    assert "reason" not in clean.columns
    expected = {r.reason: r.n for r in tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == expected


def test_each_reason_has_a_writer_of_its_own(spark, sf0001, scratch, monkeypatch):
    """Otherwise every task sorts its rows by reason before it writes them."""
    t = FeedTables(spark, sf0001)
    key, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, {}
    before = spark.conf.get(key)

    def noted(writer, path, *args, **kwargs):
        seen[path.rsplit("/", 1)[-1]] = int(spark.conf.get(key))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    quality.write_quarantine(quality.tag_quarantine(t.streams(), t.users(), t.movies()), scratch)
    assert seen["sessions"] > len(quality.QUARANTINE_RULES)
    assert spark.conf.get(key) == before
