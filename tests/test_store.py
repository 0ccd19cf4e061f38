"""Table store commits are all-or-nothing and safe from concurrent threads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.store import OutdatedTables, TableStore

SCHEMAS = {
    "parent": T.StructType([T.StructField("id", T.StringType())]),
    "child": T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.LongType())]),
}


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_failed_commit_leaves_every_table_as_it_was(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", SCHEMAS)
    store.commit(replace={
        "parent": spark.createDataFrame([("a",)], "id string"),
        "child": spark.createDataFrame([("a", 1)], "id string, v bigint"),
    })
    before = store.state()
    # A child batch whose evaluation fails part-way, as a lost source file would.
    broken = spark.range(10).select(
        F.lit("b").alias("id"), F.when(F.col("id") < 5, F.col("id")).otherwise(F.raise_error(F.lit("lost input"))).alias("v")
    )
    with pytest.raises(Exception):
        store.commit(replace={"parent": spark.createDataFrame([("b",)], "id string"), "child": broken})
    assert store.state() == before
    assert _rows(store.read("parent")) == [("a",)]
    assert _rows(store.read("child")) == [("a", 1)]


def test_concurrent_appends_all_land(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", SCHEMAS)

    def add(i):
        store.commit(append={"child": spark.createDataFrame([(f"k{i}", i)], "id string, v bigint")})

    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(add, range(12)))
    assert _rows(store.read("child")) == sorted((f"k{i}", i) for i in range(12))
    assert store.state()["seq"] == 12


def test_reading_a_table_never_written_gives_its_empty_schema(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", SCHEMAS)
    df = store.read("child")
    assert df.count() == 0 and df.columns == ["id", "v"]


def test_commit_from_outdated_tables_fails_and_loses_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", SCHEMAS)
    since = store.state()
    store.commit(append={"parent": spark.createDataFrame([("a",)], "id string")})
    with pytest.raises(OutdatedTables):
        store.commit(replace={"parent": spark.createDataFrame([("b",)], "id string")}, since=since)
    with pytest.raises(OutdatedTables):
        store.commit(append={"child": spark.createDataFrame([("b", 1)], "id string, v bigint")}, since=since, relies_on=["parent"])
    assert _rows(store.read("parent")) == [("a",)]


def test_compacted_table_has_the_same_rows_in_one_segment(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", SCHEMAS)
    for k in "abc":
        store.commit(append={"parent": spark.createDataFrame([(k,)], "id string")})
    store.compact("parent")
    assert len(store.state()["tables"]["parent"]) == 1
    assert _rows(store.read("parent")) == [("a",), ("b",), ("c",)]
