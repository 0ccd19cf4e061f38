"""Comparing Spark results with DuckDB statements as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEEDS = ["users", "movies", "streams", "books", "authors", "reviews"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(map(_norm, value))
    if isinstance(value, dict):
        return tuple(map(_norm, value.values()))
    if hasattr(value, "as_integer_ratio"):  # Decimal
        return round(float(value), 6)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_rows, duck_rows, name: str):
    left, right = bag(spark_rows), bag(duck_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(left.values())} spark rows vs {sum(right.values())} duckdb rows; "
            f"only in spark {only_spark}; only in duckdb {only_duck}"
        )
