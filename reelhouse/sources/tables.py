"""Reading feed tables kept as Parquet, one file or folder per feed.

A folder holding ``users.parquet``, ``movies.parquet``, ``streams.parquet``,
``books.parquet``, ``authors.parquet`` and ``reviews.parquet`` is the raw
record of every feed as delivered: session rows with their inbox file name,
and every nightly vendor snapshot tagged with its ``drop_date``. Analytics
jobs read it directly; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class FeedTables:
    """Lazy readers for the raw feed tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def users(self) -> DataFrame:
        return self.read("users")

    def movies(self) -> DataFrame:
        return self.read("movies")

    def streams(self) -> DataFrame:
        return self.read("streams")

    def books(self) -> DataFrame:
        """Every nightly book snapshot, tagged with ``drop_date``."""
        return self.read("books")

    def authors(self) -> DataFrame:
        """Every nightly author snapshot, tagged with ``drop_date``."""
        return self.read("authors")

    def reviews(self) -> DataFrame:
        return self.read("reviews")
