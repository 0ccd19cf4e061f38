"""Token counts through a cache keyed by content and tokenizer digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import shared_table
from reelhouse.llm.vocabulary import TokenizerFile

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
BATCH_TEXTS = 256
# So many digests, of 32 bytes each, may be sent to all tasks.
FEW_DIGESTS = 100_000


def token_counts(docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count every text's tokens, without begin, end or padding tokens.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8) and
    ``n_tokens``. Texts are looked up in the cache by their SHA-256 digest and
    the tokenizer's; each distinct text that is missing is encoded once, and
    its count is appended to the cache, which later runs and other tables
    share. The folder is made if there is none. Null texts count as empty ones
    (0 tokens); repeated rows and ids each get their row.

    The cache is asked by digests alone, and only texts that it lacks are moved
    and encoded. Copies of a text are put together before the shuffle, so a
    text that fills much of the table does not meet in one task.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)

    digests = docs.select(digest).distinct()
    missing = shared_table(digests.join(_cached(docs, tokenizer, cache_dir), "digest", "left_anti"), "uncounted-texts")
    if uncounted := missing.count():
        texts = docs.select(digest, text.alias("text"))
        few = uncounted <= FEW_DIGESTS
        # Few missing digests reach every task, which then moves no other text.
        found = texts.join(F.broadcast(missing), "digest", "left_semi") if few else texts
        distinct = found.groupBy("digest").agg(F.any_value("text").alias("text"))
        distinct = distinct if few else distinct.join(missing, "digest", "left_semi")
        counted = distinct.mapInArrow(_counting(tokenizer), "digest binary, n_tokens long")
        counted.withColumn("tokenizer", F.lit(tokenizer.version)).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)

    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest)
    counts = rows.join(_cached(docs, tokenizer, cache_dir), "digest")
    return counts.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def _cached(docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str) -> DataFrame:
    """Digests and counts stored for this tokenizer; runs at the same time may have stored some twice."""
    stored = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return stored.filter(F.col("tokenizer") == tokenizer.version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _counting(tokenizer: TokenizerFile):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = tokenizer.counter()
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                counts = counter(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count
