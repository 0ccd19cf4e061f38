"""Tokenizers against the public libraries, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import bpe, chat, token_counts
from reelhouse.llm.vocabulary import SPLIT_PATTERN, TokenizerFile, rank_table

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = TokenizerFile.read(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))


def _texts() -> list[str]:
    """Made-up texts: random letters, long runs, odd white space, other scripts."""
    dice = random.Random(3)
    parts = ["th", "er", "in", "a", " ", "\n", "é", "漢", "🎉", "\x85", "1", "'s", "!"]
    return ["", " ", "a" * 3000, "ab" * 900, "日本語" * 300, *("".join(dice.choices(parts, k=dice.randint(1, 300))) for _ in range(200))]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text():
    encoder = bpe.BytePairEncoder(rank_table(RANKS.content))
    plain = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_table(RANKS.content), special_tokens={})
    ids, counts = encoder.encode(_texts())
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode_ordinary(t) for t in _texts()]
    data, sizes = encoder.decode(ids, counts)
    assert data.tobytes().decode() == "".join(_texts()) and sizes.tolist() == [len(t.encode()) for t in _texts()]


def test_columns_are_encoded_and_decoded_in_one_step(spark):
    rows = spark.createDataFrame(list(enumerate([*_texts(), None])), "doc_id long, text string")
    both = rows.select("text", bpe.encode_and_decode(RANKS)("text").alias("both"), bpe.encode(RANKS)("text").alias("ids"))
    found = both.select("text", "both.*", F.col("ids").alias("alone"), bpe.decode(RANKS)("ids").alias("bytes")).collect()
    assert len(found) == len(_texts()) + 1
    for row in found:
        assert row.ids == row.alone and row.decoded == row.bytes == (row.text or "").encode()


@pytest.mark.parametrize("few", [0, 100_000])
def test_counts_are_those_of_the_library_and_are_cached(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(token_counts, "FEW_DIGESTS", few)
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = [*_texts(), None, "x  <|endoftext|> y", "a", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "n_tokens")
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs_again = docs.withColumnRenamed("n_tokens", "doc_id")
    for some in (docs_again.where("doc_id < 50"), docs_again):
        rows = token_counts.token_counts(some, TokenizerFile.read(path), scratch).collect()
        assert [r.n_tokens for r in sorted(rows)] == wanted[: len(rows)]
    # With all texts counted, none is encoded.
    monkeypatch.setattr(token_counts, "_counting", None)
    assert token_counts.token_counts(docs_again, TokenizerFile.read(path), scratch).count() == len(texts)
    assert spark.read.parquet(scratch).count() == len({t or "" for t in texts})


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns with control strings, some escaped already.
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", r"<\|turn|> <|turn|> a"), (1, 2, "assistant", None), (2, 0, None, "b")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    template = chat.ChatTemplate()
    formatted = chat.format_turns(rows, RANKS, template)
    encoder = bpe.BytePairEncoder(rank_table(RANKS.content))
    learned = {}
    for row in formatted.orderBy("conv_id", "turn").collect():
        ids = np.array([i for i, m in zip(row.ids, row.mask, strict=True) if m], dtype=np.int64)
        text = encoder.decode(ids, np.array([len(ids)]))[0].tobytes().decode()
        assert not any(control in text for control in (*template.reserved, *template.foreign))
        learned[row.conv_id, row.turn] = template.unescape(text)
    assert learned == {(1, 0): "", (1, 1): turns[1][3], (1, 2): "", (2, 0): ""}
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(formatted, RANKS).collect()}
    assert found == {1: (3, len(turns[1][3])), 2: (1, 0)}


@pytest.mark.parametrize("text", ["", "plain", r"<\\/s>", "<</s></s>", "[[INST]"])
def test_escapes_are_undone(spark, text):
    template = chat.ChatTemplate()
    rows = spark.createDataFrame([(text,)], "t string")
    assert template.unescape(rows.select(template.escape(rows.t)).first()[0]) == text
