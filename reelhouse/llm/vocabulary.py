"""Tokenizer files as values: read once, sent to tasks with the code that uses them."""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

# How byte-level vocabularies split a text before merging; \s is Unicode white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file: ``.json`` (tokenizers), ``.tiktoken`` (rank file) or ``.model`` (sentencepiece)."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as file:
            return cls(os.path.splitext(path)[1], file.read())

    @property
    def version(self) -> str:
        """A digest that changes whenever the tokenizer may give other tokens."""
        return hashlib.sha256(self.kind.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function from texts to token counts, made once per worker process."""
        return _counter(self)


def rank_table(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks, which are their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@cache
def _counter(file: TokenizerFile) -> Callable[[list[str]], list[int]]:
    if file.kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if file.kind == ".tiktoken":
        import tiktoken

        plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_table(file.content), special_tokens={})
        return lambda texts: [len(plain.encode_ordinary(text)) for text in texts]
    described = json.loads(file.content)
    if _is_plain_byte_level(described):
        return _byte_level_counter(described)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(file.content.decode())
    whole.no_truncation()
    whole.no_padding()
    return lambda texts: [len(e.ids) for e in whole.encode_batch_fast(texts, add_special_tokens=False)]


def _is_plain_byte_level(described: dict) -> bool:
    """Whether a .json tokenizer is byte-level BPE and nothing else, so that tiktoken gives its tokens, only faster."""
    model, splitter = described["model"], described.get("pre_tokenizer") or {}
    return (
        model.get("type", "BPE") == "BPE"
        and not described.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and not splitter.get("add_prefix_space")
        and splitter.get("use_regex", True)
        and not any(model.get(option) for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in described.get("added_tokens", []))
    )


def _byte_level_counter(described: dict) -> Callable[[list[str]], list[int]]:
    import tiktoken

    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
    tokens = [bytes([b]) for b in range(256)] + [bytes(byte_of[c] for c in left + right) for left, right in merges]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    special = {t["content"]: len(tokens) + i for i, t in enumerate(described.get("added_tokens", []))}
    fast = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [len(fast.encode(text, allowed_special="all")) for text in texts]
