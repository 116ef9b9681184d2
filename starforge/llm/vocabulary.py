"""Byte-level BPE vocabularies in rank files, shipped from the driver to the workers.

A rank file is read once on the driver and broadcast (its size is that of the
vocabulary, not of the data), so executors need no copy of it.
"""

from __future__ import annotations

import base64
import functools
import os

import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Split pattern of the public byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def ranks_path(name: str = MULTILINGUAL_RANKS, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the content of a rank file."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


# The library's own splitter runs out of stack at about a million blanks in a row.
LONG_BLANK = regex.compile(r"\s{100000}")


class Encoder(tiktoken.Encoding):
    """Encodes texts with any number of blanks in a row."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__("shipped", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.splitter = regex.compile(pattern).findall
        self.ranks = ranks

    @functools.cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        if len(text) < 100_000 or not LONG_BLANK.search(text):
            return super().encode_ordinary(text)
        return [number for piece in self.splitter(text) for number in self.unsplit.encode_ordinary(piece)]


@functools.lru_cache(maxsize=4)
def _encoding(content: bytes, pattern: str) -> Encoder:
    return Encoder(parse_ranks(content), pattern)


def encoding(ranks: Broadcast, pattern: str = SPLIT_PATTERN) -> Encoder:
    """The encoder of a broadcast rank file, built once per worker process."""
    return _encoding(ranks.value, pattern)
