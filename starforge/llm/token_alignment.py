"""Align the tokens of two tokenizers on the same texts, and learn which of them go together.

A byte-level BPE tokenizer (A) and a piece model (B) cut a text at different places.  Where both cut,
a group of tokens ends: the smallest pieces of the text that both can say in whole tokens.

Groups are found by pointer jumping.  Every token points to the token of the other kind that
overlaps it and reaches farthest to the right; one that ends together with an A token is the last of its group
and points to itself.  All pointers are then replaced by the pointers of what they point to, which doubles
their reach, until nothing changes and every token points to the last one of its group.  A
whole slice of texts is done at once.

Two tokens that end together are linked.  The bytes of one then end with those of the other, so the pairs
that can ever be linked are given by the vocabularies, about ten for a token, however many texts there are.

A NULL or empty text has no tokens, nor has one that a tokenizer doesn't give back byte for byte, such as
texts with characters that the piece model replaces.  Repeated rows each have their own result.  A text is
encoded in one piece, which takes some hundred bytes of memory for a token.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starforge.llm.shingles import segment_sums, text_slices
from starforge.llm.vocabulary import Encoder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 200_000
# Stands for tokens without a text of their own; no text contains this byte.
NOTHING = b"\xff"
GROUPS = "array<struct<a:array<int>,b:array<int>>>"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Side(NamedTuple):
    """One tokenizer: how to encode a text, and the bytes of its tokens."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]
    lengths: np.ndarray


@functools.lru_cache(maxsize=2)
def byte_side(content: bytes) -> Side:
    """A byte-level BPE tokenizer, given as JSON; it reads a text with one space before it.

    Its tokens must be numbered in the order of their merges, as those of trained
    vocabularies are; the numbers then say in which order to merge.
    """
    model = json.loads(content)["model"]
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): number for token, number in model["vocab"].items()
             if all(letter in letters for letter in token)}
    merged = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    numbers = [model["vocab"][left + right] for left, right in merged]
    if numbers != sorted(numbers):
        raise ValueError("the tokens aren't numbered in the order of their merges")
    pieces = [NOTHING] * (1 + max(ranks.values()))
    for piece, number in ranks.items():
        pieces[number] = piece
    encoder = Encoder(ranks)
    return Side(lambda text: encoder.encode_ordinary(" " + text), pieces, np.array([*map(len, pieces)]))


@functools.lru_cache(maxsize=2)
def piece_side(content: bytes) -> Side:
    """A piece model, which puts a space before the text itself."""
    model = SentencePieceProcessor(model_proto=content)

    def piece(number: int) -> bytes:
        if model.is_byte(number):
            return bytes([int(model.id_to_piece(number)[1:-1], 16)])
        if model.is_control(number) or model.is_unknown(number):
            return NOTHING
        return model.id_to_piece(number).replace("▁", " ").encode()

    pieces = [piece(i) for i in range(len(model))]
    return Side(model.encode, pieces, np.array([*map(len, pieces)]))


def encode_both(text: str, a_side: Side, b_side: Side) -> tuple[list[int], list[int]]:
    """The ids of both kinds, none if either doesn't spell the text with a space before it."""
    expected = b" " + text.encode()
    found = a_side.encode(text), b_side.encode(text)
    same = text and all(b"".join([side.pieces[i] for i in ids]) == expected
                        for side, ids in zip((a_side, b_side), found))
    return found if same else ([], [])


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each A and each B token, the B token that ends its group; tokens are given by their ends."""
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    pointer = np.concatenate([len(a_ends) + over_a, np.where(a_ends[over_b] == b_ends, own, over_b)])
    while True:
        farther = pointer[pointer]
        if (farther == pointer).all():
            return tuple(np.split(pointer - len(a_ends), [len(a_ends)]))
        pointer = farther


def groups_of(a: list[list[int]], b: list[list[int]], a_side: Side, b_side: Side) -> pa.Array:
    """The groups of each text, as one Arrow column."""
    flat_a, flat_b = (np.fromiter((i for ids in side for i in ids), np.int32) for side in (a, b))
    ends = np.cumsum(b_side.lengths[flat_b])
    if len(ends):
        to_a, to_b = last_of_group(np.cumsum(a_side.lengths[flat_a]), ends)
        last = np.flatnonzero(to_b == np.arange(len(to_b)))
        a_edges, b_edges = np.searchsorted(to_a, last, "right"), last + 1
    else:
        a_edges = b_edges = last = np.empty(0, np.int64)
    tokens = np.cumsum([0, *map(len, b)])
    groups = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(np.append(0, edges), pa.int32()), pa.array(ids))
         for edges, ids in ((a_edges, flat_a), (b_edges, flat_b))], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(last, tokens), pa.int32()), groups)


def _ship(df: DataFrame, path: str | None, name: str) -> Broadcast:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _map_groups(df: DataFrame, id_col: str, text_col: str, byte_tokenizer: str | None, piece_model: str | None,
                fields: dict[str, str], results: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Row by row ``id_col``, n_a, n_b and what ``results`` makes of the groups of a few texts."""
    files = _ship(df, byte_tokenizer, BYTE_TOKENIZER), _ship(df, piece_model, PIECE_MODEL)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = byte_side(files[0].value), piece_side(files[1].value)
        for batch in batches:
            for start, stop, _, _ in text_slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1).slice(start, stop - start)
                a, b = zip(*[encode_both(text.as_py() or "", a_side, b_side) for text in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(map(len, a), pa.int64()),
                     pa.array(map(len, b), pa.int64()), *results(groups_of(a, b, a_side, b_side))],
                    [id_col, "n_a", "n_b", *fields])

    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    kinds = {id_col: rows.schema[0].dataType.simpleString(), "n_a": "long", "n_b": "long"} | fields
    return rows.mapInArrow(align, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def align_tokens(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """One row per input row: ``id_col``, n_a, n_b and ``groups``, the ids of both kinds in each group.

    The tokenizers are paths, by default of the files in the folder named by TOKENIZER_DIR.
    """
    return _map_groups(df, id_col, text_col, byte_tokenizer, piece_model, {"groups": GROUPS}, lambda groups: [groups])


def _flat(groups: pa.Array) -> tuple[np.ndarray, ...]:
    """A column of groups as edges of texts, then ids and edges of groups for A and for B."""
    lists = [groups.flatten().field(side) for side in "ab"]
    return groups.offsets.to_numpy(), *(part.to_numpy() for each in lists for part in (each.flatten(), each.offsets))


@functools.lru_cache(maxsize=1)
def _numerals(count: int) -> np.ndarray:
    return np.array([str(number) for number in range(count)], object)


def _written(groups: pa.Array) -> Iterator[str]:
    """The groups of each text: ids of A, a bar, ids of B; groups are separated by semicolons."""
    edges, a, a_edges, b, b_edges = _flat(groups)
    # A's and B's ids take turns group by group; each brings the sign that follows it.
    signs = np.full(len(a) + len(b), ",", object)
    tokens = np.empty(len(signs), np.int64)
    tokens[np.arange(len(a)) + np.repeat(b_edges[:-1], np.diff(a_edges))] = a
    tokens[np.arange(len(b)) + np.repeat(a_edges[1:], np.diff(b_edges))] = b
    signs[a_edges[1:] + b_edges[:-1] - 1] = "|"
    signs[a_edges[1:] + b_edges[1:] - 1] = ";"
    written = _numerals(1 << int(tokens.max(initial=0)).bit_length())[tokens] + signs
    ends = (a_edges + b_edges)[edges].tolist()
    return ("".join(written[start:stop].tolist())[:-1] for start, stop in zip(ends, ends[1:]))


def summarize_alignment(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """As ``align_tokens``, in a tenth of the space: a ``digest`` and the ``links`` take the place of the groups.

    The digest is the SHA-256 of the groups written out as ``a1,a2|b1;a3|b2,b3``, empty without groups.  A link
    is a number, A's id times 2^32 plus B's.
    """
    def results(groups: pa.Array) -> list[pa.Array]:
        edges, a, a_edges, b, b_edges = _flat(groups)
        links = a[a_edges[1:] - 1].astype(np.int64) << 32 | b[b_edges[1:] - 1]
        digests = [text and hashlib.sha256(text.encode()).hexdigest() for text in _written(groups)]
        return [pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(edges), pa.array(links))]

    return _map_groups(df, id_col, text_col, byte_tokenizer, piece_model,
                       {"digest": "string", "links": "array<long>"}, results)


def link_counts(summaries: DataFrame) -> DataFrame:
    """How often each A and B token are linked in all texts: link, count, and ``best``, the B token's highest count."""
    counts = summaries.select(F.explode("links").alias("link")).groupBy("link").count()
    token = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    return counts.withColumn("best", F.max("count").over(Window.partitionBy(token)))


def rate_links(counts: DataFrame) -> Callable[[Column], Column]:
    """A function of links that gives n_links, n_best and count_sum as a struct.

    ``n_best`` is the number of links to the A token that the B token is linked with most often anywhere,
    ``count_sum`` the sum of the links' counts.  ``counts`` comes from ``link_counts``; the vocabularies
    bound its size.
    """
    known = counts.toPandas().sort_values("link")
    count = known["count"].to_numpy(np.int64)
    shipped = counts.sparkSession.sparkContext.broadcast(
        (known["link"].to_numpy(np.int64), (known["best"].to_numpy() == count).astype(np.int64), count))

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def rate(links: pa.Array) -> pa.Array:
        known, *measures = shipped.value
        rated = [np.empty((3, 0), np.int64)]
        for part in (links.slice(start, 128) for start in range(0, len(links), 128)):
            at = np.searchsorted(known, part.flatten().to_numpy())
            edges = part.offsets.to_numpy() - part.offsets[0].as_py()
            rated.append(np.stack([np.diff(edges), *(segment_sums(values[at], edges) for values in measures)]))
        return pa.StructArray.from_arrays([pa.array(row) for row in np.concatenate(rated, axis=1)],
                                          ["n_links", "n_best", "count_sum"])

    return rate
