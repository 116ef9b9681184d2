"""Find credentials in texts.

Three patterns find what looks like a credential by its form: a value assigned
to a password-like name, a cloud access key id, a long hexadecimal run.  A
fourth test finds random strings of any form by token efficiency: a vocabulary
learned from natural text needs few tokens for words and names, but spends a
token on every one or two characters of a random string.

Spans are counted in code points, end exclusive.  A NULL or empty text has no
spans.  Repeated rows each get their own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.vocabulary import encoding, ranks_path, ship_ranks

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# The kinds found by form, in the order in which spans with one start are listed.
FORM_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Unbroken runs that the token test looks at; shorter ones tell too little.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Known, harmless random strings: digests of the usual hash functions (32 to 128 hex digits).
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}"
                    r"|[0-9a-f]{128})")
# UUIDs, numbers, one letter repeated, and the alphabet.
IDENTIFIER = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9_=+/-]+"
                        r"|([A-Za-z])\1+|(?i:abcdefghijklmnopqrstuvwxyz)")
# The words of a name or a path: its letters, parted by other signs and where capitals begin.
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A run is a name or a path if so many of its letters lie in words that take one token for three letters or more.
WORD_SHARE = 0.4
# Letters of one case (a capital may lead) tell less: shorter runs of them may be rare words.
ONE_CASE, ONE_CASE_LENGTH = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+"), 20
SEPARATORS = re.compile(r"[_=+/-]+")
# Where such parts make up most of a run, only those count that are too long for abbreviations.
PART_SHARE, PART_LETTERS, LEAST_LETTERS = 0.6, 8, 16
# Random base-64 text measures 1.3 to 1.9 characters a token, names and words 2.5 and more.
MAX_CHARS_PER_TOKEN = 2.1

SPANS = "array<struct<kind:string,start:int,end:int>>"


def is_random(run: str, encoder: tiktoken.Encoding, max_chars_per_token: float) -> bool:
    """Whether a run needs so many tokens that it can't be words, names or numbers."""
    if DIGEST.fullmatch(run) or IDENTIFIER.fullmatch(run):
        return False
    if len(run) < ONE_CASE_LENGTH and ONE_CASE.fullmatch(run):
        return False
    # The vocabulary knows most words in lower case only, and many with a space before them.
    words = [word.lower() for word in WORDS.findall(run) if len(word) > 2]
    known = sum(len(word) for word in words if len(word) >= 3 * min(
        len(encoder.encode_ordinary(word)), len(encoder.encode_ordinary(" " + word))))
    if known >= WORD_SHARE * sum(map(str.isalpha, run)):
        return False
    parts = [part for part in SEPARATORS.split(run) if ONE_CASE.fullmatch(part)]
    if sum(map(len, parts)) >= PART_SHARE * sum(map(str.isalnum, run)):
        parts = [part.lower() for part in parts if len(part) >= PART_LETTERS]
        letters = sum(map(len, parts))
        return letters >= LEAST_LETTERS and letters <= max_chars_per_token * sum(
            len(encoder.encode_ordinary(part)) for part in parts)
    return len(run) <= max_chars_per_token * len(encoder.encode_ordinary(run))


def spans_of(text: str, encoder: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple]:
    """(start, order of the kind, end, kind) of every finding, sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text)
                  if len(m[2]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end(), RANDOM_KIND) for m in CANDIDATE.finditer(text)
              if is_random(m[0], encoder, max_chars_per_token)]
    return sorted(found)


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """One row per input row: ``id_col`` and ``spans``, sorted by start, then kind.

    ``vocabulary`` is the path of a byte-level BPE rank file; by default the
    multilingual one in the folder named by TOKENIZER_DIR.
    """
    ranks = ship_ranks(df.sparkSession, vocabulary or ranks_path())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, _, e, k in
                      spans_of(text.as_py() or "", encoder, max_chars_per_token)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)],
                                             [id_col, "spans"])

    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans {SPANS}")


def mask(text: str, spans: list[tuple], mark: str) -> str:
    """The text with every finding replaced by ``mark``; findings that overlap get one."""
    parts, done = [], 0
    for start, _, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(df: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                   max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
                   mark: str = "[secret]") -> DataFrame:
    """``df`` with its findings in ``text_col`` replaced by ``mark``; NULL texts stay NULL."""
    ranks = ship_ranks(df.sparkSession, vocabulary or ranks_path())
    place = df.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            clean = [text and mask(text, spans_of(text, encoder, max_chars_per_token), mark)
                     for text in texts]
            columns = batch.columns
            columns[place] = pa.array(clean, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return df.mapInArrow(scan, df.schema)
