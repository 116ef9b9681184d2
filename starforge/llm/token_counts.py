"""Count the tokens of texts under a unigram vocabulary.

A unigram tokenizer cuts a word into the pieces with the highest total log probability.
The best score of a prefix is the same for all words that begin with it, so the distinct
words of a slice of text form a trie, and the scores are computed once per
trie node, level by level, for all nodes of a level at once.  The number of pieces at a
word's last node is its token count.

Texts are cut by the split pattern of the byte-level vocabularies, so line breaks, indentation
and repeated blanks count like all other text.  The few pre-tokens longer than ``LONG_BYTES``
share no prefix worth a trie; the same recursion runs over each of them by itself, in
time proportional to its length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.shingles import factors, mix, segment_sums, text_slices, word_starts
from starforge.llm.vocabulary import parse_ranks, ranks_path, ship_ranks

# Scores are whole thousandths of a nat, and every piece costs one more in the low 24 bits, so the
# largest sum is the best score and, among equals, the one with the fewest pieces.
_PIECE_BITS = 24
LONG_BYTES = 256
SLICE_BYTES = 4_000_000
LETTER, NUMBER, BLANK = 1, 2, 3
# What the split pattern takes off a word behind an apostrophe.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, BLANK or 0 for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for run in regex.findall(pattern, characters):
            kinds[list(map(ord, run))] = kind
    return kinds


def pretoken_starts(content: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the split pattern's matches begin in a slice of texts; together they cover it."""
    codes = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64)
    place = np.flatnonzero((content & 0xC0) != 0x80)
    kind = character_kinds()[codes]
    text = np.zeros(len(codes) + 3, bool)        # a text begins here, or the slice has ended
    text[np.searchsorted(place, edges)] = True
    text[len(codes):] = True
    starts = text.copy()
    starts[1:len(codes)] |= kind[1:] != kind[:-1]
    # The last blank before other characters stands alone, or opens their match if it is a space.
    last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~text[1:len(codes)])
    starts[last] = True
    starts[last[codes[last] == 32] + 1] = False
    quotes = np.flatnonzero(starts[:len(codes)] & (codes == ord("'")))
    following = np.append(codes, [0, 0])
    for suffix in SUFFIXES:
        at = quotes
        for k, letter in enumerate(suffix, 1):
            at = at[~text[at + k]]
            at = at[following[at + k] == ord(letter)]
        starts[at + 1] = False
        starts[at + len(suffix) + 1] = True
    return place[starts[:len(codes)]]


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """Log probabilities in thousandths by Zipf's law: a piece's share falls as one over its rank."""
    total = np.log(np.sum(1 / np.arange(2, len(ranks) + 2)))
    return {piece: -round(1000 * float(np.log(rank + 2) + total)) for piece, rank in ranks.items()}


class PieceTrie:
    """The vocabulary's pieces as states; a step is looked up by state and byte."""

    def __init__(self, scores: dict[bytes, int]) -> None:
        steps: dict[int, int] = {}
        value = {0: 0}
        for piece, score in scores.items():
            state = 0
            for byte in piece:
                state = steps.setdefault(state << 8 | byte, len(steps) + 1)
            value[state] = (score << _PIECE_BITS) - 1
        self.steps = steps
        self.gains = {state: gain for state, gain in value.items() if gain}
        self.longest = max(map(len, scores))
        self.keys = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[k] for k in self.keys.tolist()], np.int64)
        self.value = np.array([value.get(s, 0) for s in range(len(steps) + 1)], np.int64)

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states after one more byte; 0 where no piece goes on like this."""
        wanted = states << 8 | letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.next[at], 0)


def count_long(word: bytes, pieces: PieceTrie) -> int:
    """Pieces in the best cut of one long word."""
    width = pieces.longest + 1
    steps, gains = pieces.steps.get, pieces.gains.get
    ahead: list[int | None] = [None] * width     # best totals of the prefixes that end next
    ahead[0] = 0
    for start in range(len(word)):
        base, ahead[start % width] = ahead[start % width], None
        state = 0
        for place in range(start, len(word)):
            state = steps(state << 8 | word[place])
            if state is None:
                break
            gain = gains(state)
            if gain is not None:
                best = ahead[(place + 1) % width]
                if best is None or base + gain > best:
                    ahead[(place + 1) % width] = base + gain
    return -ahead[len(word) % width] & ((1 << _PIECE_BITS) - 1)


def count_pieces(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                 pieces: PieceTrie) -> np.ndarray:
    """Pieces in the best cut of each word, given as places in ``content``."""
    counts = np.zeros(len(starts), np.int64)
    words = np.argsort(-lengths, kind="stable")
    node = np.zeros(len(starts), np.int64)       # the trie node that each word has reached
    best = np.zeros(1, np.int64)                 # of each node of the level
    owner, state, base = (np.zeros(0, np.int64) for _ in range(3))  # pieces begun and not ended
    active = int(np.searchsorted(-lengths[words], 0))
    level = 0
    while active:
        some = words[:active]
        children, node_of = np.unique(node[some] << 8 | content[starts[some] + level],
                                      return_inverse=True)
        node[some] = node_of
        parent, letter = children >> 8, children & 255
        # A new piece may begin at every node; open pieces go on into every child.
        owner = np.concatenate([owner, np.arange(len(best))])
        state = np.concatenate([state, np.zeros(len(best), np.int64)])
        base = np.concatenate([base, best])
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(len(best) + 1))
        number = np.diff(edges)[parent]
        child = np.repeat(np.arange(len(children)), number)
        at = order[np.arange(len(child)) + np.repeat(edges[parent] - np.cumsum(number) + number, number)]
        state, base = pieces.step(state[at], letter[child]), base[at]
        alive = state > 0
        owner, state, base = child[alive], state[alive], base[alive]
        ends = np.flatnonzero(pieces.value[state])
        best = np.full(len(children), np.iinfo(np.int64).min // 2)
        np.maximum.at(best, owner[ends], base[ends] + pieces.value[state[ends]])
        level += 1
        remaining = int(np.searchsorted(-lengths[words], -level))
        ended = words[remaining:active]
        counts[ended] = -best[node[ended]] & ((1 << _PIECE_BITS) - 1)
        active = remaining
    return counts


def span_hashes(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of spans that follow each other and cover ``content``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(content)) - np.repeat(starts, lengths)
    weighted = (content + np.uint64(1)) * factors(int(lengths.max()))[place]
    return mix(np.add.reduceat(weighted, starts))


@functools.lru_cache(maxsize=2)
def _pieces(content: bytes) -> PieceTrie:
    return PieceTrie(rank_scores(parse_ranks(content)))


def unigram_token_counts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         vocabulary: str | None = None) -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_tokens; 0 for a NULL or empty text.

    A word is a run between ASCII white space.  ``vocabulary`` is the path of a rank file that
    holds all single bytes.
    """
    ranks = ship_ranks(df.sparkSession, vocabulary or ranks_path())
    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(ranks.value)
        for batch in batches:
            for start, stop, content, edges in text_slices(batch.column(1), SLICE_BYTES):
                n_words = np.diff(np.searchsorted(word_starts(content, edges)[0], edges))
                starts = pretoken_starts(content, edges)
                lengths = np.diff(starts, append=len(content))
                _, first, token = np.unique(span_hashes(content, starts, lengths), return_index=True,
                                            return_inverse=True)
                short = lengths[first] <= LONG_BYTES
                counts = np.zeros(len(first), np.int64)
                counts[short] = count_pieces(content, starts[first[short]], lengths[first[short]], pieces)
                for at in np.flatnonzero(~short):
                    begin = starts[first[at]]
                    counts[at] = count_long(content[begin:begin + lengths[first[at]]].tobytes(), pieces)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(n_words),
                     pa.array(segment_sums(counts[token], np.searchsorted(starts, edges)))],
                    [id_col, "n_words", "n_tokens"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")
