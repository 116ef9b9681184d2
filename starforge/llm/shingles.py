"""Word shingles of whole Arrow columns of texts, computed with array operations.

Words are the runs between ASCII white space.  A word's hash is a sum of its bytes
times random odd numbers, one for each place; a shingle's hash mixes those of its words.
All hashes have 64 bits.  A batch is worked through in slices of a few megabytes of text, so
memory doesn't grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the SplitMix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factors(count: int) -> np.ndarray:
    """Random odd 64-bit numbers, the same in every process."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps) | np.uint64(1)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, text edges) of consecutive slices; NULL is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(edges, edges[start] + size, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop, content[edges[start]:edges[stop]], edges[start:stop + 1] - edges[start]
        start = stop


def _openings(content: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes lie in words (one more place at the end), and where words start."""
    inside = np.zeros(len(content) + 1, bool)
    inside[:-1] = ~_SPACE[content]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges[:-1]] = inside[edges[:-1]]
    return inside, np.flatnonzero(opens)


def word_starts(content: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and length in bytes of every word of a slice."""
    inside, starts = _openings(content, edges)
    letters = np.concatenate([[0], np.cumsum(inside)])
    return starts, letters[np.append(starts[1:], len(content))] - letters[starts]


def word_hashes(content: np.ndarray, edges: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the number of words before each text edge."""
    inside, starts = _openings(content, edges)
    before = np.searchsorted(starts, edges)
    if not len(starts):
        return np.empty(0, np.uint64), before
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    place = np.arange(len(letters)) - np.repeat(first, np.diff([*first, len(letters)]))
    values = _LOWER[content[letters]] if lower else content[letters].astype(np.uint64)
    weighted = (values + np.uint64(1)) * factors(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(weighted, first)), before


def shingle_sets(content: np.ndarray, edges: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text of a slice, joined, and the edges of the texts' sets.

    A text with fewer words than a shingle has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes, before = word_hashes(content, edges)
    counts = np.diff(before)
    lengths = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(counts)), lengths)
    at = np.arange(len(owner)) - np.repeat(ends - lengths, lengths) + before[:-1][owner]
    padded = np.append(hashes, np.zeros(words, np.uint64))
    shingles = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(factors(words + 1)[1:]):
        inside = at + k < before[1:][owner]
        shingles += np.where(inside, padded[at + k] * factor, np.uint64(k + 1))
    shingles = mix(shingles)
    for start, stop in zip((ends - lengths).tolist(), ends.tolist()):
        shingles[start:stop].sort()
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def segment_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``; 0 for empty ones."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return totals[edges[1:]] - totals[edges[:-1]]
