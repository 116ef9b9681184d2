"""Extract the main text of web pages.

A page is read as a chain of blocks: the pieces of text between the tags that begin a new line.  A linear-chain
conditional random field decides which of them are main text.  It weighs the tags and names of the elements around
a block, the shape of its text and the decision on the block before; the likeliest decisions for the whole
page are found by the Viterbi algorithm.  The weights are learned from labelled pages, by default those of
``labelled_pages``, in a few seconds on the driver; only the weights travel to the tasks.

Scripts, styles, comments, form fields and hidden elements hold no text.  Tags may be left open, and a page
may end anywhere.  A NULL or empty page has an empty text.  Repeated rows each have their own result.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.labelled_pages import LABEL, labelled_pages

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text.
UNSEEN = frozenset("head script style noscript template svg iframe object canvas audio video select textarea "
                   "datalist".split())
# Elements that begin a new block; all others run within a line.
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol "
                   "p pre search section summary table tbody td tfoot th thead tr ul".split())
# Elements that say what a part of the page is for.
SECTIONS = frozenset("article main nav aside header footer form dialog".split())
# Elements that shape a text; all other blocks are parts of the page.
SHAPES = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption".split())
# Elements that end where one of the given kind begins, unless they are outside its list, table or part.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
            "th": ("td", "th"), "a": ("a",)}
LIMITS = frozenset("ul ol menu dl table blockquote div section article main nav aside header footer form dialog td th "
                   "li".split())
# Comments, tags (slash, name, attributes) and other markup; what is left open runs to the end of the page.
# A quote only counts after an equals sign.  No part is tried twice, so odd pages take no longer.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?"""
                    r"""|<[!?/][^>]*+>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|[^\s]*+))?""")
# What stands in these elements isn't markup.
RAW = {tag: re.compile(rf"</{tag}(?![^\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@functools.lru_cache(maxsize=65_536)
def names_in(value: str) -> frozenset[str]:
    """The words in a class, id or role, without the plural s."""
    return frozenset(word.lower().rstrip("s") for word in NAME_WORDS.findall(value))


class Place(NamedTuple):
    """An open element, with what it and the elements around it say about a block in it."""

    tag: str
    unseen: bool
    linked: bool
    hints: frozenset[str]
    sections: tuple[str, ...]
    block: str
    part: int
    label: str | None


class BlockReader:
    """Collects the blocks of a page: their texts, hints and labels."""

    def __init__(self) -> None:
        self.open = [Place("", False, False, frozenset(), (), "", 0, None)]
        self.tags: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[tuple[str, list[str], bool]] = []
        self.texts: list[str] = []
        self.linked = 0
        self.label: str | None = None
        self.titled = False
        self.parts = 0
        # For each block its part of the page, and the parts that hold a title or a long text.
        self.part_of: list[int] = []
        self.with_title: set[int] = set()
        self.with_text: set[int] = set()

    def read(self, html: str) -> None:
        at = 0
        while found := MARKUP.search(html, at):
            self.add_text(html[at:found.start()])
            slash, tag, attributes = found.groups()
            at = found.end()
            if tag and slash:
                self.end(tag.lower())
            elif tag:
                self.begin(tag.lower(), attributes)
                if tag.lower() in RAW:
                    end = RAW[tag.lower()].search(html, at)
                    self.add_text(html[at:end.start() if end else len(html)])
                    at = end.start() if end else len(html)
        self.add_text(html[at:])
        self.end_block()
        for (_, hints, _), part in zip(self.blocks, self.part_of):
            hints.append("beside a title" if part in self.with_title else "beside no title")
            hints.append("beside long text" if part in self.with_text else "beside no long text")

    def begin(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.texts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.leave("p", LIMITS)
        for ended in ENDED_BY.get(tag, ()):
            self.leave(ended, LIMITS - {ended})
        if tag in VOID:
            return
        self.parts += 1
        around = self.open[-1]
        hints, label, unseen = {f"in {tag}"} if tag in BLOCKS else set(), around.label, tag in UNSEEN
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key in ("class", "id", "role", "itemprop"):
                hints |= names_in(value)
            elif key == LABEL:
                label = value
            elif key == "hidden" or key == "style" and HIDDEN.search(value):
                unseen = True
        self.open.append(Place(
            tag, unseen or around.unseen, tag == "a" or around.linked,
            around.hints if hints <= around.hints else around.hints | hints,
            (*around.sections, tag)[-2:] if tag in SECTIONS else around.sections,
            tag if tag in BLOCKS else around.block,
            self.parts if tag in BLOCKS and tag not in SHAPES else around.part, label))
        self.tags[tag] += 1

    def leave(self, tag: str, limits: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``limits`` is in between."""
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.tags.subtract(place.tag for place in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in limits:
                return

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag, frozenset() if tag in BLOCKS and tag != "p" else LIMITS)

    def add_text(self, text: str) -> None:
        place = self.open[-1]
        if text and not place.unseen:
            self.texts.append(unescape(text))
            self.label = place.label or self.label  # the element may end before the block does
            self.linked += len(text) * place.linked

    def end_block(self) -> None:
        if self.texts:
            text = " ".join("".join(self.texts).split())
            if text:
                self.blocks.append((text, self.hints(text), self.label == "1"))
            self.texts, self.linked, self.label = [], 0, None

    def hints(self, text: str) -> list[str]:
        """What may tell whether a block is main text."""
        place = self.open[-1]
        words = text.count(" ") + 1
        self.part_of.append(place.part)
        if place.block == "h1":
            self.titled = True
            self.with_title.add(place.part)
        elif words >= 30 and not self.linked:
            self.with_text.add(place.part)
        shape = [
            "section " + " ".join(place.sections), f"own {place.block}",
            "words " + ("1-2" if words < 3 else "3-9" if words < 10 else "10-29" if words < 30 else "30-"),
            "linked " + ("none" if not self.linked else "some" if 2 * self.linked < len(text) else "most"),
            "sentence" if text[-1] in ".!?…。！？:;\"”»" else "no sentence",
            "titled" if self.titled else "untitled"]
        return [*place.hints, *shape, "copyright"] if "©" in text else [*place.hints, *shape]


def read_blocks(html: str) -> list[tuple[str, list[str], bool]]:
    """Text, hints and label of every block of a page."""
    reader = BlockReader()
    reader.read(html)
    return reader.blocks


class ChainModel:
    """Weights of the hints for main text, and of main text (1) or other text (0) following each other."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps.tolist()

    def decide(self, hints: list[list[str]]) -> list[bool]:
        """The likeliest decisions for the blocks of one page."""
        get, steps = self.weights.get, self.steps
        other, main, back = 0.0, 0.0, []
        for at, found in enumerate(hints):
            score = sum([get(hint, 0.0) for hint in found])
            if at:
                from_other = other + steps[0][1] > main + steps[1][1], other + steps[0][0] >= main + steps[1][0]
                back.append(from_other)
                other, main = (max(other + steps[0][0], main + steps[1][0]),
                               max(other + steps[0][1], main + steps[1][1]) + score)
            else:
                main = score
        decided = [main > other] if hints else []
        for to_main, to_other in reversed(back):
            decided.append(not (to_main if decided[-1] else to_other))
        return decided[::-1]


def fit_model(pages: list[str], turns: int = 150, decay: float = 1e-4) -> ChainModel:
    """Learn the weights that make the labels of ``pages`` likeliest, by gradient steps with momentum."""
    chains = [blocks for blocks in map(read_blocks, pages) if blocks]
    known = {hint: k for k, hint in enumerate(sorted({h for chain in chains for _, hints, _ in chain for h in hints}))}
    longest = max(map(len, chains))
    found = np.zeros((longest, len(chains), len(known)), np.float32)
    labels, inside = np.zeros((longest, len(chains)), int), np.zeros((longest, len(chains)), bool)
    for c, chain in enumerate(chains):
        for t, (_, hints, label) in enumerate(chain):
            found[t, c, [known[hint] for hint in hints]] = 1
            labels[t, c], inside[t, c] = label, True
    following = inside[1:] & inside[:-1]
    seen = np.array([[((labels[:-1] == a) & (labels[1:] == b) & following).sum() for b in (0, 1)] for a in (0, 1)])
    flat = found.reshape(-1, len(known))
    parameters = np.zeros(len(known) + 4)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for turn in range(1, turns + 1):
        steps = parameters[-4:].reshape(2, 2)
        scores = np.zeros((longest, len(chains), 2))
        scores[..., 1] = (flat @ parameters[:-4].astype(np.float32)).reshape(longest, -1)
        # Sums over all decisions for what comes before (forward) and after (backward) each block.
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            forward[t] += np.logaddexp(forward[t - 1, :, :1] + steps[0], forward[t - 1, :, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            ahead = scores[t + 1] + backward[t + 1]
            reached = np.logaddexp(ahead[:, :1] + steps[:, 0], ahead[:, 1:] + steps[:, 1])
            backward[t] = np.where(following[t][:, None], reached, 0)
        both = forward + backward
        total = np.logaddexp(both[..., 0], both[..., 1])
        main = np.exp(both[..., 1] - total) * inside
        pairs = np.exp(forward[:-1, :, :, None] + steps + (scores + backward)[1:, :, None, :]
                       - total[1:, :, None, None]) * following[..., None, None]
        slope = np.concatenate([flat.T @ (main - labels * inside).ravel().astype(np.float32),
                                (pairs.sum(axis=(0, 1)) - seen).ravel()]) / inside.sum() + decay * parameters
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        parameters -= 0.2 * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
    return ChainModel({hint: float(parameters[k]) for hint, k in known.items()}, parameters[-4:].reshape(2, 2))


def main_text(html: str, model: ChainModel) -> str:
    """The main text of a page, one line for each block."""
    blocks = read_blocks(html)
    kept = model.decide([hints for _, hints, _ in blocks])
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract_texts(df: DataFrame, html_col: str = "html", model: ChainModel | None = None) -> DataFrame:
    """``df`` with the main text of each page in the column ``text``, instead of ``html_col``.

    A column called ``text`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("text", html_col)]
    rows = df.select(*kept, F.col(f"`{html_col}`").alias("text"))
    shipped = df.sparkSession.sparkContext.broadcast(model or fit_model(labelled_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", shipped.value) for page in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, batch.columns[-1].type)],
                                             batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)
