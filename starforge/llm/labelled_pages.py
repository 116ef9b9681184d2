"""Labelled web pages to learn from which blocks of a page are its main text.

The pages are made up: parts that sites are commonly built of, under their usual tags and names, are put
together at random and filled with invented words.  Some pages name everything, some nothing, so that a
model learns to do without any single hint.  An element with the attribute ``data-main`` says
whether the text in it is main text ("1") or not ("0").
"""

from __future__ import annotations

import random

LABEL = "data-main"

# Parts around an article: the tags and the names (class or id) that sites give them.
AROUND = {
    "menu": (("nav", "nav", "div", "ul", "td"), ("menu", "nav", "navbar", "main-menu", "navigation", "topnav", "toc",
                                                 "breadcrumb", "breadcrumbs", "pagination", "pager", "links")),
    "header": (("header", "div"), ("header", "site-header", "masthead", "branding", "logo", "top", "title-bar")),
    "footer": (("footer", "div"), ("footer", "site-footer", "colophon", "copyright", "legal", "bottom", "imprint")),
    "sidebar": (("aside", "aside", "div", "section", "td"), ("sidebar", "widget", "secondary", "related", "tags",
                                                             "related-posts", "popular", "recommended", "trending")),
    "notice": (("div", "section", "dialog"), ("cookie", "cookie-notice", "consent", "gdpr", "notice", "alert",
                                              "banner", "popup", "modal", "overlay", "paywall", "message")),
    "advert": (("div", "aside", "ins", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo",
                                                    "promotion", "sponsor", "ad-slot")),
    "form": (("form",), ("search", "login", "signup", "subscribe", "newsletter", "contact", "form")),
    "share": (("div", "ul"), ("share", "social", "sharing", "follow", "share-buttons")),
    "comments": (("section", "div", "ol"), ("comments", "comment", "comment-list", "replies", "reply", "responses",
                                            "discussion", "reader-comments", "thread")),
}
ARTICLE = (("article", "article", "article", "main", "div", "section", "td"),
           ("article", "post", "entry", "entry-content", "post-content", "story", "article-body", "content", "main",
            "text", "page-content", "body"))
# Names that any element may have.
NEUTRAL = ("container", "row", "wrapper", "inner", "column", "col", "block", "left", "right", "grid", "clearfix", "area",
           "page", "site", "box", "section", "item", "primary")
SYLLABLES = ("ra", "ten", "lo", "mi", "ker", "sun", "da", "pel", "vo", "ist", "en", "ul", "gar", "fe", "ni", "os")


class PageWriter:
    """Writes one random page after the other."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, least: int, most: int) -> str:
        count = self.random.randint(least, most)
        return " ".join("".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(count))

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(2, 18).capitalize() + self.random.choice("....?!") for _ in
                        range(self.random.randint(least, most)))

    def link(self, text: str) -> str:
        return f'<a href="/{self.words(1, 1)}">{text}</a>'

    def element(self, part: tuple, named: float, content: str, label: str = "") -> str:
        """An element under one of the part's tags, or a plain one, with or without a name."""
        tags, names = part
        tag = self.random.choice(tags) if self.chance(0.7) else "div"
        given = [self.random.choice(names)] * self.chance(named) + [self.random.choice(NEUTRAL)] * self.chance(0.4)
        name = f' {self.random.choice(("class", "class", "id"))}="{" ".join(given)}"' if given else ""
        return f"<{tag}{name}{label}>{content}</{tag}>"

    def links(self, wrapped: bool) -> str:
        found = [self.link(self.words(1, 4)) for _ in range(self.random.randint(3, 9))]
        return "<ul>" + "".join(f"<li>{each}</li>" for each in found) + "</ul>" if wrapped else " | ".join(found)

    def around(self, kind: str, named: float) -> str:
        """One of the parts that aren't main text."""
        level = self.random.choice(("h2", "h3", "h3", "h4"))
        heading = f"<{level}>{self.words(1, 4)}</{level}>" if self.chance(0.5) else ""
        if kind in ("menu", "share"):
            content = self.links(self.chance(0.8))
        elif kind == "header":
            level = self.random.choice(("h1", "h2", "div", "p"))
            content = f"<{level}>{self.words(1, 3)}</{level}>" + f"<p>{self.words(2, 8)}</p>" * self.chance(0.5)
        elif kind == "footer":
            content = self.random.choice((
                f"&copy; {self.words(1, 3)} &middot; {self.sentences(1, 2)}",
                f"<p>&copy; 2020 {self.words(1, 4)}</p>{self.links(True)}", self.links(False)))
        elif kind == "sidebar":
            content = heading + (self.links(True) if self.chance(0.7) else f"<p>{self.sentences(1, 3)}</p>")
        elif kind == "form":
            content = (f"{heading}<label>{self.words(1, 4)}</label><input><p>{self.sentences(1, 1)}</p>"
                       "<button>Go</button>")
        elif kind == "comments":
            named = max(named, 0.8)
            content = heading + "".join(
                f"<div><b>{self.words(1, 2)}</b> <span>{self.words(1, 2)}</span><p>{self.sentences(1, 5)}</p></div>"
                for _ in range(self.random.randint(1, 5)))
        else:
            named = max(named, 0.8)
            content = self.sentences(1, 3) if self.chance(0.5) else \
                f"{heading}<p>{self.sentences(1, 3)}</p>{self.link(self.words(1, 2))}"
        return self.element(AROUND[kind], named, content, f' {LABEL}="0"')

    def main_block(self) -> str:
        """One block of an article."""
        kind = self.random.random()
        if kind < 0.05:
            return self.sentences(1, 4)
        if kind < 0.72:
            text = self.sentences(1, 9) if self.chance(0.9) else self.words(1, 4)
            if self.chance(0.2):
                text += f" {self.link(self.words(1, 3))} {self.sentences(1, 2)}"
            return f"<p>{text}</p>"
        return self.random.choice((
            f"<h2>{self.words(1, 8)}</h2>", f"<blockquote>{self.sentences(1, 3)}</blockquote>",
            "<ul>" + "".join(f"<li>{self.words(2, 14)}</li>" for _ in range(4)) + "</ul>",
            f"<figure><img><figcaption>{self.words(3, 12)}</figcaption></figure>", f"<pre>{self.words(3, 20)}</pre>",
            "<table>" + f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>" * 3 + "</table>"))

    def article(self, named: float, comments: str) -> str:
        """A title and blocks, with other parts in between and comments at the end."""
        title = f"<h1>{self.words(2, 12)}</h1>" if self.chance(0.85) else ""
        if title and self.chance(0.2):
            title = f"<header>{title}<p>{self.words(2, 6)}</p></header>"
        blocks = [title] + [self.main_block() for _ in range(self.random.choice((1, 2, self.random.randint(3, 14))))]
        for kind in ("advert", "advert", "share", "sidebar", "form"):
            if self.chance(0.2):
                blocks.insert(self.random.randint(1, len(blocks)), self.around(kind, 1.0))
        if self.chance(0.15):
            blocks.append(self.around("footer", 1.0))
        content = "".join(blocks) + comments
        if not named and self.chance(0.3):
            return f'<span {LABEL}="1">{content}</span>'  # the text stands in the page itself
        return self.element(ARTICLE, named, content, f' {LABEL}="1"')

    def page(self) -> str:
        if self.chance(0.05):
            return f'<span {LABEL}="1">{self.sentences(1, 5)}</span>'
        if self.chance(0.08):
            return self.article(0.0, "")
        named = self.random.choice((0.0, 0.6, 1.0))
        comments = self.around("comments", named) if self.chance(0.35) else ""
        inside = self.chance(0.5)
        parts = [self.around(kind, named) for kind, share in
                 (("notice", 0.25), ("header", 0.6), ("menu", 0.8), ("form", 0.2), ("advert", 0.4), ("sidebar", 0.15))
                 if self.chance(share)]
        parts += [self.article(named, comments * inside), comments * (not inside)]
        parts += [self.around(kind, named) for kind, share in
                  (("share", 0.3), ("advert", 0.2), ("form", 0.15), ("sidebar", 0.4), ("menu", 0.15), ("footer", 0.8),
                   ("notice", 0.1)) if self.chance(share)]
        return f"<html><head><title>{self.words(2, 5)}</title></head><body>{''.join(parts)}</body></html>"


def labelled_pages(count: int = 600, seed: int = 11) -> list[str]:
    """Pages to learn from."""
    writer = PageWriter(seed)
    return [writer.page() for _ in range(count)]
