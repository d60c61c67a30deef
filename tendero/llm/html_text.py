"""Main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its number
of words and link density, those of its neighbours, and the kind of element it
stands in. A decision tree, trained on the small labelled table below, tells the
article's blocks from menus, notices, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tendero.llm.common import UNSPACED

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
    summary table tbody td template tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template head title button select textarea option svg iframe object".split())
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Words in the class, id or role of elements that stand beside an article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo
    promoted related replies search share sharing sidebar signup skip social sponsor sponsored subscribe widget
    complementary contentinfo""".split())
# These stand beside an article however much text they hold, and an <article> in
# them is a teaser or a comment.
FIRM_TAGS = ASIDE_TAGS - {"form"}
FIRM_WORDS = frozenset("comment comments related replies".split())
# Inside an article, the class of such an element tells of itself, not of its place:
# only a whole name counts there, not a word of it, as in ``share-price``.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption span".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
# Elements that a new one of the same kind ends without an end tag.
SELF_CLOSING = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


# Innermost elements beside an article that are remembered for a block.
MARKS = 32


def n_words(text: str) -> int:
    """Number of words; two letters count as one where no spaces part them."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


@dataclass
class Block:
    """Text between two block tags: its pieces, and how many letters are links."""

    marks: tuple[tuple[int, bool], ...]
    article: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class BlockParser(HTMLParser):
    """Splits a page into blocks. Each knows whether it is in an article, and the
    elements around it that seem to stand beside one: their numbers, and whether
    that is firm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[tuple[int, bool], ...], bool, bool]] = []
        self.blocks: list[Block] = [Block((), False, False)]
        self.marked = 0

    def _state(self) -> tuple[tuple[tuple[int, bool], ...], bool, bool]:
        return self.open[-1][1:] if self.open else ((), False, False)

    def _break(self) -> None:
        heading = any(tag in ("h1", "h2", "h3", "h4", "h5", "h6") for tag, *_ in self.open[-3:])
        self.blocks.append(Block(*self._state()[:2], heading))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self._break()
            elif tag == "br":
                self.handle_data(" ")
            return
        if self.open and tag in SELF_CLOSING.get(self.open[-1][0], ()):
            self.open.pop()
        marks, article, silent = self._state()
        names = {n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").lower().split()}
        words = {w for n in names for w in re.split(r"[^a-z]+", n)}
        hidden = any(k == "hidden" or k == "style" and "display:none" in (v or "").replace(" ", "").lower() for k, v in attrs)
        firm = tag in FIRM_TAGS or bool(names & FIRM_WORDS)
        if tag in ("html", "body"):
            pass
        elif tag == "main" and not firm or tag == "article" and not words & ASIDE_WORDS and not any(f for _, f in marks):
            marks, article = (), True
        elif tag in ASIDE_TAGS or (names if article and tag in TEXT_TAGS else words) & ASIDE_WORDS or tag == "header" and not article:
            # Inside a firm element nothing more can change.
            if not any(f for _, f in marks):
                self.marked += 1
                marks = (*marks, (self.marked, firm))[-MARKS:]
        elif words & ARTICLE_WORDS:
            article = True
        self.open.append((tag, marks, article, silent or tag in SILENT or hidden))
        if tag in BLOCK_TAGS:
            self._break()

    def handle_endtag(self, tag: str) -> None:
        for n in reversed(range(len(self.open))):
            if self.open[n][0] == tag:
                del self.open[n:]
                break
        if tag in BLOCK_TAGS:
            self._break()

    def handle_data(self, data: str) -> None:
        if not self._state()[2]:
            self.blocks[-1].parts.append(data)
            if any(tag == "a" for tag, *_ in self.open):
                self.blocks[-1].linked += n_words(data)


def text_blocks(html: str | None) -> list[tuple[str, int, bool, int]]:
    """Text, place, heading and linked words of each block that has text. White
    space inside a block becomes one space.

    The place is 1 inside an article, -1 in an element beside it and 0 elsewhere.
    Without other article text, an element that holds most words of the page,
    such as a form or a wrapper named for its sidebar, is not beside anything."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    found = [(text, b) for b in parser.blocks if (text := " ".join("".join(b.parts).split()))]
    held: Counter[int] = Counter()
    for text, b in found:
        held.update(dict.fromkeys((n for n, firm in b.marks if not firm), n_words(text)))
    most = sum(n_words(text) for text, _ in found) / 2
    wrappers = set() if any(b.article and not b.marks for _, b in found) else {n for n, words in held.items() if words > most}
    return [(text, -1 if any(n not in wrappers for n, _ in b.marks) else int(b.article), b.heading, b.linked) for text, b in found]


FEATURES = ("place", "heading", "words", "links", "words_before", "links_before", "words_after", "links_after")


def features(blocks: list[tuple[str, int, bool, int]]) -> np.ndarray:
    """One row of ``FEATURES`` per block; missing neighbours have no words."""
    words = np.array([0, *(n_words(text) for text, *_ in blocks), 0], float)
    links = np.array([0, *(b[3] for b in blocks), 0], float) / np.maximum(words, 1)
    own = np.array([(b[1], b[2]) for b in blocks], float).reshape(-1, 2)
    return np.column_stack([own, words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]])


# Blocks labelled by hand, in the order of FEATURES, then 1 for article text.
# Made-up typical cases: paragraphs, headings, short lines and lists of sources
# inside marked articles; long and short paragraphs and lines outside; menus, link
# lists, notices, bylines and footers.
LABELLED = (
    (1, 0, 80, 0.0, 9, 0.0, 60, 0.0, 1), (1, 0, 35, 0.1, 80, 0.0, 2, 0.0, 1), (1, 0, 1, 0.0, 90, 0.0, 40, 0.0, 1),
    (1, 0, 2, 0.0, 3, 0.0, 0, 0.0, 1), (1, 0, 12, 0.0, 4, 1.0, 5, 1.0, 1), (1, 1, 6, 0.0, 10, 0.0, 70, 0.0, 1),
    (1, 1, 3, 0.0, 2, 1.0, 1, 0.0, 1), (1, 0, 25, 0.4, 30, 0.0, 30, 0.0, 1), (1, 0, 3, 0.0, 1, 1.0, 12, 0.0, 1),
    (1, 0, 6, 1.0, 4, 1.0, 5, 1.0, 1), (1, 0, 2, 1.0, 60, 0.0, 3, 1.0, 1), (1, 0, 3, 1.0, 2, 1.0, 0, 0.0, 1),
    (1, 0, 9, 1.0, 60, 0.0, 50, 0.0, 1), (1, 0, 4, 1.0, 30, 0.0, 70, 0.0, 1), (1, 0, 12, 1.0, 8, 0.0, 0, 0.0, 1),
    (-1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 0, 3, 1.0, 2, 1.0, 10, 0.0, 0), (-1, 0, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 0, 60, 0.0, 70, 0.0, 0, 0.0, 0), (-1, 0, 120, 0.0, 40, 0.0, 50, 0.0, 0), (-1, 1, 2, 0.0, 40, 0.0, 30, 0.0, 0),
    (-1, 0, 30, 0.1, 80, 0.0, 20, 0.0, 0), (-1, 1, 5, 0.0, 3, 1.0, 90, 0.0, 0), (-1, 0, 8, 0.0, 90, 0.0, 0, 0.0, 0),
    (0, 0, 70, 0.0, 8, 0.0, 50, 0.0, 1), (0, 0, 30, 0.0, 60, 0.0, 45, 0.1, 1), (0, 0, 18, 0.0, 40, 0.0, 3, 1.0, 1),
    (0, 0, 22, 0.2, 6, 0.0, 25, 0.0, 1), (0, 1, 7, 0.0, 2, 1.0, 60, 0.0, 1), (0, 1, 4, 0.0, 50, 0.0, 45, 0.0, 1),
    (0, 0, 4, 0.0, 60, 0.0, 55, 0.0, 1), (0, 0, 2, 0.0, 35, 0.0, 40, 0.0, 1), (0, 0, 2, 1.0, 1, 1.0, 3, 1.0, 0),
    (0, 0, 5, 1.0, 0, 0.0, 4, 1.0, 0), (0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 6, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 0, 900, 0.0, 2, 0.0, 3, 0.0, 1), (0, 0, 250, 0.1, 1, 1.0, 2, 1.0, 1), (0, 0, 45, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 16, 0.0, 30, 0.0, 2, 0.0, 1), (0, 0, 17, 0.0, 2, 1.0, 1, 1.0, 1), (0, 0, 60, 0.3, 3, 0.0, 4, 0.0, 1),
    (0, 0, 40, 1.0, 50, 0.0, 60, 0.0, 0), (0, 0, 25, 0.9, 3, 1.0, 2, 1.0, 0), (0, 1, 3, 0.0, 1, 1.0, 20, 0.0, 1),
    (0, 0, 2, 0.0, 17, 0.0, 0, 0.0, 0), (0, 0, 3, 0.0, 70, 0.0, 0, 0.0, 0), (0, 0, 2, 1.0, 80, 0.0, 0, 0.0, 0),
    (0, 1, 2, 0.0, 30, 0.0, 3, 1.0, 0), (0, 0, 20, 0.9, 5, 0.0, 12, 0.8, 0), (0, 0, 7, 0.0, 2, 0.0, 4, 0.0, 0),
)


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """Decision tree as nested (feature, bound, not above, above) and labels:
    each split lowers Gini impurity most; ties go to the first feature."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = (np.inf, 0, 0.0)
    for n in range(rows.shape[1]):
        values = np.unique(rows[:, n])
        for bound in (values[1:] + values[:-1]) / 2:
            sides = labels[rows[:, n] <= bound], labels[rows[:, n] > bound]
            cost = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            if cost < best[0] - 1e-9:
                best = (cost, n, bound)
    cost, n, bound = best
    if cost == np.inf:
        return int(labels.mean() >= 0.5)
    low = rows[:, n] <= bound
    return n, bound, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@cache
def article_tree() -> tuple | int:
    table = np.array(LABELLED, float)
    return grow(table[:, :-1], table[:, -1])


def is_article(rows: np.ndarray, tree: tuple | int) -> np.ndarray:
    if isinstance(tree, int):
        return np.full(len(rows), bool(tree))
    n, bound, low, high = tree
    return np.where(rows[:, n] <= bound, is_article(rows, low), is_article(rows, high))


def main_text(html: str | None) -> str:
    """Article text of one page, blocks parted by an empty line. A null page, or
    one without an article, gives an empty text."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    chosen = is_article(features(blocks), article_tree())
    return "\n\n".join(b[0] for b, good in zip(blocks, chosen, strict=True) if good)


def extract_text(html: Column) -> Column:
    """Article text of a column of pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of(html)
