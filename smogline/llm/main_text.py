"""Main text of web pages from flat blocks of text.

A page is cut into a flat list of text blocks.  Each block is described by its
words and link density, those of its neighbours, whether it stands inside an
article or inside page furniture such as menus and comments, and whether its
element is one for running text.  A decision
tree, trained on a small labelled table of blocks, tells main text from the
rest.

Null and empty pages have no text, an empty table gives no rows, and repeated
rows give repeated results.  Broken markup is read as browsers do: unclosed
elements end with their parent or before the next of their kind.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import corpus_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea button canvas".split())
FURNITURE_TAGS = frozenset("nav aside footer dialog menu".split())
# Elements that may stand in the head; any other ends it.
HEAD_TAGS = frozenset("title meta link style script noscript base template".split())
# Elements for running text.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary".split())
# What the start of an element ends, and where the search for that stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
# Words of class names, ids and roles.  The first mark what never belongs to an
# article, in any name that they are part of.
FOREIGN_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertisements adsbygoogle comment comments commenter consent cookie cookies "
    "disqus newsletter popup promo related replies reply respond sponsor sponsored subscribe subscription".split()
)
# These mark page furniture if all other words of a name only say where or how it stands.
FURNITURE_NAMES = FOREIGN_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs complementary contentinfo dialog footer form header login masthead menu modal nav "
    "navbar navigation notice search share sharing sidebar signup social toolbar widget".split()
)
PLACE_NAMES = frozenset(
    "area bar bottom box button buttons container icons item left links list main page post right section site top widget wrapper".split())
# Words after which a name tells something about its element, as in "has-comments".
ABOUT_NAMES = frozenset("category closed count enabled has hide no off open tag with without".split())
MAIN_TAGS = frozenset(("article", "main"))


def names_furniture(names: str, foreign_only: bool = False) -> bool:
    """Whether one of the names, separated by spaces, is that of page furniture,
    or with ``foreign_only`` of something that no article contains as its own."""
    for name in names.lower().split():
        parts = set(re.findall(r"[a-z]+", name))
        if parts & ABOUT_NAMES:
            continue
        if parts & FOREIGN_NAMES:
            return True
        if not foreign_only and parts & FURNITURE_NAMES and parts <= FURNITURE_NAMES | PLACE_NAMES:
            return True
    return False


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    in_article: bool
    in_furniture: bool
    in_text_tag: bool
    # Number of the form around the block, 0 outside forms.
    form: int


class Element(NamedTuple):
    tag: str = ""
    article: bool = False
    furniture: bool = False
    # Inside something that no article has as its own, such as comments.
    foreign: bool = False
    hidden: bool = False
    link: bool = False
    form: int = 0


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in ``blocks``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open = [Element()]
        self.counts: dict[str, int] = {}
        self.forms = 0
        # Forms that hold an article are only a frame around the page.
        self.frames: set[int] = set()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            at = self.open[-1]
            tag = next((e.tag for e in reversed(self.open) if e.tag not in INLINE), "")
            self.blocks.append(Block(" ".join(words), len(words), min(self.linked, len(words)), at.article,
                                     at.furniture or at.foreign, tag in TEXT_TAGS, at.form))
        self.parts, self.linked = [], 0

    def end_implied(self, tag: str) -> None:
        """End what the start of ``tag`` ends without an end tag."""
        if self.counts.get("head") and tag not in HEAD_TAGS:
            self.handle_endtag("head")
        ended, limits = ENDS.get(tag, ((), ()))
        if any(self.counts.get(t) for t in ended):
            for element in reversed(self.open):
                if element.tag in limits:
                    break
                if element.tag in ended:
                    self.handle_endtag(element.tag)
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_implied(tag)
        if tag not in INLINE:
            self.end_block()
            if self.counts.get("p"):
                self.handle_endtag("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, article, furniture, foreign, hidden, link, form = self.open[-1]
        values = {k: v or "" for k, v in attrs}
        names = " ".join(values.get(k, "") for k in ("class", "id", "role"))
        marked = tag in FURNITURE_TAGS or (tag == "header" and not article)
        if tag in MAIN_TAGS and not article:
            # Names around the main element do not make it furniture, unless
            # they say that it is a comment, an advert or the like.
            furniture = any(self.counts.get(t) for t in (*FURNITURE_TAGS, "header"))
            if not foreign:
                self.frames.add(form)
        elif tag not in ("html", "body", "main"):
            marked = marked or names_furniture(names)
        foreign = foreign or (tag not in ("html", "body") and names_furniture(names, foreign_only=True))
        if tag == "form":
            self.forms += 1
            form = self.forms
        article = article or tag in MAIN_TAGS or "main" in values.get("role", "")
        hidden = hidden or tag in HIDDEN or "hidden" in values or "display:none" in values.get("style", "").replace(" ", "")
        if tag not in INLINE or marked or hidden or foreign or tag == "a":
            self.open.append(Element(tag, article, furniture or marked, foreign, hidden, link or tag == "a", form))
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.counts.get(tag):
            while True:
                closed = self.open.pop().tag
                self.counts[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(data.split())


def blocks_of(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    # A form is furniture, unless it is the frame of the page: one that holds an
    # article or most of the words.
    words = Counter()
    for block in parser.blocks:
        words[block.form] += block.words
    frames = parser.frames | {form for form, n in words.items() if 2 * n > words.total()} | {0}
    return [b if b.form in frames else b._replace(in_furniture=True) for b in parser.blocks]


FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "article", "furniture", "text_tag")


def features_of(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block; a missing neighbour has no words."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    places = np.array([(b.in_article, b.in_furniture, b.in_text_tag) for b in blocks], dtype=float).reshape(-1, 3)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], places])


# Labelled blocks: the values of FEATURES, then 1 for main text.  They describe
# typical pages: articles with short and long paragraphs and linked lines, pages
# without an article element, menus, footers, notices, adverts and comments.
LABELLED_BLOCKS = np.array([
    (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0, 1), (4, 0.0, 9, 0.0, 0, 0.0, 1, 0, 0, 1), (6, 0.2, 30, 0.1, 2, 0.0, 1, 0, 0, 1),
    (3, 0.0, 1, 1.0, 1, 1.0, 1, 0, 0, 1), (8, 0.0, 5, 0.0, 3, 0.5, 1, 0, 0, 1),
    (9, 0.0, 6, 1.0, 60, 0.0, 1, 0, 1, 1), (60, 0.0, 9, 0.0, 45, 0.1, 1, 0, 1, 1), (2, 0.0, 80, 0.0, 40, 0.0, 1, 0, 1, 1),
    (1, 0.0, 2, 0.0, 120, 0.0, 1, 0, 0, 1), (45, 0.4, 60, 0.0, 3, 0.0, 1, 0, 1, 1), (4, 1.0, 50, 0.0, 70, 0.1, 1, 0, 1, 1),
    (3, 0.0, 30, 0.0, 8, 0.5, 1, 0, 1, 1), (150, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0, 1), (12, 0.5, 3, 1.0, 5, 1.0, 1, 0, 1, 1),
    (40, 0.0, 12, 0.0, 35, 0.0, 0, 0, 0, 1), (25, 0.1, 40, 0.0, 50, 0.0, 0, 0, 0, 1), (18, 0.0, 30, 0.1, 2, 1.0, 0, 0, 0, 1),
    (90, 0.05, 1, 1.0, 4, 0.0, 0, 0, 0, 1), (14, 0.0, 0, 0.0, 55, 0.0, 0, 0, 0, 1), (6, 0.0, 45, 0.0, 60, 0.0, 0, 0, 0, 1),
    (5, 0.0, 2, 1.0, 70, 0.0, 0, 0, 0, 1), (7, 0.0, 80, 0.0, 30, 0.2, 0, 0, 0, 1), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 1, 0),
    (3, 1.0, 1, 1.0, 10, 0.0, 0, 1, 0, 0), (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 1, 0), (30, 0.0, 2, 1.0, 40, 0.0, 0, 1, 0, 0),
    (55, 0.0, 60, 0.0, 45, 0.0, 1, 1, 1, 0), (8, 0.2, 90, 0.0, 0, 0.0, 0, 1, 0, 0), (120, 0.0, 30, 0.0, 80, 0.0, 0, 1, 1, 0),
    (4, 0.0, 50, 0.0, 70, 0.0, 1, 1, 1, 0), (2, 0.0, 40, 0.0, 60, 0.0, 1, 1, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0),
    (2, 1.0, 1, 1.0, 40, 0.0, 0, 0, 0, 0), (6, 0.9, 3, 1.0, 2, 1.0, 0, 0, 0, 0), (15, 0.8, 10, 0.9, 12, 0.8, 0, 0, 0, 0),
    (3, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0, 0), (5, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0, 0), (4, 0.5, 6, 0.0, 3, 0.5, 0, 0, 0, 0),
    (20, 0.7, 30, 0.0, 5, 1.0, 0, 0, 0, 0), (12, 0.1, 0, 0.0, 9, 0.0, 0, 0, 1, 1), (9, 0.0, 12, 0.1, 0, 0.0, 0, 0, 1, 1),
    (3, 0.0, 0, 0.0, 6, 0.0, 0, 0, 1, 1), (6, 0.0, 3, 0.0, 0, 0.0, 0, 0, 1, 1), (4, 0.0, 1, 1.0, 7, 0.0, 0, 0, 1, 1),
    (2, 0.0, 40, 0.0, 3, 0.5, 0, 0, 1, 1), (30, 0.3, 1, 1.0, 2, 1.0, 0, 0, 1, 1), (8, 0.5, 50, 0.0, 40, 0.0, 0, 0, 1, 1),
    (5, 0.0, 60, 0.1, 1, 1.0, 0, 0, 1, 1), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 1, 0), (2, 1.0, 0, 0.0, 3, 1.0, 0, 0, 1, 0),
    (4, 1.0, 60, 0.0, 2, 1.0, 0, 0, 1, 0), (6, 0.8, 9, 0.0, 5, 0.9, 0, 0, 1, 0), (20, 0.9, 30, 0.0, 25, 0.0, 0, 0, 1, 0),
])


def train_tree(rows: np.ndarray, max_depth: int = 8) -> float | tuple:
    """A decision tree: the share of main text at a leaf, else ``(feature,
    threshold, tree up to it, tree above it)``, split by least Gini impurity."""
    labels = rows[:, -1]
    if max_depth == 0 or labels.min() == labels.max():
        return float(labels.mean())

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    splits = []
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            splits.append((impurity(labels[low]) + impurity(labels[~low]), -feature, cut))
    if not splits:
        return float(labels.mean())
    _, feature, cut = min(splits)
    low = rows[:, -feature] <= cut
    return -feature, float(cut), train_tree(rows[low], max_depth - 1), train_tree(rows[~low], max_depth - 1)


def main_text(html: str | None, tree: float | tuple) -> str:
    """The main text of a page, one line per block."""
    blocks, kept = blocks_of(html), []
    for block, row in zip(blocks, features_of(blocks).tolist()):
        node = tree
        while isinstance(node, tuple):
            feature, cut, low, high = node
            node = low if row[feature] <= cut else high
        if node >= 0.5:
            kept.append(block.text)
    return "\n".join(kept)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its main text and the length of it."""
    tree = train_tree(LABELLED_BLOCKS)

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, tree) for html in pages], dtype=object)

    pages = corpus_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
