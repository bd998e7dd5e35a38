"""The main text of web pages: the best-scoring run of words and tags.

A page is a row of tokens. Words score positive, tags negative, and one linear
scan finds the contiguous run with the highest sum: prose holds many words between
few tags, while menus and link lists are mostly tags. The scores are learned from
pages whose authors marked up their article. An end of the run that lies in such an
article moves to the article's own end, so its short lists and tables stay.

Elements that name themselves as something else (menus, page headers, footers,
sidebars, adverts, forms, notices, reader comments) take no part in a page's scan:
they neither add to a region nor split it, and are left out of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video".split())
ASIDE = frozenset("nav aside footer form menu dialog button select textarea".split())
ARTICLE = frozenset(("article", "main"))
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())

# Words of class and id attributes that tell what an element is.
COMMENTS = frozenset("comment comments disqus replies respond".split())
NOISE = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay newsletter subscribe signup sidebar widget share sharing social related "
    "recommended breadcrumb breadcrumbs menu nav navbar navigation header masthead footer pagination pager login "
    "search toolbar".split())
# With one of these words, a noisy name speaks of something else, as in "has-sidebar".
ABOUT_OTHERS = frozenset("has no with without".split())
CONTENT = ABOUT_OTHERS | frozenset("article body content entry main post story text".split())

INLINE = frozenset("abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
PROSE = frozenset("blockquote br figcaption h1 h2 h3 h4 h5 h6 hr p pre".split())
LISTS = frozenset("dd dl dt li ol ul".split())
PARTS = ARTICLE | ASIDE | frozenset(("header", "body", "html"))
WITHIN_LINES = INLINE | {"a"}
# Where one of these begins, open elements of the named kinds end.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

# Kinds of tokens. All but the first two are tags. Tags of prose hardly count, so
# that a text keeps its shortest paragraph; all others are learned within bounds.
WORD, LINKED_WORD, PROSE_TAG, LIST_TAG, LINK_TAG, BOX_TAG, PART_TAG = range(7)
FIRST_SCORES = np.array([1000, 500, -1, -1000, -1000, -1000, -3000], np.int64)
LOWEST = np.array([1000, 0, -1, -3000, -3000, -3000, -9000], np.int64)
HIGHEST = np.array([1000, 1000, -1, -1, -1, -1, -1], np.int64)
KINDS = {tag: PROSE_TAG for tag in INLINE | PROSE} | {tag: LIST_TAG for tag in LISTS} | {
    tag: PART_TAG for tag in PARTS} | {"a": LINK_TAG}


class _Tokens(HTMLParser):
    """Splits a page into tokens; ``aside`` says whether elements that are no article text count."""

    def __init__(self, aside: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.aside = aside
        self.open: list[tuple[str, bool]] = []  # open elements, and whether each one is left out
        self.count: Counter[str] = Counter()
        self.left_out = 0
        self.kinds: list[int] = []
        self.sizes: list[int] = []
        self.texts: list[str] = []
        self.articles = 0
        self.article: list[int] = []  # which marked-up article each token belongs to; 0: none

    def _add(self, kind: int, size: int, text: str) -> None:
        self.kinds.append(kind)
        self.sizes.append(size)
        self.texts.append(text)
        self.article.append(self.articles if self.count["article"] + self.count["main"] else 0)

    def _tag(self, tag: str, left_out: int) -> None:
        if left_out:
            self._add(PROSE_TAG, 1, "" if tag in WITHIN_LINES else " ")
        elif not self.left_out:
            self._add(KINDS.get(tag, BOX_TAG), 1, "" if tag in WITHIN_LINES else " ")

    def _is_left_out(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in UNSEEN:
            return True
        if not self.aside or tag in ("html", "body", "main"):
            return False
        if tag in ASIDE or tag == "header" and not self.count["article"] + self.count["main"]:
            return True
        if not attributes:
            return False
        given = dict(attributes)
        names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{given.get('class') or ''} {given.get('id') or ''}").lower()
        names = set(re.findall(r"[a-z]+", names))
        if tag == "article":
            return bool(names & COMMENTS)
        if given.get("role") in ROLES or "hidden" in given:
            return True
        return bool(names & COMMENTS) or bool(names & NOISE) and not names & CONTENT

    def _close(self, tag: str) -> None:
        while True:
            name, left_out = self.open.pop()
            self.count[name] -= 1
            self.left_out -= left_out
            if name == tag:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.count["p"] and tag not in WITHIN_LINES and tag not in VOID:
            self._close("p")
        for name in ENDS.get(tag, ()):
            for above, _ in reversed(self.open if self.count[name] else ()):
                if above == name:
                    self._close(name)
                    break
                if KINDS.get(above, BOX_TAG) in (LIST_TAG, BOX_TAG, PART_TAG):
                    break
        left_out = tag not in VOID and self._is_left_out(tag, attributes)
        self._tag(tag, left_out)
        if tag not in VOID:
            self.articles += tag in ARTICLE and not self.count["article"] + self.count["main"]
            self.open.append((tag, left_out))
            self.count[tag] += 1
            self.left_out += left_out

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # outside SVG, HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        before = self.left_out
        if self.count[tag]:
            self._close(tag)
        self._tag(tag, before > self.left_out)

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self._add(LINKED_WORD if self.count["a"] else WORD, len(data.split()), data)


def _tokens(html: str, aside: bool) -> _Tokens:
    parser, last = _Tokens(aside), html.rfind("<")
    unfinished = last > html.rfind(">") and re.match("[a-zA-Z/!?]", html[last + 1 : last + 2])
    parser.feed(html[:last] if unfinished else html)
    parser.close()
    return parser


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """The range ``[start, end)`` with the highest sum; the longest of equally good ones, empty if none is positive."""
    total = np.append(0, np.cumsum(scores))
    lowest = np.minimum.accumulate(total)
    gain = total - lowest
    end = len(gain) - 1 - int(np.argmax(gain[::-1]))
    if gain[end] <= 0:
        return 0, 0
    return int(np.argmax(total == lowest[end])), end


def _marked_range(page: _Tokens) -> tuple[int, int]:
    """From the first to the last word of the marked-up article; empty without one."""
    words = [i for i, kind in enumerate(page.kinds) if kind <= LINKED_WORD and page.sizes[i] and page.article[i]]
    return (words[0], words[-1] + 1) if words else (0, 0)


def _counts(page: _Tokens, start: int, end: int) -> np.ndarray:
    return np.bincount(page.kinds[start:end], page.sizes[start:end], len(FIRST_SCORES))


def learn_scores(pages: list[str], epochs: int = 5) -> np.ndarray:
    """Scores of each kind of token, from pages that mark up one article each.

    A structured perceptron: where the best run of a page is not its article, the
    kinds that the run has too many of lose, and those that it lacks gain. Words
    outside the article count a quarter more meanwhile, which leaves a margin. Pages
    are read as if no element named its purpose, so that the scores also serve
    pages that name nothing. The result is the mean over the last epoch; without
    pages, the first scores stay.
    """
    read = [(page, *_marked_range(page)) for page in (_tokens(html, aside=False) for html in pages)]
    read = [(page, first, last) for page, first, last in read if last]
    scores, total = FIRST_SCORES.copy(), np.zeros(len(FIRST_SCORES))
    for epoch in range(epochs):
        for page, first, last in read:
            gains = scores[page.kinds] * page.sizes
            outside = np.r_[0:first, last : len(gains)]
            gains[outside] += np.maximum(gains[outside], 0) // 4
            start, end = best_run(gains)
            if (start, end) != (first, last):
                step = _counts(page, first, last) - _counts(page, start, end)
                step = np.round(100 * step / max(1, np.abs(step).max())).astype(np.int64)
                scores = np.clip(scores + step, LOWEST, HIGHEST)
            if epoch == epochs - 1:
                total += scores
    return np.round(total / len(read)).astype(np.int64) if read else scores


def marked_up_sample(pages: DataFrame, html: str, limit: int = 300, max_bytes: int = 30_000) -> list[str]:
    """At most ``limit`` different pages of up to ``max_bytes`` that mark up exactly one article, drawn by a hash of the page."""
    whole, drawn = F.col(html), F.xxhash64(html)
    marked = pages.where((F.octet_length(whole) <= max_bytes) & (F.regexp_count(whole, F.lit("(?i)<(article|main)\\b")) == 1))
    # Hashes are drawn first: whole pages would reach the driver from every partition.
    hashes = [row[0] for row in marked.select(drawn.alias("drawn")).distinct().orderBy("drawn").limit(limit).collect()]
    chosen = marked.where(drawn.isin(hashes)).groupBy(drawn.alias("drawn")).agg(F.min(whole).alias("page"))
    return [row["page"] for row in chosen.orderBy("drawn").collect()]


def extract_text(html: str | None, scores: np.ndarray) -> str:
    """The main text of one page: white space within a block made one space, blocks joined by one space."""
    if not html:
        return ""
    page = _tokens(html, aside=True)
    start, end = best_run(scores[page.kinds] * page.sizes) if page.kinds else (0, 0)
    while 0 < start < end and page.article[start] and page.article[start - 1] == page.article[start]:
        start -= 1
    while start < end < len(page.article) and page.article[end - 1] and page.article[end] == page.article[end - 1]:
        end += 1
    return " ".join("".join(page.texts[start:end]).split())


def main_text(html: Column, scores: np.ndarray) -> Column:
    """The main text of a column of pages; NULL, empty pages and pages without words give empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract_text(page, scores))

    return extract(html)
