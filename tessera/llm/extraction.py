"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Lines whose text lengths are summed, and the sum from which a stretch counts as prose.
WINDOW_LINES = 3
PROSE_CHARS = 80

# Elements that only format text inside a line; all others begin and end a line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article, and their roles.
_ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer head iframe input math menu nav noembed noframes "
    "noscript object script search select style svg template textarea title video".split())
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
# Forms, and words of class names and ids by which sites mark what is not the article: what
# stands around it, and what may be set into it. They only raise a doubt, since a form or a
# layout so named can also hold the whole page.
_FORMS = frozenset(("fieldset", "form"))
_NAMED = r"(?:^|[\s_-])(?:%s)(?:$|[\s_-])"
_COMMENT_NAMES = re.compile(_NAMED % "comments?|commentlist|disqus|replies|respond", re.I)
_AROUND_NAMES = re.compile(_NAMED % (
    "breadcrumbs?|footer|masthead|menu|nav|navbar|navigation|pagination|sidebar|site-header|toolbar"), re.I)
_INSET_NAMES = re.compile(_NAMED % (
    "ads?|adverts?|advertisement|banner|consent|cookies?|modal|newsletter|notice|popup|promo|related|share|sharing|"
    "social|sponsor(?:ed)?|subscribe|widget"), re.I)
# Names of a layout ("has-sidebar"), a state or a topic of the article ("category-social").
_OTHER_NAMES = re.compile(
    r"(?<!\S)(?:category|tag)-\S+|(?<![a-z])(?:has|no|with)[_-][a-z]+|comments?-(?:closed|off|on|open)(?!\S)", re.I)
_AROUND = frozenset("aside footer header nav".split())
_ARTICLE = frozenset(("article", "main"))
# Elements that are parts of a text and never hold a whole one.
_TEXT_PARTS = frozenset(
    "blockquote dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table tbody td tfoot th thead tr "
    "ul".split())
# Headings and paragraphs often have their own words as id, so it says nothing about them.
_HEADED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# An element of the first kind is closed by the start of one of the second.
_BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split())
_CLOSED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
              "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}}


@dataclass(slots=True)
class _Block:
    """An element that begins a line: what speaks for and against it, and how much prose it holds."""

    parent: int
    part: bool = False  # whether it is part of a text, like a paragraph
    article: bool = False  # whether it is an article or stands in one
    doubt: bool = False
    comments: bool = False  # whether it looks like reader comments on the text before it
    inset: bool = False  # whether it looks like an advert or a notice
    links_only: bool = False  # whether the doubt only holds if most of its text is links
    lines: int = 0
    chars: int = 0
    prose: int = 0
    holds_article: bool = False
    apart: bool = False
    main: bool = False  # whether it holds text that was kept, or stands in such a block


class _Lines(HTMLParser):
    """Strips markup: the lines of a page with their text and how much of it is not links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, whether it is set apart, block around it
        self.names: Counter[str] = Counter()  # of the open elements
        self.blocks = [_Block(0)]
        self.block = self.apart = self.links = self.articles = 0
        self.lines: list[tuple[str, int, int]] = []  # text, characters outside links, block; no text for a gap
        self.parts: list[str] = []
        self.prose = self.seen = 0
        self.article_ended = False

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, self.prose, self.block))
                self.seen += self.prose
            self.parts, self.prose = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag in _CLOSED_BY.get(self.open[-1][0], ()):
            self.leave(1)
        if tag not in _INLINE:
            self.end_line()
        elif tag in ("br", "img"):
            self.handle_data(" ")
        if tag in _VOID:
            return
        apart = tag in _ASIDE or tag == "header" and not self.articles
        around = apart and tag in _AROUND
        doubt, comments, inset, links_only = tag in _FORMS, False, False, False
        if attrs and not apart and tag not in ("html", "body"):
            named = {name: value or "" for name, value in attrs}
            apart = "hidden" in named or named.get("role", "").lower() in _ASIDE_ROLES
            kind, name = (_OTHER_NAMES.sub("", named.get(a, "")) if tag not in _INLINE else "" for a in ("class", "id"))
            names = kind if tag in _HEADED else f"{kind} {name}"
            comments = bool(_COMMENT_NAMES.search(names))
            if tag not in _ARTICLE:
                around = bool(_AROUND_NAMES.search(names))
                inset = bool(_INSET_NAMES.search(names))
            around = around or comments
            # In an article the id of a section or a list may come from its heading.
            links_only = bool(self.articles) and not (doubt or comments or _AROUND_NAMES.search(kind) or _INSET_NAMES.search(kind))
            doubt = doubt or around or inset
        self.open.append((tag, apart, self.block))
        self.names[tag] += 1
        if tag not in _INLINE and not self.apart and not apart:
            follows = self.article_ended or self.seen >= PROSE_CHARS
            self.blocks.append(_Block(self.block, tag in _TEXT_PARTS, tag in _ARTICLE, doubt, comments and follows, inset, links_only))
            self.block = len(self.blocks) - 1
        if around and not self.apart and not self.articles:
            # What stands around an article separates the text before and after it.
            self.lines.append(("", 0, 0 if apart else self.block))
        if tag in _ARTICLE and not self.apart and not apart and not self.articles:
            self.lines.append(("", 0, 0))
        self.apart += apart
        self.links += tag == "a"
        self.articles += tag in _ARTICLE and not self.apart

    def finish(self) -> None:
        """Take in what follows the last complete tag."""
        super().close()
        self.end_line()

    def leave(self, n: int) -> None:
        """Close the ``n`` innermost elements."""
        for _ in range(n):
            tag, apart, around = self.open.pop()
            self.names[tag] -= 1
            if tag not in _INLINE:
                self.end_line()
            if tag in _ARTICLE and not self.apart:
                self.articles -= 1
                self.article_ended = True
                if not self.articles:
                    self.lines.append(("", 0, 0))
            self.block = around
            self.links -= tag == "a"
            self.apart -= apart

    def handle_endtag(self, tag: str) -> None:
        if not self.names[tag]:
            return
        for n, (name, _, _) in enumerate(reversed(self.open), 1):
            if name == tag:
                self.leave(n)
                return
            if tag in _INLINE and name not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.apart:
            self.parts.append(data)
            if not self.links:
                self.prose += len(data.strip())


    def settled(self) -> list[tuple[str, int, int]]:
        """The lines without those of doubtful blocks; in an article, links count as text.

        A block is not set apart, whatever its name, if it holds most of the page's prose, or
        an article and no less prose than the articles outside such blocks. Only comments that
        follow a text, and an advert or notice of a line or two beside a marked article, may be
        longer than the text.
        """
        blocks = self.blocks
        for text, prose, block in self.lines:
            blocks[block].prose += prose
            blocks[block].chars += len(text)
            blocks[block].lines += text != ""
        for block in reversed(blocks[1:]):
            around = blocks[block.parent]
            block.holds_article |= block.article
            around.prose += block.prose
            around.chars += block.chars
            block.doubt &= not block.links_only or 2 * block.prose < block.chars
            around.lines += block.lines
            around.holds_article |= block.holds_article
        doubted = [False]
        for block in blocks[1:]:
            block.article |= blocks[block.parent].article
            doubted.append(block.doubt or doubted[block.parent])
        marked = sum(prose for _, prose, block in self.lines if blocks[block].article and not doubted[block])
        for block in blocks[1:]:
            small = block.inset and marked and block.lines < WINDOW_LINES
            main = 2 * block.prose > blocks[0].prose and not small or block.holds_article and block.prose >= marked
            block.apart = blocks[block.parent].apart or block.doubt and (block.comments or not main)
        lines: list[tuple[str, int, int]] = []
        for text, prose, block in self.lines:
            if text and not blocks[block].apart:
                lines.append((text, len(text) if blocks[block].article else prose, block))
            elif not text and (not block or blocks[block].apart) and lines and lines[-1][0]:
                lines += [("", 0, 0)] * WINDOW_LINES
        return lines

    def container(self, lines: list[tuple[str, int, int]]) -> _Block:
        """The block around the text that has these lines; its long lines tell, if there are any."""
        found = [block for _, prose, block in lines if prose >= PROSE_CHARS] or [block for text, _, block in lines if text]
        # Blocks are numbered in the order of the page, so the first and the last speak for all.
        low, high = min(found), max(found)
        while low != high:
            low, high = sorted((low, self.blocks[high].parent))
        while low and (self.blocks[low].part or self.blocks[low].lines == 1):
            low = self.blocks[low].parent
        return self.blocks[low]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line.

    Markup is stripped and every block element gives a line. Menus, headers, footers,
    sidebars, forms, scripts, adverts, notices and reader comments, told by their elements,
    roles or names, give none; a form or a name does not count where the article or most of
    the page's prose stands in it, nor an id inside an article unless most of the text is links. Text lengths without links are summed over sliding windows
    of lines. Text begins where the sum surges above zero and ends where it dives back to
    zero. Such a stretch is kept if its highest sum is that of prose, or the highest on the
    page, so short articles are found as well. Other stretches in the element around a kept one
    belong to the same text, such as a last line after an inserted sidebar. Where the page marks an article, a stretch
    begins and ends with it, links in it count as text, and it is kept however short it is.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.finish()
    lines = parser.settled()
    sums = [sum(n for _, n, _ in lines[i:i + WINDOW_LINES]) for i in range(len(lines))]
    marked = [parser.blocks[block].article for _, _, block in lines]
    needed = PROSE_CHARS if any(marked) else min(PROSE_CHARS, max(sums, default=0))
    kept: set[int] = set()
    others: list[int] = []
    start = 0
    while start < len(lines):
        surge = next((i for i in range(start, len(lines)) if lines[i][1]), len(lines))
        dive = next((i for i in range(surge, len(lines)) if not sums[i]), len(lines))
        if surge < dive and (marked[surge] or max(sums[surge:dive]) >= needed):
            kept.update(range(surge, dive))
            if not marked[surge]:
                parser.container(lines[surge:dive]).main = True
        else:
            others += range(surge, dive)
        start = max(dive, surge + 1)
    for block in parser.blocks[1:]:
        block.main |= parser.blocks[block.parent].main
    kept.update(i for i in others if parser.blocks[lines[i][2]].main)
    return "\n\n".join(text for i, (text, _, _) in enumerate(lines) if text and i in kept)


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add ``text``, the main text of each page; an empty text where there is none.

    The whole page is read, however long. A null page has an empty text. An existing column
    called ``name`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return pages.withColumn(name, extract(F.col(html)))
