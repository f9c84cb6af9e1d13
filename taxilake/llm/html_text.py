"""Extracts the main text of web pages by rules over their text blocks.

A page is cut into blocks at block-level tags.  In a first pass each block is
judged on its own: by the density of stop words, its length, the share of its
text inside links, and the kind of element that holds it.  Blocks too short
for that stay open; in a second pass they take the label of their nearest
decided neighbours.  Pages in languages without known stop words are judged by
length and links only.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from heapq import heappop, heappush
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that
the their they this to was we were which will with you
aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für ich im ist mit
nach nicht noch oder sein sich sie sind so über um und von vor war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et il je la le les leur mais ne nous ou par pas plus
pour qu que qui sa se ses son sont sur un une vous
al como con del el ella ellos era esta este fue ha hay las lo los más mi muy no para pero por sin
sobre su sus también te tiene una uno y ya
""".split())

#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head title script style noscript template svg math iframe object select textarea "
                   "button canvas audio video".split())
#: Elements that may stand in a head; any other ends it.
HEAD_CONTENT = frozenset("title base link meta style script noscript template".split())
#: Elements around the article: menus and page furniture.
FURNITURE = frozenset("nav aside footer menu dialog".split())
ARTICLE = frozenset("article main".split())
SECTIONS = HIDDEN | FURNITURE | ARTICLE | frozenset(
    "html body div section header form ul ol dl table tbody tr td th figure fieldset details".split())
BLOCKS = SECTIONS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote hr address caption "
                              "figcaption summary legend thead tfoot center".split())
TAG = re.compile("<[A-Za-z/!?]")
VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
#: Words in class, id and role attributes of elements that are not the article.
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer"
    r"|masthead|contentinfo|complementary|cookies?|consent|gdpr|notices?|popup|modal|newsletter"
    r"|subscribe|subscription|share|sharing|social|related|recommended|comments?|commentlist|replies"
    r"|disqus|widget|search|login|signup|pagination|pager)(?:$|[\s_-])", re.I)


@dataclass
class Block:
    text: str
    link_chars: int
    furniture: bool
    article: int  # number of the innermost article element, 0 outside
    mark: int  # innermost enclosing form or element named like furniture, 0 outside
    listing: bool

    def is_long(self) -> bool:
        """Whether it is as long as a paragraph, in any script, and has few links."""
        return len(self.text.encode()) >= 160 and 5 * self.link_chars <= len(self.text)


class PageBlocks(HTMLParser):
    """The text blocks of a page, in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
        self.depths: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked, self.in_link, self.articles, self.marked = 0, False, 0, False
        self.marks, self.listing = [0], False  # the mark around each mark

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` up to its end, as browsers do, whatever it holds."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_CONTENT:
            self.close_section()
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        values = dict(attrs)
        marks = " ".join(values.get(name) or "" for name in ("class", "id", "role"))
        named = bool(marks and NOT_ARTICLE.search(marks))
        if tag not in SECTIONS:
            self.marked = named or "hidden" in values
            self.listing = tag == "pre"
        else:
            _, hidden, furniture, article, within = self.open[-1]
            if tag in ARTICLE and not article:
                self.articles += 1
                article = self.articles
            furniture |= tag in FURNITURE or tag == "header" and not article
            if tag not in ("html", "body"):
                furniture |= "hidden" in values
                if named or tag == "form":
                    self.marks.append(within)
                    within = len(self.marks) - 1
            self.depths[tag] += 1
            self.open.append((tag, hidden or tag in HIDDEN, furniture, article, within))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in BLOCKS:
            return
        self.end_block()
        if self.depths[tag]:
            while self.close_section() != tag:
                pass

    def close_section(self) -> str:
        tag = self.open.pop()[0]
        self.depths[tag] -= 1
        return tag

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_section()
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                _, _, furniture, article, mark = self.open[-1]
                self.blocks.append(Block(text, self.linked, furniture or self.marked, article, mark, self.listing))
            self.parts = []
        self.linked, self.marked, self.listing = 0, False, False


def settle_marks(blocks: list[Block], around: list[int]) -> None:
    """Make blocks in marked elements furniture, unless the element holds the article.

    It does if no paragraph and little text stands outside the marked elements;
    then the marks further inside are judged in the same way.  ``around`` has
    the mark around each mark, 0 for none.
    """
    own, paragraphs = [0] * len(around), [False] * len(around)
    for block in blocks:
        if not block.furniture:
            own[block.mark] += len(block.text) - block.link_chars
            paragraphs[block.mark] |= block.is_long()
    whole, inside = list(own), [[] for _ in around]
    for mark in range(len(around) - 1, 0, -1):
        whole[around[mark]] += whole[mark]
        inside[around[mark]].append(mark)
    lifted, free, paragraph, outermost = {0}, own[0], paragraphs[0], []
    for mark in inside[0]:
        heappush(outermost, (-whole[mark], mark))
    while outermost and not paragraph and -outermost[0][0] > 4 * free:
        mark = heappop(outermost)[1]
        lifted.add(mark)
        free, paragraph = free + own[mark], paragraphs[mark]
        for further in inside[mark]:
            heappush(outermost, (-whole[further], further))
    for block in blocks:
        block.furniture |= block.mark not in lifted


def stop_words(text: str) -> tuple[int, int]:
    """How many stop words and words the text has."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def judged_alone(block: Block, stops: int, words: int, known: bool) -> bool | None:
    """First pass: true for text, false for furniture, None while open.

    ``known`` tells whether the page's language has known stop words.
    """
    if block.furniture:
        return False
    if not block.article and 2 * block.link_chars > len(block.text):
        return False
    if len(block.text) >= 80 and 5 * stops >= words or block.is_long() and (block.listing or not known):
        return True
    if not known:
        return None
    return False if len(block.text) >= 300 and not stops and not block.article else None


def main_text(html: str | None) -> str:
    """The page's article, one line a block; empty if it has none."""
    page, html = PageBlocks(), html or ""
    # A tag that the page's end cuts off is no text, and looking for its end again and again takes long.
    if cut := TAG.search(html, html.rfind(">") + 1):
        html = html[:cut.start()]
    page.feed(html)
    page.close()
    page.end_block()
    settle_marks(page.blocks, page.marks)
    counts = [stop_words(block.text) for block in page.blocks]
    own = [count for block, count in zip(page.blocks, counts) if not block.furniture]
    known = 20 * sum(stops for stops, _ in own) >= sum(words for _, words in own)
    labels = [judged_alone(block, *count, known) for block, count in zip(page.blocks, counts)]
    # Where most of the found text lies in articles, what is outside them is not the page's text.
    inside = sum(len(b.text) for b, good in zip(page.blocks, labels) if good is not False and b.article)
    outside = sum(len(b.text) for b, good in zip(page.blocks, labels) if good and not b.article)
    if inside and inside >= outside:
        labels = [good if b.article else False for b, good in zip(page.blocks, labels)]
    return "\n".join(b.text for b, good in zip(page.blocks, with_neighbours(page.blocks, labels)) if good)


def with_neighbours(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the label of the nearest decided block.

    Only text and plain blocks of the same article (or all outside any) count
    as neighbours; between equally near ones text wins.  Without any decided
    neighbour an open block is text.
    """
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            if labels[i] is not None:
                if not blocks[i].furniture:
                    last[blocks[i].article] = (i, labels[i])
            elif blocks[i].article in last:
                at, label = last[blocks[i].article]
                nearest[i].append((abs(at - i), not label))
    return [label if label is not None else not min(near, default=(0, False))[1]
            for label, near in zip(labels, nearest)]


@F.arrow_udf(StringType())
def _main_texts(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, and ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed.  Nothing else is changed and
    no length is capped.  Null, empty and text-free pages give an empty text.
    Other columns stay as they are; existing columns of the two names are
    replaced.
    """
    return pages.withColumn("text", _main_texts("html")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
