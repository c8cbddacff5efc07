"""Main text of web pages by two passes over their blocks.

The first pass decides the clear cases.  Blocks in menus, footers, adverts and
the like, and blocks made of links, are boilerplate; long blocks with enough
function words are text, and so is any long block of an article element.  Function
words are known for some languages only; on a page that hardly uses them, length
and links decide.  Short blocks say too little about themselves: in the second pass
they take the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from heapq import heappop, heappush
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.llm.texts import text_slices

LONG_BLOCK = 70  # characters
MOST_LINKED = 0.4  # share of the characters inside links
LEAST_STOP_WORDS = 0.2
KNOWN_LANGUAGE = 1 / 3  # share of the words in blocks with enough stop words from which these tell text from the rest

BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = set("""area base br col embed hr img input link meta param source track wbr""".split())
SKIPPED_TAGS = set("""aside button canvas dialog footer form head iframe menu nav noscript object script
    select style svg template textarea title video audio""".split())
CONTENT_TAGS = {"article", "main"}
SKIPPED_ROLES = set("""alert alertdialog banner complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split())
# Classes and ids that mark what is hardly part of the article, alone or joined with
# each other and with words for places and shapes, as in ``cookie-notice`` or ``site-footer``.
SKIPPED_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disclaimer disqus footer gdpr masthead menu menus modal nav
    navbar navigation newsletter notice notices notification outbrain pager pagination popup promo promos
    related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription taboola toolbar widget widgets""".split())
PLACE_NAMES = set("""area bar block bottom box button buttons container content global inner left link links
    list main outer page panel post posts primary right section site top wrap wrapper""".split())
# Those that hold long texts of their own.
OTHER_TEXTS = set("""ad ads advert adverts advertisement advertising comment comments consent cookie cookies
    disclaimer disqus gdpr outbrain related replies reply respond sponsor sponsored taboola""".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set("""a an and are as at be but by for from had has have he her his i in is it its not of on
    or she that the their they this to was we were what which who will with you
    als am auch auf aus bei das dem den der des die durch ein eine einen einer es für hat ich im ist mit
    nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils la le les leur lui mais ne nous on ou par pas
    plus pour qu que qui sa se ses son sont sur un une vous
    al como con cuando del el ella ellos era esta este fue ha hay la las lo los más me mi muy no nos o
    para pero por porque se ser si sin sobre son su sus también tiene todo una uno y ya""".split())
WORD = re.compile(r"\w+")
# Scripts that write a word with one or two characters.
DENSE = re.compile("[\u0e00-\u0eff\u2e80-\ud7ff\uf900-\ufaff]")


@dataclass
class Element:
    tag: str
    skipped: bool
    content: bool
    mark: int = 0


@dataclass
class Mark:
    """An element whose name speaks against it; the first one is the whole page."""
    above: int
    other_text: bool


@dataclass
class PageBlock:
    content: bool
    mark: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    words: int = 0
    stop_words: int = 0

    def finish(self) -> None:
        """Put the text together and count its words, if it is long."""
        self.text = " ".join("".join(self.parts).split())
        if self.is_long():
            words = WORD.findall(self.text.lower())
            self.words, self.stop_words = len(words), sum(w in STOP_WORDS for w in words)

    def is_long(self) -> bool:
        size = len(self.text)
        return size >= LONG_BLOCK or 3 * size >= LONG_BLOCK and size + 2 * len(DENSE.findall(self.text)) >= LONG_BLOCK

    def is_linked(self) -> bool:
        return self.linked > MOST_LINKED * len(self.text)


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.blocks: list[PageBlock] = []
        self.marks = [Mark(0, False)]
        # Blocks of the paragraph at hand: its own, and those of marked elements in it.
        self.current: dict[int, PageBlock] = {}
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.fresh = True
        self.breaks = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.fresh = True
            if tag != "hr":
                self._close("p", within=("div", "td", "li", "article", "section", "blockquote"))
        if tag in ("li", "dt", "dd", "td", "th", "tr"):
            self._close(tag, within=("ul", "ol", "dl", "table"))
        if tag == "br":
            self.breaks += 1
            self.handle_data(" ")
            self.fresh |= self.breaks > 1
            return
        if tag in VOID_TAGS:
            return
        above = self.open[-1] if self.open else Element("", False, False)
        content = above.content or tag in CONTENT_TAGS
        attrs, mark = dict(attrs), above.mark
        skipped = above.skipped or self._is_skipped(tag, attrs, above)
        words = set() if skipped or tag in ("html", "body") else self._marking_words(attrs)
        if words:
            self.marks.append(Mark(mark, not words.isdisjoint(OTHER_TEXTS)))
            mark = len(self.marks) - 1
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, skipped, content, mark))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    @staticmethod
    def _is_skipped(tag: str, attrs: dict, above: Element) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag in SKIPPED_TAGS or tag == "header" and not above.content:
            return True
        return "hidden" in attrs or attrs.get("aria-hidden") == "true" or attrs.get("role") in SKIPPED_ROLES

    @staticmethod
    def _marking_words(attrs: dict) -> set[str]:
        """Words of the classes and the id that speak against an element as whole names."""
        found = set()
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = {w.lower() for w in NAME_WORDS.findall(name)}
            if words <= SKIPPED_NAMES | PLACE_NAMES:
                found |= words & SKIPPED_NAMES
        return found

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.fresh = True
        self._close(tag)

    def _close(self, tag: str, within: tuple = ()) -> None:
        """Close the innermost element of this name and all in it, unless one of ``within`` lies between."""
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        if any(self.places[other] and self.places[other][-1] > place for other in within):
            return
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def handle_data(self, data):
        above = self.open[-1] if self.open else Element("", False, False)
        if above.skipped:
            return  # also a button or script inside a paragraph
        blank = not data.strip()
        if not blank:
            self.breaks = 0
        if self.fresh and not blank:
            self.current, self.fresh = {}, False
        block = None if self.fresh else self.current.get(above.mark)
        if block is None:
            if blank:
                return
            block = self.current[above.mark] = PageBlock(above.content, above.mark)
            self.blocks.append(block)
        block.parts.append(data)
        if self.places["a"]:
            block.linked += len(data.strip())


def has_stop_words(block: PageBlock) -> bool:
    return block.stop_words >= LEAST_STOP_WORDS * block.words


def first_label(block: PageBlock, has_content: bool, known_language: bool) -> bool | None:
    """Text, boilerplate, or undecided as the block is short."""
    if has_content and not block.content or block.is_linked():
        return False
    if not block.is_long():
        return None
    return has_content or not known_language or has_stop_words(block)


def in_known_language(blocks: list[PageBlock]) -> bool:
    """Whether much of a page's long texts has enough stop words.

    Related languages share some of them, but seldom enough.
    """
    texts = [b for b in blocks if not b.is_linked()]
    return sum(b.words for b in texts if has_stop_words(b)) >= KNOWN_LANGUAGE * sum(b.words for b in texts)


def without_marked(blocks: list[PageBlock], marks: list[Mark], known_language: bool) -> list[PageBlock]:
    """Blocks outside of marked elements, and those of marked ones that hold the article.

    That is where more running text lies in an element than outside of all marked
    ones.  Comments, adverts and the like can be longer than the article; they
    count as it only if there is no other.
    """
    own, total, has_content = [0] * len(marks), [0] * len(marks), [False] * len(marks)
    for block in blocks:
        if first_label(block, False, known_language) or block.content and not block.is_linked():
            own[block.mark] += len(block.text)
            has_content[block.mark] |= block.content
    below = [[] for _ in marks]
    for i in range(len(marks) - 1, -1, -1):
        total[i] += own[i]
        above = marks[i].above
        if i:
            below[above].append(i)
            if not marks[i].other_text:
                total[above] += total[i]
                has_content[above] |= has_content[i]
    alone = all(b.mark for b in blocks)
    kept, outside, waiting = {0}, own[0], []

    def wait_for(mark: int) -> None:
        for i in below[mark]:
            # The largest first; an article comes before its comments.
            heappush(waiting, (marks[i].other_text, 0 if marks[i].other_text else -total[i], i))

    wait_for(0)
    while waiting:
        other_text, _, i = heappop(waiting)
        if total[i] > outside and (not other_text or not outside and (alone or has_content[i])):
            kept.add(i)
            outside += own[i]
            wait_for(i)
    return [b for b in blocks if b.mark in kept]


def inherit_labels(labels: list[bool | None], default: bool) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one, text if both are as near."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [default] * len(labels)
    result, after = [], 0
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            near = decided[max(0, after - 1):after + 1]
            closest = min(abs(i - j) for j in near)
            label = any(labels[j] for j in near if abs(i - j) == closest)
        result.append(label)
    return result


def main_text(html: str) -> str:
    """The article of a page; blocks are parted by an empty line."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.finish()
    blocks = [b for b in parser.blocks if b.text]
    known_language = in_known_language(blocks)
    blocks = without_marked(blocks, parser.marks, known_language)
    has_content = any(b.content for b in blocks)
    # Neighbours count inside the article only, where there is one.
    inside = [b for b in blocks if b.content or not has_content]
    labels = [first_label(b, has_content, known_language) for b in inside]
    # A page of short blocks alone is a short text, without what is linked.
    labels = inherit_labels(labels, default=True) if has_content or any(labels) else [b is None for b in labels]
    return "\n\n".join(b.text for b, label in zip(inside, labels) if label)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    Takes ``page_id, url, html``; other columns are ignored.  A null or empty
    page has an empty text; repeated rows are treated alike.
    """
    fields = {f.name: f.dataType.simpleString() for f in pages.schema}

    def run(batches):
        for batch in batches:
            for rows, html in text_slices(batch):
                texts = pa.array([main_text(page) for page in html.to_pylist()], type=pa.string())
                yield pa.record_batch([rows.field("page_id"), rows.field("url"), texts],
                                      names=["page_id", "url", "text"])

    return pages.select(F.struct("page_id", "url").alias("row"), "html").mapInArrow(
        run, f"page_id {fields['page_id']}, url {fields['url']}, text string")
