"""The main text of web pages, by block rules in two passes.

A page falls into blocks at its block-level elements. Markup that names its
purpose (menus, forms, adverts, comments and the like) is left out at once.
The first pass looks at each remaining block: many links make it
boilerplate, and length or a good share of stop words makes it text. Short
blocks that show neither stay open, and the second pass gives them the label
of the nearest decided block; between two equally near ones they are text.

A page that marks its article keeps to it: blocks outside are boilerplate,
and the article's borders count as text when its open blocks look for a
neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINK_SHARE = 0.5  # characters in links from which a block is boilerplate
STOP_SHARE = 0.1  # stop words from which a block is text
LONG_WORDS = 15

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be but by for from has have he i in is it not of on or she that the they this to was we were with you "
    "auch auf aus bei das dem den der des die ein eine er es für ich ist im mit nicht sich sie sind und von war wie zu zum "
    "au aux ce cette dans du elle en est et il ils la le les mais ne nous ou par pas pour que qui sur un une vous "
    "al como con del el ella es esta la las lo los más no o para pero por se sin su sus una y".split()
)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACED = frozenset("br td th".split())  # white space in a block
UNSEEN = frozenset("audio button canvas datalist head iframe math noscript object option script select style svg template textarea title video".split())
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
# Words in class names, ids and roles that tell what an element is for.
PURPOSES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ENDS_PARAGRAPH = BLOCKS - {"body", "html"}

_TAG_START = re.compile("<[a-zA-Z/!?]")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A block's text, its characters in links, the article it stands in (0: none) and whether it is a heading."""

    text: str
    linked: int
    article: int
    heading: bool


def _has_other_purpose(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """True for elements that never hold main text."""
    if tag in BOILERPLATE:
        return True
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name in ("class", "id", "role") and value and tag not in ("html", "body", "main"):
            for word in value.split():
                parts = {p.lower() for p in _NAME.findall(word)}
                # "with-sidebar" and "no-ads" describe an element's surroundings.
                if parts & PURPOSES and not parts & {"with", "has", "no", "without"}:
                    return True
    return False


class _Reader(HTMLParser):
    """Collects the blocks of one page. Unclosed elements end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool]] = []  # elements, and whether each starts a left-out part
        self.names: Counter[str] = Counter()
        self.left_out = 0
        self.articles = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inside = self.names["article"] + self.names["main"] > 0
            heading = any(self.names[f"h{k}"] for k in range(1, 7))
            self.blocks.append(Block(text, self.linked, self.articles if inside else 0, heading))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            if tag in ENDS_PARAGRAPH and self.names["p"]:
                self.close_to("p")
        elif tag in SPACED:
            self.parts.append(" ")
        elif tag == "a" and self.names["a"]:
            self.close_to("a")
        if tag in VOID:
            return
        if tag in ("article", "main") and not self.names["article"] + self.names["main"]:
            self.articles += 1
        # The header of an article holds its title.
        header = tag == "header" and not self.names["article"] + self.names["main"]
        out = tag in UNSEEN or header or _has_other_purpose(tag, attributes)
        self.open.append((tag, out))
        self.names[tag] += 1
        self.left_out += out

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # a slash closes only void elements in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.names[tag]:
            self.close_to(tag)

    def close_to(self, tag: str) -> None:
        while True:
            name, out = self.open.pop()
            self.names[name] -= 1
            self.left_out -= out
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.parts.append(data)
            if self.names["a"]:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """All blocks of a page that may hold main text, in page order."""
    reader = _Reader()
    # What never ends would be searched for its end again and again: a comment
    # hides nothing then, and a tag cut off at the end of the page is dropped.
    closed = html.rfind("-->") + 1
    html = html[:closed] + html[closed:].replace("<!--", "")
    end = html.rfind(">") + 1
    reader.feed(html[:end] + _TAG_START.split(html[end:], maxsplit=1)[0])
    reader.close()
    reader.end_block()
    return reader.blocks


def judge(block: Block) -> bool | None:
    """True for main text, False for boilerplate, None for a block too short to tell."""
    if block.linked > LINK_SHARE * len(block.text) and not block.heading:
        return False
    words = re.findall(r"\w+", block.text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    if len(words) >= LONG_WORDS:
        return True if block.article or stops >= STOP_SHARE * len(words) else None
    return True if block.article and stops >= STOP_SHARE * len(words) > 0 else None


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line; empty if it has none."""
    blocks = page_blocks(html or "")
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    labels = [judge(b) for b in blocks]
    kept = labels.copy()
    # For each open block, the distance to the last decided one before it and to the next one after it.
    near: list[tuple[int, bool] | None] = [None] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last, step, article = None, 0, 0
        for k in order:
            if blocks[k].article != article:
                last, step, article = True, 0, blocks[k].article
            step += 1
            if labels[k] is not None:
                last, step = labels[k], 0
            elif last is not None and (near[k] is None or (step, not last) < (near[k][0], not near[k][1])):
                near[k] = (step, last)
    for k, label in enumerate(labels):
        if label is None:
            # Without any decided block, long ones are text.
            kept[k] = near[k][1] if near[k] else len(blocks[k].text.split()) >= LONG_WORDS
    return "\n".join([b.text for b, good in zip(blocks, kept, strict=True) if good])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, instead of ``html_col``.

    Every row has a text: NULL and empty pages, and those without main text,
    have an empty one. White space in a block becomes one space. Pages are
    read whole and each by itself, so repeated rows get equal texts. An own
    column ``text`` is replaced; all others stay.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    narrow = pages.select(*kept, F.col(html_col).alias("__html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, "text"])

    return narrow.mapInArrow(run, T.StructType([*narrow.schema.fields[:-1], T.StructField("text", T.StringType())]))
