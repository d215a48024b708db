"""Extract the main text of web pages by the ratios of their tag paths.

A page is read into blocks of text (paragraphs, headings, list items, cells), each
with the path of tags from the root. All blocks of one path share a ratio: how much
text and punctuation such a block has on average. Smoothed over the page, the ratio is high
where an article runs and low in lists of links, captions of menus and the
like. The element that holds the blocks above a threshold is the article, and
its blocks are the text. Elements that say by name or class that they are
something else (navigation, adverts, comments) take no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？؟،।]")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = set("script style textarea title iframe xmp noembed noframes".split())
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: What an opening tag closes, and the elements that this doesn't reach beyond.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
#: Elements that hold no article text.
ASIDE = set("head nav footer aside form script style noscript template svg canvas object audio video button select dialog menu".split()) | RAW
#: Words in the class, id or role of such elements.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification paywall popup promo promotion "
    "recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_REMARKS = {"comment", "comments", "disqus", "respond"}
#: Words that turn such a name into one of the layout, as in `with-sidebar`.
_LAYOUT = {"with", "has", "no", "without"}
#: Share of the selected text that an element holds if the article is in it.
MOST = 0.8


@dataclass
class _Element:
    name: str
    path: str
    parent: _Element | None = None
    aside: bool = False
    named_aside: bool = False  # for its class only; an article within still counts
    masthead: bool = False
    article: bool = False
    wrote: bool = False  # an article that has had a paragraph
    weight: int = 0


@dataclass
class _Block:
    within: _Element
    text: str
    linked: bool


@dataclass
class _Page:
    """Blocks of a page, built tag by tag."""

    here: _Element = field(default_factory=lambda: _Element("", ""))
    blocks: list[_Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    links: int = 0
    plain: int = 0

    def add(self, text: str) -> None:
        at = self.here
        if at.aside or at.named_aside or (at.masthead and not (at.article and self._has(HEADINGS, set()))):
            return
        text = unescape(text)
        if self._has({"a"}, BLOCKS):
            self.links += len(text.strip())
        else:
            self.plain += len(text.strip())
        self.pieces.append(text)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            within = self.here
            while within.name not in BLOCKS and within.parent:
                within = within.parent
            self.blocks.append(_Block(within, text, self.plain == 0 < self.links))
            if within.name not in HEADINGS:
                while within:
                    within.wrote, within = True, within.parent
        self.pieces, self.links, self.plain = [], 0, 0

    def _has(self, names: set[str], limit: set[str]) -> _Element | None:
        """The innermost open element of those names, if none of `limit` lies between."""
        at = self.here
        while at:
            if at.name in names:
                return at
            if at.name in limit:
                return None
            at = at.parent
        return None

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.end_block()
            closing, limit = CLOSES.get(name, (set(), set()))
            for names, until in ((closing, limit), ({"p"}, {"td", "th", "button", "object"})):
                if at := self._has(names, until):
                    self.here = at.parent
        elif name == "br":
            self.pieces.append(" ")
        if name in VOID:
            return
        up = self.here
        new = _Element(name, f"{up.path}/{name}", up, up.aside, up.named_aside, up.masthead, up.article)
        words = self._words(attributes) if attributes else set()
        if name in ("article", "main") or "main" in words:
            remark = bool(words & _REMARKS) or (name == "article" and self._answers())
            new.aside, new.named_aside, new.article = up.aside or remark, False, True
        elif name not in ("html", "body"):
            new.aside = up.aside or name in ASIDE or bool(attributes and _HIDDEN.search(attributes)) or bool(words & _REMARKS)
            new.named_aside = up.named_aside or bool(words & ASIDE_WORDS)
            new.masthead = up.masthead or name == "header" or "masthead" in words
        self.here = new

    def _answers(self) -> bool:
        """Whether an article that opens here follows the text of one that it lies in, as comments do."""
        outer = self._has({"article"}, set())
        return bool(outer and outer.wrote)

    @staticmethod
    def _words(attributes: str) -> set[str]:
        found = set()
        for values in _NAMES.findall(attributes):
            for value in "".join(values).lower().split():
                words = set(re.split(r"[^a-z0-9]+", value))
                found |= words if not words & _LAYOUT else set()
        return found

    def close(self, name: str) -> None:
        if at := self._has({name}, set() if name in BLOCKS else BLOCKS):
            if name in BLOCKS:
                self.end_block()
            self.here = at.parent


def read_blocks(html: str) -> list[_Block]:
    """The blocks of text of a page that may belong to its article, in page order."""
    page, at = _Page(), 0
    while tag := _MARKUP.search(html, at):
        if tag.start() > at:
            page.add(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.close(name)
            continue
        page.open(name, tag[3])
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    page.add(html[at:])
    page.end_block()
    return page.blocks


def path_ratios(blocks: list[_Block]) -> np.ndarray:
    """For each block, the text and punctuation per block of its tag path, smoothed over the page."""
    paths, letters, marks = Counter(), Counter(), Counter()
    for block in blocks:
        path = block.within.path
        paths[path] += 1
        letters[path] += 0 if block.linked else len(block.text)
        marks[path] += len(_PUNCTUATION.findall(block.text))
    raw = np.array([letters[p] / paths[p] * (1 + marks[p] / paths[p]) for p in (block.within.path for block in blocks)])
    near = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    return np.convolve(np.pad(raw, 2, mode="edge"), near / near.sum(), mode="valid")


def article_text(html: str) -> str:
    """The main text of a page, one line for each block; empty if it has none."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    chosen = [block for block, ratio in zip(blocks, ratios, strict=True) if ratio >= ratios.std() and not block.linked]
    root = None
    for block in chosen:
        at = block.within
        while at:
            at.weight += len(block.text)
            root, at = at, at.parent
    if root is None:
        return ""
    holders = {}
    for block in chosen:
        at = block.within
        while at:
            if at.name in ("article", "main", "div", "td", "body") and at.weight >= MOST * root.weight:
                holders[id(at)] = at
            at = at.parent
    articles = [at for at in holders.values() if at.article and at.name in ("article", "main")]
    # The innermost article; without one, the innermost element that holds several blocks.
    several = [at for at in holders.values() if sum(block.within is not at and _lies_in(block, at) for block in chosen) > 1]
    holder = max(articles or several or [root], key=lambda at: at.path.count("/"))
    kept = [b for b in blocks if _lies_in(b, holder) or (not articles and b.within.name == "h1")]
    return "\n".join(block.text for block in kept if articles or not block.linked)


def _lies_in(block: _Block, element: _Element) -> bool:
    at = block.within
    while at and at is not element:
        at = at.parent
    return at is element


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: its article without all that stands around it.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles,
    markup and readers' comments are left out. Character references are decoded, white
    space within a block becomes one blank, and blocks are joined by line breaks.

    `pages` needs page_id, url and html; other columns are ignored. A null or
    empty page has an empty text. Repeated rows are each returned, null ids and
    urls stay null. Broken markup is read as far as it goes. An empty table gives an empty result.
    """
    types = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, f"page_id {types['page_id']}, url {types['url']}, text string")
