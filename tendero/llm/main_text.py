"""Main text of web pages, chosen by the ratio of text to tags.

The standard library's HTML parser streams its events into blocks: the text between two
block-level tags, with the number of tags that it took. Menus, forms, adverts, notices,
reader comments and the like are known by their element, class or role, and never count as
content. For the rest, each block's text-to-tag ratio is smoothed over its neighbours with
a Gaussian, and the blocks at or above the page's threshold form the content cluster. A
region (an article, or else the nearest container) is kept whole when it holds such a block, so that
short paragraphs and headings between long ones stay.

Defined results for odd input: null, empty and text-free pages give an empty text. Markup
that is cut off or badly nested is read as far as it goes. Repeated rows each get the same
result. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = set("head script style template noscript iframe object svg math canvas audio video".split())
# All that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("head title base basefont bgsound link meta style script noscript noframes template".split())
NO_CONTENT = set("nav header footer aside form button select textarea menu dialog".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that hold a piece of running text.
TEXTS = INLINE | set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption".split())
# Regions in which content is looked for; an article or main element is one region with all it holds.
WHOLE = {"article", "main"}
CONTAINERS = WHOLE | {"body", "div", "section", "td"}
# An opening tag ends these elements if they are still open: their end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = CONTAINERS | {"ul", "ol", "dl", "table", "blockquote"}

NO_CONTENT_NAMES = re.compile(
    r"""(?ix)(?:^|[\s_-])(?:
    ads?|advert\w*|sponsor\w*|promo\w*|banner
    | cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|popup|modal|paywall
    | nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toolbar|skip|toc
    | sidebar|header|masthead|footer|copyright|complementary|contentinfo|search
    | comments?|commentlist|disqus|replies|respond|related|recommended|share|sharing|social
    )(?:$|[\s_-])"""
)
# Of these, the names of elements whose articles are other texts than the page's own.
OTHER_TEXTS_NAMES = re.compile(
    r"""(?ix)(?:^|[\s_-])(?:
    comments?|commentlist|disqus|replies|respond|related|recommended|sponsor\w*|promo\w*
    )(?:$|[\s_-])"""
)

# Names that rule out a paragraph or heading of an article, where "header" or "share-price" say nothing.
NOTICE_NAMES = re.compile(
    r"(?i)ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|paywall"
)

SMOOTHING = 1.0
# The threshold in standard deviations of the page's smoothed ratios.
THRESHOLD = 1.0


@dataclass
class Block:
    text: str
    tags: int
    region: int
    content: bool


@dataclass
class Element:
    tag: str
    region: int
    content: bool
    visible: bool
    # Nothing inside is content, not even an article.
    barred: bool = False
    # It is, or lies in, an article or main element.
    whole: bool = False


@dataclass
class BlockReader(HTMLParser):
    """Turns parser events into blocks."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html", 0, True, True)]
        # How many elements of each tag are open, so that a stray tag costs no search.
        self.n_open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = 0
        self.regions = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.tags, self.open[-1].region, self.open[-1].content))
            self.tags = 0
        self.parts = []

    def _close_from(self, at: int) -> None:
        self.n_open.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def _end_open(self, tags: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless a container lies between."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self._close_from(at)
                return
            if self.open[at].tag in SCOPES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self._end_open({"head"})
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
                return
        else:
            self._end_block()
            self._end_open({"p"})
            self._end_open(ENDS.get(tag, set()))
        if tag in VOID:
            return
        outer, names = self.open[-1], dict(attrs)
        region = outer.region
        named = " ".join(names.get(k) or "" for k in ("class", "id", "role"))
        if outer.whole and tag in TEXTS:
            by_name = any(map(NOTICE_NAMES.fullmatch, named.split()))
            other_text = False
        else:
            by_name = tag not in WHOLE | {"body", "html"} and NO_CONTENT_NAMES.search(named) is not None
            # An article can itself be a comment or a teaser of another one.
            other_text = tag not in ("main", "body", "html") and OTHER_TEXTS_NAMES.search(named) is not None
        barred = outer.barred or tag in NO_CONTENT or "hidden" in names or other_text
        # A name like "has-sidebar" may stand on a wrapper around the whole page, its article included.
        content = not barred and (tag in WHOLE or (outer.content and not by_name))
        if tag in CONTAINERS and (not outer.whole or (content and not outer.content)):
            self.regions += 1
            region = self.regions
        if tag in INLINE and content != outer.content:
            self._end_block()
        visible = outer.visible and tag not in INVISIBLE
        self.open.append(Element(tag, region, content, visible, barred, outer.whole or tag in WHOLE))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash means nothing: only void elements end at once.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if self.open[at].content != self.open[at - 1].content:
                    self._end_block()
                self._close_from(at)
                return
            # An inline end tag closes nothing beyond its own block.
            if tag in INLINE and self.open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._end_open({"head"})
        if self.open[-1].visible:
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(np.ceil(3 * SMOOTHING))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The page's content blocks, one a line."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks
    if not any(b.content for b in blocks):
        return ""
    ratios = np.array([len(b.text) / max(b.tags, 1) for b in blocks])
    smoothed = _smoothed(ratios)
    # A block needs a high ratio of its own too, or menus beside an article would pass.
    scores = np.minimum(ratios, smoothed)
    best = max(s for s, b in zip(scores, blocks) if b.content)
    # The best content block is in the cluster on any page, even if menus outweigh it.
    threshold = min(THRESHOLD * smoothed.std(), best)
    regions = {b.region for s, b in zip(scores, blocks) if b.content and s >= threshold}
    return "\n".join(b.text for b in blocks if b.content and b.region in regions)


def extracted(html: Column) -> Column:
    """Main text of an HTML column."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return F.arrow_udf(texts, T.StringType())(html)


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
