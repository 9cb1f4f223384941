"""Main text of web pages, from parser events and the density of text among tags.

The parser's events are cut into blocks, the lines of the rendered page.  Each
block has a text-to-tag ratio: its characters by the tags that it took to mark
them up.  The ratios are smoothed with a Gaussian over neighbouring blocks, so
that a short paragraph between long ones keeps its place, and the blocks above
a threshold are dense.  They choose the content: of the elements marked as
articles, those in or beside dense text are kept whole, unless all their text is
in links, as that of teasers is.  If none does, it is the part marked as the main one, or else the
innermost container around all dense blocks and top headings, with its short
blocks.  Menus, forms and other parts marked as such never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_SKIPPED = frozenset(
    "head title script style noscript template svg math canvas iframe object audio video nav header footer aside form "
    "button select textarea dialog menu".split()
)
_CONTAINERS = frozenset(("div", "section"))
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Words in the names of parts that aren't content, wherever they stand in a name.
_SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs header "
    "footer sidebar comment comments notice cookie cookies consent popup modal newsletter subscribe share social related disqus".split()
)
_BESIDE = frozenset("with has no without".split())  # a name with these is that of the part beside it
_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# What a start tag ends if its end tag was left out, and the elements that this doesn't reach out of.
_P_ENDS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr li dd dt main menu nav ol p pre search section summary table ul".split()
)
_ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
_P_SCOPE = {"button", "caption", "table", "td", "th", "object", "template"}
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
_SIGMA = 1.0
_DENSE, _NEAR_DENSE = 0.5, 0.25  # shares of the mean ratio


class _Blocks(HTMLParser):
    """Collects ``(text, tags, region, container, top heading, text outside links)`` for each block outside skipped parts.

    Region 0 and container 0 are the page itself, region -1 is its main part, and
    articles count from 1.  A container's number is higher than those around it;
    ``around`` has the next outer one, and ``ends`` the first number after those
    inside it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int, int]] = []  # tag, skipped, region, container of own text, of inner elements
        self.blocks: list[tuple[str, int, int, int, bool, bool]] = []
        self.articles = 0
        self.around = [0]
        self.ends: dict[int, int] = {}
        self.heading = self.plain = False
        self.text: list[str] = []
        self.tags = 0

    def _state(self) -> tuple[bool, int, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0, 0)

    def _close(self, at: int) -> None:
        for tag, _, _, _, inner in self.open[at:]:
            if tag in _CONTAINERS:
                self.ends[inner] = len(self.around)
        del self.open[at:]

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, region, container, _ = self._state()
            self.blocks.append((text, self.tags, region, container, self.heading, self.plain))
            self.tags = 0
        self.text = []
        self.heading = self.plain = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self.flush()
        if tag == "body":
            self._close(next((i for i, e in enumerate(self.open) if e[0] == "head"), len(self.open)))
        elif tag not in _IN_HEAD:
            self._end_head()
        if tag in _ENDED:
            self._end_open(*_ENDED[tag])
        if tag in _P_ENDS:
            self._end_open({"p"}, _P_SCOPE)
        if tag == "h1":
            self.heading = True
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        skipped, region, own, inner = self._state()
        if tag == "article" and region < 1:
            self.articles += 1
            region = self.articles
            skipped = skipped or self._marked(attrs, whole=True)
        elif tag == "main":
            region = region or -1
        elif tag not in ("html", "body"):
            # An article within another one is a reader's comment on it.
            skipped = skipped or tag == "article" or tag in _SKIPPED or self._marked(attrs)
        if tag in _CONTAINERS:
            # Text right in a container is a line of the one around it.
            own = inner
            inner = len(self.around)
            self.around.append(own)
        elif tag not in _INLINE:
            own = inner
        self.open.append((tag, skipped, region, own, inner))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash has no meaning: <div/> opens a division.
        self.handle_starttag(tag, attrs)

    def _end_head(self) -> None:
        """The end tag of a head can be left out: whatever can't stand in it ends it."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def _end_open(self, tags: set[str], scope: set[str]) -> None:
        """End the outermost of ``tags`` that is open within the innermost of ``scope``."""
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                found = at
            elif self.open[at][0] in scope:
                break
        if found is not None:
            self._close(found)

    @staticmethod
    def _marked(attrs: list[tuple[str, str | None]], whole: bool = False) -> bool:
        """Whether names or roles say that this isn't content; with ``whole``, every word of a name has to."""
        for name, value in attrs:
            if name in ("class", "id"):
                for words in ({w.lower() for w in _WORDS.findall(n)} for n in (value or "").split()):
                    if words & _SKIPPED_NAMES and not words & _BESIDE and not (whole and words - _SKIPPED_NAMES):
                        return True
            if name == "hidden" or name == "role" and value in _SKIPPED_ROLES or name == "aria-hidden" and value == "true":
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in _INLINE and self.open[at][0] not in _INLINE:
                return  # a stray end tag closes nothing around it

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._state()[0]:
            self.text.append(data)
            self.plain = self.plain or not data.isspace() and all(e[0] != "a" for e in self.open)


def _density(blocks: list[tuple[str, int, int, int, bool, bool]]) -> np.ndarray:
    """Each block's smoothed text-to-tag ratio, as a share of the page's mean."""
    ratios = np.array([len(text) / max(1, tags) for text, tags, *_ in blocks])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * _SIGMA**2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    smooth = np.convolve(ratios, kernel)[3:-3] / weight
    return smooth / smooth.mean()


def main_text(html: str) -> str:
    """The blocks of the page's content, joined by line ends."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.blocks
    if not blocks:
        return ""
    density = _density(blocks)
    regions = {b[2] for b, share in zip(blocks, density) if b[5] and share >= _NEAR_DENSE}
    if chosen := {r for r in regions if r > 0} or regions & {-1}:
        return "\n".join(b[0] for b in blocks if b[2] in chosen)
    first, last = np.flatnonzero((density >= _DENSE) | np.array([b[4] for b in blocks]))[[0, -1]]
    # What holds the first and the last of them holds all between.
    container, other = blocks[first][3], blocks[last][3]
    while container != other:
        container, other = min(container, other), parser.around[max(container, other)]
    end = parser.ends.get(container, len(parser.around))
    return "\n".join(b[0] for b in blocks if container <= b[3] < end)


def extract_text(html: Column) -> Column:
    """Main text of a page as a string; empty for null, empty or textless pages."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py() or "") for x in batch], pa.string())

    return text(html)


def extract_pages(spark, source_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
