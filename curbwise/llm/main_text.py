"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of a page.

A block is a run of text between block tags. The field (Lafferty et al. 2001)
weighs what the tags around a block, their class names and its text say, and
what its neighbours are; the best labelling of the whole page is decoded
with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.session import ship_package

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without text to read.
_HIDDEN = frozenset("head title script style template noscript svg iframe object canvas select textarea button".split())
# Elements that can stand in a head. Any other one, or text, ends a head that was left open.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
# Elements that end an open paragraph, list item or table cell of the same kind.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "option": ("option",)}
_NAMES = re.compile(r"[a-z]+")

# What page authors call the parts of a page; the labels of marked-up training pages follow them.
_MAIN = frozenset({"article", "main"})
_OTHER = frozenset({"nav", "header", "footer", "aside", "form", "menu", "dialog"})
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies footer gdpr header masthead menu nav navbar"
    " navigation newsletter notice popup promo promoted related share sharing sidebar social sponsored subscribe toolbar widget".split()
)

# Made-up pages for layouts that name their parts only by class; "*" marks the blocks of main text.
_LAYOUTS = [
    [("div.header", "Daily News"), ("div.menu ul li a", "Home"), ("div.menu ul li a", "Sport"), ("div.content h1", "*A storm is coming"),
     ("div.content p", "*The wind rose in the evening, and by night the harbour was closed to all ships."), ("div.content p", "*Nobody was hurt."),
     ("div.sidebar p", "Read also: our ten best recipes for the winter months."), ("div.footer p", "All rights reserved.")],
    [("div.cookie-notice p", "We use cookies to improve this site."), ("div.post h2", "*How to mend a bicycle"), ("div.post p", "*Turn it upside down first."),
     ("div.post div.ad p", "Buy new wheels today and save half the price."), ("div.post ul li", "*Take the wheel off."), ("div.post ul li", "*Find the hole, and mark it."),
     ("div.comments p", "Thank you, this helped me a lot when my wheel broke."), ("div.comments form label", "Your name"), ("div.footer", "Contact")],
    [("body article h1", "*Short note"), ("body article p", "*It rained."), ("body article aside p", "More on the weather of this week and the next."),
     ("body article section.comments p", "I liked the rain very much, it was good for my garden."), ("body article p", "*Then it stopped raining."), ("body footer p", "About us")],
]


# As in browsers, elements nested deeper than this lie beside each other.
_MAX_DEPTH = 512


class Element:
    """An open element, with what is known from it and all elements around it."""

    __slots__ = ("tag", "leaf", "marks", "main", "link")

    def __init__(self, tag: str, names: list[str], outer: Element | None) -> None:
        inline = tag in _INLINE
        marks = {f"name:{name}" for name in names} | (set() if inline else {f"in:{tag}"})
        known = outer.marks if outer else frozenset()
        self.tag = tag
        self.leaf: str = tag if not inline else outer.leaf if outer else ""
        # Shared with the outer element where there is nothing new, so that deep nesting takes no more memory.
        self.marks: frozenset[str] = known if marks <= known else known | marks
        self.link: bool = tag == "a" or bool(outer and outer.link)
        # Whether the innermost telling element is a main or another part; None if none tells.
        self.main: bool | None = outer.main if outer else None
        if tag in _OTHER or _OTHER_NAMES.intersection(names):
            self.main = False
        elif tag in _MAIN:
            self.main = True


Block = tuple[Element | None, str, int]


class _Blocks(HTMLParser):
    """Collects (innermost element, text, letters in links) for each leaf block."""

    def __init__(self) -> None:
        super().__init__()
        self.open: list[Element] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.inside: Element | None = None
        self.linked = self.hidden = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.inside, text, self.linked))
        self.parts, self.linked = [], 0

    def _cut(self, at: int) -> None:
        self.hidden -= sum(element.tag in _HIDDEN for element in self.open[at:])
        del self.open[at:]

    def _end_head(self, anywhere: bool = False) -> None:
        """Closes a head that is the innermost open element, or one ``anywhere`` around it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == "head":
                self._cut(k)
                break
            if not anywhere:
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag not in _INLINE:
            self._end_block()
            closes = _CLOSES.get(tag, ())
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag == "p" or self.open[k].tag in closes:
                    self._cut(k)
                    break
                if self.open[k].tag not in _INLINE:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in _VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self._cut(_MAX_DEPTH - 1)
            self.open.append(Element(tag, _NAMES.findall(names.lower()), self.open[-1] if self.open else None))
            self.hidden += tag in _HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                self._cut(k)
                break
            if tag in _INLINE and self.open[k].tag not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if self.hidden:
            return
        if not self.parts or not self.inside:
            self.inside = self.open[-1] if self.open else None
        self.parts.append(data)
        if self.open and self.open[-1].link:
            self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def features(page: list[Block], markup: bool = True) -> Iterator[list[str]]:
    """What is known about each block. Without ``markup``, only what its text, links and leaf tag say."""
    for k, (element, text, linked) in enumerate(page):
        f = [
            "any",
            f"leaf:{element.leaf if element else ''}",
            f"letters:{min(9, len(text).bit_length())}",
            f"links:{4 * linked // len(text)}",
            f"stop:{text[-1] in '.!?…'}",
            f"mark:{any(c in text for c in '©®|·')}",
            f"first:{k == 0}",
            f"last:{k == len(page) - 1}",
        ]
        yield f + sorted(element.marks) if markup and element else f


class ChainField:
    """A two-label conditional random field: a weight for each feature and label, and for each pair of neighbouring labels."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.index, self.weights, self.steps = index, weights, steps

    def _scores(self, page: Iterable[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.index[f] for f in block if f in self.index]].sum(axis=0) for block in page])

    @classmethod
    def fit(cls, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 40, rate: float = 0.5, decay: float = 1e-3) -> ChainField:
        """Maximises the likelihood of the labels by gradient steps scaled by their history (AdaGrad)."""
        names = sorted({f for page, _ in pages for block in page for f in block})
        field = cls({f: k for k, f in enumerate(names)}, np.zeros((len(names), 2)), np.zeros((2, 2)))
        past, past_steps = np.full_like(field.weights, 1e-8), np.full_like(field.steps, 1e-8)
        ids = [[np.array([field.index[f] for f in block]) for block in page] for page, _ in pages]
        for _ in range(rounds):
            slope, slope_steps = -decay * field.weights, -decay * field.steps
            for page, (_, labels) in zip(ids, pages):
                single, pair = field._expected(np.array([field.weights[b].sum(axis=0) for b in page]))
                for k, (block, label) in enumerate(zip(page, labels)):
                    slope[block] -= single[k] / len(pages)
                    slope[block, label] += 1 / len(pages)
                    if k:
                        slope_steps[labels[k - 1], label] += 1 / len(pages)
                slope_steps -= pair / len(pages)
            past += slope**2
            past_steps += slope_steps**2
            field.weights += rate * slope / np.sqrt(past)
            field.steps += rate * slope_steps / np.sqrt(past_steps)
        return field

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each block's labels, and expected counts of neighbouring labels (forward-backward)."""
        n = len(scores)
        ahead, back = np.empty((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for k in range(1, n):
            ahead[k] = scores[k] + np.logaddexp(ahead[k - 1][0] + self.steps[0], ahead[k - 1][1] + self.steps[1])
        for k in range(n - 2, -1, -1):
            onward = scores[k + 1] + back[k + 1]
            back[k] = np.logaddexp(self.steps[:, 0] + onward[0], self.steps[:, 1] + onward[1])
        whole = np.logaddexp(*ahead[-1])
        pair = np.zeros((2, 2))
        if n > 1:
            pair = np.exp(ahead[:-1, :, None] + self.steps + (scores[1:] + back[1:])[:, None, :] - whole).sum(axis=0)
        return np.exp(ahead + back - whole), pair

    def decode(self, page: Iterable[list[str]]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        scores, back = self._scores(page), []
        if not len(scores):
            return []
        best = scores[0]
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        labels = [int(best.argmax())]
        for way in reversed(back):
            labels.append(int(way[labels[-1]]))
        return labels[::-1]


def _layout_page(layout: list[tuple[str, str]]) -> tuple[list[Block], list[int]]:
    page, labels = [], []
    for path, text in layout:
        element = None
        for tag, _, names in (p.partition(".") for p in path.split()):
            element = Element(tag, _NAMES.findall(names), element)
        labels.append(int(text.startswith("*")))
        text = text.removeprefix("*")
        page.append((element, text, len(text) * element.link))
    return page, labels


def train(htmls: list[str]) -> ChainField:
    """Fits the field on pages whose markup names their parts, and on some made-up layouts.

    Blocks without a telling ancestor count as other parts. Every second page
    is shown without its markup, so that texts are learnt as well.
    """
    pages = [_layout_page(layout) for layout in _LAYOUTS]
    for html in htmls:
        page = blocks(html)
        labels = [int(bool(element and element.main)) for element, _, _ in page]
        if any(labels):
            pages.append((page, labels))
    shown = [(list(features(page)), labels) for page, labels in pages]
    return ChainField.fit(shown + [(list(features(page, markup=False)), labels) for page, labels in pages[::2]])


def _extract(field: ChainField):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                page = blocks(html)
                texts.append("\n".join(text for (_, text, _), main in zip(page, field.decode(features(page))) if main))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return extract


def main_text(pages: DataFrame, sample: int = 100) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    The text is the page's main blocks in page order, one to a line, with
    character references decoded and white space made single. It is empty for
    a page without any, and for null html. The field is fitted on the driver
    on ``sample`` pages at most, chosen by hash of their id; every page is
    then read whole. Repeated rows stay repeated; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    keys = [F.xxhash64("page_id").alias("key"), F.xxhash64("html").alias("html_hash")]
    known = pages.where("html IS NOT NULL").select(*keys, "html")
    # The pages are chosen by their hashes; only then is their html fetched.
    chosen = known.drop("html").distinct().orderBy("key", "html_hash").limit(sample).collect()
    shown = known.where(F.struct("key", "html_hash").isin([F.struct(F.lit(key), F.lit(html)) for key, html in chosen])) if chosen else known.limit(0)
    shown = shown.groupBy("key", "html_hash").agg(F.min("html").alias("html")).orderBy("key", "html_hash")
    field = train([row["html"] for row in shown.collect()])
    return pages.select("page_id", "url", "html").mapInArrow(_extract(field), "page_id long, url string, text string")
