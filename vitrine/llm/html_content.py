"""The main text of web pages as the maximum-scoring run of their tokens.

Words score positive and tags negative.  The weights are learned from pages that mark their main
text with an ``article`` element: an element in which most words belong to such text makes its
words count, any other makes its tags cost.  One linear scan finds the contiguous run of tokens
with the highest sum; the text blocks of that run are the page's main text.  Tags within an
``article`` or ``main`` element cost nothing, so a long menu there does not cut the run in two.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import sampled, text_function

# Labelled pages the weights are learned from.
TRAINING_ROWS = 4000
# Words that element names, classes and ids are assumed to have held before any page is seen.
PRIOR_WORDS = 50
MAIN = ("article", "main")
ASIDE = (
    "nav", "header", "footer", "aside", "form", "head", "title", "script", "style", "noscript", "template",
    "button", "select", "iframe", "dialog", "menu", "sidebar", "notice", "cookie", "consent", "ad", "ads",
    "advert", "advertisement", "banner", "promo", "sponsored", "comment", "comments", "disqus", "breadcrumb",
    "breadcrumbs", "pagination", "related", "share", "social", "newsletter", "subscribe", "popup", "modal",
)

# Elements that are never main text themselves, whatever they hold.
_BESIDE = {"nav", "aside", "footer"}
# Elements that set their words apart from the surrounding text.
_SECTIONS = {
    "article", "main", "section", "nav", "header", "footer", "aside", "form", "div", "head", "title", "noscript",
    "template", "button", "select", "iframe", "dialog", "menu", "ul", "ol", "table", "figure", "details",
}
# Elements that begin a new block of text; all others stand inside a line.
_BLOCKS = _SECTIONS | {
    "html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "tr", "td", "th", "caption",
    "blockquote", "pre", "address", "figcaption", "hr", "summary", "fieldset", "legend", "option",
}
# A compound class that begins so names what stands beside an element, not what it is.
_ABOUT_OTHERS = {"has", "with", "without", "no", "category", "tag", "layout"}
_TOKEN = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|[!?/][^>]*+>)""")
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*+>", re.I) for name in ("script", "style", "textarea", "title")}
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.I)


def tokens(page: str) -> Iterator[tuple[str | None, str, tuple[str, ...]]]:
    """(tag, text, sections) in page order: a tag with '' or None with a run of text.

    ``sections`` are the open elements that set text apart, and blocks with a class or id, outermost
    first, by name, or as the name with its classes and id, such as ``div ad side-bar``; what is no
    letter there becomes a hyphen.  Comments, scripts and styles give no token.
    """
    at = 0
    open_: list[str] = []
    while at < len(page):
        found = _TOKEN.search(page, at)
        if not found:
            yield None, page[at:], tuple(open_)
            return
        if found.start() > at:
            yield None, page[at : found.start()], tuple(open_)
        at = found.end()
        name = (found[2] or "").lower()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        elif name and found[1]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].split(" ", 1)[0] == name:
                    del open_[i:]
                    break
            yield name, "", tuple(open_)
        elif name:
            # Paragraphs end where the next block begins, list items and cells where the next one does.
            if name in _BLOCKS and open_ and open_[-1].split(" ", 1)[0] in ("p", name if name not in _SECTIONS else "p"):
                open_.pop()
            if name in _RAW_END:
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            elif name in _BLOCKS and name != "hr" and not found[3].endswith("/"):
                marks = " ".join(a or b or c for a, b, c in _MARKS.findall(found[3]))
                whole = [*filter(None, ("-".join(re.findall(r"[a-z]+", mark)) for mark in marks.lower().split()))]
                if whole or name in _SECTIONS:
                    open_.append(" ".join([name, *whole]))
            yield name, "", tuple(open_)


def _is_main(section: str) -> bool:
    return section.split(" ", 1)[0] in MAIN


class Shape:
    """Where the words of a page are: how many each element encloses, and in which ``article`` or
    ``main`` element the main text stands, if in any.

    That is the one with the most words, of those that no element known by a whole name to stand
    aside encloses (reader comments may be articles too), or of all if there is no other.
    """

    def __init__(self, words: dict[tuple[str, ...], int]):
        self.enclosed: Counter = Counter()
        for sections, count in words.items():
            for i in range(1, len(sections) + 1):
                self.enclosed[sections[:i]] += count
        self.half = sum(words.values()) / 2
        found = [(not self._aside(path), count, path) for path, count in self.enclosed.items() if _is_main(path[-1])]
        self.core = max(found, key=lambda x: x[:2], default=(0, 0, ()))[2]

    @staticmethod
    def _aside(path: tuple[str, ...]) -> bool:
        return any(name in ASIDE for section in path for name in section.split(" "))

    def holds_core(self, path: tuple[str, ...]) -> bool:
        return len(path) < len(self.core) and self.core[: len(path)] == path

    def holds_most(self, path: tuple[str, ...]) -> bool:
        return self.enclosed[path] > self.half


class Weights:
    """Whether sections belong to main text, from the words seen (inside, outside) of it.

    ``seen`` counts the words that stand directly in elements of a name, ``around`` all words that
    such elements enclose at any depth.
    """

    def __init__(self, seen: dict[str, tuple[int, int]], around: dict[str, tuple[int, int]] | None = None):
        counts = {name: [0, 0] for name in (*MAIN, *ASIDE)}
        for name, words in seen.items():
            counts[name] = list(words)
        for names, side in ((MAIN, 0), (ASIDE, 1)):
            for name in names:
                counts[name][side] += PRIOR_WORDS
        self.odds = {name: math.log((a + 1) / (b + 1)) for name, (a, b) in counts.items()}
        # Menus may outweigh the text in an element around the whole page, so only one with next to
        # no main text stands beside it.
        self.beside = {name: a * 100 < b for name, (a, b) in (around or {}).items()}

    def _known(self, section: str, holds_core: bool, outer: bool, holds_most: bool) -> list[float]:
        """Log odds by the names of a section; a class that is not known counts by its parts.

        Parts speak against neither an ``article`` or ``main`` element nor one with most of the
        page's words, and a form with most of them is the page itself.
        """
        known = []
        for name in section.split(" "):
            parts = [name] if name in self.odds else name.split("-")
            odds = [self.odds[part] for part in parts if part in self.odds]
            vague = len(parts) > 1 and (holds_most or _is_main(section) or parts[0] in _ABOUT_OTHERS)
            if outer and self.beside.get(name):
                odds.append(-math.log(100))
            elif holds_core or (outer and name in self.beside) or vague or (name == "form" and holds_most):
                odds = [value for value in odds if value > 0]
            known += odds
        return known

    def of(self, sections: tuple[str, ...], shape: Shape) -> float:
        """Log odds of the innermost section that is known, by the most telling of its names; any
        outer section known to stand beside the main text outweighs it.

        What encloses the main ``article`` or ``main`` element does so only if elements of its
        name were seen to hold no main text: layout classes often name the sidebar beside it.
        """
        best = None
        nearest = max((i for i, section in enumerate(sections) if _is_main(section)), default=-1)
        for i in range(len(sections) - 1, -1, -1):
            path = sections[: i + 1]
            holds_core = i < nearest and shape.holds_core(path)
            outer = holds_core or (nearest < 0 and i < len(sections) - 1)
            known = self._known(sections[i], holds_core, outer, shape.holds_most(path))
            if known and min(known) < 0:
                return min(known)
            if known and best is None:
                best = max(known)
        return 1.0 if best is None else best


def main_text(page: str, weights: Weights) -> str:
    """Blocks of the best run of tokens, one per line, without markup."""
    scored: dict[tuple[str, ...], tuple[float, float]] = {}
    parts: list[tuple[str | None, str]] = []
    total = least = 0.0
    best, start, region = 0.0, 0, (0, 0)
    found = [(tag, text, sections, len(text.split())) for tag, text, sections in tokens(page)]
    words: Counter = Counter()
    for _, _, sections, count in found:
        words[sections] += count
    shape = Shape(words)
    for tag, text, sections, count in found:
        if sections not in scored:
            odds = weights.of(sections, shape)
            scored[sections] = odds, 0.0 if any(map(_is_main, sections)) else 0.01 if odds > 0 else -odds
        odds, cost = scored[sections]
        if tag is None:
            total += max(odds, 0.0) * count
            parts.append((None, text if odds > 0 else ""))
        else:
            total -= cost
            parts.append((tag, ""))
        if total - least > best:
            best, region = total - least, (start, len(parts))
        if total < least:
            least, start = total, len(parts)
    blocks, line = [], []
    for tag, text in [*parts[slice(*region)], ("p", "")]:
        if tag is None:
            line.append(html.unescape(text))
        elif tag == "br":
            line.append(" ")
        elif tag in _BLOCKS and line:
            blocks.append(" ".join("".join(line).split()))
            line = []
    return "\n".join(block for block in blocks if block)


def _section_words(pages: list[bytes]) -> list[list[dict]]:
    """Words per section name inside and outside of main text, for pages with ``article`` elements:
    directly in a section, and (``around``) at any depth.

    What stands in a ``nav``, ``aside`` or ``footer`` element is no main text, be it a menu within
    an article or an article that such an element teases.
    """
    out = []
    for page in pages:
        seen: Counter = Counter()
        if b"<article" in page.lower():
            for tag, text, sections in tokens(page.decode("utf-8", "replace")):
                if tag is None and sections and (words := len(text.split())):
                    elements = [s.split(" ", 1)[0] for s in sections]
                    inside = "article" in elements and _BESIDE.isdisjoint(elements)
                    direct = {part for name in sections[-1].split(" ") for part in (name, *name.split("-"))}
                    seen.update({(name, False, inside): words for name in direct})
                    # A menu within an article says nothing about what is around the article.
                    first = 0 if inside or "article" not in elements else min(map(elements.index, _BESIDE.intersection(elements)))
                    around = {name for section in sections[first:] for name in section.split(" ")}
                    seen.update({(name, True, inside): words for name in around})
        out.append([{"name": name, "around": around, "inside": inside, "words": n} for (name, around, inside), n in seen.items()])
    return out


def learn_weights(pages: DataFrame, key: str = "page_id", page: str = "html", rows: int = TRAINING_ROWS) -> Weights:
    """Weights from about ``rows`` pages chosen by a hash of ``key``; those without an ``article``
    element count for nothing.  Names seen in fewer than 20 words are left out."""
    count = text_function(
        _section_words, "array<struct<name: string, around: boolean, inside: boolean, words: long>>",
        pa.list_(pa.struct([("name", pa.string()), ("around", pa.bool_()), ("inside", pa.bool_()), ("words", pa.int64())])),
    )
    words = F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0))
    found = (
        sampled(pages, key, rows).select(F.inline(count(F.col(page))))
        .groupBy("name", "around").agg(words.alias("inside"), F.sum("words").alias("words"))
        .where("words >= 20").collect()
    )
    # A plain div, list or paragraph says nothing by itself; its classes do.
    plain = {"div", "section", "ul", "ol", "table"} | (_BLOCKS - _SECTIONS)
    seen, around = (
        {r["name"]: (r["inside"], r["words"] - r["inside"]) for r in found
         if r["around"] == deep and r["name"] not in plain}
        for deep in (False, True)
    )
    return Weights(seen, around)


def extract_main_text(pages: DataFrame, weights: Weights, page: str = "html", output: str = "main_text") -> DataFrame:
    """``pages`` with a column ``output``: the main text, '' if there is none.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line feeds in page order.  A null page is empty; an unclosed comment, script or
    style runs to the end of the page.  A column named ``output`` is replaced.
    """
    column = text_function(
        lambda texts: [main_text(t.decode("utf-8", "replace"), weights) for t in texts], "string", pa.string()
    )
    return pages.withColumn(output, column(F.col(page)))
