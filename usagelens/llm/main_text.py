"""Main text of web pages, from the density of text between tags.

The page runs through the standard library's HTML parser as a stream of events.
Every block-level tag ends a line. A line's score is its text length for each
tag in it, nothing for links and for the elements and class names that pages
use for menus, notices and the like. Scores are smoothed along the page with a
Gaussian, lines above a threshold form clusters together with the headings just
before them, and the innermost container around all clusters is the article: all
its lines are kept, so short paragraphs between long ones stay. On pages that
mark their articles, the same holds for the clusters in marked elements.

Some pages put everything into one form, or give the element around the article
a name that elsewhere means a sidebar or a notice. Such an element stays visible
where most of the page's text and its title are inside.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches

SMOOTHING_LINES = 1.5
THRESHOLD = 0.5  # of the mean smoothed score
HEADING_REACH = 4  # lines from a heading to the text below it

INVISIBLE = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "head", "title", "select", "option", "datalist", "audio", "video"}
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset", "label", "textarea", "input"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
    "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"article", "main", "section", "div", "body", "td"}
# Words in an element's class, id or role that mark what surrounds an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|menu|nav\w*|breadcrumbs?|"
    r"sidebar|(?<!by-)side(?!-by)|widget|footer|masthead|topbar|toolbar|share|sharing|social|related|recommend\w*|newsletter|subscri\w*|signup|login|"
    r"comments?|disqus|respond|replies|pagination|pager|search(?!-results)|copyright|legal|skip|contentinfo|complementary|navigation)(?:$|[\s_-])",
    re.IGNORECASE,
)
# A start tag of one of these ends an open element of its set, as browsers do.
CLOSED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")


HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
NAMED = {"div", "section", "ul", "ol", "table", "aside", "header", "dl"}  # whose names count inside an article


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden" or (name, value) == ("aria-hidden", "true") or (name == "style" and "display:none" in (value or "").replace(" ", ""))
        for name, value in attrs
    )


def _is_named_aside(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, id or role names it as something around the article."""
    return any(name in ("class", "id", "role") and value and AROUND.search(value) for name, value in attrs)


@dataclass
class Line:
    """What stands between two block-level tags, and the innermost container around it."""

    container: int
    tags: int = 1
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return _SPACE.sub(" ", "".join(self.parts)).strip()


@dataclass
class Aside:
    """An element that stands aside: the range of text parts in it. A ``weak``
    one, known by its name or as a form, may turn out to hold the article."""

    begin: int
    form: bool
    weak: bool
    end: int | None = None


class PageLines(HTMLParser):
    """Collects the text of a page in parts, its lines, containers and asides.

    Containers are numbered as they open; those inside number c are c + 1 to ``last[c]``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, Aside | None, int | None]] = []  # tag, invisible, aside, container
        self.count: dict[str, int] = {}  # open elements by tag
        self.inside = 0  # the innermost open container
        self.parent: list[int] = [0]
        self.last: dict[int, int] = {}
        self.marked: list[int] = []
        self.invisible = 0
        self.parts: list[tuple[int, str, bool]] = []  # line, text, in a link
        self.asides: list[Aside] = []
        self.titles: list[int] = []  # parts before which a title or marked article begins
        self.lines: list[Line] = [Line(0)]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![CDATA[`` are comments in HTML."""
        return self.parse_bogus_comment(i)

    def _break(self) -> None:
        if self.parts and self.parts[-1][0] == len(self.lines) - 1:
            self.lines.append(Line(self.inside))
        else:
            self.lines[-1].container = self.inside

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head()
        if self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.handle_endtag(self.open[-1][0])
        elif tag in BLOCKS and self.count.get("p"):  # a paragraph ends although inline elements in it are still open
            for name, *_ in reversed(self.open):
                if name == "p" and tag in CLOSED_BY["p"]:
                    self.handle_endtag("p")
                if name in BLOCKS:
                    break
        self.lines[-1].tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            if tag in BLOCKS:
                self._break()
            return
        in_article = self.count.get("article") or self.count.get("main")
        invisible = tag in INVISIBLE or (bool(attrs) and _is_hidden(attrs))
        aside = None
        if not invisible and tag not in ("html", "body", "article", "main"):
            named = bool(attrs) and (tag in NAMED or not in_article) and _is_named_aside(attrs)
            strong = (tag in ASIDE and tag != "form") or (tag == "header" and not in_article)
            if named or strong or tag == "form":
                aside = Aside(len(self.parts), tag == "form", not strong)
                self.asides.append(aside)
        if tag in ("h1", "article", "main"):
            self.titles.append(len(self.parts))
        container = None
        if tag in CONTAINERS:
            container = len(self.parent)
            self.parent.append(self.inside)
            self.inside = container
            if tag in ("article", "main"):
                self.marked.append(container)
        self.open.append((tag, invisible, aside, container))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.invisible += invisible
        if tag in BLOCKS:
            self._break()
            self.lines[-1].heading = tag in HEADINGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.count.get(tag):
            return
        while True:
            name, invisible, aside, container = self.open.pop()
            self.count[name] -= 1
            self.invisible -= invisible
            if aside:
                aside.end = len(self.parts)
            if container is not None:
                self.last[container] = len(self.parent) - 1
                self.inside = self.parent[container]
            if name == tag:
                break
        if tag in BLOCKS:
            self._break()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.invisible:
            self.parts.append((len(self.lines) - 1, data, bool(self.count.get("a"))))

    def visible_lines(self) -> list[tuple[Line, str]]:
        """The lines with text outside asides."""
        n = len(self.parts)
        size = np.cumsum([0, *(len(text.strip()) for _, text, _ in self.parts)])
        ranges = [(a, a.begin, n if a.end is None else a.end) for a in self.asides]

        def shown(asides: list[tuple[Aside, int, int]]) -> np.ndarray:
            depth = np.zeros(n + 1, np.int64)
            for _, begin, end in asides:
                depth[begin] += 1
                depth[end] -= 1
            return np.cumsum(depth[:-1]) == 0

        visible = shown(ranges)
        nothing_else = not np.diff(size)[visible].any()

        def holds_article(aside: Aside, begin: int, end: int) -> bool:
            titled = bisect_left(self.titles, begin) < bisect_left(self.titles, end)
            return aside.weak and 2 * (size[end] - size[begin]) > size[-1] and (titled or (aside.form and nothing_else))

        kept = [r for r in ranges if not holds_article(*r)]
        if len(kept) < len(ranges):
            visible = shown(kept)
        for i in np.flatnonzero(visible):
            line, text, linked = self.parts[i]
            self.lines[line].parts.append(text)
            self.lines[line].linked += len(text) * linked
        return [(line, text) for line in self.lines if (text := line.text())]

    def last_inside(self, container: int) -> int:
        return self.last.get(container, len(self.parent) - 1)


def _smooth(scores: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING_LINES)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    return np.convolve(scores, weights / weights.sum(), mode="full")[reach : reach + len(scores)]


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty without one."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.visible_lines()
    if not lines:
        return ""
    score = np.array([max(0, len(text) - line.linked) / line.tags for line, text in lines])
    smoothed = _smooth(score)
    chosen = smoothed >= THRESHOLD * smoothed.mean()
    for i in np.flatnonzero([line.heading for line, _ in lines]):
        chosen[i] |= score[i] > 0 and chosen[i : i + HEADING_REACH + 1].any()
    at = np.array([line.container for line, _ in lines])
    picked = at[chosen & (score > 0)]
    marked = [(c, page.last_inside(c)) for c in page.marked]
    marked = [(a, b) for a, b in marked if ((picked >= a) & (picked <= b)).any()]
    if marked:
        picked = picked[np.any([(picked >= a) & (picked <= b) for a, b in marked], axis=0)]
    around = int(picked.min(initial=len(page.parent) - 1)) if len(picked) else 0
    while page.last_inside(around) < picked.max(initial=0):
        around = page.parent[around]
    outer = [(a, b) for a, b in marked if a <= around <= b]
    # Sibling articles without a marked element around them are all kept, and nothing between them.
    article = outer[-1:] or marked or [(around, page.last_inside(around))]
    kept = np.any([(at >= a) & (at <= b) for a, b in article], axis=0)
    return "\n".join(text for (_, text), keep in zip(lines, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The columns of ``pages`` but the HTML, with ``text``: the page's article.

    Blocks follow each other in page order, joined by a line feed; white space
    within a block is one space. Null, empty and purely decorative pages give
    an empty text. An existing ``text`` column is replaced; repeated rows give
    their text once each.
    """
    rest = [c for c in pages.columns if c not in (html_column, "text")]
    packed = pages.select(
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)), F.lit(0).alias("none")).alias("row"),
        F.col(f"`{html_column}`").alias("html"),
    )
    kind = packed.schema["row"].dataType.simpleString()
    found = map_batches(packed, _extract, f"row {kind}, text string")
    return found.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(rest)), "text")
