"""Text of web pages as a reader sees it, with the layout kept in plain text.

A small tree builder follows the tags: it closes elements whose end tags may be left out,
skips what is never shown, and writes all other text. Blocks stand on lines of their own,
paragraphs and headings with a blank line around them, list items are indented and marked,
and the cells of a table are padded to columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.runtime import prepare

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object defs desc metadata canvas audio video datalist".split())
RAW = frozenset("script style textarea title iframe noscript".split())  # no tags inside
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())  # blank line around
LINES = frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup hr html legend li main menu nav option section summary tr".split()
)
IN_HEAD = frozenset("base link meta title style script noscript template".split())  # all else ends an open head
# An element whose end tag is left out ends where one of these begins ...
ENDED_BY = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "option": frozenset(["option", "optgroup"]),
    "td": frozenset(["td", "th", "tr", "tbody", "thead", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "thead", "tfoot"]),
    "tr": frozenset(["tr", "tbody", "thead", "tfoot"]),
    "thead": frozenset(["tbody", "tfoot"]),
    "tbody": frozenset(["tbody", "tfoot"]),
    "p": (SPACED | LINES) - {"option", "tr", "caption", "html", "body"},
}
# ... unless one of these stands between them.
BARRIERS = frozenset(["table", "ul", "ol", "dl", "menu", "select", "template"])

_TAG = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"']\S*+))?[\"']?)?")
_MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
_BLANK = re.compile(r"[ \t\n\r\f]+")
_BREAK, _GAP, _FIXED = "\x01", "\x02", "\x03"  # new line, blank line, space that stays
_ITEM, _FENCE = "\x04", "\x05"  # after a list mark, where its text joins on; and where it doesn't
_MARKS = re.compile("[\x00-\x08\x0b\x0e-\x1f]")


def _attributes(attrs: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attrs):
        found.setdefault(name.lower(), "".join(values))  # the first of a name counts
    return found


def _shown(attrs: str) -> tuple[bool, str]:
    """Whether these attributes let an element be displayed, and the visibility they set, if any."""
    if not _MAY_HIDE.search(attrs):
        return True, ""
    found = _attributes(attrs)
    style = {"display": "none"} if "hidden" in found else {}
    declarations = unescape(found.get("style", "")).lower().split(";")
    for declaration in sorted(declarations, key=lambda x: "!" in x):  # the last counts, important ones before others
        name, _, value = declaration.partition(":")
        if value := value.split("!")[0].strip():
            style[name.strip()] = value
    return style.get("display") != "none", style.get("visibility", "")


def _spans(attrs: str) -> tuple[int, int]:
    """Columns and rows that a cell covers."""
    if "span" not in attrs.lower():
        return 1, 1
    found = _attributes(attrs)
    number = lambda name: int(value) if (value := found.get(name, "").strip()).isascii() and value.isdigit() and len(value) < 6 else 1
    return min(max(number("colspan"), 1), 1000), max(number("rowspan"), 1)


def _laid_out(parts: list[str]) -> str:
    """Parts with their marks turned into line ends, without blank edges."""
    text = _BLANK.sub(" ", "".join(parts))
    text = re.sub(f"{_ITEM}[ {_BREAK}{_GAP}]*", "", text).replace(_FENCE, "")
    text = re.sub(f" ?([{_BREAK}{_GAP}][ {_BREAK}{_GAP}]*)", lambda m: "\n\n" if _GAP in m[1] else "\n", text)
    return text.strip(" \n")


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells ``(text, columns, rows)`` padded to the columns where they stand, each row on a line."""
    placed, covered = [], {}  # covered: columns taken by cells from above, and for how many rows yet
    for row in filter(None, rows):
        line, at, next_covered = [], 0, {c: n - 1 for c, n in covered.items() if n > 1}
        for cell, columns, deep in row:
            while at in covered:
                at += 1
            line.append((at, columns, cell.replace("\n\n", "\n").replace("\n", " / ")))
            if deep > 1:
                next_covered.update(dict.fromkeys(range(at, at + columns), deep - 1))
            at += columns
        placed.append(line)
        covered = next_covered
    widths: dict[int, int] = {}
    for at, columns, cell in sorted((x for line in placed for x in line), key=lambda x: x[1]):
        inside = sum(widths.get(c, 0) for c in range(at, at + columns)) + 2 * (columns - 1)
        widths[at + columns - 1] = widths.get(at + columns - 1, 0) + max(0, len(cell) - inside)
    begins, total = [], 0
    for c in range(max(widths, default=-1) + 1):
        begins.append(total)
        total += widths.get(c, 0) + 2
    lines = []
    for line in placed:
        text = ""
        for at, _, cell in line:
            text = text.ljust(begins[at]) + cell
        lines.append(text.rstrip())
    return _BREAK.join(line.replace(" ", _FIXED) for line in lines)


class _Page:
    """Open elements, and the box (page, cell or caption) that text is written to."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.count: dict[str, int] = {}
        self.boxes: list[list[str]] = [[]]
        self.tables: list[list[list[tuple[str, int, int]]]] = []
        self.spans: list[tuple[int, int]] = []  # of open cells
        self.invisible: list[bool] = []  # for each open element
        self.lists: list[int | None] = []  # next number, or None for marks
        self.unseen = 0  # depth at which hidden content began, from 1

    def write(self, text: str) -> None:
        if not self.unseen and not (self.invisible and self.invisible[-1]):
            self.boxes[-1].append(text)

    def space(self, name: str) -> None:
        if name in SPACED and not (self.lists and name in ("ul", "ol")):
            self.write(_GAP)
        elif name in SPACED or name in LINES:
            self.write(_BREAK)

    def end_head(self) -> None:
        """What comes next can't stand in a head, so a head that is open ends here."""
        if self.open and self.open[-1] == "head":
            self.close(len(self.open) - 1)

    def start(self, name: str, attrs: str = "") -> None:
        if name not in IN_HEAD:
            self.end_head()
        while (at := self.omitted_end(name)) is not None:
            self.close(at)
        if name == "br":
            self.write(_BREAK)
            return
        if name in ("ul", "ol", "menu"):
            self.write(_FENCE)
            self.space(name)
            self.lists.append(1 if name == "ol" else None)
        else:
            self.space(name)
        if name in VOID:
            return
        displayed, visibility = _shown(attrs) if attrs else (True, "")
        above = bool(self.invisible) and self.invisible[-1]
        self.open.append(name)
        self.invisible.append(visibility in ("hidden", "collapse") or (above and visibility != "visible"))
        self.count[name] = self.count.get(name, 0) + 1
        if not self.unseen and (not displayed or name in UNSEEN):
            self.unseen = len(self.open)
        if name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables and not self.unseen:
            self.tables[-1].append([])
        elif name in ("td", "th"):
            self.boxes.append([])
            self.spans.append(_spans(attrs))
        elif name == "li":
            number = self.lists[-1] if self.lists else None
            self.write(_FIXED * (2 * max(len(self.lists) - 1, 0)) + (f"{number}. " if number else "- ") + _ITEM)
            if number:
                self.lists[-1] = number + 1

    def omitted_end(self, name: str) -> int | None:
        """Where the element stands that ends because ``name`` begins."""
        if not any(name in ended and self.count.get(element) for element, ended in ENDED_BY.items()):
            return None
        for at in range(len(self.open) - 1, -1, -1):
            if name in ENDED_BY.get(self.open[at], ()):
                return at
            if self.open[at] in BARRIERS:
                return None
        return None

    def end(self, name: str) -> None:
        if not self.count.get(name):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] == name:
                self.close(at)
                return
            if self.open[at] == "table" or (self.open[at] in ("td", "th") and name not in ("table", "tr", "tbody", "thead", "tfoot")):
                return  # an end tag in a cell closes nothing outside it

    def close(self, at: int) -> None:
        """Close all elements from the one at this depth on."""
        while len(self.open) > at:
            name = self.open.pop()
            if name == "li":
                self.write(_FENCE)
            self.invisible.pop()
            self.count[name] -= 1
            if name in ("td", "th"):
                cell, spans = _laid_out(self.boxes.pop()), self.spans.pop()
                if not self.unseen:
                    if self.tables:
                        self.tables[-1] = self.tables[-1] or [[]]
                        self.tables[-1][-1].append((cell, *spans))
                    else:
                        self.write(cell.replace("\n", _BREAK) + " ")
            elif name == "table":
                self.write(_table(self.tables.pop()))
            elif name in ("ul", "ol", "menu") and self.lists:
                self.lists.pop()
            self.space(name)
            if self.unseen > len(self.open):
                self.unseen = 0


def render(html: str | None) -> str:
    """All visible text of a page; a null or empty page gives an empty text."""
    html, page, at = _MARKS.sub("", html or ""), _Page(), 0
    while True:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if page.unseen and text.strip(" \t\n\r\f"):
            page.end_head()
        if text and not page.unseen:
            text = unescape(text) if "&" in text else text
            if page.count.get("pre"):
                text = text.replace("\r\n", "\n").replace("\t", "    ").replace(" ", _FIXED).replace("\n", _BREAK)
            page.write(text)
        if not tag:
            break
        at = tag.end()
        if name := (tag["name"] or "").lower():
            if tag["end"]:
                page.end(name)
                continue
            page.start(name, tag["attrs"] or "")
            if name in RAW:
                close = re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE).search(html, at)
                if not page.unseen:
                    page.write(unescape(html[at : close.start()]))
                at = close.start()
    page.close(0)
    return _laid_out(page.boxes[0]).replace(_FIXED, " ")


def render_pages(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text`` of every row, repeated ones too; other columns are ignored."""
    prepare(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([render(x.as_py()) for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["page_id", "text"])

    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).cast("string").alias("html"))
    return source.mapInArrow(run, "page_id long, text string")


def pages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of the ``pages`` table."""
    return render_pages(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
