"""Visible text of web pages, laid out the way a browser shows it.

Tags open and close elements on a stack, with the end tags that HTML lets authors leave
out. Elements that a browser hides are skipped with all they hold. Blocks stand on lines of
their own, paragraphs and headings are set off by a blank line, list items are marked and
indented, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quote opens a quoted value only right after the equals sign; elsewhere it is an ordinary character.
_ATTRIBUTE = r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+("[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^ \t\n\r\f>"'][^ \t\n\r\f>]*+)?+)?+"""
_TAG = re.compile(rf"""<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[ \t\n\r\f/]++|{re.sub(r"[(](?![?])", "(?:", _ATTRIBUTE)})*+)>?|[!?/][^>]*>)""", re.S)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_GAPS = re.compile(r"[ \t\n\r\f]+")
_REMOVED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSHOWN = frozenset("head script style template noscript title iframe noembed noframes object audio video canvas datalist".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SET_OFF = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
BLOCKS = SET_OFF | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main menu nav "
    "option search section summary".split()
)
#: What may stand in a head; anything else ends it, as authors may leave out its end tag and that of the body.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Elements that a start tag ends if they are open, and those beyond which it does not look.
_ENDED = {name: (frozenset(["p"]), frozenset("td th table button".split())) for name in BLOCKS - {"option", "body", "html"} | {"hr"}}
_ENDED |= {
    "li": (frozenset("li p".split()), frozenset("ul ol menu table".split())),
    "dt": (frozenset("dt dd p".split()), frozenset("dl table".split())),
    "dd": (frozenset("dt dd p".split()), frozenset("dl table".split())),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset("td th p".split()), frozenset("tr table".split())),
    "th": (frozenset("td th p".split()), frozenset("tr table".split())),
    "tr": (frozenset("tr td th caption".split()), frozenset(["table"])),
    "tbody": (frozenset("tr td th thead tbody tfoot caption".split()), frozenset(["table"])),
    "body": (frozenset(["head"]), frozenset()),
}
_ENDED["thead"] = _ENDED["tfoot"] = _ENDED["tbody"]
#: Characters after which a cell goes on in a new line, if another cell stands beside it.
CELL_WIDTH = 40
#: A line that cannot be broken, such as an address, widens its column up to this.
COLUMN_WIDTH = 400


class _Lines:
    """Text with collapsed gaps and at most one blank line between blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.gap, self.lead = 0, False, ""

    def end_line(self, lines: int = 1) -> None:
        self.breaks, self.gap = max(self.breaks, lines), False

    def add(self, text: str, indent: int) -> None:
        if self.breaks:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.breaks = 0
            self.parts.append("  " * indent + self.lead)
            self.lead = ""
        elif self.gap:
            self.parts.append(" ")
        self.gap = False
        self.parts.append(text)

    def words(self, text: str, indent: int) -> None:
        text = _GAPS.sub(" ", text)
        inner = text.strip(" ")
        self.gap |= text[:1] == " " and not self.breaks
        if inner:
            self.add(inner, indent)
            self.gap = text[-1] == " "


class _Table:
    def __init__(self) -> None:
        self.rows: list[dict[int, str]] = []
        self.below: dict[int, int] = {}  # column: further rows that a tall cell covers
        self.cell: tuple[int, _Lines] | None = None

    def row(self) -> None:
        self.rows.append({})
        self.covered = set(self.below)
        self.below = {c: n - 1 for c, n in self.below.items() if n > 1}
        self.column = 0

    def open(self, across: int, down: int) -> _Lines:
        if not self.rows:
            self.row()
        while self.column in self.covered:
            self.column += 1
        self.cell = (self.column, _Lines())
        self.cell[1].breaks = 1
        if down > 1:
            self.below.update(dict.fromkeys(range(self.column, self.column + across), down - 1))
        self.column += across
        return self.cell[1]

    def close(self) -> None:
        if self.cell:
            self.rows[-1][self.cell[0]] = "".join(self.cell[1].parts)
            self.cell = None

    def lines(self) -> Iterator[str]:
        columns = sorted({column for row in self.rows for column, text in row.items() if text})
        rows = [[_broken(row.get(c, ""), c != columns[-1]) for c in columns] for row in self.rows]
        fitting = lambda k: (len(line) for row in rows for line in row[k] if len(line) <= COLUMN_WIDTH)
        widths = [max(fitting(k), default=0) for k in range(len(columns))]
        for cells in rows:
            for k in range(max(map(len, cells), default=0)):
                line = "  ".join((cell[k] if k < len(cell) else "").ljust(width) for width, cell in zip(widths, cells, strict=True))
                if line.strip():
                    yield line.rstrip()


def _broken(text: str, narrow: bool) -> list[str]:
    """The lines of a cell; in a ``narrow`` one long lines are broken at single spaces."""
    lines = []
    for line in text.split("\n"):
        while narrow and len(line) > CELL_WIDTH and "  " not in line:
            at = line.rfind(" ", 1, CELL_WIDTH + 1)
            at = at if at > 0 else line.find(" ", CELL_WIDTH)
            if at < 0:
                break
            lines.append(line[:at])
            line = line[at + 1 :]
        lines.append(line)
    return lines


def _span(attributes: dict[str, str], name: str) -> int:
    value = attributes.get(name, "1")
    return min(max(int(value), 1), 1000) if value.isascii() and value.isdigit() and len(value) < 9 else 1


class _Page:
    def __init__(self) -> None:
        self.out = [_Lines()]
        self.out[0].breaks = 1
        self.stack: list[tuple[str, bool, bool]] = []  # name, removed from the page, visible
        self.places: dict[str, list[int]] = {}  # where on the stack each name is open
        self.tables: list[_Table] = []
        self.lists: list[int | None] = []  # the next number, none for marks
        self.unshown = self.as_typed = 0

    def visible(self) -> bool:
        return not self.stack or self.stack[-1][2]

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.close_to(len(self.stack) - 1)

    def text(self, raw: str) -> None:
        if self.unshown and raw.strip(" \t\n\r\f"):
            self.end_head()
        if not raw or self.unshown or not self.visible() or self.tables and not self.tables[-1].cell and not raw.strip():
            return
        text = unescape(raw) if "&" in raw else raw
        if not self.as_typed:
            self.out[-1].words(text, len(self.lists) - 1 if self.lists else 0)
            return
        for k, line in enumerate(text.replace("\r\n", "\n").split("\n")):
            if k:
                self.out[-1].parts.append("\n") if self.out[-1].parts and not self.out[-1].breaks else None
            if line:
                self.out[-1].add(line, 0)

    def start(self, name: str, raw: str) -> None:
        if name not in IN_HEAD:
            self.end_head()
        ended, limits = _ENDED.get(name, (None, None))
        if ended:
            limit = self.last_open(limits)
            above = [places[k] for n in ended if (places := self.places.get(n)) and (k := bisect_right(places, limit)) < len(places)]
            if above:
                self.close_to(min(above))
        attributes = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTES.finditer(raw)} if raw.strip(" /") else {}
        style, closed = attributes.get("style", ""), "open" not in attributes
        unshown = name in UNSHOWN or "hidden" in attributes or bool(_REMOVED.search(style)) or name == "dialog" and closed
        if name != "summary" and self.stack and self.stack[-1][0] == "details" and not self.visible():
            unshown = True
        # What is hidden keeps its place, and elements inside it can be visible again.
        visible = self.visible()
        if visibility := _VISIBILITY.search(style):
            visible = visibility[1].lower() == "visible"
        elif name == "summary" and self.stack and self.stack[-1][0] == "details":
            visible = len(self.stack) < 2 or self.stack[-2][2]
        elif name == "details" and closed:
            visible = False
        if name == "br" and not self.unshown and not unshown:
            line = self.out[-1]
            line.end_line(min(line.breaks + 1, 2))
        elif name in VOID:
            if name == "hr":
                self.out[-1].end_line()
        else:
            self.places.setdefault(name, []).append(len(self.stack))
            self.stack.append((name, unshown, visible))
            self.unshown += unshown
            if not self.unshown:
                self.begin(name, attributes)

    def begin(self, name: str, attributes: dict[str, str]) -> None:
        if name in BLOCKS:
            nested = name in ("ul", "ol") and self.lists
            self.out[-1].end_line(2 if name in SET_OFF and not nested else 1)
        if name in ("ul", "ol", "menu"):
            self.lists.append(1 if name == "ol" else None)
        elif name == "li":
            number = self.lists[-1] if self.lists else None
            self.out[-1].lead = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
        elif name == "pre":
            self.as_typed += 1
        elif name == "table":
            self.tables.append(_Table())
        elif name == "tr" and self.tables:
            self.tables[-1].row()
        elif name in ("td", "th") and self.tables:
            self.out.append(self.tables[-1].open(_span(attributes, "colspan"), _span(attributes, "rowspan")))

    def close_to(self, at: int) -> None:
        while len(self.stack) > at:
            name, unshown, _ = self.stack.pop()
            self.places[name].pop()
            if not self.unshown:
                self.finish(name)
            self.unshown -= unshown

    def finish(self, name: str) -> None:
        if name in ("td", "th") and self.tables and self.tables[-1].cell:
            self.out.pop()
            self.tables[-1].close()
        elif name == "table" and self.tables:
            for line in self.tables.pop().lines():
                self.out[-1].add(line, 0)
                self.out[-1].end_line()
        elif name in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        elif name == "li":
            self.out[-1].lead = ""
        elif name == "pre":
            self.as_typed -= 1
        if name in BLOCKS:
            nested = name in ("ul", "ol") and self.lists
            self.out[-1].end_line(2 if name in SET_OFF and not nested else 1)

    def end(self, name: str) -> None:
        places = self.places.get(name)
        if places and (name in ("table", "body", "html") or places[-1] >= self.last_open(("td", "th", "table"))):
            self.close_to(places[-1])

    def last_open(self, names: Iterable[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)


def render(html: str) -> str:
    """The page's visible text. Broken markup is read as far as it makes sense; nothing raises."""
    page, at = _Page(), 0
    while found := _TAG.search(html, at):
        page.text(html[at: found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            page.end(name)
            continue
        page.start(name, found[3])
        if name in RAW:
            close = re.compile(rf"</{name}[\s/>]", re.I).search(html, at)
            page.text(html[at: close.start() if close else len(html)])
            at = close.start() if close else len(html)
    page.text(html[at:])
    page.close_to(0)
    return "".join(page.out[0].parts)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` for every row of ``pages`` (``page_id``, ``html``).

    Null and empty pages have an empty text; repeated rows are rendered alike; other columns
    are ignored.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(html) if html else "" for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("html").cast("string")).mapInArrow(rendered, "page_id long, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
