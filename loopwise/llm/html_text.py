"""All visible text of HTML pages, laid out as a reader sees it.

Elements are built as a browser would, with end tags that authors may leave
out, and each is laid out when it closes: paragraphs stand apart, list items
get their mark and indent, and the cells of a table line up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.work import map_batches
from loopwise.sources.tables import read_table

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([^\s=/>"'][^\s=/>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_UNSHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_NUMBER = r"""\s*=\s*["']?\s*(\d{1,4})"""
_START, _SPAN = re.compile(rf"(?:^|\s)start{_NUMBER}", re.I), re.compile(rf"(?:^|\s)colspan{_NUMBER}", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in "script style textarea title xmp iframe noembed noframes".split()}
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist object audio video canvas annotation annotation-xml".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title head html".split())
# Of a drawing, only these show text, unless they lie in a part that is kept for later use.
DRAWN, UNDRAWN = {"text", "foreignobject"}, set("defs symbol clippath mask pattern marker desc metadata".split())
_SELECT_END = re.compile(r"</select(?=[\s/>])", re.I)
_OPTION = re.compile(r"""<option(?=[\s/>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>(.*?)(?=</?(?:option|optgroup|select)(?=[\s/>])|$)""", re.I | re.S)
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
BLOCKS = APART | set("html body div section article aside header footer nav main address details summary figcaption form legend "
                     "li dt dd caption thead tbody tfoot tr td th center hgroup".split())
# Elements that a start tag closes if they are open, and the elements past which it doesn't look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
CLOSES |= {name: ({"p"}, {"td", "th", "caption", "table", "li", "div", "button"}) for name in
           APART | set("div section article aside header footer nav main address details form center hr".split())}
WIDEST = 40


def _hides(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it."""
    if not _MAY_HIDE.search(attributes):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _UNSHOWN.search(unescape("".join(values)))):
            return True
    return False


def _chosen(attributes: str, content: str) -> str:
    """What a closed list shows: the selected option or else the first one that can be; an open list shows all."""
    names = lambda found: {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(found)}
    options = [(names(found), re.sub(r"<[^>]*>", "", text)) for found, text in _OPTION.findall(content)]
    own = names(attributes)
    if "multiple" in own or own.get("size", "1").strip() not in ("", "0", "1"):
        return " ".join(text.strip() for _, text in options)
    selected = [text for found, text in options if "selected" in found]
    return selected[-1] if selected else next((text for found, text in options if "disabled" not in found), "")


class _Box:
    """An open block: its finished lines and the text of the current one."""

    __slots__ = ("cells", "count", "gap", "inline", "lines", "rows")

    def __init__(self):
        self.lines, self.inline, self.gap = [], [], False
        self.rows, self.cells, self.count = [], [], 0

    def end_line(self, keep: bool = False) -> None:
        if self.inline:
            text = "".join(self.inline)
            self.inline = []
            if keep:
                self.put(text.removeprefix("\n").rstrip("\n").split("\n"))
            elif text := _SPACE.sub(" ", text).strip():
                self.put([text])

    def put(self, lines: list[str], apart: bool = False) -> None:
        if not lines:
            return
        if self.lines and (apart or self.gap):
            self.lines.append("")
        if self.lines:
            self.lines.extend(lines)
        else:
            self.lines = lines
        self.gap = apart


def _table_lines(rows: list[list[str]]) -> list[str]:
    """Pad cells to their column; cells longer than a column may be wide don't widen it."""
    widths = [max((len(c) for c in column if len(c) <= WIDEST), default=0)
              for column in ([row[i] for row in rows if i < len(row)] for i in range(max(map(len, rows), default=0)))]
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows]


def _close(name: str, attributes: str, box: _Box, parent: _Box) -> None:
    """Lay a finished block out inside its parent."""
    box.end_line(keep=name == "pre")
    parent.end_line()
    if name in ("td", "th"):
        span = _SPAN.search(attributes)
        parent.cells += [" ".join(filter(None, box.lines))] + [""] * (min(int(span[1]), 1000) - 1 if span and int(span[1]) else 0)
    elif name == "tr" and box.cells:
        parent.rows.append(box.cells)
        parent.put(box.lines)
    elif name in ("thead", "tbody", "tfoot"):
        parent.rows += box.rows
        parent.put(box.lines)
    elif name == "table":
        parent.put(box.lines + _table_lines(box.rows), apart=True)
    elif name == "li":
        mark = f"{parent.count}. " if parent.count > 0 else "- "
        parent.count += parent.count > 0
        parent.put([(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(box.lines)])
    elif name in ("dd", "blockquote"):
        parent.put([f"  {line}" if line else "" for line in box.lines], apart=name == "blockquote")
    else:
        parent.put(box.lines, apart=name in APART)


def render(page: str) -> str:
    """The visible text of one page."""
    root = _Box()
    stack = [("", "", root, False, False)]  # name, attributes, box, hidden, preformatted
    opened = Counter()

    def open_(name: str, *rest) -> None:
        opened[name] += 1
        stack.append((name, *rest))

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            name, attributes, box, hidden, _ = stack.pop()
            opened[name] -= 1
            if name in BLOCKS and not hidden:
                _close(name, attributes, box, stack[-1][2])

    def find(names: set[str], limits: set[str]) -> int:
        # Most end tags without a start are told by the counts, however deep the page is.
        if not any(opened[name] for name in names):
            return 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                return depth
            if stack[depth][0] in limits:
                break
        return 0

    def say(text: str) -> None:
        if stack[-1][0] == "head" and text.strip():
            close_to(len(stack) - 1)
        if text and not stack[-1][3]:
            stack[-1][2].inline.append(unescape(text) if "&" in text else text)

    at, end = 0, len(page)
    while at < end:
        start = page.find("<", at)
        if start < 0:
            say(page[at:])
            break
        say(page[at:start])
        follow = page[start + 1:start + 2]
        if follow in ("!", "?"):
            close = "-->" if page.startswith("<!--", start) else ">"
            stop = page.find(close, start + 2)
            at = stop + len(close) if stop >= 0 else end
            continue
        if not follow.isascii() or not (follow.isalpha() or follow == "/"):
            say("<")
            at = start + 1
            continue
        tag = _TAG.match(page, start) or _LOOSE_TAG.match(page, start)
        if not tag:
            # "</" without a name is a comment; a tag that never ends hides the rest, as in browsers.
            stop = page.find(">", start)
            at = stop + 1 if stop >= 0 else end
            continue
        at = tag.end()
        ending, name, attributes = tag[1], tag[2].lower(), tag[3]
        if ending:
            depth = find({name}, {"table", "td", "th"} if name not in ("table", "tr", "td", "th", "thead", "tbody", "tfoot", "body", "html") else set())
            if depth:
                close_to(depth)
            continue
        if stack[-1][0] == "head" and name not in IN_HEAD:
            close_to(len(stack) - 1)
        if name in CLOSES and (depth := find(*CLOSES[name])):
            close_to(depth)
        _, _, box, hidden, kept = stack[-1]
        if name in VOID:
            if name in ("br", "hr") and not hidden:
                if kept:
                    box.inline.append("\n")
                else:
                    box.end_line()
            continue
        if attributes.endswith("/") and (hidden == "drawing" or name in ("svg", "math")):
            continue
        if hidden == "drawing" and name in DRAWN:
            hidden = False
            box.inline.append(" ")
        elif hidden == "drawing" and name in UNDRAWN:
            hidden = True
        if name in UNSEEN or _hides(attributes):
            hidden = True
        elif name == "svg":
            hidden = hidden or "drawing"
        if name == "select":
            stop = _SELECT_END.search(page, at)
            say(_chosen(attributes, page[at:stop.start() if stop else end]) if not hidden else "")
            at = page.find(">", stop.start()) + 1 or end if stop else end
            continue
        if name in RAW:
            stop = RAW[name].search(page, at)
            if not hidden:
                say(page[at:stop.start() if stop else end])
            at = page.find(">", stop.start()) + 1 or end if stop else end
            continue
        if name in ("tr", "td", "th", "thead", "tbody", "tfoot") and not find({"table"}, set()):
            name = "div"
        elif name in ("td", "th") and stack[-1][0] != "tr":
            open_("tr", "", _Box(), hidden, kept)
        if name in BLOCKS:
            box = _Box()
            if name == "ol":
                first = _START.search(attributes)
                box.count = int(first[1]) if first else 1
        open_(name, attributes, box, hidden, kept or name == "pre")
    close_to(1)
    root.end_line()
    return "\n".join(root.lines)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if page is None else render(page) for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])


def visible_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Return ``page_id, text`` with all the text that a reader of each page sees.

    Hidden are scripts, styles, the head, templates, fallbacks for missing
    features, options that aren't chosen and elements with ``hidden``, ``display: none`` or ``visibility:
    hidden``.  Null gives null and an empty page an empty text; broken markup
    never fails.  Ids may be null or repeated.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(html_column).cast("string").alias("html"))
    return map_batches(rows, _rendered, "page_id long, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return visible_text(read_table(spark, data_dir, "pages"))
