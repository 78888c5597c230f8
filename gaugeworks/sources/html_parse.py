"""Extract the first visible data table of an HTML page.

A small, tolerant reader written with the standard library.  It
behaves like a browser-grade table reader for the markup exports use:

* tag and attribute case, unclosed ``td``/``th``/``tr`` and entities do not
  matter; tags inside a cell contribute their text; ``br`` is white space;
* the table used is the first one that holds text and is not hidden with
  ``display:none``; tables nested inside it are ignored.  A table that only
  lays out others holds no text of its own, so the first inner one counts;
* ``thead`` rows, or else the leading rows made only of ``th`` cells, are
  headers; ``tfoot`` rows are data; a row without cells is no row;
* ``rowspan`` and ``colspan`` repeat the cell text into the spanned slots;
* cell text is trimmed and inner white space (no-break spaces included)
  becomes one space.

It runs inside Spark tasks, one page at a time, and is called from
:mod:`gaugeworks.sources.html_tables`.  Pages are split into tokens (tags,
comments, raw-text blocks, text) by one compiled regular expression, which
keeps the per-character work in C; the table logic only sees tags and text.
Most rows of an export are bare ``td`` cells with text, and such a row is one
token: it reads the same as its tags one by one, in a fraction of the time.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Tokens of an HTML page: comments and declarations, raw-text elements whose
# content is not markup, tags, and text runs.
_MARKUP = (
    r"<!--.*?(?:-->|$)"
    r"|<![^>]*>?"
    r"|<\?[^>]*>?"
    r"|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r"|</?[a-zA-Z][^>]*>?"
    r"|<"
    r"|[^<]+"
)
_TAGS = re.compile(_MARKUP, re.S | re.I)
# The same, with a whole row of bare cells as one token.  Letters of both cases are
# written out, as matching without regard to case is slow on the text between them.
_ROW = r"(?P<row>(?-i:<[tT][rR]>\s*(?:<[tT][dD]>[^<]*</[tT][dD]>\s*)+</[tT][rR]>\s*))"
_TOKENS = re.compile(f"{_ROW}|{_MARKUP}", re.S | re.I)
_CELL_TEXT = re.compile(r"<[tT][dD]>([^<]*)")
_TAG = re.compile(r"<(/?)\s*([a-zA-Z][-a-zA-Z0-9:]*)(.*?)(/?)>?$", re.S)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

_NUMBER = re.compile(r"[ \t\n\f\r]*\+?0*([1-9][0-9]*)")
# The most rows and columns that a cell may span.
_MAX_ROWSPAN = 65534
_MAX_COLSPAN = 1000

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_ROW_GROUPS = {"thead", "tbody", "tfoot"}
# How much of a table a tag encloses; what stands inside cells has no entry.
_LEVEL = {"td": 1, "th": 1, "tr": 2, "thead": 3, "tbody": 3, "tfoot": 3, "table": 4}


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden":
            return True
        if name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def _span(attrs: list[tuple[str, str | None]], name: str, limit: int) -> int:
    """The leading digits of a span as browsers read them: at most ``limit``, 1 if there are none."""
    for key, value in attrs:
        if key == name and (number := _NUMBER.match(value or "")):
            digits = number.group(1)
            return min(limit, int(digits)) if len(digits) < 10 else limit
    return 1


def _unescape(text: str) -> str:
    """``text`` with its entities replaced; as it is if one has more digits than a number may."""
    try:
        return html.unescape(text)
    except ValueError:
        return text


def _one_line(text: str) -> str:
    return " ".join(text.split())


@dataclass
class _Cell:
    header: bool
    rowspan: int
    colspan: int
    parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return _one_line("".join(self.parts))


@dataclass
class _Row:
    section: str | None
    cells: list[_Cell] = field(default_factory=list)
    # The texts of a row of bare cells, which has no ``cells``.
    bare: list[str] = field(default_factory=list)


@dataclass
class _Table:
    hidden: bool
    nested: bool
    rows: list[_Row] = field(default_factory=list)
    section: str | None = None
    row: _Row | None = None
    cell: _Cell | None = None
    inner: _Table | None = None

    def close_cell(self) -> None:
        self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def open_row(self) -> None:
        self.close_row()
        self.row = _Row(self.section)

    def add_bare_row(self, markup: str) -> None:
        self.close_row()
        self.rows.append(_Row(self.section, bare=[_one_line(_unescape(text)) for text in _CELL_TEXT.findall(markup)]))

    def open_cell(self, header: bool, attrs) -> None:
        self.close_cell()
        if self.row is None:
            self.open_row()
        self.cell = _Cell(header, _span(attrs, "rowspan", _MAX_ROWSPAN), _span(attrs, "colspan", _MAX_COLSPAN))
        self.row.cells.append(self.cell)

    def has_text(self) -> bool:
        return any(any(r.bare) or any(c.text() for c in r.cells) for r in self.rows)


class _Found(Exception):
    """Raised to stop reading once the wanted table is complete."""


@dataclass
class ParsedTable:
    """The chosen table: header rows, data rows and width (spans expanded)."""

    width: int
    header: list[list[str | None]]
    data: list[list[str | None]]


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for name, value in _ATTR.findall(text):
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        out.append((name.lower(), _unescape(value) if value else (value if value else None)))
    return out


class _TableReader:
    def __init__(self) -> None:
        self.tables: list[_Table] = []
        self.hidden_stack: list[str] = []
        self.found: _Table | None = None

    def feed(self, page: str, tokens: re.Pattern[str] = _TOKENS) -> None:
        for match in tokens.finditer(page):
            token = match.group(0)
            if match.lastgroup == "row":
                if self.hidden_stack:  # its tags may end what is hidden
                    self.feed(token, _TAGS)
                elif (table := self._active_table()) is not None:
                    table.add_bare_row(token)
                continue
            if token[0] != "<" or token == "<":
                self.handle_data(_unescape(token))
                continue
            raw = match["raw"]
            if raw is not None:
                name = raw.lower()
                self.handle_starttag(name, [])
                self.handle_endtag(name)
                continue
            if token.startswith(("<!", "<?")):
                continue
            tag = _TAG.match(token)
            if tag is None:
                self.handle_data(_unescape(token))
                continue
            closing, name, rest, selfclose = tag.groups()
            name = name.lower()
            if closing:
                self.handle_endtag(name)
            elif selfclose or rest.rstrip().endswith("/"):
                self.handle_startendtag(name, _attrs(rest.rstrip().rstrip("/")))
            else:
                self.handle_starttag(name, _attrs(rest))

    # -- element handling -------------------------------------------------
    def _ends_hidden(self, tag: str, starts: bool) -> bool:
        """A table tag ends an unclosed hidden element that it cannot stand in."""
        if not self.tables or "table" in self.hidden_stack or (starts and tag == "table"):
            return False
        return _LEVEL.get(tag, 0) >= max(1, _LEVEL.get(self.hidden_stack[0], 0) + (not starts))

    def handle_starttag(self, tag, attrs):
        if self.hidden_stack and self._ends_hidden(tag, True):
            self.hidden_stack.clear()
        if self.hidden_stack:
            if tag not in _VOID:
                self.hidden_stack.append(tag)
            return
        hidden = _is_hidden(attrs)
        if tag == "table":
            outer = self.tables[-1] if self.tables else None
            # A hidden table is tracked too, so that its end tag closes it.
            self.tables.append(_Table(hidden=hidden or (outer is not None and outer.hidden), nested=outer is not None))
            return
        if hidden and tag not in _VOID:
            self.hidden_stack.append(tag)
            return
        table = self._active_table()
        if table is None:
            return
        if tag in _ROW_GROUPS:
            table.close_row()
            table.section = tag
        elif tag == "tr":
            table.open_row()
        elif tag in ("td", "th"):
            table.open_cell(tag == "th", attrs)
        elif tag == "br" and table.cell is not None:
            table.cell.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            table = self._active_table()
            if table is not None and table.cell is not None and not self.hidden_stack:
                table.cell.parts.append(" ")
            return
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.hidden_stack and tag not in self.hidden_stack and self._ends_hidden(tag, False):
            self.hidden_stack.clear()
        if self.hidden_stack:
            if tag in self.hidden_stack:
                while self.hidden_stack and self.hidden_stack.pop() != tag:
                    pass
            return
        if tag == "table":
            if not self.tables:
                return
            table = self.tables.pop()
            table.close_row()
            self._consider(table)
            return
        table = self._active_table()
        if table is None:
            return
        if tag in ("td", "th"):
            table.close_cell()
        elif tag == "tr":
            table.close_row()
        elif tag in _ROW_GROUPS:
            table.close_row()
            table.section = None

    def handle_data(self, data):
        if self.hidden_stack:
            return
        table = self._active_table()
        if table is not None and table.cell is not None:
            table.cell.parts.append(data)

    # -- helpers ------------------------------------------------------------
    def _active_table(self) -> _Table | None:
        """The innermost open table, unless content belongs to an ignored one."""
        if not self.tables:
            return None
        return None if self.tables[-1].hidden else self.tables[-1]

    def _consider(self, table: _Table) -> None:
        """Hand a closed table, or else the first inside it, to the one around it."""
        first = table if not table.hidden and table.has_text() else table.inner
        if first is None:
            return
        if self.tables:
            self.tables[-1].inner = self.tables[-1].inner or first
        else:
            self.found = first
            raise _Found()

    def finish(self) -> _Table | None:
        # Tables left open at the end of the page are closed innermost first.
        while self.tables and self.found is None:
            table = self.tables.pop()
            table.close_row()
            try:
                self._consider(table)
            except _Found:
                break
        return self.found


def _expand(rows: list[_Row]) -> list[tuple[bool, list[str]]]:
    """Apply rowspan and colspan; return (all_th, texts) per row.

    A span makes no row longer than the widest span allowed, and ends with
    the table's last row.
    """
    pending: dict[int, list] = {}  # column -> [text, rows left]
    out = []

    def take_pending(col: int, cells: list) -> None:
        text, left = pending[col]
        cells.append(text)
        if left <= 1:
            del pending[col]
        else:
            pending[col][1] = left - 1

    for row in rows:
        if row.bare and not pending:
            out.append((False, row.bare))
            continue
        cells: list[str] = []
        col = 0
        for cell in row.cells or [_Cell(False, 1, 1, [text]) for text in row.bare]:
            while col in pending:
                take_pending(col, cells)
                col += 1
            text = cell.text()
            for _ in range(min(cell.colspan, max(1, _MAX_COLSPAN - col))):
                cells.append(text)
                if cell.rowspan > 1:
                    pending[col] = [text, cell.rowspan - 1]
                col += 1
        for extra in sorted(c for c in pending if c >= col):
            take_pending(extra, cells)
        all_th = bool(row.cells) and all(c.header for c in row.cells)
        out.append((all_th, cells))
    return out


def first_table(page: str) -> ParsedTable | None:
    """Read the first visible table holding text, or None when there is none."""
    reader = _TableReader()
    try:
        reader.feed(page)
    except _Found:
        pass
    table = reader.found if reader.found is not None else reader.finish()
    if table is None:
        return None
    table.rows = [r for r in table.rows if r.cells or r.bare]
    expanded = _expand(table.rows)
    width = max((len(cells) for _, cells in expanded), default=0)
    sections = [r.section for r in table.rows]
    has_thead = any(s == "thead" for s in sections)
    header: list[list[str | None]] = []
    data: list[list[str | None]] = []
    leading = True
    for (all_th, cells), section in zip(expanded, sections):
        texts: list[str | None] = list(cells)
        if has_thead:
            is_header = section == "thead"
        else:
            is_header = leading and all_th
            leading = leading and all_th
        if is_header:
            header.append(texts)
        else:
            data.append(texts + [None] * (width - len(texts)))
    return ParsedTable(width=width, header=header, data=data)
