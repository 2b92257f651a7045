"""Single-pass HTML parser that extracts the page fields used by the jobs.

This step runs in Python because Spark's `xpath` functions reject ordinary HTML, and its regular expressions
cannot handle implied end tags or nested tables. Values are returned as strings for Spark to parse.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

# Selectors and markers that locate fields in the site's pages.
DATA_TABLE_ID = "tb"
HEADER_ROWS = 2
LADDER_CLASSES = frozenset({"e2", "o2"})
LADDER_COUNTRY_CELL = 4
FORM_VALUE_CELL = 2
NEXT_LABEL = "Next"
MAP_MARKER = "var mymap = L.map"
MAP_CENTRE = re.compile(r"center:\s*\[([0-9.-]+),\s*([0-9.-]+)\]")

PAGE_FIELDS = (
    "data_rows",
    "ladder_rows",
    "form_values",
    "latitude_text",
    "longitude_text",
    "next_href",
)

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROW_BOUNDARIES = frozenset("tr thead tbody tfoot".split())

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE

# Matches a tag's attributes and closing bracket. A `>` inside a quoted value does not end the tag.
_TAG_END = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""

# Fast path: most of a page is rows with only text and inline tags in their cells, so match each as one token.
_INLINE_TAG = r"""</?(?:a|b|i|br|img|span)(?:\ [a-z]++="[^"<]*+")*+>"""
_PLAIN_CELL = re.compile(rf"<td>(?:{_INLINE_TAG})*+([^<]*+)", _FLAGS)
_PLAIN_ROW = rf"""tr(?:\ class="[a-z]*+")?>
    (?:<td>[^<]*+(?:</td>|(?:{_INLINE_TAG}[^<]*+)*+(?:</td>)?+))++
    (?:</tr>|(?=<tr[\s>]))"""

_TOKEN = re.compile(
    rf"""<(?:
        ({_PLAIN_ROW})
      | (script|style|textarea|title)(?=[\s/>]){_TAG_END}((?:[^<]++|<(?!/\2[\s/>]))*+)[^>]*+>?
      | (/?)([a-z][^\s/>]*+){_TAG_END}
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )([^<]*+(?:<(?![a-z/!?])[^<]*+)*+)    # the text up to the next token""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_QUERY_AMPERSAND = re.compile(r"&(?=\w+=)", re.ASCII)

# The capture groups of a single `_TOKEN` match.
_Token = tuple[str, ...]


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:  # Raised for a numeric entity with thousands of digits.
        return text


def _get_attribute(attributes: str, target_name: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            value = double_quoted or single_quoted or unquoted
            # In an attribute, `&copy=1` is a URL parameter and not an entity.
            return (
                _unescape_html(_QUERY_AMPERSAND.sub("&amp;", value))
                if "&" in value
                else value
            )
    return None


def _may_contain_next_label(markup: str) -> bool:
    return NEXT_LABEL in markup or "&#" in markup


def _get_opened_tag(token: _Token) -> str | None:
    """Return the name of the element a token opens (the parent of its text), or None if it opens none."""
    *_, closing_slash, tag, _, _ = token
    return (
        None
        if closing_slash or not tag or tag.lower() in _VOID_ELEMENTS
        else tag.lower()
    )


def _iter_next_label_tokens(tokens: list[_Token]) -> Iterator[_Token]:
    """Yield tokens whose text contains the Next label and may be a direct child of an anchor."""
    for token in tokens:
        row, text = token[0], token[-1]
        if row and _may_contain_next_label(row):
            yield from _iter_next_label_tokens(_TOKEN.findall(row))
        if (
            text
            and _may_contain_next_label(text)
            and NEXT_LABEL in _unescape_html(text)
            and _get_opened_tag(token) in ("a", None)
        ):
            yield token


def _select_next_link_tokens(tokens: list[_Token]) -> list[_Token]:
    """Return the tokens that must be parsed to find a page's Next link.

    A label immediately after an anchor's start tag always belongs to that anchor, so one token is enough.
    Otherwise, the whole page must be parsed to determine the label's parent element.
    """
    first_match = next(_iter_next_label_tokens(tokens), None)
    if first_match is None:
        return []
    return [first_match] if _get_opened_tag(first_match) == "a" else tokens


@dataclass
class _Anchor:
    attributes: str
    own_text: str | None = None


@dataclass
class _LadderRow:
    cells: list[str | None]
    outer: _LadderRow | None
    link: _Anchor | None = None

    def as_record(self) -> dict[str, str | None]:
        has_country = len(self.cells) >= LADDER_COUNTRY_CELL
        return {
            "name": self.link and self.link.own_text,
            "href": self.link and _get_attribute(self.link.attributes, "href"),
            "country": self.cells[LADDER_COUNTRY_CELL - 1] if has_country else None,
        }


@dataclass
class _TableScope:
    """Parser state for the open elements in one table, or outside any table."""

    outer: _TableScope | None = None
    holds_data: bool = False
    ladder_row: _LadderRow | None = None
    cells: list[str | None] | None = None
    in_cell: bool = False
    elements: list[str] = field(default_factory=list)
    open_counts: Counter[str] = field(default_factory=Counter)
    anchor: _Anchor | None = None

    def open_element(self, tag: str) -> None:
        self.elements.append(tag)
        self.open_counts[tag] += 1

    def close_element(self, tag: str) -> bool:
        """Close the innermost element with this tag and its descendants. Return False if none is open."""
        closed_tag = None
        while self.open_counts.get(tag) and closed_tag != tag:
            closed_tag = self.elements.pop()
            self.open_counts[closed_tag] -= 1
        return closed_tag is not None

    def close_cell(self) -> None:
        self.in_cell = False
        if self.elements:
            self.elements.clear()
            self.open_counts.clear()

    def close_row(self) -> None:
        self.close_cell()
        self.cells = None
        self.ladder_row = self.outer and self.outer.ladder_row

    def offer_text(self, text: str) -> None:
        """Assign the text to every open cell that has none yet, in this table and its enclosing tables."""
        scope = self
        while scope:
            if scope.in_cell:
                if scope.cells[-1] is not None:
                    return
                scope.cells[-1] = text
            scope = scope.outer


class _PageParser:
    """Streaming parser that extracts page fields by tracking open elements, without building a DOM tree."""

    def __init__(self) -> None:
        self.table_rows: list[list[str | None]] = []
        self.ladder_rows: list[_LadderRow] = []
        self.form_values: list[str] = []
        self.map_script: str | None = None
        self.next_href: str | None = None
        self.scope = _TableScope()
        self.at_first_child = True

    def read(self, tokens: list[_Token]) -> None:
        for row, text_tag, _, content, closing_slash, tag, attributes, text in tokens:
            if closing_slash:
                self.end(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes)
            elif row:
                self.plain_row(row)
            elif text_tag:
                self.text_element(text_tag.lower(), content)
            if text:
                self.text(_unescape_html(text) if "&" in text else text)

    def start(self, tag: str, attributes: str) -> None:
        scope = self.scope
        if tag in ("td", "th"):
            scope.close_cell()
            if tag == "td" and scope.cells is not None:
                scope.cells.append(None)
                scope.in_cell = True
        elif tag in _ROW_BOUNDARIES:
            scope.close_row()
            if tag == "tr":
                self._start_row(attributes)
        elif tag == "a":
            self._start_anchor(attributes)
        elif tag == "table":
            in_data_table = (
                scope.holds_data or _get_attribute(attributes, "id") == DATA_TABLE_ID
            )
            self.scope = _TableScope(scope, in_data_table, scope.ladder_row)
        elif tag not in _VOID_ELEMENTS:
            scope.open_element(tag)
        elif (
            tag == "input"
            and scope.in_cell
            and not scope.elements
            and len(scope.cells) == FORM_VALUE_CELL
        ):
            if (value := _get_attribute(attributes, "value")) is not None:
                self.form_values.append(value)
        self.at_first_child = tag not in _VOID_ELEMENTS

    def _start_row(self, attributes: str) -> None:
        scope = self.scope
        scope.cells = []
        if scope.holds_data:
            self.table_rows.append(scope.cells)
        if attributes and LADDER_CLASSES.intersection(
            (_get_attribute(attributes, "class") or "").split()
        ):
            scope.ladder_row = _LadderRow(scope.cells, scope.ladder_row)
            self.ladder_rows.append(scope.ladder_row)

    def _start_anchor(self, attributes: str) -> None:
        scope = self.scope
        scope.close_element("a")
        scope.open_element("a")
        scope.anchor = _Anchor(attributes)
        row = scope.ladder_row if self.at_first_child else None
        while row and not row.link:
            row.link, row = scope.anchor, row.outer

    def end(self, tag: str) -> None:
        scope = self.scope
        if tag in ("td", "th"):
            scope.close_cell()
        elif tag in _ROW_BOUNDARIES:
            scope.close_row()
        elif tag == "table" and scope.outer:
            self.scope = scope.outer
        elif not scope.close_element(tag):
            return
        self.at_first_child = False

    def text(self, text: str) -> None:
        scope = self.scope
        scope.offer_text(text)
        if (
            scope.elements
            and scope.elements[-1] == "a"
            and scope.anchor.own_text is None
        ):
            scope.anchor.own_text = text
            if self.next_href is None and NEXT_LABEL in text:
                self.next_href = _get_attribute(scope.anchor.attributes, "href") or ""

    def plain_row(self, markup: str) -> None:
        scope = self.scope
        self.start("tr", "")
        if scope.ladder_row or _may_contain_next_label(markup):
            # The row may contain a ladder link or a Next link (possibly entity-encoded), so parse every tag.
            self.read(_TOKEN.findall(markup))
            return
        cell_texts = _PLAIN_CELL.findall(markup)
        scope.cells += [
            text or None
            for text in (
                map(_unescape_html, cell_texts) if "&" in markup else cell_texts
            )
        ]
        scope.close_row()
        if first_text := next(filter(None, cell_texts), None):
            scope.offer_text(_unescape_html(first_text))
        self.at_first_child = False

    def text_element(self, tag: str, content: str) -> None:
        if tag == "script" and self.map_script is None and MAP_MARKER in content:
            self.map_script = content
        if content:
            self.scope.offer_text(
                content if tag in ("script", "style") else _unescape_html(content)
            )
        self.at_first_child = False


def parse_page(markup: str, fields: Collection[str] = PAGE_FIELDS) -> dict[str, object]:
    """Extract `fields` from any markup; by default the data rows, ladder rows, form values, map centre and Next link."""
    parser = _PageParser()
    tokens = _TOKEN.findall(markup)
    parser.read(
        _select_next_link_tokens(tokens) if set(fields) == {"next_href"} else tokens
    )
    centre_match = MAP_CENTRE.search(parser.map_script or "")
    parsed_fields = {
        "data_rows": parser.table_rows[HEADER_ROWS:],
        "ladder_rows": [row.as_record() for row in parser.ladder_rows],
        "form_values": parser.form_values,
        "latitude_text": centre_match and centre_match[1],
        "longitude_text": centre_match and centre_match[2],
        "next_href": parser.next_href,
    }
    return {name: parsed_fields[name] for name in fields}
