"""Extract links and body text from HTML pages.

Regular expressions cannot handle nested or unclosed elements, so both column functions run the standard
library's HTML parser in Arrow UDFs.
"""

import re
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that have no end tag, and elements whose content is not text.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
CODE_TAGS = {"script", "style"}

# Matches oversized numeric character references, which can raise on integer conversion.
OVERSIZED_ENTITY_PATTERN = re.compile("&#[0-9]{100,};?")

WHOLE_PAGE = "page"


class Container(NamedTuple):
    """A named selector for a page's body text: the first ``tag`` whose ``attribute`` contains a ``pattern`` match."""

    name: str
    tag: str
    attribute: str
    pattern: str


@dataclass
class _Element:
    tag: str
    attributes: dict
    start: int
    end: int | None = None


class _Page(HTMLParser):
    """A parsed page: ``pieces`` holds trimmed text fragments and ``elements`` holds index ranges into them.

    An element without an end tag closes with its parent or at the end of the page.
    """

    def __init__(self, html: str):
        super().__init__()
        self.pieces, self.elements = [], []
        self._open = []
        self._open_tags = Counter()
        self._pending = []
        self.feed(OVERSIZED_ENTITY_PATTERN.sub("\ufffd", html))
        # Flush the remaining buffer as text, unless the page was truncated inside a tag or comment.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_piece()

    def text_of(self, element: _Element) -> list[str]:
        return self.pieces[element.start : element.end]

    def _end_piece(self, _markup: str = "") -> None:
        if fragment := "".join(self._pending).strip():
            self.pieces.append(fragment)
        self._pending.clear()

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_piece

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].tag in CODE_TAGS):
            self._pending.append(data)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_piece()
        if tag not in VOID_TAGS:
            self.elements.append(_Element(tag, dict(attrs), len(self.pieces)))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_piece()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self.pieces)
            self._open_tags[element.tag] -= 1


def find_links(html: str, href_substring: str = "") -> list[dict]:
    """Return the ``href`` and ``text`` of every anchor whose URL contains ``href_substring``.

    Text fragments are joined without a separator. Text is only built for matching anchors, because an unclosed
    anchor can span the rest of the page.
    """
    page = _Page(html)
    return [
        {"href": href, "text": "".join(page.text_of(element))}
        for element in page.elements
        if element.tag == "a"
        and (href := element.attributes.get("href"))
        and href_substring in href
    ]


def find_body(html: str, containers: Sequence[Container]) -> dict:
    """Return the name and space-joined ``text`` of the first matching ``container``, falling back to the whole page."""
    page = _Page(html)
    for name, tag, attribute, pattern in containers:
        for element in page.elements:
            if element.tag == tag and re.search(
                pattern, element.attributes.get(attribute) or ""
            ):
                return {"container": name, "text": " ".join(page.text_of(element))}
    return {"container": WHOLE_PAGE, "text": " ".join(page.pieces)}


def links(html: Column | str, href_substring: str = "") -> Column:
    """Apply ``find_links`` to a column, returning an array of structs. Null is treated as an empty page."""
    arrow_type = pa.list_(pa.struct({"href": pa.string(), "text": pa.string()}))

    @arrow_udf("array<struct<href: string, text: string>>")
    def page_links(pages: pa.Array) -> pa.Array:
        return pa.array(
            [find_links(page.as_py() or "", href_substring) for page in pages],
            arrow_type,
        )

    return page_links(html)


def extract_body(html: Column | str, containers: Sequence[Container]) -> Column:
    """Apply ``find_body`` to a column, returning a struct. Null is treated as an empty page."""
    arrow_type = pa.struct({"container": pa.string(), "text": pa.string()})

    @arrow_udf("container string, text string")
    def page_body(pages: pa.Array) -> pa.Array:
        return pa.array(
            [find_body(page.as_py() or "", containers) for page in pages], arrow_type
        )

    return page_body(html)
