"""Extract the main text of web pages by comparing each page with its nearest neighbour.

Pages are sorted by host and URL path, so a page's neighbour is most often made from the
same template. The text lines of both are aligned by their longest common subsequence;
lines they share are template text and are deleted. Elements that name their own purpose
need no comparison: menus, forms, adverts, notices and comments are left out, and what an
``article`` or ``main`` element holds is kept, also where two pages carry the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.tables import map_batches

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
MAIN = frozenset(("article", "main"))
# Elements that a tag of the same kind ends when their end tag is missing.
IMPLIED_END = frozenset("p li dt dd tr td th option".split())
# Shared lines beyond this share of a page's open text mean a copy, not a template.
COPY_SHARE = 0.5


class _Lines(HTMLParser):
    """Collects text lines with a flag: whether they are in the page's marked main part."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, left out, in main

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.open[-1][2]))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if tag in IMPLIED_END and self.open[-1][0] == tag:
            self.open.pop()
        _, out, main = self.open[-1]
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        main_tag = tag in MAIN or named.get("role") == "main"
        out = out or tag in FURNITURE or (tag == "header" and not main) or (
            tag not in ("html", "body") and not main_tag
            and (named.get("role") in FURNITURE_ROLES or (names != " " and FURNITURE_WORDS.search(names) is not None))
        )
        self.open.append((tag, out, main or main_tag))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return  # a stray end tag

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def lines_of(html: str | None) -> list[tuple[str, bool]]:
    """The page's text lines outside furniture; only the main part's if it has one."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    main = [line for line in parser.lines if line[1]]
    return main or parser.lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    places: dict[str, int] = {}
    for at, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1
    row, rows = full, [full]
    for line in own:  # one bit per line of the other page; zeros mark where the length grows
        hits = row & places.get(line, 0)
        row = ((row + hits) | (row - hits)) & full
        rows.append(row)

    def zeros(row: int, upto: int) -> int:
        return upto - (row & ((1 << upto) - 1)).bit_count()

    common, at = set(), len(other)
    for i in range(len(own), 0, -1):
        while at and zeros(rows[i], at) == zeros(rows[i], at - 1):
            at -= 1
        if at and zeros(rows[i - 1], at) < zeros(rows[i], at):
            common.add(i - 1)
            at -= 1
    return common


def main_text(own: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The page's lines without those that the neighbour shares outside a marked main part."""
    open_ = [i for i, (_, main) in enumerate(own) if not main]
    if open_ and neighbour:
        shared = shared_lines([own[i][0] for i in open_], [text for text, _ in neighbour])
        size = sum(len(own[i][0]) for i in open_)
        if sum(len(own[open_[i]][0]) for i in shared) <= COPY_SHARE * size:
            own = [line for i, line in enumerate(own) if i not in {open_[k] for k in shared}]
    return " ".join(text for text, _ in own)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page (``page_id``, ``url``, ``html``).

    Null and empty pages have an empty text. A page is compared with the one before it in
    URL order on its host, the first one with the next; pages alone on a host, or alone of
    their host in a sorted partition, keep all open lines. Other columns are ignored.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^?#]*)", 0)
    rows = pages.select(
        F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/]*)", 1)).alias("host"),
        F.regexp_replace(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/]*", "").alias("path"),
        "page_id", "url", "html",
    )
    id_type = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = waiting = None  # the page before, and one that still needs a neighbour

        def out(row: tuple, text: str) -> None:
            for column, value in zip(done, (row[2], row[3], text)):
                column.append(value)

        for batch in batches:
            done: tuple[list, list, list] = ([], [], [])
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines = lines_of(row[4])
                if waiting:
                    out(waiting[0], main_text(waiting[1], lines if waiting[0][0] == row[0] else None))
                    waiting = None
                if before and before[0] == row[0]:
                    out(row, main_text(lines, before[1]))
                else:
                    waiting = (row[:4], lines)
                before = (row[0], lines)
            yield _table(done, batch)
        if waiting:
            done = ([], [], [])
            out(waiting[0], main_text(waiting[1], None))
            yield _table(done, batch)

    def _table(done: tuple[list, list, list], batch: pa.RecordBatch) -> pa.RecordBatch:
        types = (batch.schema.field("page_id").type, pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(done, types)], names=["page_id", "url", "text"])

    ordered = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return map_batches(ordered, run, f"page_id {id_type}, url string, text string")
