"""Main text of web pages by differencing against the page with the nearest URL.

Pages of one host share their menus, notices and footers.  Pages are sorted by
host and URL path, so the pages before and after a page have the nearest URLs; the
one with the longer common path is its neighbour.  Both are cut into text lines, one
per block of markup, the lines are aligned by their longest common subsequence,
and the lines they share are deleted.

Markup that names its purpose then corrects the result.  Shared lines of a marked
article are text all the same (copies and common passages).  Forms, menus, asides and
blocks whose class or id says advert, notice, comments and the like are not,
even if no neighbour has them.  Scripts and styles are no lines at all.

A null or empty page has empty text.  A page without a neighbour of its host
shares no line.  Repeated pages are no neighbours of each other.  Null URLs
count as one host with an empty path.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.tables import read_table
from recurra.llm.url_filter import host_and_path

#: Keys looked at to find the borders of a range of pages.
KEYS_PER_RANGE = 20

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split())
_CONTAINERS = _BLOCKS - frozenset("p li dt dd tr td th hr h1 h2 h3 h4 h5 h6 option body html".split()) | {"button"}
_NEVER = frozenset("aside button dialog footer form head menu nav search select".split())
_PURPOSES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


def text_lines(page: str) -> list[tuple[str, bool | None]]:
    """Lines of a page, and whether markup says that they are text (an article's), that they are not, or neither."""
    lines: list[tuple[str, bool | None]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]  # name, left out, in the article

    def end_line() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            _, left_out, article = open_tags[-1]
            lines.append((line, False if left_out else article or None))
        parts.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in _BLOCKS and name not in _CONTAINERS:
            continue
        end_line()
        if name not in _CONTAINERS:
            continue
        if m["close"]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            if depth:
                del open_tags[depth:]
        elif not m["attributes"].endswith("/"):
            _, left_out, article = open_tags[-1]
            said = {word for groups in _NAMED.findall(m["attributes"]) for word in re.split(r"[\s_-]+", "".join(groups).lower())}
            left_out = left_out or name in _NEVER or bool(said & _PURPOSES) or name == "header" and not article
            open_tags.append((name, left_out, article or name in ("article", "main")))
    parts.append(page[at:])
    end_line()
    return lines


def shared_places(lines: list[str], other: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``."""
    where: dict[str, list[int]] = {}
    for j, line in enumerate(other):
        where.setdefault(line, []).append(j)
    ends: list[int] = []  # smallest end in ``other`` of a common subsequence of each length
    last: list[tuple] = []
    for i, line in enumerate(lines):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            step = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(step)
            else:
                ends[k], last[k] = j, step
    shared, step = set(), last[-1] if last else None
    while step:
        shared.add(step[0])
        step = step[1]
    return shared


def unshared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without a longest common subsequence with ``other``."""
    shared = shared_places(lines, other)
    return [line for i, line in enumerate(lines) if i not in shared]


def _key(host: str, path: str, page_id: object) -> tuple:
    return host, path, page_id is not None, page_id


def _ranges(keys: DataFrame, count: int) -> tuple[list[tuple], dict[tuple, set[int]]]:
    """First keys of up to ``count`` ranges of pages, and for each page at the end of a range the range beside it."""
    some = keys.orderBy(F.xxhash64(*keys.columns)).limit(KEYS_PER_RANGE * count).collect()
    borders = sorted({_key(*r) for r in some})[KEYS_PER_RANGE::KEYS_PER_RANGE]
    kind = keys.schema["page_id"].dataType.simpleString()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list[tuple]] = {}
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key = _key(*row)
                low, high = found.setdefault(bisect_right(borders, key), [key, key])
                found[bisect_right(borders, key)] = [min(low, key), max(high, key)]
            rows = [(r, host, path, page_id) for r, both in found.items() for host, path, _, page_id in both]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.string(), batch.schema.types[2]))],
                                      ["range", "host", "path", "page_id"])

    key = F.struct("host", "path", "page_id")
    edges = (keys.mapInArrow(ends, f"range int, host string, path string, page_id {kind}").groupBy("range")
             .agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy("range").collect())
    beside: dict[tuple, set[int]] = {}
    for one, following in pairwise(edges):
        beside.setdefault(_key(*one["high"]), set()).add(following["range"])
        beside.setdefault(_key(*following["low"]), set()).add(one["range"])
    return borders, beside


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    host, path = host_and_path(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders, beside = _ranges(pages.select(host.alias("host"), path.alias("path"), "page_id"), count)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines of every page in its range; pages at the end of a range also go to the one beside it, as guests."""
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                keys = [_key(*row) for row in zip(*(part.column(i).to_pylist() for i in (2, 3, 0)))]
                found = [text_lines(page or "") for page in part.column(4).to_pylist()]
                places = [(i, r, r != own) for i, key in enumerate(keys) for own in [bisect_right(borders, key)]
                          for r in {own, *beside.get(key, ())}]
                rows, ranges, guests = zip(*places)
                yield pa.record_batch([*(part.column(i).take(pa.array(rows)) for i in range(4)),
                                       pa.array([[line for line, _ in found[i]] for i in rows], pa.list_(pa.string())),
                                       pa.array([[mark for _, mark in found[i]] for i in rows], pa.list_(pa.bool_())),
                                       pa.array(ranges, pa.int32()), pa.array(guests)],
                                      ["page_id", "url", "host", "path", "lines", "marks", "range", "guest"])

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def text(page: dict, *beside: dict | None) -> dict:
            lines, shared = page["lines"], set()
            near = [p for p in beside if p and p["host"] == page["host"] and p["lines"] != lines]
            if near:
                neighbour = max(near, key=lambda p: len(commonprefix([p["path"], page["path"]])))
                shared = shared_places(lines, neighbour["lines"])
            joined = "\n".join(line for i, (line, mark) in enumerate(zip(lines, page["marks"]))
                               if mark or mark is None and i not in shared)
            return {"page_id": page["page_id"], "url": page["url"], "text": joined, "n_chars": len(joined)}

        before = page = None
        schema = None
        for batch in batches:
            out = []
            schema = schema or pa.schema([batch.schema.field("page_id"), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
            for following in batch.to_pylist():
                if page and not page["guest"]:
                    out.append(text(page, before, following))
                before, page = page, following
            yield pa.RecordBatch.from_pylist(out, schema)
        if page and not page["guest"]:
            yield pa.RecordBatch.from_pylist([text(page, before)], schema)

    lines = pages.select("page_id", "url", host.alias("host"), path.alias("path"), "html").mapInArrow(
        cut, f"page_id {kind}, url string, host string, path string, lines array<string>, marks array<boolean>, range int, guest boolean")
    ordered = lines.repartitionById(len(borders) + 1, F.col("range")).sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(difference, f"page_id {kind}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, sf_dir, "pages"))
