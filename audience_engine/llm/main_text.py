"""Main text of web pages by differencing pages with near URLs.

Pages of a host share their menus, notices and footers. Pages are sorted by host and
URL path, each is paired with the neighbour of other text whose path is nearest, their
lines are aligned by longest common subsequence, and the lines they share are deleted. The elements
of the page then check what is left. Where a page declares its article, what it says comes
back even if another page repeats it, and lines outside it go even if no other page has them.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table, stored

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements that never hold main text.
FURNITURE = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script select style "
    "svg template textarea".split()
)
#: Words in class, id or role that say the same of any other element, unless "no" or "with" comes before.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!no[_-])(?<!has[_-])(?<!with[_-])(?<!without[_-])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that mark what readers wrote, also on an article element.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.IGNORECASE)
ARTICLES = frozenset(["article", "main"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: what ends them, and the elements that this doesn't reach beyond.
ENDS = {
    "li": (["li"], ["ul", "ol", "menu"]), "dt": (["dt", "dd"], ["dl"]), "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]), "td": (["td", "th"], ["tr", "table"]), "th": (["td", "th"], ["tr", "table"]),
}
TABLE = frozenset("caption table tbody td tfoot th thead tr".split())
#: How surely an element holds no main text. A possible one may be a wrapper around the article.
POSSIBLE, CERTAIN = 1, 2

#: Bits of alignment table kept at once; longer pages are aligned in halves.
MOST_BITS = 1 << 28


class Place(NamedTuple):
    """Where in a page a text stands. ``wrapped`` articles lie in a possible piece of furniture."""

    in_article: bool = False
    furniture: int = 0
    wrapped: bool = False


class Line(NamedTuple):
    text: str
    place: Place


class _Lines(HTMLParser):
    """Collects the blocks of visible text and where they stand.

    Only block elements are kept open. An element without an end tag ends with its parent.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, Place]] = [("", Place())]
        self.at: dict[str, list[int]] = {}  # where in ``open`` the elements of each kind are
        self.inline: tuple[str, int, int] | None = None  # a skipped element inside a block

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.open[-1][1]))
        self.parts = []

    def _last(self, tags: Iterable[str]) -> int:
        return max((self.at[tag][-1] for tag in tags if self.at.get(tag)), default=0)

    def _close(self, place: int) -> None:
        """End the element at ``place`` and all in it."""
        while len(self.open) > place:
            self.at[self.open.pop()[0]].pop()
        if self.inline and self.inline[2] > len(self.open):
            self.inline = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS or tag in FURNITURE
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br":
            self.parts.append(" ")
        if self.inline and tag == self.inline[0]:
            self.inline = (tag, self.inline[1] + 1, self.inline[2])
        if tag in EMPTY:
            return
        if tag in BLOCKS and self.open[-1][0] == "p":
            self._close(len(self.open) - 1)
        ended, within = ENDS.get(tag, ((), ()))
        if (last := self._last(ended)) > self._last(within):
            self._close(last)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        place = self.open[-1][1]
        comment = bool(names) and tag not in ("html", "body", "main") and bool(COMMENT_NAMES.search(names))
        if tag in ARTICLES and not comment:
            if place.furniture < CERTAIN:
                place = Place(True, 0, place.wrapped or place.furniture > 0)
        elif tag in FURNITURE or comment or (tag == "header" and not place.in_article):
            place = place._replace(furniture=CERTAIN)
        elif tag == "form" or (names and tag not in ("html", "body") and FURNITURE_NAMES.search(names)):
            place = place._replace(furniture=max(place.furniture, POSSIBLE))
        if block:
            self._end_line()
            self.at.setdefault(tag, []).append(len(self.open))
            self.open.append((tag, place))
        elif place != self.open[-1][1] and not self.inline:
            self.inline = (tag, 1, len(self.open))

    def handle_endtag(self, tag: str) -> None:
        if self.inline and tag == self.inline[0]:
            self.inline = (tag, self.inline[1] - 1, self.inline[2]) if self.inline[1] > 1 else None
        if tag in BLOCKS or tag in FURNITURE:
            self._end_line()
            # What a table cell holds ends no element outside the table.
            within = ["table"] if tag in TABLE - {"table"} else [] if tag == "table" else ["td", "th", "caption"]
            if (last := self._last([tag])) > self._last(within):
                self._close(last)

    def handle_data(self, data: str) -> None:
        if not self.inline and self.open[-1][0] not in ("script", "style", "head"):
            self.parts.append(data)

    def finish(self) -> list[Line]:
        self.close()
        self._end_line()
        return self.lines


def page_lines(html: str | None) -> list[Line]:
    parser = _Lines()
    parser.feed(html or "")
    return parser.finish()


def _rows(a: list[str], b: list[str]) -> list[int]:
    """For each start of ``a`` a number whose bit j is 0 where ``b[j]`` lengthens the common subsequence."""
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, [full]
    for line in a:
        met = row & where.get(line, 0)
        row = ((row + met) | (row - met)) & full
        rows.append(row)
    return rows


def _lengths(a: list[str], b: list[str]) -> np.ndarray:
    bits = np.frombuffer(f"{_rows(a, b)[-1]:0{len(b)}b}".encode(), np.uint8)[::-1] == ord("0")
    return np.concatenate([[0], np.cumsum(bits)])


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    found, a, b = list(range(start)), a[start:], b[start:]
    if not a or not b:
        return found
    if len(a) > 1 and len(a) * len(b) > MOST_BITS:
        half = len(a) // 2
        split = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
        return [
            *found, *[start + i for i in common_lines(a[:half], b[:split])],
            *[start + half + i for i in common_lines(a[half:], b[split:])],
        ]
    rows, i, j, back = _rows(a, b), len(a), len(b), []
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            back.append(start + i)
        elif rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
    return found + back[::-1]


READ = T.StructType([
    T.StructField("lines", T.BinaryType()),
    T.StructField("places", T.ArrayType(T.IntegerType())),
    T.StructField("wrapped", T.ArrayType(T.BooleanType())),
    T.StructField("digest", T.BinaryType()),
])
VIEW = T.StructType([T.StructField("marks", T.BinaryType()), T.StructField("digest", T.BinaryType())])
#: A line is compared by a hash of so many bytes.
MARK = 8


def read_page(html: str | None) -> dict:
    """What a comparison needs to know of the page, and the lines that may be main text.

    ``marks`` has a hash for every line of the page, different for lines inside and outside
    articles. ``lines`` are those of the page's articles, or without any, those outside furniture;
    ``places`` says where among all lines they are. ``wrapped`` says which article lines lie in a
    possible piece of furniture, and is null on a page without an article. ``text`` is the main
    text of a page that shares nothing with another.
    """
    every = page_lines(html)
    chosen = [i for i, line in enumerate(every) if line.place.in_article and not line.place.furniture]
    declared = bool(chosen)
    if not declared:
        chosen = [i for i, line in enumerate(every) if not line.place.in_article and not line.place.furniture]
    mark = lambda line: hashlib.blake2b(
        line.text.encode(), digest_size=MARK, person=b"article" if line.place.in_article else b""
    ).digest()
    marks = b"".join(map(mark, every))
    page = {
        "lines": [every[i].text for i in chosen],
        "places": chosen,
        "wrapped": [every[i].place.wrapped for i in chosen] if declared else None,
        "marks": marks,
        "digest": hashlib.blake2b(marks, digest_size=16).digest(),
    }
    return page | {"text": main_text(page, [])}


def pack_lines(lines: list[str]) -> bytes:
    """The lines as they are shuffled. Texts are most of what a shuffle of pages writes, and
    compressed one by one they take much less room than Spark's fast compression leaves them."""
    return zlib.compress("\n".join(lines).encode(), 4)


def unpack_lines(packed: bytes) -> list[str]:
    text = zlib.decompress(packed).decode()
    return text.split("\n") if text else []


@F.arrow_udf(VIEW)
def _view(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """What is compared of every page."""
    kind = pa.struct([("marks", pa.binary()), ("digest", pa.binary())])
    for pages in batches:
        yield pa.array([read_page(html.as_py()) for html in pages], kind)


@F.arrow_udf(READ)
def _read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The lines of every page that may be main text, packed."""
    kind = pa.struct([
        ("lines", pa.binary()), ("places", pa.list_(pa.int32())), ("wrapped", pa.list_(pa.bool_())),
        ("digest", pa.binary()),
    ])
    packed = lambda page: page | {"lines": pack_lines(page["lines"])}
    for pages in batches:
        yield pa.array([packed(read_page(html.as_py())) for html in pages], kind)


@F.arrow_udf(T.BooleanType())
def _later_is_nearer(path: pa.Array, earlier: pa.Array, later: pa.Array) -> pa.Array:
    """Whether ``later`` shares more of the path than ``earlier``; null paths share less than any."""
    shared = lambda a, b: -1 if b is None else len(os.path.commonprefix([a, b]))
    rows = zip(path.to_pylist(), earlier.to_pylist(), later.to_pylist(), strict=True)
    return pa.array([shared(own, b) > shared(own, a) for own, a, b in rows], pa.bool_())


def _split(marks: bytes | None) -> list[bytes]:
    return [marks[i : i + MARK] for i in range(0, len(marks or b""), MARK)]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _shared_places(marks: pa.Array, others: pa.Array) -> pa.Array:
    rows = zip(marks, others, strict=True)
    return pa.array([common_lines(_split(a.as_py()), _split(b.as_py())) for a, b in rows], pa.list_(pa.int32()))


def main_text(page: dict, shared: list[int]) -> str:
    """The lines of ``page`` that are its own, after a check against its elements.

    ``shared`` are the places of the lines that the page has in common with its neighbour. If all
    are shared, none of them can be told from the main text, and they stay. Where the page
    declares an article, the shared lines inside it are put back, since articles repeat lines of others.

    An article in a sidebar or among related pages only announces another one. If such articles hold
    more text than the others, the element around them is a wrapper, and they count too, unless
    the neighbour has all of them and not all of the others.
    """
    gone, lines, wrapped = set(shared), page["lines"], page["wrapped"]
    own = [place not in gone for place in page["places"]]
    if wrapped is None:
        return "\n\n".join(line for line, stays in zip(lines, own, strict=True) if stays or not any(own))
    size = lambda kind: sum(len(line) for line, w in zip(lines, wrapped, strict=True) if w == kind)
    repeated = any(own) and not any(o and w for o, w in zip(own, wrapped, strict=True))
    wrapper = size(True) > size(False) and not repeated
    return "\n\n".join(line for line, w in zip(lines, wrapped, strict=True) if wrapper or not w)


@F.arrow_udf(T.StringType())
def _main_text(lines: pa.Array, places: pa.Array, wrapped: pa.Array, shared: pa.Array) -> pa.Array:
    rows = zip(lines, places, wrapped, shared, strict=True)
    page = lambda a, b, c: {"lines": unpack_lines(a.as_py()), "places": b.as_py(), "wrapped": c.as_py()}
    return pa.array([main_text(page(a, b, c), d.as_py() or []) for a, b, c, d in rows], pa.string())


def _neighbours(views: DataFrame) -> DataFrame:
    """``host``, ``digest`` and ``marks`` of every view, and the ``other_marks`` of the view nearest to it.

    Views are put in order by ranges, so that a large host is spread over many tasks.
    The first and last view of each range are compared across its ends. The marks go along,
    so that no join has to fetch them.
    """
    order = ["host", "path", "digest"]
    view = F.struct(*order, "marks")
    placed = stored(
        views.select(*order, "marks").repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
        "page-order",
    )
    in_part = Window.partitionBy("part").orderBy(*order)
    parts = Window.orderBy("part")
    ends = placed.groupBy("part").agg(F.min(view).alias("first"), F.max(view).alias("last")).select(
        "part", F.lag("last").over(parts).alias("last_before"), F.lead("first").over(parts).alias("first_after")
    )
    near = placed.join(F.broadcast(ends), "part").select(
        *order, "marks",
        F.coalesce(F.lag(view).over(in_part), "last_before").alias("earlier"),
        F.coalesce(F.lead(view).over(in_part), "first_after").alias("later"),
    )
    same_host = lambda name: F.when(F.col(f"{name}.host") == F.col("host"), F.col(name))
    near = near.select(*order, "marks", same_host("earlier").alias("earlier"), same_host("later").alias("later"))
    later = _later_is_nearer(F.col("path"), F.col("earlier.path"), F.col("later.path"))
    other = F.when(later, F.col("later.marks")).otherwise(F.col("earlier.marks"))
    return near.select("host", "digest", "marks", other.alias("other_marks"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; ``pages`` has page_id, url and html.

    Blocks are joined by blank lines, with single spaces inside. Null and empty pages
    have an empty text. Pages without a URL count as one host. Pages of a host with the same
    lines are one view of it: they are compared as one, at the first of their paths, with the
    nearest other view, and lose the same lines. A host with one view has nothing to compare,
    and is judged by its elements alone.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^(?:[a-z]+:)?//([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z]+:)?//[^/?#]*([^?#]*)", 1), F.lit(""))
    key = ["host", "digest"]
    views = stored(
        pages.select(host.alias("host"), path.alias("path"), _view(F.col("html")).alias("page"))
        .select("host", "path", "page.*").groupBy(*key).agg(
            F.min("path").alias("path"), F.first("marks").alias("marks")
        ),
        "page-views",
    )
    shared = stored(
        _neighbours(views).select(*key, _shared_places(F.col("marks"), F.col("other_marks")).alias("shared")),
        "page-shared-lines",
    )
    text = _main_text(F.col("lines"), F.col("places"), F.col("wrapped"), F.col("shared"))
    return (
        pages.select("page_id", "url", host.alias("host"), _read(F.col("html")).alias("page"))
        .select("page_id", "url", "host", "page.*")
        .join(shared, key, "left").select("page_id", "url", text.alias("text"))
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


ship_by_value(__name__)
