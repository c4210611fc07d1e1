"""Main text of web pages, by differencing pages with near URLs.

Pages of one host repeat their menus, notices and footers. Each page is paired
with a page of the same host whose URL path is near, the lines of both are
aligned by a longest common subsequence, and the lines they share are deleted.
Lines inside an article element stay, since two pages may well carry the same
article; what is left of elements that never hold main text goes too.
"""

from __future__ import annotations

import html
import re
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from larder.llm.texts import map_texts
from larder.workspace import staged

#: Comments, elements without text to read, tags (with quoted attributes, else up to the next >), declarations.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|textarea|select|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Elements inside a line of text; any other tag ends the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements, and whole names in class, id or role, that mark what is not main text.
ASIDE = frozenset("nav aside footer form button dialog menu".split())
ASIDE_WORDS = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|"
    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo|promotion|related|share|sharing|sidebar|social|sponsor\w*|subscribe)",
    re.I,
)
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

MAIN, OTHER, NEVER = 2, 1, 0
#: Text of its own that a page without an article must have beside what it shares with a near page,
#: as a part of that. With less, the two are versions of one page.
OWN_SHARE = 0.25


def _named_aside(attributes: str) -> bool:
    return any(ASIDE_WORDS.fullmatch(name) for values in NAMES.findall(attributes) for name in "".join(values).split())


def _elements(tags: list[re.Match]) -> tuple[set[int], dict[int, int]]:
    """Where the elements start that contain an article, and where elements end, by their start.

    An element without a closing tag ends with the one around it. It has no end
    if that is the whole page.
    """
    found: set[int] = set()
    ends: dict[int, int] = {}
    still_open: list[tuple[str, int]] = []
    count: dict[str, int] = {}
    for tag in tags:
        name = (tag["name"] or "").lower()
        if not name or name in VOID or name in INLINE or name in ("p", "html", "body"):
            continue
        if not tag["close"]:
            if name in ARTICLE:
                for _, start in reversed(still_open):
                    if start in found:
                        break
                    found.add(start)
            still_open.append((name, tag.start()))
            count[name] = count.get(name, 0) + 1
        elif count.get(name):
            closed = ""
            while closed != name:
                closed, start = still_open.pop()
                ends[start] = tag.start()
                count[closed] -= 1
    return found, ends


def page_lines(page: str) -> list[tuple[int, str]]:
    """The page's lines of text in order, each with whether it is inside an
    article (MAIN), in an element that never holds main text (NEVER), or neither."""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    articles = 0
    hidden: int | None = 0  # where the element ends that hides what is in it; None: at the next block

    def end_line() -> None:
        if parts:
            if line := " ".join(html.unescape("".join(parts)).split()):
                lines.append((NEVER if hidden != 0 else MAIN if articles else OTHER, line))
            parts.clear()

    at = 0
    tags = list(TOKEN.finditer(page))
    around, ends = _elements(tags)
    for tag in tags:
        if tag.start() > at:
            parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        end_line()
        if hidden is None or hidden <= tag.start():
            hidden = 0
        if name in VOID or hidden:
            continue
        if tag["close"]:
            articles -= name in ARTICLE and articles > 0
        elif name in ARTICLE:
            articles += 1
        elif name not in ("html", "body") and tag.start() not in around:
            if name in ASIDE or name == "header" and not articles or _named_aside(tag["attributes"]):
                hidden = ends.get(tag.start())
    if at < len(page):
        parts.append(page[at:])
    end_line()
    return lines


def shared_lines(ours: list[int], theirs: list[int]) -> set[int]:
    """Positions in `ours` of a longest common subsequence.

    Works on bit vectors over `theirs`, one for each of our lines, whose zero
    bits count the length so far. Only some are kept; those between are made
    again where they are needed, so memory follows the root of our lines.
    """
    both = set(ours) & set(theirs)
    mine = [i for i, line in enumerate(ours) if line in both]
    theirs = [line for line in theirs if line in both]
    places: dict[int, int] = {}
    for j, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(theirs)) - 1

    def after(row: int, some: list[int]) -> list[int]:
        rows = [row]
        for i in some:
            hit = rows[-1] & places[ours[i]]
            rows.append(((rows[-1] + hit) | (rows[-1] - hit)) & full)
        return rows

    step = isqrt(len(mine)) + 1
    starts = [full]
    for a in range(0, len(mine), step):
        row = starts[-1]
        for i in mine[a : a + step]:
            hit = row & places[ours[i]]
            row = ((row + hit) | (row - hit)) & full
        starts.append(row)
    found, j = set(), len(theirs)
    for block in range(len(starts) - 2, -1, -1):
        some = mine[block * step : (block + 1) * step]
        rows = after(starts[block], some)
        length = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
        for i in range(len(some), 0, -1):
            if length(i, j) > length(i - 1, j):
                found.add(some[i - 1])
                here = places[ours[some[i - 1]]] & (1 << j) - 1
                while here:  # the last of their lines that extends a subsequence of the lines before
                    k = here.bit_length() - 1
                    if length(i - 1, k) + 1 == length(i, j):
                        j = k
                        break
                    here ^= 1 << k
    return found


def repeated_lines(lines: list[tuple[int, str]], others: list[list[int]]) -> set[int]:
    """Positions of lines that repeat on a near page, and so aren't the page's own text.

    `others` holds near pages, nearest first. A page whose text lies in an
    article meets the first of them. One without an article might meet another
    version of itself; it skips pages that hold nearly all of its text.
    """
    outer = [i for i, (kind, _) in enumerate(lines) if kind != MAIN]
    ours = _line_ids(lines)
    whole = all(kind != MAIN for kind, _ in lines)
    sizes = [len(line) if kind != NEVER else 0 for kind, line in lines]
    for theirs in others:
        known = set(theirs)
        shared = sum(sizes[i] for i, line in zip(outer, ours) if line in known)
        if not whole or sum(sizes) - shared >= shared * OWN_SHARE:
            return {outer[i] for i in shared_lines(ours, theirs)}
    return set()


def _line_ids(lines: list[tuple[int, str]]) -> list[int]:
    """Hashes of the lines outside articles, which neighbours may share."""
    return [xxh64_intdigest(line.encode("utf-8", "replace")) >> 1 for kind, line in lines if kind != MAIN]


def _content(lines: list[tuple[int, str]]) -> int:
    """Equal for pages that are copies but for what never is main text."""
    return xxh64_intdigest("\n".join(line for kind, line in lines if kind != NEVER).encode("utf-8", "replace")) >> 1


def _text(page: bytes | None) -> str:
    return (page or b"").decode("utf-8", "replace")


def _neighbours(pages: DataFrame) -> DataFrame:
    """For each host and page (by the hash `mark`), `others`: the outer lines of pages with a near path.

    Pages stand in order of their paths, in ranges that tasks share out however
    many pages a host has; the ends of ranges meet those of the next ones. Of the
    pages next to it that share a line with it, a page gets the one with most
    folders in common, or all, in that order, if it has no article. Pages with the same content stand there once, so that a copy
    never deletes the text of another.
    """
    made = StructType([StructField("lines", ArrayType(LongType())), StructField("content", LongType()), StructField("article", BooleanType())])

    def prepare():
        def compute(texts: list[bytes | None]) -> list[pa.Array]:
            found = [page_lines(_text(t)) for t in texts]
            return [pa.array([_line_ids(lines) for lines in found], pa.list_(pa.int64())), pa.array(map(_content, found), pa.int64()), pa.array([any(kind == MAIN for kind, _ in lines) for lines in found], pa.bool_())]

        return compute

    rows = staged(map_texts(pages.where("host is not null"), prepare, made, "page", ["host", "path", "mark"]), "page-text")
    here = F.struct("path", "mark", "lines")
    each = rows.groupBy("host", "content").agg(F.min(here).alias("one"), F.max("article").alias("article")).select("host", "content", "article", "one.*")
    each = staged(each.repartitionByRange("host", "path", "mark").withColumn("part", F.spark_partition_id()), "page-text")
    ranges = Window.partitionBy("host").orderBy("part")
    ends = each.groupBy("host", "part").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    ends = ends.select("host", "part", F.lag("last").over(ranges).alias("o4"), F.lead("first").over(ranges).alias("o5"))
    order = Window.partitionBy("host", "part").orderBy("path", "mark")
    beside = [pick(here, n).over(order).alias(f"o{k}") for k, (pick, n) in enumerate(((F.lag, 1), (F.lead, 1), (F.lag, 2), (F.lead, 2)))]
    near = each.select("*", *beside).join(ends, ["host", "part"])

    def candidate(k: int) -> Column:
        theirs = F.col(f"o{k}")
        parts, others = F.split("path", "/"), F.split(theirs["path"], "/")
        same = F.zip_with(F.slice(parts, 1, F.size(parts) - 1), F.slice(others, 1, F.size(others) - 1), lambda a, b: a.eqNullSafe(b))
        common = F.array_position(F.concat(same, F.array(F.lit(False))), False)
        return F.when(F.arrays_overlap(theirs["lines"], "lines"), F.struct(common.alias("common"), F.lit(-k).alias("rank"), theirs["lines"].alias("lines")))

    nearest = F.reverse(F.array_sort(F.filter(F.array(*map(candidate, range(6))), lambda c: c.isNotNull())))["lines"]
    others = near.select("host", "content", F.when(F.col("article"), F.slice(nearest, 1, 1)).otherwise(nearest).alias("others"))
    return rows.select("host", "mark", "content").distinct().join(others, ["host", "content"]).select("host", "mark", "others")


def main_text(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """Each page's columns but `page`, with `text`: its main lines, joined by line breaks.

    Character references are decoded, white space in a line is one space. A null
    or empty page has an empty text. A page without a readable URL, or alone on
    its host, has no neighbour and loses no shared lines. Repeated rows each give
    their text; a page is no neighbour of its copies.
    """
    address = F.col(url)
    path = F.coalesce(F.try_parse_url(address, F.lit("PATH")), F.lit(""))
    rows = pages.select(
        F.struct(*(f"`{c}`" for c in pages.columns if c != page)).alias("doc"),
        F.col(page).alias("page"),
        F.lower(F.try_parse_url(address, F.lit("HOST"))).alias("host"),
        path.alias("path"),
        F.xxhash64(page).alias("mark"),
    )
    paired = rows.join(_neighbours(rows), ["host", "mark"], "left").select("doc", "page", "others")

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = []
                for body, theirs in zip(part.column("page").cast(pa.binary()).to_pylist(), part.column("others").to_pylist()):
                    lines = page_lines(_text(body))
                    gone = repeated_lines(lines, theirs or [])
                    texts.append("\n".join(line for i, (kind, line) in enumerate(lines) if kind != NEVER and i not in gone))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    schema = StructType([paired.schema["doc"], StructField("text", StringType())])
    names = [c for c in pages.columns if c != page and c.lower() != "text"]
    return paired.mapInArrow(extract, schema).select(*(F.col("doc")[c].alias(c) for c in names), "text")


def main_text_report(spark: SparkSession, base: str) -> DataFrame:
    """Per page: its id, URL, main text and the text's length."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
