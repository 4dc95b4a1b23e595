"""The main text of web pages, from their markup and from what a host's pages repeat.

Markup names most parts of a page: an article is kept, menus, footers, adverts and the
like are dropped.  What it leaves open is judged by hashed windows of ``RUN`` tokens, one
from each place in a page: a window found on several pages of a host is boilerplate, and
so is every token it covers.  Runs that a page has alone are kept.  Any repeated passage
of at least ``RUN`` tokens consists of such windows, so nothing has to be sorted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import text_slices
from cohortlens.llm.words import SPACED, split_words, windows
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

#: Tokens that a repeated passage has at least.
RUN = 12

_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
#: The rest of a tag.  Quotes count only after "=", and nothing is read twice.
_REST = re.compile(r"""((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"\s+")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_MAIN = {"article", "main"}
_DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "del", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Inline elements that can hold an advert or a share link.
_MARKED_INLINE = {"span", "a", "label", "small"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
           "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Open elements that a new one ends, and those it can't reach beyond.
_ENDED = {name: ({"p"}, {"table", "td", "th", "caption", "button", "object"}) for name in _BLOCKS} | {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"})}
#: Words of class names, ids and roles that mark what isn't the article.
_MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
          "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
          "sidebar", "social", "sponsored", "subscribe", "widget"}
#: Words that may stand beside a mark in a longer name, as in "comment-list"; with any other, as in "no-sidebar", it marks nothing.
_BESIDE = {"", "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "div", "form", "google", "icons", "inner",
           "item", "items", "link", "links", "list", "main", "media", "outer", "page", "panel", "post", "posts", "primary", "secondary",
           "section", "signup", "site", "slot", "text", "top", "unit", "wrap", "wrapper"}


def _is_marked(element: str, attributes: str) -> bool:
    """Whether a class name, id or role says that ``element`` isn't part of the article.

    The page's body and main part never are; an article is only by a whole name, such as
    a reader's comment.
    """
    if element in ("html", "body", "main"):
        return False
    names = (name for m in _NAMES.finditer(attributes) for name in m[1].strip("\"'").lower().split())
    if element == "article":
        return any(name in _MARKS for name in names)
    return any(not _MARKS.isdisjoint(words) and words <= _MARKS | _BESIDE for words in (set(re.split(r"[^a-z]+", name)) for name in names))


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of each tag and comment, and a tag's slash, name in lower case and attributes, from one pass over the page."""
    at, last = page.find("<"), page.rfind(">")
    while 0 <= at < last:
        name = _NAME.match(page, at)
        if name:
            rest = _REST.match(page, name.end())
            end = rest.end() if rest else page.index(">", at) + 1  # a quote without an end
            yield at, end, name[1], name[2].lower(), rest[1] if rest else page[name.end():end - 1]
        elif page.startswith(("<!", "<?"), at):
            mark = "-->" if page.startswith("<!--", at) else ">"
            end = page.find(mark, at)
            end = end + len(mark) if end >= 0 else len(page)
            yield at, end, "", "", ""
        else:
            end = at + 1
        if name and not name[1] and name[2].lower() in _RAW:
            close = re.compile(rf"</{re.escape(name[2])}\b[^>]*+>", re.I).search(page, end)
            begin, end = end, close.end() if close else len(page)
            yield begin, end, "", "", ""
        at = page.find("<", end)
    if page.startswith("<!--", at) and at >= 0:
        yield at, len(page), "", "", ""


def blocks(page: str) -> list[tuple[bool, str]]:
    """The page's blocks of text in order, without dropped parts, and whether each lies in an article.

    White space inside a block is one space.  An element without an end tag ends with the one
    around it, or where HTML lets the next one end it, as a paragraph ends the last.
    """
    out: list[tuple[bool, str]] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, int]] = []  # element, in an article, dropped elements from here up
    count: Counter[str] = Counter()  # of the open elements by name
    at = 0

    def close_block() -> None:
        if parts:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                out.append((bool(open_) and open_[-1][1], text))
            parts.clear()

    def close(depth: int) -> None:
        count.subtract(name for name, _, _ in open_[depth:])
        del open_[depth:]

    def last(names: set[str], beyond: set[str]) -> int | None:
        """The depth of the innermost open element of ``names`` that none of ``beyond`` encloses."""
        if any(count[x] for x in names):
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in names:
                    return i
                if open_[i][0] in beyond:
                    return None
        return None

    for start, end, slash, name, attributes in _tags(page):
        if not (open_ and open_[-1][2]):
            parts.append(page[at:start])
        at = end
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            if name not in _MARKED_INLINE:
                continue
        elif name not in _RAW:  # a script doesn't divide the text around it
            close_block()
        if slash:
            depth = last({name}, set())
            if depth is None:
                continue
            if name in _INLINE:  # what was opened inside stays open, without the ended element's drop
                own = open_[depth][2] - (open_[depth - 1][2] if depth else 0)
                open_[depth:] = [(inner, main, drops - own) for inner, main, drops in open_[depth + 1:]]
                count[name] -= 1
            else:
                close(depth)
        else:
            depth = last(*_ENDED[name]) if name in _ENDED else None
            if depth is not None:
                close(depth)
            if name not in _VOID and name not in _RAW and not attributes.endswith("/"):
                main, drops = open_[-1][1:] if open_ else (False, 0)
                header = name == "header" and main  # an article's own heading
                open_.append((name, main or name in _MAIN, drops + (name in _DROPPED and not header or _is_marked(name, attributes))))
                count[name] += 1
    if not (open_ and open_[-1][2]):
        parts.append(page[at:])
    close_block()
    return out


def _open_passages(parts: DataFrame) -> DataFrame:
    """For the undecided text of each ``row``, which tokens (a byte each) a passage of its host covers."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows["text"], SPACED)
                for d, (host, row) in enumerate(zip(rows["host"].to_pylist(), rows["row"].to_pylist())):
                    codes = windows(words.codes[words.bounds[d]:words.bounds[d + 1]], RUN).view(np.int64)
                    yield pa.RecordBatch.from_pydict({"host": pa.array([host] * len(codes), pa.string()), "row": pa.array([row] * len(codes), pa.int64()),
                                                      "suffix": codes, "place": pa.array(range(len(codes)), pa.int32())})

    places = materialize(parts.select("host", "row", "text").mapInArrow(suffixes, "host string, row long, suffix long, place int"), "page_suffixes")
    repeated = places.groupBy("host", "suffix").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    return places.join(repeated, ["host", "suffix"], "left_semi").groupBy("row").agg(F.collect_list("place").alias("places"))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each ``html``: its blocks, joined by line feeds.

    A page with an article gives the article's blocks.  Any other gives its undecided blocks
    without the tokens that pages of its host repeat.  A null or empty page gives an empty text.
    A column named text is replaced.
    """
    names = [f"_column{i}" for i in range(len(pages.columns))]
    plain = pages.toDF(*names)
    place = {c.lower(): n for c, n in zip(pages.columns, names)}

    @F.pandas_udf("struct<text: string, open: string>")
    def parsed(column):
        import pandas as pd

        found = [blocks(x or "") for x in column]
        article = ["\n".join(text for main, text in f if main) for f in found]
        return pd.DataFrame({"text": article, "open": [None if a else "\n".join(t for _, t in f) for a, f in zip(article, found)]})

    # Stored, since the ids of rows must be the same each time they are read.
    kept = [F.col(n) for n in names if n not in (place["html"], place.get("text"), place["url"])]
    stored = materialize(plain.select(*kept, F.col(place["url"]), parsed(place["html"]).alias("parsed"), F.monotonically_increasing_id().alias("row")), "page_blocks")
    undecided, found = stored.where("parsed.open != ''"), F.col("parsed.text")
    if not undecided.isEmpty():
        host = F.lower(F.regexp_extract(place["url"], r"://([^/?#]*)", 1))
        covered = _open_passages(undecided.select(host.alias("host"), "row", F.col("parsed.open").alias("text")))

        @F.pandas_udf("string")
        def unique_runs(texts, places):
            import pandas as pd

            return pd.Series([_without(text, found) for text, found in zip(texts, places)])

        stored = stored.join(covered, "row", "left")
        found = F.when(F.col("parsed.open") != "", unique_runs("parsed.open", "places")).otherwise(found)
    return stored.select(*[F.col(n).alias(c) for n, c in zip(names, pages.columns) if n not in (place["html"], place.get("text"))], found.alias("text"))


def _without(text: str | None, places) -> str:
    """``text`` without the tokens of the passages that begin at ``places``."""
    if text is None or places is None:
        return text or ""
    covered, at, lines = {p + i for p in places for i in range(RUN)}, 0, []
    for line in text.split("\n"):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        lines.append(" ".join(t for i, t in enumerate(tokens, at) if i not in covered))
        at += len(tokens)
    return "\n".join(x for x in lines if x)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
