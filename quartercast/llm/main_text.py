"""The main text of web pages, found with the help of their hosts' other pages.

Pages of one host share a layout. Each page scores its containers by the text
they hold and votes for the best one's path of tags and classes; the paths with
most votes on a host are then used to extract all its pages.
"""

from __future__ import annotations

import html as html_module
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.operators.joins import join_dimension
from quartercast.session import materialize

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    # Quotes hold a value only after a '='; others are part of a name.
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>"""
    r"""|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)
_HIDDEN_END = re.compile(r"(?:-->|</[a-zA-Z]+\s*>)\Z")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that hold other blocks, and elements that only end the block before them.
_CONTAINERS = {"body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th",
               "nav", "header", "footer", "aside", "form", "dialog", "center", "fieldset", "menu"}
_LISTS = {"ul", "ol", "dl", "li"}  # these may hold other blocks too, but are no place of their own
_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd", "pre", "hr", "blockquote", "figure", "figcaption", "address", "caption", "thead", "tfoot", "details",
           "summary", "html", "head"}
_BREAKS = {"br", "wbr"}
_SIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "fieldset", "button", "select"}
# Words in a class, id or role that mark a part as not belonging to the article.
_SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
    "comment", "commentlist", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus",
    "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "notification", "pagination", "popup", "promo", "promotion", "related",
    "replies", "responses", "search", "share", "sharing", "sidebar", "signup", "skip", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Containers nested deeper than this go by the path of the one around them.
_DEEPEST_PATH = 60
_LITTLE = 0.05  # so small a share of a page's text does not decide where its article is


# A name that says what a part has beside it, such as has-sidebar, does not say what the part is.
_ABOUT_OTHERS = re.compile(r"(?:has|with|no|without|hide|show)(?:[-_]|$)")


def _is_side_part(tag: str, names: str, in_article: bool) -> bool:
    if tag in _SIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("body", "main"):
        return False
    named = [n for n in re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split() if not _ABOUT_OTHERS.match(n)]
    # An article's names often list its features, so there only a whole name counts.
    words = set(named) if tag == "article" else {w for n in named for w in re.split(r"[^a-z]+", n)}
    if in_article:
        words.discard("header")  # the headline's own
    return not _SIDE_WORDS.isdisjoint(words)


class Block(NamedTuple):
    """A text block: the path of its container, its text, how much of it is in links, whether it is a headline."""

    path: str
    text: str
    linked: int
    headline: bool


def _attribute_names(attrs: str) -> dict[str, str]:
    return {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attrs)} if "=" in attrs else {}


def page_blocks(html: str) -> list[Block]:
    """The page's text blocks outside menus, adverts and the like, in page order.

    Digits in class names count as ``#``, so numbered containers share a path. A part that
    only its name marks as a side part stays if hardly any text is left without it.
    """
    # By the side part that holds them: 0 none, -1 one that its tag tells.
    blocks: list[tuple[int, Block]] = []
    # Open containers and lists: tag, path, side part.
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    parts: list[str] = []
    linked, in_link, headline, named = 0, False, False, 0
    side_depth: list[str] = []  # side elements within a line, such as a button
    side_block = ""  # a paragraph or headline that is a side part of its own

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html_module.unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][2], Block(stack[-1][1], text, linked, headline)))
        parts.clear()
        side_depth.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and stack[-1][2] >= 0 and not side_depth and not side_block:
            parts.append(text)
            linked += len(text) * in_link

    at = 0
    last = html.rfind(">") + 1  # no tag ends after it
    for token in _TOKEN.finditer(html, 0, last):
        add(html[at:token.start()])
        at = token.end()
        tag, end, attrs = (token["tag"] or "").lower(), token["end"], token["attrs"] or ""
        if not tag:
            hidden = token["raw"] or token[0].startswith("<!--")
            if hidden and at == last and not _HIDDEN_END.search(token[0]):
                at = len(html)  # a script or comment that is never closed
            continue
        if tag in _BREAKS:
            add(" ")
        elif tag in _BLOCKS:
            close_block()
            headline = tag == "h1" and not end
            in_article = ">article" in stack[-1][1] or ">main" in stack[-1][1]
            names = "" if end else " ".join(_attribute_names(attrs).values())
            side_block = tag if names and _is_side_part(tag, names, in_article) else ""
        elif tag in _CONTAINERS or tag in _LISTS:
            close_block()
            headline, side_block = False, ""
            if end or tag == "li" and stack[-1][0] == "li":
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
                    if tag == "li" and stack[i][0] not in _LISTS:
                        break
            if not end and not attrs.endswith("/"):
                names = _attribute_names(attrs)
                _, path, side = stack[-1]
                in_article = ">article" in path or ">main" in path
                if side >= 0 and _is_side_part(tag, "", in_article):
                    side = -1
                elif not side and _is_side_part(tag, " ".join(names.values()), in_article):
                    named += 1
                    side = named
                if tag in _CONTAINERS and len(stack) <= _DEEPEST_PATH:
                    classes = re.sub(r"\d+", "#", names.get("class", "")).split()
                    path += ">" + ".".join([tag, *sorted(classes)])
                stack.append((tag, path, side))
        else:  # within a line
            if tag == "a":
                in_link = not end
            if end:
                if tag in side_depth:
                    side_depth.remove(tag)
            elif side_depth and tag == side_depth[-1] or _is_side_part(tag, " ".join(_attribute_names(attrs).values()), True):
                side_depth.append(tag)
    add(html[at:].partition("<!--")[0])
    close_block()

    sizes: dict[int, int] = defaultdict(int)
    for side, block in blocks:
        sizes[side] += max(len(block.text) - 2 * block.linked, 0)
    largest = max(sizes, key=lambda side: (side > 0, sizes[side], -side), default=0)
    kept = {0, largest} if largest > 0 and sizes[0] < _LITTLE * sizes[largest] else {0}
    return [block for side, block in blocks if side in kept]


def best_container(blocks: list[Block]) -> tuple[str, int] | None:
    """The path of the container that holds the article, and the score of its text.

    Text counts by its characters, links against it. An ``article`` element wins;
    else the search starts at the page and goes into a container as long as hardly
    any text stands outside it.
    """
    total: dict[str, int] = defaultdict(int)
    for path, text, linked, headline in blocks:
        score = 0 if headline else max(len(text) - 2 * linked, 0)
        while path:
            total[path] += score
            path = path.rpartition(">")[0]
    if not total:
        return None
    articles = [p for p in total if _is_article(p)]
    if articles:
        best = max(articles, key=lambda p: (total[p], p))
        if total[best]:
            return best, total[best]
    at = max((p for p in total if p.count(">") == 1), key=lambda p: (total[p], p))
    while inner := [p for p in total if p.rpartition(">")[0] == at and total[p] > (1 - _LITTLE) * total[at]]:
        at = max(inner, key=lambda p: (total[p], p))
    return at, total[at]


def _is_article(path: str) -> bool:
    return re.fullmatch(r"article(\..*)?", path.rpartition(">")[2]) is not None


def extract(html: str, paths: list[str]) -> str:
    """The text of the first of ``paths`` that the page has, else of its own best container.

    An ``article`` element of the page's own goes before paths of other kinds. The page's
    headline stays if it stands outside, and so does text right beside the container,
    unless that is an ``article``.
    """
    blocks = page_blocks(html)
    best = best_container(blocks)
    if best is None:
        return "\n".join(block.text for block in blocks)
    present = {block.path for block in blocks}
    usable = (path for path in paths if (_is_article(path) or not _is_article(best[0]))
              and any(p == path or p.startswith(path + ">") for p in present))
    chosen = next(usable, best[0])
    inside = [b.path == chosen or b.path.startswith(chosen + ">") for b in blocks]
    headed = any(b.headline for b, within in zip(blocks, inside) if within)
    beside = lambda b: b.path and not _is_article(chosen) and chosen.startswith(b.path + ">") and 2 * b.linked < len(b.text)
    return "\n".join(b.text for b, within in zip(blocks, inside)
                     if within or (b.headline and not headed) or (not b.headline and beside(b)))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))


def host_paths(pages: DataFrame, keep: int = 3) -> DataFrame:
    """The ``keep`` container paths with most votes per host: ``host``, ``paths``.

    Votes are summed per host and path before they are ranked, so the largest
    host costs no more than the number of its layouts.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths, scores = [], [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                best = best_container(page_blocks(html.as_py() or ""))
                if best and host:
                    hosts.append(host)
                    paths.append(best[0])
                    scores.append(best[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                 pa.array(scores, pa.int64())], ["host", "path", "score"])

    votes = (_with_host(pages).select("host", "html")
             .mapInArrow(vote, "host string, path string, score long")
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"), F.sum("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("host").orderBy(
        F.desc("votes"), F.desc("score"), "path"))
    return (votes.withColumn("rank", rank).where(F.col("rank") <= keep).groupBy("host")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "path"))).alias("ranked"))
            .select("host", F.col("ranked.path").alias("paths")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space within a block becomes one space and blocks are joined by a line
    break. A NULL or empty page has an empty text. Pages without a host in their
    URL, and pages with none of their host's layouts, go by their own best container.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html.as_py() or "", paths or [])
                     for html, paths in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    paths = materialize(host_paths(pages))
    return (join_dimension(_with_host(pages), paths, "host", "left")
            .select("page_id", "url", "html", "paths")
            .mapInArrow(apply, "page_id long, url string, text string, n_chars long"))
