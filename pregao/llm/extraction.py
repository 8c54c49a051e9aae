"""Main text of web pages, by deducing the template that the pages of a host share.

Every element and every piece of text is a token.  Tokens that occur equally
often on each page of a host form an equivalence class.  A class is a valid part of
the template if the elements around its texts are of that class: the texts come
whenever these elements come.  Texts that come together in elements of other classes are those of
pages with the same content.  Valid classes nest as their elements do; texts that
belong to none fill the slots.

The main text is what fills the slots of one element of the outermost class: the
article if there is one, else the innermost that holds most of the text.  Menus,
forms or comments inside it are left out by the names of their elements, but no
element that holds the main text is.

Occurrences are compared by a hash over the pages, which Spark gathers for each
token of a host, so no host's pages come together in one place.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.batches import list_udf, map_arrays, slices
from pregao.llm.shared import written

#: A text on fewer pages of a host shows no template and counts as content, as near copies of one page share texts too.
LEAST_PAGES = 5
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
                   r"|<(?P<end>/)?(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)"
                   r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that only mark up words; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no content of their own, and those that at times wrap all of it.
FURNITURE = frozenset("head nav footer aside menu dialog button select svg iframe object title".split())
ASIDE = FURNITURE | {"header", "form"}
#: Words in the names of such elements.
ASIDE_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|cookies?"
                        r"|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|login|search)(?:$|[\s_-])", re.IGNORECASE)
MAIN = re.compile(r"/(?:article|main)\b[^/]*$")


@dataclass
class Text:
    """The text of one block, and the element that holds it."""

    path: str
    text: str


@lru_cache(maxsize=1 << 14)
def is_aside(path: str, main: str) -> bool:
    """Whether an element is in a part of ``main`` that is aside from its content."""
    above = main
    for element in path[len(main):].split("/")[1:]:
        name, _, named = element.partition(".")
        own_header = name == "header" and "/article" in above
        if name in ASIDE and not own_header or ASIDE_NAME.search(named):
            return True
        above += f"/{element}"
    return False


@lru_cache(maxsize=1 << 14)
def is_furniture(path: str) -> bool:
    return any(element.partition(".")[0] in FURNITURE for element in path.split("/"))


def text_sizes(texts: list[Text]) -> Counter[str]:
    """Characters of text within each element, without menus and the like."""
    size: Counter[str] = Counter()
    for t in texts:
        if not is_furniture(t.path):
            parts = t.path.split("/")
            for k in range(2, len(parts) + 1):
                size["/".join(parts[:k])] += len(t.text)
    return size


def main_element(size: Counter[str]) -> str:
    """The innermost element of a single page with most of its text, an article if there is one."""
    most = [path for path, n in size.items() if 2 * n > max(size.values())]
    return max(most, key=lambda path: (bool(MAIN.search(path)), path.count("/"), path), default="")


def read_page(page: str) -> tuple[list[str], list[Text]]:
    """Paths of all elements that begin a block, and the texts in page order.

    An open paragraph or list item ends where the next one begins, and what is
    still open ends with its parent.  A page that breaks off is read to its end.
    """
    open_ = [("", "")]
    paths, texts, words = [], [], []

    def finish() -> None:
        text = " ".join(references.unescape("".join(words)).split())
        if text:
            texts.append(Text(open_[-1][1], text))
        words.clear()

    for m in TOKEN.finditer(page):
        if m["text"]:
            words.append(m["text"])
            continue
        name = (m["name"] or "").lower()
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        if not name:
            continue
        finish()
        if m["end"]:
            depth = next((d for d in range(len(open_) - 1, 0, -1) if open_[d][0] == name), 0)
            if depth:
                del open_[depth:]
        else:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_[-1][0] == name or open_[-1][0] == "p":
                open_.pop()
            named = " ".join("".join(n) for n in NAMED.findall(m["rest"])).replace("/", "|")
            path = f"{open_[-1][1]}/{name}{'.' + named if named else ''}"
            paths.append(path)
            if name not in EMPTY:
                open_.append((name, path))
    finish()
    return paths, texts


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _tokens(pages: DataFrame) -> DataFrame:
    """``host``, ``token``, ``path`` and ``size`` of text of elements, ``inside`` (element of a text), ``occurrences`` of each token and page."""

    def tokens(batches):
        for batch in batches:
            for part in slices(batch):
                rows = []
                for host, name, page in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    paths, texts = read_page(page or "")
                    size = text_sizes(texts)
                    for path, n in Counter(paths).items():
                        rows.append((host, _number(path), path, size[path], None, _number(f"{name} {n}")))
                    for (path, text), n in Counter((t.path, t.text) for t in texts if not is_furniture(t.path)).items():
                        rows.append((host, _number(f"{path} {text}"), None, 0, _number(path), _number(f"{name} {n}")))
                names = ("host", "token", "path", "size", "inside", "occurrences")
                yield dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(names, ())

    return map_arrays(pages, "host string, token long, path string, size long, inside long, occurrences long", tokens)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``main`` (path of the element with the content) and ``fixed`` (texts of the template).

    ``pages`` has ``host``, ``name`` and ``html``.
    """
    tokens = written(_tokens(pages).groupBy("host", "token").agg(
        F.first("path").alias("path"), F.sum("size").alias("size"), F.first("inside").alias("inside"),
        F.bit_xor("occurrences").alias("vector"), F.count(F.lit(1)).alias("pages")), "extraction")
    elements, texts = tokens.where("path is not null"), tokens.where("path is null")
    hosts = elements.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("size").alias("all_size"))
    frame = elements.join(hosts, "host").where("pages * 2 > all_pages and size * 2 > all_size")
    rank = F.struct(F.col("path").rlike(MAIN.pattern).alias("article"), (F.length("path") - F.length(F.replace("path", F.lit("/")))).alias("depth"), "path")
    main = frame.groupBy("host").agg(F.max(rank).alias("best")).select("host", F.col("best.path").alias("main"))
    same = F.struct("vector", "pages")
    held = elements.select("host", F.col("token").alias("inside"), same.alias("element"))
    outer = elements.join(main, "host").where("path = main").select("host", same.alias("outer"))
    shared = texts.where(F.col("pages") >= LEAST_PAGES).join(held, ["host", "inside"]).join(outer, "host").withColumn(
        "nested", same.isin(F.col("element"), F.col("outer")))
    valid = shared.groupBy("host", "vector", "pages").agg(F.every("nested").alias("valid"), F.collect_list("token").alias("tokens")).where("valid")
    fixed = valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("fixed"))
    return hosts.select("host").join(main, "host", "left").join(fixed, "host", "left")


def content(page: str | None, main: str | None, fixed: list[int] | None) -> str:
    """The texts that fill the slots of ``main``, one a line.

    A page without that element has a main element of its own.  Texts that all belong
    to the template are kept, as the pages of that host are copies of each other.
    """
    texts = read_page(page or "")[1]
    if not main or not any(f"{t.path}/".startswith(f"{main}/") for t in texts):
        main = main_element(text_sizes(texts))
    inside = [t for t in texts if f"{t.path}/".startswith(f"{main}/") and not is_aside(t.path, main)]
    known = set(fixed or ())
    return "\n".join(t.text for t in [t for t in inside if known and _number(f"{t.path} {t.text}") not in known] or inside)


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and main ``text`` of every page.

    White space within a block is one space, and blocks are joined by a line
    feed.  The text is empty for a null or empty page.  Pages without a host in
    their address share a template.  Repeated rows are read each.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    name = F.concat_ws(" ", F.col(key).cast("string"), F.col(url))
    templates = written(deduce_templates(pages.select(host.alias("host"), name.alias("name"), F.col(html).alias("html"))), "extraction")
    read = list_udf(lambda rows: [content(r["html"], r["main"], r["fixed"]) for r in rows], "string")
    return (pages.select(F.col(key).alias("key"), F.col(url).alias("address"), host.alias("host"), F.col(html).alias("html"))
            .join(templates, "host", "left")
            .select(F.col("key").alias(key), F.col("address").alias(url), read(F.struct("html", "main", "fixed")).alias("text")))
