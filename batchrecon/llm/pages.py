"""Main texts of web pages, with templates deduced from pages of the same host.

Pages of a host are filled in from templates.  Tags and words are its tokens.  Every
structural element, told apart by its path, has an occurrence vector: how often it stands
on each page of the host.  Elements with equal vectors form an equivalence class, and
classes that cover enough pages and whose elements nest inside one another are the host's
template (after EXALG, Arasu and Garcia-Molina, 2003).  A word belongs to it if it stands
in an element equally often on all pages, as "Visitors today" does before a changing number.

Vectors are never gathered: each is reduced to a fingerprint that Spark adds up page by
page.  Of words, only those leave a task that all its pages of a host have in common.  So
a host of any size is spread over all tasks.

What the template does not fill are a page's slots.  Elements filled mostly by it are left
out, as are those that menus, footers, adverts and the like are named by.  If marked
articles hold most of what is left, the text is taken from there.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchrecon.llm.tables import written
from batchrecon.llm.texts import map_texts

MIN_PAGES = 5  # fewer pages of a host say little about its template
MIN_SHARE = 0.5
HOST_PARTS = 64

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*+)>|<[a-z/!?][^<>]*(?:>|\Z)", re.S | re.I)
_CLASS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that hold others and are closed explicitly; they make up the paths.
_HOLDERS = set("html head body nav header footer aside main article section div form ul ol dl table thead tbody tfoot "
               "figure dialog button select details fieldset menu blockquote center".split())
# Elements that end the block of text before them.
_BLOCKS = _HOLDERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address summary legend option".split())
_LEFT_OUT = set("head nav aside form dialog button select menu".split())
# Words in class, id or role attributes that mark what does not belong to the article.
_LEFT_OUT_NAMES = set(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer masthead banner ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notification alert popup modal overlay "
    "newsletter subscribe subscription signup login search share sharing social related recommended comment comments "
    "respond disqus replies toolbar pagination pager copyright skip".split())
# Words that may stand beside them in one name, as in "site-footer"; in "has-sidebar" or "social-history" the others say more.
_BESIDE = set("site page main top bottom left right primary secondary global box container wrapper wrap inner outer block area section "
              "list item items bar link links button buttons form posts articles slot unit".split())


def _names(attributes: str) -> tuple[str, set[str], bool]:
    """An element's name in a path, the words of attributes that may mark what to leave out, and whether it is marked as the main one."""
    found = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in _CLASS.finditer(attributes)]
    tokens = [set(re.findall("[a-z]+", token)) for _, value in found for token in value.split()]
    words = {w for token in tokens if token <= _LEFT_OUT_NAMES | _BESIDE for w in token}
    return "".join(f".{value}" for key, value in found if key == "class"), words, ("role", "main") in found


def slots(page: str) -> Iterator[tuple[int, str, bool, tuple[int, ...], bool, str]]:
    """``(holder, path, left out, doubtful holders, in article, text)`` for every block of text; holders also come with an empty text.

    Holders are numbered by their place in the page.  Doubtful ones are those around the block whose names alone speak against them.
    """
    stack = [("", 0, "", False, (), False)]  # element, then the first five fields
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[int, str, bool, tuple[int, ...], bool, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield *stack[-1][1:], text

    for m in _MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        yield from block()
        if name not in _HOLDERS:
            continue
        if not m[2]:
            label, words, main = _names(m[4]) if m[4].strip() else ("", set(), False)
            _, _, path, out, doubtful, inside = stack[-1]
            out = out or name in _LEFT_OUT or name in ("header", "footer") and not (inside and name == "header")
            if name not in ("html", "body", "article", "main") and bool(words & _LEFT_OUT_NAMES) \
                or name == "article" and bool(words & {"comment", "comments", "related", "ad", "sponsored"}):
                doubtful += (at,)
            inside = inside or main or name in ("article", "main")
            stack.append((name, at, f"{path}/{name}{label}", out, doubtful, inside))
            yield *stack[-1][1:], ""
        elif any(name == s[0] for s in stack):
            while stack.pop()[0] != name:
                pass
    parts.append(page[at:])
    yield from block()


def main_text(page: str, template: dict[str, frozenset[str]] | None = None) -> str:
    """The article of a page; ``template`` has the words by which the host's template fills each element path."""
    every = [slot for slot in slots(page) if slot[-1] and not slot[2]]
    filled, size = Counter(), Counter()
    for holder, path, *_, text in every if template else ():
        words, own = text.split(), template.get(path, frozenset())
        size[holder] += len(words)
        filled[holder] += sum(word in own for word in words)
    blocks = [(doubtful + (holder,) if template and 2 * filled[holder] >= size[holder] and holder not in doubtful else doubtful, inside, text)
              for holder, _, _, doubtful, inside, text in every if inside or not template or filled[holder] < size[holder]]
    held = Counter()
    for doubtful, _, text in blocks:
        held.update(dict.fromkeys(doubtful, len(text)))
    # What holds most of the text is the page itself, whatever its name, unless an article is marked elsewhere.
    article = any(inside and not doubtful for doubtful, inside, _ in blocks)
    most = sum(len(text) for *_, text in blocks) / 2
    found = [(inside, text) for doubtful, inside, text in blocks if not doubtful or (inside or not article) and all(held[holder] > most for holder in doubtful)]
    # Short marked elements beside a longer text are teasers, not the article.
    marked = 2 * sum(len(text) for inside, text in found if inside) > sum(len(text) for _, text in found)
    return "\n\n".join(text for inside, text in found if inside or not marked)


def _tokens(pages: DataFrame) -> DataFrame:
    """``(host, path, word, share, page, n, batches)``: what a template is deduced from.

    Rows with a page tell how often a path occurs on it.  Pages are numbered by a checksum of
    all their text, so copies of a page share a number; the empty path stands for the page
    itself.  The other rows tell in how many batches of pages a word had this share, its
    number by that of the path, on every page with the path; the empty word stands for the path.
    """
    def each(columns: list[pa.Array]) -> dict:
        rows, paths, words, shares, numbers, counts = found = [], [], [], [], [], []
        common: dict[tuple[str, str], tuple[int, set]] = {}
        for row, (host, page) in enumerate(zip(columns[0].to_pylist(), columns[1].to_pylist())):
            seen: dict[str, list] = {"": [0, []]}
            content = blake2b(digest_size=8)
            for _, path, *_, text in slots(page or ""):
                entry = seen.setdefault(path, [0, []])
                entry[0] += not text
                entry[1] += text.split()
                content.update(f"{text}\n".encode(errors="replace") if text else b"")
            number = int.from_bytes(content.digest(), signed=True)
            for path, (n, inside) in seen.items():
                for column, value in zip(found, (row, path, None, None, number, n)):
                    column.append(value)
                own = {(word, times / max(n, 1)) for word, times in Counter(inside).items()} | {("", 1.0)}
                common[host, path] = row, own & common.get((host, path), (row, own))[1]
        for (_, path), (row, equal) in common.items():
            for word, share in equal:
                for column, value in zip(found, (row, path, word, share, None, None)):
                    column.append(value)
        return {"host": columns[0].take(pa.array(rows, pa.int64())), "path": pa.array(paths, pa.string()), "word": pa.array(words, pa.string()),
                "share": pa.array(shares, pa.float64()), "page": pa.array(numbers, pa.int64()), "n": pa.array(counts, pa.int64())}

    found = map_texts(pages, ["host", "html"], each, "host string, path string, word string, share double, page long, n long")
    return found.groupBy("host", "path", "word", "share", "page").agg(F.max("n").alias("n"), F.count("*").alias("batches"))


def templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the words by which each host's template fills its elements, by path.

    ``pages`` needs ``host`` and ``html``.  Copies of a page count once: what they share says
    nothing about a template.
    """
    tokens = written(_tokens(pages), "page-tokens")
    elements = tokens.where("word is null or word = ''").groupBy("host", "path").agg(
        F.bit_xor(F.when(F.col("page").isNotNull(), F.xxhash64("page", "n"))).alias("vector"), F.count("page").alias("support"),
        F.max(F.when(F.col("word") == "", F.col("batches"))).alias("batches"))
    size = F.max(F.when(F.col("path") == "", F.col("support"))).over(Window.partitionBy("host"))
    frequent = elements.where(F.col("support") >= MIN_PAGES).withColumn("pages", size).where(F.col("support") >= F.col("pages") * MIN_SHARE)
    # A class is valid if its elements nest: all lie on or below the path of its outermost one.
    classes = frequent.groupBy("host", "vector").agg(F.min_by("path", F.length("path")).alias("outer"),
                                                     F.collect_list(F.struct("path", "batches")).alias("members"))
    nested = classes.where(F.forall("members", lambda m: F.startswith(m["path"], F.col("outer")))).select("host", F.inline("members"))
    words = tokens.where("word != ''").select("host", "path", "batches", "word").join(nested, ["host", "path", "batches"])
    return words.groupBy("host", "path").agg(F.collect_list("word").alias("words")).groupBy("host").agg(
        F.collect_list(F.struct("path", "words")).alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Blocks are joined in
    page order by an empty line; white space inside a block becomes one space.  Null and
    empty pages, and pages without an article, give an empty text.  Pages whose address is
    null or names no host are read without a template.  An empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    slim = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    known = templates(slim.where("host is not null").select("host", "html"))

    def each(columns: list[pa.Array]) -> dict:
        texts = [main_text(page or "", {part["path"]: frozenset(part["words"]) for part in template or ()})
                 for page, template in zip(columns[2].to_pylist(), columns[3].to_pylist())]
        return {"page_id": columns[0], "url": columns[1], "text": pa.array(texts, pa.string()), "n_chars": np.array([len(t) for t in texts], np.int64)}

    # Templates are small next to pages: copies of them let the pages of one large host go to many tasks.
    spread = slim.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    copies = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return map_texts(spread.join(copies, ["host", "part"], "left"), ["page_id", "url", "html", "template"], each,
                     "page_id long, url string, text string, n_chars long")
