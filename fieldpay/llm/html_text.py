"""Main text of web pages, found with a template deduced from all pages of a host.

1. A page is a series of tokens: its elements, each known by its path with class names, and its blocks of text, each known
   by its path and all its words, so that a phrase in a varying paragraph is never torn out of it.
2. Tokens that occur equally often on each page of a host share an occurrence vector and form an equivalence class. A class
   on at least half of the host's pages belongs to the template; pages with equal bodies count once. On a page, a class is
   valid only if its tokens come in the template's order.
3. The elements of the template nest as their paths do. What they hold besides the template's own text are its slots. The
   innermost element that holds most of the slots' text is the article.
4. The slots inside the article are the text. Menus, forms and parts named as adverts, comments and the like are left out,
   unless such names cover most of the article.

Occurrence vectors are compared by a fingerprint that sums up over pages, so pages of a host needn't meet in one task.
Defined cases: a null page is empty and has no text; pages without a valid url share one template; pages that lack their
host's article element give the text of the whole body; text outside any block counts as a block; a host with fewer than
``MIN_PAGES`` different pages has no text of its template removed; very long and deeply nested pages take time in line with
their length; columns other than page_id, url and html are ignored.
"""

from __future__ import annotations

import functools
import html
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage

MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<(script|style|textarea|title|noscript|template|iframe|svg)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements without an end tag, elements inside a line of text, and elements that never hold article text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
ASIDE = frozenset("nav footer aside button select dialog menu".split())
# Parts of class names and ids that mark what isn't article text, as forms do.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav "
                  "navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe".split())
# Elements that an open one of the same kind ends before.
CLOSES = {"li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dt", "option": "option"}
CONTAINERS = frozenset("article main section div td body".split())
# Share of a host's pages that template tokens occur on, and of its slot text that an article holds.
ON_PAGES, OF_TEXT = 0.5, 0.5
# Different pages of a host from which on text that they share counts as part of the template.
MIN_PAGES = 4
# Hosts up to which the table of templates is broadcast; a larger one is joined by a shuffle.
MAX_BROADCAST_HOSTS = 200_000
PLAIN, MARKED, NEVER = 0, 1, 2


@functools.lru_cache(maxsize=100_000)
def _token(parent: int, name: str) -> int:
    """Identity of an element or a text below the element ``parent``."""
    return int.from_bytes(blake2b(f"{parent} {name}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@functools.lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> tuple[str, int, int]:
    """Name of an element in paths, whether it may hold article text, and how likely it is an article (-1: never)."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower()
    marked = tag == "form" or tag not in ("html", "body") and not MARKS.isdisjoint(re.split(r"[\s_-]+", names))
    rank = -1 if tag not in CONTAINERS else 3 if tag in ("article", "main") else 1 if tag == "body" else 0 if marked else 2
    return tag + "".join("." + n for n in names.split()), NEVER if tag in ASIDE else MARKED if marked else PLAIN, rank


class Page:
    """The elements and texts of a page in order. Element 0 is the page itself; parents come before their children."""

    def __init__(self, page: str) -> None:
        self.parent, self.token, self.kind, self.rank, self.depth = [0], [0], [PLAIN], [-1], [0]
        self.texts: list[tuple[int, str, int]] = []  # element, raw text, number of its block
        self.order: list[tuple[int, int]] = []  # number of elements and of texts seen when each element began
        # Open elements with their tags, the place of the innermost open one that isn't inside a line, and the places of each tag.
        stack, tags, block, places = [0], [""], [0], defaultdict(list)
        at, fresh, blocks = 0, True, 0

        def close(k: int) -> None:
            for tag in tags[k:]:
                places[tag].pop()
            del stack[k:], tags[k:], block[k:]

        for m in MARKUP.finditer(page):
            if m.start() > at:
                blocks, fresh = blocks + fresh, False
                self.texts.append((stack[-1], page[at:m.start()], blocks))
            at = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            fresh = fresh or tag not in INLINE
            if m[2]:
                if places[tag] and (tag not in INLINE or places[tag][-1] > block[-1]):
                    close(places[tag][-1])
            elif tag not in VOID and not m[4].endswith("/"):
                while tag not in INLINE and block[-1] and tags[block[-1]] in ("p", CLOSES.get(tag)):
                    close(block[-1])
                name, kind, rank = _element(tag, m[4])
                if tag == "header" and not places["article"] and not places["main"]:
                    kind = NEVER
                self.order.append((len(self.parent), len(self.texts)))
                self.parent.append(stack[-1])
                self.token.append(_token(self.token[stack[-1]], name))
                self.kind.append(kind)
                self.rank.append(rank)
                self.depth.append(len(stack))
                places[tag].append(len(stack))
                block.append(block[-1] if tag in INLINE else len(stack))
                stack.append(len(self.parent) - 1)
                tags.append(tag)
        if at < len(page):
            self.texts.append((stack[-1], page[at:], blocks + fresh))
        self.blocks = self._block_tokens()

    def _block_tokens(self) -> dict[int, tuple[int, int]]:
        """(token, element) of each block with words; the element is that of its first words."""
        pieces: dict[int, list[tuple[int, str]]] = {}
        for element, text, block in self.texts:
            if block in pieces or not text.isspace():
                pieces.setdefault(block, []).append((element, text))
        return {b: (_token(self.token[p[0][0]], "#" + " ".join("".join(t for _, t in p).split())), p[0][0]) for b, p in pieces.items()}

    def series(self) -> Iterator[tuple[int, int, bool]]:
        """All tokens in order: (token, element, whether it is text)."""
        done, last = 0, None
        for element, texts in [*self.order, (None, len(self.texts))]:
            for _, _, block in self.texts[done:texts]:
                if block != last and block in self.blocks:
                    yield *self.blocks[block], True
                last = block
            done = texts
            if element is not None:
                yield self.token[element], element, False

    def sizes(self) -> list[int]:
        """Article text inside each element. Marked parts don't count for what is around them, unless they hold most of the page."""
        own, off = [0] * len(self.parent), [k == NEVER for k in self.kind]
        for i in range(1, len(off)):
            off[i] = off[i] or off[self.parent[i]]
        for e, text, _ in self.texts:
            own[e] += 0 if off[e] else len(text)

        def summed(skipped: int) -> list[int]:
            size = own.copy()
            for i in range(len(size) - 1, 0, -1):
                if self.kind[i] != skipped:
                    size[self.parent[i]] += size[i]
            return size

        size = summed(MARKED)
        return size if size[0] >= OF_TEXT * sum(own) else summed(NEVER)

    def template_texts(self, classes: list[list[int]]) -> set[int]:
        """Tokens of the classes that are valid on this page: all there, in the template's order."""
        if not classes:
            return set()
        first: dict[int, int] = {}
        for place, (token, _, _) in enumerate(self.series()):
            first.setdefault(token, place)
        found = [(c, [first.get(t, -1) for t in c]) for c in classes]
        return {t for c, at in found if at[0] >= 0 and all(a < b for a, b in zip(at, at[1:])) for t in c}

    def text(self, article: int | None, classes: list[list[int]]) -> str:
        """Text in the slots inside the element ``article``, or of the whole page if it has none."""
        root = article if article in self.token else 0
        inside, off, marked = ([False] * len(self.parent) for _ in range(3))
        inside[0] = root == 0
        for i in range(1, len(inside)):
            up = self.parent[i]
            if self.token[i] == root:
                inside[i] = True  # marks around the article don't count
                continue
            inside[i], off[i], marked[i] = inside[up], off[up] or self.kind[i] == NEVER, marked[up] or self.kind[i] == MARKED
            if not inside[i]:
                off[i] = marked[i] = False
        fixed = self.template_texts(classes)
        begins = [True, *(a[2] != b[2] for a, b in zip(self.texts, self.texts[1:]))]
        slots = [(marked[e], " " + text if begin else text) for (e, text, block), begin in zip(self.texts, begins)
                 if inside[e] and not off[e] and self.blocks.get(block, (None,))[0] not in fixed]
        plain = sum(len(text) for mark, text in slots if not mark)
        if plain >= OF_TEXT * sum(len(text) for _, text in slots):
            slots = [(mark, " " if mark else text) for mark, text in slots]
        # References are decoded before white space is joined: some of them are white space.
        return " ".join(html.unescape("".join(text for _, text in slots)).split())


def _host() -> Column:
    return F.xxhash64(F.coalesce(F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))), F.lit("")))


TOKENS = "host long, page long, token long, n long, size long, rank long, depth long, place long, is_text boolean"


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of each page, with the page itself as token 0."""
    for batch in batches:
        rows = []
        for host, key, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page = Page(source or "")
            size, found = page.sizes(), {0: [1, 0, -1, 0, 0, False]}
            for place, (token, e, is_text) in enumerate(page.series(), 1):
                row = found.setdefault(token, [0, 0, -1 if is_text else page.rank[e], page.depth[e], place, is_text])
                row[0] += 1
                row[1] += 0 if is_text else size[e]
            rows += [(host, key, token, *row) for token, row in found.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 9
        yield pa.record_batch([pa.array(c, pa.bool_() if i == 8 else pa.int64()) for i, c in enumerate(columns)], [c.split()[0] for c in TOKENS.split(", ")])


def templates(pages: DataFrame) -> DataFrame:
    """(host, article, classes) of each host: the token of its article element and the classes that hold text, stored."""
    tokens = pages.select(_host().alias("host"), F.xxhash64("html").alias("page"), "html").mapInArrow(_page_tokens, TOKENS)
    numbers = ["n", "size", "rank", "depth", "place", "is_text"]
    once = tokens.groupBy("host", "page", "token").agg(*(F.max(c).alias(c) for c in numbers))  # equal pages count once
    counted = once.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.max("n").alias("most"), F.sum("size").alias("size"),
        F.max("rank").alias("rank"), F.max("depth").alias("depth"), F.avg("place").alias("place"), F.max("is_text").alias("is_text"))
    counted = cut_lineage(counted.filter(f"pages >= {MIN_PAGES} or not is_text"))
    whole = counted.filter("token = 0").select("host", F.col("pages").alias("all"))
    # What is left are the tokens of a page or so for each host.
    template = counted.filter("token <> 0").join(whole, "host").filter(F.col("pages") >= ON_PAGES * F.col("all"))
    slots = template.filter("most = 1 and rank >= 0").withColumn("share", F.try_divide("size", F.max("size").over(Window.partitionBy("host"))))
    article = slots.filter(F.col("share") >= OF_TEXT).groupBy("host").agg(F.max_by("token", F.struct("rank", "depth", "size", "token")).alias("article"))
    classes = (template.groupBy("host", "vector", "pages").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("tokens"), F.max("is_text").alias("has_text"))
               .filter(F.col("has_text") & (F.size("tokens") > 1)).groupBy("host").agg(F.collect_list(F.col("tokens.token")).alias("classes")))
    return cut_lineage(article.join(classes, "host", "full_outer"))


def extract(pages: DataFrame) -> DataFrame:
    """One row for each page: page_id, url and the main text."""
    found = templates(pages)
    if found.count() <= MAX_BROADCAST_HOSTS:
        found = F.broadcast(found)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = [Page(page or "").text(article, classes or []) for page, article, classes in zip(*(b.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
            yield pa.record_batch([b.column(0), b.column(1), pa.array(text, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(found, "host", "left")
    return rows.select("page_id", "url", "html", "article", "classes").mapInArrow(texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
