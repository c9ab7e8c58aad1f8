"""Main text of web pages by wrapper induction over the pages of each host.

A page becomes a tree of block elements whose text slots are numbered. Each host's most common tree is
its reference; simple tree matching aligns every other tree with it. Over all pages of the host,
Spark counts the texts of each aligned slot: a slot that always holds the same text belongs to the
template, a slot that varies is content. Menus, adverts and the like also vary from page to page, so
blocks inside elements made for them never become slots.
"""

from __future__ import annotations

import html
import re
from collections.abc import Generator, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.llm.bpe import steps
from dyadspark.llm.staging import stage

MIN_PAGES = 8
MAX_SENT_BYTES = 32 << 20

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
ASIDE = frozenset("head nav header footer aside form menu button select dialog object".split()) | RAW
#: Class, id and role names that mark parts around the article, also as the last word of a longer name, or as
#: the first before words of ``PART_WORDS``: "search-form" is one, "search-engine-history" may be an article.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent footer masthead menu nav navbar navigation newsletter notice popup promo related search "
                        "share sharing sidebar social sponsor sponsored subscribe widget".split())
PART_WORDS = ASIDE_NAMES | frozenset("area bar block body bottom box button buttons col column container content desktop entry float "
                                     "footer form group header icons inner item items large left link links list main message mobile "
                                     "module outer overlay panel post posts primary region right row secondary section signup slot small "
                                     "sticky thread toggle top unit wrap wrapper zone".split())
#: Words of names that tell how a page is laid out around such a part, as in "has-sidebar" or "menu-open".
LAYOUT_WORDS = frozenset("closed collapsed free has hide is layout no non not open show with without".split())
#: Elements that an opening block of the given kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
                     # A quotation mark opens a value only after "=".
                     r"((?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_SPACE = re.compile(r"[\s ]+")


def _names_aside(name: str) -> bool:
    """Whether one class, id or role name marks a part around the article."""
    words = re.findall(r"[a-z0-9]+", name)
    if not words or not LAYOUT_WORDS.isdisjoint(words):
        return False
    # Page builders call any block a widget, so that word counts only in front.
    return (words[-1] in ASIDE_NAMES - {"widget"} or words[0] in ASIDE_NAMES
            and all(w in PART_WORDS or w.isdigit() for w in words[1:]))


def _is_hidden(attributes: dict[str, str], classes: list[str]) -> bool:
    """Whether an element is not shown; a class like "md:block" shows a hidden one on wider screens."""
    return (attributes.get("hidden", "until-found").lower() != "until-found" or attributes.get("aria-hidden", "").lower() == "true"
            or bool(_NO_DISPLAY.search(attributes.get("style", ""))) or "visually-hidden" in classes
            or "hidden" in classes and not any(":" in c for c in classes))


@lru_cache(maxsize=4096)
def _is_aside(tag: str, written: str) -> bool:
    if tag in ASIDE:
        return True
    if tag in ("html", "body") or not written or written.isspace():
        return False
    attributes: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(written):
        attributes.setdefault(m[1].lower(), (m[2] or "").strip("\"'").strip())
    classes = attributes.get("class", "").lower().split()
    if _is_hidden(attributes, classes):
        return True
    names = [*classes, *(w for a in ("id", "role") for w in attributes.get(a, "").lower().split())]
    return tag not in ("main", "article") and any(map(_names_aside, names))


def page_blocks(page: str | None) -> tuple[str, list[str]]:
    """A page's tree of blocks, written with brackets, and the texts of its slots in page order.

    Each ``*`` in the tree is a slot. Character references are decoded and white space becomes one
    space. Unclosed and stray tags are tolerated as browsers do.
    """
    page = page or ""
    shape, texts, buffer = [], [], []
    stack: list[tuple[str, bool]] = []
    skipping, at, end = 0, 0, len(page)

    def flush() -> None:
        if buffer:
            text = _SPACE.sub(" ", html.unescape("".join(buffer))).strip()
            buffer.clear()
            if text:
                shape.append("*")
                texts.append(text)

    def close(count: int) -> None:
        nonlocal skipping
        for _ in range(count):
            aside = stack.pop()[1]
            skipping -= aside
            if not skipping and not aside:
                shape.append(")")

    while at < end:
        tag = page.find("<", at)
        if tag < 0:
            tag = end
        if tag > at and not skipping:
            buffer.append(page[at:tag])
        if tag == end:
            break
        found = _MARKUP.match(page, tag)
        if found is None:
            if not skipping:
                buffer.append("<")
            at = tag + 1
            continue
        at = found.end()
        if found[2] is None:
            continue
        name, closing = found[2].lower(), bool(found[1])
        if name == "svg" and found[3].endswith("/"):
            continue
        if name in RAW and not closing:
            ending = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = ending.end() if ending else end
            continue
        if name in INLINE and not _is_aside(name, found[3]) and not (closing and any(n == name for n, _ in stack)):
            continue
        if not skipping:
            flush()
        if name in VOID:
            continue
        if closing:
            for depth, (open_name, _) in enumerate(reversed(stack), 1):
                if open_name == name:
                    close(depth)
                    break
            continue
        if name not in INLINE and stack and stack[-1][0] == "p":
            close(1)
        while stack and stack[-1][0] in ENDS.get(name, ()):
            close(1)
        aside = _is_aside(name, found[3])
        stack.append((name, aside))
        if not skipping and not aside:
            shape.append(f"({name} ")
        skipping += aside
    if not skipping:
        flush()
    close(len(stack))
    return "".join(shape), texts


class _Node:
    """A block or slot of a page's tree. Equal subtrees have the same ``kind``."""

    __slots__ = ("children", "first", "kind", "name", "size", "slots")

    def __init__(self, name: str, first: int):
        self.name, self.first, self.children = name, first, []
        self.kind, self.size, self.slots = -1, 1, 0


def _tree(shape: str, kinds: dict[tuple, int]) -> _Node:
    """A written tree; ``kinds`` numbers the different subtrees met so far."""
    stack, slot = [_Node("", 0)], 0

    def close() -> _Node:
        node = stack.pop()
        node.size += sum(c.size for c in node.children)
        node.slots += sum(c.slots for c in node.children)
        node.kind = kinds.setdefault((node.name, *(c.kind for c in node.children)), len(kinds))
        return node

    for token in re.findall(r"\([^ ]+ |\)|\*", shape):
        if token != ")":
            node = _Node(token, slot)
            stack[-1].children.append(node)
            stack.append(node)
        if token == "*":
            node.slots, slot = 1, slot + 1
        if token in ("*", ")"):
            close()
    return close()


def _matched(a: _Node, b: _Node) -> Generator[tuple[_Node, _Node], tuple[int, list], tuple[int, list]]:
    """How many nodes match below and at ``a`` and ``b``, and which slots: first ones and how many.

    Yields pairs of nodes whose match it needs to know, so deep trees need no deep recursion.
    """
    if a.kind == b.kind:
        return a.size, [(a.first, b.first, a.slots)]
    ours, theirs, links, total = a.children, b.children, [], 1
    # Equal subtrees at the start and end of both lists can't match better elsewhere.
    start, least = 0, min(len(ours), len(theirs))
    while start < least and ours[start].kind == theirs[start].kind:
        start += 1
    end = 0
    while end < least - start and ours[-1 - end].kind == theirs[-1 - end].kind:
        end += 1
    for x, y in [*zip(ours[:start], theirs[:start], strict=True), *zip(ours[len(ours) - end:], theirs[len(theirs) - end:], strict=True)]:
        total += x.size
        links.append((x.first, y.first, x.slots))
    ours, theirs = ours[start:len(ours) - end], theirs[start:len(theirs) - end]
    above: list[tuple[int, tuple]] = [(0, ())] * (len(theirs) + 1)
    for x in ours:
        row: list[tuple[int, tuple]] = [(0, ())]
        for j, y in enumerate(theirs):
            best = max(above[j + 1], row[j], key=lambda r: r[0])
            if x.name == y.name:
                score, own = yield x, y
                if score + above[j][0] > best[0]:
                    best = (score + above[j][0], (above[j][1], own))
            row.append(best)
        above = row
    score, chain = above[-1]
    while chain:
        links += chain[1]
        chain = chain[0]
    return total + score, links


@lru_cache(maxsize=4096)
def align(shape: str, reference: str) -> tuple[int, ...]:
    """For each slot of ``shape``, the matching slot of ``reference``, or -1.

    Simple tree matching: two nodes match if their names agree, and their children are matched in order so
    that the most nodes match in all. Equal subtrees that both lists of children start and end with match
    each other; only the rest needs the table.
    """
    if shape == reference:
        return tuple(range(shape.count("*")))
    kinds: dict[tuple, int] = {}
    waiting, answer = [_matched(_tree(shape, kinds), _tree(reference, kinds))], None
    while waiting:
        try:
            pair = waiting[-1].send(answer)
        except StopIteration as done:
            waiting.pop()
            answer = done.value
        else:
            waiting.append(_matched(*pair))
            answer = None
    found = [-1] * shape.count("*")
    for ours, theirs, count in answer[1]:
        found[ours:ours + count] = range(theirs, theirs + count)
    return tuple(found)


def _with_hosts(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``pages`` with the row of their host.

    While the stored table ``hosts`` is small it goes to the pages, so texts stay where they are and a
    host with many pages is no burden. Beyond that the rows meet by host.
    """
    row = sum((F.coalesce(F.length(c) if kind == "string" else 4 * F.size(c), F.lit(0)) for c, kind in hosts.dtypes), F.lit(64))
    size = hosts.agg(F.sum(row)).first()[0] or 0
    return pages.join(F.broadcast(hosts) if size <= MAX_SENT_BYTES else hosts, "host")


def extract_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)``, one row per input row; ``text`` is empty where none is found.

    A slot counts as template only if at least ``MIN_PAGES`` different pages of the host have it, all
    with the same text, so copies of one page are no evidence. Pages without a url share one
    unnamed host. Null html gives an empty text; repeated rows and null ids are kept.
    """
    id_type, url_type = (df.schema[c].dataType.simpleString() for c in (id_col, url_col))

    def parse(batches) -> Iterator[pa.RecordBatch]:
        for b in steps(batches, 500):
            pages = [page_blocks(p) for p in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([s for s, _ in pages], pa.string()),
                 pa.array([t for _, t in pages], pa.list_(pa.string()))], ["id", "url", "shape", "blocks"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = stage(df.select(id_col, url_col, html_col)
                  .mapInArrow(parse, f"id {id_type}, url {url_type}, shape string, blocks array<string>")
                  .withColumn("host", host), "page_blocks")
    shapes = pages.groupBy("host", "shape").count()
    reference = stage(shapes.groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("reference")), "host_trees")

    def slots(batches) -> Iterator[pa.RecordBatch]:
        for b in steps(batches):
            hosts, numbers, texts, whole = [], [], [], []
            for name, shape, ref, blocks, page in zip(*(b.column(i).to_pylist() for i in range(5)), strict=True):
                for slot, text in zip(align(shape, ref), blocks, strict=True):
                    if slot >= 0:
                        hosts.append(name)
                        numbers.append(slot)
                        texts.append(text)
                        whole.append(page)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(numbers, pa.int32()),
                                              pa.array(texts, pa.int64()), pa.array(whole, pa.int64())],
                                             ["host", "slot", "text", "page"])

    hashed = _with_hosts(pages, reference).select(
        "host", "shape", "reference", F.transform("blocks", lambda t: F.xxhash64(t)).alias("blocks"), F.xxhash64("blocks").alias("page"))
    constant = (hashed.mapInArrow(slots, "host string, slot int, text long, page long")
                .groupBy("host", "slot").agg(F.min("text").alias("low"), F.max("text").alias("high"),
                                             F.approx_count_distinct("page").alias("pages"))
                .where((F.col("low") == F.col("high")) & (F.col("pages") >= MIN_PAGES))
                .groupBy("host").agg(F.collect_list("slot").alias("template")))
    wrappers = stage(reference.join(constant, "host", "left"), "wrappers")

    def content(batches) -> Iterator[pa.RecordBatch]:
        for b in steps(batches):
            texts = []
            for shape, blocks, ref, template in zip(*(b.column(i).to_pylist() for i in range(2, 6)), strict=True):
                if template:
                    fixed = set(template)
                    blocks = [t for slot, t in zip(align(shape, ref), blocks, strict=True) if slot not in fixed]
                texts.append(" ".join(blocks))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    return (_with_hosts(pages, wrappers).select("id", "url", "shape", "blocks", "reference", "template")
            .mapInArrow(content, f"`{id_col}` {id_type}, `{url_col}` {url_type}, text string"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
