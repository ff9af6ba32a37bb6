"""Main text of web pages by wrapper induction.

Pages of one host share a template. Every page is aligned with one reference page of
its host by simple tree matching. Over all pages, nodes whose text stays the same are
template, and the part of the tree that holds the varying text is where the articles
stand. That wrapper is then applied to each page.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.llm.html_blocks import Block, Matcher, parse, text_key
from panelkit.session import new_scratch_path, ship_package

#: A node is template if this share of the pages that have it agree on its text.
CONSTANT_SHARE = 0.95
#: Fewer differing pages than this say nothing about what is constant.
LEAST_PAGES = 20
#: An article element with at least this share of a template's varying text is the content part.
CONTENT_SHARE = 0.8

#: Elements that never hold main text.
_ASIDE_TAGS = frozenset("head title nav footer aside form menu button dialog option fieldset legend".split())
#: Words in classes, ids and roles of parts that are not main text.
_ASIDE_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|promoted|related|respond|share|sharing|sidebar|side|social|"
    r"sponsor|sponsored|subscribe|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
_ARTICLES = ("article", "main")


def _is_aside(block: Block) -> bool:
    if block.tag in _ASIDE_TAGS:
        return True
    if block.tag == "header":  # of the page, not of an article
        up = block.parent
        while up is not None and up.tag not in _ARTICLES:
            up = up.parent
        return up is None
    return block.tag not in ("html", "body", *_ARTICLES) and bool(block.marks) and bool(_ASIDE_MARKS.search(block.marks))


def _nodes(root: Block) -> list[Block]:
    """All nodes, parents first and children in order."""
    out, todo = [], [root]
    while todo:
        block = todo.pop()
        out.append(block)
        todo += reversed(block.children)
    return out


def skeleton(root: Block) -> str:
    """A tree without its texts, as JSON: tag, marks, number of children and text key of each node."""
    return json.dumps([[b.tag, b.marks, len(b.children), text_key(b.texts) if b.texts else 0] for b in _nodes(root)], separators=(",", ":"))


def _rebuild(text: str) -> tuple[Block, list[int]]:
    rows, keys = json.loads(text), []
    root = None
    stack: list[list] = []
    for tag, marks, n, key in rows:
        while stack and stack[-1][1] == 0:
            stack.pop()
        block = Block(tag, marks, stack[-1][0] if stack else None, text_key=key)
        if stack:
            stack[-1][0].children.append(block)
            stack[-1][1] -= 1
        root = root or block
        stack.append([block, n])
        keys.append(key)
    return root, keys


class _Templates:
    """The reference trees that a task has met, with one matcher for all of them."""

    def __init__(self) -> None:
        self.matcher, self.known = Matcher(), {}

    def get(self, text: str) -> tuple[Block, list[int], dict[Block, int]]:
        if text not in self.known:
            if len(self.known) > 500:
                self.__init__()
            root, keys = _rebuild(text)
            self.known[text] = (self.matcher.index(root), keys, {b: i for i, b in enumerate(_nodes(root))})
        return self.known[text]


def content_root(nodes: list[Block], chars: dict[Block, float]) -> Block:
    """The innermost part that holds the main text, given the characters of each node's own text.

    Text of asides does not count. An article element with enough of the text is taken as it is;
    otherwise the search steps down while one child with blocks of its own holds all of it, so a
    headline or a lead beside the longest part stays.
    """
    total: dict[Block, float] = defaultdict(float)
    aside: dict[Block, bool] = {}
    for b in nodes:
        aside[b] = _is_aside(b) or (b.parent is not None and aside[b.parent])
    for b in reversed(nodes):
        if not aside[b]:
            total[b] += chars.get(b, 0)
            if b.parent is not None:
                total[b.parent] += total[b]
    at, whole = nodes[0], total[nodes[0]]
    for b in nodes:
        if b.tag in _ARTICLES and not aside[b] and total[b] >= CONTENT_SHARE * whole:
            return b
    while True:
        inner = next((c for c in at.children if c.children and not aside[c] and total[c] >= max(whole, 1)), None)
        if inner is None:
            return at
        at = inner


def _main_text(root: Block, runs: list[tuple[Block, str]], part: Block, template: set[Block]) -> str:
    """The runs below ``part`` that stand neither in an aside nor in a template node."""
    kept: dict[Block, bool] = {}

    def keeps(block: Block) -> bool:
        if block not in kept:
            if block is part:
                kept[block] = True
            else:
                kept[block] = block.parent is not None and keeps(block.parent) and not _is_aside(block)
        return kept[block]

    return "\n\n".join(text for block, text in runs if keeps(block) and block not in template)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and template node: aligned pages, pages with the template's text, and characters."""
    templates = _Templates()
    for batch in batches:
        sums: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, html, reference in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "skeleton"))):
            template, keys, places = templates.get(reference)
            root, _ = parse(html)
            pairs = templates.matcher.align(templates.matcher.index(root), template)
            own = {places[t]: p for p, t in pairs.items()}
            texts = {i: p.text_key for i, p in own.items() if p.texts}
            copy = all(texts.get(i, 0) == k for i, k in enumerate(keys))
            for i, key in texts.items():
                row = sums[host, i]
                row[0] += not copy
                row[1] += not copy and key == keys[i]
                row[2] += sum(map(len, own[i].texts)) - min(own[i].link_chars, sum(map(len, own[i].texts)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in sums], pa.string()), pa.array([i for _, i in sums], pa.int64()),
             *(pa.array([v[k] for v in sums.values()], pa.int64()) for k in range(3))],
            names=["host", "node", "pages", "same", "chars"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each host's wrapper to its pages."""
    templates = _Templates()
    for batch in batches:
        out = []
        for html, reference, nodes in zip(*(batch.column(c).to_pylist() for c in ("html", "skeleton", "nodes"))):
            root, runs = parse(html)
            template, _, places = templates.get(reference)
            pairs = templates.matcher.align(templates.matcher.index(root), template)
            counts = {n["node"]: n for n in nodes or ()}
            constant = {i for i, n in counts.items() if n["pages"] >= LEAST_PAGES and n["same"] >= CONSTANT_SHARE * n["pages"]}
            order = _nodes(template)
            part = content_root(order, {order[i]: n["chars"] for i, n in counts.items() if i not in constant})
            mine = next((p for p, t in pairs.items() if t is part), None)
            if mine is None or mine.parent is None:  # this page has another build: judge it alone
                mine = content_root(_nodes(root), {b: sum(map(len, b.texts)) for b, _ in runs})
            fixed = {p for p, t in pairs.items() if places[t] in constant}
            out.append(_main_text(root, runs, mine, fixed))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(out, pa.string())],
                                         names=["id", "url", "text"])


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [skeleton(parse(html)[0]) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], names=["host", "skeleton"])


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table in the shared folder.

    The planner knows a stored table's size. It broadcasts a small one, so the pages are not
    shuffled, and joins by shuffle beyond its threshold.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``.

    Blocks are joined in page order by two line feeds. The reference of a host is the page
    with its smallest id; its tree without texts is all that is shared, so pages of a host
    that owns a third of all rows stay spread over the tasks. A page that does not fit its
    host's wrapper is judged by its own tree. Null and empty pages have an empty text. Pages
    without a URL or host form one group. Repeated rows are extracted alike.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    first = _stored(rows.filter(F.col("id").isNotNull()).groupBy("host").agg(F.min("id").alias("id")), "hosts")
    references = _stored(rows.join(first, ["host", "id"], "left_semi").select("host", "html").mapInArrow(_skeletons, "host string, skeleton string")
                         .groupBy("host").agg(F.min("skeleton").alias("skeleton")), "references")
    empty = F.coalesce("skeleton", F.lit(skeleton(Block("#page", "", None)))).alias("skeleton")
    measured = rows.join(references, "host", "left").select("host", "html", empty).mapInArrow(
        _measure, "host string, node long, pages long, same long, chars long")
    nodes = (measured.groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("pages", "same", "chars")])
             .groupBy("host").agg(F.collect_list(F.struct("node", "pages", "same", "chars")).alias("nodes")))
    wrappers = _stored(references.join(nodes, "host", "left"), "wrappers")
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("url", rows.schema["url"].dataType),
                         StructField("text", StringType())])
    found = rows.join(wrappers, "host", "left").select("id", "url", "html", empty, "nodes").mapInArrow(_extract, schema)
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
