"""A lenient reader of HTML into block trees, and the matching of two such trees."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that begin a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead title tr ul""".split())
_VOID = frozenset(("hr",))
#: Elements that an opening tag closes first when they are still open.
_CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
              "th": ("td", "th"), "option": ("option",), "body": ("head",)}
_SCOPES = frozenset(("ul", "ol", "dl", "table", "menu"))


@dataclass(slots=True, eq=False)
class Block:
    """An element with its own text runs.

    ``shape`` is equal for equal subtrees of labels, and ``text_key`` for equal own texts (0: none).
    """

    tag: str
    marks: str
    parent: Block | None
    children: list[Block] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0
    shape: int = 0
    size: int = 1
    text_key: int = 0

    @property
    def label(self) -> str:
        return f"{self.tag}.{self.marks}" if self.marks else self.tag


def parse(html: str) -> tuple[Block, list[tuple[Block, str]]]:
    """The block tree of a page and its text runs in page order.

    Comments, scripts, styles and other raw elements vanish. Inline tags do not end a
    run, line breaks count as white space, and character references are decoded. Tags left
    open are closed where the next block demands it.
    """
    root = at = Block("#page", "", None)
    runs: list[tuple[Block, str]] = []
    parts: list[str] = []
    in_link = False

    def flush() -> None:
        nonlocal parts
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                runs.append((at, text))
                at.texts.append(text)
            parts = []

    end = 0
    for m in _TAG.finditer(html):
        if m.start() > end:
            piece = html[end:m.start()]
            parts.append(piece)
            if in_link:
                at.link_chars += len(piece)
        end = m.end()
        name = m.group(3)
        if name is None:
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not m.group(2)
            continue
        flush()
        in_link = False
        if m.group(2):
            up = at
            while up.parent is not None and up.tag != name:
                up = up.parent
            if up.parent is not None:
                at = up.parent
            continue
        closes = _CLOSED_BY.get(name, ())
        if at.tag == "p":
            at = at.parent
        up = at
        while closes and up.parent is not None and up.tag not in _SCOPES:
            if up.tag in closes:
                at = up.parent
                break
            up = up.parent
        marks = " ".join(sorted(next(filter(None, v), "") for v in _MARKS.findall(m.group(4)))) if m.group(4) else ""
        block = Block(name, marks, at)
        at.children.append(block)
        if name not in _VOID:
            at = block
    parts.append(html[end:])
    flush()
    return root, runs


def text_key(texts: list[str]) -> int:
    return zlib.crc32("\n".join(texts).encode("utf-8", "replace")) or 1


class Matcher:
    """Simple tree matching: the largest set of node pairs that keeps labels, parents and order.

    Sizes of matchings are remembered by shape, so repeated parts of pages cost nothing.
    """

    def __init__(self) -> None:
        self._shapes: dict[tuple, int] = {}
        self._sizes: dict[tuple[int, int], int] = {}

    def index(self, block: Block) -> Block:
        """Set ``shape``, ``size`` and ``text_key`` throughout a tree."""
        order = [block]
        for b in order:
            order.extend(b.children)
        for b in reversed(order):
            if b.texts:
                b.text_key = text_key(b.texts)
            b.size = 1 + sum(c.size for c in b.children)
            b.shape = self._shapes.setdefault((b.label, *(c.shape for c in b.children)), len(self._shapes))
        return block

    def size(self, a: Block, b: Block) -> int:
        if a.shape == b.shape:
            return a.size
        if a.label != b.label:
            return 0
        key = (a.shape, b.shape)
        if key not in self._sizes:
            self._sizes[key] = 1 + sum(self.size(x, y) for x, y in self.children(a, b))
        return self._sizes[key]

    def children(self, a: Block, b: Block) -> list[tuple[Block, Block]]:
        """The best order-keeping pairs of the two nodes' children.

        Among matchings of equal size, the one with more equal texts wins.
        """
        xs, ys = a.children, b.children
        low, ex, ey = 0, len(xs), len(ys)
        while low < min(ex, ey) and xs[low].shape == ys[low].shape and xs[low].text_key == ys[low].text_key:
            low += 1
        while min(ex, ey) > low and xs[ex - 1].shape == ys[ey - 1].shape and xs[ex - 1].text_key == ys[ey - 1].text_key:
            ex, ey = ex - 1, ey - 1
        pairs = [*zip(xs[:low], ys[:low]), *zip(xs[ex:], ys[ey:])]
        xs, ys = xs[low:ex], ys[low:ey]
        if not xs or not ys:
            return pairs
        best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
        for i, x in enumerate(xs, 1):
            row, above = best[i], best[i - 1]
            for j, y in enumerate(ys, 1):
                both = self.size(x, y)
                if both:
                    both = (both << 20) + (x.text_key == y.text_key != 0)
                row[j] = max(above[j], row[j - 1], above[j - 1] + both)
        i, j = len(xs), len(ys)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((xs[i], ys[j]))
        return pairs

    def align(self, page: Block, template: Block) -> dict[Block, Block]:
        """Pairs of the whole matching, from nodes of ``page`` to nodes of ``template``."""
        found, todo = {}, [(page, template)]
        while todo:
            a, b = todo.pop()
            found[a] = b
            todo += self.children(a, b)
        return found
