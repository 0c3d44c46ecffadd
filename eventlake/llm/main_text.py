"""Main text of web pages, by scoring the page's tree.

Every text block passes points up the tree: one for being there, one for
each comma and up to three for length, less the share of its characters
that are link text. Its own container gets them whole, each one further up
half of what the one below it got. The container with the most points holds
the article; a neighbour that scores well beside it belongs to it too. Where
no element is marked as the article, so do paragraphs and headings beside it
that are not links, and short sections between such parts.

A form is left out unless it is wrapped around the article, as on pages that
are one form. Menus, adverts, notices, comment threads and the like neither score
nor appear, whether their element or their class, id or role says so; such a class
counts for nothing on a part that holds the page's heading or all its text. Pages
are read leniently: unclosed and crossed tags, missing ends and broken
character references never fail.

A page that is NULL or has no article text gives an empty text. Each page
is read whole and by itself, so repeated rows give equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from eventlake.sources.tables import read_table

# Elements that begin and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul
""".split())
# Elements without content, and those whose content is not the article's.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOT_ARTICLE = frozenset("""
aside button canvas datalist dialog footer head header iframe menu nav noscript object select svg
""".split())
# What an opening tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "a": {"a"}}
NESTS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}

# Elements of forms that a reader fills in or reads beside a field.
FIELDS = frozenset("input label select".split())
HIDDEN_FIELD = re.compile(r"""\btype\s*=\s*["']?hidden""", re.I)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | {"p", "pre", "blockquote", "li"}
# Beside the article, a text of fewer characters may have no links, a longer one few.
SHORT = 80
FEW_LINKS = 0.25

# Words of a class, id or role that mark a part as not the article's.
SIGNS = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice
notices pager pagination popup promo promoted promotion related respond search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget
""".split())
# Words that turn such a sign into a remark on the layout, as in "has-sidebar".
LAYOUT = frozenset("has layout no page with without".split())

TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|template|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^>"'])*+)>
  | </?[a-z][^>]*+>?
  | <[!?/][^>]*+>?
""", re.I | re.S | re.X)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """An open element; ``block`` is the innermost block element around or at it."""

    tag: str
    parent: Node | None = None
    left_out: bool = False
    linked: bool = False
    marked: bool = False
    heads: bool = False
    block: Node | None = None
    form: Node | None = None
    points: float = 0.0


@dataclass(slots=True)
class Block:
    node: Node
    text: str
    link_share: float


@dataclass(slots=True)
class Page:
    """A page's blocks of text in order, each under its innermost block element."""

    blocks: list[Block] = field(default_factory=list)
    # All elements, each after the one that holds it.
    nodes: list[Node] = field(default_factory=list)
    # The innermost elements that hold a form's visible fields.
    fields: list[Node] = field(default_factory=list)


def _left_out(tag: str, attributes: str) -> bool:
    if tag in NOT_ARTICLE:
        return True
    return bool(attributes) and tag not in ("html", "body", "main") and bool(
        HIDDEN.search(re.sub(r"\b(?:class|id|href|alt|title)\s*=\s*(?:\"[^\"]*\"|'[^']*')", "", attributes)))


def _marked(tag: str, attributes: str) -> bool:
    """Whether a class, id or role says that a part isn't the article's."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    for value in MARK.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in WORD.findall(name)}
            if words & SIGNS and not words & LAYOUT:
                return True
    return False


def parse(html: str) -> Page:
    """Read a page into its blocks."""
    page = Page()
    root = Node("")
    root.block = root
    page.nodes.append(root)
    open_nodes, texts, linked = [root], [], 0
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            page.blocks.append(Block(open_nodes[-1].block, text, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not open_nodes[-1].left_out:
            texts.append(text)
            if open_nodes[-1].linked:
                linked += len(text)

    def close(tags: set[str], until: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``until`` holds it."""
        if not any(opened[t] for t in tags):
            return
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag in tags:
                if any(n.tag in BLOCKS for n in open_nodes[i:]):
                    end_block()
                opened.subtract(n.tag for n in open_nodes[i:])
                del open_nodes[i:]
                return
            if open_nodes[i].tag in until:
                return

    at = 0
    for m in TAG.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        if not (name := m["name"]):
            continue
        name = name.lower()
        if m["end"]:
            close({name}, frozenset() if name in BLOCKS else BLOCKS)
            continue
        if name == "br":
            add("\n")
        if name in FIELDS and not HIDDEN_FIELD.search(m["rest"]):
            page.fields.append(open_nodes[-1])
        if name in ("main", "h1"):
            # What holds the page's heading or main part isn't beside the article, whatever its class says.
            holder = open_nodes[-1]
            while holder is not None and not holder.heads:
                holder.heads, holder.marked, holder = True, False, holder.parent
        if name in BLOCKS:
            close({"p"}, {"table", "td", "th", "button", "object"})
            end_block()
        if name in CLOSES:
            for _ in CLOSES[name]:
                close(CLOSES[name], NESTS.get(name, BLOCKS))
        if name not in EMPTY and not m["rest"].endswith("/") or name in BLOCKS and name != "hr":
            parent = open_nodes[-1]
            node = Node(name, parent, parent.left_out or _left_out(name, m["rest"]), parent.linked or name == "a")
            node.marked = _marked(name, m["rest"])
            node.block = node if name in BLOCKS else parent.block
            node.form = node if name == "form" else parent.form
            open_nodes.append(node)
            opened[name] += 1
            page.nodes.append(node)
    add(html[at:])
    end_block()
    return page


def _ancestors(node: Node) -> list[Node]:
    out = []
    while node is not None:
        out.append(node)
        node = node.parent
    return out


def _within(page: Page, roots: set[int]) -> dict[int, int]:
    """For each element in or at one of ``roots``, the outermost of these."""
    found: dict[int, int] = {}
    for n in page.nodes:
        if (root := found.get(id(n.parent), id(n) if id(n) in roots else None)) is not None:
            found[id(n)] = root
    return found


def _beside(page: Page, best: Node, kept: set[int]) -> set[int]:
    """The neighbours of ``best`` that read like the article's text, by their own length and links."""
    inside = _within(page, {id(n) for n in page.nodes if n.parent is best.parent})
    parts: dict[int, list[Block]] = {}
    for b in page.blocks:
        if part := inside.get(id(b.node)):
            parts.setdefault(part, []).append(b)
    found, plain = set(kept), set()
    for part, blocks in parts.items():
        length = sum(len(b.text) for b in blocks)
        links = sum(b.link_share * len(b.text) for b in blocks) / length
        if links > (FEW_LINKS if length >= SHORT else 0):
            continue
        plain.add(part)
        tags = {b.node.tag for b in blocks}
        if length >= SHORT or tags <= HEADINGS or id(blocks[0].node) == part and tags <= TEXT_BLOCKS:
            found.add(part)
    order = list(parts)
    places = [i for i, part in enumerate(order) if part in found]
    return found | (plain & set(order[places[0]:places[-1]]))


def _best_container(page: Page) -> Node | None:
    """The element with the most points; each one's points are final before half of them go to its parent."""
    for node in page.nodes:
        node.points = 0.0
    for block in page.blocks:
        points = (1 + block.text.count(",") + min(len(block.text) / 100, 3)) * (1 - block.link_share)
        holder = block.node.parent if block.node.tag in TEXT_BLOCKS or block.node.tag == "td" else block.node
        holder.points += points
    for node in reversed(page.nodes[1:]):
        node.parent.points += node.points / 2
    return max(page.nodes, key=lambda n: n.points) if page.blocks else None


def _without_marked(page: Page) -> list[Block]:
    """The blocks in the fewest marked parts that any paragraph lies in: none, unless such a part holds them all."""
    marks: dict[int, int] = {}
    for n in page.nodes:
        marks[id(n)] = marks.get(id(n.parent), 0) + n.marked
    fewest = min((marks[id(b.node)] for b in page.blocks if b.node.tag not in HEADINGS), default=0)
    return [b for b in page.blocks if marks[id(b.node)] <= fewest]


def article_blocks(page: Page) -> list[str]:
    """The texts of the blocks that make up the article, in page order.

    A form's text isn't the article's, unless the best container lies in the
    form and has no fields: then the form is wrapped around the page.
    """
    page.blocks = _without_marked(page)
    best, around = _best_container(page), set()
    while best is not None and best.form is not None and id(best.form) not in around:
        form, inside = best.form, _within(page, {id(best)})
        if best is form or any(id(f) in inside for f in page.fields):
            page.blocks = [b for b in page.blocks if b.node.form is not form]
        else:
            around.add(id(form))
        best = _best_container(page)
    page.blocks = [b for b in page.blocks if b.node.form is None or id(b.node.form) in around]
    if (best := _best_container(page)) is None:
        return []
    # A part of an article element stands for all of it.
    best = next((n for n in _ancestors(best) if n.tag in ("article", "main")), best)
    enough = max(10.0, 0.2 * best.points)
    kept = {id(best)} | {id(n) for n in page.nodes if n.parent is best.parent and n.points >= enough}
    if best.parent is not None and best.tag not in ("article", "main"):
        kept = _beside(page, best, kept)
    inside = _within(page, kept)
    return [b.text for b in page.blocks if id(b.node) in inside]


def main_text(html: str | None) -> str:
    """The article of one page as a single line."""
    return " ".join(article_blocks(parse(html))) if html else ""


@arrow_udf(StringType())
def extract_main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every crawled page, and its length in characters."""
    pages = read_table(spark, root, "pages")
    return (pages.select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
