"""Main text of web pages, by removing what a site repeats on its pages.

Every element that the rules below leave is hashed with all it holds.  Spark counts
in how many different surroundings on a host's pages each hash occurs; subtrees that
recur in a few of them are the site's template and go, also inside articles, where
sites put notices, adverts and sign-up boxes.  Of the rest, the text of the article
is kept, without elements whose name, role or class says that they are menus,
notices, adverts, forms, comments or the like.  If all articles of a page are in such
elements, the one with the most text is kept if it outweighs the rest, and ``main`` always.  A page without an article gives what
the template and those rules leave.  An element that contains an article is never
template itself; what it repeats beside the article goes, child by child.

Authors repeat headings, list items, table cells, single words and short paragraphs
too, and inside an article any paragraph.  There these go only as part of a larger
block that recurs; outside, alone as well if they recur more often than a block must.
Surroundings that are alike count once, so copies of a page or an article don't make
its text template.

Defined cases: NULL or empty html gives an empty text; a page whose url has no
host loses no template; unclosed and misnested tags are closed as browsers do
it, roughly; texts of any length are kept whole; repeated rows count as one page
and each get their text.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import html as references
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.word_hashes import slices
from scrubline.session import cut_lineage

# A block is template if it recurs in so many surroundings, and a smaller part outside
# articles in so many, however large the host is.
MIN_PAGES, MIN_PART_PAGES = 5, 10
# Outside articles, a paragraph of so many words is a block.
MIN_WORDS = 5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.S)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup: it ends at their own closing tag.
RAW = set("script style textarea title noscript iframe template xmp".split())
INLINE = set("#text a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br td th".split())
PARTS = INLINE | set("h1 h2 h3 h4 h5 h6 li dt dd tr thead tbody tfoot caption figcaption legend summary".split())
DROPPED = set("nav header footer aside form script style noscript template iframe button select textarea menu dialog svg canvas object audio video title head".split())
# Classes, ids and roles that mark what is not the article's own text, alone or joined with each other and with PLACES.
MARKED = set(
    "ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus"
    " footer header hidden masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
PLACES = set(
    "area articles bar block bottom box buttons consent container entry field form global icons inner item items left links list main media message"
    " outer overlay page panel policy post posts primary reply results right secondary section site slot stories text title top unit wrap wrapper".split()
)
CONTENT = ("article", "main")
# An opening tag closes an open element of these names, up to the nearest border.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BORDERS = set("ul ol dl table body article section div main".split())


@dataclass(slots=True)
class Node:
    tag: str
    dropped: bool = False
    wraps: bool = False  # contains an article
    inside: bool = False  # is an article or in one
    parts: list = field(default_factory=list)  # texts and nodes, in page order


def _is_marked(name: str) -> bool:
    """Whether a class, id or role as a whole says so: ``post-comments`` does, ``no-sidebar`` and ``related-work`` don't."""
    words = {w for w in re.split(r"[\W\d_]+", name) if w}
    return not MARKED.isdisjoint(words) and words <= MARKED | PLACES


def _is_dropped(tag: str, attributes: str, inside: bool) -> bool:
    """``inside`` tells whether the element is in an article."""
    if tag in DROPPED:
        return True
    for name, *values in _NAMED.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        # Ids of headings, sections and their anchors are made from titles.
        if tag in ("html", "body", *CONTENT) or (name == "id" and inside and (tag in PARTS or tag in ("section", "p"))):
            continue
        if any(map(_is_marked, value.split())):
            return True
    return False


def parse(page: str) -> Node:
    """The page as a tree; stray closing tags are ignored."""
    root = Node("")
    stack, at = [root], 0

    def close(names: set[str], borders: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                del stack[depth:]
                return
            if stack[depth].tag in borders:
                return

    while found := _TOKEN.search(page, at):
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            close({tag}, set() if tag in BORDERS else BORDERS)
            continue
        if tag not in INLINE:
            close({"p"}, BORDERS)
        if tag in CLOSES:
            close(CLOSES[tag], BORDERS)
        node = Node(tag, _is_dropped(tag, attributes, stack[-1].inside))
        node.inside = stack[-1].inside or tag in CONTENT
        stack[-1].parts.append(node)
        if tag in CONTENT:
            for outer in reversed(stack):
                if outer.wraps:
                    break
                outer.wraps = True
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            node.parts.append(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
    if at < len(page):
        stack[-1].parts.append(page[at:])
    _free_article(root)
    # Loose text beside an article gets a node, so that it can be template like any other child.
    for node in _walk(root):
        if node.wraps:
            node.parts = [Node("#text", parts=[x]) if isinstance(x, str) and x.strip() else x for x in node.parts]
    return root


def _walk(root: Node) -> list[Node]:
    """All nodes, each before those inside it."""
    nodes = [root]
    for node in nodes:
        nodes.extend(x for x in node.parts if isinstance(x, Node))
    return nodes


def _articles(root: Node) -> list[Node]:
    """The outermost articles of a page that are not part of something dropped."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.dropped:
            continue
        if node.tag == "article":
            found.append(node)
        else:
            todo.extend(x for x in reversed(node.parts) if isinstance(x, Node))
    return found


def _size(node: Node) -> int:
    """Characters of text that the rules leave in a node."""
    size, todo = 0, [node]
    for x in todo:
        size += sum(len(part.strip()) for part in x.parts if isinstance(part, str))
        todo.extend(part for part in x.parts if isinstance(part, Node) and not part.dropped)
    return size


def _free_article(root: Node) -> None:
    """Keep the elements around the page's article, if the rules would drop it with them."""
    if not root.wraps or _articles(root):
        return
    best, path, most = None, (), _size(root)
    todo: list[tuple[Node, tuple]] = [(root, ())]
    while todo:
        node, outer = todo.pop()
        if node.tag in CONTENT and not node.dropped:
            if any(x.dropped for x in _chain(outer)) and (size := _size(node)) > (0 if node.tag == "main" else most):
                best, path, most = node, outer, size
        elif node.wraps:
            todo.extend((x, (node, outer)) for x in reversed(node.parts) if isinstance(x, Node))
    if best:
        for x in _chain(path):
            x.dropped = False


def _chain(outer: tuple) -> Iterator[Node]:
    while outer:
        node, outer = outer
        yield node


def subtrees(root: Node) -> list[tuple[Node, int, int]]:
    """Every element that can be template, its hash, and the hash of the block around it.

    Hashes of smaller parts are even, those of blocks odd.
    """
    nodes = [(root, root, False)]
    for node, home, inside in nodes:
        around, within = home if node.tag in PARTS else node, inside or node.tag in CONTENT
        nodes.extend((x, around, within) for x in node.parts if isinstance(x, Node) and not x.dropped)
    digests: dict[int, bytes] = {}
    words: dict[int, int] = {}
    for node, _, _ in reversed(nodes):
        parts = [digests.get(id(x), b"") if isinstance(x, Node) else " ".join(x.split()).encode() for x in node.parts]
        words[id(node)] = sum(words.get(id(x), 0) if isinstance(x, Node) else len(x.split()) for x in node.parts)
        if any(parts):
            digests[id(node)] = hashlib.blake2b(b"\0".join([node.tag.encode(), *parts]), digest_size=8).digest()
    number = lambda node: int.from_bytes(digests[id(node)], "little", signed=True)
    found = []
    for node, home, inside in nodes:
        if id(node) not in digests or node.wraps or node.tag in ("", "html", "body", *CONTENT):
            continue
        part = node.tag in PARTS or (node.tag == "p" and (inside or words[id(node)] < MIN_WORDS))
        if not (part and inside):
            found.append((node, number(node) & ~1 if part else number(node) | 1, number(home)))
    return found


def extract(page: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """Blocks of the main text, in page order, with an empty line between them."""
    root = parse(page)
    if template:
        for node, subtree, _ in subtrees(root):
            node.dropped = subtree in template
    blocks: list[list[str]] = [[]]
    todo: list = list(reversed(_articles(root) or [root]))
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            blocks[-1].append(x)
        elif x is None:
            blocks.append([])
        elif not x.dropped:
            inline = x.tag in INLINE
            if x.tag in ("br", "td", "th"):
                blocks[-1].append(" ")
            if not inline:
                todo.append(None)
                blocks.append([])
            todo.extend(reversed(x.parts))
    texts = (" ".join(references.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_part_pages: int = MIN_PART_PAGES) -> DataFrame:
    """Subtrees of each page that recur on its host: ``page`` (see ``_page``) and ``template`` (array of hashes)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            rows = []
            for key, host, page in zip(*(c.to_pylist() for c in batch.columns)):
                # A subtree counts once a page.
                homes = {subtree: home for _, subtree, home in reversed(subtrees(parse(page or "")))}
                rows.extend((key, host, subtree, home) for subtree, home in homes.items())
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["page", "host", "subtree", "home"])

    found = pages.select(_page().alias("page"), _host().alias("host"), "html").where("host IS NOT NULL")
    found = cut_lineage(found.mapInArrow(find, "page long, host string, subtree long, home long"))
    counted = found.select("host", "subtree", "home").distinct().groupBy("host", "subtree").agg(F.count("*").alias("places"))
    # Written, so that its size decides how it is joined.
    needed = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, min_pages).otherwise(min_part_pages)
    recurring = cut_lineage(counted.where(F.col("places") >= needed).select("host", "subtree"))
    return cut_lineage(found.join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template")))


def _page():
    return F.xxhash64("page_id", "url", "html")


def _host():
    return F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, without its ``site_templates``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts = [extract(page or "", set(template or ())) for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", _page().alias("page")).join(templates, "page", "left")
    return rows.select("page_id", "url", "html", "template").mapInArrow(run, "page_id long, url string, text string")
