"""Main text of web pages, found by scoring the element tree."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never shown or is not running text.
SKIPPED = frozenset("script style noscript template svg math canvas iframe object video audio map "
                    "head title textarea select option datalist button".split())
# Elements that frame a page.
FRAMING = frozenset("nav footer aside dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a new block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main "
                   "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote ul ol li dl dt dd table tr td th figure header".split())
# An opening tag of the key closes an open one of the values, up to a boundary.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
CLOSABLE = frozenset({"p"}.union(*CLOSES.values()))
BOUNDARIES = frozenset("ul ol dl table article section main div body".split())
# Names of a page's frame. Layout wrappers around the whole text have them too.
PLACES = ("banner nav navbar navigation menu breadcrumb breadcrumbs sidebar side-bar widget footer masthead site-header "
          "siteheader page-header pageheader notice overlay share sharing social pagination pager toolbar")
# Names of matter that may be long and read like text, but isn't the page's own.
EXTRAS = ("ad ads advert adverts advertisement adsense sponsor sponsored promo promotion comment comments comment-list "
          "commentlist disqus replies respond cookie cookies consent gdpr notification alert modal popup newsletter "
          "subscribe signup login related recommended")
NAMES = re.compile(rf"(?<![^\s_-])(?:({EXTRAS.replace(' ', '|')})|{PLACES.replace(' ', '|')})(?![^\s_-])", re.IGNORECASE)
# Names that tell what a page has, not what the element is.
STATES = re.compile(r"(?<!\S)(?:has|with|without|no|hide|show)[_-]\S*", re.IGNORECASE)
COMMENT = re.compile(r"(?<![^\s_-])(?:comment|reply)(?=$|\s|[_-](?:body|item|\d))", re.IGNORECASE)
PLACE_ROLES = frozenset("complementary form".split())
EXTRA_ROLES = frozenset("navigation banner contentinfo search dialog alert alertdialog menu".split())
COMMAS = re.compile("[,،、，]")

MIN_PARAGRAPH = 25
SIBLING_SHARE = 0.2
LONG_SIBLING = 80
MAX_LINK_DENSITY = 0.5
LARGE_SHARE, NEARLY_ALL = 0.4, 0.9  # of a page's running text


class Node:
    """An element. It inherits what is asked of its ancestors, so that nobody
    has to walk up to them: pages may nest without end."""

    __slots__ = ("tag", "parent", "skipped", "index", "end", "block", "within_text", "in_extra", "frame", "owner", "closable",
                 "names", "extra", "is_text", "dropped", "prose", "plain", "score", "chars", "link_chars", "heading_chars")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, index: int = 0):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.index, self.end = index, index + 1  # its descendants lie between the two
        self.block = self if parent is None or tag in BLOCKS else parent.block
        self.within_text = tag in ("article", "main") or parent is not None and parent.within_text
        self.in_extra = parent is not None and parent.in_extra
        self.frame = parent.frame if parent else None  # the nearest element named like a frame
        self.owner = parent.owner if parent else None  # the nearest such, article or main element
        # Open elements that a later opening tag may close, outermost of each tag.
        self.closable: dict[str, Node] = {} if parent is None or tag in BOUNDARIES else parent.closable
        if tag in CLOSABLE and tag not in self.closable:
            self.closable = self.closable | {tag: self}
        self.names: tuple[str, ...] = ()
        self.extra = self.is_text = self.dropped = False
        self.score, self.prose, self.plain = 0.0, 0, 0
        self.chars = self.link_chars = self.heading_chars = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def holds(self, other: Node) -> bool:
        return self.index <= other.index < self.end

    def up(self) -> Iterator[Node]:
        node = self
        while node is not None:
            yield node
            node = node.parent


class PageTree(HTMLParser):
    """Element tree of a page, and its text blocks in page order.

    `blocks` holds the innermost block element, the text and the characters in
    links of each block. Elements named like a frame are dropped at the end,
    when it is known how much of the page's text they hold.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]  # in page order, so parents come before their children
        self._open: Counter[str] = Counter()
        self.blocks: list[tuple[Node, str, int]] = []
        self._frames: list[Node] = []
        self._raw: list[tuple[Node, list[tuple[Node | None, str, bool]]]] = []
        self._words: list[tuple[Node | None, str, bool]] = []
        self._links = 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif not self.at.skipped:
                self._words.append((self.at.frame, " ", False))
            return
        if tag in BLOCKS:
            self._end_block()
            self._close_open({"p"} | CLOSES.get(tag, set()))
        if tag == "a":
            self._links += 1
        self.at = Node(tag, self.at, self.at.skipped or self._is_skipped(tag, attrs), len(self.nodes))
        self.nodes.append(self.at)
        self._open[tag] += 1
        if not self.at.skipped:
            self._name(self.at, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag):
        if not self._open[tag]:
            return
        node = self.at
        while node.tag != tag:
            node = node.parent
        if tag in BLOCKS:
            self._end_block()
        self._leave(node)

    def handle_data(self, data):
        if not self.at.skipped:
            self._words.append((self.at.frame, data, self._links > 0))

    def finish(self) -> None:
        self.close()
        self._end_block()
        for node in reversed(self.nodes[1:]):
            node.parent.end = max(node.parent.end, node.end)
        self._drop_frames()
        for node, words in self._raw:
            text, linked = _joined([w for w in words if w[0] is None or not w[0].dropped])
            if text:
                self.blocks.append((node, text, linked))
                node.chars += len(text)
                node.link_chars += linked
                node.heading_chars += len(text) if node.tag in HEADINGS else 0
        self._add_up("chars", "link_chars", "heading_chars")

    def _add_up(self, *totals: str) -> None:
        """Add each element's totals to those of all elements around it."""
        for node in reversed(self.nodes[1:]):
            for name in totals:
                own = getattr(node, name)
                if own:
                    setattr(node.parent, name, getattr(node.parent, name) + own)

    def _leave(self, node: Node) -> None:
        while True:
            left = self.at
            self._links -= left.tag == "a"
            self._open[left.tag] -= 1
            self.at = left.parent
            if left is node:
                return

    def _close_open(self, tags: set[str]) -> None:
        found = [node for tag, node in self.at.closable.items() if tag in tags]
        if found:
            self._leave(min(found, key=lambda node: node.index))

    def _is_skipped(self, tag: str, attrs) -> bool:
        if tag in SKIPPED or tag in FRAMING:
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        if tag == "header":  # a page header, unless it heads an article
            return not self.at.within_text
        return any(name == "hidden" or name == "aria-hidden" and value == "true"
                   or name == "style" and value and re.search(r"display\s*:\s*none", value) for name, value in attrs)

    def _name(self, node: Node, attrs) -> None:
        """Note the names that make an element look like a frame.

        A name ends with the telling word, so that all parts of a layout share
        it ("elementor-widget"), unless it begins with that word.
        """
        labels = " ".join(value for name, value in attrs if value and name in ("class", "id"))
        if node.tag in ("html", "body", "main", "article"):
            node.is_text = node.tag == "main" or node.tag == "article" and not COMMENT.search(labels)
            node.owner = node if node.is_text else node.owner
            return
        names = [f"form {len(self._frames)}"] if node.tag == "form" and self._open["form"] == 1 else []
        for label in STATES.sub("", labels).split() if labels else ():
            for found in NAMES.finditer(label):
                names.append(label[:found.end()] if found.start() else label)
                node.extra |= found[1] is not None
        role = next((value.lower() for name, value in attrs if name == "role" and value), "")
        if role in PLACE_ROLES or role in EXTRA_ROLES:
            names.append(f"{role} {len(self._frames)}")
            node.extra |= role in EXTRA_ROLES
        if names:
            node.names, node.frame, node.owner = tuple(dict.fromkeys(names)), node, node
            node.in_extra |= node.extra
            self._frames.append(node)

    def _drop_frames(self) -> None:
        """Drop what is named like a frame, unless it holds the page's text.

        That is an article or main element with a large share of the running
        text, or such a share under each of its names. What is named like an
        extra must hold nearly all, and its own text, such as comments, counts
        only if the page has next to nothing else. Where an article outside of
        all frames has text of its own, however short, only frames inside it
        can hold the page's text; a main element counts if there is no article.
        """
        if not self._frames:
            return
        prose, other, extra = [], 0, 0
        for node, words in self._raw:
            text, linked = _joined(words)
            owner, few_links = node.owner, linked < MAX_LINK_DENSITY * len(text)
            within_extra = owner is not None and owner.extra
            if few_links and len(text) >= MIN_PARAGRAPH:
                prose.append((node, len(text), within_extra))
            if few_links and owner is not None and node.tag not in HEADINGS:
                owner.plain += len(text)
            extra += len(text) if within_extra else 0
            other += 0 if within_extra else len(text)
        texts = [node for node in self.nodes if node.is_text]
        sure = [node for node in texts if node.frame is None and node.plain]
        sure = [node for node in sure if node.tag == "article"] or sure
        if sure:
            spans = _outermost(sure)
            for frame in self._frames:
                frame.dropped = not _within(spans, frame)
            prose = [found for found in prose if _within(spans, found[0])]
        only_extras = not sure and other < (1 - NEARLY_ALL) * extra
        total = 0
        for node, size, within_extra in prose:
            if only_extras or not within_extra:
                total += size
                node.prose += size
        self._add_up("prose")
        under, ends = Counter(), Counter()
        for frame in self._frames:  # outer ones come first
            for name in frame.names:
                if frame.index >= ends[name]:  # else an outer one of this name has counted it
                    under[name] += frame.prose
                    ends[name] = frame.end
        least = max(1, LARGE_SHARE * total)
        holders: set[int] = set()
        for text in texts:
            if text.prose >= least:
                for node in text.up():
                    if node.index in holders:
                        break
                    holders.add(node.index)
        for frame in self._frames:
            outer = frame.parent.frame
            share = least if only_extras or not frame.extra else max(1, NEARLY_ALL * total)
            frame.dropped = frame.dropped or outer is not None and outer.dropped or not (
                frame.index in holders or all(under[name] >= share for name in frame.names))

    def _end_block(self) -> None:
        if self._words:
            self._raw.append((self.at.block, self._words))
            self._words = []

    def text_element(self) -> Node | None:
        """The element that the page itself marks as its text, if there is one:
        a main element, or the only article that lies in no other."""
        marked = [n for n in self.nodes if n.is_text and not n.in_extra and n.chars > n.heading_chars
                  and n.link_density < MAX_LINK_DENSITY]
        marked = _outermost([n for n in marked if n.tag == "main"] or marked)
        return marked[0] if len(marked) == 1 else None


def _outermost(nodes: list[Node]) -> list[Node]:
    """Those of some elements in page order that lie in no other of them."""
    outer: list[Node] = []
    for node in nodes:
        if not outer or not outer[-1].holds(node):
            outer.append(node)
    return outer


def _within(outer: list[Node], node: Node) -> bool:
    """Whether one of some elements in page order, none in another, holds `node`."""
    at = bisect_right(outer, node.index, key=lambda n: n.index)
    return at > 0 and outer[at - 1].holds(node)


def _joined(words: list[tuple[Node | None, str, bool]]) -> tuple[str, int]:
    """Text of a block, and how much of it is in links."""
    text = " ".join("".join(data for _, data, _ in words).split())
    return text, min(sum(len(data.strip()) for _, data, linked in words if linked), len(text))


def _reads_like_text(node: Node, value: float, least: float) -> bool:
    """Whether an element beside the article belongs to it."""
    if node.tag in HEADINGS:
        return True
    if node.tag in PARAGRAPHS or node.heading_chars * 2 >= node.chars:
        return node.link_density < MAX_LINK_DENSITY
    return value >= least or node.chars >= LONG_SIBLING and node.link_density < MAX_LINK_DENSITY / 2


def _chosen(tree: PageTree, best: Node, value: dict[int, float]) -> list[bool]:
    """Which blocks lie in the best container or in text beside it.

    Beside it is what has the same parent, or lies anywhere in the outermost
    article or main element around it. Nothing lies beside a main element, and
    no container beside an article is part of it if it has more text.
    """
    blocks = tree.blocks
    least = max(10.0, SIBLING_SHARE * value[best.index])
    around = [n for n in best.up() if n.tag in ("article", "main")]
    whole = around[0] if around else best  # named elements keep their headings and sections together
    while whole.tag != "main" and whole.parent is not None and whole.parent.chars == whole.chars:
        whole = whole.parent  # a wrapper without other text
    path = [whole]
    while around and path[-1].index > around[-1].index:
        path.append(path[-1].parent)
    if len(path) > 1 and path[-1].tag == "main":
        path.pop()
    scopes = {n.parent.index for n in path if n.parent is not None}
    tops: list[Node | None] = []  # of each element, the one around it right below the nearest scope; the root if in none
    for node in tree.nodes:
        if node.index in scopes:
            tops.append(None)
        else:
            tops.append(node if node.parent is None or node.parent.index in scopes else tops[node.parent.index])
    kept, short = [], []
    for i, (node, text, linked) in enumerate(blocks):
        top = tops[node.index]
        few_links = linked < MAX_LINK_DENSITY * len(text)
        if top is whole:
            kept.append(True)
        elif top is tree.root or whole.tag == "main":
            kept.append(False)
        elif top is None:  # text right between the elements
            kept.append(few_links)
        else:
            larger = bool(around) and top.tag not in PARAGRAPHS | {"article"} and top.chars > whole.chars
            kept.append(not larger and _reads_like_text(top, value.get(top.index, 0.0), least))
            if not kept[-1] and few_links and node is top:
                short.append(i)
    first, last = kept.index(True), len(kept) - kept[::-1].index(True)
    for i in short:
        kept[i] = first < i < last
    return kept


def main_text(html: str) -> str:
    """The text blocks of a page's article, joined by an empty line.

    Menus, frames, forms, adverts, notices and comments are left out by their
    element, role or class, unless they hold the page's text. Each remaining paragraph passes points for its
    length and commas to its parent and half of them to its grandparent; a
    container's points are discounted by the share of its text inside links.
    The best container is looked for inside the page's main element or only
    article, if that has text. It, or the article or main element that holds it, is kept
    whole, with what lies beside it and scores well or reads like text: other
    articles, headings, and paragraphs of any length that aren't mostly links.
    """
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    if not tree.blocks:
        return ""
    scored: dict[int, Node] = {}
    for node, text, _ in tree.blocks:
        holder = node.parent if node.tag in ("p", "pre", "td", "li", "blockquote") and node.parent else node
        points = (1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)) if len(text) >= MIN_PARAGRAPH else 0.1
        for level, container in enumerate((holder, holder.parent)):
            if container is not None:
                container.score += points / (level + 1)
                scored[container.index] = container
    value = {key: node.score * (1 - node.link_density) for key, node in scored.items()}
    marked = tree.text_element()
    inside = [key for key, node in scored.items() if marked is None or marked.holds(node)]
    kept = _chosen(tree, scored[max(inside, key=value.get)], value)
    return "\n\n".join(text for (_, text, _), keep in zip(tree.blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of `pages`.

    The whole of `html` is read, whatever its length or faults. A null or
    empty page, or one without text, gives an empty text. Null ids and urls
    stay null, repeated rows are read each, other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(cell.as_py() or "") for cell in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, type=pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id bigint, url string, text string")
