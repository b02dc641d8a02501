"""Main-text extraction with page wrappers inferred per host.

Pages of one host come from few templates. A wrapper is a union-free regular
expression over their elements: starting from one page, every other page of the
host is aligned with it, and each mismatch is resolved by generalising. An
element that some pages lack becomes optional (?), one that occurs several times
in its parent becomes repeated (+), and text that differs becomes a slot.
Siblings are told apart by name and class; the texts of equal ones are kept as a
set, so aligning is associative, tasks fold their own pages first and only one
small wrapper per host leaves a task. Where pages do not mark their article,
text that the wrapper holds fixed belongs to the template and the slots are the article.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.llm.joins import small_side
from mizan.session import checkpoint_dir

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg(?![\w:-])[^>]*/>
    |<(?P<raw>script|style|template|noscript|svg|iframe|textarea|title)(?![\w:-])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[a-z/!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split()
)
# An opening tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDED = frozenset().union(*ENDS.values())
SCOPES = frozenset("ul ol dl table select html body".split())
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split()
)
# Elements and class, id or role words that mark what surrounds an article.
SURROUNDING = frozenset("nav header footer aside form button select dialog menu".split())
SURROUNDING_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notification popup promo "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Discussion of an article, however long, is not the article.
DISCUSSION = frozenset("comment comments disqus".split())
# Parts of a page are often named by compound ids; on other elements these are anchors made from headings.
PARTS = frozenset("div ul ol table".split())
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Class names such as has-sidebar tell what an element holds, not what it is.
STATE = re.compile("(?:has|with|without|no|is)[-_]")
# Blocks whose class tells templates apart; on list items and paragraphs it often marks the current entry.
CLASSED = frozenset("div section ul ol dl table".split())
# Fewer pages do not tell a template from an article; nor do pages that share more than this part of their text.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.7
# Text that a page marks as its article outweighs other text when its main body is looked for.
MARKED_WEIGHT = 10


class Region:
    """The text of a page, or of an element in it that seems to surround the article, without regions inside."""

    __slots__ = ("chars", "element", "parent")

    def __init__(self, element: Element, parent: Region | None = None):
        self.chars = 0
        self.element = element
        self.parent = parent


class Element:
    """An element of a page: name, key among its siblings, whether it surrounds the article, and its content in order."""

    __slots__ = ("content", "key", "name", "outside", "region", "weight")

    def __init__(self, name: str, key: str = "", outside: bool = False):
        self.name = name
        self.key = key or name
        self.outside = outside
        self.content: list[Element | str] = []
        self.region: Region | None = None
        self.weight = 1


def _named(attributes: str) -> list[tuple[str, str]]:
    """(attribute, name) for each class, id and role."""
    found = ATTRIBUTE.findall(attributes) if "=" in attributes else []
    return [(a.lower(), n) for a, value in found for n in value.strip("\"'").lower().split()]


def _surrounds(name: str, named: list[tuple[str, str]]) -> str:
    """'surely' or 'maybe' if an element's name, class, id or role marks what surrounds an article; else ''."""
    if name in SURROUNDING:
        return "maybe" if name == "form" else "surely"
    if name in ("html", "body", "article", "main") or name in HEADINGS or name in INLINE:
        return ""
    out = ""
    for attribute, n in named:
        if n in DISCUSSION:
            return "surely"
        if n in SURROUNDING_WORDS:
            out = "maybe"
        elif (attribute != "id" or name in PARTS) and not STATE.match(n):
            if not SURROUNDING_WORDS.isdisjoint(re.findall("[a-z]+", n)):
                out = "maybe"
    return out


def _key(name: str, named: list[tuple[str, str]]) -> str:
    """Name and classes; classes with digits number single elements and are left out."""
    if name not in CLASSED or not named:
        return name
    classes = {n for a, n in named if a == "class" and not re.search("[0-9]", n)}
    return ".".join([name, *sorted(classes)])


def parse(page: str | None) -> Element:
    """The element tree of a page; unclosed elements end where their parent or next sibling demands.

    An element that seems to surround the article does not if it holds the main body of text.
    """
    root = Element("page")
    root.region = Region(root)
    regions = [root.region]
    stack = [root]
    # Places in the stack of elements that matter to those after them, and how many of each name are open.
    borders: list[int] = []
    is_open: Counter[str] = Counter()
    at = 0
    page = page or ""

    def end(i: int) -> None:
        for e in stack[i:]:
            is_open[e.name] -= 1
        del stack[i:]
        while borders and borders[-1] >= i:
            borders.pop()

    def add(text: str) -> None:
        here = stack[-1]
        here.content.append(html.unescape(text))
        if here.region is not None:
            here.region.chars += here.weight * len(text.strip())

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        name = m["name"]
        if name is None:
            continue
        name = name.lower()
        if m["close"]:
            if is_open[name]:
                end(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
            continue
        if name in ("br", "hr"):
            stack[-1].content.append("\n")
        if name in VOID:
            continue
        ended = ENDS.get(name, set()) | ({"p"} if name in BLOCKS else set())
        first = None
        for i in reversed(borders) if ended else ():
            if stack[i].name in ended:
                first = i
            elif stack[i].name in SCOPES or stack[i].name in BLOCKS:
                break
        if first is not None:
            end(first)
        named = _named(m["attributes"])
        surrounds = _surrounds(name, named)
        parent = stack[-1]
        element = Element(name, _key(name, named), bool(surrounds))
        element.weight = MARKED_WEIGHT if name in ("article", "main") else parent.weight
        # Links lead elsewhere, so their text does not tell where the article is.
        if surrounds != "surely" and name != "a":
            element.region = parent.region
            if surrounds and parent.region is not None:
                element.region = Region(element, parent.region)
                regions.append(element.region)
        parent.content.append(element)
        if name in BLOCKS or name in SCOPES or name in ENDED:
            borders.append(len(stack))
        stack.append(element)
        is_open[name] += 1
    if at < len(page):
        add(page[at:])
    body: Region | None = max(regions, key=lambda r: r.chars)
    while body is not None:
        body.element.outside = False
        body = body.parent
    return root


def _blocks(top: Element) -> Iterator[Element | str | None]:
    """What `top` holds in page order, without what surrounds the article.

    Gives an element where a block starts, None where it ends, and the text
    between block borders with single spaces. Inline elements belong to the text around them.
    """
    parts: list[str] = []
    waiting: list[Element | str | None] = top.content[::-1]
    while waiting:
        c = waiting.pop()
        if isinstance(c, str):
            parts.append(c)
        elif c is not None and c.name in INLINE:
            waiting.extend(c.content[::-1])
        else:
            text = " ".join("".join(parts).split())
            parts = []
            if text:
                yield text
            if c is None:
                yield None
            elif not c.outside:
                yield c
                waiting.append(None)
                waiting.extend(c.content[::-1])
    text = " ".join("".join(parts).split())
    if text:
        yield text


def _hash(text: str, place: int) -> int:
    """Signed 64-bit hash of a text or key at a place, itself such a hash."""
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), place & (1 << 64) - 1)
    return value - (1 << 64) if value >> 63 else value


def text_of(element: Element, fixed: Collection[int] = ()) -> str:
    """Text of an element without what surrounds the article; white space and block borders give one space.

    `fixed` has the template's texts as `fixed_texts` gives them, for the whole page.
    """
    if not len(fixed):
        return " ".join(c for c in _blocks(element) if isinstance(c, str))
    known = set(fixed)
    places = [0]
    texts = []
    for c in _blocks(element):
        if c is None:
            places.pop()
        elif isinstance(c, Element):
            places.append(_hash(c.key, places[-1]))
        elif _hash(c, places[-1]) not in known:
            texts.append(c)
    return " ".join(texts)


def wrapper_of(element: Element) -> list[dict]:
    """A page's own wrapper: its elements, parents first, with the hashes of their texts.

    Equal siblings are one repeated element.
    """
    nodes = [{"parent": -1, "key": element.key, "pages": int(bool(element.content)), "many": False, "texts": None}]
    at = {}
    places = [0]
    # Node and number of each open element; equal numbers mean the same parent.
    path = [(0, 0)]
    last_parent = {}
    page = xxhash.xxh64()
    for count, c in enumerate(_blocks(element), 1):
        if c is None:
            path.pop()
            continue
        here, number = path[-1]
        if isinstance(c, str):
            text = _hash(c, places[here])
            page.update(text.to_bytes(8, "little", signed=True))
            nodes[here]["texts"] = nodes[here]["texts"] or {}
            nodes[here]["texts"][text] = None
            continue
        node = at.setdefault((here, c.key), len(nodes))
        if node == len(nodes):
            nodes.append({"parent": here, "key": c.key, "pages": 1, "many": False, "texts": None})
            places.append(_hash(c.key, places[here]))
        elif last_parent[node] == number:
            nodes[node]["many"] = True
        last_parent[node] = number
        path.append((node, count))
    for node in nodes:
        node["texts"] = node["texts"] and sorted(node["texts"])
        node |= {"slot": False, "page": page.hexdigest()}
    return nodes


def aligned(*wrappers: list[dict]) -> list[dict]:
    """The smallest wrapper that fits what any of the wrappers fits."""
    out: list[dict] = []
    at: dict[tuple[int, str], int] = {}
    for wrapper in wrappers:
        places: list[int] = []
        for own in wrapper:
            parent = places[own["parent"]] if places else -1
            place = at.setdefault((parent, own["key"]), len(out))
            places.append(place)
            if place == len(out):
                out.append(own | {"parent": parent})
                continue
            known = out[place]
            known["pages"] += own["pages"]
            known["many"] |= own["many"]
            known["slot"] |= own["slot"] or known["texts"] != own["texts"]
            if known["texts"] != own["texts"]:
                known["texts"] = sorted(set(known["texts"] or ()) & set(own["texts"] or ()))
            if known["page"] != own["page"]:
                known["page"] = "*"
    return out


def expression(wrapper: list[dict]) -> str:
    """A wrapper as a regular expression over elements; # is a text slot."""
    inside: list[list[int]] = [[] for _ in wrapper]
    for i, node in enumerate(wrapper[1:], 1):
        inside[node["parent"]].append(i)
    parts: list[str] = []
    waiting: list[int | str] = [0]
    while waiting:
        i = waiting.pop()
        if isinstance(i, str):
            parts.append(i)
            continue
        node = wrapper[i]
        optional = i > 0 and node["pages"] < wrapper[node["parent"]]["pages"]
        mark = "+" if node["many"] else "?" if optional else ""
        slot = "#" if node["slot"] else "text" if node["texts"] else ""
        parts.append(f"{'(' if mark else ''}<{node['key']}>{slot}")
        waiting.append(f"</{node['key']}>{')' if mark else ''}{mark}")
        waiting.extend(sorted(inside[i], key=lambda k: wrapper[k]["key"], reverse=True))
    return "".join(parts)


def content_path(wrapper: list[dict]) -> str:
    """Path of the article element nearest to the root, or else of the main element; '' without either."""
    depths = [0]
    for node in wrapper[1:]:
        depths.append(depths[node["parent"]] + 1)
    for wanted in ("article", "main"):
        found = [i for i, node in enumerate(wrapper) if node["key"] == wanted]
        least = min((depths[i] for i in found), default=0)
        paths = []
        for i in found:
            if depths[i] == least:
                path = []
                while i > 0:
                    path.append(wrapper[i]["key"].split(".")[0])
                    i = wrapper[i]["parent"]
                paths.append("/".join(path[::-1]))
        if paths:
            return min(paths)
    return ""


def fixed_texts(wrapper: list[dict]) -> list[int]:
    """Hashes of the texts that belong to the template, each with its place.

    These are the same on all pages that have their element. Few pages or copies of one
    do not tell template from article, nor do elements that most pages lack.
    """
    if wrapper[0]["pages"] < TEMPLATE_PAGES:
        return []
    known = [n for n in wrapper if n["texts"] and n["page"] == "*" and 2 * n["pages"] >= wrapper[0]["pages"]]
    return [t for n in known for t in n["texts"]]


def _elements_at(root: Element, path: str) -> list[Element]:
    found = [root]
    for name in path.split("/"):
        inner: list[Element] = []
        for e in found:
            waiting = e.content[::-1]
            while waiting:
                c = waiting.pop()
                if isinstance(c, str) or c.outside:
                    continue
                if c.name == name:
                    inner.append(c)
                elif c.name in INLINE:
                    waiting.extend(c.content[::-1])
        found = inner
    return found


def extract(page: str | None, path: str, fixed: Collection[int] = ()) -> str:
    """Text of all elements at `path`.

    A page of another template is read at its own article or main element;
    without any, its text is all that is not `fixed`. Where that leaves only a small part,
    the host's pages are near copies rather than one template, and the whole text stays.
    """
    root = parse(page)
    found = _elements_at(root, path) if path else []
    if not found:
        own = content_path(wrapper_of(root))
        found = _elements_at(root, own) if own else []
    if not found:
        whole, own = text_of(root), text_of(root, fixed)
        return own if len(own) >= (1 - TEMPLATE_SHARE) * len(whole) else whole
    return " ".join(t for t in map(text_of, found) if t)


def host_of(url: Column) -> Column:
    """Lower-case host of an address; '' if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, wrapper, content_path, fixed) from all pages of each host."""

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[dict]] = {}
        for batch in batches:
            for host, own in batch.groupby("host")["html"]:
                pages = (wrapper_of(parse(page)) for page in own)
                known[host] = aligned(known.get(host, []), *pages)
        part = TaskContext.get().partitionId() % 256
        if known:
            yield pd.DataFrame({"host": list(known), "part": part, "wrapper": [json.dumps(w) for w in known.values()]})

    def merged(own: pd.DataFrame) -> list[dict]:
        return aligned(*map(json.loads, own["wrapper"]))

    def joined(own: pd.DataFrame) -> pd.DataFrame:
        return own.head(1).assign(wrapper=json.dumps(merged(own)))

    def finished(own: pd.DataFrame) -> pd.DataFrame:
        wrapper = merged(own)
        found = {"wrapper": expression(wrapper), "content_path": content_path(wrapper), "fixed": [fixed_texts(wrapper)]}
        return own.head(1)[["host"]].assign(**found)

    read = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    by_task = read.mapInPandas(folded, "host string, part int, wrapper string")
    # Two steps, so that a host found by very many tasks is not merged in one go.
    by_part = by_task.groupBy("host", "part").applyInPandas(joined, "host string, part int, wrapper string")
    return by_part.groupBy("host").applyInPandas(finished, "host string, wrapper string, content_path string, fixed array<long>")


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract the article of every page.

    Returns one row per input row: page_id, url and text, in which character
    references are decoded and white space and block borders are one space. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out, also a `header` element inside the article and a title
    that stands before its element. An article or main element is taken whole otherwise; on
    pages with neither, text that is the same on all pages of the host is left out too, unless it is most of a page.
    Null and empty pages, and pages without an article,
    give an empty text. Pages without a host share one wrapper. Repeated rows
    each give a row. Other columns are ignored. An empty table gives no rows.
    """
    checkpoint_dir(pages.sparkSession)
    paths = infer_wrappers(pages, url_col, html_col).select("host", "content_path", "fixed").checkpoint()

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(*row) for row in zip(batch["html"], batch["content_path"], batch["fixed"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    read = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        host_of(F.col(url_col)).alias("host"),
    )
    return read.join(small_side(paths, "fixed"), "host").select("page_id", "url", "html", "content_path", "fixed").mapInPandas(
        extracted, "page_id long, url string, text string"
    )
