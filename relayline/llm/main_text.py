"""Main-text extraction from HTML by composite text density.

The page's elements form a tree. Every element's density is its characters per
tag, lowered where much of the text sits in links. Content has many characters
in few tags, menus the opposite. The element whose children's densities sum
highest holds the article; from there the choice widens upwards while the
surroundings stay denser than the page body.
"""

from __future__ import annotations

import heapq
import html
import re
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements without an end tag, elements whose content is no markup, elements
# that never hold article text, and elements that stand as blocks of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
SKIPPED = frozenset(
    "head nav aside footer script style textarea title noscript iframe xmp noembed noframes template svg math "
    "object audio video canvas button select dialog menu".split()
)
LISTS = frozenset("ul ol dl div table section p".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that lay out a page or hold a paragraph, depending on what is in them.
LAYOUT = frozenset("body center div main section table tbody td th thead tfoot tr header".split())
# An opening tag ends these open elements, up to the nearest one of the second set.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"} | {"nav", "aside", "footer", "form"}
# Words in an element's class, id or role that mark what is not the article.
BOILERPLATE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|sidebar|menu|navbar|navigation|nav|breadcrumbs?|"
    r"cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|comments?|replies|disqus|footer|masthead|site-header|"
    r"page-header|social|share|sharing|related|recommended|pagination|widget|complementary|contentinfo|search)(?![a-z])"
)
# Of these, names of reader comments, and names that end in such a word: "left-sidebar" is one, "has-sidebar" only mentions one.
COMMENTS = re.compile(
    r"(?:^|\s)(?:[a-z0-9]+-)*?(?<!no-)(?<!has-)(?<!with-)(?<!without-)(?:comments?|replies|disqus)"
    r"(?!-(?:open|opened|closed|on|off|enabled|disabled|status|count)(?![a-z]))(?:-[a-z0-9-]*)?(?=\s|$)"
)
NAMED = re.compile(r"(?<!no-)(?<!has-)(?<!with-)(?<!without-)(?:" + BOILERPLATE.pattern + r")(?=\s|$)")
MENTIONED, NAME, COMMENT = 1, 2, 3
LEAST_TEXT = 500  # characters outside links that an element named as boilerplate needs to be the article all the same

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_HINT = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


class Element:
    """An element with its children and pieces of text in page order."""

    __slots__ = ("tag", "parent", "parts", "skipped", "links", "mark", "whole", "free", "article", "articles", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, mark: int = 0):
        self.tag, self.parent, self.parts, self.skipped, self.links, self.mark = tag, parent, [], skipped, False, mark


def _judge(tag: str, attributes: str, parent: Element) -> tuple[bool, int]:
    """Whether an element never holds article text, and how strongly it is marked as something else."""
    if tag in SKIPPED:
        return True, 0
    if tag == "header" and not _inside(parent, {"article", "main"}):
        return True, 0
    mark = MENTIONED if tag == "form" else 0
    article = tag in ("html", "body", "article", "main")
    if len(attributes) < 4 or article and "comment" not in attributes:
        return False, mark
    for match in _HINT.finditer(attributes):
        name, value = match[1].lower(), (match[2] or match[3] or match[4] or "").lower()
        if name in ("class", "id", "role"):
            value = value.replace("_", "-")
            if BOILERPLATE.search(value):
                if COMMENTS.search(value):
                    mark = COMMENT
                elif not article:
                    mark = max(mark, NAME if NAMED.search(value) else MENTIONED)
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return True, mark
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            return True, mark
    return False, mark


def _inside(element: Element | None, tags: set[str]) -> bool:
    while element is not None:
        if element.tag in tags:
            return True
        element = element.parent
    return False


def _close(element: Element, tags: set[str] | frozenset[str], until: set[str]) -> Element:
    """The element that stays open once the nearest open one of ``tags`` ends."""
    at = element
    while at.parent is not None and at.tag not in until:
        if at.tag in tags:
            return at.parent
        at = at.parent
    return element


def parse(page: str) -> Element:
    """The element tree of a page, however broken its markup."""
    root = Element("html", None, False)
    element, at = root, 0
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            element.parts.append(page[at : match.start()])
        at = match.end()
        if match["tag"] is None:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            if tag == "br":
                element.parts.append(" ")
            elif tag not in ("html", "body"):
                element = _close(element, {tag}, set() if tag in BLOCKS or tag in SKIPPED else BLOCKS)
            continue
        if tag in ("html", "body") and element.tag in ("html", "body"):
            if tag == "body" and element.tag == "html":
                element.parts.append(body := Element(tag, element, False))
                element = body
            continue
        if tag == "body" and element.tag == "head":
            element.parent.parts.append(body := Element(tag, element.parent, False))
            element = body
            continue
        if tag in IMPLIED_END:
            element = _close(element, *IMPLIED_END[tag])
        if tag in ENDS_PARAGRAPH:
            element = _close(element, {"p"}, {"table", "td", "th"})
        if tag in VOID:
            element.parts.append(" " if tag == "br" else Element(tag, element, False))
            continue
        child = Element(tag, element, *_judge(tag, match["rest"], element))
        element.parts.append(child)
        if tag in RAW:
            end = re.compile(f"</{tag}(?![a-z0-9-])", re.I).search(page, at)
            at = end.start() if end else len(page)
        element = child
    element.parts.append(page[at:])
    return root


def _kept(root: Element) -> list[Element]:
    """The elements that are not skipped; children come first."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack.extend(part for part in element.parts if not isinstance(part, str) and not part.skipped)
    order.reverse()
    return order


def drop_marked(root: Element) -> None:
    """Skip the marked elements, except those around the article.

    A marked element stays if it holds the page's longest article or main
    element, or more text than is left outside marked elements; three times as
    much if its name ends in the marking word. Reader comments stay only around
    a main element. Marked parts within an element that stays are judged in the
    same way. Text in links does not count.
    """
    for element in _kept(root):
        # Characters in all and outside marked parts, the longest article's, and the number of articles.
        element.whole = element.free = element.article = element.articles = 0
        for part in element.parts:
            if isinstance(part, str):
                size = 0 if element.tag == "a" else len(part.strip())
                element.whole += size
                element.free += size
            elif not part.skipped and part.mark != COMMENT:
                element.whole += part.whole
                element.free += 0 if part.mark else part.free
                element.article = max(element.article, part.article)
                element.articles += part.articles
        if element.tag == "a":
            element.whole = element.free = 0
        if element.tag in ("article", "main") and element.mark != COMMENT:
            element.article, element.articles = max(element.article, element.whole), 1

    free = article = 0
    numbers = count()
    marked: list[tuple[bool, int, int, int, Element]] = []  # largest first, comments last

    def keep(element: Element) -> None:
        nonlocal free, article
        free += element.free
        stack = [element]
        while stack:
            at = stack.pop()
            if at.tag in ("article", "main"):
                article = max(article, at.free)
            for part in at.parts:
                if not isinstance(part, str) and not part.skipped:
                    if part.mark:
                        heapq.heappush(marked, (part.mark == COMMENT, -part.article, -part.whole, next(numbers), part))
                    else:
                        stack.append(part)

    keep(root)
    while marked:
        element = heapq.heappop(marked)[-1]
        if element.mark == COMMENT:
            stays = any(inner.tag == "main" for inner in _kept(element))
        elif element.articles == 1 and element.article > article:
            stays = True
        else:
            stays = element.whole > free if element.mark == MENTIONED else element.whole >= max(LEAST_TEXT, 3 * free)
        if stays:
            keep(element)
        else:
            element.skipped = True


def measure(root: Element) -> list[Element]:
    """Set every kept element's density and its children's total; children come first.

    The density is the characters outside links per tag outside links. Lists of
    links count for nothing.
    """
    order = _kept(root)
    for element in order:
        own = [part for part in element.parts if not isinstance(part, str) and not part.skipped and not part.links]
        element.chars = sum(len(part.strip()) for part in element.parts if isinstance(part, str)) + sum(child.chars for child in own)
        element.tags = sum(child.tags + 1 for child in own)
        whole = element.tag == "a"
        element.link_chars = element.chars if whole else sum(child.link_chars for child in own)
        element.link_tags = sum(child.link_tags + (child.tag == "a") for child in own)
        element.total = sum(child.density for child in own)
        element.density = (element.chars - element.link_chars) / max(element.tags - element.link_tags, 1)
        element.links = element.tag in LISTS and element.link_tags >= 3 and element.link_chars >= 0.8 * element.chars
    return order


def choose(root: Element) -> Element:
    """The element that holds the article."""
    drop_marked(root)
    order = measure(root)
    best = max(order, key=lambda element: (element.total, element.density))
    body = next((element for element in order if element.tag == "body"), root)
    article, at = None, best
    while at is not None:
        if at.tag in ("article", "main"):
            article = at
        at = at.parent
    if article is not None:
        return article
    while best.parent is not None and best is not body and (best.tag not in BLOCKS or best.parent.density > body.density or _only_child(best)):
        best = best.parent
    return best


def _only_child(element: Element) -> bool:
    """Whether the parent has no other text than this element's."""
    return element.parent.chars == element.chars


def _is_prose(element: Element) -> bool:
    """Whether an element is a piece of running text, not a box of the page's layout."""
    return element.chars > element.link_chars and (
        element.tag not in LAYOUT or all(isinstance(part, str) or part.tag not in BLOCKS for part in element.parts)
    )


def drop_menus(chosen: Element) -> None:
    """Skip the lists of links that are menus.

    In an article element, or after text in the same box, such a list is part
    of the text: sources, references, a paragraph of links.
    """
    stack = [(chosen, _inside(chosen, {"article"}), False)]
    while stack:
        element, in_article, after_text = stack.pop()
        if in_article:
            continue
        for part in element.parts:
            if isinstance(part, str):
                after_text = after_text or bool(part.strip())
            elif part.skipped:
                continue
            elif part.links:
                part.skipped = not after_text
            else:
                stack.append((part, part.tag == "article", after_text and part.tag not in LAYOUT))
                after_text = after_text or _is_prose(part)


def blocks(element: Element) -> list[str]:
    """The text blocks of an element in page order, white space made plain."""
    found, current = [], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(current)).split())
        if text:
            found.append(text)
        current.clear()

    stack: list[Element | str | None] = [element]
    while stack:
        part = stack.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            current.append(part)
        elif not part.skipped:
            if part.tag in BLOCKS:
                flush()
                stack.append(None)
            stack.extend(reversed(part.parts))
    flush()
    return found


def extract(page: str | None) -> str:
    """The article of a page as plain text, a line per block; empty if there is none."""
    if not page:
        return ""
    chosen = choose(parse(page))
    drop_menus(chosen)
    return "\n".join(blocks(chosen))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The article text of every page.

    Returns one row per page with the columns ``keep``, ``text`` and its
    length ``n_chars`` in characters. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out,
    but not an element around the article that is a form or named like these.
    A null or empty page, or one without an article, has an empty text.
    """
    schema = T.StructType([*(pages.schema[name] for name in keep), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [extract(page) for page in some.column(len(keep)).to_pylist()]
                columns = [some.column(k) for k in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())], names=schema.names
                )

    return pages.select(*keep, F.col(html_col).cast("string").alias("_html")).mapInArrow(run, schema)
