"""Main text of web pages from ratios of their tag paths.

All text with the same path of tags from the root is judged together: by how
much text each of its nodes holds and how much punctuation that text has.
Both ratios are smoothed over the page and multiplied, and paths above a
threshold are content.  Parts that are never the article, such as menus, forms
and adverts, have no say and are always left out.  Class names, ids and roles
tell such parts too, but only where they do not hold most of the page's text.
The element that holds nearly all content then gives its short blocks too, such
as headings.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold text which other elements group.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th address summary".split())
BLOCKS = TEXT_BLOCKS | frozenset(
    "html body div article section main header footer nav aside ul ol dl table thead tbody tfoot tr form fieldset figure details hr".split()
)
#: Opening one of these ends an open one of the same kind.
CLOSED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "tr": {"tr"}, "option": {"option"},
}
#: Where an element may not end others any more.
SCOPES = frozenset("html body div article section main table td th ul ol dl blockquote header footer nav aside form".split())
#: These hold the article whatever their attributes say.
WHOLE_PAGE = frozenset("html body main".split())
NEVER_CONTENT = frozenset("head nav footer aside form button select option dialog menu object canvas audio video".split())
#: Parts of class names, ids and roles that mark what is not the article.
NOT_CONTENT_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo promoted promotion recommended related replies search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
#: Next to "header" in a name, these tell that it is the article's own.
ARTICLE_NAMES = frozenset("article content entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element is left out for its name, such as "with-sidebar", if it holds at most this share of the page's text.
NAMED_SHARE = 0.5
#: The same for names that begin with what they tell, such as "comment-list": comments and adverts can be longer than the article.
NAMED_FIRST_SHARE = 0.9

#: A path is content at this share of the strongest path's score.
THRESHOLD = 0.1
#: Weights of a path's neighbours on the page, one and two places away.
SMOOTHING = np.array([0.1, 0.2, 0.4, 0.2, 0.1])
#: Share of all content that the element taken as the article must hold.
ARTICLE_SHARE = 0.9


#: Every tag that ends some open element by being opened.
CLOSERS = frozenset().union(*CLOSED_BY.values())


@dataclass
class Element:
    """An element of a page, known by its place in the list of all; 0 is the page itself, around all others."""

    tag: str
    parent: int
    path: int  # number of the tags from the root to here, the same for all elements reached by the same tags
    depth: int
    in_article: bool  # lies in an article or main element, or is one
    out: bool  # never content, nor is what lies in it
    named: int  # the innermost element around it, or itself, whose names tell that it is not the article; -1 if none


@dataclass
class Block:
    """Text between two block boundaries: (element, text) of each node."""

    texts: list[tuple[int, str]] = field(default_factory=list)


@dataclass
class Named:
    """An element whose class, id or role tells that it is not the article."""

    share: float  # of the page's text, up to which it is left out
    around: int  # the named element it lies in, -1 if none
    size: int = 0
    within: int = 1  # named elements from this one to the last it holds


def _attributes(raw: str) -> dict[str, str]:
    """Values by name in lower case; of repeated attributes the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), "".join(values))
    return found


def _named_share(tag: str, attributes: dict[str, str], in_article: bool) -> float:
    """Share of the page's text up to which the element's names leave it out; 0 if they do not."""
    share = 0.0
    for attribute in ("class", "id", "role"):
        if attribute == "id" and tag in HEADINGS:  # an anchor made from the heading's words
            continue
        for name in attributes.get(attribute, "").split():
            parts = [p.lower() for p in NAME_PART.findall(name)]
            telling = NOT_CONTENT_NAMES.intersection(parts)
            if telling == {"header"} and (in_article or ARTICLE_NAMES.intersection(parts)):
                continue
            if telling:
                share = max(share, NAMED_FIRST_SHARE if parts[0] in telling else NAMED_SHARE)
    return share


def _left_out(named: list[Named], total: int) -> list[bool]:
    """Whether each of the ``named`` elements, or one around it, is left out, as it does not hold most of the page's text.

    The plainest names are judged first, and small elements before large ones, each by the text that is left.
    """
    for element in reversed(named):  # inner elements come after those around them
        if element.around >= 0:
            named[element.around].size += element.size
            named[element.around].within += element.within
    out = [False] * len(named)
    removed = [0] * (len(named) + 1)  # partial sums of the text taken out with each element, by binary ranges

    def removed_before(i: int) -> int:
        found = 0
        while i:
            found += removed[i]
            i &= i - 1
        return found

    for i in sorted(range(len(named)), key=lambda i: (-named[i].share, named[i].size, -i)):
        size = named[i].size - removed_before(i + named[i].within) + removed_before(i)
        if size <= named[i].share * total:
            out[i] = True
            total -= size
            k = i + 1
            while size and k < len(removed):
                removed[k] += size
                k += k & -k
    for i, element in enumerate(named):
        out[i] = out[i] or (element.around >= 0 and out[element.around])
    return out


def content_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text outside the parts that are never content, in page order, and all elements of the page."""
    blocks = [Block()]
    elements = [Element("", -1, 0, 0, False, False, -1)]
    paths: dict[tuple[int, str], int] = {}
    stack = [0]  # the open elements
    open_count: Counter[str] = Counter()
    limits: list[int] = []  # places in the stack of elements that others end, or that keep others from being ended
    named: list[Named] = []
    total = 0

    def text(raw: str) -> None:
        nonlocal total
        inner = elements[stack[-1]]
        if raw and not inner.out:
            size = len(raw.strip())
            total += size
            if inner.named >= 0:
                named[inner.named].size += size
            blocks[-1].texts.append((stack[-1], html.unescape(raw)))

    def close(place: int) -> None:
        open_count.subtract(elements[e].tag for e in stack[place:])
        del stack[place:]
        while limits and limits[-1] >= place:
            limits.pop()

    at = 0
    for m in MARKUP.finditer(page):
        text(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
        if tag in BLOCKS and blocks[-1].texts:
            blocks.append(Block())
        if m["close"]:
            if open_count[tag] > 0:
                place = len(stack) - 1
                while elements[stack[place]].tag != tag:
                    place -= 1
                close(place)
            continue
        for place in reversed(limits) if tag in CLOSERS else ():
            if tag in CLOSED_BY.get(elements[stack[place]].tag, ()):
                close(place)
                break
            if elements[stack[place]].tag in SCOPES:
                break
        if tag not in VOID and not m["attributes"].endswith("/"):
            around = elements[stack[-1]]
            in_article = around.in_article
            out = around.out or tag in NEVER_CONTENT or (tag == "header" and not in_article)
            innermost = around.named
            if not out and tag not in WHOLE_PAGE and m["attributes"].strip():
                attributes = _attributes(m["attributes"])
                out = "hidden" in attributes
                if share := 0.0 if out else _named_share(tag, attributes, in_article):
                    named.append(Named(share, innermost))
                    innermost = len(named) - 1
            path = paths.setdefault((around.path, tag), len(paths) + 1)
            in_article = in_article or tag in ("article", "main")
            if tag in CLOSED_BY or tag in SCOPES:
                limits.append(len(stack))
            open_count[tag] += 1
            elements.append(Element(tag, stack[-1], path, around.depth + 1, in_article, out, innermost))
            stack.append(len(elements) - 1)
    text(page[at:])
    left_out = _left_out(named, total)
    for block in blocks:
        block.texts = [(e, t) for e, t in block.texts if elements[e].named < 0 or not left_out[elements[e].named]]
    return [b for b in blocks if any(t.strip() for _, t in b.texts)], elements


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    blocks, elements = content_blocks(page or "")
    if not blocks:
        return ""
    paths: dict[int, list[int]] = {}  # nodes, characters, punctuation
    for block in blocks:
        for element, text in block.texts:
            counts = paths.setdefault(elements[element].path, [0, 0, 0])
            for k, n in enumerate((1, len(text.strip()), len(PUNCTUATION.findall(text)))):
                counts[k] += n
    counts = np.array(list(paths.values()), dtype=np.float64)
    ratios = counts[:, 1:] / counts[:, :1]
    smooth = np.stack([np.convolve(r, SMOOTHING)[2:-2] for r in ratios.T], axis=1)
    scores = smooth[:, 0] * (1 + smooth[:, 1])
    content = {p for p, s in zip(paths, scores, strict=True) if s >= THRESHOLD * scores.max()}

    held = [0] * len(elements)
    for block in blocks:
        for element, text in block.texts:
            if elements[element].path in content:
                held[element] += len(text.strip())
    for element in range(len(elements) - 1, 0, -1):  # inner elements come after those around them
        held[elements[element].parent] += held[element]
    large = [
        e for e, n in enumerate(held)
        if n >= ARTICLE_SHARE * held[0] and elements[e].tag in SCOPES and elements[e].tag not in TEXT_BLOCKS
    ]
    article = max(large, key=lambda e: elements[e].depth, default=0)
    inside = [False] * len(elements)
    if elements[article].tag not in ("", "html", "body"):
        inside[article] = True
        for element in range(article + 1, len(elements)):
            inside[element] = inside[elements[element].parent]

    found = []
    for block in blocks:
        kept = [text for element, text in block.texts if (inside[element] if inside[article] else elements[element].path in content)]
        line = " ".join("".join(kept).split())
        if line:
            found.append(line)
    return "\n".join(found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without an article, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"]
            )

    source = pages.select("page_id", F.col("url").cast("string"), "html")
    kinds = dict(source.dtypes)
    return source.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
