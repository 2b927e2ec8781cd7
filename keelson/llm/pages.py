"""Main text of web pages, without the templates of their sites.

A site repeats its menus, notices and footers on page after page. Each page is parsed into
a tree and reduced to its text by the meaning of tags and class names; its container elements
are hashed with everything below them. Spark counts for each host around how many different
texts a hash occurs. Containers that recur around many texts are template and are cut out.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import byte_values, stored
from keelson.llm.urls import url_host

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var".split()
)
#: Elements whose text never belongs to an article.
NO_TEXT = frozenset(
    "head script style noscript template nav aside footer button select textarea iframe object svg canvas "
    "audio video dialog menu map".split()
)
#: Start tags that end an open element of the given names.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"},
}
#: Elements that keep an open list item, cell or paragraph outside them open.
SCOPES = frozenset("article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())
#: Elements that hold running text; recurring ones are quotations, not templates.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr figcaption".split())
#: Words in class names and ids of page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login masthead menu menus modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split()
)
MAIN = frozenset({"article", "main"})
#: Elements that are never deleted as template.
LASTING = PROSE | INLINE | VOID | MAIN | {"#page", "html", "head", "body"}
#: A line of this many words, or one that ends like a sentence, is running text; dates and bylines are not.
LINE_WORDS = 8
SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'”’»)]*$")
#: Share of a page's running text that its site's templates hold at most.
COPIED = 0.75
#: Words in class names and ids of articles that are not the page's own.
MINOR = frozenset("comment comments promo promoted related replies reply sponsored teaser".split())


@dataclass
class Element:
    tag: str
    marks: frozenset[str] = frozenset()
    hidden: bool = False
    children: list = field(default_factory=list)
    digest: int = 0
    #: Words outside links and outside elements without text, and whether an article is in here.
    words: int = 0
    article: bool = False


class PageTree(HTMLParser):
    """Builds the element tree; hashes each element when it ends. Nothing here recurses, so
    deeply nested pages are safe."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.stack = [self.root]
        self.feed(html)
        self.close()
        while self.stack:
            self._end()

    def _end(self) -> None:
        element = self.stack.pop()
        hashed = xxhash.xxh64(element.tag.encode())
        for child in element.children:
            if isinstance(child, Element):
                hashed.update(b"<%d>" % child.digest)
                element.words += child.words
                element.article |= child.article
            else:
                found = child.split()
                hashed.update(" ".join(found).encode("utf-8", "replace"))
                element.words += len(found)
        element.digest = hashed.intdigest() - (1 << 63)
        element.article |= element.tag in MAIN and not element.marks & MINOR
        if element.tag == "a" or element.tag in NO_TEXT:
            element.words, element.article = 0, False

    def _end_inside(self, names, scopes) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in names:
                while len(self.stack) > depth:
                    self._end()
                return
            if self.stack[depth].tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in INLINE and tag not in VOID:
            self._end_inside({"p"}, SCOPES)
        if tag in CLOSES:
            self._end_inside(CLOSES[tag], SCOPES - CLOSES[tag])
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}"
        names = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()
        hidden = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "").lower()
        element = Element(tag, frozenset(re.findall(r"[a-z]+", names)), hidden)
        self.stack[-1].children.append(element)
        if tag not in VOID:
            self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag == tag:
                    while len(self.stack) > depth:
                        self._end()
                    return
                if self.stack[depth].tag not in INLINE:
                    return
        elif tag not in VOID:
            self._end_inside({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.stack[-1].children.append(data)


def furniture(element: Element, inside: bool, page: Element) -> bool:
    """Whether an element is no part of an article by its tag, class, id or role.

    Layouts also carry names such as ``has-sidebar``, and some wrap a whole page in a form. So
    what holds the page's article stays, or most of the page's words if it marks no article,
    and so does inline text."""
    if element.tag in NO_TEXT or element.hidden:
        return True
    if element.tag == "article":
        return bool(element.marks & MINOR)
    if element.tag in INLINE or element.tag in ("html", "body", "main") or (element.article and not inside):
        return False
    if element.tag == "header" and not inside:
        return True
    named = element.tag == "form" or bool(element.marks & FURNITURE)
    return named and (inside or page.article or 2 * element.words <= page.words)


@dataclass
class Outline:
    """Text of a page without its furniture, and where its parts lie.

    A line break in ``text`` ends a block. ``tops`` holds (rank, start, stop) of articles and
    main parts; the lowest rank is the page's article. ``containers`` holds (digest, around,
    start, stop, spoken) of the elements that may be template. ``spoken`` counts the words of
    running text, here and in each container.
    """

    text: str
    tops: list[tuple[int, int, int]]
    containers: list[tuple[int, int, int, int, int]]
    spoken: int


def outline(root: Element) -> Outline:
    """Reduce a page to its text in one walk.

    A container that holds most of the page's words outside links is the article itself and is
    not listed. ``around`` identifies the running text outside a container, so pages that
    differ only in scripts, dates, links or furniture look alike.
    """
    parts: list[str] = []
    line: list[str] = []
    tops, held = [], []
    # Length of the text, words, words of running text, and the summed hashes of running text and
    # of every line so far.
    size = n_words = spoken = running = every = 0
    todo: list[tuple] = [(root, "", False, None)]
    while todo:
        node, within, linked, begun = todo.pop()
        if isinstance(node, str):
            parts.append(node.replace("\n", " "))
            size += len(node)
            if not linked:
                line.append(node)
            continue
        if node.tag in INLINE or node.tag == "br":
            if node.tag == "br":
                parts.append(" ")
                line.append(" ")
                size += 1
        else:
            if line:
                if found := "".join(line).split():
                    plain = " ".join(found)
                    hashed = xxhash.xxh64_intdigest(plain.encode("utf-8", "replace"))
                    n_words += len(found)
                    every += hashed
                    if len(found) >= LINE_WORDS or SENTENCE_END.search(plain):
                        running += hashed
                        spoken += len(found)
                line = []
            if begun is not None:
                parts.append("\n")
                size += 1
                if node.tag in MAIN:
                    if within != "article" and (node.tag == "article" or not within):
                        tops.append((2 if node.tag == "main" else 1 if within else 0, begun[0], size))
                elif node.tag not in LASTING and size - begun[0] > 1:
                    held.append((node.digest, begun, (size, n_words, spoken, running, every)))
                continue
            todo.append((node, within, linked, (size, n_words, spoken, running, every)))
        inner = within if within == "article" or node.tag not in MAIN else node.tag
        linked = linked or node.tag == "a"
        todo += [(c, inner, linked, None) for c in reversed(node.children) if isinstance(c, str) or not furniture(c, bool(inner), root)]
    containers = []
    for digest, before, after in held:
        length, held_words, held_spoken, held_running, held_every = (x - y for x, y in zip(after, before, strict=True))
        if 2 * held_words <= n_words:
            around = running - held_running if running else every - held_every
            containers.append((digest, (around & (1 << 64) - 1) - (1 << 63), before[0], before[0] + length, held_spoken))
    return Outline("".join(parts), tops, containers, spoken)


def article_text(page: Outline, templates: Collection[int] = ()) -> str:
    """Text of the article: one line per block, white space inside a block as one space.

    If the page marks an article (or else a main part), only that counts. Templates that hold
    nearly all of the running text are the parts of an article that other pages copy; then only
    templates without running text are cut.
    """
    found = sorted((start, -stop, spoken) for digest, _, start, stop, spoken in page.containers if digest in templates)
    told = reached = 0
    for start, stop, spoken in found:
        if start >= reached:
            told, reached = told + spoken, -stop
    copied = told > COPIED * page.spoken
    cuts: list[tuple[int, int]] = []
    for start, stop in [(start, -stop) for start, stop, spoken in found if not (copied and spoken)]:
        if not cuts or start >= cuts[-1][1]:
            cuts.append((start, stop))
        elif stop > cuts[-1][1]:
            cuts[-1] = cuts[-1][0], stop
    tops = sorted(t for t in page.tops if not any(a <= t[1] and t[2] <= b for a, b in cuts))
    lines: list[str] = []
    for _, start, end in [t for t in tops if t[0] == tops[0][0]] or [(0, 0, len(page.text))]:
        kept = []
        for a, b in cuts:
            if start <= a and b <= end:
                kept.append(page.text[start:a])
                start = b
        kept.append(page.text[start:end])
        lines += [" ".join(line.split()) for line in "".join(kept).split("\n")]
    return "\n".join(filter(None, lines))


def block_text(root: Element) -> str:
    """Text of a single page's article, without knowing its site."""
    return article_text(outline(root))


CONTAINERS = pa.list_(pa.struct([("digest", pa.int64()), ("around", pa.int64())]))


def _outline(html: bytes | None) -> Outline:
    return outline(PageTree((html or b"").decode()).root)


def _containers(html: pa.Array) -> pa.Array:
    """Hash of each page's containers and of the running text around them."""
    return pa.array([sorted({c[:2] for c in _outline(page).containers}) for page in byte_values(html)], CONTAINERS)


def _article(html: pa.Array, templates: pa.Array) -> pa.Array:
    found = zip(byte_values(html), templates, strict=True)
    return pa.array([article_text(_outline(page), frozenset(own.as_py() or ())) for page, own in found], pa.string())


def site_templates(containers: DataFrame, min_pages: int = 5) -> DataFrame:
    """``host`` and ``digest`` of containers that recur around at least ``min_pages`` different
    texts of the host, however large the host is.

    Copies of an article have the same text around each of their parts and count once.
    """
    counts = containers.select("host", "digest", "around").distinct().groupBy("host", "digest").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_pages).select("host", "digest")


def page_templates(pages: DataFrame, **options) -> DataFrame:
    """``host``, ``page`` (hash of the content) and ``templates``: those of a page's own
    containers that are template. Pages without any are left out."""
    found = F.arrow_udf(_containers, "array<struct<digest:bigint,around:bigint>>")("html").alias("held")
    each = stored(pages.select("host", "page", found), "page-containers")
    each = each.select("host", "page", F.explode("held").alias("held")).select("host", "page", "held.*")
    templates = stored(site_templates(each, **options), "site-templates")
    own = each.join(templates, ["host", "digest"], "left_semi")
    return own.groupBy("host", "page").agg(F.collect_set("digest").alias("templates"))


def main_text(pages: DataFrame, **options) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Null and empty pages have an empty text; pages without a host form a site of their own;
    repeated rows each get their text.
    """
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), F.xxhash64("html").alias("page"))
    templates = stored(page_templates(rows, **options), "page-templates")
    text = F.arrow_udf(_article, "string")("html", "templates").alias("text")
    found = rows.join(templates, ["host", "page"], "left").select("page_id", "url", text)
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
