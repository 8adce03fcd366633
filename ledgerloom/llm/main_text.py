"""Extract the main content of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing
weight. Element scores are penalized by link density. The highest-scoring container is selected, along with
siblings that appear to belong to the same article. Elements marked as menus, ads, comments or other boilerplate
are excluded. Pages are processed row by row, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Match a comment, raw-text element, tag or declaration. Each may also be terminated by the end of input, so
# malformed HTML is parsed in one pass; the standard library's parser rescans at every unclosed tag.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<closing>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and `unescape` fails on thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")

# HTML tags by category.
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _words(
    "p pre li dt dd th td caption figcaption address summary"
)
_PROSE_TAGS = _PARAGRAPH_TAGS | _words(
    "ul ol dl blockquote figure table thead tbody tfoot tr hgroup"
)
_INLINE_TAGS = _words(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var"
)
_NON_CONTENT_TAGS = _words(
    "title script style noscript template svg canvas iframe object audio video nav menu aside footer dialog "
    "button select textarea"
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _words("li"),
    "dt": _words("dt dd"),
    "dd": _words("dt dd"),
    "td": _words("td th"),
    "th": _words("td th"),
    "tr": _words("td th tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _words(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog"
)
_NON_ARTICLE_HINTS = _words(
    "comment disqus reply replies respond discussion related recommended"
)
_LAYOUT_HINTS = _words(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner footer "
    "copyright sidebar side aside widget ad ads adv advert adverts advertisement advertising sponsor sponsored promo "
    "cookie cookies consent gdpr notice notices popup modal newsletter subscribe signup login share sharing social"
)
_CONTENT_HINTS = _words("article post entry story content main")
# Classes with these prefixes describe a page's state or topic, e.g. "has-sidebar" or "tag-social".
_MODIFIER_PREFIX = re.compile(r"(?:has|with|no|tag|category)[-_]")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Hints long enough to match as substrings of a name such as "rightsidebar".
_HINT_IN_COMPOUND = re.compile(
    r"comment(?!ary)|sidebar|footer|navbar|breadcrumb|advert|cookie|newsletter"
)
# The heading of a comment section in English, French, German or Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\d ]*+(?:(?:reader |user )?comments|leave a (?:comment|reply)|commentaires|kommentare|comentarios)[\d ():]*+"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_COMMAS = ",，、،"
# Fraction of a paragraph's score added to each ancestor, starting with its container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8)
_SIBLING_SCORE_RATIO = 0.2
# Score bonus for an `article` element that contains the headline, regardless of its length.
_HEADLINE_BONUS = 10
_LONG_PARAGRAPH = 80
# A table cell with a text block longer than this is treated as a layout column and scored as a container.
_LONG_CELL = 200


def main_text(html: Column) -> Column:
    """Extract the article's text blocks in page order, space-joined, with entities decoded and whitespace collapsed.

    Returns an empty string for null or boilerplate-only pages. Score ties resolve to the first container.
    Unclosed tags, unmatched tags and arbitrarily deep nesting are supported, and runtime is linear in the
    page length.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page.as_py() or "").encode() for page in pages],
            pa.string(),
        )

    return arrow_udf(extract, "string")(make_valid_utf8(html))


def extract_article(html: str) -> str:
    """Extract the article text from a single page. See `main_text` for details."""
    text = _extract_page_text(_Page(html))
    if len(text) >= _LONG_PARAGRAPH:
        return text
    # Retry with content hints: an article marked only by class or id may be in a wrapper that looks like boilerplate.
    return max(
        text, _extract_page_text(_Page(html, article_names=_CONTENT_HINTS)), key=len
    )


def _extract_page_text(page: _Page) -> str:
    _mark_comment_sections(page.blocks)
    _mark_boilerplate(page.elements)
    _mark_headline(page.elements)
    blocks = [block for block in page.blocks if not block.owner.dropped]
    _score_elements(page.elements, blocks)
    for element in _with_siblings(_best_container(page.elements)):
        element.kept = True
    for element in page.elements[1:]:
        element.kept = element.kept or element.parent.kept and not element.is_link_list
    return " ".join(block.text for block in blocks if block.owner.kept)


@dataclass(eq=False, repr=False)
class _Element:
    tag: str
    parent: _Element | None = None
    hints: frozenset[str] = frozenset()
    classes: str = ""
    children: list[_Element] = field(default_factory=list)
    is_article: bool = False
    in_article: bool = False
    holds_article: bool = False
    holds_headline: bool = False
    dropped: bool = False
    kept: bool = False
    characters: int = 0
    linked: int = 0
    points: float = 0

    @property
    def link_density(self) -> float:
        return self.linked / max(self.characters, 1)

    @property
    def score(self) -> float:
        base_score = self.points + _HEADLINE_BONUS * (
            self.tag == "article" and self.holds_headline
        )
        return base_score * (1 - self.link_density) * (3 if self.in_article else 1)

    @property
    def is_link_list(self) -> bool:
        return (
            self.tag not in _PARAGRAPH_TAGS
            and len(self.children) != 1
            and self.link_density > 0.7
        )

    @property
    def is_thread(self) -> bool:
        """Whether at least three non-prose children contain links, as in comment threads and teaser lists."""
        return (
            sum(
                child.linked > 0 and child.tag not in _PROSE_TAGS
                for child in self.children
            )
            >= 3
        )

    def is_twin_of(self, other: _Element) -> bool:
        return (self.tag, self.classes) == (other.tag, other.classes) and (
            bool(self.classes) or self.tag == "section"
        )

    def lineage(self) -> Iterator[_Element]:
        """Yield this element and its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class _Block:
    """A run of text between two block boundaries."""

    owner: _Element
    text: str
    linked: int


class _Page:
    """A parsed page, with its block elements (parents before children) and text blocks in document order.

    An element is marked as an article by its tag or role, or by one of `article_names` in its class or id.
    """

    def __init__(self, html: str, article_names: frozenset[str] = frozenset()) -> None:
        self.elements = [_Element("html")]
        self.blocks = []
        self._article_names = article_names
        # Stack of (open tag, element that owns its text). Plain inline tags do not create an element.
        self._open = [("", self.elements[0])]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self._pieces.append(" " * (tag in ("br", "hr")))
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        hint_words = _extract_hint_words(tag, attrs)
        hints = (
            hint_words & _NON_ARTICLE_HINTS
            | hint_words & _LAYOUT_HINTS
            | {tag} & {"header", "form"}
        )
        hidden = _is_hidden(tag, attrs)
        if tag == "a":
            self._in_link = "href" in attrs
        if tag not in _INLINE_TAGS:
            while (
                current_tag := self._open[-1][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(current_tag)
        owner = self._open[-1][1]
        if (
            tag not in _INLINE_TAGS
            or hidden
            or hints
            and not self._open_tags["pre"] + self._open_tags["code"]
        ):
            self._end_block()
            semantic = tag in ("article", "main") or attrs.get("role") in (
                "article",
                "main",
            )
            by_name = not hints and bool(hint_words & self._article_names)
            owner = _Element(
                tag,
                owner,
                hints,
                attrs.get("class", ""),
                is_article=semantic or by_name,
                dropped=hidden,
            )
            owner.parent.children.append(owner)
            self.elements.append(owner)
        self._open.append((tag, owner))
        self._open_tags[tag] += 1
        if raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            self._end_tag(tag)

    def _end_tag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._pieces.append(" " * (tag in ("p", "br")))
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._in_link = self._in_link and closed_tag != "a"

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(self._open[-1][1], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _extract_hint_words(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """Extract the keywords used to classify an element from its class and id attributes."""
    # Ignore heading ids: they are usually generated from the heading text and can contain any word.
    id_attr = "" if tag in _HEADING_TAGS else attrs.get("id", "")
    names = " ".join(
        name
        for name in f"{attrs.get('class', '')} {id_attr}".split()
        if not _MODIFIER_PREFIX.match(name)
    )
    return frozenset(
        [
            *map(str.lower, _HINT_WORD.findall(names)),
            *_HINT_IN_COMPOUND.findall(names.lower()),
        ]
    )


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    return (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )


def _mark_comment_sections(blocks: list[_Block]) -> None:
    """Mark sections with a subheading like "12 Comments" as dropped, up to the next heading of equal or higher rank."""
    subheadings = (
        block
        for block in blocks
        if block.owner.tag in _HEADING_TAGS and block.owner.tag != "h1"
    )
    comment_headings = {
        block.owner for block in subheadings if _COMMENTS_HEADING.fullmatch(block.text)
    }
    for container in {heading.parent for heading in comment_headings}:
        comment_heading_tag = ""
        for child in container.children:
            if (
                child in comment_headings
                or child.tag in _HEADING_TAGS
                and child.tag <= comment_heading_tag
            ):
                comment_heading_tag = child.tag if child in comment_headings else ""
            child.dropped = child.dropped or bool(comment_heading_tag)


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark elements with boilerplate hints, and their descendants, as dropped.

    Two cases are exempt: a layout element or form that wraps the whole article, and a heading in the article's
    own header, which is its title.
    """
    for element in reversed(elements[1:]):
        element.dropped = element.dropped or bool(element.hints & _NON_ARTICLE_HINTS)
        if not element.dropped and (element.is_article or element.holds_article):
            element.parent.holds_article = True
    outside_boilerplate = {elements[0]}
    for element in elements[1:]:
        if (
            element.parent in outside_boilerplate
            and not element.dropped
            and (element.is_article or not element.hints)
        ):
            outside_boilerplate.add(element)
    # If an article exists outside the boilerplate, those inside it (e.g. in a sidebar) are teasers.
    keep_wrappers = not any(element.is_article for element in outside_boilerplate)

    header_elements = set()
    for element in elements[1:]:
        parent = element.parent
        element.in_article = element.is_article or parent.in_article
        is_article_header = (
            element.hints == {"header"} and parent.in_article and not parent.dropped
        )
        if not element.dropped and (
            is_article_header
            or parent in header_elements
            and element.hints <= {"header"}
        ):
            if element.tag in _HEADING_TAGS:
                continue
            header_elements.add(element)
        is_exempt = element.is_article or keep_wrappers and element.holds_article
        element.dropped = (
            element.dropped or parent.dropped or bool(element.hints) and not is_exempt
        )


def _mark_headline(elements: list[_Element]) -> None:
    """Flag elements that contain an `h1` headline and mark unrelated articles as dropped.

    If an `article` contains the headline, articles other than it and its siblings are treated as comments or teasers.
    """
    for element in reversed(elements[1:]):
        element.holds_headline = not element.dropped and (
            element.holds_headline or element.tag == "h1"
        )
        element.parent.holds_headline = (
            element.parent.holds_headline or element.holds_headline
        )
    article_parents = {
        element.parent
        for element in elements
        if element.tag == "article" and element.holds_headline
    }
    for element in elements[1:] if article_parents else ():
        is_unrelated_article = (
            element.tag == "article" and element.parent not in article_parents
        )
        element.dropped = (
            element.dropped or element.parent.dropped or is_unrelated_article
        )


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for block in blocks:
        owner = block.owner
        owner.characters += len(block.text)
        owner.linked += block.linked
        score = (
            min(len(block.text) / 25, 1)
            + min(len(block.text) / 100, 3)
            + sum(map(block.text.count, _COMMAS))
        )
        is_layout_column = owner.tag == "td" and len(block.text) > _LONG_CELL
        container = (
            owner.parent
            if owner.tag in _PARAGRAPH_TAGS and not is_layout_column
            else owner
        )
        for weight, ancestor in zip(
            _ANCESTOR_WEIGHTS, container.lineage(), strict=False
        ):
            ancestor.points += weight * score
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.linked += element.linked


def _best_container(elements: list[_Element]) -> _Element:
    """Return the highest-scoring element, expanded to its enclosing content container.

    Expands to the enclosing `article` if any, the prose around a list, table or quotation, and wrappers that
    add no text.
    """
    best = max(elements, key=lambda element: element.score)
    best = next(
        (element for element in best.lineage() if element.tag == "article"), best
    )
    while best.parent and not best.is_article:
        is_prose_fragment = best.tag in _PROSE_TAGS and best.tag != "td"
        if not is_prose_fragment and best.parent.characters > best.characters:
            break
        best = best.parent
    return best


def _with_siblings(best: _Element) -> Iterator[_Element]:
    """Yield the container and siblings that match its tag and classes, score high enough, or are prose or headings.

    An element marked as an article is considered complete, so only siblings also marked as articles are included.
    """
    siblings = best.parent.children if best.parent else [best]
    for sibling, next_sibling in zip(siblings, [*siblings[1:], None], strict=True):
        is_prose = sibling.tag in _PROSE_TAGS and sibling.tag not in ("td", "th", "tr")
        is_aside = (
            sibling.tag == "p"
            and sibling.characters < _LONG_PARAGRAPH
            and not sibling.in_article
        )
        is_title = (
            next_sibling is best and sibling.holds_headline and not best.holds_headline
        )
        is_content = (
            is_prose and not is_aside or is_title or sibling.is_twin_of(best)
        ) and sibling.link_density < 0.25
        is_candidate = (
            is_content
            or sibling.score >= _SIBLING_SCORE_RATIO * best.score
            and not sibling.is_thread
        )
        if (
            sibling is best
            or is_candidate
            and sibling.in_article >= best.in_article
            and not sibling.is_link_list
        ):
            yield sibling
