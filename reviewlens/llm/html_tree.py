"""Parse an HTML page into a flat list of elements with subtree hashes, and extract its main text.

There is no recursion or backward search, so malformed and deeply nested pages are processed in linear time.
"""

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))"
    r"""|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate long entities: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tag categories: void (no content), prose, and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_MENU_LINK_DENSITY = 0.7


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text runs from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    in_article: bool
    stop: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    content: list[str] = field(default_factory=list)


class Page:
    """A leniently parsed page: its text ``runs``, and its ``elements`` in post-order (children before parents).

    An element's digest covers its tag, text and children. Attributes are excluded because they vary within a template.
    """

    def __init__(self, source: str):
        self.runs: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", None, 0, False)]
        self._open_blocks = [""]
        self._open_tags = Counter()
        position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        while self._open:
            self._close_last()

    def block_digests(self) -> list[int]:
        """Return the distinct digests of block elements that contain text."""
        return list(
            {
                element.digest
                for element in self.elements
                if element.chars and element.tag in _BLOCK_TAGS
            }
        )

    def main_text(
        self, recurring: Container[int] = (), ubiquitous: Container[int] = ()
    ) -> str:
        """Return the article text with template subtrees and boilerplate removed.

        ``ubiquitous`` subtrees are removed wherever they appear. Those that are only ``recurring`` are kept if they
        are prose or inside an ``<article>``, because articles quote and copy each other.
        """
        return self.draft(recurring, ubiquitous)[0]

    def draft(
        self, recurring: Container[int], ubiquitous: Container[int]
    ) -> tuple[str, list[int]]:
        """Return the ``main_text`` and the digests that could change it if they were also ``recurring``."""
        removed = set()
        pending_digests = set()
        removed_chars = Counter()
        removed_link_chars = Counter()
        for element in self.elements[:-1]:
            chars = element.chars - removed_chars[element]
            link_chars = element.link_chars - removed_link_chars[element]
            is_block = element.tag in _BLOCK_TAGS
            is_outside_article = not (element.in_article or element.has_headline)
            is_layout = is_outside_article and element.tag not in _PROSE_TAGS
            template_digests = recurring if is_layout else ubiquitous
            if (
                is_block
                and is_layout
                and element.chars
                and element.digest not in recurring
            ):
                pending_digests.add(element.digest)
            is_menu = is_outside_article and link_chars > _MENU_LINK_DENSITY * chars
            if (
                is_block
                and (element.digest in template_digests or is_menu)
                or self._is_furniture(element)
            ):
                removed.add(element)
                chars = link_chars = 0
            if chars < element.chars:
                removed_chars[element.parent] += element.chars - chars
                removed_link_chars[element.parent] += element.link_chars - link_chars

        runs, text_lengths = list(self.runs), {}
        for element in reversed(self.elements):
            if element.parent and element.parent not in text_lengths:
                continue
            if element in removed:
                runs[element.start : element.stop] = [""] * (
                    element.stop - element.start
                )
            else:
                text_lengths[element] = element.chars - removed_chars[element]
        parts = sorted(
            _find_article_elements(text_lengths), key=lambda part: part.start
        )
        text = " ".join(
            " ".join("".join(runs[part.start : part.stop]) for part in parts).split()
        )
        # Recurring digests alone never remove the contents or ancestors of an article with a headline.
        is_final = all(part.tag == "article" and part.has_headline for part in parts)
        return text, [] if is_final else list(pending_digests)

    def _is_furniture(self, element: Element) -> bool:
        if element.tag not in _BOILERPLATE_TAGS and not (
            element.attributes and _is_hidden_or_boilerplate(element.attributes)
        ):
            return False
        root = self.elements[-1]
        has_most_text = (
            2 * (element.chars - element.link_chars) > root.chars - root.link_chars
        )
        wraps_article = element.has_headline and (element.in_article or has_most_text)
        return not wraps_article and element.tag not in ("html", "body", "main")

    def _add_text(self, source: str) -> None:
        self.runs.append(
            text := html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", source))
        )
        if normalised_text := " ".join(text.split()):
            element = self._open[-1]
            element.content.append(normalised_text)
            element.chars += len(normalised_text)
            element.link_chars += len(normalised_text) if self._open_tags["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while tag != "br" and self._open_blocks[-1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(self._open_blocks[-1])
            self.runs.append(" ")
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        self._open.append(
            Element(
                tag,
                attributes,
                parent,
                len(self.runs),
                parent.in_article or tag == "article",
            )
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(tag)

    def _end(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._close_last()
        if tag in _BLOCK_TAGS:
            self.runs.append(" ")

    def _close_last(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._open_blocks.pop()
        element.stop = len(self.runs)
        element.digest = (
            xxh3_64_intdigest("\n".join([element.tag, *element.content]).encode()) >> 1
        )
        element.has_headline |= element.tag == "h1"
        self.elements.append(element)
        if (parent := element.parent) and element.chars:
            parent.content.append(f"\t{element.digest}")
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_headline |= element.has_headline


def _is_hidden_or_boilerplate(attributes: str) -> bool:
    """Return whether the attributes hide the element or mark it as boilerplate."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = (
        word
        for name in names
        if not name.startswith(_STATE_PREFIXES)
        for word in re.findall("[a-z]+", name)
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words)


def _find_article_elements(text_lengths: dict[Element, int]) -> list[Element]:
    """Find the article among the remaining elements, which ``text_lengths`` must list with parents first.

    In order of preference: the top-level ``<article>`` elements (only those with a headline, if any), the ``<main>``
    element, the innermost element containing a headline and most of the other text, or the whole page.
    """
    articles = [
        element
        for element in text_lengths
        if element.tag == "article" and not element.parent.in_article
    ]
    semantic_elements = [
        article for article in articles if article.has_headline
    ] or articles
    if (
        semantic_elements := semantic_elements
        or [element for element in text_lengths if element.tag == "main"][:1]
    ):
        return semantic_elements
    root = next(iter(text_lengths))
    threshold = (
        text_lengths[root]
        + sum(size for element, size in text_lengths.items() if element.tag == "h1")
    ) / 2
    return [
        element
        for element, size in text_lengths.items()
        if element.has_headline and size > threshold
    ][-1:] or [root]
