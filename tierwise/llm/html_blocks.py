"""Split an HTML page into text blocks, skipping elements whose markup indicates boilerplate."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count

# Elements that cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not start a new text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "script select style svg template textarea title video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply search share sidebar social sponsor sponsored subscribe widget".split()
)
# Class prefixes that describe a layout or topic rather than boilerplate, as in "has-sidebar".
QUALIFIER_PREFIXES = frozenset("category has no tag with without".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "body": ("head",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# A headline nested in more boilerplate elements than this is itself treated as boilerplate.
_MAX_WRAPPERS = 4
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block-level tags.

    ``level`` is the number of block-level ancestors, and ``depth`` is the number of those shared
    with the previous block.
    """

    text: str
    link_density: float
    in_article: bool
    heading: bool
    level: int
    depth: int


@dataclass(slots=True)
class _Element:
    tag: str = ""
    level: int = 0
    # Ids of the outermost elements (up to _MAX_WRAPPERS) that mark this one as boilerplate.
    clutter: tuple[int, ...] = ()
    in_article: bool = False
    in_byline: bool = False
    in_heading: bool = False
    in_link: bool = False


@dataclass
class Page:
    """A page's non-empty blocks in document order, and whether it has article or main markup.

    ``wrappers`` holds the ids of elements classified as boilerplate despite containing a headline.
    ``buried`` lists article headings nested in boilerplate, each as its tag and the ids of the
    enclosing boilerplate elements.
    """

    blocks: list[Block] = field(default_factory=list)
    marks_article: bool = False
    wrappers: set[int] = field(default_factory=set)
    buried: list[tuple[str, tuple[int, ...]]] = field(default_factory=list)


def parse_page(html: str, allowed_ids: Collection[int] = ()) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace.

    ``allowed_ids`` lists element ids from a previous parse to exempt from boilerplate detection.
    """
    parser = _BlockParser(allowed_ids)
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.page


def _is_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attributes or tag in HEADING_TAGS:
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return True
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return any(
        BOILERPLATE_NAMES & set(words) and words[0] not in QUALIFIER_PREFIXES
        for words in tokenized_names
    )


class _BlockParser(HTMLParser):
    def __init__(self, allowed_ids: Collection[int]):
        super().__init__()
        self.page = Page()
        self._trusted = allowed_ids
        self._numbers = count()
        self._context = _Element()
        self._open = [self._context]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = self._depth = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._parts.append(" ")
        elif tag not in INLINE_TAGS:
            self.end_block()
            if not self._open[-1].clutter or self._open[-1].tag == "p":
                self._close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag not in VOID_TAGS:
            element = self._element(tag, dict(attrs))
            self._open.append(element)
            self._open_tags[tag] += 1
            self.page.marks_article |= element.in_article and not element.clutter
            if tag == "h1":
                self.page.wrappers.update(element.clutter)
            in_excluded_article = (
                element.in_article and element.clutter and not self._open_tags["aside"]
            )
            if tag in ("h1", "h2") and in_excluded_article:
                self.page.buried.append((tag, element.clutter))

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if element.clutter:
            return
        self._context = element
        self._parts.append(data)
        if element.in_link:
            self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._context
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.page.blocks.append(
                Block(
                    text,
                    link_density,
                    element.in_article,
                    element.in_heading,
                    element.level,
                    self._depth,
                )
            )
            self._depth = element.level
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._open_tags[self._open.pop().tag] -= 1
        self._depth = min(self._depth, self._open[-1].level)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        element_id = next(self._numbers)
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = (
            is_main or tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        # An article's header is boilerplate, except for its headline.
        in_byline = (
            parent.in_byline
            or tag == "header"
            and parent.in_article
            and not parent.clutter
        )
        if is_main or tag in ("html", "body") or in_byline and tag == "h1":
            boilerplate_ids = ()
        elif _is_boilerplate(tag, attributes) and element_id not in self._trusted:
            boilerplate_ids = (*parent.clutter, element_id)[:_MAX_WRAPPERS]
        else:
            boilerplate_ids = parent.clutter
        return _Element(
            tag,
            parent.level + (tag not in INLINE_TAGS),
            boilerplate_ids,
            parent.in_article or is_article,
            in_byline,
            parent.in_heading or tag in HEADING_TAGS,
            parent.in_link or tag == "a" and "href" in attributes,
        )
