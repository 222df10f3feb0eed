"""Parse an HTML page into text blocks, each linked to its chain of ancestor elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# TEXT_TAGS structure body text; REGION_TAGS divide a page into layout regions.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
REGION_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav "
    "section".split()
)
# Void elements have no end tag; non-content elements contain no body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "tbody", "thead"},
}
# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_INLINE_BOILERPLATE_WORDS = frozenset("ad ads advert advertisement sponsored".split())
# Classes like "has-sidebar" or "tag-social" describe a layout or topic, not the element's purpose.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
# Keep generated names like "x3ad7" as a single token to avoid false matches such as "ad".
_GENERATED_NAME = r"(?<![A-Za-z\d])[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*"
_NAME_WORD = re.compile(f"{_GENERATED_NAME}|[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens from its class, id and role.

    ``landmark`` is "main" or "article" when indicated by the tag, role or microdata.

    The remaining attributes summarise its subtree. ``blocks`` is the number of text blocks and
    ``length`` is their total length, excluding headings. The flags indicate whether it contains an
    h1 or main landmark (``has_title``), a fully linked heading as found in teasers
    (``has_linked_heading``), or boilerplate (``has_furniture``).
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = field(default=None, repr=False)
    landmark: str | None = None
    blocks: int = 0
    length: int = 0
    has_title: bool = False
    has_linked_heading: bool = False
    has_furniture: bool = False

    @property
    def is_region(self) -> bool:
        """Whether this element is a layout region, including table cells used for layout."""
        return self.tag not in TEXT_TAGS or (self.tag == "td" and self.blocks > 1)

    @property
    def marks(self) -> frozenset[str]:
        """The tag and name tokens that mark this element as boilerplate."""
        tag_markers = _BOILERPLATE_TAGS & {self.tag}
        if (
            self.tag in HEADINGS
            or self.tag in ("html", "body")
            or self.landmark == "main"
        ):
            return tag_markers
        return tag_markers | _BOILERPLATE_WORDS.intersection(self.names)


@dataclass(slots=True)
class Block:
    """A run of text directly inside an element, with ``link_length`` characters of link text."""

    element: Element
    text: str
    link_length: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return elements and text blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    # Unlike browsers, HTMLParser fails on "<![" and character references with thousands of digits.
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.replace("<![", "<! [")))
    # Flush buffered text with a final tag. Calling close() would rescan an unterminated tag or
    # comment from every "<" inside it; this discards it instead, as a browser would.
    parser.feed("<br>")
    parser.end_block()
    for block in parser.blocks:
        is_heading = block.element.tag in HEADINGS
        block.element.blocks += 1
        block.element.length += len(block.text) * (not is_heading)
        block.element.has_linked_heading |= is_heading and block.link_length == len(
            block.text
        )
    for element in reversed(parser.elements[1:]):
        parent = element.parent
        parent.blocks += element.blocks
        parent.length += element.length
        parent.has_title |= (
            element.has_title or element.tag == "h1" or element.landmark == "main"
        )
        parent.has_linked_heading |= element.has_linked_heading
        parent.has_furniture = (
            parent.has_furniture or element.has_furniture or bool(element.marks)
        )
    return parser.elements, parser.blocks


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    is_unseen: bool = False
    is_link: bool = False
    # Boilerplate tokens from open inline tags, inherited by the elements nested inside them.
    inline_names: frozenset[str] = frozenset()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._open = [_OpenTag("", self.elements[0])]
        self._open_counts = Counter()
        self._parts = []
        self._link_length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        names = _extract_name_tokens(tag, attributes)
        is_hidden = _is_hidden(attributes)
        is_custom_boilerplate = "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(names)
        if tag in TEXT_TAGS or tag in REGION_TAGS or is_custom_boilerplate:
            element = self._begin_element(tag, names, _get_landmark(tag, attributes))
            inline_names = frozenset()
        else:
            element = self._open[-1].element
            inline_names = self._open[
                -1
            ].inline_names | _BOILERPLATE_WORDS.intersection(names)
            is_code = element.tag == "pre" or self._open_counts["code"]
            is_hidden |= not is_code and not _INLINE_BOILERPLATE_WORDS.isdisjoint(names)
        parent = self._open[-1]
        is_excluded = parent.is_unseen or is_hidden or tag in _NON_CONTENT_TAGS
        is_link = parent.is_link or "href" in attributes
        self._open.append(_OpenTag(tag, element, is_excluded, is_link, inline_names))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag]:
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._link_length += len(data.strip()) * self._open[-1].is_link
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_length = min(self._link_length, len(text))
            self.blocks.append(Block(self._open[-1].element, text, link_length))
        self._parts, self._link_length, self._after_break = [], 0, False

    def _begin_element(
        self, tag: str, names: tuple[str, ...], landmark: str | None
    ) -> Element:
        self.end_block()
        while (
            parent_tag := self._open[-1].element.tag
        ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(parent_tag)
        names += tuple(sorted(self._open[-1].inline_names))
        self.elements.append(Element(tag, names, self._open[-1].element, landmark))
        return self.elements[-1]


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Tokenise the class, id and role, and the tag name of custom elements like ``site-footer``."""
    labels = [
        attributes[name] for name in ("class", "id", "role") if name in attributes
    ]
    label_text = _DESCRIPTIVE_NAME.sub(
        "", " ".join([*labels, tag] if "-" in tag else labels)
    )
    return tuple(token.lower() for token in _NAME_WORD.findall(label_text))


def _get_landmark(tag: str, attributes: dict[str, str]) -> str | None:
    if "articleBody" in attributes.get("itemprop", ""):
        return "article"
    return next(
        (name for name in (tag, attributes.get("role")) if name in ("main", "article")),
        None,
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
