"""Parse HTML, including malformed markup, into blocks of visible text that reference their DOM elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by parsing behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps a start tag to the open tags it implicitly closes and the container tags that stop the search for them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, {"td", "th"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Page regions, inferred from tags and from keywords in classes, ids and ARIA roles. FURNITURE means boilerplate.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
REGION_BY_TAG = {"article": ARTICLE, "main": MAIN, "header": HEADER} | dict.fromkeys(
    ("aside", "dialog", "footer", "form", "menu", "nav", "search"), FURNITURE
)
REGION_KEYWORDS = {
    FURNITURE: frozenset(
        """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
        comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion
        disqus foot footer gdpr legal login masthead menu meta modal nav navbar navigation newsletter notice pager
        pagination popup promo promotion recommended related replies reply respond search share sharing side sidebar
        signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
    ),
    HEADER: frozenset(("head", "header")),
    MAIN: frozenset("article content entry main post story".split()),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """A DOM node. ``part`` is its page region, and ``box`` is the nearest ancestor-or-self that starts a block."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    part: str | None = None
    is_hidden: bool = False
    is_link: bool = False
    box: "Element | None" = None


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries. ``link_share`` is its link density: the fraction of text inside links."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                parser.end(tag)
            elif tag not in RAW_TEXT_TAGS:
                parser.start(tag, match[3])
            elif not match[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


def _decode_entities(text: str) -> str:
    """Decode character references, first truncating oversized numbers to a value that is still out of range."""
    return (
        unescape(
            _LONG_CHARREF_PATTERN.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
            )
        )
        if "&" in text
        else text
    )


def _infer_region_from_attributes(attributes: dict[str, str]) -> str | None:
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
        )
    }
    return next(
        (region for region, keywords in REGION_KEYWORDS.items() if tokens & keywords),
        None,
    )


class _BlockParser:
    """Builds elements and text blocks from start and end tags, recovering from missing or unmatched tags."""

    def __init__(self) -> None:
        self.current = Element("body")
        self.current.box = self.current
        self.elements, self.blocks = [self.current], []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if text and not self.current.is_hidden:
            self._pieces.append(_decode_entities(text))
            if self.current.is_link:
                self._linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1.0), self.current.box)
                )
            self._pieces, self._linked = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        if tag == "br":
            self.add_text(" ")
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_block = tag in BLOCK_TAGS or "-" in tag
        region = REGION_BY_TAG.get(tag)
        if attributes and (is_block or tag in ("span", "ins")):
            inferred_region = _infer_region_from_attributes(attributes)
            region = (
                inferred_region
                if inferred_region == FURNITURE or (is_block and not region)
                else region
            )
        if is_block or region:
            self.end_block()
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and raw_attributes.endswith("/")):
            return
        parent = self.current
        is_hidden = (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.current = Element(
            tag,
            parent,
            parent.depth + 1,
            region,
            parent.is_hidden or bool(is_hidden),
            is_link,
        )
        self.current.box = self.current if is_block or region else parent.box
        self.elements.append(self.current)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            self.add_text(" " if tag in ("p", "br") else "")
            return
        while True:
            element = self.current
            if element.box is element:
                self.end_block()
            self._open[element.tag] -= 1
            self.current = element.parent
            if element.tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self.current.box.tag == "p":
            self.end("p")
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            element = self.current
            while element.tag not in tags_to_close and element.tag not in scope_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self.end(element.tag)
