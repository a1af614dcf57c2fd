"""Parse possibly malformed HTML into a well-nested tree of block elements and text blocks.

Inline tags are replaced by their text. Scripts, styles, comments and form controls are skipped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, lru_cache

TEXT = "#text"

LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary
    tfoot th thead ul""".split()
)

_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer header menu nav".split())
_BLOCK_TAGS = LAYOUT_TAGS | FLOW_TAGS | _BOILERPLATE_TAGS
_SKIPPED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title video".split()
)
# Elements implicitly closed by each start tag, innermost first, besides a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
_LEAF_TAGS = HEADING_TAGS | {"p"}
# Keywords in a tag, class, id or role that identify page headers and other boilerplate.
_HEADER_WORDS = frozenset("banner header masthead menu nav navbar navigation".split())
_BOILERPLATE_WORDS = _HEADER_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts aside breadcrumb breadcrumbs colophon comment
    comments complementary consent contentinfo cookie cookies copyright dialog fieldset footer form
    modal newsletter notice pagination popup promo related replies share sidebar signup social
    sponsor sponsored subscribe toolbar topbar""".split()
)
# Names with these prefixes describe an element's topic or surrounding layout, not its role.
_LABEL_PREFIXES = ("category-", "has-", "no-", "tag-", "topic-", "with-", "without-")
_MAX_DEPTH = 64

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
       | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Match camelCase words of four or more letters; shorter ones occur by chance in generated names.
_CAMEL_WORD = re.compile("[A-Za-z][a-z]{3,}")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A block element with its children in `parts`, or a block of `text`.

    Elements can have the same structural role only if they have the same `symbol`. Based on the
    markup, `is_furniture` flags boilerplate such as adverts, and `is_header` flags page headers.
    `has_title` is true if the element is or contains an h1, and `has_landmark` if it is or contains
    an article or main element.
    """

    tag: str
    symbol: str
    is_furniture: bool = False
    is_header: bool = False
    parts: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    has_title: bool = False
    has_landmark: bool = False


def parse_page(source: str) -> Element:
    """Parse an HTML page and return its root element, omitting elements with no text."""
    builder = _PageBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP.search(source, pos):
        builder.add_text(source[pos : match.start()])
        is_end_tag, tag, attributes = match.groups("")
        pos, tag = match.end(), tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _end_tag_pattern(tag).search(source, pos):
                pos = end_match.start()
            elif tag in ("script", "style"):
                pos = len(source)
            else:
                unclosed_tags.add(tag)
    builder.add_text(source[pos:])
    return builder.finish()


class _PageBuilder:
    """Element tree builder that tracks the stack of open elements and the current text block."""

    def __init__(self):
        self._open = [Element("body", "body")]
        self._open_tags: Counter[str] = Counter()
        self._fragments: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._fragments.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag in _LEAF_TAGS:
                self._close()
            for implied_end_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].tag == implied_end_tag:
                    self._close()
            self._open.append(Element(tag, *_classify_start_tag(tag, attributes)))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def finish(self) -> Element:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        if self._fragments and (text := " ".join("".join(self._fragments).split())):
            link_chars = min(self._link_chars, len(text))
            self._open[-1].parts.append(
                Element(TEXT, TEXT, text=text, link_chars=link_chars)
            )
        self._fragments, self._link_chars = [], 0

    def _close(self) -> str:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        if not element.parts:
            return element.tag
        # Forms and elements with names like "sidebar-left" can also wrap an entire page.
        may_wrap_page = element.tag in LAYOUT_TAGS and not element.is_header
        if element.has_title and (element.has_landmark or may_wrap_page):
            element.is_furniture = False
        element.has_title |= element.tag == "h1"
        element.has_landmark |= element.tag in ("article", "main")
        parent.has_title |= element.has_title
        parent.has_landmark |= element.has_landmark and not element.is_furniture
        if len(self._open) <= _MAX_DEPTH:
            parent.parts.append(element)
        elif not element.is_furniture:
            parent.parts += element.parts
        return element.tag


@cache
def _end_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _classify_start_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return a start tag's symbol, whether it is boilerplate, and whether it is a header.

    The symbol includes the first class, id or role name that contains no serial number.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role")
    ).split()
    names = " ".join(
        name for name in raw_names if not name.lower().startswith(_LABEL_PREFIXES)
    )
    words = {
        tag,
        *re.findall("[a-z]+", names.lower()),
        *map(str.lower, _CAMEL_WORD.findall(names)),
    }
    if tag in ("main", "h1"):
        words.clear()
    style = attrs.get("style", "").lower().replace(" ", "")
    is_boilerplate = (
        "hidden" in attrs or "display:none" in style or bool(words & _BOILERPLATE_WORDS)
    )
    stable_names = [
        name for name in names.lower().split() if not re.search(r"[-_\d]\d", name)
    ]
    symbol = ".".join([tag, *stable_names[:1]]) + "!" * is_boilerplate
    return symbol, is_boilerplate, bool(words & _HEADER_WORDS)
