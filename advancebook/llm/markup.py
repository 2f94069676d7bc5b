"""Parse web pages into tag and word tokens and blocks of text."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements grouped by how they affect text extraction.
INVISIBLE_TAGS = set("template noscript iframe svg object canvas".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set("""p h1 h2 h3 h4 h5 h6 hgroup section blockquote pre ul ol li dl dt dd
    table caption thead tbody tfoot tr th td figure figcaption""".split())
BLOCK_TAGS = PROSE_TAGS | set(
    """html body main article div center address details summary hr
    header footer nav menu aside form fieldset dialog""".split()
)
IMPLICITLY_CLOSED_TAGS = set("li dt dd tr th td".split())
BOILERPLATE_TAGS = set("nav menu aside footer dialog button select label".split())

# Keywords in a class, id or role that indicate non-article content. Layout keywords can also
# appear on a wrapper around the article, in which case the article overrides them.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(comments?|repl(y|ies)|related|recommended)(?![a-z])"
)
LAYOUT_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)"
    r"(nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|footer|contentinfo|copyright"
    r"|sidebar|aside|complementary|widget|ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner"
    r"|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|search|share|social)"
    r"(?![a-z])"
)

# How strongly the markup identifies text as main content, from weakest to strongest.
UNDECLARED, IN_MAIN, IN_ARTICLE = range(3)

# Matches a comment, raw text element, tag or declaration. Unclosed ones run to the end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_SIGNIFICANT_ATTRIBUTE_PATTERN = re.compile(
    "|".join([*_NAMING_ATTRIBUTES, "hidden", "style"])
)
_SIGNIFICANT_TAGS = (BLOCK_TAGS - PROSE_TAGS) | BOILERPLATE_TAGS | INVISIBLE_TAGS
_DIGITS_PATTERN = re.compile(r"\d+")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    Attributes:
        frame: A hash of the DOM path, excluding plain paragraphs, headings and lists.
        is_content_frame: Whether that path ends in the element that declares the main content.
    """

    tag: str = ""
    frame: int = 0
    is_content_frame: bool = False
    declared: int = UNDECLARED
    is_furniture: bool = False
    is_layout: bool = False
    is_invisible: bool = False


@dataclass
class Block:
    """A span of text between block-level tags, whose words begin at token index ``start``."""

    setting: ElementContext
    start: int
    words: list[str]
    is_mostly_links: bool


@dataclass
class Page:
    """A parsed page: its tokens in document order and its text blocks."""

    tokens: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_pages(markup: Iterable[str]) -> Iterator[Page]:
    """Parse pages leniently: any text is accepted, and elements need not be closed.

    Pages from one site repeat the same element nesting, so element contexts are cached.
    """
    resolve_context = cache(_entered)
    return (_read(html, _PageReader(resolve_context)) for html in markup)


def _read(html: str, reader: "_PageReader") -> Page:
    parts = _MARKUP_PATTERN.split(html)
    reader.text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag:
            reader.tag(tag.lower(), attributes.lower())
        if text:
            reader.text(text)
    reader.end_block()
    return reader.page


class _PageReader:
    def __init__(
        self, resolve_context: Callable[[ElementContext, str, str], ElementContext]
    ):
        self.page = Page()
        self._entered = resolve_context
        self._open = [ElementContext()]
        self._open_tags = defaultdict(int)
        self._pieces: list[str] = []
        self._linked_characters = 0
        self._in_link = False

    def tag(self, tag: str, attributes: str) -> None:
        """Handle a start tag, or an end tag if ``tag`` has a leading slash."""
        name = tag.removeprefix("/")
        if name in BLOCK_TAGS:
            self.end_block()
        elif name == "br":
            self.text(" ")
        self.page.tokens.append(f"<{tag}>")
        if name == tag:
            self._enter(name, attributes)
            return
        if name == "a" or name in BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[name]:
            self._close(name)

    def text(self, text: str) -> None:
        """Buffer the text between two tags if it is visible."""
        if not self._open[-1].is_invisible:
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if self._in_link:
                self._linked_characters += len(text.strip())

    def end_block(self) -> None:
        """Flush the buffered text into a block."""
        if not self._pieces:
            return
        if text := "".join(self._pieces).strip():
            words, tokens = text.split(), self.page.tokens
            context = next(
                context for context in reversed(self._open) if not context.is_invisible
            )
            is_mostly_links = 2 * self._linked_characters > len(text)
            self.page.blocks.append(Block(context, len(tokens), words, is_mostly_links))
            tokens.extend(words)
        self._pieces.clear()
        self._linked_characters = 0

    def _enter(self, tag: str, attributes: str) -> None:
        if (
            tag in BLOCK_TAGS
            and self._open_tags["p"]
            and self._open[-1].tag not in INVISIBLE_TAGS
        ):
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._in_link |= tag == "a"
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return
        context = self._entered(self._open[-1], tag, attributes)
        if tag in BLOCK_TAGS or context.is_invisible:
            self._open.append(context)
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _entered(outer: ElementContext, tag: str, attribute_text: str) -> ElementContext:
    """Derive an element's context from its tag, its attributes and the parent context ``outer``."""
    if tag not in _SIGNIFICANT_TAGS and not _SIGNIFICANT_ATTRIBUTE_PATTERN.search(
        attribute_text
    ):
        return ElementContext(tag, *outer[1:])
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    labels = map(attributes.get, _NAMING_ATTRIBUTES)
    names = "" if tag in ("html", "body") else " ".join(filter(None, labels))
    is_heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    is_boilerplate = tag in BOILERPLATE_TAGS or bool(
        names and BOILERPLATE_NAME_PATTERN.search(names)
    )
    is_page_header = (
        tag == "header" or "header" in names
    ) and outer.declared != IN_ARTICLE
    is_layout = (
        tag == "form"
        or is_page_header
        or bool(names and LAYOUT_NAME_PATTERN.search(names))
    )
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    # Inline boilerplate, such as a button, has no block of its own to drop, so mark it invisible.
    is_inline_boilerplate = tag not in BLOCK_TAGS and (is_boilerplate or is_layout)

    content_level = UNDECLARED
    if tag == "article" or "articlebody" in names:
        content_level = IN_ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        content_level = IN_MAIN
    is_plain = is_heading or (tag in PROSE_TAGS and not names)
    return ElementContext(
        tag,
        (
            outer.frame
            if is_plain
            else xxh3_64_intdigest(tag + _DIGITS_PATTERN.sub("", names), outer.frame)
        ),
        outer.is_content_frame if is_plain else content_level != UNDECLARED,
        max(outer.declared, content_level),
        outer.is_furniture or is_boilerplate,
        (outer.is_layout or is_layout) and content_level == UNDECLARED,
        outer.is_invisible
        or tag in INVISIBLE_TAGS
        or is_hidden
        or is_inline_boilerplate,
    )
