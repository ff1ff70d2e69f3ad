"""Extract the visible text blocks from an HTML page and classify each by its markup."""

import re
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

# Block zones, ordered from hidden content to content explicitly marked as the article.
HIDDEN, FURNITURE, HEADER, LINKS, UNMARKED, MAIN, ARTICLE = range(7)

# Void elements, inline elements, and elements whose content is not page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# A name such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\S*(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+[0-9]*|[A-Z]+(?![a-z])|[0-9]\w*")

# Elements that are implicitly closed by the next sibling with the same tag.
_SIBLING_TAGS = frozenset("dd dt li td th tr".split())

# Match text followed by a well-formed tag. Groups: text, end tag name, start tag name, attributes, self-closing slash.
_SPACE = r"[ \t\n\r\f]"
_TAG_NAME = r"[a-zA-Z][-:a-zA-Z0-9]*+"
_ATTRIBUTE_NAME = r"[-:.@\w]++"
_VALUE = r""""[^"]*+"|'[^']*+'|[^\s"'=<>]++"""
_ATTRIBUTE = re.compile(rf"({_ATTRIBUTE_NAME})(?:=({_VALUE}))?")
_ATTRIBUTES = rf"(?:{_SPACE}++{_ATTRIBUTE_NAME}(?:=(?:{_VALUE}))?)*"
_TEXT_AND_TAG = re.compile(
    rf"([^<]*+)<(?:/({_TAG_NAME})|({_TAG_NAME})({_ATTRIBUTES}){_SPACE}*+(/?))>"
)

# Elements in which "<" may be literal text. Finding their end tags is left to HTMLParser.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


def extract_visible_blocks(html: str) -> list[tuple[str, int]]:
    """Return (text, zone) pairs in document order.

    Character references are decoded, whitespace is collapsed, and malformed markup is accepted.
    """
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


class _FastHTMLParser(HTMLParser):
    """Parses each well-formed tag with one regex match instead of several, falling back to HTMLParser otherwise."""

    def parse_starttag(self, start: int) -> int:
        """Parse consecutive well-formed tags and the text between them from `start`, and return the end offset."""
        end = start
        while match := _TEXT_AND_TAG.match(self.rawdata, end):
            text, end_tag, start_tag, attributes, self_closing = match.groups()
            tag = (end_tag or start_tag).lower()
            if start_tag and tag in _RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if start_tag:
                self.handle_starttag(
                    tag, _parse_attributes(attributes) if attributes else []
                )
            if end_tag or self_closing:
                self.handle_endtag(tag)
            end = match.end()
        return end if end > start else super().parse_starttag(start)


def _parse_attributes(attributes: str) -> list[tuple[str, str | None]]:
    pairs = []
    for name, value in _ATTRIBUTE.findall(attributes):
        unquoted = value[1:-1] if value.startswith(('"', "'")) else value
        pairs.append((name.lower(), unescape(unquoted) if value else None))
    return pairs


class _BlockReader(_FastHTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, int]] = []
        # Stack of open non-inline elements, as (tag, content zone) pairs.
        self._open = [("", UNMARKED)]
        self._open_count = defaultdict(int)
        self._parts = []
        self._in_link = False
        self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = True
        elif tag == "br":
            self.handle_data(" ")
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or self._open[-1][1] == HIDDEN
            or (bool(attrs) and _is_hidden(attrs))
        )
        if not is_hidden:
            if tag in _INLINE_TAGS:
                return
            self.end_block()
        current_tag = self._open[-1][0]
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and (current_tag == "p" or current_tag == tag and tag in _SIBLING_TAGS)
        ):
            self._close(current_tag)
            is_hidden = self._open[-1][1] == HIDDEN or _is_hidden(attrs)
        if tag not in _VOID_TAGS:
            self._open.append(
                (
                    tag,
                    (
                        HIDDEN
                        if is_hidden
                        else _classify_zone(tag, attrs, self._open[-1][1])
                    ),
                )
            )
            self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] != HIDDEN:
            self._parts.append(data)
            self._has_plain_text |= not (self._in_link or data.isspace())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                zone = self._open[-1][1]
                self.blocks.append(
                    (
                        text,
                        (
                            LINKS
                            if zone == UNMARKED and not self._has_plain_text
                            else zone
                        ),
                    )
                )
            self._parts, self._has_plain_text = [], False

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements nested inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] != HIDDEN:
                self.end_block()
            closed_tag, _ = self._open.pop()
            self._open_count[closed_tag] -= 1


def _is_hidden(attributes: list[tuple[str, str | None]]) -> bool:
    for name, value in attributes:
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in (value or "").replace(" ", "")
        ):
            return True
    return False


def _classify_zone(
    tag: str, attributes: list[tuple[str, str | None]], parent_zone: int
) -> int:
    if tag == "main" or ("role", "main") in attributes:
        return MAIN
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    words = _extract_name_words(attributes) if attributes else frozenset()
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return FURNITURE
    # Within an article's header, only the headline counts as article text.
    if tag == "header" or "header" in words and tag == "div":
        return HEADER if parent_zone == ARTICLE else FURNITURE
    if (
        tag == "article"
        or ("itemprop", "articleBody") in attributes
        or parent_zone == HEADER
        and tag == "h1"
    ):
        return ARTICLE
    return parent_zone


def _extract_name_words(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    names = " ".join(
        value for name, value in attributes if value and name in ("class", "id", "role")
    )
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", names))
    )
