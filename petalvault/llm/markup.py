"""Single-pass HTML-to-text extraction that is robust to malformed or pathological markup."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from enum import IntEnum
from html import unescape
from itertools import count
from typing import NamedTuple

# Void elements have no content. Block elements end a line, and containers also separate sections.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section table".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary td th tr ul".split()
)
# Elements that a sibling closes implicitly, and the list and table scopes in which they may nest.
_CLOSED_BY = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())
# Non-text elements, boilerplate elements, and the class, id or role keywords that mark boilerplate.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas dialog iframe label noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Generic words for the position or type of a boilerplate element. Combined with any other word, as
# in "related-work" or "ad-free", a boilerplate keyword is only a hint.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form global inner "
    "item items left links list main page panel posts primary right secondary section site slot "
    "text thread top unit widget wrap wrapper".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Boilerplate markers that can also appear on an element that wraps the whole page.
_WRAPPER_KEYWORDS = frozenset(
    "ads footer form header menu nav navbar navigation sidebar".split()
)
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python raises ValueError when parsing integers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Matches a comment, tag or declaration. An unterminated one extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style", "textarea")
}
_MIN_MENU_LINKS = 3


class ContentRegion(IntEnum):
    """The semantic region declared by the markup, ordered from least to most specific."""

    UNDECLARED = 0
    MAIN = 1
    ARTICLE = 2


class Line(NamedTuple):
    """A block's text. ``hinted`` is the id of an enclosing possible boilerplate element, or 0."""

    text: str
    prose_chars: int
    blanks_before: int
    part: ContentRegion
    is_headline: bool
    hinted: int


class _Element(NamedTuple):
    """An open element. ``containers`` is its container nesting depth, including itself."""

    tag: str
    hidden: bool = False
    furniture: bool = False
    part: ContentRegion = ContentRegion.UNDECLARED
    containers: int = 0
    outside: bool = False
    hinted: int = 0


class _WrapperCandidate(NamedTuple):
    """An open element that may be a page wrapper, with the running totals at its start tag."""

    number: int
    depth: int
    prose_chars: int
    headlines: int


class BoilerplateStripper:
    """Removes markup, scripts and explicitly marked boilerplate from an HTML page.

    Element ids are assigned sequentially by start tag. Elements in ``wrapper_ids`` are not treated
    as boilerplate, and if any are given, only their content is extracted.
    """

    def __init__(self, wrapper_ids: frozenset[int] = frozenset()) -> None:
        self._opened = wrapper_ids
        self._numbers = count(1)
        self._suspects: list[_WrapperCandidate] = []
        self._headed_suspects: dict[int, int] = {}
        self._prose_chars = self._headlines = 0
        self._lines: list[Line] = []
        self._open = [_Element("", outside=bool(wrapper_ids))]
        # Maps each tag to its positions in the stack of open elements.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_texts: list[str] = []
        self._has_own_word = False
        # The container depth of the previous line, and how many of its containers are still open.
        self._last_containers = self._shared_containers = 0
        self._after_break = False

    def lines_of(self, html: str) -> list[Line]:
        """Extract the text lines of a page. Use a new instance for each page."""
        for text, is_end, tag, attributes in _tokenize(html):
            if text:
                self._add_text(
                    unescape(
                        _OVERLONG_CHAR_REF_PATTERN.sub(
                            "\N{REPLACEMENT CHARACTER}", text
                        )
                    )
                )
            if tag and not is_end:
                self._start(tag, attributes)
            if tag and (is_end or _is_self_closing(attributes)):
                self._end(tag)
        self._end_line()
        self._leave_suspects(0)
        return self._lines

    def wrappers(self) -> frozenset[int]:
        """Return the ids of wrapper candidates with a headline or article and most of the prose."""
        candidates = self._headed_suspects.items()
        return frozenset(
            element_id
            for element_id, chars in candidates
            if 2 * chars > self._prose_chars
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._close("p")
            self._end_block()
        self._close_sibling(_CLOSED_BY.get(tag, ()))
        if tag not in _VOID_TAGS:
            attr_pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            self._enter(
                tag, {name.lower(): value.strip("\"'") for name, value in attr_pairs}
            )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        is_link = bool(self._depths["a"])
        if not element.hidden and not is_link:
            self._prose_chars += len(text.strip())
        if not (element.hidden or element.furniture or element.outside):
            self._pieces.append(text)
            self._after_break &= not text.strip()
            if is_link:
                self._link_texts.append(text.strip())
            else:
                self._has_own_word = self._has_own_word or any(map(str.isalpha, text))

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._open[-1]
        element_id = next(self._numbers)
        depth = len(self._open)
        markers, has_hint = _detect_boilerplate_markers(parent, tag, attrs)
        if element_id in self._opened:
            parent = parent._replace(outside=False)
            markers = set()
        if (
            markers
            and markers <= _WRAPPER_KEYWORDS
            and tag in ("div", "form", "section")
        ):
            self._suspects.append(
                _WrapperCandidate(element_id, depth, self._prose_chars, self._headlines)
            )
        if has_hint:
            parent = parent._replace(hinted=element_id)
        self._headlines += tag in ("article", "h1")
        self._open.append(_create_child_element(parent, tag, attrs, bool(markers)))
        self._depths[tag].append(depth)

    def _leave_suspects(self, depth: int) -> None:
        while self._suspects and self._suspects[-1].depth >= depth:
            candidate = self._suspects.pop()
            if self._headlines > candidate.headlines:
                self._headed_suspects[candidate.number] = (
                    self._prose_chars - candidate.prose_chars
                )

    def _end_block(self) -> None:
        if not self._open[-1].hidden:
            self._end_line()

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        links = self._link_texts
        only_links = bool(links) and not self._has_own_word
        is_headline = bool(self._depths["h1"])
        if text and (is_headline or not only_links or len(links) < _MIN_MENU_LINKS):
            element = self._open[-1]
            prose_chars = 0 if only_links else max(len(text) - sum(map(len, links)), 0)
            blanks_before = (
                self._last_containers + element.containers - 2 * self._shared_containers
            )
            self._lines.append(
                Line(
                    text,
                    prose_chars,
                    blanks_before,
                    element.part,
                    is_headline,
                    element.hinted,
                )
            )
            self._last_containers = self._shared_containers = element.containers
        self._pieces, self._link_texts, self._has_own_word = [], [], False

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag].pop()
        self._leave_suspects(len(self._open))
        self._shared_containers = min(
            self._shared_containers, self._open[-1].containers
        )

    def _close_sibling(self, tags: tuple[str, ...]) -> None:
        if tags and (sibling_depth := self._innermost(tags)) > self._innermost(
            _SCOPE_TAGS
        ):
            self._close(self._open[sibling_depth].tag)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end, tag, attributes)`` for each text run and the tag that follows it."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield html[pos : match.start()], bool(slash), tag, attributes
        pos = match.end()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not slash
            and not _is_self_closing(attributes)
        ):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield html[pos:], False, "", ""


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value."""
    return attributes[-2:].lstrip(" \t\r\n\"'") == "/"


def _detect_boilerplate_markers(
    parent: _Element, tag: str, attrs: dict[str, str]
) -> tuple[set[str], bool]:
    """Return an element's boilerplate markers, and whether a class, id or role is a weaker hint."""
    markers = {tag} & _BOILERPLATE_TAGS
    has_hint = False
    # Ignore heading ids, which are usually generated from the heading text.
    attr_keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(key, "") for key in attr_keys)
    )
    for name in _LAYOUT_CLASS_PATTERN.sub("", names).split():
        words = {
            word.lower() for word in _NAME_WORD_PATTERN.findall(name)
        } - _LAYOUT_WORDS
        if words <= _BOILERPLATE_NAMES:
            markers |= words
        else:
            has_hint |= not words.isdisjoint(_BOILERPLATE_NAMES)
    return (
        markers - {"header"} if parent.part == ContentRegion.ARTICLE else markers
    ), has_hint


def _create_child_element(
    parent: _Element, tag: str, attrs: dict[str, str], is_boilerplate: bool
) -> _Element:
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        parent.hidden
        or tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or "display:none" in style
    )
    container_depth = parent.containers + (tag in _CONTAINER_TAGS)
    if tag == "main" or attrs.get("role") == "main":
        is_boilerplate = False
        region = max(parent.part, ContentRegion.MAIN)
    else:
        is_boilerplate |= parent.furniture
        region = ContentRegion.ARTICLE if tag == "article" else parent.part
    hinted_id = parent.hinted if region == parent.part else 0
    return _Element(
        tag,
        is_hidden,
        is_boilerplate,
        region,
        container_depth,
        parent.outside,
        hinted_id,
    )
