"""Extract the visible text blocks of an HTML page and classify each one by its markup."""

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from itertools import batched
from typing import NamedTuple
from zlib import crc32

# Block roles, in order: boilerplate, text on a page with no article or main element, article body,
# article headline, and text in an element whose name is an ambiguous boilerplate hint.
FURNITURE, UNDECLARED, ARTICLE, HEADLINE, SUSPECT = range(5)

# HTML tag categories: void elements, block-level elements, elements that are not rendered as text,
# and boilerplate elements that surround an article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that suggest boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog footer header masthead menu menubar modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Subsets that always indicate boilerplate, regardless of the rest of the name.
_COMMENT_WORDS = {"comment", "comments", "replies", "reply"}
_ADVERT_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "sponsored"}
# Words that only describe an element's layout or position, as in "share-buttons" or "top-nav".
_LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container content form global inner item left "
    "links list main outer page panel posts primary right secondary section signup site slot "
    "stories top unit wrap wrapper".split()
)
# Minimum text length for an element to count as main content on a page that declares no article.
_MAIN_CONTENT_CHARS = 200
_USER_COMMENT_PATTERN = re.compile(r"(?<!\S)comment\b")
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches a comment, raw-text element, tag or declaration. As in a browser, an unclosed construct
# extends to the end of the input, so matching takes linear time even on malformed pages.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|textarea|title)(?=[\s>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)


class Block(NamedTuple):
    """A text block. ``slot`` hashes its DOM path: the enclosing block tags and their classes."""

    slot: int
    role: int
    text: str


class _Element(NamedTuple):
    """An open element. ``named`` indexes the innermost boilerplate-named element (0 if none)."""

    tag: str
    block_tag: str
    slot: int
    visible: bool = True
    furniture: frozenset[str] = frozenset()
    named: int = 0
    suspect: bool = False
    in_main: bool = False
    article_depth: int = 0
    in_link: bool = False


def parse_blocks(html: str | None) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    The main content comes from the page's articles, or from its main element if that has more text
    outside them. All other text is boilerplate. An article nested in the main content is treated
    as a comment or teaser. If the page declares neither element, link-only blocks are boilerplate.

    An element with a boilerplate name counts as boilerplate unless it wraps the main content.
    """
    outline = _Outline()
    blocks = outline.read(html or "")
    prose = [(element, len(text)) for element, text in blocks if _is_prose(element)]
    in_content = _main_content_predicate(prose, outline.declared)
    wrappers = _find_content_wrappers(
        outline, [block for block in prose if in_content(block[0])]
    )

    def classify_block(element: _Element) -> int:
        is_headline = element.block_tag == "h1"
        is_declared = bool(outline.declared)
        is_content = (
            in_content(element)
            or is_headline
            and element.in_main
            and not element.article_depth
        )
        if element.furniture or element.named not in wrappers or not is_content:
            return FURNITURE
        if is_headline:
            return HEADLINE if is_declared else UNDECLARED
        if element.in_link and (element.suspect or not is_declared):
            return FURNITURE
        return SUSPECT if element.suspect else ARTICLE if is_declared else UNDECLARED

    return [
        Block(element.slot, classify_block(element), text) for element, text in blocks
    ]


def _is_prose(element: _Element) -> bool:
    return not (element.furniture or element.in_link or element.block_tag == "h1")


def _main_content_predicate(
    prose: list[tuple[_Element, int]], declared: set
) -> Callable[[_Element], bool]:
    chars_by_depth = Counter()
    for element, n_chars in prose:
        if element.article_depth or element.in_main and not element.named:
            chars_by_depth[element.article_depth] += n_chars
    if not declared:
        return lambda element: True
    if "article" not in declared or 2 * chars_by_depth[0] > chars_by_depth.total():
        return lambda element: element.in_main and not element.article_depth
    depth = min((depth for depth in chars_by_depth if depth), default=1)
    return lambda element: 0 < element.article_depth <= depth


def _find_content_wrappers(
    outline: "_Outline", content: list[tuple[_Element, int]]
) -> set[int]:
    """Return the indices of the boilerplate-named elements that wrap the main content.

    A wrapper must contain most of the content, or all of it if the wrapper is inside an article.
    """
    char_counts = [0] * len(outline.outside_named)
    for element, n_chars in content:
        char_counts[element.named] += n_chars
    for index in range(len(char_counts) - 1, 0, -1):
        char_counts[outline.outside_named[index].named] += char_counts[index]
    min_chars = max(
        char_counts[0] // 2 + 1, 0 if outline.declared else _MAIN_CONTENT_CHARS
    )
    return {0} | {
        index
        for index, parent in enumerate(outline.outside_named)
        if char_counts[index]
        >= max(min_chars, char_counts[0] if parent.article_depth else 0)
    }


class _Outline:
    """HTML parser that tracks the stack of open elements and the blocks emitted so far.

    Attributes:
        declared: which of 'article' and 'main' appear on the page outside boilerplate.
        outside_named: the parent of each boilerplate-named element.
    """

    def __init__(self) -> None:
        self._blocks: list[tuple[_Element, str]] = []
        self._open = [_Element("", "", 0)]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._only_links = True
        self.declared: set[str] = set()
        self.outside_named = list(self._open)

    def read(self, html: str) -> list[tuple[_Element, str]]:
        """Parse ``html`` and return each block's innermost element and text."""
        leading_text, *tokens = _MARKUP_PATTERN.split(html)
        self._text(leading_text)
        for _, slash, tag, attributes, text in batched(
            tokens, _MARKUP_PATTERN.groups + 1
        ):
            if tag:
                self._tag(tag.lower(), bool(slash), attributes)
            if text and self._open[-1].visible:
                self._text(text)
        self._end_block()
        return self._blocks

    def _tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].visible:
            self._end_block()
        if is_end:
            if self._n_open[tag]:
                self._close(tag)
            return
        if tag in _BLOCK_TAGS and tag != "br":
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            attrs = {name.lower(): value.strip("\"'") for name, value in pairs}
            self._open.append(self._child(self._open[-1], tag, attrs))
            self._n_open[tag] += 1

    def _child(self, parent: _Element, tag: str, attrs: dict[str, str]) -> _Element:
        kind = attrs["role"] if attrs.get("role") in ("main", "article") else tag
        names = " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
        if kind in (
            "html",
            "body",
            "main",
            "article",
        ) and not _USER_COMMENT_PATTERN.search(names):
            # Ignore classes on these elements because they describe the whole page or post.
            names = ""
        words, has_boilerplate_name = _parse_element_names(names)
        hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        visible = parent.visible and not (hidden or tag in _INVISIBLE_TAGS)
        if tag not in _BLOCK_TAGS:
            visible = visible and not words & _ADVERT_WORDS
            in_link = "href" in attrs
            return parent._replace(
                tag=tag, visible=visible, in_link=parent.in_link or in_link
            )

        boilerplate = (
            parent.furniture | {tag} & _BOILERPLATE_TAGS | words & _COMMENT_WORDS
        )
        hints = words & _BOILERPLATE_WORDS
        is_container = kind in ("main", "article")
        if parent.article_depth or parent.in_main:
            # An article's own header contains its headline, so it is not boilerplate.
            boilerplate = parent.furniture | boilerplate - {"header"}
            hints = hints - {"header"}
        if is_container:
            # Some sites wrap the whole page in a form.
            boilerplate -= {"form"}
            self.declared.update([] if boilerplate else [kind])
        if has_boilerplate_name := has_boilerplate_name and bool(hints):
            self.outside_named.append(parent)
        return _Element(
            tag,
            tag,
            crc32(" ".join([tag, *sorted(words)]).encode(), parent.slot),
            visible,
            boilerplate,
            len(self.outside_named) - 1 if has_boilerplate_name else parent.named,
            not is_container
            and (parent.suspect or bool(hints) and not has_boilerplate_name),
            parent.in_main or kind == "main",
            parent.article_depth + (kind == "article"),
        )

    def _text(self, text: str) -> None:
        self._parts.append(_decode_entities(text))
        if not self._open[-1].in_link and re.search(r"\w", self._parts[-1]):
            self._only_links = False

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._blocks.append(
                (self._open[-1]._replace(in_link=self._only_links), text)
            )
        self._parts, self._only_links = [], True

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].visible and self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight
    # digits are already outside the Unicode range.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _parse_element_names(names: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's names and whether any name is unambiguous boilerplate."""
    word_sets = [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(n)))
        for n in _MODIFIER_CLASS_PATTERN.sub("", names).split()
    ]
    term_sets = [words - _LAYOUT_WORDS for words in word_sets]
    has_boilerplate_name = any(
        terms & _ADVERT_WORDS or terms and terms <= _BOILERPLATE_WORDS
        for terms in term_sets
    )
    return frozenset().union(*word_sets), has_boilerplate_name
