"""Tokenize a web page into a flat sequence of tags and text runs, each labeled with its zone.

The zones are ``article`` (the page's ``article`` or ``main`` content element) and ``outside``.
A page without such an element uses ``headed`` (the container of its headline) and ``beside``
instead, or just ``plain`` if it has no headline either.

A *box* is a likely boilerplate element: its tag or attributes suggest a menu, an ad, comments or
similar. The hint is a feature of its tokens, and their weights determine whether it is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by their role in parsing.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div main section table td".split())
_TAGS_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Tags that suggest boilerplate.
_HINT_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)

# Keywords in a class, id or role that suggest ads, user comments or other boilerplate.
_AD_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset("""
    banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup related share
    sidebar social subscribe widget
    """.split())
_HINT_WORDS = _AD_WORDS | _COMMENT_WORDS | _BOILERPLATE_WORDS
BOILERPLATE_HINTS = _HINT_TAGS | _HINT_WORDS | {"hidden"}

# Hints that often appear on a wrapper around the whole page.
_LAYOUT_HINTS = frozenset("form sidebar widget".split())

# Page-level landmarks. An element that contains one probably wraps the whole page.
_LANDMARK_TAGS = frozenset("footer header nav".split())

# Matches comments, non-rendered elements, declarations and tags, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A text run, or a tag if ``text`` is None.

    ``name`` is the name of the tag or of the enclosing block, or ``a`` for link text.
    ``unmarked_zone`` is the zone the token would have if the page had no content element.
    Tokens inside a boilerplate element carry its 1-based id as ``box``, along with its ``hint``.
    """

    zone: str
    unmarked_zone: str
    name: str
    text: str | None
    n_words: int
    box: int
    hint: str


@dataclass(slots=True)
class _BoilerplateCandidate:
    """The page root or a hinted element, with content statistics that exclude nested candidates.

    ``is_declared`` is true if the hint is the element's own tag name or the element is hidden.
    """

    hint: str = ""
    outer: _BoilerplateCandidate | None = None
    in_block: _Element | None = None
    is_declared: bool = False
    may_wrap: bool = False
    n_words: int = 0
    has_title: bool = False
    has_mark: bool = False
    is_cleared: bool = False
    box: tuple[int, str] = (0, "")

    def claim(self) -> int:
        """Return a main-content score: the word count weighted by article signals."""
        signals = (self.has_title, self.has_mark)
        if not (all(signals) if self.is_declared else any(signals) or self.may_wrap):
            return 0
        return (
            self.n_words
            * 8**self.has_title
            * 3**self.has_mark
            * (1 if self.outer else 4)
        )


@dataclass(slots=True)
class _Element:
    """An HTML element with its enclosing block and token range; ``end`` is 0 until it is closed."""

    name: str
    block: str
    suspect: _BoilerplateCandidate
    start: int = 0
    end: int = 0
    has_words: bool = False


def tokenize(html: str) -> list[Token]:
    """Return the page's tokens in document order. Accepts any string, even malformed HTML."""
    parser, pos = _HtmlParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[pos : match.start()])
        pos = match.end()
        _, closing, name, attributes = match.groups()
        if name and closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.text(html[pos:])
    return parser.zoned()


def tokens_to_text(tokens: list[Token]) -> str:
    """Join tokens into plain text, with single spaces between words and between blocks."""
    parts = [
        " " * (token.name in BLOCK_TAGS) if token.text is None else token.text
        for token in tokens
    ]
    return " ".join("".join(parts).split())


class _HtmlParser:
    """Lenient parser that tracks open elements and tolerates omitted end tags as browsers do."""

    def __init__(self) -> None:
        self._suspects = [_BoilerplateCandidate(may_wrap=True)]
        self._stack = [_Element("body", "body", self._suspects[0])]
        self._open = Counter()
        self._containers: list[_Element] = []
        self._found: list[tuple[_Element, str, str | None, int]] = []

    def text(self, raw: str) -> None:
        if raw:
            parent, text = self._stack[-1], unescape(raw)
            name = "a" if self._open["a"] else parent.block
            n_words = len(text.split())
            self._found.append((parent, name, text, n_words))
            if n_words and name != "a":
                parent.has_words = True
                parent.suspect.n_words += n_words
                parent.suspect.has_title |= name == "h1"

    def open(self, name: str, attributes: str) -> None:
        block = self._stack[-1].block
        if name in BLOCK_TAGS and name != "br":
            if block == "p" or (block == name and name in _TAGS_CLOSED_BY_SIBLING):
                self.close(block)
            block = name
        element = _Element(
            name, block, self._suspect_for(name, attributes), len(self._found)
        )
        self._note_tag(element, name)
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name == "svg"):
            self._stack.append(element)
            self._open[name] += 1
            if name in _CONTAINER_TAGS:
                self._containers.append(element)

    def close(self, name: str) -> None:
        element = self._stack[-1]
        n_open = self._open[name]
        while 0 < n_open == self._open[name]:
            element = self._stack.pop()
            element.end = len(self._found) + 1
            self._open[element.name] -= 1
        self._note_tag(element, name)

    def _suspect_for(self, name: str, attributes: str) -> _BoilerplateCandidate:
        parent = self._stack[-1]
        candidate = parent.suspect
        hint = _detect_boilerplate_hint(name, attributes, self._open)
        if hint:
            candidate.may_wrap |= (
                hint in _LANDMARK_TAGS
                and candidate.hint not in _AD_WORDS | _COMMENT_WORDS
            )
            is_declared = hint in (name, "hidden") and hint not in _LAYOUT_HINTS
            in_block = (
                None
                if name in BLOCK_TAGS or is_declared or hint in _AD_WORDS
                else parent
            )
            candidate = _BoilerplateCandidate(
                hint, candidate, in_block, is_declared, may_wrap=hint in _LAYOUT_HINTS
            )
            self._suspects.append(candidate)
        # User comments are often wrapped in their own <article>, which isn't the main content.
        if name == "main" or (
            name == "article" and parent.suspect.hint not in _COMMENT_WORDS
        ):
            candidate.has_mark = True
        return candidate

    def _note_tag(self, element: _Element, name: str) -> None:
        self._found.append(
            (element, name if name in BLOCK_TAGS or name == "a" else "inline", None, 0)
        )

    def zoned(self) -> list[Token]:
        self._find_boxes()
        content_span, headline_span = self._content()

        def get_zones(index: int) -> tuple[str, str]:
            unmarked_zone = (
                "headed"
                if index in headline_span
                else "beside" if headline_span else "plain"
            )
            return (
                "article"
                if index in content_span
                else "outside" if content_span else unmarked_zone
            ), unmarked_zone

        raw_tokens = enumerate(self._found)
        return [
            Token(*get_zones(index), *rest, *element.suspect.box)
            for index, (element, *rest) in raw_tokens
        ]

    def _find_boxes(self) -> None:
        """Assign box ids, ignoring hints on main-content wrappers and on inline phrases in text."""
        wrapper = max(self._suspects, key=_BoilerplateCandidate.claim)
        while wrapper:
            wrapper.is_cleared, wrapper = True, wrapper.outer
        for box_id, candidate in enumerate(self._suspects[1:], 1):
            if candidate.outer.box[0]:
                candidate.box = candidate.outer.box
            elif not (
                candidate.is_cleared
                or (candidate.in_block and candidate.in_block.has_words)
            ):
                candidate.box = (box_id, candidate.hint)

    def _content(self) -> tuple[range, range]:
        """Return the token ranges of the content element and of the headline's container.

        An ``article`` or ``main`` may be only a teaser, so it must contain an ``h1`` or more than a
        third of the words. The headline's container is the smallest with at least a fifth of them.
        """
        word_counts = [
            0 if e.suspect.box[0] or name == "a" else n for e, name, _, n in self._found
        ]
        words_before = list(accumulate(word_counts, initial=0))
        blocks = [e.block if n else "" for (e, *_), n in zip(self._found, word_counts)]
        headline_tag = "h1" if "h1" in blocks else "h2"
        headlines_before = list(
            accumulate((block == headline_tag for block in blocks), initial=0)
        )

        content_candidates = []
        headline_spans = []
        total_words = words_before[-1]
        for element in self._containers:
            span = range(element.start, element.end or len(word_counts))
            n_words = words_before[span.stop] - words_before[span.start]
            has_headline = headlines_before[span.stop] > headlines_before[span.start]
            has_title = has_headline and headline_tag == "h1"
            if element.name in ("article", "main") and (
                has_title or 3 * n_words > total_words
            ):
                content_candidates.append(
                    (element.name == "article", has_title, n_words, span.start, span)
                )
            if has_headline and 5 * n_words >= total_words:
                headline_spans.append(span)
        return max(content_candidates, default=[range(0)])[-1], min(
            headline_spans, key=len, default=range(0)
        )


def _detect_boilerplate_hint(name: str, attributes: str, open_tags: Counter) -> str:
    """Return the element's hint from `BOILERPLATE_HINTS`, or an empty string.

    A header inside an article contains the headline, so it doesn't count as a hint.
    """
    in_article = open_tags["article"] or open_tags["main"]
    if name in _HINT_TAGS:
        return "" if name == "header" and in_article else name
    if name in ("html", "body"):
        return ""
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key == "hidden" or (key == "style" and _HIDDEN_STYLE_PATTERN.search(value)):
            return "hidden"
        if key in ("class", "id", "role"):
            for part in map(str.lower, _NAME_PART_PATTERN.findall(value)):
                if part in _HINT_WORDS or (part == "header" and not in_article):
                    return part
    return ""
