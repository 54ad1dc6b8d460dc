"""Extract text lines from HTML and classify them as boilerplate or content based on the markup."""

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class Role(IntEnum):
    """A line's markup-based label: boilerplate (FURNITURE), unknown (OPEN) or content (ARTICLE)."""

    FURNITURE = 0
    OPEN = 1
    ARTICLE = 2


class Line(NamedTuple):
    """The text of one block, with HTML entities decoded and whitespace collapsed."""

    text: str
    role: Role


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _names(
    "article blockquote caption dd dt figcaption li p pre td th"
)
_BOILERPLATE_TAGS = _names(
    "aside button dialog footer form header menu nav select svg template"
)
_BLOCK_TAGS = _PROSE_TAGS | _names(
    """address aside body br center details dialog div dl fieldset figure footer form header hr html
    main menu nav ol section summary table tr ul"""
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_CLOSED_BY_SIBLING = _names("dd dt li td th")
# In a class, id or role, boilerplate is matched by keyword and main content by the full name.
_BOILERPLATE_WORDS = _names(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sidebar social sponsor sponsored subscribe toolbar widget"""
)
_CONTENT_NAME = re.compile(
    r"(article|content|entry|main|post|story)([-_]?(body|content|text))?"
)
_LAYOUT_WORDS = _names("category has no tag with without")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{64,};?")


class _Context(NamedTuple):
    """State derived from the open elements. `scope` is 1 in main content and 2 in an article."""

    tag: str = ""
    block: str = ""
    scope: int = 0
    furniture: str = ""
    in_link: bool = False


class _OpenElements:
    """A stack of open elements that tolerates unclosed and unmatched tags."""

    def __init__(self):
        self._stack = [_Context()]
        self._counts = Counter()

    @property
    def context(self) -> _Context:
        return self._stack[-1]

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or attributes.endswith((" /", '"/')) or attributes == "/":
            return
        if tag in _BLOCK_TAGS and self.context.block == "p":
            self.close("p")
        if tag in _CLOSED_BY_SIBLING and self.context.block in _CLOSED_BY_SIBLING:
            self.close(self.context.block)
        self._stack.append(
            _child_context(self.context, tag, _classify_attributes(attributes))
        )
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        n_open = self._counts[tag]
        while n_open and self._counts[tag] == n_open:
            self._counts[self._stack.pop().tag] -= 1


def extract_lines(page: str) -> list[Line]:
    """Return a page's non-empty lines in order, with scripts, styles and markup removed.

    If the page marks an article or its main content, everything outside it is labeled boilerplate.
    """
    elements = _OpenElements()
    blocks = []
    parts = []
    offset = 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parts.append((page[offset : match.start()], elements.context))
        offset = match.end()
        if tag := (match["tag"] or "").lower():
            if parts and tag in _BLOCK_TAGS:
                blocks.append(parts)
                parts = []
            if match["slash"]:
                elements.close(tag)
            else:
                elements.open(tag, match["rest"])
    blocks.append([*parts, (page[offset:], elements.context)])
    lines = [line for line in map(_join_block_text, blocks) if line[0]]
    page_scope = max(
        (context.scope for _, context in lines if not context.furniture), default=0
    )
    return [
        Line(text, _classify_context(context, page_scope)) for text, context in lines
    ]


def _join_block_text(parts: list[tuple[str, _Context]]) -> tuple[str, _Context]:
    """Return a block's text without inline boilerplate, and its context, preferring non-links."""
    content = [part for part in parts if not part[1].furniture] or parts
    text = "".join(html.unescape(_OVERLONG_ENTITY.sub("�", raw)) for raw, _ in content)
    text_contexts = [context for raw, context in content if any(map(str.isalnum, raw))]
    block_context = min(
        text_contexts, key=lambda context: context.in_link, default=content[0][1]
    )
    return " ".join(text.split()), block_context


def _classify_context(context: _Context, page_scope: int) -> Role:
    if context.furniture or context.scope < page_scope:
        return Role.FURNITURE
    if context.scope and context.block in _PROSE_TAGS:
        return Role.ARTICLE
    return Role.FURNITURE if context.in_link else Role.OPEN


@lru_cache(maxsize=4096)
def _child_context(outer: _Context, tag: str, declared: Role) -> _Context:
    boilerplate = outer.furniture
    if tag == "main" or (
        tag in _HEADING_TAGS and boilerplate == "header" and outer.scope
    ):
        boilerplate = ""
    if tag in ("html", "body"):
        declared = Role.OPEN
    if tag in _BOILERPLATE_TAGS or declared == Role.FURNITURE:
        boilerplate = boilerplate or tag
    scope = 2 if tag == "article" else int(tag == "main" or declared == Role.ARTICLE)
    block = tag if tag in _BLOCK_TAGS else outer.block
    return _Context(
        tag, block, max(scope, outer.scope), boilerplate, outer.in_link or tag == "a"
    )


def _classify_attributes(attributes: str) -> Role:
    if not attributes:
        return Role.OPEN
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return Role.FURNITURE
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    for words in (set(re.findall("[a-z]+", name)) for name in names):
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS:
            return Role.FURNITURE
    return Role.ARTICLE if any(map(_CONTENT_NAME.fullmatch, names)) else Role.OPEN
