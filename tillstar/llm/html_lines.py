"""Extract the visible text of an HTML page as one line per block, each classified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

FURNITURE, UNDECIDED, PROSE = range(3)
"""Line roles derived from the markup: boilerplate, unclassified, or a paragraph of the main content."""

# Tag categories: void, invisible, block-level (starts a new line), body text and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
_BODY_TEXT_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Modifier classes such as ``has-sidebar``, which describe an element rather than identify it.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional in HTML.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_PAGE, _MAIN, _ARTICLE = range(3)


class Line(NamedTuple):
    text: str
    role: int


class _Context(NamedTuple):
    tag: str = ""
    region: int = _PAGE
    invisible: bool = False
    furniture: bool = False
    running_text: bool = False


def _has_boilerplate_keyword(attrs: dict[str, str | None]) -> bool:
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
    )


def _get_child_context(
    parent: _Context, tag: str, attrs: dict[str, str | None]
) -> _Context:
    region = parent.region
    is_boilerplate = parent.furniture
    is_invisible = parent.invisible or tag in _INVISIBLE_TAGS
    if tag == "main" or attrs.get("role") == "main":
        region, is_boilerplate = max(region, _MAIN), False
    elif tag in _BOILERPLATE_TAGS or (tag == "header" and region != _ARTICLE):
        is_boilerplate = True
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        region = _ARTICLE
    if attrs.keys() - {"href"} and tag not in ("html", "body", "main"):
        is_invisible = (
            is_invisible
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        )
        # Ignore heading ids, which are generated from the heading text.
        is_boilerplate = is_boilerplate or _has_boilerplate_keyword(
            attrs | {"id": ""} if tag[1:].isdigit() else attrs
        )
    return _Context(
        tag,
        region,
        is_invisible,
        is_boilerplate,
        parent.running_text or tag in _BODY_TEXT_TAGS,
    )


class _BlockParser(HTMLParser):
    """Collects each block's text, its context, and whether it contains only links."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, _Context, bool]] = []
        self._stack, self._open = [_Context()], Counter()
        self._parts = []
        self._context = _Context()
        self._linked = set()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append((text, self._context, self._linked == {True}))
            self._parts, self._linked = [], set()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].invisible:
            self._end_block()
            if tag != "br" and self._open["p"]:
                self.handle_endtag("p")
            while self._stack[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(self._stack[-1].tag)
        if tag not in _VOID_TAGS:
            self._stack.append(_get_child_context(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].invisible:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if context.invisible or (data.isspace() and not self._parts):
            return
        if self._parts and context.furniture != self._context.furniture:
            if context.furniture:
                return
            self._end_block()
        self._context = context
        self._parts.append(data)
        if any(map(str.isalnum, data)):
            self._linked.add(self._open["a"] > 0)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()


def extract_page_lines(html: str) -> list[Line]:
    """Return the lines of a page in order, with character references decoded and whitespace collapsed.

    If the page marks up an article or, failing that, a main region, everything outside it is boilerplate.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    contexts = [context for _, context, _ in parser.blocks]
    # Some sites wrap the whole page, including the article, in a form.
    all_wrapped = all(context.furniture for context in contexts) and any(
        context.region for context in contexts
    )
    region = max(
        (
            context.region
            for context in contexts
            if all_wrapped or not context.furniture
        ),
        default=_PAGE,
    )

    def classify_block(context: _Context, only_links: bool) -> int:
        if context.region != region or (context.furniture and not all_wrapped):
            return FURNITURE
        if region != _PAGE and (context.running_text or context.tag == "article"):
            return PROSE
        return FURNITURE if only_links and region != _ARTICLE else UNDECIDED

    return [
        Line(text, classify_block(context, only_links))
        for text, context, only_links in parser.blocks
    ]
