"""Parse HTML into text lines with tag counts, using the standard library's streaming parser.

HTML is often served as a single physical line, so a line here means the text between two block-level tags.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements whose content is never rendered as prose.
_NON_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
    "video",
    "audio",
}
_CONTROL_TAGS = {"select", "textarea", "button"}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block-level tags for text content, followed by those for page layout.
PROSE_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
    "hgroup",
    "address",
    "details",
    "summary",
    "table",
    "caption",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "th",
    "td",
}
_BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | {"html", "body", "main", "article", "section", "div", "center", "fieldset", "hr"}
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tokens in class, id or role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = {
    "nav",
    "navbar",
    "navigation",
    "menu",
    "breadcrumb",
    "pagination",
    "pager",
    "toolbar",
    "topbar",
    "search",
    "header",
    "masthead",
    "banner",
    "footer",
    "contentinfo",
    "copyright",
    "sidebar",
    "aside",
    "complementary",
    "widget",
    "related",
    "recommended",
    "share",
    "sharing",
    "social",
    "cookie",
    "consent",
    "gdpr",
    "notice",
    "alert",
    "dialog",
    "modal",
    "popup",
    "newsletter",
    "subscribe",
    "signup",
    "login",
    "ad",
    "advert",
    "advertisement",
    "advertising",
    "sponsor",
    "sponsored",
    "promo",
    "comment",
    "reply",
    "replies",
    "discussion",
}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the line indices from `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    parent: "Element | None"
    style: str = ""
    is_furniture: bool = False
    is_article: bool = False
    is_unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    block: "Element | None" = None
    first: int = 0
    stop: int = 0


@dataclass(slots=True)
class Line:
    text: str
    link_chars: int
    tags: int
    block: Element


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ("html", "body", "main", "h1"):
        return False
    labels = " ".join(
        attributes.get(name, "")
        for name in ("class", "role", *(() if tag in _HEADING_TAGS else ("id",)))
    )
    token_lists = (
        _NAME_PART.findall(label)
        for label in labels.split()
        if not label.startswith(_STATE_PREFIXES)
    )
    tokens = {token.lower() for token_list in token_lists for token in token_list}
    matches = (
        tokens | {token.removesuffix("s") for token in tokens}
    ) & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    # An article's own header contains its title, so it is not boilerplate.
    return bool(
        matches - {"header"} if in_article or tokens & _ARTICLE_NAMES else matches
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", None)
        root.block = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open, self._open_tags = [root], Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                block := self._open[-1].block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].is_unseen and not block.is_unseen:
                    break
                self._close(block.tag)
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS and not parent.is_unseen
        if is_block:
            self._end_line()
        self._tags += not parent.is_unseen
        if tag == "br" and not parent.is_unseen:
            self._line_break()
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag, parent.block, attributes.get("class", ""), first=len(self.lines)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element.is_unseen = (
            parent.is_unseen
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or tag in _CONTROL_TAGS
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if is_block:
            roles = {tag, attributes.get("role"), attributes.get("itemprop")}
            element.is_article = not roles.isdisjoint(
                ("article", "main", "articleBody")
            )
            element.is_furniture = (
                bool(attrs) or tag in _BOILERPLATE_TAGS
            ) and _is_boilerplate(tag, attributes, parent.in_article)
            self.blocks.append(element)
        element.in_article = parent.in_article or element.is_article
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p" and not self._open[-1].is_unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_line()
        self._parts.append(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.block is element and not element.is_unseen:
                self._end_line()
            element.stop = len(self.lines)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    max(self._tags, 1),
                    self._open[-1].block,
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and the block elements in document order. Parsing malformed HTML is best-effort."""
    parser = _LineParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.lines, parser.blocks
