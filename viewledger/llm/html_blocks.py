"""Parse possibly malformed HTML into text blocks, each associated with its tag path."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks. All other elements are treated as inline.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements whose content is excluded from the page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the page and don't mark an element as boilerplate.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# For elements with optional end tags: start tag -> (tags it implicitly closes, tags that bound the search scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_EMPTY_COMMENT = re.compile("<!---?>")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, shared by siblings with the same tag and class.

    `is_furniture` is true if a tag or role on the path marks it as boilerplate. Class and id names are less reliable,
    since a wrapper may be named after one of its children, so `named_box` only records the innermost element with a
    boilerplate name.
    """

    tag: str
    parent: "TagPath | None" = None
    is_furniture: bool = False
    in_article: bool = False
    in_header: bool = False
    in_form: bool = False
    named_box: "TagPath | None" = None
    children: dict[tuple, "TagPath"] = field(default_factory=dict)

    def child(self, tag: str, attributes: dict[str, str | None]) -> "TagPath":
        role = attributes.get("role")
        classes = attributes.get("class") or ""
        is_main = tag == "main" or role == "main"
        is_named_boilerplate = tag not in ("html", "body") and _has_boilerplate_name(
            attributes
        )
        is_page_header = tag == "header" and not self.in_article
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_page_header
        )
        flags = (
            not is_main and (self.is_furniture or is_boilerplate),
            self.in_article or is_main or tag == "article",
            not is_main and (self.in_header or tag == "header"),
            not is_main and (self.in_form or tag == "form"),
        )
        key = (tag, classes, flags, is_main, is_named_boilerplate)
        if key not in self.children:
            self.children[key] = path = TagPath(tag, self, *flags)
            if not is_main:
                path.named_box = path if is_named_boilerplate else self.named_box
        return self.children[key]


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    for name in " ".join(
        filter(None, map(attributes.get, ("class", "id", "itemprop")))
    ).split():
        words = {word.lower() for word in _NAME_WORDS.findall(name)}
        if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
            return True
    return False


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    is_silent: bool
    is_link: bool
    is_inline_furniture: bool


def parse_blocks(html: str) -> tuple[TagPath, list[TextBlock]]:
    """Return the root tag path and the visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Marked sections other than in SVG and MathML are bogus comments to a browser, but errors to some parser versions.
    html = _EMPTY_COMMENT.sub("<!---->", html.replace("<![", "<! ["))
    parser.feed(_OVERLONG_REFERENCE.sub("&#xFFFD;", html))
    # An unterminated tag or comment consumes the rest of the page. close() would parse it as text, in quadratic time.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.root, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root, self.blocks = TagPath(""), []
        self._open = [_OpenElement("", self.root, False, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._has_own_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self._line_break()
        if tag in BLOCK_TAGS:
            self._close_implied({"p"}, NON_TEXT_TAGS)
            self._close_implied(*IMPLIED_END_TAGS.get(tag, ((), ())))
            if not self._open[-1].is_silent:
                self.end_block()
        if tag not in VOID_TAGS:
            parent, attributes = self._open[-1], dict(attrs)
            is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
                attributes.get("style") or ""
            )
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                _OpenElement(
                    tag,
                    (
                        parent.path.child(tag, attributes)
                        if tag in BLOCK_TAGS
                        else parent.path
                    ),
                    parent.is_silent
                    or tag in NON_TEXT_TAGS
                    or bool(is_hidden and tag not in ("html", "body")),
                    parent.is_link or (tag == "a" and "href" in attributes),
                    tag not in BLOCK_TAGS
                    and (
                        parent.is_inline_furniture or _has_boilerplate_name(attributes)
                    ),
                )
            )

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost((tag,))
        # As in a browser, a misnested inline end tag doesn't close the blocks opened inside that element.
        if depth and (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or self._open[depth].path is self._open[-1].path
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._texts.append(data)
            self._after_break &= data.isspace()
            self._has_own_text |= not (
                self._open[-1].is_inline_furniture or data.isspace()
            )
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def end_block(self) -> None:
        """Flush the current block. Inline boilerplate is kept only if the block also contains other text."""
        if self._has_own_text and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                TextBlock(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars, self._after_break, self._has_own_text = (
            [],
            0,
            False,
            False,
        )

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        elif not self._open[-1].is_silent:
            self._texts.append(" ")
            self._after_break = True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_implied(
        self, tags_to_close: Iterable[str], scope_tags: Iterable[str]
    ) -> None:
        if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
            scope_tags
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        if (
            self._open[depth - 1].path is not self._open[-1].path
            and not self._open[depth].is_silent
        ):
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
