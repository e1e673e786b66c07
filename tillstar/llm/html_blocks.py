"""Split an HTML page into text blocks annotated with features derived from the markup."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start and end a block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object option script select style svg template
    textarea title video""".split()
)

# Optional end tags: start tag -> (tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Class names that describe a layout or a topic, as in `has-sidebar` and `tag-cookies`.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![a-zA-Z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS_HEADING = re.compile(
    r"(?i)[\d ]*(?:(?:reader )?comments?|replies|commentaires?|kommentare?|comentarios?)[\d ():]*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Matches the nesting depth limit used by browsers.
_MAX_DEPTH = 512


@dataclass(frozen=True, slots=True)
class Block:
    """A block of text, such as a paragraph, heading or list item.

    `heading` is the heading level, or 0 for other blocks. `in_furniture` and `in_article` indicate
    whether the enclosing markup identifies the block as boilerplate or article content.
    `article_no` is the 1-based index of the enclosing `article` element. `kinship` is the number
    of ancestor elements shared with the previous block.
    """

    text: str
    link_density: float
    heading: int
    in_furniture: bool
    in_article: bool
    article_no: int
    kinship: int


@dataclass(slots=True)
class _Element:
    """An open element and its inherited state.

    `unread` marks skipped content. `furniture` and `suspect` are strong and weak boilerplate
    signals, respectively.
    """

    tag: str
    unread: bool = False
    furniture: bool = False
    suspect: bool = False
    article: bool = False
    article_no: int = 0


def split_into_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed.

    Malformed markup is handled much as a browser would handle it, and never raises.
    """
    parser = _BlockParser()
    # Truncate numeric character references: Python rejects integers with thousands of digits, and
    # eight digits already exceed the Unicode range.
    sanitized_html = _NUMERIC_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff"))
    # The trailing space flushes buffered text. A truncated tag is ignored, as in a browser.
    parser.feed(sanitized_html + " ")
    parser.end_block()
    return parser.blocks


def is_comments_heading(heading_level: int, text: str) -> bool:
    """Return whether a block with this heading level and text introduces a comments section."""
    return heading_level > 1 and bool(_COMMENTS_HEADING.fullmatch(text))


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._path = [_Element("")]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._kinship = 0
        self._after_break = False
        self._article_numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS and not self._path[-1].unread:
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._close({"p"}, {"button", "noscript", "object", "svg", "template"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS and (
            len(self._path) < _MAX_DEPTH or tag in ("script", "style")
        ):
            self._path.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._path[-1].unread:
            self.end_block()
        # An inline end tag must not close a block element that is still open inside it.
        stop_tags = (
            ()
            if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or tag == "a"
            else _BLOCK_TAGS
        )
        self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, stop_tags)

    def handle_data(self, data: str) -> None:
        if self._path[-1].unread:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        # An article's title often links to the article itself, so don't count it as link text.
        if self._open["a"] and not (self._open["h1"] and self._path[-1].article):
            self._linked_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._path[-1]
            heading_level = min(
                (int(tag[1]) for tag in HEADING_TAGS if self._open[tag]), default=0
            )
            if is_comments_heading(heading_level, text):
                element.furniture = self._path[-2].furniture = True
            # Everything in a header is boilerplate, except the headings of an article's own header.
            in_header = self._open["header"] > 0 and not (
                heading_level and element.article
            )
            is_boilerplate = element.furniture or element.suspect or in_header
            features = (
                heading_level,
                is_boilerplate,
                element.article,
                element.article_no,
            )
            self.blocks.append(
                Block(text, self._linked_chars / len(text), *features, self._kinship)
            )
            self._kinship = len(self._path)
        self._pieces, self._linked_chars = [], 0

    def _close(self, tags: Collection[str], stop_tags: Collection[str]) -> None:
        """Close the innermost open element in `tags`, along with its descendants.

        Do nothing if an element in `stop_tags` is reached first.
        """
        if not any(self._open[tag] for tag in tags):
            return
        for depth in range(len(self._path) - 1, 0, -1):
            if self._path[depth].tag in tags:
                if any(
                    elem.tag in _BLOCK_TAGS and not elem.unread
                    for elem in self._path[depth:]
                ):
                    self.end_block()
                while len(self._path) > depth:
                    self._open[self._path.pop().tag] -= 1
                self._kinship = min(self._kinship, depth)
                return
            if self._path[depth].tag in stop_tags:
                return

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._path[-1]
        role = (attributes.get("role") or "").lower()
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        # On a page, heading or highlighted code, class names and ids describe content, not layout.
        is_topical = tag in ("html", "body") or tag in HEADING_TAGS or self._open["pre"]
        tokens = (
            _attribute_name_tokens(attributes)
            if attributes and not is_topical
            else set()
        )
        has_boilerplate_name = not tokens.isdisjoint(_BOILERPLATE_WORDS) or (
            "header" in tokens and not parent.article
        )
        is_main = (
            tag == "main"
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        # Treat a nested article as a comment on the outer one.
        is_reply = tag == "article" and self._open["article"] > 0
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_reply
        )
        # Some pages wrap all content in a form or in an element named after its sidebar, so a main
        # title clears the weak boilerplate signal on its ancestors.
        if (
            tag == "h1"
            and (parent.article or self._open["form"])
            and not has_boilerplate_name
        ):
            for ancestor in self._path:
                ancestor.suspect = False
        is_inline_boilerplate = has_boilerplate_name and tag not in _BLOCK_TAGS
        return _Element(
            tag,
            unread=parent.unread
            or tag in _SKIPPED_TAGS
            or bool(hidden)
            or is_inline_boilerplate,
            furniture=parent.furniture or is_boilerplate,
            suspect=not is_main
            and (parent.suspect or has_boilerplate_name or tag == "form"),
            article=parent.article or is_main or tag == "article",
            article_no=(
                next(self._article_numbers) if tag == "article" else parent.article_no
            ),
        )


def _attribute_name_tokens(attributes: dict[str, str | None]) -> set[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
