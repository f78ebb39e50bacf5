"""Segment an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names grouped by HTML rendering behaviour and by the rules for optional end tags.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li
    main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_TAGS_WITHIN_PARAGRAPH = frozenset(("br", "button", "label"))

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" describe the page rather than the element.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
# Character references beyond the Unicode range, which may exceed Python's int parsing limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    ``path`` holds the tag, class, id and role tokens of the element and its ancestors.
    ``container`` is the nearest block-level ancestor. ``prose`` counts the non-link characters in
    the blocks of the element and its children.
    """

    tag: str
    path: frozenset[str]
    depth: int
    hidden: bool
    container: "Element | None"
    prose: int = 0


@dataclass(eq=False)
class Block:
    """A run of text with its enclosing block-level element and its link density."""

    text: str
    element: Element
    link_share: float


def _describe_element(
    tag: str, attributes: list[tuple[str, str | None]]
) -> tuple[set[str], bool]:
    """Return an element's own path tokens and whether it is hidden."""
    tokens, hidden = {f"<{tag}>"}, tag in _HIDDEN_TAGS
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            tokens.update(
                map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", value)),
                )
            )
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
    return tokens, hidden


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("html", frozenset(), 0, False, None)]
        self._open_tags: dict[str, int] = {}
        self._text: list[str] = []
        self._linked = 0

    def _container(self) -> Element:
        current = self._open[-1]
        return current if current.tag in _BLOCK_TAGS else current.container

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._container()
            link_chars = min(self._linked, len(text))
            self.blocks.append(Block(text, element, link_chars / len(text)))
            element.prose += len(text) - link_chars
            if element.container:
                element.container.prose += len(text) - link_chars
        self._text, self._linked = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].hidden:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        tokens, hidden = _describe_element(tag, attrs)
        if tag in _BLOCK_TAGS:
            if not (hidden or self._open[-1].hidden):
                self.end_block()
            tags_to_close = (
                ()
                if tag in _TAGS_WITHIN_PARAGRAPH
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._container().tag in tags_to_close:
                self._close(self._container().tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        hidden = hidden or parent.hidden
        path = parent.path if tokens <= parent.path else parent.path | tokens
        self._open.append(
            Element(tag, path, len(self._open), hidden, self._container())
        )
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._close(tag)
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            if self._open_tags.get("a"):
                self._linked += len(data.strip())


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, whereas HTMLParser expects a marked section.
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks
