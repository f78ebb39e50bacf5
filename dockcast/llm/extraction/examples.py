"""Generate labelled training pages without manual annotation.

Pages with semantic article markup are weakly labelled from that markup. Corpus text is also
inserted into random synthetic layouts with known labels. Some layouts have no semantic tags or
class names, so the network also learns to identify an article by its structure and context.
"""

from collections.abc import Callable
from html import escape
from random import Random

from dockcast.llm.extraction.blocks import Block, extract_leaf_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Tags and class, id and role keywords that sites commonly use for each page section.
BOILERPLATE_MARKUP = {
    "menu": (
        ["nav", "menu"],
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
    ),
    "header": (["header"], "header masthead banner topbar logo"),
    "footer": (["footer"], "footer contentinfo copyright legal"),
    "sidebar": (
        ["aside"],
        "sidebar side aside complementary widget related recommended popular",
    ),
    "notice": (
        ["dialog"],
        "notice cookie cookies consent gdpr alert popup modal disclaimer",
    ),
    "advert": ([], "ad ads advert advertisement sponsor sponsored promo"),
    "form": (["form"], "form newsletter subscribe signup login search"),
    "sharing": ([], "share sharing social tags"),
    "comments": ([], "comment comments reply replies discussion responses"),
}
ARTICLE_MARKUP = (["article", "main"], "article post entry story content main text")

_ARTICLE_TAGS = {f"<{tag}>" for tag in ARTICLE_MARKUP[0]}
_HEADER_TOKENS = {"<header>", "header"}
_BOILERPLATE_TOKENS = {"<button>", "<label>"} | {
    token
    for tags, keywords in BOILERPLATE_MARKUP.values()
    for token in (*map("<{}>".format, tags), *keywords.split())
}
_GENERIC_CLASS_NAMES = (
    "wrap wrapper container page row col box inner block item body content main".split()
)
# Private-use character that marks the article blocks in a layout until it has been parsed.
_LABEL_MARKER = "\ue000"


def labelled_by_markup(page: list[Block]) -> LabelledPage | None:
    """Label non-boilerplate blocks in the article element as main text, or return None if none exist."""

    def is_main_text(block: Block) -> bool:
        path = block.element.path
        is_headline = block.element.tag == "h1"
        boilerplate = path & _BOILERPLATE_TOKENS - (
            _HEADER_TOKENS if is_headline else set()
        )
        return (
            bool(path & _ARTICLE_TAGS)
            and not boilerplate
            and (is_headline or block.link_share < 0.7)
        )

    labels = list(map(is_main_text, page))
    return (page, labels) if any(labels) else None


class LayoutGenerator:
    """Generates random page layouts filled with text sampled from ``words``."""

    def __init__(self, words: list[str], seed: int):
        self._words, self._random = words, Random(seed)
        self._naming = 1.0

    def example(self) -> LabelledPage:
        """Generate one labelled page."""
        self._naming = self._random.choice((1.0, 1.0, 1.0, 0.8, 0.0))
        before = self._parts(0.5, "notice", "header", "menu", "advert")
        before += self._parts(0.2, "sidebar")
        after = self._parts(0.35, "sharing", "advert", "comments", "form", "sidebar")
        content = self._parts(0.1, "menu", "advert", "notice") + self._article() + after
        if self._chance(0.4):
            content = self._named((["main"], "main"), content)
        html = (
            before + content + self._parts(0.8, "footer") + self._parts(0.15, "notice")
        )
        page = extract_leaf_blocks(self._plain(html) if self._chance(0.3) else html)
        labels = [_LABEL_MARKER in block.text for block in page]
        for block in page:
            block.text = block.text.replace(_LABEL_MARKER, "") or _LABEL_MARKER
        return page, labels

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, max_count: int, generate: Callable[[], str]) -> str:
        return "".join(generate() for _ in range(self._random.randint(1, max_count)))

    def _text(self, max_words: int, period_probability: float = 0.5) -> str:
        count = round(max_words ** self._random.triangular(0, 1, 0.8))
        start = self._random.randrange(len(self._words))
        words = (self._words[i % len(self._words)] for i in range(start, start + count))
        return escape(" ".join(words)) + "." * self._chance(period_probability)

    def _plain(self, inner: str) -> str:
        class_name = self._random.choice(_GENERIC_CLASS_NAMES) * self._chance(0.5)
        tag = self._random.choice(("div", "div", "div", "section", "td"))
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _named(self, markup: tuple[list[str], str], inner: str) -> str:
        tags, keywords = markup
        if not self._chance(self._naming):
            return self._plain(inner)
        use_semantic_tag = bool(tags) and self._chance(0.45)
        tag = self._random.choice(
            tags if use_semantic_tag else ("div", "div", "section")
        )
        class_name = self._random.choice(keywords.split()) * (
            not use_semantic_tag or self._chance(0.3)
        )
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _block(self, tags: str, inner: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{inner}</{tag}>"

    def _link(self, max_words: int) -> str:
        return f"<a>{self._text(max_words, 0.1)}</a> "

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(6, lambda: self._link(max_words))
        items = self._several(5, lambda: f"<li>{self._link(max_words)}</li>")
        return self._block("ul ul ol", items)

    def _comment(self) -> str:
        author = self._block("div h4 span p", self._text(3, 0)) * self._chance(0.7)
        body = self._block("p p div", self._text(90, 0.8))
        return self._block("div div li article", author + body)

    def _part(self, kind: str) -> str:
        title = self._block("h2 h3 h4", self._text(4, 0.1)) * self._chance(0.5)
        body = self._block("p span span", self._text(45, 0.7))
        match kind:
            case "menu" | "sharing":
                inner = self._links(3)
            case "header":
                inner = self._block("h1 div p", self._text(8, 0.2)) + self._parts(
                    0.5, "menu"
                )
            case "footer":
                inner = (
                    self._links(3) * self._chance(0.4) + "© " * self._chance(0.6) + body
                )
            case "sidebar":
                inner = title + self._random.choice(
                    (body, self._links(9), body + self._links(9))
                )
            case "form":
                control = self._block("label button", self._text(3))
                inner = title + body * self._chance(0.6) + control
            case "comments":
                inner = title + self._several(4, self._comment)
            case _:
                inner = body + self._block("a button", self._text(3, 0)) * self._chance(
                    0.4
                )
        return self._named(
            BOILERPLATE_MARKUP[kind], self._plain(inner) if self._chance(0.2) else inner
        )

    def _parts(self, probability: float, *kinds: str) -> str:
        return "".join(self._part(kind) for kind in kinds if self._chance(probability))

    def _passage(self, paragraph_template: str) -> str:
        kinds = ("paragraph", "heading", "list", "quote", "table", "clutter")
        match self._random.choices(kinds, (24, 3, 2, 2, 1, 3))[0]:
            case "heading":
                return self._block("h2 h3 h4", _LABEL_MARKER + self._text(10, 0.2))
            case "list":
                items = self._several(
                    4, lambda: f"<li>{_LABEL_MARKER}{self._text(25)}</li>"
                )
                return self._block("ul ol", items)
            case "quote":
                inner = self._block("p span", _LABEL_MARKER + self._text(60))
                return self._block("blockquote pre section figure", inner)
            case "table":
                cells = self._several(
                    4, lambda: self._block("td th", _LABEL_MARKER + self._text(6, 0.1))
                )
                return f"<table><tr>{cells}</tr></table>"
            case "clutter" if self._naming == 1:
                return self._part(
                    self._random.choice(sorted(BOILERPLATE_MARKUP.keys() - {"header"}))
                )
        text = self._text(300, 0.9)
        link = self._link(3) * (len(text) > 80 and self._chance(0.2))
        return paragraph_template.format(_LABEL_MARKER + link + text)

    def _article(self) -> str:
        paragraph_template = self._random.choices(
            ("<p>{}</p>", "<div>{}</div>", "{}<br>"), (8, 1, 1)
        )[0]
        headline = self._block(
            "h1 h1 h1 h2", _LABEL_MARKER + self._text(14, 0.3)
        ) * self._chance(0.9)
        lead = paragraph_template.format(_LABEL_MARKER + self._text(300, 0.9))
        body = lead + self._several(
            10, lambda: self._passage(paragraph_template)
        ) * self._chance(0.9)
        body = self._plain(body) if self._chance(0.3) else body
        if headline.startswith("<h1") and self._naming == 1 and self._chance(0.15):
            return f"<article><header>{headline}</header>{body}</article>"
        return self._named(ARTICLE_MARKUP, headline + body)
