"""Extract the visible text of an HTML page as one line per block, annotated with its markup context.

Parsing is a single linear-time pass that tolerates unclosed, doubly closed and truncated tags.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Tags grouped by their role in text extraction.
PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address aside body center details dialog div dl fieldset figure footer form header hr html main menu nav ol "
    "section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe".split()
)

PAGE, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_CONTENT_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class ElementContext(NamedTuple):
    """The context of a text node: its block element, page region, and whether it is boilerplate or link text."""

    block: str = "body"
    region: int = PAGE
    furniture: bool = False
    link: bool = False


class Line(NamedTuple):
    text: str
    place: ElementContext


def page_lines(page: str) -> list[Line]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _LineParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        closing, name, attributes = markup.groups()
        name = (name or "").lower()
        position = markup.end()
        if closing:
            parser.close(name)
        elif name in RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            )
        elif name:
            parser.open(name, attributes)
    parser.text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._open = [("", ElementContext())]
        self._n_open = Counter()
        self._pieces: list[tuple[str, ElementContext]] = []

    def text(self, raw: str) -> None:
        self._pieces.append((html.unescape(raw), self._open[-1][1]))

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1][1].block == name:
                self.close(name)
        if name == "br":
            self.text(" ")
        elif name not in VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open.append(
                (name, _child_context(self._open[-1][1], name, attributes))
            )
            self._n_open[name] += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        target_depth = self._n_open[name] - 1
        while self._n_open[name] > target_depth >= 0:
            self._n_open[self._open.pop()[0]] -= 1

    def end_line(self) -> None:
        """Flush the current line, dropping inline boilerplate such as buttons unless the whole line is boilerplate."""
        fragments, self._pieces = self._pieces, []
        contexts = [context for text, context in fragments if text.strip()]
        if contexts:
            line_context = min(
                contexts, key=lambda context: (context.furniture, context.link)
            )
            text = "".join(
                [
                    text
                    for text, context in fragments
                    if context.furniture <= line_context.furniture
                ]
            )
            self.lines.append(Line(" ".join(text.split()), line_context))


@lru_cache(maxsize=4096)
def _child_context(outer: ElementContext, name: str, attributes: str) -> ElementContext:
    """Derive an element's context from its tag, its attributes and the parent context ``outer``."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    words = {
        word
        for label in labels
        if not label.startswith(_CONTENT_CLASS_PREFIXES)
        for word in re.findall("[a-z]+", label)
    }
    is_main = name == "main" or attrs.get("role") == "main"
    is_article = name == "article" or attrs.get("itemprop") == "articlebody"
    is_boilerplate = (
        not is_main
        and name not in ("html", "body")
        and (
            outer.furniture
            or name in BOILERPLATE_TAGS
            or not words.isdisjoint(BOILERPLATE_NAMES)
            or outer.region == PAGE
            and (name == "header" or not {"header", "site-header"}.isdisjoint(labels))
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "")
        )
    )
    region = max(outer.region, ARTICLE if is_article else MAIN if is_main else PAGE)
    return ElementContext(
        name if name in BLOCK_TAGS else outer.block,
        region,
        is_boilerplate,
        outer.link or "href" in attrs,
    )
