"""Parse an HTML page into a tree of block elements, with text runs as leaves.

Parsing is lenient, like a browser's: end tags may be missing or unmatched, and a page may be
truncated anywhere. The parser is iterative, so nesting depth is unlimited.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from functools import lru_cache, reduce
from html import unescape
from operator import or_


class Kind(IntEnum):
    """The category of a node, determined by its tag."""

    TEXT = 0
    PAGE = auto()
    BOX = auto()
    ARTICLE = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    TABLE = auto()
    FIGURE = auto()
    HEADER = auto()
    MARGIN = auto()
    FORM = auto()


class NodeHint(IntFlag):
    """Hints about a node's role, inferred from its attributes. `FURNITURE` marks boilerplate."""

    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


# HTML elements that start a new text block.
BLOCK_TAGS = {
    Kind.BOX: "div section center details summary hgroup",
    Kind.ARTICLE: "article main",
    Kind.TITLE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.PARAGRAPH: "p pre blockquote",
    Kind.LIST: "ul ol li dl dt dd",
    Kind.TABLE: "table caption thead tbody tfoot tr th td",
    Kind.FIGURE: "figure figcaption",
    Kind.HEADER: "header",
    Kind.MARGIN: "nav menu aside footer address dialog",
    Kind.FORM: "form fieldset legend label button select option",
}
KINDS = {tag: kind for kind, tags in BLOCK_TAGS.items() for tag in tags.split()}
ANCHOR_TAGS = frozenset("section span h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "th": ("th", "td"),
    "td": ("th", "td"),
    "tr": ("th", "td", "tr"),
    "option": ("option",),
}

# Keywords commonly used in the class, id and role attributes of page sections.
HINT_WORDS = {
    NodeHint.CONTENT: "article body content entry main post prose story text",
    NodeHint.HEADER: "header masthead topbar",
    NodeHint.FURNITURE: """
        ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs byline comment
        commentlist comments contentinfo cookie cookies disqus footer gdpr login modal nav navbar
        newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar widget
    """,
}
HINTS = {
    word: int(hint) for hint, words in HINT_WORDS.items() for word in words.split()
}

# Common words that indicate boilerplate only on their own or with layout words: `related-posts` is
# a list of links, but `related-work` may be part of an article.
AMBIGUOUS_WORDS = frozenset("""
    advertising alert aside complementary consent copyright dialog disclaimer discussion foot legal
    menu meta navigation notice rail recommended related replies reply respond search share sharing
    side social sponsor tags trending
    """.split())
LAYOUT_WORDS = frozenset("""
    area articles bar block bottom box button buttons col column container form global icons inner
    item items js left link links list mobile outer page panel posts primary right secondary section
    site stories thread tools top wrap wrapper
    """.split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as `has-sidebar` or `tag-social` describe an element's context or topic.
MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True)
class Node:
    """A node in a document-order list. `parent` and `last` (last descendant) are indices into it.

    Character counts cover the whole subtree, and `offset` is the length of non-link text before it.
    `is_doubtful` is set if the node's name could indicate either boilerplate or just its topic.
    """

    parent: int
    depth: int
    kind: Kind
    style: str = ""
    hints: int = 0
    is_doubtful: bool = False
    text: str = ""
    n_chars: int = 0
    n_linked: int = 0
    has_input: bool = False
    offset: int = 0
    last: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse a page, skipping scripts, styles and comments and decoding character references."""
    builder = _DomBuilder()
    parts = MARKUP_PATTERN.split(html or "")
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _DomBuilder:
    """Builds a page's node list from a stream of tags and text."""

    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, Kind.PAGE)]
        self.open = [("", 0)]
        self.n_open: Counter[str] = Counter()
        self.run: list[str] = []
        self.run_linked = 0
        self.link_depth = 0
        self.offset = 0
        self.describe = lru_cache(256)(_classify_element)
        # The active hints for each open span, and the hints shared by all text in the current run.
        self.spans = [0]
        self.run_hints = -1

    def add_text(self, text: str) -> None:
        if self.spans[-1] & NodeHint.HIDDEN.value:
            return
        if not text.isspace():
            self.run_hints &= self.spans[-1]
        self.run.append(unescape(text))
        if self.link_depth:
            self.run_linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link_depth = len(self.open) if "href" in attributes.lower() else 0
        elif tag in ("br", "hr"):
            self.run.append(" ")
        elif tag == "input":
            self.nodes[self.open[-1][1]].has_input = True
        elif tag in KINDS:
            self._end_run()
            implied_ends = IMPLIED_END_TAGS.get(tag, ())
            while (
                self.open[-1][0] in implied_ends
                or self.open[-1][0] == "p"
                and KINDS[tag] != Kind.FORM
            ):
                self._close()
            self._open(tag, KINDS[tag], attributes)
        elif tag == "span" and not attributes.endswith("/"):
            self.spans.append(self.spans[-1] | self.describe(tag, attributes)[1])

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif tag == "span" and len(self.spans) > 1:
            self.spans.pop()
        elif self.n_open[tag]:
            self._end_run()
            while self._close() != tag:
                pass
        elif tag in KINDS or tag == "br":
            self.run.append(" ")

    def finish(self) -> list[Node]:
        self._end_run()
        for i in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[i]
            node.last = max(node.last, i)
            parent = self.nodes[node.parent]
            parent.last = max(parent.last, node.last)
            parent.n_chars += node.n_chars
            parent.n_linked += node.n_linked
            parent.has_input |= node.has_input
        return self.nodes

    def _open(self, tag: str, kind: Kind, attributes: str) -> None:
        node = Node(
            self.open[-1][1], len(self.open), kind, *self.describe(tag, attributes)
        )
        node.offset, node.has_input = self.offset, kind == Kind.FORM
        self.open.append((tag, len(self.nodes)))
        self.n_open[tag] += 1
        self.nodes.append(node)

    def _close(self) -> str:
        tag, _ = self.open.pop()
        self.n_open[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def _end_run(self) -> None:
        """Flush the current text run to a text node.

        Spans never split a run. A boilerplate span gets its own `BOX` node only when it covers an
        entire run directly inside a container.
        """
        if text := " ".join("".join(self.run).split()):
            in_container = self.nodes[self.open[-1][1]].kind in (
                Kind.PAGE,
                Kind.BOX,
                Kind.ARTICLE,
            )
            if (
                needs_wrapper := in_container
                and self.run_hints & NodeHint.FURNITURE.value
            ):
                self._open("span", Kind.BOX, "")
                self.nodes[-1].hints = self.run_hints
            node = Node(
                self.open[-1][1],
                len(self.open),
                Kind.TEXT,
                text=text,
                n_chars=len(text),
            )
            node.offset, node.n_linked = self.offset, min(self.run_linked, len(text))
            self.offset += node.n_chars - node.n_linked
            self.nodes.append(node)
            if needs_wrapper:
                self._close()
        self.run, self.run_linked, self.run_hints, self.spans = [], 0, -1, [0]


def _classify_element(tag: str, attributes: str) -> tuple[str, int, bool]:
    """Return an element's style key, its hints, and whether its boilerplate status is ambiguous."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints, is_ambiguous = 0, False
    for attribute in ("class", "id", "role", "itemprop"):
        # Heading and section ids are often generated from the heading text.
        is_anchor = attribute == "id" and tag in ANCHOR_TAGS
        for name in MODIFIER_PATTERN.sub("", values.get(attribute, "")).split():
            words = {word.lower() for word in NAME_PART_PATTERN.findall(name)}
            name_hints = reduce(or_, (HINTS.get(word, 0) for word in words), 0)
            if name_hints >= NodeHint.FURNITURE or words & AMBIGUOUS_WORDS:
                all_known = not words - HINTS.keys() - AMBIGUOUS_WORDS - LAYOUT_WORDS
                has_strong_hint = name_hints >= NodeHint.FURNITURE
                is_boilerplate = (
                    (all_known and has_strong_hint)
                    if is_anchor
                    else (all_known or has_strong_hint)
                )
                name_hints = (
                    (name_hints | NodeHint.FURNITURE.value) if is_boilerplate else 0
                )
                is_ambiguous |= not is_boilerplate
            hints |= name_hints
    is_display_none = "display:none" in values.get("style", "").replace(" ", "").lower()
    is_decorative = values.get("aria-hidden") == "true" and tag != "span"
    if is_display_none or is_decorative or "hidden" in values:
        hints |= NodeHint.HIDDEN.value
    return (
        f"{tag}.{values.get('class', '')}",
        hints,
        is_ambiguous and hints < NodeHint.FURNITURE,
    )
