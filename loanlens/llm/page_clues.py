"""Extract boolean features from a page's DOM nodes.

Many features locate a node relative to the page's title and its body, the element that directly
contains the most prose shortly after the title. Both are detected heuristically, and the model
learns how much to rely on them.
"""

import math
from collections import Counter
from collections.abc import Iterable
from operator import attrgetter

from loanlens.llm.dom import NodeHint, Kind, Node


class PageLayout:
    """The structure of a page, inferred from its markup and element names."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        titles = [
            i
            for i, node in enumerate(nodes)
            if node.kind == Kind.TITLE and node.n_chars
        ]
        articles = [i for i, node in enumerate(nodes) if node.kind == Kind.ARTICLE]
        # Some sites wrap the whole page in a form, or in an element named after the sidebar.
        self.over_start = self.ancestors(titles or articles[:1])
        wrappers = {
            i
            for i in self.over_start
            if nodes[i].kind != Kind.MARGIN and 2 * nodes[i].n_chars > nodes[0].n_chars
        }
        self.is_furniture = [
            (node.hints >= NodeHint.FURNITURE or node.kind >= Kind.MARGIN)
            and i not in wrappers
            for i, node in enumerate(nodes)
        ]
        self.is_content = [
            n.kind == Kind.ARTICLE or n.hints == NodeHint.CONTENT for n in nodes
        ]
        self.in_article = self.below(node.kind == Kind.ARTICLE for node in nodes)
        self.in_content = self.below(self.is_content)
        article_ancestors = self.ancestors(articles)
        self.is_masthead = [
            (node.hints == NodeHint.HEADER or node.kind == Kind.HEADER)
            and not (self.in_content[i] or i in article_ancestors)
            for i, node in enumerate(nodes)
        ]
        self.trust = self._trust()
        title_candidates = [i for i in titles if self.trust[i] >= 1]
        self.title = max(title_candidates, key=self._promise_as_title, default=-1)
        self.body = self._find_body()

    def ancestors(self, indices: Iterable[int]) -> set[int]:
        """Return the indices of the given nodes and all their ancestors."""
        visited: set[int] = set()
        for index in indices:
            while index >= 0 and index not in visited:
                visited.add(index)
                index = self.nodes[index].parent
        return visited

    def below(self, flags: Iterable[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        inherited = list(flags)
        for i in range(1, len(inherited)):
            inherited[i] = inherited[i] or inherited[self.nodes[i].parent]
        return inherited

    def _trust(self) -> list[float]:
        weights = [1.0] * len(self.nodes)
        for i, node in enumerate(self.nodes[1:], 1):
            factor = (
                0.02 if self.is_furniture[i] else 0.1 if self.is_masthead[i] else 1.0
            )
            weights[i] = weights[node.parent] * factor
        return [
            w * (1 + 3 * a + c)
            for w, a, c in zip(weights, self.in_article, self.in_content)
        ]

    def _promise_as_title(self, index: int) -> tuple:
        return self.trust[index], self.nodes[index].n_linked == 0

    def _find_body(self) -> int:
        nodes, title = self.nodes, self.title
        text_scores: Counter[int] = Counter()
        for node in filter(attrgetter("text"), nodes):
            index = node.parent
            weighted_length = (node.n_chars - node.n_linked) * self.trust[index] ** 2
            if not Kind.TITLE <= nodes[index].kind <= Kind.PARAGRAPH:
                text_scores[index] += weighted_length / 2
                weighted_length /= 3
            index = max(nodes[index].parent, 0)
            text_scores[index] += weighted_length
            # Some sites nest each paragraph in its own wrapper elements.
            while (
                index
                and nodes[index].n_chars == node.n_chars
                and self.trust[index] >= 1
            ):
                index = nodes[index].parent
                text_scores[index] += 0.7 * weighted_length

        title_ancestors = self.ancestors([title])
        article = max(
            (i for i in title_ancestors if nodes[i].kind == Kind.ARTICLE), default=0
        )

        def score_candidate(i: int) -> float:
            if title < 0 or nodes[title].n_linked:
                return math.sqrt(text_scores[i])
            if nodes[i].last < title or not article <= i <= nodes[article].last:
                return math.sqrt(text_scores[i]) / 10
            gap = max(nodes[i].offset - nodes[title].offset - nodes[title].n_chars, 0)
            return math.sqrt(text_scores[i]) / (1 + gap / 150)

        return max(text_scores, key=score_candidate, default=0)


def extract_node_features(nodes: list[Node]) -> list[tuple[bool, ...]]:
    """Return each node's features, excluding its kind.

    The first feature indicates whether the page explicitly marks up its main content.
    """
    layout = PageLayout(nodes)
    title, body = layout.title, layout.body
    title_ancestors = layout.ancestors([title])
    body_ancestors = layout.ancestors([body])
    container = max(title_ancestors & body_ancestors, default=body)
    article = max(
        (i for i in body_ancestors if nodes[i].kind == Kind.ARTICLE), default=0
    )
    content_root = max(
        (i for i in body_ancestors if layout.is_content[i]), default=body
    )

    # An element with no closing tag contains the rest of the page, regardless of its intended role.
    unclosed = body_ancestors & layout.over_start - {body}
    is_boilerplate = [
        (layout.is_furniture[i] and i not in unclosed) or layout.is_masthead[i]
        for i in range(len(nodes))
    ]
    in_boilerplate = layout.below(is_boilerplate)
    all_boilerplate = all(
        flag
        for flag, node in zip(in_boilerplate, nodes)
        if len(node.text) > node.n_linked
    )
    in_masthead = layout.below(layout.is_masthead)
    in_margin = layout.below(node.kind == Kind.MARGIN for node in nodes)
    body_signature = nodes[body].depth, nodes[body].style
    in_body_like = layout.below(
        (node.depth, node.style) == body_signature for node in nodes
    )
    chars_by_style: Counter[str] = Counter()
    for node in nodes[body + 1 : nodes[body].last + 1]:
        chars_by_style[node.style] += (node.n_chars - node.n_linked) * (
            node.parent == body
        )
    main_style = max(chars_by_style, key=chars_by_style.get, default=None)
    in_main_style = layout.below(
        node.parent == body and node.style == main_style for node in nodes
    )
    in_inset = layout.below(
        i > body and node.kind == Kind.BOX and not in_main_style[i]
        for i, node in enumerate(nodes)
    )
    in_suspect_box = layout.below(
        node.is_doubtful and node.kind == Kind.BOX for node in nodes
    )
    in_outline = _in_article_outline(
        nodes, is_boilerplate, title_ancestors | body_ancestors
    )
    n_children = Counter(node.parent for node in nodes if node.n_chars)

    features = []
    for i, node in enumerate(nodes):
        is_candidate = not in_boilerplate[i]
        in_body = is_candidate and body <= i <= nodes[body].last
        in_container = is_candidate and container <= i <= nodes[container].last
        features.append(
            (
                layout.in_content[body],
                layout.is_content[i],
                layout.is_furniture[i],
                is_boilerplate[i],
                in_boilerplate[i],
                all_boilerplate,
                in_masthead[i],
                in_margin[i],
                0 < article <= i <= nodes[article].last and is_candidate,
                i > nodes[article].last,
                layout.in_content[i] and is_candidate,
                not layout.in_content[i],
                i in title_ancestors or node.parent == title,
                i in body_ancestors,
                i in body_ancestors and layout.trust[body] >= 1 and body > 0,
                in_body,
                in_body and not in_inset[i],
                in_main_style[i] and is_candidate,
                in_container,
                in_container and container > 0,
                content_root <= i <= nodes[content_root].last and is_candidate,
                in_body_like[i] and in_container,
                in_body_like[i]
                and body_signature[1] not in ("div.", "td.")
                and is_candidate,
                node.last < title,
                title < i < body and i not in body_ancestors,
                i < body
                and is_candidate
                and 0 <= nodes[body].offset - node.offset < 120,
                i > nodes[body].last,
                4 * node.n_linked > node.n_chars,
                2 * node.n_linked > node.n_chars,
                10 * node.n_linked > 9 * node.n_chars and not in_main_style[i],
                n_children[node.parent] == 1,
                n_children[i] == 1,
                n_children[i] > 3,
                node.n_chars == 0,
                node.n_chars < 25,
                node.n_chars < 80,
                node.n_chars < 250,
                node.has_input and i not in body_ancestors,
                "©" in node.text and not in_main_style[i],
                in_suspect_box[i] and not in_outline[i],
                in_outline[i] and 2 * node.n_linked <= node.n_chars,
            )
        )
    return features


def _in_article_outline(
    nodes: list[Node], is_boilerplate: list[bool], ancestors: set[int]
) -> list[bool]:
    """Return whether each node is in the main article with only section containers in between."""
    in_outline = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        inherits = node.kind not in (Kind.BOX, Kind.ARTICLE) or node.style.startswith(
            "section."
        )
        is_start = i in ancestors and (
            node.style.startswith("article.") or in_outline[node.parent]
        )
        in_outline[i] = not is_boilerplate[i] and (
            is_start or inherits and in_outline[node.parent]
        )
    return in_outline
