"""Extract the main text of web pages with a graphical model over their DOM trees.

A node is positive if it contains any main text. Parent-child potentials propagate evidence: a plain
paragraph is dropped because it is inside a comment thread, and a one-word line is kept because its
siblings identify their parent as the article. The model is trained on pages with known main text.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from loanlens.functions.text import quoted
from loanlens.llm import dom, layouts, page_clues, tree_model
from loanlens.llm.dom import Kind, Node
from loanlens.llm.frames import pack_carry_columns, unpack_carry_columns
from loanlens.llm.tree_model import Forest, TreeModel
from loanlens.runtime import register_pickle_by_value

NODES_PER_BATCH = 50_000
MIN_MARGINAL = 0.15


def sample_pages(
    pages: DataFrame, max_pages: int, max_chars: int = 200_000
) -> DataFrame:
    """Return a deterministic training sample of up to `max_pages` pages, each within `max_chars`."""
    eligible = pages.filter(length("html") <= max_chars)
    return eligible.orderBy(xxhash64(*map(quoted, pages.columns))).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the `html` and main `text` of pages with unambiguous markup.

    These have exactly one article element, containing a title and only plain headings and paragraphs.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _extract_plain_article(dom.parse(html.as_py()))
                for html in batch["html"]
            ]
            yield batch.append_column("text", pa.array(texts, pa.string())).drop_null()

    return pages.select("html").mapInArrow(label_batches, "html string, text string")


def fit_default_extractor(
    pages: DataFrame, n_real: int = 200, n_synthetic: int = 1300
) -> TreeModel:
    """Train without manual labels, on up to `n_real` auto-labelled and `n_synthetic` generated pages."""
    auto_labelled = label_by_markup(
        sample_pages(pages.select("page_id", "html"), n_real)
    )
    labelled = auto_labelled.union(
        layouts.generate_synthetic_pages(pages.sparkSession, 0, n_synthetic)
    )
    return fit_extractor(labelled, max_pages=n_real + n_synthetic)


def fit_extractor(
    labelled: DataFrame, max_pages: int = 1500, max_nodes: int = 2000
) -> TreeModel:
    """Train on a sample of at most `max_pages` rows of `html` and its main `text`.

    Skips pages with more than `max_nodes` nodes, and pages whose main text does not align with
    whole text blocks. Raises ValueError if no pages remain.
    """
    sample = sample_pages(labelled.select("html", "text").dropna(), max_pages).toArrow()
    trees, labels = [], []
    for html, text in zip(sample["html"], sample["text"]):
        nodes = dom.parse(html.as_py())
        if len(nodes) <= max_nodes and (
            node_labels := _label_nodes(nodes, text.as_py())
        ):
            trees.append(nodes)
            labels += node_labels
    if not trees:
        raise ValueError("There is no labelled page to learn from")
    return TreeModel.fit(_build_forest(trees), np.array(labels), len(Kind))


def extract_main_text(
    pages: DataFrame, model: TreeModel, carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's `carry` columns, the main `text` of its `html`, and its length `n_chars`.

    A block is kept if its marginal probability exceeds both `MIN_MARGINAL` and half of the page's
    maximum, so tied blocks are kept or dropped together. Blocks are joined with spaces in document
    order, with character references decoded and whitespace collapsed. A null or empty page yields
    empty text. Pages are parsed in full, however long, deeply nested or malformed. Duplicate rows
    get the same result, and empty input returns no rows. Output columns replace carried columns of
    the same name. No shuffle is required.
    """

    @arrow_udf("string")
    def extract_text(batch: pa.Array) -> pa.Array:
        return pa.array(
            extract_batch_texts(model, (html.as_py() for html in batch)), pa.string()
        )

    extracted = pack_carry_columns(pages, carry, text=extract_text("html"))
    with_length = extracted.withColumn("n_chars", length("text").cast("long"))
    return unpack_carry_columns(with_length, "text", "n_chars")


def extract_batch_texts(model: TreeModel, pages: Iterable[str | None]) -> list[str]:
    """Extract the main text of each page in a batch."""
    texts = []
    for trees in _batch_trees(map(dom.parse, pages)):
        marginals = iter(model.marginals(_build_forest(trees))[0].tolist())
        for nodes in trees:
            blocks = [
                (marginal, node.text)
                for node, marginal in zip(nodes, marginals)
                if node.text
            ]
            threshold = max(max(blocks, default=(0,))[0] / 2, MIN_MARGINAL)
            texts.append(
                " ".join(text for marginal, text in blocks if marginal > threshold)
            )
    return texts


def _batch_trees(trees: Iterable[list[Node]]) -> Iterator[list[list[Node]]]:
    """Group trees into batches of about `NODES_PER_BATCH` nodes, to bound memory usage."""
    batch, n_nodes = [], 0
    for nodes in trees:
        batch.append(nodes)
        n_nodes += len(nodes)
        if n_nodes >= NODES_PER_BATCH:
            yield batch
            batch, n_nodes = [], 0
    if batch:
        yield batch


def _build_forest(trees: Sequence[list[Node]]) -> Forest:
    """Combine trees and their node features into a `Forest`. Each edge takes its parent's kind.

    A feature means different things for text and element nodes, and for pages with and without
    content markup, so each one is crossed with those four contexts.
    """
    sizes = [len(nodes) for nodes in trees]
    parents, depths, kinds = np.array(
        [(n.parent, n.depth, n.kind) for t in trees for n in t]
    ).T
    parents = np.where(
        parents < 0, -1, parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
    )
    indicators = b"".join(
        bytes(row) for nodes in trees for row in page_clues.extract_node_features(nodes)
    )
    indicators = np.frombuffer(indicators, bool).reshape(len(kinds), -1)
    contexts = 2 * (kinds == Kind.TEXT)[:, None] + indicators[:, :1]
    features = [
        np.eye(len(Kind), dtype=bool)[kinds],
        *(indicators & (contexts == k) for k in range(4)),
    ]
    return Forest(
        parents, depths, kinds[parents], np.hstack(features).astype(np.float32)
    )


def _label_nodes(nodes: list[Node], main_text: str) -> list[bool] | None:
    """Label the nodes that contain main text, or return None if no block sequence matches it.

    If several sequences match, as when a menu repeats the title, use the one that starts last.
    """
    target = "".join(f"{word} " for word in main_text.split())
    alignments: dict[int, tuple[int, ...]] = {0: ()}
    for idx, node in enumerate(nodes):
        for offset, matched in list(alignments.items()) if node.text else ():
            if target.startswith(f"{node.text} ", offset):
                candidate = (*matched, idx)
                end = offset + len(node.text) + 1
                if end not in alignments or candidate[0] > alignments[end][0]:
                    alignments[end] = candidate
    if len(target) not in alignments:
        return None
    labels = [False] * len(nodes)
    for idx in alignments[len(target)]:
        while idx >= 0 and not labels[idx]:
            labels[idx], idx = True, nodes[idx].parent
    return labels


def _extract_plain_article(nodes: list[Node]) -> str | None:
    article_indices = [
        idx for idx, node in enumerate(nodes) if node.style.startswith("article.")
    ]
    if len(article_indices) != 1:
        return None
    descendants = nodes[article_indices[0] + 1 : nodes[article_indices[0]].last + 1]
    blocks = [node for node in descendants if not node.text]
    is_plain = all(
        Kind.TITLE <= n.kind <= Kind.PARAGRAPH and n.style.endswith(".") and not n.hints
        for n in blocks
    )
    if not is_plain or not any(node.kind == Kind.TITLE for node in blocks):
        return None
    return " ".join(node.text for node in descendants if node.text)


register_pickle_by_value(
    __name__, dom.__name__, page_clues.__name__, tree_model.__name__
)
