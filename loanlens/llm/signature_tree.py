"""Signature trees and dual-tree traversal over a bounded batch of sets.

A node's signature is the bitwise OR of the shingle bitmaps in its subtree, plus the range of their
set sizes. The AND of two signatures bounds the intersection size of any pair of sets from those
subtrees, so most node pairs can be pruned. Each shingle that occurs more than once in the batch has
its own bit, which makes the bound exact at the leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np


@dataclass(slots=True)
class Node:
    """A subtree. `label` identifies one of its sets; `united` means all are in the same cluster."""

    bitmap: int
    least_size: int
    most_size: int
    most_bits: int
    label: int
    n_sets: int = 1
    children: tuple[Self, ...] = ()
    united: bool = True


def build_leaves(
    labels: Sequence[int],
    sizes: Sequence[int],
    shingles: np.ndarray,
    lengths: np.ndarray,
) -> list[Node]:
    """Build one leaf per set. `shingles` concatenates each set's potentially shared shingles."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    # Frequent shingles get the high bits, so sorting by bitmap groups similar sets together.
    bit_idx = np.argsort(np.argsort(counts, kind="stable")) - np.count_nonzero(
        counts == 1
    )
    n_bits = np.count_nonzero(counts > 1)
    leaves = []
    for label, size, bits in zip(
        labels, sizes, np.split(bit_idx[codes], np.cumsum(lengths)[:-1])
    ):
        flags = np.zeros(n_bits, bool)
        flags[bits[bits >= 0]] = True
        bitmap = int.from_bytes(
            np.packbits(flags, bitorder="little").tobytes(), "little"
        )
        leaves.append(Node(bitmap, size, size, bitmap.bit_count(), label))
    return leaves


class SimilarityLinker:
    """Clusters sets whose Jaccard similarity meets a threshold, using union-find on labels."""

    def __init__(self, threshold: Fraction) -> None:
        self.over, self.under = threshold.as_integer_ratio()
        self.parents: dict[int, int] = {}
        self.n_compared = 0

    def class_of(self, label: int) -> int:
        """Find the root (smallest label) of this label's cluster, with path compression."""
        root = label
        while root in self.parents:
            root = self.parents[root]
        while label != root:
            self.parents[label], label = root, self.parents[label]
        return root

    def build(self, leaves: Sequence[Node]) -> Node:
        """Build a tree bottom-up, pairing leaves of similar size and content. Return the root."""
        level = sorted(
            leaves, key=lambda leaf: (leaf.most_size.bit_length(), leaf.bitmap)
        )
        while len(level) > 1:
            unpaired = level[-1:] if len(level) % 2 else []
            level = [
                self._parent(*pair) for pair in zip(level[::2], level[1::2])
            ] + unpaired
        return level[0]

    def traverse(self, a: Node, b: Node) -> None:
        """Link all similar pairs of sets across subtrees `a` and `b`, which may be the same node.

        Subtrees already in the same cluster are skipped, so a large group of near-duplicates costs
        about one comparison per set.
        """
        if self._same_class(a, b):
            return
        if a is b:
            left, right = a.children
            for pair in ((left, left), (right, right), (left, right)):
                self.traverse(*pair)
        elif not self._may_be_similar(a, b):
            return
        elif a.children or b.children:
            if a.n_sets < b.n_sets:
                a, b = b, a
            for child in a.children:
                self.traverse(child, b)
        else:
            min_root, max_root = sorted(
                (self.class_of(a.label), self.class_of(b.label))
            )
            self.parents[max_root] = min_root
            return
        a.united = a.united or self._same_class(*a.children)

    def _may_be_similar(self, a: Node, b: Node) -> bool:
        self.n_compared += 1
        if self.under * min(a.most_size, b.most_size) < self.over * max(
            a.least_size, b.least_size
        ):
            return False
        max_overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_bits, b.most_bits)
        return self.under * max_overlap >= self.over * (
            a.least_size + b.least_size - max_overlap
        )

    def _same_class(self, a: Node, b: Node) -> bool:
        both_merged = a.united and b.united
        return both_merged and self.class_of(a.label) == self.class_of(b.label)

    def _parent(self, left: Node, right: Node) -> Node:
        return Node(
            bitmap=left.bitmap | right.bitmap,
            least_size=min(left.least_size, right.least_size),
            most_size=max(left.most_size, right.most_size),
            most_bits=max(left.most_bits, right.most_bits),
            label=left.label,
            n_sets=left.n_sets + right.n_sets,
            children=(left, right),
            united=self._same_class(left, right),
        )
