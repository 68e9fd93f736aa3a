"""Pivot permutations and their inverted index for a bounded batch of vectors.

Nearby vectors rank a set of pivots in nearly the same order (Chávez et al., 2008). Each vector is
indexed under its nearest pivots along with each pivot's rank, so the Spearman footrule distance to
a query can be computed from the query's posting lists alone (Amato and Savino, 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Number of vectors scored at a time, chosen so that a query's posting lists fit in the CPU cache.
SEGMENT_ROWS = 2048
TRIAL_QUERIES = 512


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return all pivot indices for each vector, sorted by increasing angle."""
    return np.argsort(-(vectors @ pivots.T), axis=1).astype(np.int16)


class InvertedFile:
    """Segmented posting lists mapping each pivot to the vectors that rank it among their nearest.

    Each list covers a large fraction of the vectors, so it is stored densely as one byte per vector
    instead of as ids: `depth` minus the pivot's rank in the vector's permutation, or 0 if absent.
    """

    def __init__(
        self, permutations: np.ndarray, norms: np.ndarray, n_pivots: int
    ) -> None:
        self.depth = permutations.shape[1]
        self.norms = norms
        weights = np.arange(self.depth, 0, -1, dtype=np.uint8)
        self.asked = np.repeat(weights[:, None], SEGMENT_ROWS, axis=1)
        segments, columns = np.divmod(np.arange(len(norms))[:, None], SEGMENT_ROWS)
        self.lists = np.zeros((segments.max() + 1, n_pivots, SEGMENT_ROWS), np.uint8)
        self.lists[segments, permutations, columns] = weights

    def footrules(self, queries: np.ndarray) -> np.ndarray:
        """Compute each query's footrule distance to every vector from the query's posting lists.

        A pivot missing from a permutation is ranked just after its last entry. Disjoint
        permutations have distance depth * (depth + 1), and each shared pivot reduces that by twice
        the smaller of its two weights (depth - rank).
        """
        overlaps = np.empty((len(queries), len(self.lists), SEGMENT_ROWS), np.uint16)
        for pivots, query_sums in zip(queries, overlaps):
            for segment, segment_sums in zip(self.lists, query_sums):
                postings = segment.take(pivots, axis=0)
                np.minimum(postings, self.asked, out=postings).sum(
                    axis=0, dtype=np.uint16, out=segment_sums
                )
        overlaps = overlaps.reshape(len(queries), -1)[:, : len(self.norms)]
        return self.depth * (self.depth + 1) - 2 * overlaps

    def promises(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's score for each query: footrule similarity times the vector's norm.

        Permutations only capture direction. Scaling by the norm approximates inner product ranking.
        """
        for query in queries:
            [distances] = self.footrules(query[None, : self.depth])
            yield (1 - distances / (self.depth * (self.depth + 1))) * self.norms


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters: the number of pivot cells to probe and the rank cutoff for reranking.

    A query reranks the vectors that score at least as high as its `rank`-th best match in `sample`.
    """

    sample: InvertedFile
    n_probes: int
    rank: int

    @classmethod
    def calibrate(
        cls,
        sample: np.ndarray,
        pivots: np.ndarray,
        depth: int,
        k: int,
        n_rows: int,
        recall: float,
    ) -> Self:
        """Calibrate by brute-force search of the sample. Each cutoff may lose (1 - recall) / 2."""
        permutations = nearest_pivots(sample, pivots)
        index = InvertedFile(
            permutations[:, :depth], np.linalg.norm(sample, axis=1), len(pivots)
        )
        n_neighbors = max(math.ceil(k * len(sample) / n_rows), min(k, 4))
        if len(sample) <= 4 * n_neighbors:
            return cls(index, len(pivots), len(sample))
        query_ids = np.arange(len(sample))[-TRIAL_QUERIES:]
        ranks, probes = [], []
        for query_id, scores in zip(query_ids, index.promises(permutations[query_ids])):
            inner_products = sample @ sample[query_id]
            inner_products[query_id] = -np.inf
            neighbors = np.argsort(-inner_products)[:n_neighbors]
            ranks.append((scores >= scores[neighbors, None]).sum(axis=1))
            probes.append(
                np.argsort(permutations[query_id])[permutations[neighbors, 0]] + 1
            )
        quantile = (1 + recall) / 2
        return cls(
            index,
            *(int(np.quantile(x, quantile, method="higher")) for x in (probes, ranks))
        )

    def cutoffs(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum score required for reranking, for each query permutation."""
        if self.rank >= len(self.sample.norms):
            return np.zeros(len(queries))
        query_scores = self.sample.promises(queries)
        return np.array(
            [np.partition(scores, -self.rank)[-self.rank] for scores in query_scores]
        )
