"""Compare permutation index results with brute-force search."""

import math

import numpy as np
import pytest

from loanlens.llm import queries
from loanlens.llm.permutations import InvertedFile, SearchPlan
from loanlens.llm.vector_search import IndexSettings, PermutationIndex
from loanlens.runtime import create_small_table
from tests.llm.support import with_clashing_columns
from tests.support import sample_dir, sample_table, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbors_df, vectors, k):
    """Validate ranks and scores, then return mean recall@k. IDs must be row indices of `vectors`."""
    recalls = []
    for query_id, rows in (
        neighbors_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        dot_products[query_id] = -np.inf
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.equals(
            rows.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        np.testing.assert_allclose(
            rows["score"], dot_products[rows["vec_id"]], rtol=1e-12
        )
        recalls.append(
            np.isin(rows["vec_id"], np.argsort(-dot_products, kind="stable")[:k]).mean()
        )
    assert len(recalls) == math.ceil(len(vectors) / 20)
    return np.mean(recalls)


def make_clustered_vectors(rng, n_rows):
    centroids = rng.normal(size=(40, 32))
    return centroids[rng.integers(40, size=n_rows)] + rng.normal(0, 0.3, (n_rows, 32))


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    indexed_perms, query_perms = (
        np.array([rng.permutation(12)[:5] for _ in range(n)]) for n in (30, 7)
    )

    def get_pivot_ranks(permutation):
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(12)])

    expected = [
        [np.abs(get_pivot_ranks(a) - get_pivot_ranks(b)).sum() for b in indexed_perms]
        for a in query_perms
    ]
    assert (
        InvertedFile(indexed_perms, np.ones(30), 12).footrules(query_perms).tolist()
        == expected
    )


def test_recall_on_sample_embeddings(spark):
    table = sample_table("sf0.1", "embeddings").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(queries.nearest_embeddings(spark, sample_dir("sf0.1")), vectors, 20)
        >= 0.95
    )


@pytest.mark.parametrize("shape", ["clusters", "lengths and copies"])
def test_recall_over_many_shards_and_blocks(spark, many_partitions, shape):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(rng, 6000)
    if shape != "clusters":
        vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.7, (6000, 1))
        vectors[::3] = vectors[1]
    df = create_small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    settings = IndexSettings(sample_rows=2000, shard_rows=500, block_bytes=150_000)
    neighbors_df = PermutationIndex.build(df, settings).search(
        df.where("vec_id % 20 = 0"), 10
    )
    assert recall(neighbors_df, vectors, 10) >= 0.93


def test_clustered_vectors_need_few_probes_and_rerank_candidates():
    sample = make_clustered_vectors(np.random.default_rng(2), 4000)
    pivots = sample[:512] / np.linalg.norm(sample[:512], axis=1, keepdims=True)
    plan = SearchPlan.calibrate(
        sample, pivots, depth=128, k=20, n_rows=10**6, recall=0.97
    )
    assert plan.n_probes < 0.1 * len(pivots) and plan.rank < 0.1 * len(sample)


def test_search_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (4, [5, 5]),
    ]
    rows += [
        (None, [9, 9]),
        (5, None),
        (6, []),
        (7, [0, -0.0]),
        (8, [1, None]),
        (9, [1, 1, 1]),
    ]
    rows += [(10, [1, math.nan]), (11, [1, -math.inf]), (12, [0, 0, 3])]
    df = with_clashing_columns(create_small_table(spark, rows, SCHEMA))
    neighbors_df = PermutationIndex.build(df).search(
        df.where("vec_id = 1 OR vec_id > 4"), k=20
    )
    expected_3d_matches = [(9, 1, 12, 3.0), (12, 1, 9, 3.0)]
    assert collect_sorted(neighbors_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        *expected_3d_matches,
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    empty_df, single_row_df = (
        create_small_table(spark, rows, SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert PermutationIndex.build(empty_df).search(single_row_df, 5).collect() == []
    index = PermutationIndex.build(single_row_df)
    assert (
        index.search(empty_df, 5).collect()
        == index.search(single_row_df, 5).collect()
        == []
    )
