"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import jaccard, queries, signature_tree
from loanlens.llm.components import connected_components
from loanlens.llm.jaccard import Similarity
from loanlens.runtime import create_small_table
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir, sample_table, collect_sorted


def shingle_set(text, width):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[k : k + width])
        for k in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def reference_components(sets, threshold):
    """Map each label to the smallest label in its connected component, given (label, set) pairs."""
    components = {label: {label} for label, _ in sets}
    for (left_label, left_set), (right_label, right_set) in combinations(sets, 2):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = components[left_label] | components[right_label]
            components |= dict.fromkeys(merged, merged)
    return {label: min(members) for label, members in components.items()}


def brute_force_clusters(rows, similarity):
    sets = [(row[0], shingle_set(row[1], similarity.width)) for row in rows]
    components = reference_components(
        [pair for pair in sets if pair[0] is not None], similarity.threshold
    )
    return Counter(
        (doc_id, len(shingles), components.get(doc_id)) for doc_id, shingles in sets
    )


def apply_random_edits(rng, text, n_edits):
    tokens = words(text)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 2)] = rng.sample(
            "abc", rng.randint(0, 2)
        )
    return " ".join(tokens)


def link_all(sets, threshold):
    linker = signature_tree.SimilarityLinker(threshold)
    sizes = [len(doc_shingles) for doc_shingles in sets]
    shingles = np.array([shingle for doc_shingles in sets for shingle in doc_shingles])
    tree = linker.build(
        signature_tree.build_leaves(range(len(sets)), sizes, shingles, np.array(sizes))
    )
    linker.traverse(tree, tree)
    return linker


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_traversal_finds_all_components(sets, threshold):
    linker = link_all(sets, threshold)
    expected = reference_components(list(enumerate(sets)), threshold)
    assert {label: linker.class_of(label) for label in expected} == expected


def test_traversal_prunes_most_pairs():
    sets = [
        set(range(100 * (n % 200), 100 * (n % 200) + 50)) | {-n - 1}
        for n in range(1000)
    ]
    linker = link_all(sets, Fraction(4, 5))
    assert [linker.class_of(n) for n in range(1000)] == [n % 200 for n in range(1000)]
    assert linker.n_compared < 10 * len(sets)


@pytest.mark.parametrize(
    ("similarity", "chunk_shingles"),
    [(Similarity(4, 0.85), 5000), (Similarity(2, 0.6), jaccard.CHUNK_SHINGLES)],
)
def test_clusters_match_brute_force(spark, many_partitions, similarity, chunk_shingles):
    rng = random.Random(1)
    texts = [
        apply_random_edits(rng, prose(n % 2, 90), rng.randint(0, 5)) for n in range(300)
    ]
    texts += [
        f"{prose(7, 60)} {prose(100 + n, rng.randint(1, 12))}" for n in range(100)
    ]
    texts += [" ".join(words(prose(8, 400))[3 * n : 3 * n + 70]) for n in range(60)]
    texts += [
        apply_random_edits(rng, prose(200 + n // 2, 12 + n), 1) for n in range(60)
    ]
    rows = list(zip(rng.sample(range(5000), len(texts)), texts))
    clusters = jaccard.cluster_near_duplicates(
        make_documents(spark, rows), similarity, chunk_shingles
    )
    assert Counter(collect_sorted(clusters)) == brute_force_clusters(rows, similarity)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    distinct_words = [f"w{number}" for number in range(23)]
    rows = edge_case_rows() + [
        (1, " ".join(distinct_words)),
        (2, " ".join(distinct_words[:20]).upper()),
        (3, " ".join(distinct_words[4:])),
        (4, "ONE"),
        (5, "école école \U0001f3e0\U0001f3e0 é"),
        (6, ""),
        (7, prose(1, 70)),
        (8, prose(5, 65)),
        (9, prose(6, 120_000) + " and more"),
    ]
    similarity = Similarity(4, 0.85)
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = collect_sorted(jaccard.cluster_near_duplicates(docs, similarity))
    assert Counter(actual) == brute_force_clusters(rows, similarity)
    assert {
        (2, 17, 1),
        (3, 16, 3),
        (9003, 1, 4),
        (9006, 1, 9006),
        (9001, 0, 9001),
    } <= set(actual)


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = prose(1, 200)
    expected = [(1, text), (4, prose(2, 200)), (5, None), (6, None), (None, text)]
    docs = make_documents(
        spark, [*expected, *expected[:2], (2, text), (3, f"{text} and more")]
    )
    deduplicated = jaccard.drop_near_duplicates(with_clashing_columns(docs))
    assert deduplicated.columns == with_clashing_columns(docs).columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_sample_corpus_matches_brute_force(spark):
    table = sample_table("sf0.001", "documents")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    clusters = queries.near_duplicate_classes(spark, sample_dir("sf0.001"))
    assert Counter(collect_sorted(clusters)) == brute_force_clusters(
        rows, Similarity(4, 0.85)
    )


def test_connected_components_of_chain_and_star_centered_on_max_node(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((n, 999) for n in range(100, 200)), (500, 500)]
    components = connected_components(
        create_small_table(spark, edges, "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]
    assert collect_sorted(components) == expected


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(make_documents(spark, [])).collect() == []
