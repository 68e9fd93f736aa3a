"""Tests comparing tree attributions with brute-force Shapley values."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from loanlens.models.scorecard import load_scorecard
from loanlens.plans import scoring, sql
from loanlens.sources.tables import read_deduplicated, read_table
from tests.odd_tables import TREES
from tests.support import sample_dir


def traverse_tree(tree, term_values, path=""):
    """Return the leaf value for each row of a pandas DataFrame of term values."""
    if isinstance(tree[path], float):
        return np.full(len(term_values), tree[path])
    term, threshold = tree[path]
    left, right = (traverse_tree(tree, term_values, path + branch) for branch in "LR")
    return np.where(term_values[term] <= threshold, left, right)


def shapley_by_permutations(row, background, trees=TREES):
    """Return each term's mean marginal contribution over all permutations, and the base value."""
    cache = {}

    def evaluate(terms):
        if (coalition := frozenset(terms)) not in cache:
            samples = background.assign(**{term: row[term] for term in coalition})
            cache[coalition] = sum(
                traverse_tree(tree, samples) for tree in trees
            ).mean()
        return cache[coalition]

    contributions = [
        {
            term: evaluate(order[: i + 1]) - evaluate(order[:i])
            for i, term in enumerate(order)
        }
        for order in permutations(background.columns)
    ]
    return pd.DataFrame(contributions).mean(), evaluate([])


def test_tree_attributions_are_exact_shapley_values(spark, odd_dir, many_partitions):
    model = load_scorecard(spark, odd_dir)
    rows = model.with_term_values(
        read_deduplicated(spark, odd_dir, "applications")
    ).collect()
    splits = [
        node for tree in TREES for node in tree.values() if isinstance(node, tuple)
    ]
    split_terms = sorted({term for term, _ in splits})
    inputs = {row.application_id: row.inputs for row in rows}
    term_values = pd.DataFrame.from_dict(inputs, "index", columns=model.names)[
        split_terms
    ]

    result = scoring.tree_attributions(spark, odd_dir).toPandas()
    actual = result.pivot(index="application_id", columns="term", values="attribution")
    assert actual.shape == term_values.shape
    for application_id, row in term_values.iterrows():
        expected, base_value = shapley_by_permutations(row, term_values)
        np.testing.assert_allclose(
            actual.loc[application_id], expected[split_terms], atol=1e-9
        )
        np.testing.assert_allclose(result["base_value"], base_value)


def test_attributions_sum_to_log_odds(spark):
    data_dir = sample_dir("sf0.01")
    result = scoring.tree_attributions(spark, data_dir).toArrow().to_pandas()
    scores = scoring.stored_model_probabilities(spark, data_dir).toPandas()
    probability = scores.sort_values("application_id")["tree_probability"]
    log_odds = (
        result.groupby("application_id")["attribution"].sum() + result["base_value"][0]
    )
    np.testing.assert_allclose(
        log_odds, np.log(probability / (1 - probability)), atol=1e-7
    )
