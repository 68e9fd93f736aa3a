"""Tests for running totals, quantiles and folds when a group spans many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from loanlens.operators import ordering
from loanlens.plans.features import stratified_folds
from tests.support import sample_dir, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_continue_across_range_partitions(spark):
    rng = np.random.default_rng(1)
    keys = rng.choice(np.array(["hot", "cold", None]), 2000, p=[0.8, 0.1, 0.1])
    positions = rng.permutation(2000)
    counts = rng.integers(0, 9, 2000)
    pdf = pd.DataFrame({"key": keys, "place": positions, "n": counts})
    totals_df = ordering.running_totals(
        spark.createDataFrame(pdf), ["key"], ["place"], ["n"]
    )

    result = totals_df.toPandas().sort_values("place")
    by_key = result.groupby("key", dropna=False)["n"]
    assert len(result) == len(pdf)
    assert result["n_so_far"].equals(by_key.cumsum())
    assert result["n_total"].equals(by_key.transform("sum"))
    assert (
        totals_df.where("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("parts", [2, 4, 10])
def test_quantiles_are_exact(spark, parts):
    rng = np.random.default_rng(2)
    samples = {f"n={n}": rng.normal(size=n) for n in (1, 2, 3, 11, 1000)}
    samples["tied"] = np.concatenate([np.zeros(700), rng.integers(-3, 4, 301)])
    rows = [(key, float(value)) for key, values in samples.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("tied", None), ("empty", None)], ["key", "value"]
    )

    counts_df = ordering.value_counts(df, ["key"])
    actual = dict(collect_sorted(ordering.exact_quantiles(counts_df, ["key"], parts)))
    assert actual.keys() == samples.keys()
    for key, sample in samples.items():
        np.testing.assert_allclose(
            actual[key], np.quantile(sample, np.linspace(0, 1, parts + 1))
        )


def test_bucket_index_counts_edges_at_or_below_value(spark):
    rows = [
        (value / 2, list(range(size))) for size in range(12) for value in range(-1, 24)
    ]
    df = spark.createDataFrame(rows, "value double, edges array<int>")
    for row in ordering.with_bucket_index(
        df, "position", "value", "edges", 11
    ).collect():
        assert row.position == sum(edge <= row.value for edge in row.edges)


def test_stratified_folds_are_balanced_and_shuffled(spark):
    folds = (
        stratified_folds(spark, sample_dir("sf0.01")).toPandas().sort_values("loan_id")
    )
    assert folds["loan_id"].is_unique
    for _, fold_no in folds.groupby("target")["fold_no"]:
        sizes = fold_no.value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
        assert (fold_no.diff() % 5).value_counts(normalize=True).between(0.1, 0.3).all()
