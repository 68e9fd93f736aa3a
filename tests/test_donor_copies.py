"""Tests for duplicate handling in large imputation donor tables."""

import pytest

from loanlens.operators import imputation
from loanlens.operators.imputation import NeighbourImputer
from tests.support import recorded_actions


@pytest.mark.parametrize(("n_copies", "n_donors"), [(20, 1000), (600, 405)])
def test_large_table_is_pruned_only_with_many_duplicates(
    spark, monkeypatch, n_copies, n_donors
):
    monkeypatch.setattr(imputation, "TASK_DONORS", 100, raising=False)
    df = spark.range(1000).selectExpr(
        "id", f"IF(id < {n_copies}, 0, id) AS x", "2 * x AS y"
    )
    imputer = NeighbourImputer.fit(df, "id", ["x", "y"])
    assert imputer.donors.n_rows == n_donors
    recipient_df = spark.range(1).selectExpr("id", "0 AS x", "double(NULL) AS y")
    assert imputer.explain(recipient_df, "id").first().donor_ids == [0, 1, 2, 3, 4]


def test_large_table_without_duplicates_is_counted_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(imputation, "TASK_DONORS", 100)
    df = spark.range(1000).selectExpr("id", "id AS x", "nullif(id % 4, 0) AS y")
    with recorded_actions(spark) as actions:
        donors = NeighbourImputer.fit(df, "id", ["x", "y"]).donors
    assert (donors.n_rows, donors.n_present) == (1000, [1000, 750])
    assert [action.name for action in actions] == ["collect", "checkpoint", "collect"]
