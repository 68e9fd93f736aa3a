"""Test that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import evaluation, monitoring, profiles
from loanlens.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.support import roc_auc, sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    """Provide the edge-case data and the largest sample, since sketches are exact on small data."""
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_labelled_scores(data_dir):
    return (
        read(data_dir, "score_history")
        .drop_duplicates()
        .dropna(subset=["score", "target"])
    )


def period_start(timestamps, frequency):
    return timestamps.dt.tz_localize(None).dt.to_period(frequency).dt.start_time.dt.date


def assert_near_rank(estimate, values, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_branch_quartiles(spark, data_dir):
    applications = read(data_dir, "applications").drop_duplicates("application_id")
    groups = (
        applications.melt("branch_id", NUMERIC_COLUMNS)
        .dropna()
        .groupby(["branch_id", "variable"])["value"]
    )
    values_by_group = {key: values.to_numpy() for key, values in groups}
    rows = profiles.branch_quartiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_group)
    for row in rows:
        values = values_by_group[row[:2]]
        assert row.n_present == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, values, quantile, 0.01)


def test_weekly_cardinality(spark, data_dir):
    applications = read(data_dir, "applications").drop_duplicates("application_id")
    weeks = period_start(applications["received_at"], "W")
    rows = profiles.weekly_cardinality_approx(spark, data_dir).toPandas()
    assert len(rows) == weeks.nunique() * (len(CATEGORICAL_COLUMNS) + 1)
    for name, estimates in rows.sort_values("week_start").groupby("column_name"):
        is_new = (
            applications[name].loc[weeks.sort_values().index].drop_duplicates().notna()
        )
        distinct_to_date = (
            is_new.reindex(applications.index, fill_value=False)
            .groupby(weeks)
            .sum()
            .cumsum()
        )
        distinct_in_week = applications[name].groupby(weeks).nunique()
        exact_counts = {
            "distinct_in_week": distinct_in_week,
            "distinct_to_date": distinct_to_date,
        }
        assert (
            estimates["n_present"].tolist()
            == applications[name].groupby(weeks).count().tolist()
        )
        for metric, counts in exact_counts.items():
            np.testing.assert_allclose(estimates[metric], counts, rtol=0.05)


def test_roc_auc(spark, data_dir):
    labelled_scores = read_labelled_scores(data_dir)
    groups = dict(
        iter(
            labelled_scores.groupby(
                ["model_name", period_start(labelled_scores["scored_at"], "Q")]
            )
        )
    )
    rows = evaluation.roc_auc_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        target = groups[row[:2]]["target"]
        score = groups[row[:2]]["score"]
        assert (row.n_defaults, row.n_repaid) == (
            (target == 1).sum(),
            (target == 0).sum(),
        )
        has_both_classes = target.nunique() == 2
        expected = (
            pytest.approx(roc_auc(target, score), abs=0.0012)
            if has_both_classes
            else None
        )
        assert row.roc_auc == expected


def test_precision_recall(spark, data_dir):
    labelled_scores = read_labelled_scores(data_dir)
    curves = evaluation.precision_recall_approx(spark, data_dir).toPandas()
    assert set(curves["model_name"]) == set(
        labelled_scores.query("target == 1")["model_name"]
    )
    for name, curve in curves.sort_values("recall_pct").groupby("model_name"):
        model_scores = labelled_scores[labelled_scores["model_name"] == name]
        positive_scores = model_scores.query("target == 1")["score"]
        assert curve["recall_pct"].tolist() == list(range(1, 101))
        assert curve["threshold"].is_monotonic_decreasing
        assert curve["threshold"].isin(positive_scores).all()
        for point in curve.itertuples():
            assert_near_rank(
                -point.threshold, -positive_scores, point.recall_pct / 100, 0.005
            )
            flagged_labels = model_scores["target"][
                model_scores["score"] >= point.threshold
            ]
            assert point.precision == pytest.approx(flagged_labels.mean())
            assert point.recall == pytest.approx(
                flagged_labels.sum() / len(positive_scores)
            )


def test_feature_drift(spark, data_dir):
    loans = read(data_dir, "loan_book")
    applications = read(data_dir, "applications")
    rows = monitoring.feature_drift_approx(spark, data_dir).collect()
    populated_columns = [
        name
        for name in NUMERIC_COLUMNS
        if loans[name].count() and applications[name].count()
    ]
    assert sorted(row.feature for row in rows) == sorted(populated_columns)
    for row in rows:
        baseline, current = (
            loans[row.feature].dropna(),
            applications[row.feature].dropna(),
        )
        assert (row.n_baseline, row.n_current) == (len(baseline), len(current))
        assert row.deciles == sorted(row.deciles) and set(row.deciles) <= set(baseline)
        assert row.deciles[::10] == [baseline.min(), baseline.max()]
        for k, decile in enumerate(row.deciles):
            assert_near_rank(decile, baseline, k / 10, 0.002)

        bin_edges = np.unique(row.deciles)
        baseline_freq, current_freq = (
            np.histogram(values, bin_edges)[0] / len(values) + 1e-4
            for values in (baseline, current)
        )
        baseline_freq = baseline_freq / baseline_freq.sum()
        current_freq = current_freq / current_freq.sum()
        assert row.psi == pytest.approx(
            np.sum(
                (current_freq - baseline_freq) * np.log(current_freq / baseline_freq)
            )
        )
