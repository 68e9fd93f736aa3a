"""Tests comparing the k-nearest-neighbour join with a brute-force search."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens import runtime
from loanlens.operators import kdtree, neighbours
from loanlens.operators.cleaning import nan_to_null
from loanlens.operators.imputation import NeighbourImputer
from loanlens.plans.features import DONOR_TOLERANCE, knn_impute_applications_approx
from loanlens.schema import NUMERIC_COLUMNS
from tests.support import sample_dir, sample_table, collect_sorted


def ranked_candidates(query, column_index, points):
    """Return indices and distances of a column's eligible donors, sorted by distance then index."""
    squared_diffs = (points - query) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    eligible = np.flatnonzero((n_shared > 0) & ~np.isnan(points[:, column_index]))
    distances = (
        np.nancumsum(squared_diffs[eligible], axis=1)[:, -1] / n_shared[eligible]
    )
    order = np.argsort(distances, kind="stable")
    return eligible[order], distances[order]


def make_points(rng, n_rows, missing_rate):
    """Generate points with mixed scales, ties, duplicates, a large offset and a sparse column."""
    points = np.column_stack(
        [
            np.round(rng.lognormal(10, 1, n_rows), -3),
            rng.exponential(3000, n_rows),
            rng.integers(18, 24, n_rows),
            1e9 + rng.integers(0, 3, n_rows),
            np.where(rng.random(n_rows) < 0.9, np.nan, rng.random(n_rows)),
        ]
    )
    points[rng.random(n_rows) < 0.3] = points[0]
    return np.where(rng.random(points.shape) < missing_rate, np.nan, points)


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_points=st.integers(1, 3000),
    gap_rate=st.sampled_from([0, 0.05, 0.6]),
    k=st.integers(1, 6),
)
def test_kdtree_search_matches_brute_force(seed, n_points, gap_rate, k):
    rng = np.random.default_rng(seed)
    points = make_points(rng, n_points, gap_rate)
    queries = make_points(rng, 25, 0.3)
    queries[0] *= 100
    rows, columns = np.nonzero(np.isnan(queries))
    matches = kdtree.nearest(
        queries[rows], columns, points, k, np.full(len(rows), np.inf)
    )
    for query_index, (row, column) in enumerate(zip(rows, columns)):
        expected = ranked_candidates(queries[row], column, points)[0][:k]
        assert matches.point[matches.query == query_index].tolist() == expected.tolist()


def test_queries_visiting_every_leaf_run_in_bounded_batches(monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20_000, 3)) * [1000, 1, 1]
    queries = rng.normal(size=(300, 3)) * [1000, 1, np.nan] + [0, 1e5, 0]
    input_sizes, original_groups = [], kdtree.groups

    def spy_groups(labels):
        input_sizes.append(len(labels))
        return original_groups(labels)

    monkeypatch.setattr(kdtree, "groups", spy_groups)
    monkeypatch.setattr(kdtree, "BLOCK_PAIRS", 2000)
    monkeypatch.setattr(kdtree, "HELD_VISITS", 2000, raising=False)
    matches = kdtree.nearest(queries, np.full(300, 2), points, 5, np.full(300, np.inf))
    expected = [ranked_candidates(query, 2, points)[0][:5] for query in queries]
    assert matches.point.tolist() == np.concatenate(expected).tolist()
    batch_sizes = [size for size in input_sizes if size != len(points)]
    assert sum(batch_sizes) > 30_000 and max(batch_sizes) < 4000


def test_only_potential_duplicate_donors_are_sorted(monkeypatch):
    points = np.random.default_rng(3).integers(0, 10**6, (5000, 3)).astype(float)
    points[100:150, :2] = 7
    input_sizes = []
    original_as_bytes = kdtree._as_bytes

    def spy_as_bytes(rows):
        input_sizes.append(len(rows))
        return original_as_bytes(rows)

    monkeypatch.setattr(kdtree, "_as_bytes", spy_as_bytes)
    retained_indices = kdtree._limit_duplicate_points(
        points, np.array([True, True, False]), 5
    )
    assert (
        retained_indices.tolist() == [*range(105), *range(150, 5000)]
        and sum(input_sizes) < 100
    )


def test_prunes_donors_that_differ_only_in_missing_column(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(30_000, 3)) * [1000, 10, 1]
    points[::3, 1:] = 0.0
    queries = rng.normal(size=(900, 3)) * [1000, 0.01, 0.01]
    missing_columns = np.repeat([0, 2], 450)
    queries[np.arange(900), missing_columns] = np.nan

    comparison_counts = []
    original_distances = kdtree.distances

    def spy_distances(first, second):
        comparison_counts.append(len(first))
        return original_distances(first, second)

    monkeypatch.setattr(kdtree, "distances", spy_distances)
    matches = kdtree.nearest(queries, missing_columns, points, 5, np.full(900, np.inf))
    expected = [
        ranked_candidates(*args, points)[0][:5]
        for args in zip(queries, missing_columns)
    ]
    assert matches.point.tolist() == np.concatenate(expected).tolist()
    assert sum(comparison_counts) < 20 * len(queries)


@pytest.mark.parametrize("tolerance", [1.0, 2.0])
def test_knn_join_is_correct_with_many_cells_shards_and_salts(
    spark, monkeypatch, tolerance
):
    limits = {
        "MIN_CELL_DONORS": 50,
        "TASK_DONORS": 150,
        "MIN_TASK_RECIPIENTS": 200,
        "TASK_RECIPIENTS": 600,
        "DONOR_SAMPLE_VALUES": 400,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    layouts, original_lay_out = [], neighbours.lay_out

    def spy_lay_out(*args):
        layouts.append(original_lay_out(*args))
        return layouts[-1]

    monkeypatch.setattr(neighbours, "lay_out", spy_lay_out)

    points = make_points(np.random.default_rng(3), 1500, 0.15)
    pdf = pd.DataFrame(points, columns=list("abcde")).reset_index()
    df = nan_to_null(spark.createDataFrame(pdf))
    imputer = NeighbourImputer.fit(df, "index", list("abcde"))
    imputations = imputer.explain(df, "index", tolerance).collect()

    assert layouts[0].shards.max() > 1 and layouts[0].salts.max() > 1
    assert len(layouts[0].atlas.grids) > 1
    assert len(imputations) == np.isnan(points).sum()
    for row, feature, donor_ids, imputed in imputations:
        column_index = "abcde".index(feature)
        ranked, distances = ranked_candidates(points[row], column_index, points)
        assert len(set(donor_ids)) == min(len(ranked), 5)
        assert imputed == pytest.approx(
            np.nanmean(points[donor_ids or slice(None), column_index])
        )
        if tolerance == 1:
            assert donor_ids == sorted(ranked[:5])
        elif donor_ids:
            assert (
                distances[np.isin(ranked, donor_ids)].max()
                <= tolerance**2 * distances[:5].max()
            )


def test_cell_fanout_stays_bounded_as_donors_grow_even_for_rare_null_patterns():
    def measure_max_fanout(n_donors):
        rng = np.random.default_rng(5)
        scales = [1e5, 3e4, 1e3, 300, 10, 3, 0.1, 0.03]
        n_cells = n_donors // 200_000
        sample = rng.random((neighbours.SAMPLE_PER_CELL * n_cells, 8)) * scales
        null_masks = [np.arange(8) == k for k in range(8)] + [
            np.arange(8) < k for k in range(2, 8)
        ]
        recipients = [
            np.where(mask, np.nan, rng.random((216, 8)) * scales) for mask in null_masks
        ]
        make_grid = partial(neighbours._grid, sample, np.ones(len(sample)), n_cells)
        baseline = neighbours.Atlas(5, 1.0, sample, [make_grid(np.zeros(8, bool), 0)])
        probes = np.vstack([points[:16] for points in recipients])
        return [
            max(
                len(partitioner.place_recipients(points[16:])[0]) / 200
                for points in recipients
            )
            for partitioner in (
                baseline,
                neighbours._with_pattern_grids(baseline, make_grid, probes),
            )
        ]

    single_grid_fanout, pattern_grid_fanout = zip(
        measure_max_fanout(10**7), measure_max_fanout(10**8)
    )
    assert single_grid_fanout == (50, 500) and max(pattern_grid_fanout) < 6


def test_donor_table_too_large_for_one_sample_is_split_into_regions_not_shards(
    spark, monkeypatch
):
    for name, limit in {
        "MIN_CELL_DONORS": 50,
        "TASK_DONORS": 200,
        "MAX_CELLS": 4,
    }.items():
        monkeypatch.setattr(neighbours, name, limit)
    layouts, original_lay_out = [], neighbours.lay_out

    def spy_lay_out(*args):
        layouts.append(layout := original_lay_out(*args))
        return layout

    monkeypatch.setattr(neighbours, "lay_out", spy_lay_out)
    points = np.random.default_rng(6).random((1700, 3)) * [100, 100, 1]
    points[::9, 2] = np.nan
    pdf = pd.DataFrame(points, columns=list("abc")).reset_index()
    df = nan_to_null(spark.createDataFrame(pdf))
    imputations = (
        NeighbourImputer.fit(df, "index", list("abc")).explain(df, "index").collect()
    )

    assert (
        len(layouts) == 4
        and np.median(np.hstack([layout.shards for layout in layouts])) == 1
    )
    assert len(imputations) == np.isnan(points).sum()
    for row, _, donor_ids, _ in imputations:
        assert donor_ids == sorted(ranked_candidates(points[row], 2, points)[0][:5])


def test_handles_few_donors_no_shared_features_and_all_null_columns(spark):
    schema = "id int, age int, income double, unused double, point string"
    rows = [
        (1, 20, 100.0, None, "a"),
        (2, 30, 300.0, None, "b"),
        (3, 70, 800.0, None, "c"),
    ]
    train_df = spark.createDataFrame(rows, schema)
    imputer = NeighbourImputer.fit(train_df, "id", ["age", "income", "unused"], k=2)
    new_rows = [
        (7, 21, None, None, "x"),
        (8, None, None, 5.0, "y"),
        (9, 1, 2.0, None, None),
    ]

    assert imputer.columns == ["age", "income"]
    assert collect_sorted(
        imputer.transform(spark.createDataFrame(new_rows, schema))
    ) == [
        (7, 21.0, 200.0, None, "x"),
        (8, 40.0, 400.0, 5.0, "y"),
        (9, 1.0, 2.0, None, None),
    ]
    assert collect_sorted(imputer.transform(train_df)) == rows
    assert imputer.transform(spark.createDataFrame([], schema)).isEmpty()


def test_approximate_donors_are_within_tolerance(spark):
    loans = sample_table("sf0.01", "loan_book").to_pandas().set_index("loan_id")
    applications = (
        sample_table("sf0.01", "applications")
        .to_pandas()
        .drop_duplicates("application_id")
    )
    applications = applications.set_index("application_id")[list(NUMERIC_COLUMNS)]
    points = loans[list(NUMERIC_COLUMNS)].to_numpy()

    imputations = knn_impute_applications_approx(spark, sample_dir("sf0.01")).collect()
    assert (
        len({row[:2] for row in imputations})
        == len(imputations)
        == applications.isna().sum().sum()
    )
    for application_id, feature, donor_ids, imputed in imputations:
        query = applications.loc[application_id].to_numpy()
        ranked, distances = ranked_candidates(
            query, NUMERIC_COLUMNS.index(feature), points
        )
        donor_distances = distances[loans.index[ranked].isin(donor_ids)]
        assert donor_ids == sorted(donor_ids)
        assert len(donor_distances) == len(donor_ids) == min(len(ranked), 5)
        assert imputed == pytest.approx(
            loans.loc[donor_ids or slice(None), feature].mean()
        )
        assert (
            donor_distances <= DONOR_TOLERANCE**2 * distances[:5].max(initial=0)
        ).all()


def test_prunes_leaves_outside_search_radius(monkeypatch):
    rng = np.random.default_rng(7)
    points = rng.random((20_000, 3)) * [100, 100, 1]
    queries = np.array([[200.0, 50.0, np.nan]])
    input_sizes = []
    original_factors = kdtree._factors

    def spy_factors(leaf_points, tolerance):
        input_sizes.append(len(leaf_points))
        return original_factors(leaf_points, tolerance)

    monkeypatch.setattr(kdtree, "_factors", spy_factors)
    matches = kdtree.nearest(
        queries, np.array([2]), points, 5, np.array([100.0**2 / 2])
    )
    assert len(matches.point) == 0 and len(input_sizes) == 1
