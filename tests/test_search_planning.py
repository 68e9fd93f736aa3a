"""Tests for partition planning in the k-nearest-neighbour join."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from loanlens.operators import neighbours
from loanlens.operators.neighbours import Points


def test_donors_are_replicated_only_for_frequent_null_patterns():
    rng = np.random.default_rng(0)
    sample = rng.random((8000, 2))
    probes = rng.random((32, 2))
    probes[:16, 0] = probes[16:, 1] = np.nan
    weights = np.repeat([2000.0, 2.0], 16)
    partitioner, _ = neighbours.build_partitioner(
        sample, np.full(8000, 100.0), probes, 64, 5, demand=weights
    )
    assert [grid.ignored.tolist() for grid in partitioner.grids] == [
        [False, False],
        [True, False],
    ]


def test_probe_weights_sum_to_recipient_count_per_null_pattern(spark):
    point_expr = "IF(id < 3, array(NULL, 1D), array(double(id), NULL)) AS point"
    df = spark.range(803).selectExpr("binary(string(id)) AS id", point_expr)
    probes, weights = neighbours._probe(Points(df, 803))
    assert (weights @ np.isnan(probes)).tolist() == [3, 800]


def test_sample_size_scales_with_donor_count_up_to_limit(spark, monkeypatch):
    df = spark.range(64_000).selectExpr("id", "array(double(id)) AS point")
    donors = Points(df, 64_000, [64_000])
    assert 1800 < len(neighbours.sample_donors(donors, 2)[0]) < 2200
    monkeypatch.setattr(neighbours, "DONOR_SAMPLE_VALUES", 500)
    assert 400 < len(neighbours.sample_donors(donors, 2)[0]) < 600


def test_task_batches_share_one_sample_search(monkeypatch):
    sample = np.random.default_rng(1).random((500, 2))
    partitioner, _ = neighbours.build_partitioner(
        sample, np.ones(500), sample[:0], 4, 5
    )
    query_counts = []
    original_nearest = neighbours.nearest

    def spy_nearest(queries, *args):
        query_counts.append(len(queries))
        return original_nearest(queries, *args)

    monkeypatch.setattr(neighbours, "nearest", spy_nearest)
    batches = [
        pa.record_batch({"id": [bytes([n])], "point": [[n / 3, None]]})
        for n in range(3)
    ]
    [assignments] = neighbours._place_recipients(
        SimpleNamespace(value=partitioner), 1.0, iter(batches)
    )
    assert query_counts == [3] and len(assignments["id"].unique()) == 3
