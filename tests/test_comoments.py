"""Tests comparing co-moment matrices with a pairwise reference computation."""

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import settings

from loanlens.operators import profiling
from tests.support import collect_sorted


def make_ill_conditioned_columns(rng, n_rows):
    """Generate columns that stress numerical stability.

    Includes a large offset, a constant, and columns that are constant or have low variance only
    in rows where another column is non-null.
    """
    is_rare = rng.random(n_rows) < 0.3
    values = np.column_stack(
        [
            np.where(is_rare, rng.normal(size=n_rows), np.nan),
            1e6 + rng.integers(0, 5, n_rows),
            np.full(n_rows, 0.1),
            np.where(is_rare, 0.7, rng.normal(0, 1e9, n_rows)),
            np.where(is_rare, rng.normal(size=n_rows), 1e12),
            np.full(n_rows, np.nan),
        ]
    )
    return np.where(rng.random(values.shape) < 0.2, np.nan, values)


def test_correlates_wide_table_without_exploding_column_pairs(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(1500, 200)) + rng.normal(size=(1500, 1)) * rng.normal(
        size=200
    )
    pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.1, np.nan, values)
    ).add_prefix("c.")
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    pairs_df = profiling.correlation_pairs(df, list(pdf))
    assert "Generate" not in pairs_df._jdf.queryExecution().optimizedPlan().toString()

    actual = pairs_df.toPandas().set_index(["column_a", "column_b"])
    non_null = pdf.notna().astype(int)
    assert len(actual) == 200 * 199 // 2
    np.testing.assert_allclose(
        actual["correlation"], pdf.corr().stack()[actual.index], atol=1e-12
    )
    assert (actual["n_pairs"] == (non_null.T @ non_null).stack()[actual.index]).all()
