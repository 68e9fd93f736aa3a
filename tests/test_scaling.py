"""Tests for the means and standard deviations used in z-score scaling."""

from loanlens.operators.scaling import StandardScaler
from tests.support import recorded_actions


def test_moments_are_computed_without_unpivoting(spark):
    df = spark.range(3).selectExpr(
        "2 * nullif(id, 1) AS `a.b`", "0.1D AS c", "int(NULL) AS no"
    )
    with recorded_actions(spark) as actions:
        assert StandardScaler.fit(df, df.columns).moments == {
            "a.b": (2.0, 2.0),
            "c": (0.1, 1.0),
        }
        assert StandardScaler.fit(df, []).moments == {}
    assert not any("Expand" in action.plan for action in actions)
