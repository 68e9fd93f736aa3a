"""Tests that jobs limit codegen method size for JIT compilation and restore the session config."""

import pytest
from loanlens.runtime import HUGE_METHOD_LIMIT_KEY, in_small_methods
from tests.support import configured


@in_small_methods
def limit_after(spark, step):
    step()
    return spark.conf.get(HUGE_METHOD_LIMIT_KEY)


def test_method_limit_applies_until_outermost_job_returns_or_raises(spark):
    assert limit_after(spark, lambda: limit_after(spark=spark, step=list)) == "8000"
    with pytest.raises(ZeroDivisionError):
        limit_after(spark, lambda: 1 / 0)
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None


def test_preserves_caller_configured_method_limit(spark):
    with configured(spark, {HUGE_METHOD_LIMIT_KEY: "20000"}):
        assert (
            limit_after(spark, list) == spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
        )
