"""Tests that adverse action reason expressions support Spark code generation."""

from pyspark.sql.functions import col

from loanlens.functions.decisions import FALLBACK_REASON, adverse_action_reasons


def test_reasons_are_built_without_higher_order_functions(spark):
    df = spark.range(3).selectExpr(
        "id", "IF(id = 0, 40, NULL) AS duration", "20 + 9 * id AS age"
    )
    reasons_df = df.select(adverse_action_reasons(col("id") / 4, df.columns))
    expected_reasons = [
        "Long loan duration",
        "Limited credit history (young applicant)",
    ]
    assert [row[0] for row in reasons_df.collect()] == [
        expected_reasons,
        [],
        [FALLBACK_REASON],
    ]
    assert "lambda" not in reasons_df._jdf.queryExecution().optimizedPlan().toString()
