"""Tests for encoding categories as one-hot indices and assembling feature vectors."""

from pyspark.ml.linalg import Vectors

from loanlens.models.vectors import VectorLayout
from loanlens.operators.encoding import OneHotEncoder
from loanlens.runtime import create_small_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_exact_without_json_round_trip(spark):
    df = spark.range(2).selectExpr(
        "array(id / 3, 5e-324) AS z", "array(nullif(id, 0)) AS slots"
    )
    vectors_df = df.select(VectorLayout(2, [2]).vector(df.z, df.slots))
    assert [row[0] for row in vectors_df.collect()] == [
        Vectors.sparse(4, [0, 1], [0.0, 5e-324]),
        Vectors.sparse(4, [0, 1, 3], [1 / 3, 5e-324, 1.0]),
    ]
    assert "json" not in plan(vectors_df).lower()


def test_only_columns_with_long_values_need_a_join(spark):
    long_text = "x" * 300
    schema = "id int, kind string, job string, note string"
    train = [(0, "", "é", long_text + "a"), (1, None, "x" * 256, long_text + "b")]
    encoder = OneHotEncoder.fit(
        create_small_table(spark, train, schema), ["kind", "job", "note"]
    )
    df = create_small_table(
        spark, [*train, (2, " ", None, long_text), (3, "", long_text, None)], schema
    )
    encoded_df = encoder.with_slots(df, "slots").select("id", "slots")
    assert plan(encoded_df).count("Join") == 1
    expected = [[0, 3, 4], [1, 2, 5], [None, None, None], [0, None, None]]
    assert dict(encoded_df.collect()) == dict(enumerate(expected))


def test_small_vocabularies_are_encoded_without_python_udf(spark):
    values = ["it's", "a\\b", "${x}", "\0", "?>~ÿ", "?>~ÿ", None]
    df = create_small_table(
        spark, list(enumerate([*values, "new"])), "id int, kind string"
    )
    encoded_df = OneHotEncoder.fit(df.filter("id < 7"), ["kind"]).with_slots(
        df.repartition(2), "own"
    )
    assert "Python" not in plan(encoded_df)
    assert [row.own[0] for row in sorted(encoded_df.collect())] == [
        4,
        3,
        1,
        0,
        2,
        2,
        5,
        None,
    ]
