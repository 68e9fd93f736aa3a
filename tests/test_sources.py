"""Tests for CSV reading and for outputs that are updated while being read."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from loanlens.sources import storage
from loanlens.sources.tables import read_table
from loanlens.sources.versions import KeyedTable, VersionStore, publish, read_current
from tests.support import collect_sorted


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No loan_book table"):
        read_table(spark, str(tmp_path), "loan_book")


def test_state_files_can_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "deep" / "state.json")
    for value in ({"name": "café", "mean": 0.1 + 0.2}, []):
        storage.write_json(spark, path, value)
        assert storage.read_json(spark, path) == value
    assert storage.list_names(spark, str(tmp_path / "deep")) == ["state.json"]


def test_write_table_only_overwrites_tables_it_created(spark, tmp_path):
    unrelated_file = tmp_path / "loans" / "precious.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="not replaced"):
        storage.write_table(spark.range(1), str(tmp_path), "loans")
    assert unrelated_file.read_text() == "keep me"

    for n_rows in (3, 2):
        assert (
            storage.write_table(spark.range(n_rows), str(tmp_path), "ours").count()
            == n_rows
        )


def test_readers_ignore_uncommitted_versions(spark, tmp_path):
    root = str(tmp_path)
    assert read_current(spark, root) is None
    publish(spark.range(2), root, 0)
    spark.range(5).write.parquet(VersionStore(spark, root).folder(1))
    assert read_current(spark, root).count() == 2
    assert VersionStore(spark, root).unused() == 2

    publish(spark.range(3), root, 1)
    publish(spark.range(9), root, 1)
    assert read_current(spark, root).count() == 3
    assert read_current(spark, root, before=1).count() == 2


def test_small_upserts_do_not_read_or_rewrite_large_base_layer(spark, tmp_path):
    def get_latest_records(df):
        return df.groupBy("id").agg(F.max("seen").alias("seen"))

    table = KeyedTable(spark, str(tmp_path), get_latest_records)
    versions = VersionStore(spark, str(tmp_path))
    table.upsert(spark.range(1000).withColumn("seen", lit(0)), 0)
    # Temporarily corrupt the large base layer so that any attempt to read it fails.
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("v00000000/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    for version in range(1, 21):
        table.upsert(
            spark.range(version, version + 2).withColumn("seen", lit(version)), version
        )
        assert len(versions.note(version)["builds_on"]) <= 4
    for file, content in original_contents.items():
        file.write_bytes(content)

    expected = [(n, min(n, 20) if n <= 21 else 0) for n in range(1000)]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(table.read(before=2).filter("seen > 0")) == [(1, 1), (2, 1)]
    table.upsert(spark.range(600).withColumn("seen", lit(-1)), 21)
    assert (
        collect_sorted(table.read()) == expected
        and versions.note(21)["builds_on"] == []
    )
