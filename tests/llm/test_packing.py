"""Test sequence packing against a brute-force best fit, and check that texts round-trip."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from loanlens.llm import packing, queries
from loanlens.llm.packing import PackingConfig
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir, sample_table, collect_sorted


def reference_bin_packing(items, config):
    bins, placements = [], []
    for size, source, cluster in items:
        candidate_loads = {
            bin_id: sum(item[0] for item in contents)
            for bin_id, contents in enumerate(bins)
            if sum(item[0] for item in contents) + size <= config.capacity
            and not (cluster and any(item[2] == cluster for item in contents))
            and not (
                source
                and sum(item[1] == source for item in contents) == config.max_per_source
            )
        }
        bin_id = max(candidate_loads, key=candidate_loads.get, default=len(bins))
        if not candidate_loads:
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        placements.append((bin_id, candidate_loads.get(bin_id, 0)))
    return placements


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from([0, 1, 2]),
            st.sampled_from([0, 0, 1, 2, 4]),
        ),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([None, 1, 2, 3]),
)
def test_best_fit_selects_tightest_compatible_bin(items, max_per_source):
    config = PackingConfig(capacity=12, max_per_source=max_per_source)
    assert packing.pack_best_fit(*zip(*items), config) == reference_bin_packing(
        items, config
    )


def assert_valid_packing(packed, config):
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["size"].cumsum()
    assert ends.max() <= config.capacity and (ends - ordered["size"]).equals(
        ordered["offset"]
    )
    assert (
        packed.groupby(["sequence_id", "source"]).size().max() <= config.max_per_source
    )
    assert packed.groupby(["sequence_id", "cluster"]).size().max() == 1
    assert (packed["text"].map(words).map(len) == packed["size"]).all()


def test_handles_edge_case_rows_and_many_duplicates(spark, many_partitions):
    rows = [
        (n, prose(n * (n % 3), 1 + n * (n % 3) % 90), "en", f"s{n % 4}")
        for n in range(600)
    ]
    rows += edge_case_rows()
    rows += [(700, prose(0, 64)), (701, f"\n {prose(0, 128)} ")]
    docs = with_clashing_columns(make_documents(spark, rows))
    config = PackingConfig(64, 2, 500)
    result = packing.pack_documents(docs, config)
    packed = result.withColumn("doc_id", expr("nvl(doc_id, -1)")).toPandas()
    assert_valid_packing(packed, config)
    assert packed["size"].sum() == sum(len(words(row[1])) for row in rows)

    deduplicated = packed.drop_duplicates(["doc_id", "cluster", "piece"]).sort_values(
        "piece"
    )
    reassembled = deduplicated.groupby(["doc_id", "cluster"])["text"].agg("".join)
    assert Counter(reassembled) == Counter(row[1] for row in set(rows) if words(row[1]))
    assert collect_sorted(
        packing.pack_documents(docs.repartition(5), config)
    ) == collect_sorted(result)


def test_lanes_in_same_task_are_packed_independently(spark, monkeypatch):
    docs = make_documents(
        spark, [(n, prose(n, 1 + n % 9), "en", f"s{n % 4}") for n in range(200)]
    )
    config = PackingConfig(64, 2, lane_pieces=25)
    baseline = collect_sorted(packing.pack_documents(docs, config))
    monkeypatch.setattr(packing, "TASKS_PER_CORE", 0)
    monkeypatch.setattr(packing, "TASK_BYTES", 2500)
    colocated = packing.pack_documents(docs, config)
    assert colocated.select(spark_partition_id()).distinct().count() == 3
    assert len({row[0] >> packing.LANE_BITS for row in baseline}) == 8
    assert collect_sorted(colocated) == baseline


def test_concatenates_sequence_pieces_in_order(spark):
    docs = make_documents(spark, [(1, "a"), (2, "b c d e f"), (3, "g h")])
    sequences = packing.concat_sequences(
        packing.pack_documents(docs, PackingConfig(4)), "|"
    )
    assert collect_sorted(sequences) == [
        (0, [2], 4, "b c d e "),
        (1, [3, 1, 2], 4, "g h|a|f"),
    ]


def test_sample_corpus_packing_efficiency(spark):
    packed = queries.packed_sequences(spark, sample_dir("sf0.01")).toPandas()
    texts = sample_table("sf0.01", "documents")["text"].to_pylist()
    assert_valid_packing(packed, PackingConfig())
    assert packed["size"].sum() == sum(len(words(text)) for text in texts)
    assert packed["size"].sum() >= 0.97 * 2048 * packed["sequence_id"].nunique()


def test_handles_empty_input(spark):
    assert packing.pack_documents(make_documents(spark, [])).collect() == []


def test_query_with_near_duplicate_clusters_matches_python_reference(spark):
    data_dir = sample_dir("sf0.01")
    clusters = queries.near_duplicate_classes(spark, data_dir).checkpoint()
    cluster_by_doc = dict(clusters.select("doc_id", "component_id").collect())
    pieces = [
        (-min(2048, n_words - start), doc["doc_id"], start, doc["source"])
        for doc in sample_table("sf0.01", "documents").to_pylist()
        for n_words in [len(words(doc["text"]))]
        for start in range(0, n_words, 2048)
    ]
    pieces.sort()
    items = [
        (-size, source, f"class {cluster_by_doc[doc]}")
        for size, doc, _, source in pieces
    ]
    placements = reference_bin_packing(items, PackingConfig())

    packed = queries.packed_sequences(spark, data_dir, clusters)
    expected = sorted(
        (*piece[1:3], *placement) for piece, placement in zip(pieces, placements)
    )
    assert (
        collect_sorted(packed.select("doc_id", "start", "sequence_id", "offset"))
        == expected
    )
    assert len({(cluster_by_doc[row[0]], row[2]) for row in expected}) == len(expected)
