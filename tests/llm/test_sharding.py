"""Test that shards are balanced, positions are contiguous, and rebalancing limits data movement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loanlens.llm import queries, sharding
from loanlens.llm.sharding import SlotLoads, SlotMap
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import sample_dir, sample_table, collect_sorted


def assert_contiguous_positions(shards, positions):
    for shard, size in Counter(shards).items():
        assert sorted(p for s, p in zip(shards, positions) if s == shard) == list(
            range(size)
        )


@pytest.mark.parametrize("n_shards", [39, 41, 80])
def test_resharding_moves_near_minimal_data(n_shards):
    n_bytes = np.random.default_rng(0).lognormal(10, 1, 4096).astype(int)
    loads = SlotLoads(n_bytes.tolist(), [1] * 4096)
    old_map = SlotMap.striped(40, 4096).rebalanced(loads, 40)
    new_map = old_map.rebalanced(loads, n_shards)
    sizes = np.bincount(new_map.shard_of_slot, n_bytes)
    assert len(sizes) == n_shards and sizes.max() <= 1.01 * sizes.min()
    min_moved_fraction = abs(n_shards - 40) / max(n_shards, 40)
    assert (
        n_bytes[new_map.moved_since(old_map)].sum()
        <= 1.6 * min_moved_fraction * n_bytes.sum()
    )
    assert new_map.version == 2 and new_map.rebalanced(loads, n_shards) is new_map


def test_persists_map_versions_and_balances_duplicates(
    spark, tmp_path, many_partitions
):
    docs = make_documents(spark, [(n, prose(n * (n % 3), 20)) for n in range(3000)])
    map_dir = str(tmp_path)
    initial, rerun, resharded = (
        sharding.assign_shards(docs, n, map_dir).toPandas() for n in (4, 4, 5)
    )
    assert [set(run["map_version"]) for run in (initial, rerun, resharded)] == [
        {1},
        {1},
        {2},
    ]
    joined = initial.merge(resharded, on="doc_id")
    assert joined["virtual_slot_x"].equals(joined["virtual_slot_y"])
    assert set(joined.query("shard_x != shard_y")["shard_y"]) == {4}
    sizes = resharded.groupby("shard")["size"].sum()
    assert sizes.max() <= 1.01 * sizes.min()

    assert SlotMap.load(spark, map_dir, version=1).n_shards == 4
    with pytest.raises(FileExistsError):
        SlotMap.load(spark, map_dir).save(spark, map_dir)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    stored = sharding.write_shards(docs, 3, f"{tmp_path}/map", f"{tmp_path}/shards")
    assert collect_sorted(stored.select(docs.columns[:4])) == collect_sorted(
        docs.select(docs.columns[:4])
    )
    for row in stored.collect():
        content = (row.text or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
    assert_contiguous_positions(*zip(*stored.select("shard", "position").collect()))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_sample_corpus_shards_are_balanced(spark):
    layout = queries.shard_layout(spark, sample_dir("sf0.01")).toPandas()
    sizes = layout.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(40)) and sizes.max() <= 1.02 * sizes.min()
    assert_contiguous_positions(layout["shard"], layout["slot"])


def test_handles_empty_input(spark, tmp_path):
    stored = sharding.write_shards(
        make_documents(spark, []), 3, f"{tmp_path}/map", f"{tmp_path}/shards"
    )
    assert stored.collect() == []


def test_query_matches_python_reference(spark):
    slot_rows = defaultdict(list)
    for doc in sample_table("sf0.01", "documents").to_pylist():
        text, slot = (
            doc["text"].encode(),
            xxh64_intdigest(b"%d" % doc["doc_id"], 42) % 8192,
        )
        slot_rows[slot].append((doc["doc_id"], len(text) + 16, zlib.crc32(text)))
    load = {slot: sum(row[1] for row in rows) for slot, rows in slot_rows.items()}
    shards = [{s for s in load if s % 40 == k} for k in range(40)]
    mean = sum(load.values()) / 40

    def try_move_slot():
        sizes = [sum(map(load.get, shard)) for shard in shards]
        target, *sources = sorted(range(40), key=sizes.__getitem__)
        for source in reversed(sources):
            gap = sizes[source] - sizes[target]
            ideal_load = max(min(sizes[source] - mean, mean - sizes[target]), 1)
            if gap > 0.002 * mean and (
                candidates := [s for s in shards[source] if load[s] < gap]
            ):
                *_, slot = min(
                    (
                        abs(load[s] - ideal_load),
                        load[s],
                        s if load[s] >= ideal_load else -s,
                        s,
                    )
                    for s in candidates
                )
                shards[source].remove(slot)
                shards[target].add(slot)
                return True

    while try_move_slot():
        pass
    expected = [
        (*row, "bytes", shard, position, None)
        for shard, slots in enumerate(shards)
        for position, row in enumerate(
            row for s in sorted(slots) for row in sorted(slot_rows[s])
        )
    ]
    actual = collect_sorted(queries.shard_layout(spark, sample_dir("sf0.01")))
    assert [row[:7] for row in actual] == sorted(expected)
