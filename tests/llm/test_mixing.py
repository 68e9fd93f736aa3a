"""Test apportionment against sequential Sainte-Lague, and source mixes against their targets."""

from collections import Counter
from fractions import Fraction

import pytest

from loanlens.llm import mixing, queries
from loanlens.llm.mixing import MixConfig
from loanlens.runtime import create_small_table
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir, sample_table, collect_sorted


def reference_apportionment(votes, caps, total_seats):
    seats = [0] * len(votes)
    for _ in range(min(total_seats, sum(cap for cap, n in zip(caps, votes) if n))):
        eligible = [party for party in range(len(votes)) if seats[party] < caps[party]]
        seats[
            max(
                eligible,
                key=lambda party: Fraction(votes[party]) / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def reference_capped_targets(sizes, budget=1.5):
    """Allocate by weights 5, 2, 1, capping each source at 2x its size and redistributing excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            capped := {s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        ):
            return targets | shares
        targets |= capped
        remaining -= sum(capped.values())
        weights = {source: w for source, w in weights.items() if source not in capped}


def assert_meets_targets(plan):
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        assert (
            row["size"] == len(words(row["text"]))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_capped_targets(sizes)
    for row in plan:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert sampled_words == pytest.approx(targets, rel=0.005, abs=2)


def test_sainte_lague_allocation_matches_reference(spark, many_partitions):
    votes = [53_000, 24_000, 24_000, 8000, 900, 1, 0, 90_000]
    caps = [999, 999, 999, 999, 999, 3, 9, 4]
    seat_totals = [0, 1, 3, 7, 50, 51, 1000, 10**6]
    rows = list(zip(range(8), votes, caps))
    parties = create_small_table(spark, rows, "party int, votes double, max_seats long")
    actual = [
        seats
        for _, seats in collect_sorted(
            mixing.allocate_sainte_lague(parties, seat_totals)
        )
    ]
    assert list(map(list, zip(*actual))) == [
        reference_apportionment(votes, caps, total) for total in seat_totals
    ]


def test_handles_edge_case_rows_and_skewed_source(spark, many_partitions):
    sources = ["hot", "hot", "hot", "Zed", "é", "\U0001f3e0", "～", None]
    rows = [(n, prose(n, 1 + n % 70), "en", sources[n % 8]) for n in range(800)]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, *edge_case_rows(), (801, "", "en", "silent")])
    )
    plans = [
        mixing.plan_mix(df, queries.MIX_CONFIG, ["doc_id", "text", "source"]).collect()
        for df in (docs, docs.repartition(3))
    ]
    assert len(plans[0]) == docs.count()
    assert_meets_targets(plans[0])
    assert Counter(map(str, plans[0])) == Counter(map(str, plans[1]))


def test_each_shard_meets_block_quota(spark):
    rows = [(n, f"w{n}", "en", ["a", "b", "unwanted", None][n % 4]) for n in range(400)]
    config = MixConfig(
        {"a": 5, "b": 2, None: 1}, budget=0.5, max_epochs=2, n_shards=4, block_words=1
    )
    sampled = mixing.split_into_shards(
        mixing.mix_documents(make_documents(spark, rows), config)
    ).collect()
    block_counts = Counter((row.source, row.shard) for row in sampled)
    for shard in range(4):
        before, after = (
            reference_apportionment([5, 2, 1], [200] * 3, 50 * n)
            for n in (shard, shard + 1)
        )
        assert [block_counts[source, shard] for source in ("a", "b", None)] == [
            end - start for start, end in zip(before, after)
        ]
    sample_counts = Counter(row.doc_id for row in sampled if row.source == "a")
    assert len(sampled) == 200 and Counter(sample_counts.values()) == {1: 75, 2: 25}


def test_splits_long_documents_to_meet_shard_quotas(spark):
    sizes = {"a": [2500, 1333, 167], "b": [1700, 1], "tiny": [10]}
    rows = [
        (n, prose(n, n), "en", source)
        for source, lengths in sizes.items()
        for n in lengths
    ]
    totals = {source: sum(lengths) for source, lengths in sizes.items()}
    config = MixConfig(totals, n_shards=3, block_words=100)
    chunks = mixing.split_into_shards(
        mixing.mix_documents(make_documents(spark, rows), config)
    ).toPandas()

    blocks = chunks.groupby(["source", "block", "shard"])["words"].sum()
    assert blocks.tolist() == [100] * 40 + [100] * 17 + [1] + [10]
    running_totals = (
        blocks.groupby(["source", "shard"]).size().unstack(fill_value=0).cumsum(axis=1)
    )
    expected = [
        reference_apportionment([40, 18, 1], [99] * 3, 59 * n // 3) for n in (1, 2, 3)
    ]
    assert running_totals.T.to_numpy().tolist() == expected
    assert chunks["text"].map(words).map(len).equals(chunks["words"])
    reassembled = chunks.sort_values("start").groupby("doc_id")["text"].agg("".join)
    assert reassembled.to_dict() == {row[0]: row[1] for row in rows}


def test_truncates_last_sample_at_word_boundary(spark):
    docs = with_clashing_columns(make_documents(spark, [(1, " one\ttwo\nthree four")]))
    sampled = mixing.mix_documents(docs, queries.MIX_CONFIG).select("document.*")
    assert sampled.columns == docs.columns
    assert collect_sorted(sampled.select("text")) == [
        (" one\ttwo\n",),
        (" one\ttwo\nthree four",),
    ]


def test_sample_corpus_mix_meets_targets(spark):
    plan = queries.source_mix(spark, sample_dir("sf0.01")).toPandas()
    joined = plan.merge(sample_table("sf0.01", "documents").to_pandas(), validate="1:1")
    assert_meets_targets(joined.to_dict("records"))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    plan = mixing.plan_mix(make_documents(spark, rows), queries.MIX_CONFIG)
    assert collect_sorted(plan) == [(doc_id, 0, 0, 0.0, 0, []) for doc_id, _ in rows]
