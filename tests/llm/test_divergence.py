"""Test the source divergence audit against brute-force Python and SQL reference implementations."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loanlens import runtime
from loanlens.llm import divergence, iceberg, queries
from loanlens.llm.divergence import DivergenceConfig, audit_sources
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_dir, sample_table, collect_sorted


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_audit(rows, config):
    term_counts = defaultdict(Counter)
    doc_freqs = Counter()
    for _, text, lang, source in rows:
        term_counts[lang or "", source or ""].update(extract_terms(text))
        doc_freqs.update((lang or "", term) for term in set(extract_terms(text)))

    def compute_frequencies(lang, counts):
        vocab = [
            t
            for (term_lang, t), n in doc_freqs.items()
            if term_lang == lang and n >= config.min_documents
        ]
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    source_freqs = {
        group: compute_frequencies(group[0], counts)
        for group, counts in term_counts.items()
    }
    results = []
    for (lang, source), p in source_freqs.items():
        peers = {
            other: q
            for (other_lang, other), q in source_freqs.items()
            if other_lang == lang
        }
        baseline = compute_frequencies(
            lang, sum((term_counts[lang, other] for other in peers), Counter())
        )

        def term_divergence(term, q):
            return (p[term] - q[term]) ** 2 // (p[term] + q[term])

        pairs = {
            o.encode(): sum(term_divergence(t, q) for t in p)
            for o, q in peers.items()
            if o != source
        }
        overrepresented = {
            t: term_divergence(t, baseline)
            for t in p
            if term_counts[lang, source][t] and p[t] > baseline[t]
        }
        for part, values, limit in [
            ("pair", pairs, None),
            ("term", overrepresented, config.top_terms),
        ]:
            ranked = sorted(values.items(), key=lambda entry: (-entry[1], entry[0]))[
                :limit
            ]
            for rank, (item, value) in enumerate(ranked, start=1):
                results.append((lang, source, part, item.decode(), value, rank))
    return sorted(results)


def test_matches_reference_on_edge_cases_long_terms_and_ties(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    monkeypatch.setattr(divergence, "BAND_SOURCES", 3)
    monkeypatch.setattr(iceberg, "SLICE_BYTES", 2000)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    sources = ["hot", "hot", "Zed", "\U0001f3e0", "～", None, ""]
    rows = [(n, prose(n % 50, 60, "abé"), "en", sources[n % 7]) for n in range(90)]
    boundary_text = f"four fours ÉÉ éé {'é' * 16} {'x' * 40}"
    rows += [(n, boundary_text + "yz"[n % 2], "xx", "a") for n in range(5)]
    rows += [
        (1, "FOUR_four9four", "xx", "b"),
        (2, "12", "xx", "mute"),
        (3, None, "xx", "null"),
    ]
    rows += [(4, "rare " * 50, "none", "a"), (5, "", "none", "b"), *edge_case_rows()]
    config = DivergenceConfig(min_documents=3, top_terms=4)

    actual = collect_sorted(
        audit_sources(with_clashing_columns(make_documents(spark, rows)), config)
    )
    assert actual == reference_audit(rows, config)
    assert ("none", "a", "pair", "b", 0, 1) in actual


def test_each_task_receives_at_most_two_source_bands(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    monkeypatch.setattr(divergence, "BAND_SOURCES", 10)
    original_compare = divergence._compare_tile

    def bounded_compare(term_counts: pa.Table, sources: pa.Table) -> pa.Table:
        if len(sources) > 40:
            raise MemoryError(f"One task got {len(sources)} of the 120 sources")
        return original_compare(term_counts, sources)

    monkeypatch.setattr(divergence, "_compare_tile", bounded_compare)
    rows = [(n, prose(n, n % 40, "ab"), "en", f"host{n % 120}") for n in range(300)]
    config = DivergenceConfig(min_documents=3)
    assert collect_sorted(
        audit_sources(make_documents(spark, rows), config)
    ) == reference_audit(rows, config)


def test_prefix_search_counts_distinct_documents_and_prunes_rare_prefixes(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices("ab", k=k % 11)) for k in range(40))
        for _ in range(30)
    ]
    texts.append("unique" * 100_000)
    levels = []
    count_prefixes = iceberg.count_prefixes

    def count_prefixes_spy(prefixed_df, level):
        levels.append(count_prefixes(prefixed_df, level))
        return levels[-1]

    monkeypatch.setattr(iceberg, "count_prefixes", count_prefixes_spy)
    frequent_df = iceberg.find_frequent_terms(
        iceberg.count_terms(make_documents(spark, enumerate(texts))), 3
    )

    def get_doc_freqs(n_bytes):
        return Counter(
            prefix
            for text in texts
            for prefix in {t[:n_bytes] for t in extract_terms(text)}
        )

    first, second, _ = (
        {row.prefix: row.n_docs for row in level.collect()} for level in levels
    )
    assert first == get_doc_freqs(4)
    assert second == {
        p: n for p, n in get_doc_freqs(8).items() if len(p) >= 4 and first[p[:4]] >= 3
    }
    assert {row.term for row in frequent_df.collect()} == {
        t for t, n in get_doc_freqs(None).items() if n >= 3
    }


def test_frequency_is_exact_when_intermediates_exceed_64_bits(spark):
    n, total, n_terms = 10**14 + 1, 3 * 10**15, 10**9
    df = spark.range(1).selectExpr(
        f"{n} AS n", f"{total} AS total", f"{n_terms}L AS n_terms"
    )
    actual = df.select(DivergenceConfig().frequency("n", "total")).first()[0]
    assert actual == 1 + 10**9 * (n + 2) // (total + 2 * n_terms)


def test_matches_reference_sql_on_sample_corpus(spark):
    with duckdb.connect() as conn:
        conn.register("documents", sample_table("sf0.01", "documents"))
        expected = pa.table(conn.sql(queries.SOURCE_DIVERGENCES_SQL))
    assert_same_rows(queries.source_divergences(spark, sample_dir("sf0.01")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_or_null_input_returns_no_rows(spark, rows):
    assert (
        audit_sources(make_documents(spark, rows).withColumn("term", lit(1))).collect()
        == []
    )
