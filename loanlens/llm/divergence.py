"""Audit vocabulary divergence between sources of the same language, and the terms that drive it.

Each source's smoothed term frequencies are fixed-point integers, compared using the triangular
discrimination (p - q)^2 / (p + q), rounded down (Topsøe, 2000). Only integer arithmetic is used, so
results are identical on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from loanlens.llm.frames import materialize_to_parquet
from loanlens.llm.iceberg import find_frequent_terms, count_terms
from loanlens.runtime import broadcast_if_small, register_pickle_by_value

FIXED_POINT_SCALE = 1_000_000_000
# Approximate terms per block and sources per band. A task compares two bands over one block.
BLOCK_TERMS, BAND_SOURCES = 1024, 256


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for the divergence audit.

    A language's vocabulary is the terms found in at least `min_documents` of its documents.
    `smoothing` is added to each vocabulary term's count in every source. Up to `top_terms` terms
    are reported per source.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10

    def frequency(self, n: str, total: str) -> Column:
        """Return the smoothed fixed-point frequency (at least 1) for `n` of `total` occurrences."""
        smoothed = f"bigint({n} + {self.smoothing})"
        scaling = f"* {FIXED_POINT_SCALE} DIV greatest({total} + {self.smoothing} * n_terms, 1)"
        # Decimal arithmetic is slow, so use it only for products that would overflow 64 bits.
        decimal_expr = f"CAST({smoothed} AS DECIMAL(20, 0)) {scaling}"
        return expr(
            f"1 + IF({smoothed} < {2**63 // FIXED_POINT_SCALE}, {smoothed} {scaling}, {decimal_expr})"
        )


def audit_sources(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return ranked findings per `lang` and `source`: `part`, `item`, `value` and 1-based `rank`.

    Where `part` is `pair`, the items are all other sources in the language, and the value is the
    divergence summed over the vocabulary. Where it is `term`, the items are terms that occur in the
    source and are overrepresented relative to its language, and the value is the term's divergence.

    A term is a sequence of ASCII letters and non-ASCII characters, with A to Z lowercased. Texts
    and terms are never truncated. A null text, language or source is treated as empty. A source
    without terms has uniform frequencies, and a language with an empty vocabulary has pairs of
    value 0. Ties are broken by the items' UTF-8 bytes. Every row counts as a document, including
    duplicates; ids and any other columns are ignored. Empty input returns no rows.
    """
    input_columns = ("lang", "source", "text")
    docs = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in input_columns)
    )
    partial_counts = count_terms(docs)
    vocabulary = broadcast_if_small(
        find_frequent_terms(partial_counts, config.min_documents)
    )
    # A single shuffle co-locates each term's partial counts, of which there is at most one row per batch.
    term_counts = materialize_to_parquet(
        partial_counts.join(vocabulary, ["lang", "term"], "left_semi")
        .repartition("lang", "term")
        .selectExpr("lang", "term", "times", "posexplode(sources) AS (place, source)")
        .groupBy("lang", "term", "source")
        .agg(expr("sum(times[place]) AS n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY lang, term) AS n_in_lang",
            "source = min(source) OVER (PARTITION BY lang, term) AS is_first",
        )
    )
    sources = broadcast_if_small(_source_totals(docs, term_counts))
    term_freqs = term_counts.join(sources, ["lang", "source"]).withColumn(
        "p", config.frequency("n", "total")
    )

    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    pairs = _pairwise_divergences(
        term_freqs, sources.withColumn("unused", config.frequency("0", "total"))
    )
    terms = (
        term_freqs.withColumn("q", config.frequency("n_in_lang", "lang_total"))
        .filter("p > q")
        .selectExpr(
            "*", "string(term) AS item", "(p - q) * (p - q) DIV (p + q) AS value"
        )
    )
    pairs, terms = (
        findings.selectExpr(
            "lang", "source", f"'{part}' AS part", "item", "value", rank
        )
        for part, findings in {"pair": pairs, "term": terms}.items()
    )
    return pairs.union(terms.filter(col("rank") <= config.top_terms))


def _source_totals(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Compute each source's `total` of vocabulary term occurrences, plus per-language statistics."""
    zero_counts = docs.selectExpr("lang", "source", "0L AS n", "false AS is_first")
    return (
        term_counts.select(zero_counts.columns)
        .union(zero_counts)
        .groupBy("lang", "source")
        .agg(F.sum("n").alias("total"), count_if("is_first").alias("n_first"))
        .selectExpr(
            "lang",
            "source",
            "total",
            "sum(total) OVER (PARTITION BY lang) AS lang_total",
            "sum(n_first) OVER (PARTITION BY lang) AS n_terms",
            "count(*) OVER (PARTITION BY lang) AS n_sources",
        )
    )


def _pairwise_divergences(term_freqs: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the divergence between each source and every other source (`item`), summed over tiles.

    A tile is one block of a language's terms and two bands of its sources, so task size is
    independent of both the vocabulary size and the number of sources.
    """
    n_blocks = f"(n_terms DIV {BLOCK_TERMS} + 1)"
    term_blocks = term_freqs.withColumn(
        "block", expr(f"pmod(xxhash64(term), {n_blocks})")
    )
    source_blocks = sources.withColumn(
        "block", expr(f"explode(sequence(0L, {n_blocks} - 1))")
    )
    return (
        _group_by_tile(term_blocks, "term", "p")
        .cogroup(_group_by_tile(source_blocks, "band", "unused", "n_terms"))
        .applyInArrow(
            _compare_tile, "lang string, source string, item string, value long"
        )
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def _group_by_tile(df: DataFrame, *values: str) -> GroupedData:
    """Replicate a source's rows to every tile with its `band` (diagonal included) and group by tile."""
    n_bands = f"(n_sources DIV {BAND_SOURCES} + 1)"
    tile_keys = ["lang", "block", "low", "high"]
    return (
        df.selectExpr("*", f"pmod(xxhash64(source), {n_bands}) AS band")
        .selectExpr("*", f"explode(sequence(0L, {n_bands} - 1)) AS other")
        .selectExpr("*", "least(band, other) AS low", "greatest(band, other) AS high")
        .select(*tile_keys, "source", *values)
        .groupBy(*tile_keys)
    )


def _compare_tile(used: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute one block's contribution to the divergence of each source pair across two bands.

    A term absent from both sources contributes a constant, which the first block adds as a baseline
    for the whole vocabulary. Only terms that occur in a source then need a correction, so the cost
    scales with the number of non-zero counts.
    """
    tile = sources[:1].to_pylist()[0]
    names = sources["source"].combine_chunks()
    bands = sources["band"].to_numpy()
    absent_freqs = sources["unused"].to_numpy()
    terms = used["term"].combine_chunks().dictionary_encode()
    rows = terms.indices.to_numpy()
    columns = pc.index_in(used["source"], names).to_numpy()
    p = used["p"].to_numpy()
    freq_matrix = np.zeros((len(terms.dictionary), len(names)), np.int64)
    freq_matrix[rows, columns] = p

    is_pair = (bands[:, None] + bands == tile["low"] + tile["high"]) & (
        np.eye(len(names)) == 0
    )
    baseline = _triangular_discrimination(absent_freqs[:, None], absent_freqs)
    corrections = np.zeros_like(baseline)
    for source_idx, cells in _cells_by_source(columns):
        others = np.flatnonzero(is_pair[source_idx])
        q = freq_matrix[np.ix_(rows[cells], others)]
        divergences = _triangular_discrimination(
            p[cells, None], np.where(q > 0, q, absent_freqs[others])
        )
        # Count a shared term only from the lower-indexed source, to avoid double counting.
        mask = (q == 0) | (others > source_idx)
        corrections[source_idx, others] = (
            (divergences - baseline[source_idx, others]) * mask
        ).sum(axis=0)

    is_first_block = tile["block"] == 0
    values = is_first_block * tile["n_terms"] * baseline + corrections + corrections.T
    left, right = np.nonzero(is_pair & (is_first_block | (values != 0)))
    pairs = {
        "source": names.take(left),
        "item": names.take(right),
        "value": values[left, right],
    }
    return pa.table({"lang": sources["lang"].take(left), **pairs})


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _cells_by_source(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(columns, kind="stable")
    source_indices, starts = np.unique(columns[order], return_index=True)
    return zip(source_indices, np.split(order, starts[1:]))


register_pickle_by_value(__name__)
