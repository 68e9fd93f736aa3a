"""Approximate maximum inner product search (MIPS) using a permutation index.

Each vector is represented by the ranking of its nearest pivots. Vectors with the same nearest pivot
form a cell. Cells are concatenated and split into equal-sized shards, so a large cell spans several
shards. The shards are materialized once and queries are broadcast in bounded blocks, so indexed
vectors are never reshuffled. Each query probes the shards of its nearest cells, ranks vectors by
Spearman footrule distance using an inverted index, and reranks candidates by exact inner product.

The numbers of probes and candidates are calibrated to a target recall. Clustered embeddings need
few of either; uniformly distributed ones require probing most cells, as with any index.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, pmod, xxhash64

from loanlens.llm import permutations
from loanlens.llm.batches import lists, to_matrix
from loanlens.llm.frames import checkpoint_and_release
from loanlens.llm.permutations import InvertedFile, SearchPlan, nearest_pivots
from loanlens.runtime import (
    collect_at_most,
    checkpoint_table,
    scratch_folder,
    broadcast_with_code,
    register_pickle_by_value,
    create_small_table,
)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Footrule sums must fit in 16-bit integers.
MAX_DEPTH = 255
MAX_DISTINCT_DIMENSIONS = 64


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. Each vector is indexed under its `depth` nearest of `n_pivots` pivots.

    Pivots and search parameters are fitted on at most `sample_rows` vectors. Each task holds a
    shard of about `shard_rows` vectors and a broadcast query block of about `block_bytes`.
    """

    n_pivots: int = 512
    depth: int = 128
    sample_rows: int = 4096
    shard_rows: int = 8192
    block_bytes: int = 32 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.depth <= min(self.n_pivots, MAX_DEPTH)
            or self.n_pivots >= 1 << 15
        ):
            raise ValueError(
                f"The depth is at most {MAX_DEPTH}, among fewer than 32,768 pivots"
            )


@dataclass(frozen=True)
class Space:
    """Index for one vector dimension. `rows` holds `id`, `vector` and `permutation` by `shard`."""

    rows: DataFrame
    n_rows: int
    pivots: np.ndarray
    sample: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(cls, vectors: DataFrame, settings: IndexSettings) -> Self:
        """Build the index. `vectors` must not be empty."""
        sample_df = vectors.orderBy(xxhash64("id", lit(settings.seed))).limit(
            settings.sample_rows
        )
        rng = np.random.default_rng(settings.seed)
        sample = rng.permutation(
            np.unique(to_matrix(sample_df.toArrow()["vector"]), axis=0)
        )
        fallback_pivots = rng.normal(size=(settings.n_pivots, sample.shape[1]))
        pivots = np.vstack([sample[: len(sample) // 2], fallback_pivots])[
            : settings.n_pivots
        ]
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

        @arrow_udf("int")
        def cell_udf(batch: pa.Array) -> pa.Array:
            return pa.array(np.argmax(to_matrix(batch) @ pivots.T, axis=1), pa.int32())

        @arrow_udf("array<smallint>")
        def permutation_udf(batch: pa.Array) -> pa.Array:
            return lists(nearest_pivots(to_matrix(batch), pivots)[:, : settings.depth])

        sharded_df, n_rows = _partition_by_shard(
            vectors.withColumn("cell", cell_udf("vector")), settings.shard_rows
        )
        index_df = checkpoint_and_release(
            sharded_df.withColumn("permutation", permutation_udf("vector"))
        )
        return cls(index_df, n_rows, pivots, sample, settings)

    def search(
        self, queries: DataFrame, k: int, target_recall: float, output_path: str
    ) -> None:
        """Search queries of this dimension in blocks, appending the results to a Parquet table."""
        spark = queries.sparkSession
        depth = self.settings.depth
        plan = SearchPlan.calibrate(
            self.sample, self.pivots, depth, k, self.n_rows, target_recall
        )
        routed_df = checkpoint_table(self._route(queries, plan))
        query_bytes = 8 * self.pivots.shape[1] + 2 * len(self.pivots) + 16 * k
        n_blocks = math.ceil(
            routed_df.count() * query_bytes / self.settings.block_bytes
        )
        # Each task emits the top k per query across its shards, so coalescing reduces the shuffle.
        shards_df = self.rows.coalesce(spark.sparkContext.defaultParallelism)
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        for block_id in range(n_blocks):
            block = routed_df.filter(
                pmod(xxhash64("id"), lit(n_blocks)) == block_id
            ).toArrow()
            block_bc = broadcast_with_code(spark, block.combine_chunks())
            search_fn = partial(
                _search_shards, block_bc, len(self.pivots), plan.n_probes, k
            )
            candidates_df = shards_df.mapInArrow(
                search_fn, "query_id long, vec_id long, score double"
            )
            top_k_df = candidates_df.selectExpr(
                "query_id", rank_expr, "vec_id", "score"
            ).filter(f"rank <= {k}")
            top_k_df.write.mode("append").parquet(output_path)
            block_bc.destroy()

    def _route(self, queries: DataFrame, plan: SearchPlan) -> DataFrame:
        """Add each query's full pivot ranking (`order`) and candidate threshold (`cutoff`)."""
        pivots = self.pivots
        plan_bc = broadcast_with_code(queries.sparkSession, plan)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                orders = nearest_pivots(to_matrix(batch["vector"]), pivots)
                cutoffs = pa.array(plan_bc.value.cutoffs(orders))
                yield batch.append_column("order", lists(orders)).append_column(
                    "cutoff", cutoffs
                )

        routing_schema = "order array<smallint>, cutoff double"
        return queries.mapInArrow(
            route_batches, f"id long, vector array<double>, {routing_schema}"
        )


@dataclass(frozen=True)
class PermutationIndex:
    """One `Space` per vector dimension, since inner products require equal dimensions."""

    spaces: Sequence[Space]

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self:
        """Build an index from the `vec_id` and `embedding` columns, ignoring any others.

        Rows are dropped if the id or vector is null, or if the vector is all zeros or contains a
        null or non-finite value. Rows are deduplicated by id, keeping the lexicographically
        smallest vector. Raises if there are more than `MAX_DISTINCT_DIMENSIONS` vector dimensions.
        """
        vectors = checkpoint_and_release(_select_valid_vectors(embeddings))
        dims = vectors.select(F.size("vector")).distinct()
        dims = collect_at_most(
            dims, MAX_DISTINCT_DIMENSIONS, "different lengths of vector"
        )
        return cls(
            [
                Space.build(_filter_by_dimension(vectors, dim), settings)
                for (dim,) in sorted(dims)
            ]
        )

    def search(
        self, queries: DataFrame, k: int, target_recall: float = 0.97
    ) -> DataFrame:
        """Return the approximate top `k` per valid query: `query_id`, `rank`, `vec_id`, `score`.

        The score is the double-precision inner product, and ties go to the smaller id. A query's
        own id is excluded. If fewer than `k` other vectors of its dimension are indexed, all are
        returned. An empty index or query set returns no rows.
        """
        spark = queries.sparkSession
        output_path = scratch_folder(spark, "neighbours")
        create_small_table(spark, [], RESULT_SCHEMA).write.parquet(output_path)
        for index in self.spaces:
            index.search(
                _filter_by_dimension(
                    _select_valid_vectors(queries), index.pivots.shape[1]
                ),
                k,
                target_recall,
                output_path,
            )
        return spark.read.schema(RESULT_SCHEMA).parquet(output_path)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.filter(F.size("vector") == dim)


def _partition_by_shard(df: DataFrame, shard_rows: int) -> tuple[DataFrame, int]:
    """Repartition into shards by hashed position within each `cell`. Also return the row count."""
    cell_ranges, n_rows = [], 0
    for cell, size in sorted(df.groupBy("cell").count().collect()):
        cell_ranges.append((cell, n_rows, size))
        n_rows += size
    n_shards = math.ceil(n_rows / shard_rows)
    cells_df = broadcast(
        create_small_table(
            df.sparkSession, cell_ranges, "cell int, start long, size long"
        )
    )
    # On recomputation, rounding may move a vector between two pivots to a cell that wasn't counted.
    position_expr = "nvl(start + pmod(xxhash64(id), size), 0)"
    shard_expr = f"int({position_expr} DIV {math.ceil(n_rows / n_shards)}) AS shard"
    sharded_df = df.join(cells_df, "cell", "left").selectExpr(
        shard_expr, "id", "vector"
    )
    return sharded_df.repartitionById(n_shards, "shard"), n_rows


def _search_shards(
    shared: Broadcast,
    n_pivots: int,
    n_probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` matches across this task's shards for each query in the broadcast block.

    Each probed shard reranks at least `k` candidates if it has them, even those below the cutoff.
    """
    if not len(block := shared.value):
        return
    query_ids = block["id"].to_numpy()
    cutoffs = block["cutoff"].to_numpy()
    queries = to_matrix(block["vector"])
    orders = to_matrix(block["order"])
    top_k = [(np.empty(0, np.int64), np.empty(0))] * len(block)
    for shard in _iter_shard_tables(batches):
        ids = shard["id"].to_numpy()
        vectors = to_matrix(shard["vector"])
        shard_permutations = to_matrix(shard["permutation"])
        index = InvertedFile(
            shard_permutations, np.linalg.norm(vectors, axis=1), n_pivots
        )
        has_cell = np.bincount(shard_permutations[:, 0], minlength=n_pivots) > 0
        query_indices = np.flatnonzero(has_cell[orders[:, :n_probes]].any(axis=1))
        min_candidates = min(k + 1, len(ids))
        for query_idx, approx_scores in zip(
            query_indices, index.promises(orders[query_indices])
        ):
            rows = np.flatnonzero(approx_scores >= cutoffs[query_idx])
            if len(rows) < min_candidates:
                rows = np.flatnonzero(
                    approx_scores
                    >= np.partition(approx_scores, -min_candidates)[-min_candidates]
                )
            rows = rows[ids[rows] != query_ids[query_idx]]
            # Unlike matmul, einsum rounds identical vectors the same regardless of row position.
            products = np.einsum(
                "ij,j->i", vectors.take(rows, axis=0), queries[query_idx]
            )
            match_ids, scores = map(
                np.concatenate, zip(top_k[query_idx], (ids[rows], products))
            )
            if len(scores) > k:
                below_top_k = scores < np.partition(scores, -k)[-k]
                match_ids, scores = match_ids[~below_top_k], scores[~below_top_k]
            top_indices = np.lexsort((match_ids, -scores))[:k]
            top_k[query_idx] = match_ids[top_indices], scores[top_indices]
    result_query_ids = np.repeat(query_ids, [len(match_ids) for match_ids, _ in top_k])
    match_ids, scores = map(np.concatenate, zip(*top_k))
    yield pa.record_batch(
        {"query_id": result_query_ids, "vec_id": match_ids, "score": scores}
    )


def _iter_shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into one table per shard. Each shard's rows must be contiguous."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    for _, chunks in groupby(split_by_shard(), key=lambda chunk: chunk["shard"][0]):
        yield pa.Table.from_batches(list(chunks))


register_pickle_by_value(__name__, permutations.__name__)
