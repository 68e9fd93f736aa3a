"""Exact Jaccard similarity self-join on word shingles, returning clusters instead of pairs.

Signature trees verify every match. Over a whole corpus their upper-level bitmaps would saturate, so
the corpus is first split into blocks such that any two similar sets share at least one block:

1. A cheap prefilter on a hash-ordered prefix of each set drops documents that overlap too little
   with the rest of the corpus. The remaining sets are deduplicated.
2. Shingles are sorted by ascending frequency. Similar sets must share one of their rarest shingles
   (prefix filtering, Chaudhuri et al., 2006). For each of those, a set is assigned to the block
   keyed by the minimum id containing that shingle. Near-duplicates agree on that id, so each set
   belongs to few blocks. Common passages sort last and create no blocks.
3. Each block is split into chunks of bounded size, and each chunk's tree is self-joined. The
   block's most typical set (the hub) is replicated to all its chunks, which connects large groups
   of near-duplicates.
4. In split blocks, sets outside the hub's cluster are compared against the other chunks.

No step drops a pair that could be similar. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    log,
    max_by,
    monotonically_increasing_id,
    xxhash64,
)

from loanlens.llm import signature_tree
from loanlens.llm.components import connected_components
from loanlens.llm.frames import checkpoint_and_release
from loanlens.runtime import (
    broadcast_if_small,
    checkpoint_table,
    register_pickle_by_value,
)

CHUNK_SHINGLES = 1 << 19
# Fixed cost added to each set's shingle count, which also bounds the number of sets per chunk.
SET_OVERHEAD = 256


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard index of their `width`-word shingles is at least `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words has one shingle, and a text with no words has none.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingle hashes of a UTF-8 text, in ascending order."""
        words = (text or b"").lower().split()
        windows = zip(*(words[k:] for k in range(min(self.width, len(words)))))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(b" ".join, windows)), np.uint64
        )
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def screen(self, size: int) -> tuple[int, int]:
        """Return a set's prefix length and the minimum overlap with a similar set's prefix.

        At most size - least_overlap of a set's shingles are missing from a similar set, so a prefix
        that is m shingles longer than that contains their first m common shingles.
        """

        def prefix_extension(size: int) -> int:
            return min(size // 16 + 4, self.least_overlap(size))

        min_overlap = self.least_overlap(size)
        return size - min_overlap + prefix_extension(size), prefix_extension(
            min_overlap
        )


def cluster_near_duplicates(
    docs: DataFrame,
    config: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster).

    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    get a null component. Rows that share an id form one node, with the edges of all their texts.
    The threshold is inclusive and texts are not truncated. Empty input returns no rows, and other
    columns are ignored. Each task holds two chunks of about `chunk_shingles` shingles at a time.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = checkpoint_table(_build_shingle_sets(texts, config, whole=False))
    candidates = texts.join(
        broadcast_if_small(_filter_candidates(sketches)), "id", "left_semi"
    )
    shingle_sets = checkpoint_and_release(
        _build_shingle_sets(candidates, config, whole=True)
        .filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("id").alias("id"), first("shingles").alias("shingles"))
        .withColumn("set_no", monotonically_increasing_id())
    )
    members = _assign_blocks(shingle_sets, config)
    chunk_labels = _link_within_chunks(members, config, chunk_shingles)
    canonical_ids = broadcast_if_small(
        shingle_sets.select("fingerprint", col("id").alias("label"))
    )
    edges = chunk_labels.select("id", "label").union(
        sketches.join(canonical_ids, "fingerprint").select("id", "label")
    )
    if chunk_labels.filter("was_cut AND NOT with_hub").count():
        edges = edges.union(
            _link_across_chunks(members, chunk_labels, config, chunk_shingles)
        )

    components = connected_components(edges).withColumnRenamed("node", "id")
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(parent, id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster from `cluster_near_duplicates`.

    Duplicate rows of that document are removed. All columns and all rows with a null id are kept.
    """
    duplicate_ids = broadcast_if_small(
        cluster_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(expr("min(component_id) = doc_id AS stays"), count("*").alias("n_rows"))
        .filter("NOT stays OR n_rows > 1")
    )
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    retained_ids = duplicate_ids.filter("stays")
    if not retained_ids.count():
        return unique_docs
    return unique_docs.union(
        docs.join(retained_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _build_shingle_sets(texts: DataFrame, config: Similarity, whole: bool) -> DataFrame:
    """Return each text's set size, fingerprint and shingles (only the prefix unless `whole`)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            min_overlaps = []
            fingerprints = []
            shingle_arrays = []
            for text in batch["text"]:
                shingles = config.shingles(text.as_py())
                prefix_length, min_overlap = config.screen(len(shingles))
                sizes.append(len(shingles))
                min_overlaps.append(min_overlap)
                fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                shingle_arrays.append(
                    shingles if whole else shingles[:prefix_length].copy()
                )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": pa.array(sizes, pa.int64()),
                    "needed": pa.array(min_overlaps, pa.int64()),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": pa.array(shingle_arrays, pa.list_(pa.int64())),
                }
            )

    schema = "id long, size long, needed long, fingerprint binary, shingles array<long>"
    return texts.select("id", col("text").cast("binary")).mapInArrow(
        shingle_batches, schema
    )


def _filter_candidates(sketches: DataFrame) -> DataFrame:
    """Return the ids whose prefix shares enough shingles with other documents' prefixes.

    Subtracting unshared shingles from the total avoids a join, since each maps to exactly one id.
    """
    sketches = sketches.filter("id IS NOT NULL AND size > 0")
    unshared = (
        sketches.select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .selectExpr("id", "-1 AS n", "NULL AS needed")
    )
    return checkpoint_and_release(
        sketches.select("id", F.size("shingles").alias("n"), "needed")
        .union(unshared)
        .groupBy("id")
        .agg(expr("sum(n) >= min(needed) AS passes"))
        .filter("passes")
        .select("id")
    )


def _assign_blocks(shingle_sets: DataFrame, config: Similarity) -> DataFrame:
    """Return one row per set and `block`, with the `shingles` it may share within that block.

    A pair only needs to be found in the block of its rarest common shingle. Each row therefore
    omits shingles rarer than the one that assigned it to the block, and shingles unique to the set.
    """
    postings = shingle_sets.select(
        "set_no", "id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = checkpoint_and_release(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.min("id").alias("block"))
        .filter("n_holders > 1")
    )
    numer, denom = config.threshold.as_integer_ratio()
    prefix_length = expr(
        f"size(by_rarity) - (size * {numer} + {denom - 1}) DIV {denom} + 1"
    )
    ordered_sets = checkpoint_and_release(
        postings.join(shared_shingles.hint("merge"), "shingle")
        .groupBy("set_no", "id", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(n_holders, shingle, block))) AS by_rarity"
            ),
            F.sum("n_holders").alias("n_shared"),
        )
        .filter(prefix_length > 0)
        .select(
            "set_no",
            "id",
            "size",
            (col("n_shared") / col("size")).alias("typicality"),
            col("by_rarity.shingle").alias("shingles"),
            F.slice("by_rarity.block", 1, prefix_length.cast("int")).alias("blocks"),
        )
    )
    first_position = array_position("blocks", col("block")).cast("int")
    return (
        ordered_sets.withColumn("block", explode(array_distinct("blocks")))
        .withColumn("reach", F.size("shingles") - first_position + 1)
        .withColumn("shingles", F.slice("shingles", -col("reach"), col("reach")))
        .drop("blocks")
    )


def _link_within_chunks(
    members: DataFrame, config: Similarity, chunk_shingles: int
) -> DataFrame:
    """Assign each member a cluster `label` within its chunk and flag those in the hub's cluster."""
    blocks = members.groupBy("block").agg(
        count("*").alias("n_sets"),
        _n_chunks(chunk_shingles),
        max_by("set_no", "typicality").alias("hub"),
    )
    chunks_sql = "IF(set_no = hub, sequence(0L, n_chunks - 1), array(pmod(xxhash64(id), n_chunks)))"
    chunked = members.join(
        broadcast_if_small(blocks.filter("n_sets > 1")), "block"
    ).selectExpr(
        "block",
        f"explode({chunks_sql}) AS chunk",
        "set_no",
        "id",
        "size",
        "shingles",
        "set_no = hub AS is_hub",
        "n_chunks > 1 AS was_cut",
    )

    def link_chunk(chunk: pa.Table) -> pa.Table:
        linker = signature_tree.SimilarityLinker(config.threshold)
        leaves = _build_leaves(chunk, "id")
        hub = leaves[chunk["is_hub"].to_pylist().index(True)]
        tree = linker.build(leaves)
        linker.traverse(tree, hub)
        linker.traverse(tree, tree)
        cluster_ids = np.array([linker.class_of(leaf.label) for leaf in leaves])
        in_hub_cluster = cluster_ids == linker.class_of(hub.label)
        return (
            chunk.select(["block", "set_no", "id", "was_cut"])
            .append_column(
                "label", pa.array(np.where(in_hub_cluster, hub.label, cluster_ids))
            )
            .append_column("with_hub", pa.array(in_hub_cluster))
        )

    schema = "block long, set_no long, id long, was_cut boolean, label long, with_hub boolean"
    return checkpoint_and_release(
        _repartition_and_group(chunked, "block", "chunk").applyInArrow(
            link_chunk, schema
        )
    )


def _link_across_chunks(
    members: DataFrame, chunk_labels: DataFrame, config: Similarity, chunk_shingles: int
) -> DataFrame:
    """Find matches between different chunks of a block and return them as pairs of labels.

    This implements the upper levels of the tree traversal. Each block's sets are bucketed into a
    few dozen branches by size, `slack` and membership in the hub's cluster. Two sets can only be
    similar if their slacks sum to at least 0. Branch pairs that satisfy the slack and overlap
    bounds are compared chunk by chunk.
    """
    numer, denom = config.threshold.as_integer_ratio()
    labels = (
        chunk_labels.filter("was_cut")
        .select("block", "set_no", "label", "with_hub")
        .distinct()
    )
    size_bucket = floor(log("size") / math.log(1.25))
    bucketed_members = checkpoint_table(
        members.join(broadcast_if_small(labels), ["block", "set_no"])
        .withColumn("slack", expr(f"{numer + denom}L * reach - {2 * numer} * size"))
        .withColumn("branch", xxhash64(size_bucket, col("slack") >= 0, "with_hub"))
    )
    branches = bucketed_members.groupBy("block", "branch", "with_hub").agg(
        F.min("size").alias("least_size"),
        F.max("reach").cast("long").alias("reach"),
        F.max("slack").alias("slack"),
        _n_chunks(chunk_shingles),
    )
    max_overlap = "least(a.reach, b.reach)"
    branch_pairs = (
        branches.alias("a")
        .join(branches.alias("b"), "block")
        .filter("a.branch <= b.branch AND NOT (a.with_hub AND b.with_hub)")
        .filter("a.slack + b.slack >= 0")
        .filter(
            f"{numer + denom} * {max_overlap} >= {numer} * (a.least_size + b.least_size)"
        )
        .selectExpr(
            "block",
            "a.branch AS left_branch",
            "b.branch AS right_branch",
            """stack(2,
                true, a.branch, a.n_chunks, b.n_chunks,
                false, b.branch, b.n_chunks, a.n_chunks
            ) AS (is_left, branch, n_own, n_other)""",
        )
    )
    pair_keys = ["block", "left_branch", "right_branch", "left_chunk", "right_chunk"]
    chunk_pairs = (
        bucketed_members.join(broadcast_if_small(branch_pairs), ["block", "branch"])
        .selectExpr("*", "pmod(xxhash64(id), n_own) AS own")
        .selectExpr("*", "explode(sequence(0L, n_other - 1)) AS other")
        .selectExpr("*", "IF(is_left, own, other) AS left_chunk")
        .selectExpr("*", "IF(is_left, other, own) AS right_chunk")
        .filter("left_branch != right_branch OR left_chunk <= right_chunk")
        .select(*pair_keys, "is_left", "label", "size", "shingles")
    )

    def link_chunk_pair(chunk_pair: pa.Table) -> pa.Table:
        linker = signature_tree.SimilarityLinker(config.threshold)
        sides: tuple[list, list] = ([], [])
        for leaf, is_left in zip(
            _build_leaves(chunk_pair, "label"), chunk_pair["is_left"].to_pylist()
        ):
            sides[is_left].append(leaf)
        if all(sides):
            linker.traverse(*map(linker.build, sides))
        linked = list(linker.parents)
        cluster_ids = [linker.class_of(label) for label in linked]
        return pa.table(
            [pa.array(ids, pa.int64()) for ids in (linked, cluster_ids)],
            ["id", "label"],
        )

    return _repartition_and_group(chunk_pairs, *pair_keys).applyInArrow(
        link_chunk_pair, "id long, label long"
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by all keys. Otherwise Spark would keep a joined block in one task."""
    return df.repartition(*keys).groupBy(*keys)


def _n_chunks(chunk_shingles: int) -> Column:
    return ceil(F.sum(col("reach") + SET_OVERHEAD) / chunk_shingles).alias("n_chunks")


def _build_leaves(shingle_sets: pa.Table, label_col: str) -> list[signature_tree.Node]:
    return signature_tree.build_leaves(
        shingle_sets[label_col].to_pylist(),
        shingle_sets["size"].to_pylist(),
        pc.list_flatten(shingle_sets["shingles"]).to_numpy(),
        pc.list_value_length(shingle_sets["shingles"]).to_numpy(),
    )


register_pickle_by_value(__name__, signature_tree.__name__)
