"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split (Ding et al., 2024). Pieces are hashed into buckets
("lanes") of a fixed expected size, so each lane is a representative sample of the corpus with no
skew by source or duplicate cluster. Each lane is packed independently, longest piece first.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanlens.llm.frames import index_array, words_with_whitespace, word_count
from loanlens.runtime import register_pickle_by_value

PLACEMENT_SCHEMA = (
    "sequence_id long, offset long, doc_id long, source string, cluster long, "
    "piece int, start long, size long, text string"
)
LANE_BITS = 32
TASKS_PER_CORE, TASK_BYTES = 8, 128 << 20


@dataclass(frozen=True)
class PackingConfig:
    """A sequence holds up to `capacity` words, `max_per_source` pieces per source (None for no
    limit), and one piece per duplicate cluster. Each lane has about `lane_pieces` pieces.

    The per-source limit assumes a diverse corpus. With a single source and texts of about 400
    words, sequences end up only two-thirds full.
    """

    capacity: int = 2048
    max_per_source: int | None = 4
    lane_pieces: int = 4096


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents and return one row per piece, with its `sequence_id` and word `offset`.

    Each row also has `doc_id`, `source`, the `cluster` hash, the `piece` index, the `start` word
    offset in the document, `size` in words and `text`. Concatenating a document's pieces restores
    its text. `cluster` identifies duplicate documents and defaults to an exact match on text.

    Null text and text without words produce no pieces. A null source or cluster never conflicts,
    and null ids are passed through. Duplicate rows go to separate sequences. Ties are broken by
    smallest id and earliest sequence. Empty input returns no rows. Other columns are dropped.
    Sequence ids are not contiguous.
    """
    cluster = col("text") if cluster is None else cluster
    sized_docs = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        when(cluster.isNotNull(), xxhash64(cluster)).alias("cluster"),
        "text",
        word_count(col("text")).alias("n_words"),
    )
    # A word plus its separator is at least two bytes, which bounds the piece count without tokenizing.
    max_pieces = F.sum(ceil((octet_length("text") + 1) / (2 * config.capacity)))
    n_pieces, n_bytes = docs.agg(max_pieces, F.sum(octet_length("text"))).first()
    n_lanes = math.ceil((n_pieces or 1) / config.lane_pieces)
    start = col("piece").cast("long") * config.capacity
    pieces = (
        sized_docs.select(
            "*",
            posexplode(_split_into_pieces(config.capacity)).alias(
                "piece", "piece_text"
            ),
        )
        .withColumns({"start": start, "text": col("piece_text")})
        .withColumn("size", least(col("n_words") - col("start"), lit(config.capacity)))
        .withColumn(
            "lane", expr(f"int(pmod(xxhash64(doc_id, piece, text), {n_lanes}))")
        )
        .drop("piece_text", "n_words")
    )
    # Lanes are similar in size, so round-robin assignment balances tasks better than hashing.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_lanes, max(TASKS_PER_CORE * cores, math.ceil((n_bytes or 0) / TASK_BYTES))
    )
    lanes = pieces.repartitionById(n_tasks, "lane").groupBy("lane")
    return lanes.applyInArrow(lambda lane: _pack_lane(lane, config), PLACEMENT_SCHEMA)


def concat_sequences(placements: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Aggregate pieces in offset order into `doc_ids`, `size` and `text` per `sequence_id`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return placements.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        F.sum("size").alias("size"),
        array_join(pieces["text"], separator).alias("text"),
    )


class Bin:
    """An open sequence. Bit s of `sources[k]` is set if it has more than k pieces from source s."""

    __slots__ = ("clusters", "sources")

    def __init__(self, max_per_source: int) -> None:
        self.clusters = 0
        self.sources = [0] * max_per_source

    def conflicts(self, source: int, cluster: int) -> int:
        return self.sources[-1] & source or self.clusters & cluster

    def add(self, source: int, cluster: int) -> None:
        self.clusters |= cluster
        for level, bitmap in enumerate(self.sources):
            if not bitmap & source:
                self.sources[level] |= source
                return


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    config: PackingConfig,
) -> list[tuple[int, int]]:
    """Assign each item in order to the tightest eligible bin and return its (bin index, offset).

    Sources and clusters are single-bit masks, or 0 for none. Open bins are sorted by free space.
    The search starts at the first bin with enough space and skips any bin that conflicts.
    """
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source = source if config.max_per_source else 0
        for rank in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            if not bins[open_bins[rank][1]].conflicts(source, cluster):
                free_space, bin_index = open_bins.pop(rank)
                break
        else:
            free_space, bin_index = config.capacity, len(bins)
            bins.append(Bin(config.max_per_source or 1))
        bins[bin_index].add(source, cluster)
        placements.append((bin_index, config.capacity - free_space))
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return placements


def _split_into_pieces(capacity: int) -> Column:
    """Split `text` into pieces of `capacity` words. The last piece may be shorter."""
    n_pieces = ceil(col("n_words") / capacity).cast("int")

    def build_pieces(words: Column) -> Column:
        return transform(
            index_array(n_pieces),
            lambda k: array_join(F.slice(words, k * capacity + 1, capacity), ""),
        )

    # Wrap the words in a one-element array so the text is tokenized once, not once per piece.
    pieces = flatten(transform(array(words_with_whitespace(col("text"))), build_pieces))
    return when(n_pieces == 1, array("text")).when(n_pieces > 1, pieces)


def _pack_lane(lane: pa.Table, config: PackingConfig) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster", "text")
    ]
    lane = lane.sort_by([("size", "descending"), *tiebreakers])
    sizes = lane["size"].to_pylist()
    placements = pack_best_fit(
        sizes,
        _encode_as_bitmasks(lane["source"]),
        _encode_as_bitmasks(lane["cluster"]),
        config,
    )
    first_id = lane["lane"][0].as_py() << LANE_BITS
    return (
        lane.drop_columns("lane")
        .append_column(
            "sequence_id", pa.array([first_id + n for n, _ in placements], pa.int64())
        )
        .append_column(
            "offset", pa.array([offset for _, offset in placements], pa.int64())
        )
    )


def _encode_as_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a lane as a unique single-bit mask, and null as 0."""
    codes = pc.dictionary_encode(values.combine_chunks()).indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


register_pickle_by_value(__name__)
