"""Distributed histogram aggregation over cached blocks of binned training rows.

Each row has one code per input column: the bin of a numeric value, or the active indicator of a
categorical value. Memory and compute per row therefore don't grow with the number of indicators.

Residuals are summed in fixed point. The sums are exact, so they don't depend on partitioning, and
a node's histogram is exactly its parent's minus its sibling's.

Launching a job costs more than aggregating a few hundred thousand rows, so multiple models, such
as cross-validation folds, share each pass. Each model still has its own rows and bins.
"""

import math
import operator
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unwrap_udt

from loanlens.runtime import (
    checkpoint_table,
    broadcast_with_code,
    register_pickle_by_value,
)
from loanlens.schema import LABEL
from loanlens.settings import TrainingSettings

register_pickle_by_value(__name__)

# A block has fewer than 2 * BLOCK_ROWS rows, and therefore fewer than 2 ** BLOCK_BITS.
BLOCK_ROWS, BLOCK_BITS = 50_000, 17
# Scanning this many rows takes about as long as launching a task.
TASK_ROWS = 250_000
# Above this many tasks, histograms are partially aggregated on the executors first.
MAX_COLLECT_TASKS = 32
# For trees up to this size, testing all rows is cheaper than selecting each node's rows.
SMALL_TREE_NODES = 64
# A joint histogram with this many cells fits in a CPU core's cache.
MAX_JOINT_CELLS = 4096
# Trees between refreshes of the cached margins. Must divide 8, the trees per subsample mask byte.
RECENT_TREES = 4
# Minimum trees between updates of the blocks' base margins, which each refresh starts from.
SETTLED_TREES = 24
# With a serialized storage level, the JVM would decompress every block on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class NodeSplit(NamedTuple):
    """A split of `node` on the bin codes of `column`, with children `left` and `left + 1`.

    Numeric codes go right if greater than `last_left`. Categorical codes go right if they are in
    `codes`, or if they are not in `codes` when `codes_go_left` is set.
    """

    node: int
    left: int
    column: int
    last_left: int = 0
    codes: tuple[int, ...] = ()
    codes_go_left: bool = False

    def goes_right(self, codes: np.ndarray) -> np.ndarray:
        if not self.codes:
            return codes > self.last_left
        if len(self.codes) == 1:
            return (
                codes != self.codes[0] if self.codes_go_left else codes == self.codes[0]
            )
        lookup = np.full(max(self.codes) + 2, self.codes_go_left)
        lookup[list(self.codes)] = not self.codes_go_left
        return lookup.take(codes, mode="clip")


# A fitted tree: its splits, parents first, and each node's contribution to the margin.
BoostingStep = tuple[Sequence[NodeSplit], np.ndarray]
# Columnar arrays with one element per row.
Block = list[np.ndarray]


class HistogramRequest(NamedTuple):
    """A request for the histograms of `nodes`, with their ancestors' splits in `forks`."""

    forks: Sequence[NodeSplit]
    nodes: Sequence[int]


class TrainingInput(NamedTuple):
    """One model's labelled training `rows`, with a one-hot encoded `features` column.

    `thresholds` holds the bin edges of each numeric column, and `widths` the number of indicators
    for each categorical column.
    """

    rows: DataFrame
    n_rows: int
    thresholds: Sequence[np.ndarray]
    widths: Sequence[int]

    @property
    def n_codes(self) -> list[int]:
        return [n + 1 for n in (*map(len, self.thresholds), *self.widths)]

    @property
    def unit(self) -> float:
        """The fixed-point step size for residuals, whose magnitude is at most 4.

        Each block's sum must be exact in a double, and the overall sum must fit in a long.
        """
        row_bits = self.n_rows.bit_length()
        return 2.0 ** -min(51 - min(row_bits, BLOCK_BITS), 60 - row_bits)

    def pieces(self, settings: TrainingSettings) -> DataFrame:
        vector = unwrap_udt("features")
        unpacked_df = self.rows.select(
            LABEL,
            vector["indices"].alias("indices"),
            F.slice(vector["values"], 1, len(self.thresholds)).alias("numbers"),
            expr(_subsample_mask_sql(settings)).alias("draws"),
        )
        return unpacked_df.mapInArrow(
            partial(_bin_batches, self.thresholds, self.widths), "piece binary"
        )


class BinnedRows:
    """Binned training rows and current margins for one or more models.

    Models are indexed by position in `sources`. Blocks stay cached until the context manager
    exits, and lost blocks are recomputed from a checkpoint of the binned data.
    """

    def __init__(
        self, sources: Sequence[TrainingInput], settings: TrainingSettings
    ) -> None:
        self._spark = sources[0].rows.sparkSession
        self._shapes = [(source.n_codes, source.unit) for source in sources]
        tagged_dfs = (
            source.pieces(settings).select(lit(i), "piece")
            for i, source in enumerate(sources)
        )
        # Checkpoint so the binning query plans aren't shipped with every task of every pass.
        pieces = checkpoint_table(reduce(DataFrame.union, tagged_dfs)).rdd
        n_rows = sum(source.n_rows for source in sources)
        n_tasks = min(n_rows // TASK_ROWS + 1, pieces.context.defaultParallelism)
        self._blocks = pieces.coalesce(n_tasks).mapPartitions(_assemble_blocks)
        self._blocks.persist(CACHE_LEVEL)
        # Broadcast the function once, since re-pickling it would add significant time to each pass.
        self._answer = broadcast_with_code(self._spark, partial(_answer, self._shapes))
        self._levels = 1 if n_tasks <= MAX_COLLECT_TASKS else 2
        self._steps: list[list[BoostingStep]] = [[] for _ in sources]
        self._n_settled = 0
        self._replaced: list[RDD] = []
        self._cache_margins()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in (self._scored, self._blocks, *self._replaced):
            rdd.unpersist()

    def add(self, trees: Sequence[BoostingStep]) -> None:
        """Add a fitted tree to each model's margins and advance to the next tree's subsample."""
        for steps, tree in zip(self._steps, trees, strict=True):
            steps.append(tree)
        has_large_tree = any(len(values) > SMALL_TREE_NODES for _, values in trees)
        if has_large_tree or len(self._steps[0]) % RECENT_TREES == 0:
            self._scored.unpersist()
            self._cache_margins()

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, np.ndarray]:
        """Aggregate subsample row counts and residual sums for each model's requested nodes.

        The axes are statistic (count or sum), node and cell. Cell 0 holds the node totals,
        followed by one cell per bin code of each column.
        """
        aggregate_fn = self._answer
        tree_no = len(self._steps[0])
        payloads = {
            model_idx: [
                ([*map(tuple, splits)], rest)
                for splits, rest in (*steps[self._n_cached :], request)
            ]
            for model_idx, steps in enumerate(self._steps)
            if (request := requests.get(model_idx))
        }
        block_histograms = self._scored.mapPartitions(
            lambda blocks: aggregate_fn.value(tree_no, payloads, blocks)
        )
        histograms = block_histograms.treeReduce(_merge_histograms, self._levels)
        while self._replaced:
            self._replaced.pop().unpersist()
        return histograms

    def _cache_margins(self) -> None:
        """Cache the current margins, keeping only the subsample mask byte needed next.

        Older trees are merged into the blocks' base margins to avoid traversing them repeatedly.
        The interval between merges increases, so lineage grows logarithmically with tree count.
        """
        self._n_cached = n_trees = len(self._steps[0])
        if n_trees - self._n_settled >= max(SETTLED_TREES, self._n_settled // 4):
            self._replaced.append(self._blocks)
            self._blocks, self._n_settled = self._with_all_trees(slice(None)), n_trees
        self._scored = self._with_all_trees(slice(n_trees // 8, n_trees // 8 + 1))

    def _with_all_trees(self, mask_slice: slice) -> RDD:
        # Broadcast the trees. A closure would ship them in the lineage of every later pass.
        pending_steps = broadcast_with_code(
            self._spark, [steps[self._n_settled :] for steps in self._steps]
        )
        n_columns = [len(n_codes) for n_codes, _ in self._shapes]

        def score_partition(
            blocks: Iterable[tuple[int, Block]],
        ) -> Iterator[tuple[int, Block]]:
            for model_idx, block in blocks:
                yield model_idx, _update_margins(
                    pending_steps.value[model_idx],
                    n_columns[model_idx],
                    mask_slice,
                    block,
                )

        return self._blocks.mapPartitions(score_partition).persist(CACHE_LEVEL)


def _merge_histograms(
    first: dict[int, np.ndarray], second: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return first | {
        model_idx: first.get(model_idx, 0) + sums for model_idx, sums in second.items()
    }


def _subsample_mask_sql(settings: TrainingSettings) -> str:
    """Build SQL for a row's subsample mask, as bytes with one bit per tree. Seeds match MLlib's."""
    bits = [
        f"IF(rand({settings.seed + tree_no + 1}) < {settings.subsample!r}D, {1 << tree_no % 8}, 0)"
        for tree_no in range(settings.trees)
    ]
    byte_exprs = (
        " + ".join(bits[start : start + 8]) for start in range(0, len(bits), 8)
    )
    return f"array({', '.join(byte_exprs)})"


def _bin_batches(
    thresholds: Sequence[np.ndarray],
    widths: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize batches as per-column codes, -1/+1 labels and subsample mask bytes."""
    offsets = np.array(list(accumulate(widths, initial=len(thresholds))))
    for input_batch in batches:
        for start in range(0, len(input_batch), BLOCK_ROWS):
            batch = input_batch.slice(start, BLOCK_ROWS)
            numeric_values, slots, masks = (
                batch[name].flatten().to_numpy()
                for name in ("numbers", "indices", "draws")
            )
            if not np.isfinite(numeric_values).all():
                raise ValueError(
                    "Trees can't be fitted on numbers that are NaN or infinite"
                )
            bins = map(
                np.searchsorted, thresholds, numeric_values.reshape(len(batch), -1).T
            )
            row_indices = np.repeat(
                np.arange(len(batch)), batch["indices"].value_lengths().to_numpy()
            )
            row_indices = row_indices[slots >= offsets[0]]
            slots = slots[slots >= offsets[0]]
            columns = np.searchsorted(offsets, slots, side="right") - 1
            category_codes = np.zeros((len(widths), len(batch)), np.int32)
            category_codes[columns, row_indices] = slots - offsets[columns] + 1
            dtypes = map(np.min_scalar_type, (*map(len, thresholds), *widths))
            arrays = [
                codes.astype(dtype)
                for codes, dtype in zip((*bins, *category_codes), dtypes)
            ]
            arrays.append(
                2 * batch[LABEL].to_numpy(zero_copy_only=False).astype(np.int8) - 1
            )
            arrays.extend(masks.reshape(len(batch), -1).T.astype(np.uint8))
            yield pa.record_batch({"piece": [pickle.dumps(arrays)]})


def _assemble_blocks(
    pieces: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, Block]]:
    """Concatenate each model's serialized batches into blocks and append zeroed margins."""

    def build_block(batches: list[Block]) -> Block:
        arrays = list(map(np.concatenate, zip(*batches)))
        return [*arrays, np.zeros(len(arrays[0]))]

    for model_idx, group in groupby(pieces, operator.itemgetter(0)):
        buffer = []
        for _, serialized in group:
            buffer.append(pickle.loads(serialized))
            if sum(len(arrays[0]) for arrays in buffer) >= BLOCK_ROWS:
                yield model_idx, build_block(buffer)
                buffer = []
        if buffer:
            yield model_idx, build_block(buffer)


def _update_margins(
    steps: Sequence[BoostingStep], n_columns: int, mask_slice: slice, block: Block
) -> Block:
    """Add tree predictions to a block's margins, keeping only the mask bytes in `mask_slice`."""
    codes, (labels, *masks, margins) = block[:n_columns], block[n_columns:]
    margins = margins.copy()
    for splits, values in steps:
        margins += values.take(_descend(splits, codes, len(labels)))
    return [*codes, labels, *masks[mask_slice], margins]


def _answer(
    shapes: Sequence[tuple[Sequence[int], float]],
    tree_no: int,
    asked: Mapping[int, Sequence[tuple]],
    blocks: Iterable[tuple[int, Block]],
) -> Iterator[dict[int, np.ndarray]]:
    """Compute the requested histograms for each block in a partition.

    `asked` maps each model to its recent boosting steps and its request, with splits as tuples.
    """
    for model_idx, block in blocks:
        if model_idx in asked:
            *recent_steps, request = (
                ([NodeSplit(*split) for split in splits], rest)
                for splits, rest in asked[model_idx]
            )
            yield {
                model_idx: _compute_block_histograms(
                    recent_steps, tree_no, *request, *shapes[model_idx], block
                )
            }


def _compute_block_histograms(
    recent_steps: Sequence[BoostingStep],
    tree_no: int,
    forks: Sequence[NodeSplit],
    node_ids: Sequence[int],
    n_codes: Sequence[int],
    unit: float,
    block: Block,
) -> np.ndarray:
    *codes, labels, mask, margins = block
    leaf_ids = _descend(forks, codes, len(labels))
    is_selected = mask & (1 << tree_no % 8) > 0
    index_by_node = np.full(max(node_ids) + 2, -1)
    index_by_node[node_ids] = np.arange(len(node_ids))
    if max(node_ids) < SMALL_TREE_NODES:
        is_selected &= reduce(
            operator.or_, (leaf_ids == node_id for node_id in node_ids)
        )
    else:
        is_selected &= index_by_node.take(leaf_ids, mode="clip") >= 0
    rows = np.flatnonzero(is_selected)
    node_indices = index_by_node.take(leaf_ids.take(rows))
    residuals = labels.take(rows).astype(float)
    # The first tree fits the -1/+1 labels directly. Later trees fit the negative loss gradient.
    if tree_no:
        margin_updates = (
            values.take(_descend(splits, codes, len(labels))[rows])
            for splits, values in recent_steps
        )
        exponents = 2 * residuals * reduce(operator.add, margin_updates, margins[rows])
        residuals *= 4 / (1 + np.exp(np.minimum(exponents, 700)))
    # Pack each row's count and residual into a complex number to sum both in one operation.
    weights = np.ones(len(rows), complex)
    weights.imag = np.rint(residuals * (1 / unit))

    column_hists = []
    for columns in _bundle_columns(
        n_codes, min(MAX_JOINT_CELLS, len(rows) // 4) // len(node_ids)
    ):
        joint_codes = codes[columns[0]]
        sizes = [n_codes[column] for column in columns]
        for column in columns[1:]:
            joint_codes = joint_codes * np.uint16(n_codes[column]) + codes[column]
        sums = _weighted_histogram(
            node_indices,
            len(node_ids),
            joint_codes.take(rows),
            math.prod(sizes),
            weights,
        )
        for size in sizes[:-1]:
            sums = sums.reshape(len(node_ids), size, -1)
            column_hists.append(sums.sum(axis=2))
            sums = sums.sum(axis=1)
        column_hists.append(sums)
    first_hist = (
        column_hists[0]
        if column_hists
        else _weighted_histogram(node_indices, len(node_ids), 0, 1, weights)
    )
    cells = np.hstack([first_hist.sum(axis=1, keepdims=True), *column_hists])
    return np.array([cells.real, cells.imag], dtype=np.int64)


def _bundle_columns(n_codes: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group low-cardinality columns so they can share a joint histogram that is then marginalized."""
    groups, n_cells = [], math.inf
    for column, cardinality in enumerate(n_codes):
        if (n_cells := n_cells * cardinality) > max_cells:
            groups.append([])
            n_cells = cardinality
        groups[-1].append(column)
    return groups


def _weighted_histogram(
    node_indices: np.ndarray,
    n_nodes: int,
    codes: np.ndarray | int,
    n_codes: int,
    weights: np.ndarray,
) -> np.ndarray:
    cells = np.empty(len(node_indices), np.intp)
    cells[:] = codes
    if n_nodes > 1:
        cells += node_indices * n_codes
    sums = np.zeros(n_nodes * n_codes, complex)
    np.add.at(sums, cells, weights)
    return sums.reshape(n_nodes, n_codes)


def _descend(
    forks: Sequence[NodeSplit], codes: Sequence[np.ndarray], n_rows: int
) -> np.ndarray:
    """Traverse the splits and return the ID of the final node each row reaches."""
    if all(split.left < SMALL_TREE_NODES for split in forks):
        node_ids = np.zeros(n_rows, np.uint8)
        for split in forks:
            offsets = split.goes_right(codes[split.column]).view(np.uint8) + (
                split.left - split.node
            )
            node_ids += offsets * (node_ids == split.node).view(np.uint8)
        return node_ids
    rows_by_node = {0: np.arange(n_rows)}
    for split in forks:
        rows = rows_by_node.pop(split.node)
        is_right = split.goes_right(codes[split.column].take(rows))
        rows_by_node[split.left], rows_by_node[split.left + 1] = (
            rows[~is_right],
            rows[is_right],
        )
    node_ids = np.empty(n_rows, np.intp)
    for node_id, rows in rows_by_node.items():
        node_ids[rows] = node_id
    return node_ids
