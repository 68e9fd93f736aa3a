"""Gradient-boosted trees with log loss, trained level by level on Spark-aggregated histograms.

Binning, subsampling, gains and leaf values follow MLlib's `GBTClassifier`, and the result is an
MLlib model. MLlib stores and scans one bin per row and one-hot indicator, whereas `histograms`
needs only one per row and input column. Ties between splits go to the lowest feature index.
"""

import json
import time
import uuid
from collections.abc import Generator, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

from loanlens.models.histograms import (
    BinnedRows,
    NodeSplit,
    HistogramRequest,
    TrainingInput,
    BoostingStep,
)
from loanlens.models.vectors import VectorLayout
from loanlens.runtime import run_concurrently, scratch_folder, create_small_table
from loanlens.settings import TrainingSettings
from loanlens.sources.storage import write_bytes

# Thresholds for n bins are estimated from a sample of n * n rows, clipped to these bounds.
MIN_EDGE_SAMPLE, MAX_EDGE_SAMPLE = 10_000, 1 << 18
# A tree level with more histogram cells than this is aggregated in multiple passes.
PASS_CELLS = 1 << 19

_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass
class _Node:
    """A tree node with its row count, mean residual and path from the root (`way`).

    `fork` is the node's split on bin codes, and `split` is its equivalent on MLlib vectors.
    """

    n_rows: int
    mean: float
    way: Sequence[NodeSplit] = ()
    gain: float = -1.0
    fork: NodeSplit | None = None
    split: tuple[int, Sequence[float], int] = (-1, (), -1)


class BoostingProblem(NamedTuple):
    """An estimator, its vector layout, and checkpointed training rows with one-hot `features`."""

    learner: GBTClassifier
    rows: DataFrame
    n_rows: int
    layout: VectorLayout


def fit_boosted_models(
    problems: Sequence[BoostingProblem], settings: TrainingSettings
) -> list[GBTClassificationModel]:
    """Fit one model per problem in shared passes, with the same results as separate fits."""
    if min(settings.trees, settings.min_leaf_rows) < 1 or not 0 <= settings.depth <= 30:
        raise ValueError(
            "Boosting needs a tree, a row per leaf, and a depth from 0 to 30"
        )
    if not (0 < settings.learning_rate <= 1 and 0 < settings.subsample <= 1):
        raise ValueError(
            "The learning rate and the subsample must be above 0 and at most 1"
        )
    spark = problems[0].rows.sparkSession

    def build_training_input(problem: BoostingProblem) -> TrainingInput:
        learner, df, n_rows, layout = problem
        thresholds = _compute_bin_thresholds(
            df, n_rows, layout.n_numbers, learner.getMaxBins(), settings.seed
        )
        return TrainingInput(df, n_rows, thresholds, layout.widths)

    def to_boosting_step(tree: Sequence[_Node], weight: float) -> BoostingStep:
        splits = sorted(node.fork for node in tree if node.fork)
        return splits, weight * np.array([node.mean for node in tree])

    sources = run_concurrently(
        spark, [partial(build_training_input, problem) for problem in problems]
    )
    growers = [
        _Grower(source, problem.layout, settings)
        for source, problem in zip(sources, problems)
    ]
    weights = [1.0] + [float(settings.learning_rate)] * (settings.trees - 1)
    with BinnedRows(sources, settings) as binned:
        for weight in weights:
            _run_boosting_round(growers, binned)
            binned.add(
                [to_boosting_step(grower.trees[-1], weight) for grower in growers]
            )
    conversion_tasks = [
        partial(
            _to_mllib_model,
            spark,
            problem.learner,
            grower.trees,
            weights,
            len(problem.layout.first_slots),
        )
        for problem, grower in zip(problems, growers)
    ]
    return run_concurrently(spark, conversion_tasks)


def _run_boosting_round(growers: Sequence["_Grower"], binned: BinnedRows) -> None:
    """Grow one tree per model, batching histogram requests into passes based on `PASS_CELLS`."""
    generators = [grower.grow() for grower in growers]
    pending = dict(enumerate(map(next, generators)))
    while pending:
        sizes = [
            len(request.nodes) * growers[i].n_cells for i, request in pending.items()
        ]
        batch = [
            i
            for i, offset in zip(pending, accumulate(sizes, initial=0))
            if offset < PASS_CELLS
        ]
        for model_idx, histograms in binned.histograms(
            {i: pending.pop(i) for i in batch}
        ).items():
            with suppress(StopIteration):
                pending[model_idx] = generators[model_idx].send(histograms)


def _compute_bin_thresholds(
    df: DataFrame, n_rows: int, n_numbers: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute approximate quantile bin thresholds per numeric feature, midway between values."""
    if not n_numbers:
        return []
    n_bins = min(n_bins, n_rows)
    fraction = min(np.clip(n_bins**2, MIN_EDGE_SAMPLE, MAX_EDGE_SAMPLE) / n_rows, 1)
    numeric_values = F.slice(unwrap_udt("features")["values"], 1, n_numbers)
    sample = (
        df.sample(float(fraction), seed)
        .select(numeric_values)
        .toArrow()[0]
        .combine_chunks()
    )

    def find_thresholds(column: np.ndarray) -> np.ndarray:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) <= n_bins:
            return midpoints
        cumulative_counts = np.cumsum(counts).tolist()
        selected = []
        target = stride = len(column) / n_bins
        for i, (count, next_count) in enumerate(
            zip(cumulative_counts, cumulative_counts[1:])
        ):
            if abs(count - target) < abs(next_count - target):
                selected.append(i)
                target += stride
        return midpoints[selected]

    return list(
        map(find_thresholds, sample.flatten().to_numpy().reshape(-1, n_numbers).T)
    )


class _Grower:
    """Grows trees from histograms. Each feature is a numeric column or a bundle of indicators."""

    def __init__(
        self, source: TrainingInput, layout: VectorLayout, settings: TrainingSettings
    ) -> None:
        self.unit = source.unit
        self.thresholds = source.thresholds
        self.settings = settings
        self.trees: list[list[_Node]] = []
        # Each feature is an input column index and the range of bin codes it covers.
        numeric_features = [
            (column, range(len(edges) + 1))
            for column, edges in enumerate(self.thresholds)
        ]
        bundles = [
            (column, range(start, min(start + layout.bundle_size, width + 1)))
            for column, width in enumerate(layout.widths, len(numeric_features))
            for start in range(1, width + 1, layout.bundle_size)
        ]
        self.features = numeric_features + bundles
        *cell_offsets, self.n_cells = accumulate(source.n_codes, initial=1)

        def build_cell_indices(features: list[tuple[int, range]]) -> np.ndarray:
            """Return each feature's histogram cell indices, padded with an empty cell past the end."""
            max_width = max((len(codes) for _, codes in features), default=1)
            indices = np.full((len(features), max_width), self.n_cells)
            for row, (column, codes) in zip(indices, features):
                row[: len(codes)] = np.add(codes, cell_offsets[column])
            return indices

        self.number_cells = build_cell_indices(numeric_features)
        self.bundle_cells = build_cell_indices(bundles)

    def grow(self) -> Generator[HistogramRequest, np.ndarray, None]:
        """Grow one tree, yielding requests and receiving histograms. Node IDs are list indices."""
        histograms = yield HistogramRequest([], [0])
        self.trees.append(tree := [self._node(*histograms[:, 0, 0])])
        if self.settings.depth and self.features:
            yield from self._extend(tree, [0], histograms)

    def _node(
        self, n_rows: int, residual_sum: int, path: Sequence[NodeSplit] = ()
    ) -> _Node:
        return _Node(
            int(n_rows), float(residual_sum * self.unit / max(n_rows, 1)), path
        )

    def _extend(
        self, tree: list[_Node], node_ids: list[int], histograms: np.ndarray
    ) -> Generator[HistogramRequest, np.ndarray, None]:
        """Recursively grow the subtrees of the given nodes, which are all at the same depth.

        Only the smaller sibling is aggregated. The larger one uses histogram subtraction.
        """
        split_indices = list(self._split(tree, node_ids, histograms))
        if len(tree[node_ids[0]].way) + 1 == self.settings.depth:
            return
        nodes_per_pass = PASS_CELLS // self.n_cells + 1
        for start in range(0, len(split_indices), nodes_per_pass):
            parents = split_indices[start : start + nodes_per_pass]
            left_ids = (tree[node_ids[i]].fork.left for i in parents)
            siblings = (
                sorted((left, left + 1), key=lambda i: tree[i].n_rows)
                for left in left_ids
            )
            smaller, larger = map(list, zip(*siblings))
            splits = sorted(
                {split for node_id in smaller for split in tree[node_id].way}
            )
            smaller_hists = yield HistogramRequest(splits, smaller)
            child_hists = np.concatenate(
                [smaller_hists, histograms[:, parents] - smaller_hists], axis=1
            )
            yield from self._extend(tree, smaller + larger, child_hists)

    def _split(
        self, tree: list[_Node], node_ids: list[int], histograms: np.ndarray
    ) -> Iterator[int]:
        """Split each node whose best gain is positive, and yield its index in `node_ids`.

        The best categorical split of a bundle is a prefix of its values sorted by mean residual.
        """
        padded = np.pad(histograms, ((0, 0), (0, 0), (0, 1)))
        totals = histograms[:, :, 0, None, None]
        bundle_stats = padded[:, :, self.bundle_cells]
        stats = np.concatenate(
            [totals - bundle_stats.sum(axis=3, keepdims=True), bundle_stats], axis=3
        )
        means = np.where(stats[0] > 0, stats[1] / np.maximum(stats[0], 1), np.inf)
        order = np.argsort(means, axis=2, kind="stable")
        ordered = padded[:, :, self.number_cells], np.take_along_axis(
            stats, order[None], axis=3
        )
        left = np.concatenate(
            [hist.cumsum(axis=3).reshape(2, len(node_ids), -1) for hist in ordered], 2
        )
        right = histograms[:, :, :1] - left
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        is_valid = np.minimum(left[0], right[0]) >= self.settings.min_leaf_rows
        gains = is_valid * mean_diff**2 * (left[0].astype(float) * right[0])

        for i, (node_id, best) in enumerate(
            zip(node_ids, gains.argmax(axis=1).tolist())
        ):
            if gains[i, best] > 0:
                node = tree[node_id]
                node.gain = float(gains[i, best] * (self.unit / node.n_rows) ** 2)
                node.fork, node.split = self._test(node_id, len(tree), best, order[i])
                path = (*node.way, node.fork)
                tree.extend(
                    self._node(*side[:, i, best], path) for side in (left, right)
                )
                yield i

    def _test(
        self, node_id: int, left_id: int, candidate: int, order: np.ndarray
    ) -> tuple[NodeSplit, tuple]:
        """Convert a candidate index from `_split` to a `NodeSplit` and an MLlib split tuple."""
        if candidate < self.number_cells.size:
            column, last_left = divmod(candidate, self.number_cells.shape[1])
            return NodeSplit(node_id, left_id, column, last_left), (
                column,
                [self.thresholds[column][last_left]],
                -1,
            )
        bundle, last_left = divmod(candidate - self.number_cells.size, order.shape[1])
        feature = len(self.thresholds) + bundle
        column, codes = self.features[feature]
        left_values = set(order[bundle, : last_left + 1].tolist())
        # Codes from other bundles take the same branch as this bundle's value 0.
        split_codes = (
            code
            for i, code in enumerate(codes, 1)
            if (i in left_values) != (0 in left_values)
        )
        split = NodeSplit(
            node_id,
            left_id,
            column,
            codes=tuple(split_codes),
            codes_go_left=0 not in left_values,
        )
        return split, (feature, sorted(map(float, left_values)), len(codes) + 1)


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: Sequence[Sequence[_Node]],
    weights: Sequence[float],
    n_features: int,
) -> GBTClassificationModel:
    """Write trees in MLlib's persistence format and load them back as a model.

    MLlib only accepts external trees in this format. Node variances are not computed.
    """

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    def serialize_node(node_id: int, node: _Node) -> tuple:
        children = (node.fork.left, node.fork.left + 1) if node.fork else (-1, -1)
        moments = [float(node.n_rows), node.n_rows * node.mean, np.nan]
        return (
            node_id,
            node.mean,
            np.nan,
            moments,
            node.n_rows,
            node.gain,
            *children,
            node.split,
        )

    folder = scratch_folder(spark, "boosted")
    nodes = [
        (i, serialize_node(*node))
        for i, tree in enumerate(trees)
        for node in enumerate(tree)
    ]
    create_small_table(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    tree_params = {
        name: params[name] for name in ("maxDepth", "maxBins", "minInstancesPerNode")
    }
    class_name = "regression.DecisionTreeRegressionModel"
    tree_metadata = [
        (i, build_metadata(class_name, tree_params), weight)
        for i, weight in enumerate(weights)
    ]
    tree_metadata_df = create_small_table(
        spark, tree_metadata, "_1 int, _2 string, _3 double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    class_name = "classification.GBTClassificationModel"
    header = build_metadata(
        class_name, params, numFeatures=n_features, numTrees=len(trees)
    )
    write_bytes(spark, f"{folder}/metadata/part-00000", header.encode())
    return GBTClassificationModel.load(folder)
