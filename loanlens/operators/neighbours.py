"""An exact k-nearest-neighbour join that avoids a cross join.

For each null value in a recipient, it finds the nearest donors where that column is non-null:

1. A k-d tree over a bounded donor sample partitions the space into cells of about equal size.
2. The distance to a recipient's k-th nearest sampled donor bounds its search radius (`reach`). The
   recipient is routed only to cells within that radius, so the sample affects performance but never
   the result. Each recipient-cell pair is called a visit.
3. Donors are shuffled to the visited cells, and each task searches its own cell. A cell with too
   many donors is sharded, and one with too many recipients is salted.
4. A window selects the k nearest candidates across all cells.

If there are too many donors for one sample to produce task-sized cells, the space is first split
into coarse regions, and each region is partitioned recursively with its own sample.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, expr

from loanlens.functions.numbers import deterministic_uniform, steady_mean
from loanlens.operators import kdtree
from loanlens.operators.kdtree import KdTree, groups, nearest
from loanlens.runtime import (
    run_concurrently,
    checkpoint_table,
    scratch_folder,
    broadcast_with_code,
    register_pickle_by_value,
    create_small_table,
)

register_pickle_by_value(__name__, kdtree.__name__)

# Per-task row limits. A task holds a cell's donors and recipients in memory.
MIN_CELL_DONORS, TASK_DONORS = 2_000, 400_000
MIN_TASK_RECIPIENTS = 2_000
TASK_RECIPIENTS = 50_000

# Sample size limits. Only the samples are collected and broadcast.
SAMPLE_PER_CELL, MIN_SAMPLE_PER_CELL = 128, 16
DONOR_SAMPLE_VALUES = 6_000_000
PROBES_PER_PATTERN, MAX_PROBES = 16, 65_536
MAX_CELLS, MAX_GRIDS = 4096, 64
# Minimum fraction of donors to sample, within those limits. A sparser sample gives search radii as
# wide as a cell, which replicates each recipient to many cells.
SAMPLE_FRACTION = 1 / 32

# Consider a dedicated grid for a null pattern whose recipients would visit more cells than this.
LOW_VISIT_THRESHOLD = 3
# Each grid replicates the donors. Replicating this many costs about as much as one visit.
DONORS_PER_VISIT = 10

_CANDIDATE_SCHEMA = (
    "id binary, slot int, distance double, donor_id bigint, value double"
)


@dataclass(frozen=True)
class Points:
    """A DataFrame of `id` and `point` (an array of doubles), with its row and non-null counts."""

    rows: DataFrame
    n_rows: int
    n_present: Sequence[int] = ()


@dataclass(frozen=True)
class Grid:
    """A spatial partitioning: a k-d tree excluding `ignored` columns, and a leaf-to-cell mapping."""

    ignored: np.ndarray
    tree: KdTree
    cell_of_leaf: np.ndarray

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.cell_of_leaf[self.tree.home(points)]

    def mean_visits(self, points: np.ndarray, reach: np.ndarray) -> float:
        """Return the mean number of cells within a point's search radius."""
        point_idx, leaves = self.tree.within(points, reach)
        return len(
            np.unique(self.cell_of_leaf[leaves] * len(points) + point_idx)
        ) / len(points)


@dataclass(frozen=True)
class Atlas:
    """Assigns points to cells using a donor sample and grids. The first grid uses all columns.

    A recipient that is null in a grid's main split column would have to visit many of its cells.
    Such null patterns get a grid over the remaining columns, if they are frequent enough to justify
    replicating the donors.
    """

    k: int
    slack: float
    sample: np.ndarray
    grids: list[Grid]

    @property
    def n_cells(self) -> int:
        return self.grids[-1].cell_of_leaf[-1] + 1

    def place_donors(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each donor's row index with its cell in every grid."""
        cells = [grid.home(points) for grid in self.grids]
        return np.tile(np.arange(len(points)), len(cells)), np.concatenate(cells)

    def choose_grids(self, null_mask: np.ndarray) -> np.ndarray:
        """Return, per pattern, the index of the grid ignoring the most null columns and no others."""
        ignored = np.array([grid.ignored for grid in self.grids])
        is_suitable = ~(~null_mask @ ignored.T)
        return np.argmax(is_suitable * ignored.sum(axis=1), axis=1)

    def measure_reach(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search radii and the (recipient, sampled donor) index pairs that define them."""
        recipient_idx, slots = np.nonzero(np.isnan(points))
        neighbours = nearest(
            points[recipient_idx],
            slots,
            self.sample,
            self.k,
            np.full(len(recipient_idx), np.inf),
        )
        radii = np.zeros(len(points))
        np.maximum.at(
            radii, recipient_idx, neighbours.kth_distance(self.k, len(recipient_idx))
        )
        return radii, recipient_idx[neighbours.query], neighbours.point

    def place_recipients(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair each recipient with the cells that may hold its neighbours, and its search radius."""
        radii, recipient_idx, sample_idx = self.measure_reach(points)
        grid_ids = self.choose_grids(np.isnan(points))
        visit_keys = []
        for grid_id, rows in groups(grid_ids).items():
            grid = self.grids[grid_id]
            point_idx, leaves = grid.tree.within(points[rows], radii[rows] / self.slack)
            visit_keys.append(
                rows[point_idx] * self.n_cells + grid.cell_of_leaf[leaves]
            )
            # Slack shrinks the radius, so the sampled donors that defined it may fall outside it.
            uses_grid = grid_ids[recipient_idx] == grid_id
            visit_keys.append(
                recipient_idx[uses_grid] * self.n_cells
                + grid.home(self.sample[sample_idx[uses_grid]])
            )
        rows, cells = np.divmod(np.unique(np.concatenate(visit_keys)), self.n_cells)
        return rows, cells, radii[rows]


@dataclass(frozen=True)
class Layout:
    """A partitioner with per-cell shard and salt counts. Each task handles one (shard, salt) pair.

    Unvisited cells have no salts, and so no tasks. Small tasks run sequentially in one partition.
    """

    atlas: Atlas
    shards: np.ndarray
    salts: np.ndarray
    n_partitions: int

    def deal_donors(self, donors: DataFrame) -> DataFrame:
        """Hash each donor in a visited `cell` to one shard, replicated to each salt's `task`."""
        start_sql = "first_task + int(pmod(xxhash64(id), n_shards)) * n_salts"
        return self._deal(donors, f"sequence({start_sql}, {start_sql} + n_salts - 1)")

    def deal_visits(self, visits_df: DataFrame) -> DataFrame:
        """Hash each visit to one salt of its `cell`, replicated to each shard's `task`."""
        start_sql = "first_task + int(pmod(xxhash64(id), n_salts))"
        return self._deal(
            visits_df,
            f"sequence({start_sql}, {start_sql} + (n_shards - 1) * n_salts, n_salts)",
        )

    def _deal(self, df: DataFrame, task_ids_sql: str) -> DataFrame:
        task_counts = self.shards * self.salts
        task_offsets = np.cumsum(task_counts) - task_counts
        plan = np.column_stack(
            [np.arange(len(task_counts)), task_offsets, self.shards, self.salts]
        )
        schema = "cell bigint, first_task int, n_shards int, n_salts int"
        cells_df = create_small_table(
            df.sparkSession, plan[task_counts > 0].tolist(), schema
        )
        joined_df = df.join(broadcast(cells_df), "cell")
        return joined_df.selectExpr(
            f"explode({task_ids_sql}) AS task", *df.drop("cell").columns
        )


def find_nearest_donors(
    recipients: Points, donors: Points, k: int, tolerance: float = 1.0
) -> DataFrame:
    """Return the nearest `donor_ids` and their `mean` for each recipient `id` and null `slot`.

    Ties are broken by lowest donor id. Nulls with no candidates are omitted. A `tolerance` above 1
    enables a faster approximate search, where each donor's Euclidean distance is at most that
    multiple of the true k-th nearest distance. Donor ids are integers and recipient ids are binary.
    """
    return keep_nearest(_find_candidates(recipients, donors, k, tolerance**2), k)


def keep_nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    """Reduce the per-cell candidates to each null's `k` nearest `donor_ids` and their `mean`."""
    rank_sql = (
        "row_number() OVER (PARTITION BY id, slot ORDER BY distance, donor_id) AS rank"
    )
    return (
        candidates_df.selectExpr("*", rank_sql)
        .filter(f"rank <= {k}")
        .groupBy("id", "slot")
        .agg(
            expr("sort_array(collect_list(donor_id)) AS donor_ids"),
            steady_mean("value").alias("mean"),
        )
    )


def max_cell_count(donors: Points) -> float:
    """Return the number of cells that the largest allowed donor sample can support."""
    return min(
        MAX_CELLS, DONOR_SAMPLE_VALUES / len(donors.n_present) / MIN_SAMPLE_PER_CELL
    )


def needs_region_split(donors: Points) -> bool:
    """Return whether cells built from a single sample would far exceed the target task size."""
    return _target_cell_count(donors) > 4 * max_cell_count(donors)


def sample_donors(donors: Points, n_cells: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a donor sample that oversamples sparse columns, and its inverse-probability weights."""
    width = len(donors.n_present)
    target_size = max(
        SAMPLE_PER_CELL * max(n_cells, 1), SAMPLE_FRACTION * donors.n_rows
    )
    sample_size = min(target_size, DONOR_SAMPLE_VALUES / width)
    rates = np.clip(
        sample_size / width / np.maximum(donors.n_present, 1),
        sample_size / donors.n_rows,
        1.0,
    )
    is_sampled = " OR ".join(
        f"(point[{slot}] IS NOT NULL AND draw < {rate:.17e})"
        for slot, rate in enumerate(rates)
    )
    sampled_df = donors.rows.withColumn("draw", deterministic_uniform("id")).filter(
        is_sampled
    )
    sample = _to_point_matrix(
        sampled_df.select("id", "point").toArrow().sort_by("id"), width
    )
    return sample, 1 / np.where(np.isnan(sample), 0.0, rates).max(axis=1)


def build_partitioner(
    sample: np.ndarray,
    weights: np.ndarray,
    probes: np.ndarray,
    n_cells: float,
    k: int,
    slack: float = 1.0,
    most_grids: int = MAX_GRIDS,
    demand: np.ndarray | None = None,
) -> tuple[Atlas, np.ndarray]:
    """Build a partitioner for the sampled recipients in `probes`, and estimate donors per cell.

    `demand` is the number of recipients each probe represents, if known.
    """
    n_cells = max(min(n_cells, len(sample) / MIN_SAMPLE_PER_CELL), 1)
    step = max(int(len(sample) / n_cells / SAMPLE_PER_CELL / 2), 1)
    make_grid = partial(_grid, sample[::step], weights[::step], n_cells)
    partitioner = Atlas(
        k, slack, sample, [make_grid(np.zeros(sample.shape[1], bool), 0)]
    )
    visit_costs = (
        None if demand is None else demand * DONORS_PER_VISIT / max(weights.sum(), 1)
    )
    partitioner = _with_pattern_grids(
        partitioner, make_grid, probes, most_grids, visit_costs
    )
    rows, cells = partitioner.place_donors(sample)
    return partitioner, np.bincount(cells, weights[rows], partitioner.n_cells)


def assign_recipients_to_cells(
    recipients: Points, atlas: Atlas, partitioner_bc: Broadcast, slack: float
) -> tuple[DataFrame, np.ndarray]:
    """Pair each recipient with every `cell` in its search radius, and count visits per cell."""
    cores = recipients.rows.sparkSession.sparkContext.defaultParallelism
    # Assigning a recipient requires searching the sample, so input size understates the CPU cost.
    base_partitions = min(cores, recipients.n_rows // MIN_TASK_RECIPIENTS + 1)
    repartitioned_df = recipients.rows.repartition(
        base_partitions + recipients.n_rows // TASK_RECIPIENTS, "id"
    )
    schema = "cell bigint, id binary, point array<double>, reach double"
    visits_df = checkpoint_table(
        repartitioned_df.mapInArrow(
            partial(_place_recipients, partitioner_bc, slack), schema
        )
    )
    cells, counts = (
        column.to_numpy()
        for column in visits_df.groupBy("cell").count().toArrow().columns
    )
    return visits_df, np.bincount(cells, counts, atlas.n_cells)


def assign_donors_to_cells(
    donors: Points, atlas: Atlas, cell_mask: np.ndarray | None = None
) -> DataFrame:
    """Emit a row for each donor's `cell` in every grid, optionally filtered by `cell_mask`."""
    cell_mask = np.ones(atlas.n_cells, bool) if cell_mask is None else cell_mask
    grids_only = replace(atlas, sample=atlas.sample[:0])
    routing_bc = broadcast_with_code(donors.rows.sparkSession, (grids_only, cell_mask))
    schema = "cell bigint, id bigint, point array<double>"
    return donors.rows.mapInArrow(partial(_place_donors, routing_bc), schema)


def lay_out(
    atlas: Atlas, cell_donors: np.ndarray, cell_visits: np.ndarray, cores: int
) -> Layout:
    """Split cells into tasks of bounded size, with enough tasks to use all cores."""
    visits_per_task = np.clip(
        cell_visits.sum() / cores, MIN_TASK_RECIPIENTS, TASK_RECIPIENTS
    )
    shards = cell_donors // TASK_DONORS + 1
    salts = np.ceil(cell_visits / visits_per_task)
    n_full_tasks = (
        cell_donors @ salts / (TASK_DONORS / 2) + cell_visits @ shards / visits_per_task
    )
    n_partitions = max(int(min(shards @ salts, cores + n_full_tasks)), 1)
    return Layout(atlas, shards.astype(np.int64), salts.astype(np.int64), n_partitions)


def search_cells(
    layout: Layout, visits_df: DataFrame, donors_by_task: DataFrame, slack: float
) -> DataFrame:
    """Find the k nearest donors in each assigned task, for every null of every visit."""
    k = layout.atlas.k

    def search_task(task_recipients: pa.Table, task_donors: pa.Table) -> pa.Table:
        return _search_cell(task_recipients, task_donors, k, slack)

    # Tasks are already sized, so partition by id to avoid hash collisions and size-based coalescing.
    recipients_by_task, donors_by_task = (
        df.repartitionById(layout.n_partitions, "task").groupBy("task")
        for df in (layout.deal_visits(visits_df), donors_by_task)
    )
    return recipients_by_task.cogroup(donors_by_task).applyInArrow(
        search_task, _CANDIDATE_SCHEMA
    )


def _target_cell_count(donors: Points) -> float:
    cores = donors.rows.sparkSession.sparkContext.defaultParallelism
    return donors.n_rows / np.clip(
        donors.n_rows / cores, MIN_CELL_DONORS, TASK_DONORS / 2
    )


def _find_candidates(
    recipients: Points, donors: Points, k: int, slack: float, allow_split: bool = True
) -> DataFrame:
    """Find the k nearest donors in each visited cell, for every null of every recipient."""
    spark = donors.rows.sparkSession
    use_regions = allow_split and needs_region_split(donors)
    n_cells = _target_cell_count(donors)
    max_cells = max_cell_count(donors)
    n_cells = min(n_cells / max_cells if use_regions else n_cells, max_cells)
    (sample, weights), (probes, probe_weights) = run_concurrently(
        spark, [partial(sample_donors, donors, n_cells), partial(_probe, recipients)]
    )
    partitioner, cell_donors = build_partitioner(
        sample, weights, probes, n_cells, k, slack, demand=probe_weights
    )
    visits_df, cell_visits = assign_recipients_to_cells(
        recipients, partitioner, broadcast_with_code(spark, partitioner), slack
    )
    donor_cells_df = assign_donors_to_cells(donors, partitioner, cell_visits > 0)
    if use_regions:
        return _search_regions(
            partitioner, visits_df, cell_visits, donor_cells_df, donors
        )
    layout = lay_out(
        partitioner, cell_donors, cell_visits, spark.sparkContext.defaultParallelism
    )
    return search_cells(layout, visits_df, layout.deal_donors(donor_cells_df), slack)


def _search_regions(
    atlas: Atlas,
    visits_df: DataFrame,
    n_visits: np.ndarray,
    donor_cells_df: DataFrame,
    donors: Points,
) -> DataFrame:
    """Write both sides partitioned by cell, and run a separate join for each visited cell."""
    spark = visits_df.sparkSession
    folder = scratch_folder(spark, "regions")
    donor_cells_df.write.partitionBy("cell").parquet(f"{folder}/donors")
    visits_df.drop("reach").write.partitionBy("cell").parquet(f"{folder}/visits")
    non_null_counts = array(
        *(count(col("point")[slot]) for slot in range(len(donors.n_present)))
    )
    staged_df = spark.read.schema(donor_cells_df.schema).parquet(f"{folder}/donors")
    region_stats = staged_df.groupBy("cell").agg(count("*"), non_null_counts).collect()

    def search_region(cell: int, n_donors: int, n_present: list[int]) -> DataFrame:
        region_recipients = Points(
            spark.read.parquet(f"{folder}/visits/cell={cell}"), int(n_visits[cell])
        )
        region_donors = Points(
            spark.read.parquet(f"{folder}/donors/cell={cell}"), n_donors, n_present
        )
        # Stop recursing and fall back to sharding if splitting cannot separate the donors.
        has_shrunk = n_donors < 0.75 * donors.n_rows
        return checkpoint_table(
            _find_candidates(
                region_recipients, region_donors, atlas.k, atlas.slack, has_shrunk
            )
        )

    candidate_dfs = run_concurrently(
        spark, [partial(search_region, *stats) for stats in region_stats]
    )
    return reduce(
        DataFrame.union, candidate_dfs, create_small_table(spark, [], _CANDIDATE_SCHEMA)
    )


def _with_pattern_grids(
    atlas: Atlas,
    make_grid: Callable[[np.ndarray, int], Grid],
    probes: np.ndarray,
    most_grids: int = MAX_GRIDS,
    visit_costs: np.ndarray | None = None,
) -> Atlas:
    """Add a grid for each null pattern where the visits saved outweigh replicating the donors.

    `visit_costs` is the weighted cost of one visit per probe, in full copies of the donors. The
    remaining visits that a grid could save therefore never cost more than one copy. If omitted, a
    pattern gets a grid whenever that halves its visits, however rare the pattern is.

    Patterns with fewer nulls come first, since their grids can be reused by those with more.
    """
    if not len(probes):
        return atlas
    radii = atlas.measure_reach(probes)[0] / atlas.slack
    null_mask = np.isnan(probes)
    patterns, pattern_ids = np.unique(null_mask, axis=0, return_inverse=True)
    n_tried = 1
    for pattern_id in np.argsort(patterns.sum(axis=1), kind="stable"):
        if n_tried == MAX_GRIDS or len(atlas.grids) >= most_grids:
            break
        queries = probes[pattern_ids == pattern_id], radii[pattern_ids == pattern_id]
        current_visits = atlas.grids[
            atlas.choose_grids(patterns[[pattern_id]])[0]
        ].mean_visits(*queries)
        if visit_costs is None:
            target_visits = current_visits / 2
        else:
            target_visits = (
                current_visits
                - 1 / visit_costs[null_mask[:, patterns[pattern_id]].all(axis=1)].sum()
            )
        if current_visits > LOW_VISIT_THRESHOLD and target_visits >= 1:
            grid = make_grid(patterns[pattern_id], atlas.n_cells)
            n_tried = n_tried + 1
            if grid.mean_visits(*queries) <= target_visits:
                atlas = replace(atlas, grids=[*atlas.grids, grid])
    return atlas


def _probe(recipients: Points) -> tuple[np.ndarray, np.ndarray]:
    """Return a recipient sample stratified by null pattern, and its sampling weights."""
    pattern_sql = "xxhash64(transform(point, value -> value IS NULL)) AS pattern"
    recipients_df = recipients.rows.selectExpr("*", pattern_sql)
    rank_sql = "row_number() OVER (PARTITION BY pattern ORDER BY id) AS turn"
    sampled_df = recipients_df.selectExpr("*", rank_sql).filter(
        f"turn <= {PROBES_PER_PATTERN}"
    )
    with_counts_df = sampled_df.join(
        recipients_df.groupBy("pattern").count().hint("merge"), "pattern"
    )
    probes = with_counts_df.orderBy("turn", "id").limit(MAX_PROBES).toArrow()
    return _to_point_matrix(probes), np.maximum(
        probes["count"].to_numpy() / PROBES_PER_PATTERN, 1
    )


def _grid(
    sample: np.ndarray,
    weights: np.ndarray,
    n_cells: float,
    ignored: np.ndarray,
    first_cell: int,
) -> Grid:
    """Build a k-d tree excluding the `ignored` columns, and group adjacent leaves into cells."""
    tree = KdTree.build(sample, len(sample) / n_cells / 2, ~ignored)
    leaf_sizes = np.bincount(tree.home(sample), weights, len(tree.axis))
    preceding_fraction = (np.cumsum(leaf_sizes) - leaf_sizes) / (leaf_sizes.sum() + 1)
    return Grid(
        ignored,
        tree,
        first_cell + (preceding_fraction * np.ceil(n_cells)).astype(np.int64),
    )


def _place_donors(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each donor with its cells, filtered by the broadcast cell mask."""
    partitioner, cell_mask = shared.value
    for batch in filter(len, batches):
        rows, cells = partitioner.place_donors(_to_point_matrix(batch))
        is_selected = cell_mask[cells]
        yield pa.record_batch(
            {"cell": cells[is_selected], **_take_rows(batch, rows[is_selected])}
        )


def _place_recipients(
    shared: Broadcast, slack: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each recipient with the cells within its search radius.

    A partition has at most about `TASK_RECIPIENTS` rows, combined to search the sample only once.
    """
    if non_empty_batches := list(filter(len, batches)):
        [batch] = pa.Table.from_batches(non_empty_batches).combine_chunks().to_batches()
        rows, cells, radii = replace(shared.value, slack=slack).place_recipients(
            _to_point_matrix(batch)
        )
        for start in range(0, len(rows), TASK_RECIPIENTS):
            chunk = slice(start, start + TASK_RECIPIENTS)
            visits = {
                "cell": cells[chunk],
                **_take_rows(batch, rows[chunk]),
                "reach": radii[chunk],
            }
            yield pa.record_batch(visits)


def _search_cell(
    recipients: pa.Table, donors: pa.Table, k: int, slack: float
) -> pa.Table:
    """For each null of each recipient, find the cell's k nearest donors within the search radius."""
    width = len((recipients if len(recipients) else donors)["point"][0])
    donors = donors.sort_by("id") if len(recipients) else donors[:0]
    recipient_points = _to_point_matrix(recipients, width)
    donor_points = _to_point_matrix(donors, width)
    recipient_idx, slots = np.nonzero(np.isnan(recipient_points))
    neighbours = nearest(
        recipient_points[recipient_idx],
        slots,
        donor_points,
        k,
        recipients["reach"].to_numpy()[recipient_idx],
        slack,
    )
    return pa.table(
        {
            "id": recipients["id"].take(recipient_idx[neighbours.query]),
            "slot": slots[neighbours.query].astype(np.int32),
            "distance": neighbours.distance,
            "donor_id": donors["id"].take(neighbours.point),
            "value": donor_points[neighbours.point, slots[neighbours.query]],
        }
    )


def _take_rows(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in ("id", "point")}


def _to_point_matrix(table: pa.Table | pa.RecordBatch, width: int = -1) -> np.ndarray:
    values = pc.list_flatten(table["point"])
    return values.to_numpy(zero_copy_only=False).reshape(len(table), width)
