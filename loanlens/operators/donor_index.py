"""A persisted spatial index of donors, so that imputing a few rows reads only nearby donors.

The index consists of a small, model-sized spatial partitioner and a donor table partitioned by
cell. The partitioner alone determines which cells to search for a recipient, and partition pruning
skips the rest. The results match those of `find_nearest_donors` over all donors.

The null patterns of future rows are unknown at write time. The partitioner therefore includes
grids for likely patterns that would otherwise scan many cells, and donors are stored once per
grid. Any other pattern uses the best available grid and still gets exact results.
"""

import io
import math
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.operators import neighbours
from loanlens.operators.kdtree import KdTree
from loanlens.operators.neighbours import Atlas, Grid, Points
from loanlens.runtime import broadcast_with_code
from loanlens.sources.storage import claim_table, read_bytes, write_bytes

# A grid over n donors has about sqrt(n / CELL_BALANCE) cells, so cell count and cell size both grow
# slowly: 31 cells of 2,000 donors for 60,000, and 3,953 cells of 250,000 for a billion.
CELL_BALANCE = 64
MAX_STORED_GRIDS = 4
MAX_DONOR_NULL_PATTERNS = 8

_CELL_SCHEMA = "id bigint, point array<double>, cell bigint"
_TREE_FIELDS = [field.name for field in fields(KdTree)]


@dataclass(frozen=True)
class DonorIndex:
    """A spatial partitioner (`atlas`), donors partitioned by cell, and estimated cell sizes."""

    atlas: Atlas
    cells: DataFrame
    cell_donors: np.ndarray
    donors: Points

    @staticmethod
    def write(donors: Points, k: int, index_dir: str) -> None:
        """Build and save an index for `k`-nearest-neighbour search. Requires at least one donor."""
        spark = donors.rows.sparkSession
        n_cells = min(
            math.sqrt(donors.n_rows / CELL_BALANCE), neighbours.max_cell_count(donors)
        )
        sample, weights = neighbours.sample_donors(donors, n_cells)
        partitioner, cell_sizes = neighbours.build_partitioner(
            sample,
            weights,
            _simulate_recipients(sample),
            n_cells,
            k,
            most_grids=MAX_STORED_GRIDS,
        )
        # Rebalancing produces one file per cell, but splits skewed cells across multiple tasks.
        cells_df = neighbours.assign_donors_to_cells(donors, partitioner).hint(
            "rebalance", "cell"
        )
        donors_path = claim_table(spark, index_dir, "donors")
        # Coordinates share one Parquet column, with too high a cardinality for dictionary encoding.
        writer = cells_df.write.option("parquet.enable.dictionary", False)
        writer.mode("overwrite").partitionBy("cell").parquet(donors_path)

        arrays = {
            "k": k,
            "sample": sample,
            "cell_donors": cell_sizes,
            "n_grids": len(partitioner.grids),
        }
        for grid_id, grid in enumerate(partitioner.grids):
            state = {
                "ignored": grid.ignored,
                "cell_of_leaf": grid.cell_of_leaf,
                **vars(grid.tree),
            }
            arrays |= {f"{name}_{grid_id}": value for name, value in state.items()}
        archive = io.BytesIO()
        np.savez(archive, n_rows=donors.n_rows, n_present=donors.n_present, **arrays)
        write_bytes(spark, f"{index_dir}/atlas.npz", archive.getvalue())

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        """Load the partitioner and list the partition files without reading any donor rows."""
        archive = np.load(io.BytesIO(read_bytes(spark, f"{index_dir}/atlas.npz")))

        def load_grid(grid_id: int) -> Grid:
            tree = KdTree(*(archive[f"{name}_{grid_id}"] for name in _TREE_FIELDS))
            return Grid(
                archive[f"ignored_{grid_id}"], tree, archive[f"cell_of_leaf_{grid_id}"]
            )

        grids = [load_grid(grid_id) for grid_id in range(archive["n_grids"])]
        cells_df = spark.read.schema(_CELL_SCHEMA).parquet(f"{index_dir}/donors")
        first_grid_df = cells_df.filter(
            col("cell") <= int(grids[0].cell_of_leaf[-1])
        ).drop("cell")
        donors = Points(
            first_grid_df, int(archive["n_rows"]), archive["n_present"].tolist()
        )
        partitioner = Atlas(int(archive["k"]), 1.0, archive["sample"], grids)
        return cls(partitioner, cells_df, archive["cell_donors"], donors)

    def nearest(self, recipients: Points, tolerance: float = 1.0) -> DataFrame:
        """Return the same result as `find_nearest_donors`, reading only the candidate cells."""
        k, slack = self.atlas.k, tolerance**2
        if (
            neighbours.needs_region_split(self.donors)
            and recipients.n_rows > self.atlas.n_cells
        ):
            # This many recipients would scan almost all cells, which are large enough to subdivide.
            return neighbours.find_nearest_donors(recipients, self.donors, k, tolerance)
        queries, query_counts = neighbours.assign_recipients_to_cells(
            recipients, self.atlas, self._shared, slack
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        layout = neighbours.lay_out(
            self.atlas, self.cell_donors, query_counts, parallelism
        )
        cell_ids_sql = ", ".join(map(str, [-1, *np.flatnonzero(query_counts)]))
        donors = layout.deal_donors(self.cells.filter(f"cell IN ({cell_ids_sql})"))
        return neighbours.keep_nearest(
            neighbours.search_cells(layout, queries, donors, slack), k
        )

    @cached_property
    def _shared(self) -> Broadcast:
        """The partitioner, broadcast once and reused across searches."""
        return broadcast_with_code(self.cells.sparkSession, self.atlas)


def _simulate_recipients(sample: np.ndarray) -> np.ndarray:
    """Simulate recipients by masking sampled donors with likely null patterns.

    The patterns are each single column, the two highest-variance columns together, and the most
    common null patterns among the donors.
    """
    is_null = np.isnan(sample)
    stddevs = np.ma.masked_array(sample, is_null).std(axis=0).filled(0)
    col_masks = np.eye(sample.shape[1], dtype=bool)[np.argsort(-stddevs, kind="stable")]
    donor_patterns, counts = np.unique(is_null, axis=0, return_counts=True)
    top_patterns = donor_patterns[
        np.argsort(-counts, kind="stable")[:MAX_DONOR_NULL_PATTERNS]
    ]
    patterns = np.unique(
        np.vstack([col_masks, col_masks[:2].any(axis=0), top_patterns]), axis=0
    )
    most_complete = np.argsort(is_null.sum(axis=1), kind="stable")[
        : neighbours.PROBES_PER_PATTERN
    ]
    probes = np.where(patterns[:, None], np.nan, sample[most_complete]).reshape(
        -1, sample.shape[1]
    )
    return probes[np.isnan(probes).any(axis=1) & ~np.isnan(probes).all(axis=1)]
