"""MLlib vectors of numbers and category indicators, which may be packed into bundles.

MLlib's trees keep a bin for every row and feature, however sparse the vectors are. But of one
column's indicators at most one is set. So a run of them fits into a single categorical feature
without loss: its value is 0 if none is set, and else says which (Ke et al., 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class VectorLayout:
    """The numbers, and then the indicators of columns of these `widths`, `bundle_size` at a time.

    With a size of 1 that is the one-hot vector, whose features are the slots themselves.
    """

    n_numbers: int
    widths: Sequence[int]
    bundle_size: int = 1

    def __post_init__(self) -> None:
        if self.bundle_size < 1:
            raise ValueError("A bundle holds one indicator at least")

    @property
    def first_slots(self) -> list[int]:
        """For each feature, the first of the slots that it stands for."""
        starts = accumulate(self.widths, initial=self.n_numbers)
        runs = (
            range(start, start + n, self.bundle_size)
            for start, n in zip(starts, self.widths)
        )
        return [*range(self.n_numbers), *(slot for run in runs for slot in run)]

    def vector(self, numbers: Column, slots: Column) -> Column:
        """Build the vector from arrays of the numbers, and of each column's indicator or null."""
        n_numbers = self.n_numbers
        bundle_size = self.bundle_size
        n_bundles = [-(-width // bundle_size) for width in self.widths]
        *first_features, size = accumulate(n_bundles, initial=n_numbers)
        *first_indicators, _ = accumulate(self.widths, initial=0)

        # MLlib's own encoders want every category in memory or in the schema, and no cast leads
        # from a struct to a vector. But Arrow carries a vector as the struct that it is stored as.
        @arrow_udf(VectorUDT())
        def sparse_vector(numbers: pa.Array, slots: pa.Array) -> pa.Array:
            n_rows = len(numbers)
            scores = (
                numbers.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(n_rows, n_numbers)
            )
            chosen = (
                slots.flatten().fill_null(-1).to_numpy().reshape(n_rows, len(n_bundles))
            )
            bundles, places = np.divmod(
                chosen - np.array(first_indicators, np.int32), bundle_size
            )
            indices = np.hstack([np.indices(scores.shape)[1], bundles + first_features])
            is_set = np.hstack([np.ones(scores.shape, bool), chosen >= 0])
            offsets = np.append(0, is_set.sum(axis=1).cumsum()).astype(np.int32)
            parts = [
                pa.array(np.zeros(n_rows, np.int8)),
                pa.array(np.full(n_rows, size, np.int32)),
                pa.ListArray.from_arrays(offsets, indices[is_set].astype(np.int32)),
                pa.ListArray.from_arrays(
                    offsets, np.hstack([scores, places + 1.0])[is_set]
                ),
            ]
            return pa.StructArray.from_arrays(
                parts, ["type", "size", "indices", "values"]
            )

        return sparse_vector(numbers.cast("array<double>"), slots.cast("array<int>"))

    def metadata(self) -> dict:
        """Declare which features are categorical.

        MLlib looks for the splits of a number in a sample, which would miss rare indicators.
        Declared as categories, all are candidates however few rows set them.
        """
        firsts = self.first_slots
        ends = [*firsts[1:], self.n_numbers + sum(self.widths)]
        kinds = {
            "numeric": [{"idx": feature} for feature in range(self.n_numbers)],
            "nominal": [
                {"idx": feature, "num_vals": ends[feature] - firsts[feature] + 1}
                for feature in range(self.n_numbers, len(firsts))
            ],
        }
        attributes = {kind: members for kind, members in kinds.items() if members}
        return {"ml_attr": {"num_attrs": len(firsts), "attrs": attributes}}
