"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark sums the vectors, then the outer products of the centred vectors. Only the covariance matrix
is collected for eigendecomposition, and only the whitening matrix is broadcast. Vectors of
different dimensions come from different embedding models, so they are fitted separately.
"""

import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, forall
from pyspark.sql.types import IntegralType

from loanlens.llm import batches
from loanlens.llm.frames import pack_carry_columns, unpack_carry_columns
from loanlens.llm.spectral import EPSILON, leading_eigenpairs
from loanlens.runtime import (
    collect_at_most,
    broadcast_with_code,
    register_pickle_by_value,
)
from loanlens.sources.storage import read_bytes, write_bytes
from loanlens.sources.versions import VersionStore

# All covariance matrices combined may have at most MAX_DIMENSIONS**2 entries.
MAX_DIMENSIONS = 4096
# Eigenvalues below this fraction of the total are rounding error and can't be scaled to 1.
MIN_VARIANCE_RATIO = 64 * EPSILON


@dataclass(frozen=True)
class Centroid:
    """A mean vector stored as a count and element-wise `totals`, which are exact for integers."""

    n: int
    totals: Sequence[int | float]

    def subtract(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first to avoid losing precision on large offsets."""
        means = [Fraction(total) / self.n for total in self.totals]
        integer_part = np.array([round(mean) for mean in means], vectors.dtype)
        return (vectors - integer_part) - np.array(
            [float(mean - round(mean)) for mean in means]
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening for one vector dimension. `components` are columns, by descending `variances`."""

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre.subtract(vectors) @ (
            self.components / np.sqrt(self.variances)
        )


def is_valid_vector(vector: Column) -> Column:
    """Return true for a non-empty vector of finite values, and false or null otherwise."""
    return (F.size(vector) > 0) & forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    )


def fit_whitening(
    embeddings: DataFrame, n_components: int
) -> dict[int, WhiteningModel]:
    """Fit a model per vector dimension on valid `embedding` values, using population covariance.

    Rows are not deduplicated, and the input is scanned twice. Zero-variance directions are dropped,
    so a model may have fewer than `n_components` components, or none if fitted on a single vector.
    Repeated eigenvalues get an arbitrary orthonormal basis. Empty input returns no models. Raises
    if the covariance matrices exceed the size allowed by `MAX_DIMENSIONS`.
    """
    vectors = _select_valid_vectors(embeddings, [])
    centroids = _compute_centroids(vectors)
    products = _sum_outer_products(
        vectors, {dim: c.subtract for dim, c in centroids.items()}
    )
    models = {}
    for dim, centroid in centroids.items():
        covariance = _covariance(products[dim])
        variances, components = leading_eigenpairs(covariance, n_components)
        total = float(np.trace(covariance))
        nonzero = variances > MIN_VARIANCE_RATIO * total
        models[dim] = WhiteningModel(
            centroid, components[:, nonzero], variances[nonzero], total
        )
    return models


def whiten(
    embeddings: DataFrame,
    models: Mapping[int, WhiteningModel],
    carry_cols: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return `carry_cols` and the `whitened` vector for each valid row, without a shuffle.

    Rows whose `embedding` is null, empty, or contains a null or non-finite value are dropped.
    Vectors with no model for their dimension map to null. Duplicate rows and null ids are kept,
    and empty input returns no rows. A `whitened` column in `carry_cols` is overwritten.
    """
    models_bc = broadcast_with_code(embeddings.sparkSession, models)

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        chunks = [pa.nulls(1, pa.list_(pa.float64()))]
        indices = np.zeros(len(vectors), np.int64)
        for dim, rows, values in _group_by_dimension(vectors):
            if dim in models_bc.value:
                indices[rows] = sum(map(len, chunks)) + np.arange(len(rows))
                chunks.append(batches.lists(models_bc.value[dim].apply(values)))
        return pa.concat_arrays(chunks).take(indices)

    valid_df = _select_valid_vectors(embeddings, carry_cols)
    return unpack_carry_columns(
        valid_df.withColumn("whitened", whiten_udf("vector")), "whitened"
    )


def identity_errors(
    embeddings: DataFrame, models: Mapping[int, WhiteningModel]
) -> dict[int, float]:
    """Return the whitened covariance's max absolute deviation from identity, per vector dimension.

    On the training data this validates the fit. On new data it measures drift.
    """
    transforms = {dim: model.apply for dim, model in models.items()}
    errors = {}
    for dim, products in _sum_outer_products(
        _select_valid_vectors(embeddings, []), transforms
    ).items():
        deviations = _covariance(products) - np.eye(len(products) - 1)
        errors[dim] = float(np.abs(deviations).max(initial=0))
    return errors


def save_whitening(
    spark: SparkSession, models: Mapping[int, WhiteningModel], store_path: str
) -> int:
    """Save the models as a new version and return the version number.

    Vectors are only comparable if whitened by the same model, so an index should pin its version.
    """
    store = VersionStore(spark, store_path)
    version, archive = store.unused(), io.BytesIO()
    np.savez(archive, **{str(dim): model.components for dim, model in models.items()})
    write_bytes(spark, f"{store.folder(version)}/components.npz", archive.getvalue())
    metadata = {
        dim: [
            model.centre.n,
            model.centre.totals,
            list(model.variances),
            model.total_variance,
        ]
        for dim, model in models.items()
    }
    store.complete(version, spaces=metadata)
    return version


def load_whitening(
    spark: SparkSession, store_path: str, version: int | None = None
) -> dict[int, WhiteningModel]:
    """Load the models exactly as saved, defaulting to the latest complete version."""
    store = VersionStore(spark, store_path)
    version = store.latest() if version is None else version
    if version is None or not store.is_complete(version):
        raise FileNotFoundError(f"No such whitening at {store_path}")
    matrices = np.load(
        io.BytesIO(read_bytes(spark, f"{store.folder(version)}/components.npz"))
    )
    return {
        int(dim): WhiteningModel(
            Centroid(n, totals), matrices[dim], np.array(variances), total
        )
        for dim, (n, totals, variances, total) in store.note(version)["spaces"].items()
    }


def _select_valid_vectors(
    embeddings: DataFrame, carry_cols: Sequence[str]
) -> DataFrame:
    element_type = "bigint" if _is_integer_array(embeddings, "embedding") else "double"
    packed_df = pack_carry_columns(
        embeddings, carry_cols, vector=col("embedding").cast(f"array<{element_type}>")
    )
    return packed_df.filter(is_valid_vector(col("vector")))


def _is_integer_array(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.select(col_name).schema[0].dataType.elementType, IntegralType)


def _compute_centroids(vectors: DataFrame) -> dict[int, Centroid]:
    sql_type, python_type = (
        ("decimal(38, 0)", int)
        if _is_integer_array(vectors, "vector")
        else ("double", float)
    )
    sums_df = (
        vectors.selectExpr(
            "size(vector) AS length", "posexplode(vector) AS (axis, value)"
        )
        .groupBy("length", "axis")
        .agg(count("*"), F.sum(col("value").cast(sql_type)))
    )
    centroids: dict[int, Centroid] = {}
    for dim, _, n, total in sorted(
        collect_at_most(sums_df, 32 * MAX_DIMENSIONS, "dimensions")
    ):
        centroids.setdefault(dim, Centroid(n, [])).totals.append(python_type(total))
    if sum(dim**2 for dim in centroids) > MAX_DIMENSIONS**2:
        raise ValueError(
            f"The covariances of vectors of lengths {sorted(centroids)} are too large"
        )
    return centroids


def _sum_outer_products(
    vectors: DataFrame, transforms: Mapping
) -> dict[int, np.ndarray]:
    """Transform each vector, append a constant 1, and sum the outer products per vector dimension.

    Each task emits one lower triangle of partial sums per dimension, which Spark sums element-wise.
    """
    transforms_bc = broadcast_with_code(vectors.sparkSession, transforms)

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in record_batches:
            for dim, _, values in _group_by_dimension(batch["vector"]):
                if dim in transforms_bc.value:
                    augmented = np.column_stack(
                        [transforms_bc.value[dim](values), np.ones(len(values))]
                    )
                    sums[dim] = sums.get(dim, 0) + augmented.T @ augmented
        for dim, products in sums.items():
            triangle = products[np.tril_indices(len(products))]
            cells = np.arange(len(triangle), dtype=np.int32)
            yield pa.record_batch(
                [np.full_like(cells, dim), cells, triangle], col_names
            )

    col_names = ["length", "cell", "product"]
    partial_sums_df = vectors.select("vector").mapInArrow(
        sum_partition, "length int, cell int, product double"
    )
    totals = (
        partial_sums_df.groupBy("length", "cell")
        .agg(F.sum("product"))
        .toArrow()
        .sort_by("cell")
    )
    dims, _, products = (column.to_numpy() for column in totals.columns)
    return {
        int(dim): _tril_to_symmetric(products[dims == dim]) for dim in np.unique(dims)
    }


def _tril_to_symmetric(triangle: np.ndarray) -> np.ndarray:
    size = int(np.sqrt(2 * len(triangle)))
    lower = np.zeros((size, size))
    lower[np.tril_indices(size)] = triangle
    return lower + np.tril(lower, -1).T


def _covariance(products: np.ndarray) -> np.ndarray:
    """Compute the covariance from a `_sum_outer_products` matrix.

    Its last row holds the residual sums after centring, followed by the row count.
    """
    moments = products / products[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, vector matrix) for each vector dimension in a batch."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, batches.to_matrix(vectors.take(rows))


register_pickle_by_value(__name__)
