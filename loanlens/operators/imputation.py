"""KNN imputation: fill each null with the mean of the nearest training rows that have a value."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    xxhash64,
)

from loanlens.functions.numbers import number_array, steady_mean
from loanlens.functions.text import quoted, string_array
from loanlens.operators.donor_index import DonorIndex
from loanlens.operators.neighbours import TASK_DONORS, Points, find_nearest_donors
from loanlens.runtime import (
    broadcast_if_small,
    checkpoint_and_aggregate,
    create_small_table,
)

# Deduplication needs a sort, so large tables skip it unless their distinct ratio is below this.
DISTINCT_RATIO_THRESHOLD = 0.8

_DONOR_SCHEMA = "id bigint, point array<double>"
_FILL_SCHEMA = "_key binary, slot int, donor_ids array<bigint>, mean double"


@dataclass(frozen=True)
class NeighbourImputer:
    """A KNN imputer holding column means and a distributed table of donors (training rows).

    Distance is the unscaled mean squared difference over columns that are non-null in both rows.
    If no donor shares such a column, the column mean is used. All-null columns are not fitted.

    A newly fitted imputer joins all donors to the input. A loaded one uses its `index` to read
    only candidate neighbours, so prefer a loaded imputer when processing many small batches.
    """

    means: Mapping[str, float]
    donors: Points
    k: int
    index: DonorIndex | None = None

    @classmethod
    def fit(
        cls, training: DataFrame, id_column: str, columns: Sequence[str], k: int = 5
    ) -> Self:
        """Fit using the training rows as donors. Distance ties are broken by lowest id."""
        summary = training.agg(count("*"), *map(steady_mean, columns)).collect()[0]
        means = {
            name: mean for name, mean in zip(columns, summary[1:]) if mean is not None
        }
        points_df = training.filter(_any_column_sql(means, "IS NOT NULL")).selectExpr(
            f"bigint({quoted(id_column)}) AS id", f"{_point_array_sql(means)} AS point"
        )
        non_null_counts_sql = ", ".join(
            f"count(point[{slot}])" for slot in range(len(means))
        )
        counts = {
            "n_rows": count("*"),
            "n_present": expr(f"array({non_null_counts_sql})"),
        }
        if summary[0] <= TASK_DONORS / 2:
            donors_df, stats = checkpoint_and_aggregate(
                _limit_duplicates(points_df, len(means), k), **counts
            )
        else:
            n_distinct = approx_count_distinct(xxhash64("point"))
            donors_df, stats = checkpoint_and_aggregate(
                points_df, **counts, n_distinct=n_distinct
            )
            if stats.n_distinct < DISTINCT_RATIO_THRESHOLD * summary[0]:
                donors_df, stats = checkpoint_and_aggregate(
                    _limit_duplicates(donors_df, len(means), k), **counts
                )
        return cls(means, Points(donors_df, stats.n_rows, stats.n_present), k)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: Mapping) -> Self:
        """Load an imputer from `folder` and the state returned by `save`."""
        if not state["means"]:
            return cls(
                {}, Points(create_small_table(spark, [], _DONOR_SCHEMA), 0), state["k"]
            )
        index = DonorIndex.open(spark, folder)
        return cls(state["means"], index.donors, state["k"], index)

    def save(self, folder: str) -> dict:
        """Write the donor index to `folder` and return the remaining state as a dict."""
        if self.means:
            DonorIndex.write(self.donors, self.k, folder)
        return {"means": self.means, "k": self.k}

    @property
    def columns(self) -> list[str]:
        """The columns to impute."""
        return list(self.means)

    def transform(self, df: DataFrame, tolerance: float = 1.0) -> DataFrame:
        """Impute the fitted columns and cast them to double. Complete rows are not shuffled.

        `df` is read three times, so checkpoint it first if it is expensive to compute.
        """
        has_null = _any_column_sql(self.columns, "IS NULL")
        fill_values_df = (
            self._search(df, tolerance)
            .groupBy("_key")
            .agg(expr("map_from_entries(collect_list(struct(slot, mean))) AS _fills"))
        )
        incomplete_df = df.filter(has_null).selectExpr(
            "*", f"{_key(self.columns)} AS _key"
        )
        joined_df = incomplete_df.join(
            broadcast_if_small(fill_values_df), "_key", "left"
        )
        combined_df = df.filter(f"NOT {has_null}").unionByName(
            joined_df, allowMissingColumns=True
        )
        fill_exprs = {
            name: f"coalesce(double({quoted(name)}), _fills[{slot}], {mean!r}D) AS {quoted(name)}"
            for slot, (name, mean) in enumerate(self.means.items())
        }
        return combined_df.selectExpr(
            *(fill_exprs.get(name, quoted(name)) for name in df.columns)
        )

    def explain(
        self, df: DataFrame, id_column: str, tolerance: float = 1.0
    ) -> DataFrame:
        """Return one row per null cell with its `feature`, `donor_ids` and `imputed` value."""
        fill_values_df = self._search(df, tolerance)
        exploded_df = df.filter(_any_column_sql(self.columns, "IS NULL")).selectExpr(
            quoted(id_column),
            f"{_key(self.columns)} AS _key",
            f"posexplode({_point_array_sql(self.columns)}) AS (slot, value)",
        )
        names = string_array(self.columns)
        means = number_array(self.means.values())
        return (
            exploded_df.filter(col("value").isNull())
            .join(broadcast_if_small(fill_values_df), ["_key", "slot"], "left")
            .select(
                id_column,
                get(names, "slot").alias("feature"),
                coalesce("donor_ids", array()).alias("donor_ids"),
                coalesce("mean", get(means, "slot")).alias("imputed"),
            )
        )

    def _search(self, df: DataFrame, tolerance: float) -> DataFrame:
        """Find the nearest donors once per distinct incomplete point, rather than per row."""
        is_searchable = f"{_any_column_sql(self.columns, 'IS NULL')} AND {_any_column_sql(self.columns, 'IS NOT NULL')}"
        points_df = (
            df.filter(is_searchable)
            .selectExpr(*map(_cast_double_sql, self.columns))
            .distinct()
        )
        recipients_df, stats = checkpoint_and_aggregate(
            points_df.selectExpr(
                f"{_key(self.columns)} AS id",
                f"{_point_array_sql(self.columns)} AS point",
            ),
            n_rows=count("*"),
        )
        if not stats.n_rows:
            return create_small_table(df.sparkSession, [], _FILL_SCHEMA)
        recipients = Points(recipients_df, stats.n_rows)
        if self.index:
            neighbours_df = self.index.nearest(recipients, tolerance)
        else:
            neighbours_df = find_nearest_donors(
                recipients, self.donors, self.k, tolerance
            )
        return neighbours_df.withColumnRenamed("id", "_key")


def _limit_duplicates(points_df: DataFrame, width: int, k: int) -> DataFrame:
    """Keep the k lowest ids per distinct point, since other duplicates can never be selected.

    Spark also applies this limit before the shuffle. The hash comes first to make the sort cheap.
    """
    partition_keys = ["xxhash64(point)", *(f"point[{slot}]" for slot in range(width))]
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY id) AS copy_no"
    return (
        points_df.selectExpr("*", row_number_sql)
        .filter(f"copy_no <= {k}")
        .drop("copy_no")
    )


def _cast_double_sql(name: str) -> str:
    return f"double({quoted(name)}) AS {quoted(name)}"


def _point_array_sql(columns: Iterable[str]) -> str:
    """Build a SQL array of doubles. Adding zero normalises -0.0, so equal points share a key."""
    values_sql = ", ".join(f"double({quoted(name)}) + 0D" for name in columns)
    return f"CAST(array({values_sql}) AS array<double>)"


def _key(columns: Iterable[str]) -> str:
    """Build SQL for the point's hash, the join key between rows and their search results."""
    return f"unhex(sha2(string({_point_array_sql(columns)}), 256))"


def _any_column_sql(columns: Iterable[str], predicate: str) -> str:
    return (
        f"({' OR '.join(f'{quoted(name)} {predicate}' for name in columns) or 'false'})"
    )
