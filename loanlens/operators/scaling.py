"""Z-score standardization using the means and standard deviations of the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from loanlens.functions.numbers import steady_mean
from loanlens.functions.text import quoted


@dataclass(frozen=True)
class StandardScaler:
    """Scales columns by their mean and population standard deviation (1 for a constant column).

    MLlib's scaler uses the sample standard deviation and does not accept nulls.
    """

    moments: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the mean and standard deviation of each column, ignoring nulls."""
        if not columns:
            return cls({})

        def build_moments_expr(name: str) -> Column:
            std = expr(f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)")
            return array(steady_mean(name), std)

        cast_exprs = (
            f"double({quoted(name)}) AS value_{i}" for i, name in enumerate(columns)
        )
        values_df = train_df.selectExpr(*cast_exprs)
        stats = zip(
            columns,
            values_df.agg(*map(build_moments_expr, values_df.columns)).collect()[0],
        )
        return cls(
            {
                name: (mean, std or 1.0)
                for name, (mean, std) in stats
                if mean is not None
            }
        )

    def z_score(self, name: str) -> Column:
        """Return a column's z-score, or null if the column had no non-null training values."""
        if name not in self.moments:
            return lit(None).cast("double")
        mean, std = self.moments[name]
        return expr(f"({quoted(name)} - {mean!r}D) / {std!r}D")
