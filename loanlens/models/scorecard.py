"""Scoring and feature attribution for a saved linear model, using native column expressions."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode, sort_array

from loanlens.functions import lending
from loanlens.functions.numbers import snap_to_zero, sigmoid, steady_mean
from loanlens.functions.text import quoted, string_array
from loanlens.runtime import collect_at_most
from loanlens.schema import FIELDS
from loanlens.sources.tables import read_parquet, table_path

MAX_TERMS = 5_000

# Input fields used to compute a scorecard's derived features.
DERIVED_FEATURE_INPUTS = ("duration", "credit_amount", "age", "income")


@dataclass(frozen=True)
class Term:
    """A standardized numeric feature (`num`), 0 if null, or a category indicator (`cat`)."""

    term: str
    kind: str
    feature: str
    category: str
    center: float
    spread: float
    weight: float

    def value(self) -> Column:
        if self.kind == "cat":
            return col(quoted(self.feature)).eqNullSafe(self.category).cast("double")
        return expr(
            f"nvl(({quoted(self.feature)} - {self.center!r}D) / {self.spread!r}D, 0D)"
        )


@dataclass(frozen=True)
class Scorecard:
    """A linear model of the log-odds of default: an intercept plus a weighted sum of terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> Self:
        """Build a scorecard from a DataFrame with one row per term."""
        rows = [
            Term(**row.asDict())
            for row in collect_at_most(terms_df, MAX_TERMS, "terms")
        ]
        intercepts = [row.weight for row in rows if row.kind == "intercept"]
        terms = sorted(
            (row for row in rows if row.kind != "intercept"), key=lambda row: row.term
        )
        if len(intercepts) != 1:
            raise ValueError(
                f"A scorecard needs one intercept, but this has {len(intercepts)}"
            )
        if unknown := {row.kind for row in terms} - {"num", "cat"}:
            raise ValueError(
                f"Unknown kinds of scorecard terms: {', '.join(sorted(unknown))}"
            )
        return cls(intercepts[0], tuple(terms))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorecard from a Parquet table."""
        return cls.from_table(read_parquet(spark, path, "scorecard_terms"))

    @property
    def names(self) -> list[str]:
        """The term names, in the order used by `with_term_values`."""
        return [term.term for term in self.terms]

    @property
    def fields(self) -> list[str]:
        """The application fields that the model reads."""
        required = {*DERIVED_FEATURE_INPUTS, *(term.feature for term in self.terms)}
        return [name for name in FIELDS if name in required]

    def with_term_values(self, applications: DataFrame) -> DataFrame:
        """Add an `inputs` array column containing the value of each term."""
        return self._valued(applications).select(
            *applications.columns, _double_array(self._columns).alias("inputs")
        )

    def score(self, applications: DataFrame) -> DataFrame:
        """Add each application's `probability` of default."""
        products = [
            f"{term.weight!r}D * {value}"
            for term, value in zip(self.terms, self._columns)
        ]
        log_odds = expr(" + ".join([f"{self.intercept!r}D", *products]))
        return self._valued(applications).select(
            *applications.columns, sigmoid(log_odds).alias("probability")
        )

    def attributions(self, applications: DataFrame, id_column: str) -> DataFrame:
        """Compute per-term log-odds attributions, using all applications as the background data.

        For a linear model, a term's Shapley value is its weight times its deviation from the mean.
        """
        means = self._means(applications)
        base_value = self.intercept + sum(
            t.weight * mean for t, mean in zip(self.terms, means)
        )
        exploded = posexplode(_double_array(self._shares(means))).alias(
            "term_no", "attribution"
        )
        return (
            self._valued(applications)
            .select(id_column, exploded)
            .select(
                id_column,
                get(string_array(self.names), "term_no").alias("term"),
                snap_to_zero(col("attribution")).alias("attribution"),
                lit(base_value).alias("base_value"),
            )
        )

    def main_reasons(
        self,
        applications: DataFrame,
        background: DataFrame,
        id_column: str,
        top_n: int = 3,
    ) -> DataFrame:
        """Rank the `top_n` features that raise each application's risk relative to `background`."""
        contributions = defaultdict(list)
        for term, contribution in zip(
            self.terms, self._shares(self._means(background))
        ):
            contributions[term.feature].append(contribution)
        features = sorted(contributions)
        structs_sql = ", ".join(
            f"struct(-({' + '.join(contributions[name])}), {feature_index})"
            for feature_index, name in enumerate(features)
        )
        ranked = sort_array(
            expr(f"array({structs_sql})").cast(
                "array<struct<negated: double, feature_no: int>>"
            )
        )
        return (
            self._valued(applications)
            .select(
                id_column,
                posexplode(F.slice(ranked, 1, top_n)).alias("place", "reason"),
            )
            .filter(col("reason.negated") < 0)
            .select(
                id_column,
                (col("place") + 1).alias("rank_no"),
                get(string_array(features), "reason.feature_no").alias("feature"),
                (-col("reason.negated")).alias("contribution"),
            )
        )

    @property
    def _columns(self) -> list[str]:
        return [f"_term_{term_index}" for term_index in range(len(self.terms))]

    def _valued(self, applications: DataFrame) -> DataFrame:
        duration, amount, age, income = map(col, DERIVED_FEATURE_INPUTS)
        features_df = applications.withColumns(
            {
                "dti_ratio": lending.dti_ratio([amount], income),
                "loan_burden": lending.loan_burden(amount, duration, income),
                "log_credit_amount": lending.log_scale(amount),
                "age_group": lending.age_group(age),
            }
        )
        return features_df.withColumns(
            dict(zip(self._columns, map(Term.value, self.terms)))
        )

    def _means(self, background: DataFrame) -> list[float]:
        values_df = self.with_term_values(background).select(posexplode("inputs"))
        means = dict(values_df.groupBy("pos").agg(steady_mean("col")).collect())
        return [means.get(term_index, 0.0) for term_index in range(len(self.terms))]

    def _shares(self, means: list[float]) -> list[str]:
        return [
            f"{term.weight!r}D * ({value} - {mean!r}D)"
            for term, value, mean in zip(self.terms, self._columns, means)
        ]


def load_scorecard(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the scorecard from a data directory."""
    return Scorecard.load(spark, table_path(data_dir, "scorecard_terms"))


def _double_array(expressions: list[str]) -> Column:
    return expr(f"array({', '.join(expressions)})").cast("array<double>")
