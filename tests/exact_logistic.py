"""Reference logistic regression in NumPy, using brute-force KNN imputation and Newton's method."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tests.test_imputation import ranked_candidates


def fill_by_neighbours(rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
    imputed = rows.copy()
    for row, col in zip(*np.nonzero(np.isnan(rows))):
        nearest = ranked_candidates(rows[row], col, donors)[0][:5]
        imputed[row, col] = np.nanmean(
            donors[nearest if len(nearest) else slice(None), col]
        )
    return imputed


def impute_mean(rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(rows), np.nanmean(donors, axis=0), rows)


class ExactLogistic:
    """Exact minimizer of the class-balanced, L2-regularized log loss. Loans must be sorted by ID."""

    def __init__(
        self,
        loans: pd.DataFrame,
        numbers: Sequence,
        categories: Sequence,
        imputer=fill_by_neighbours,
    ) -> None:
        self.numbers = [name for name in numbers if loans[name].notna().any()]
        self.donors = loans[self.numbers].to_numpy(float)
        self.fill = imputer
        imputed = self.filled(loans).to_numpy()
        is_constant = np.nanmin(self.donors, axis=0) == np.nanmax(self.donors, axis=0)
        self.center = imputed.mean(axis=0)
        self.spread = np.where(is_constant, 1, imputed.std(axis=0))
        self.values = [
            (name, value) for name in categories for value in set(loans[name].map(repr))
        ]
        self.owners = self.numbers + [name for name, _ in self.values]

        inputs = self.slots(loans)
        labels = loans["target"].to_numpy()
        self.means = inputs.mean(axis=0)
        inputs = np.column_stack([np.ones(len(inputs)), inputs])
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        beta = np.zeros(inputs.shape[1])
        penalized = np.arange(inputs.shape[1]) > 0
        for _ in range(20):
            p = 1 / (1 + np.exp(-inputs @ beta))
            hessian = inputs.T * (weights * p * (1 - p)) @ inputs + np.diag(
                penalized * 1.0
            )
            beta -= np.linalg.solve(
                hessian, inputs.T @ (weights * (p - labels)) + penalized * beta
            )
        self.intercept = beta[0]
        self.coefficients = beta[1:]

    def filled(self, rows: pd.DataFrame) -> pd.DataFrame:
        values = self.fill(rows[self.numbers].to_numpy(float), self.donors)
        return pd.DataFrame(values, rows.index, self.numbers)

    def slots(self, rows: pd.DataFrame) -> np.ndarray:
        category_values = {
            name: rows[name].map(repr).to_numpy() for name in dict(self.values)
        }
        indicators = [category_values[name] == value for name, value in self.values]
        return np.column_stack(
            [(self.filled(rows) - self.center) / self.spread, *indicators]
        )

    def log_odds(self, rows: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.slots(rows) @ self.coefficients

    def probabilities(self, rows: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self.log_odds(rows) / 2)) / 2

    def attributions(self, rows: pd.DataFrame) -> pd.DataFrame:
        contributions = pd.DataFrame(
            (self.slots(rows) - self.means) * self.coefficients, rows.index
        )
        return contributions.T.groupby(self.owners).sum().T
