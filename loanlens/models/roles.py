"""Infer each column's role in a model from the training table's data types."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, initcap

from loanlens.functions.text import parse_boolean, quoted, snake_case_name
from loanlens.operators.cleaning import parse_double
from loanlens.operators.reshape import numeric_columns, text_columns
from loanlens.schema import LABEL

NUMBER = "number"
CATEGORY = "category"
UNUSED = "unused"
OUTCOME = "label"
ROLE_SCHEMA = "column_name string, stored_as string, data_type string, role string"
RECORD_ID = "record_id"

# Names reserved for columns added during training and scoring.
RESERVED_COLUMNS = (
    RECORD_ID,
    LABEL,
    "features",
    "fold_no",
    "is_training",
    "probability",
    "log_odds",
)


class ColumnRole(NamedTuple):
    """A training column's original name, normalized name, data type and role."""

    column_name: str
    stored_as: str
    data_type: str
    role: str


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column in the training table.

    Numeric columns are numeric features and string columns are categorical. Boolean columns are
    three-valued categoricals if they contain nulls in training, and are otherwise unused, as are
    columns of any other type.
    """

    columns: Sequence[ColumnRole]

    @classmethod
    def of(
        cls, df: DataFrame, label_col: str, exclude_cols: Collection[str] = ()
    ) -> Self:
        """Infer column roles. `exclude_cols` lists columns, such as IDs, that must not be features."""
        if label_col not in df.columns:
            raise ValueError(
                f"There is no label column {label_col!r}, only {', '.join(df.columns)}"
            )
        if unknown_cols := sorted(set(exclude_cols) - set(df.columns)):
            raise ValueError(
                f"The table has no column {', '.join(unknown_cols)} to leave out"
            )
        roles = dict.fromkeys(numeric_columns(df), NUMBER)
        roles |= dict.fromkeys(
            [*text_columns(df), *_boolean_columns_with_nulls(df)], CATEGORY
        )
        roles |= dict.fromkeys(exclude_cols, UNUSED) | {label_col: OUTCOME}
        names = _normalize_column_names(
            [name for name in df.columns if name != label_col]
        ) | {label_col: LABEL}
        return cls(
            [
                ColumnRole(c, names[c], dtype, roles.get(c, UNUSED))
                for c, dtype in df.dtypes
            ]
        )

    @classmethod
    def from_state(cls, state: Sequence[Sequence[str]]) -> Self:
        """Restore the roles from their serialized `columns`."""
        return cls([ColumnRole(*column) for column in state])

    def having(self, *roles: str) -> list[ColumnRole]:
        """Return the columns with any of the given roles, in schema order."""
        return [column for column in self.columns if column.role in roles]

    def locate(self, column_names: Collection[str]) -> dict[str, ColumnRole]:
        """Resolve the model's input columns using either all original or all normalized names."""
        inputs = self.having(NUMBER, CATEGORY)
        by_original_name = {column.column_name: column for column in inputs}
        for mapping in (
            by_original_name,
            {column.stored_as: column for column in inputs},
        ):
            if mapping.keys() <= set(column_names):
                return mapping
        missing = ", ".join(
            name for name in by_original_name if name not in column_names
        )
        raise ValueError(
            f"The table lacks columns that the model was trained on: {missing}"
        )

    def inputs(self, df: DataFrame) -> dict[str, Column]:
        """Return the feature columns cast to the model's input types, keyed by normalized name."""
        string_cols = text_columns(df)

        def cast_feature(name: str, column: ColumnRole) -> Column:
            if column.role == NUMBER:
                return (
                    parse_double(df, name) if name in string_cols else col(quoted(name))
                )
            text = col(quoted(name)).cast("string")
            is_boolean = column.data_type == "boolean"
            return initcap(parse_boolean(text).cast("string")) if is_boolean else text

        resolved = self.locate(df.columns)
        return {
            column.stored_as: cast_feature(name, column)
            for name, column in resolved.items()
        }


def _boolean_columns_with_nulls(df: DataFrame) -> list[str]:
    boolean_cols = [name for name, dtype in df.dtypes if dtype == "boolean"]
    if not boolean_cols:
        return []
    null_flags = df.selectExpr(
        *(f"bool_or({quoted(name)} IS NULL)" for name in boolean_cols)
    ).first()
    return [name for name, has_nulls in zip(boolean_cols, null_flags) if has_nulls]


def _normalize_column_names(columns: list[str]) -> dict[str, str]:
    """Map names to snake case, adding the column position to empty, reserved or duplicate names."""
    names: dict[str, str] = {}
    for position, column in enumerate(columns, start=1):
        name = snake_case_name(column) or f"column_{position}"
        while name in RESERVED_COLUMNS or name in names.values():
            name = f"{name}_{position}"
        names[column] = name
    return names
