"""User-configurable settings, with defaults taken from the lending policy."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from pathlib import Path
from typing import Any

from loanlens.schema import CATEGORICAL_COLUMNS, EXTRACT_NUMERIC_COLUMNS

DECISION_THRESHOLD = 0.35

# Right-closed age bins and their labels.
AGE_EDGES = (0, 25, 35, 45, 55, 100)
AGE_LABELS = ("18-25", "26-35", "36-45", "46-55", "55+")


@dataclass(frozen=True)
class ExtractSettings:
    """Columns to select from a CSV export, by snake-cased header name.

    A loan is labelled as defaulted when `class_column` exactly matches `default_class`.
    """

    numbers: tuple[str, ...] = EXTRACT_NUMERIC_COLUMNS
    categories: tuple[str, ...] = CATEGORICAL_COLUMNS
    class_column: str = "class"
    default_class: str = "bad"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numbers, *self.categories, self.class_column)


@dataclass(frozen=True)
class FeatureSettings:
    """Features to derive and their input columns.

    `inputs` maps a feature's inputs to columns, e.g. `{"dti_ratio": {"income": "salary"}}`.
    Unmapped inputs are resolved by their default column names. `burden_by_median` computes loan
    burden relative to the median loan even when income is available.
    """

    derive: tuple[str, ...] = (
        "dti_ratio",
        "utilization_ratio",
        "loan_burden",
        "age_group",
    )
    inputs: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    burden_by_median: bool = False
    age_edges: tuple[float, ...] = AGE_EDGES
    age_labels: tuple[str, ...] = AGE_LABELS
    skew_threshold: float = 2.0


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for preprocessing, cross-validation and the two candidate models.

    A `neighbour_tolerance` above 1 enables approximate KNN imputation, accepting donors up to that
    multiple of the true nearest distance. This is faster, but a row's imputed values may then
    depend on its batch. Categories with fewer than `min_category_rows` training rows get no one-hot
    indicator.

    For boosting on high-cardinality columns, set `bundle_size` to around 255. That many indicators
    are then losslessly bundled into one categorical feature, so a single split can test many of
    them. Numeric features get the same number of bins. A split can select any subset of a bundle,
    so also raise `min_leaf_rows` to avoid overfitting rare categories.
    """

    neighbours: int = 5
    neighbour_tolerance: float = 1.0
    min_category_rows: int = 1
    folds: int = 5
    seed: int = 42
    c_value: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4
    balance_classes: bool = True
    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    subsample: float = 0.8
    min_leaf_rows: int = 1
    bundle_size: int = 1


@dataclass(frozen=True)
class Costs:
    """Misclassification costs for a missed default and a rejected good loan."""

    false_negative: int = 10
    false_positive: int = 1


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run. Settings files follow the same structure."""

    extract: ExtractSettings = field(default_factory=ExtractSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    costs: Costs = field(default_factory=Costs)
    threshold: float = DECISION_THRESHOLD


def from_mapping(settings_cls: type, values: Mapping[str, Any]) -> Any:
    """Build a settings dataclass from a mapping. Unknown keys raise ValueError to catch typos."""
    field_types = {setting.name: setting.type for setting in fields(settings_cls)}
    if unknown := sorted(values.keys() - field_types.keys()):
        raise ValueError(
            f"Unknown settings for {settings_cls.__name__}: {', '.join(unknown)}"
        )

    def convert(name: str, value: Any) -> Any:
        if is_dataclass(field_types[name]):
            return from_mapping(field_types[name], value)
        return tuple(value) if isinstance(value, list) else value

    return settings_cls(
        **{name: convert(name, value) for name, value in values.items()}
    )


def load_settings(path: str) -> Settings:
    """Read settings from a local TOML, JSON or YAML file."""
    file = Path(path)
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _yaml,
        ".yml": _yaml,
    }
    if file.suffix not in parsers:
        raise ValueError(
            f"A settings file must end in one of {', '.join(parsers)}: {path}"
        )
    if not file.is_file():
        raise FileNotFoundError(f"No settings file at {path}")
    return from_mapping(
        Settings, parsers[file.suffix](file.read_text(encoding="utf-8")) or {}
    )


def _yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "YAML settings need PyYAML; TOML and JSON work without it"
        ) from error
    return yaml.safe_load(text)
