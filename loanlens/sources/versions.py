"""Versioned storage for models and streaming output tables that have concurrent readers.

Each version is written to a numbered subdirectory and becomes visible once its commit marker
exists. Readers never see partial writes, and a restarted job resumes from the last committed
version. Old versions are not deleted.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.runtime import checkpoint_table
from loanlens.sources.storage import exists, list_names, read_json, write_json

COMMIT_MARKER = "_complete.json"

# Each KeyedTable layer has ingested more than this multiple of the next newer layer's row count.
LAYER_RATIO = 2


@dataclass(frozen=True)
class VersionStore:
    """Manages numbered versions under a root directory."""

    spark: SparkSession
    root: str

    def folder(self, version: int) -> str:
        """Return the directory for a version."""
        return f"{self.root}/v{version:08d}"

    def is_complete(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return exists(self.spark, f"{self.folder(version)}/{COMMIT_MARKER}")

    def latest(self, before: float = float("inf")) -> int | None:
        """Return the latest committed version below `before`, or None if there is none."""
        candidates = (
            version for version in reversed(self._started()) if version < before
        )
        return next(filter(self.is_complete, candidates), None)

    def unused(self) -> int:
        """Return the next version number after all existing ones, including uncommitted ones."""
        return max(self._started(), default=-1) + 1

    def complete(self, version: int, **metadata: Any) -> None:
        """Commit a version by writing its marker with JSON-serializable metadata."""
        write_json(self.spark, f"{self.folder(version)}/{COMMIT_MARKER}", metadata)

    def note(self, version: int) -> dict:
        """Read a version's commit metadata."""
        return read_json(self.spark, f"{self.folder(version)}/{COMMIT_MARKER}")

    def _started(self) -> list[int]:
        names = list_names(self.spark, self.root)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))


def publish(df: DataFrame, root: str, version: int, **metadata: Any) -> None:
    """Write and commit a table version. A no-op if already committed, e.g. on batch replay."""
    store = VersionStore(df.sparkSession, root)
    if not store.is_complete(version):
        df.write.mode("overwrite").parquet(store.folder(version))
        store.complete(version, schema=df.schema.jsonValue(), **metadata)


def read_current(
    spark: SparkSession, root: str, before: float = float("inf")
) -> DataFrame | None:
    """Read the latest committed table version below `before`, or return None if there is none."""
    store = VersionStore(spark, root)
    latest = store.latest(before)
    if latest is None:
        return None
    metadata = store.note(latest)
    paths = [
        store.folder(version) for version in [*metadata.get("builds_on", []), latest]
    ]
    return spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, for data too large to rewrite on every upsert.

    Data is stored in LSM-style layers, and `merge` reduces each key's rows to one on read. `merge`
    must be insensitive to row order and duplicates. Each version adds a layer of changes and
    compacts the newest layers into it, as long as they are at most `LAYER_RATIO` times its size.
    Small upserts therefore avoid rewriting large layers, the layer count stays low, and each row is
    rewritten O(log n) times.
    """

    spark: SparkSession
    root: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, before: float = float("inf")) -> DataFrame | None:
        """Read the current snapshot, or the latest one preceding version `before`."""
        stored_df = read_current(self.spark, self.root, before)
        return None if stored_df is None else self.merge(stored_df)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert new keys and update existing ones."""
        store = VersionStore(self.spark, self.root)
        layers, sizes = [], []
        if (previous := store.latest(before=version)) is not None:
            metadata = store.note(previous)
            layers = [*metadata["builds_on"], previous]
            sizes = metadata["sizes"]

        df = checkpoint_table(self.merge(changes_df))
        size, paths_to_compact = df.count(), []
        while sizes and sizes[-1] <= LAYER_RATIO * size:
            paths_to_compact.append(store.folder(layers.pop()))
            size += sizes.pop()
        if paths_to_compact:
            df = self.merge(
                df.union(self.spark.read.schema(df.schema).parquet(*paths_to_compact))
            )
        publish(df, self.root, version, builds_on=layers, sizes=[*sizes, size])
