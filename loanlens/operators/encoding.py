"""One-hot encoding with DataFrame-backed vocabularies, for columns of any cardinality."""

import json
from base64 import b64encode
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from loanlens.functions.numbers import safe_divide
from loanlens.functions.text import quoted, string_array
from loanlens.operators.ordering import row_numbers
from loanlens.operators.reshape import unpivot_columns
from loanlens.runtime import BROADCAST_BYTES, broadcast_if_small, checkpoint_table
from loanlens.sources.storage import write_table

_VOCABULARY_SCHEMA = (
    "slot int, feature string, category string, slot_name string, n_loans bigint"
)

# Size of a lookup row (join key and slot), regardless of the category's length.
LOOKUP_ROW_BYTES, DIGEST_BYTES = 64, 32
# Maximum category count and category length for inlining a column's vocabulary as a literal.
LISTED_VALUES, LISTED_BYTES = 2048, 256


@dataclass(frozen=True)
class OneHotEncoder:
    """A fitted encoder with a vocabulary table (`slots`) and slot counts per column (`widths`).

    Null is a regular category if it occurs in the training data. Unseen values activate no slot.
    """

    slots: DataFrame
    widths: Mapping[str, int]

    @classmethod
    def fit(
        cls, training: DataFrame, columns: Sequence[str], min_rows: int = 1
    ) -> Self:
        """Assign a slot to each category that occurs in at least `min_rows` training rows."""
        slots = checkpoint_table(vocabulary(training, columns, min_rows))
        widths = dict(slots.groupBy("feature").count().collect())
        return cls(slots, {name: widths[name] for name in columns if name in widths})

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: Mapping) -> Self:
        """Load an encoder from `folder` and the state returned by `save`."""
        slots = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
        return cls(slots, state["widths"])

    def save(self, folder: str) -> dict:
        """Write the vocabulary to `folder` and return the remaining state as a dict."""
        write_table(self.slots, folder, "vocabulary")
        return {"widths": self.widths}

    def with_slots(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column with each encoded column's active slot, or null if it has none.

        Small vocabularies of short values are inlined as array literals, because a long join
        chain has a high per-row cost. The remaining columns share one broadcast lookup, lowest
        cardinality first, up to the broadcast limit. Any others use a shuffle join and rely on
        adaptive query execution to handle skewed keys.
        """
        inlined, joined_df, slots = self._listed, df, []
        broadcast_df = broadcast(
            self._lookup([c for c in self._narrow if c not in inlined])
        )
        for i, column in enumerate(self.widths):
            if column in inlined:
                slots.append(_lookup_slot(column, inlined[column]))
                continue
            lookup_df = (
                broadcast_df
                if column in self._narrow
                else self._lookup([column]).hint("merge")
            )
            join_key = _key(lit(i + 1), col(quoted(column)).cast("string"))
            lookup_df = lookup_df.toDF(f"_key{i}", f"_slot{i}")
            joined_df = joined_df.join(lookup_df, join_key == col(f"_key{i}"), "left")
            slots.append(col(f"_slot{i}"))
        slot_array = array(*slots).cast("array<int>")
        return joined_df.select(*map(quoted, df.columns), slot_array.alias(name))

    @cached_property
    def _narrow(self) -> list[str]:
        by_cardinality = sorted(self.widths, key=self.widths.get)
        sizes = accumulate(
            self.widths[column] * LOOKUP_ROW_BYTES for column in by_cardinality
        )
        return [
            column
            for column, size in zip(by_cardinality, sizes)
            if size <= BROADCAST_BYTES
        ]

    @cached_property
    def _listed(self) -> dict[str, dict[bytes | None, int]]:
        """Value-to-slot mappings, most frequent first, for vocabularies small enough to inline."""
        candidates = [
            column for column in self._narrow if self.widths[column] <= LISTED_VALUES
        ]
        vocab_df = self.slots.filter(col("feature").isin(*candidates))
        slots_by_column = {column: {} for column in candidates}
        rows = vocab_df.select(
            -col("n_loans"), "slot", "feature", _value_prefix("category")
        ).collect()
        for _, slot, column, value in sorted(rows):
            slots_by_column[column][None if value is None else bytes(value)] = slot
        return {
            column: slots
            for column, slots in slots_by_column.items()
            if all(len(value or b"") <= LISTED_BYTES for value in slots)
        }

    def _lookup(self, columns: Sequence[str]) -> DataFrame:
        vocab_df = self.slots.filter(col("feature").isin(*columns))
        position = array_position(string_array(self.widths), col("feature"))
        return vocab_df.select(_key(position, col("category")).alias("key"), "slot")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `feature` and `category`, including nulls."""
    unpivoted_df = unpivot_columns(df, columns, kind="string")
    return unpivoted_df.groupBy("feature", col("value").alias("category")).agg(
        count("*").alias("n_loans")
    )


def vocabulary(
    training: DataFrame, columns: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Assign each training category a `slot`, ordered by column, then code point, nulls last."""
    counts_df = (
        category_counts(training, columns)
        .filter(col("n_loans") >= min_rows)
        .withColumn("feature_no", array_position(string_array(columns), col("feature")))
    )
    indexed_df = row_numbers(
        counts_df, [], ["feature_no", isnull("category"), "category"], "slot"
    )
    return indexed_df.select(
        col("slot").cast("int"),
        "feature",
        "category",
        expr("'cat__' || feature || '_' || coalesce(category, 'nan')").alias(
            "slot_name"
        ),
        "n_loans",
    )


def active_slots(
    df: DataFrame, id_column: str, columns: Sequence[str], slots: DataFrame
) -> DataFrame:
    """Return the active `vocabulary` slots for each id. Unseen values activate no slot.

    Rows with the same id are deduplicated as part of the single required shuffle.
    """
    feature_no = array_position(string_array(columns), col("feature")).cast("int") - 1
    lookup_df = broadcast_if_small(
        slots.select(feature_no.alias("feature_no"), "category", "slot")
    )
    exploded_df = df.select(
        id_column, posexplode(array(*map(quoted, columns))).alias("no", "value")
    )
    slots_sql = ", ".join(f"max(IF(no = {i}, slot, NULL))" for i in range(len(columns)))
    return (
        exploded_df.join(
            lookup_df, expr("no = feature_no AND value <=> category"), "left"
        )
        .groupBy(id_column)
        .agg(expr(f"array({slots_sql}) AS slots"))
        .select(
            id_column,
            array_compact("slots").alias("active_slots"),
            expr("size(slots) - size(array_compact(slots)) AS n_unseen"),
            lit(lookup_df.count()).cast("int").alias("n_slots"),
        )
    )


def unseen_categories(
    training: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Summarise each column's non-null values unseen in training, which the model ignores."""
    seen_df = category_counts(training, columns).select(
        "feature", "category", lit(1).alias("seen")
    )
    zero_counts_df = current.sparkSession.range(1).select(
        explode(string_array(columns)).alias("feature"), lit(0).alias("n_loans")
    )
    counts_df = category_counts(current, columns).join(
        seen_df, ["feature", "category"], "left"
    )
    is_unseen = col("category").isNotNull() & col("seen").isNull()
    n_unseen = when(is_unseen, col("n_loans")).otherwise(0)
    most_frequent = F.min(when(is_unseen, struct(-col("n_loans"), "category")))
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(col("feature").alias("column_name"))
        .agg(
            F.sum(n_unseen).alias("n_unseen"),
            safe_divide(F.sum(n_unseen), F.sum("n_loans")).alias("unseen_share"),
            count_if(is_unseen).alias("distinct_unseen"),
            most_frequent["category"].alias("top_value"),
            F.max(n_unseen).alias("top_count"),
        )
    )


def _lookup_slot(name: str, slots: Mapping[bytes | None, int]) -> Column:
    """Return the slot for a column's value, or null. The array scan stops at the first match."""
    encoded_slots = {
        b64encode(value).decode(): slot
        for value, slot in slots.items()
        if value is not None
    }
    values_sql = f"from_json('{json.dumps(list(encoded_slots))}', 'array<binary>')"
    slots_sql = f"from_json('{json.dumps([None, *encoded_slots.values(), slots.get(None)])}', 'array<int>')"
    position_sql = f"int(array_position({values_sql}, binary(string({quoted(name)}))))"
    return expr(f"get({slots_sql}, coalesce({position_sql}, {len(encoded_slots) + 1}))")


def _value_prefix(name: str) -> Column:
    """Return a byte prefix long enough to distinguish the value from any inlined value."""
    return expr(f"substring(binary(string({quoted(name)})), 1, {LISTED_BYTES + 1})")


def _key(column_position: Column, category: Column) -> Column:
    """Build a bounded-size join key from a column position and category, hashing long keys."""
    raw_key = concat_ws(":", column_position, category)
    digest = unhex(sha2(raw_key, 8 * DIGEST_BYTES))
    return when(octet_length(raw_key) < DIGEST_BYTES, raw_key.cast("binary")).otherwise(
        digest
    )
