"""Partition a corpus into shards of equal byte size that can be rebalanced without a full shuffle.

Each record's id hashes to a fixed virtual slot, and a small versioned map assigns slots to shards.
When shards are added or become skewed, the map is updated, and only the records in reassigned slots
move.
"""

import heapq
import re
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from loanlens.llm.frames import pack_carry_columns, unpack_carry_columns
from loanlens.runtime import create_small_table
from loanlens.sources import storage

VIRTUAL_SLOTS = 8192
MAX_VIRTUAL_SLOTS = 1 << 20
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotLoads:
    """Byte and row counts for each virtual slot."""

    n_bytes: Sequence[int]
    n_rows: Sequence[int]

    @classmethod
    def measure(cls, docs: DataFrame, n_slots: int = VIRTUAL_SLOTS) -> Self:
        """Aggregate byte and row counts by slot. The result size is independent of corpus size."""
        if not 1 <= n_slots <= MAX_VIRTUAL_SLOTS:
            raise ValueError(
                f"The number of slots must be from 1 to {MAX_VIRTUAL_SLOTS:,}"
            )
        n_bytes, n_rows = [0] * n_slots, [0] * n_slots
        slot_totals = docs.groupBy(virtual_slot(n_slots)).agg(
            F.sum(record_size()), count("*")
        )
        for slot, slot_bytes, slot_rows in slot_totals.collect():
            n_bytes[slot], n_rows[slot] = slot_bytes, slot_rows
        return cls(n_bytes, n_rows)


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping of virtual slots to shards."""

    version: int
    n_shards: int
    shard_of_slot: list[int]

    @classmethod
    def striped(cls, n_shards: int, n_slots: int = VIRTUAL_SLOTS) -> Self:
        """Create the initial map by assigning slots to shards round-robin."""
        return cls(0, n_shards, [slot % n_shards for slot in range(n_slots)])

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> Self | None:
        """Load the given version, or by default the latest one (None if no version is stored)."""
        if version is None:
            matches = (
                re.fullmatch(r"v(\d+)\.json", n)
                for n in storage.list_names(spark, folder)
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        if version is None:
            return None
        return cls(**storage.read_json(spark, f"{folder}/v{version}.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version to `folder`. Existing versions are never overwritten."""
        path = f"{folder}/v{self.version}.json"
        if storage.exists(spark, path):
            raise FileExistsError(
                f"Version {self.version} is already stored in {folder}"
            )
        storage.write_json(spark, path, asdict(self))

    def rebalanced(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.002
    ) -> Self:
        """Rebalance with few slot moves and return the next version, or `self` if unchanged.

        Slots from removed shards go to the smallest shard. Slots then move to the smallest shard
        from the largest eligible one, until no two shards differ by more than `tolerance` times
        the mean size or no move reduces the imbalance.
        """
        if not 1 <= n_shards <= len(self.shard_of_slot):
            raise ValueError("There must be at least one shard, and a slot for each")
        shards = _ShardAssignments(n_shards)
        slots_by_size = sorted(
            zip(loads.n_bytes, range(len(self.shard_of_slot)), strict=True)
        )
        for size, slot in slots_by_size:
            if self.shard_of_slot[slot] < n_shards:
                shards.add(self.shard_of_slot[slot], size, slot)
        shards.adopt(
            [
                entry
                for entry in slots_by_size
                if self.shard_of_slot[entry[1]] >= n_shards
            ]
        )
        mean = sum(shards.n_bytes) / n_shards
        while shards.narrow_gap(mean, tolerance * mean):
            pass
        assignment = shards.assignment()
        if (n_shards, assignment) == (self.n_shards, self.shard_of_slot):
            return self
        return type(self)(self.version + 1, n_shards, assignment)

    def moved_since(self, previous: Self) -> list[int]:
        """Return the slots assigned to a different shard than in `previous`."""
        pairs = zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def virtual_slot(n_slots: int) -> Column:
    """Hash `doc_id` to a slot so duplicate texts spread out, falling back to `text` if null."""
    hash_key = coalesce(col("doc_id").cast("string"), col("text"))
    return pmod(xxhash64(hash_key), lit(n_slots)).cast("int")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_folder: str,
    n_slots: int = VIRTUAL_SLOTS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Rebalance the slot map in `map_folder` for a corpus, and assign each row to a shard.

    Returns each row's `carry` columns, `size`, `text_crc32`, `virtual_slot`, `shard`, consecutive
    `position` within that shard, and `map_version`. `n_slots` only applies to a new map. Data is
    sorted and moved per slot, so use enough slots to limit each to a few gigabytes.

    Null text is treated as empty. Duplicate rows share a slot and get adjacent positions. Records
    are never split, so one larger than the target shard size leaves the shards unbalanced. Ties
    between equally sized shards go to the lowest index, and rows with the same id are ordered by
    checksum. Empty input returns no rows. Output columns replace `carry` columns of the same name.
    """
    spark = docs.sparkSession
    stored_map = SlotMap.load(spark, map_folder)
    base_map = stored_map or SlotMap.striped(n_shards, n_slots)
    n_slots = len(base_map.shard_of_slot)
    loads = SlotLoads.measure(docs, n_slots)
    slot_map = base_map.rebalanced(loads, n_shards)
    if slot_map is not stored_map:
        slot_map.save(spark, map_folder)

    row_counts, offsets = [0] * n_shards, []
    for slot, shard in enumerate(slot_map.shard_of_slot):
        offsets.append((slot, shard, row_counts[shard]))
        row_counts[shard] += loads.n_rows[slot]
    layout = create_small_table(
        spark, offsets, "virtual_slot int, shard int, first_position long"
    )

    records = pack_carry_columns(
        docs,
        carry,
        id=col("doc_id"),
        size=record_size(),
        text_crc32=crc32(coalesce("text", lit("")).cast("binary")),
        virtual_slot=virtual_slot(n_slots),
    )
    row_num = row_number().over(
        Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    )
    sharded = records.join(broadcast(layout), "virtual_slot").withColumns(
        {
            "position": col("first_position") + row_num - 1,
            "map_version": lit(slot_map.version),
        }
    )
    return unpack_carry_columns(
        sharded,
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        "position",
        "map_version",
    )


def write_shards(
    docs: DataFrame, n_shards: int, map_folder: str, path: str
) -> DataFrame:
    """Write a corpus to a new `path`, partitioned by shard, and return the written rows."""
    sharded = assign_shards(docs, n_shards, map_folder, carry=docs.columns)
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


class _ShardAssignments:
    """Tracks each shard's slots, sorted by size, during rebalancing."""

    def __init__(self, n_shards: int) -> None:
        self.slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        self.n_bytes = [0] * n_shards

    def add(self, shard: int, size: int, slot: int) -> None:
        insort(self.slots[shard], (size, slot))
        self.n_bytes[shard] += size

    def adopt(self, unassigned_slots: list[tuple[int, int]]) -> None:
        """Assign slots, largest first, to the smallest shard. Empty slots go round-robin."""
        shard_heap = sorted(
            (n_bytes, shard) for shard, n_bytes in enumerate(self.n_bytes)
        )
        for size, slot in sorted(unassigned_slots, reverse=True):
            shard = shard_heap[0][1] if size else slot % len(self.slots)
            self.add(shard, size, slot)
            heapq.heapreplace(shard_heap, (self.n_bytes[shard], shard))

    def narrow_gap(self, mean: float, max_imbalance: float) -> bool:
        """Try to move one slot to the smallest shard, and return whether a slot was moved."""
        smallest, *larger_shards = sorted(
            range(len(self.slots)), key=self.n_bytes.__getitem__
        )
        for donor in reversed(larger_shards):
            imbalance = self.n_bytes[donor] - self.n_bytes[smallest]
            if imbalance <= max_imbalance:
                return False
            # Overshooting the mean on either shard would require another move.
            target_size = max(
                min(self.n_bytes[donor] - mean, mean - self.n_bytes[smallest]), 1
            )
            index = bisect_left(self.slots[donor], (target_size, 0))
            nearest = self.slots[donor][max(index - 1, 0) : index + 1]
            if candidates := [entry for entry in nearest if 0 < entry[0] < imbalance]:
                size, slot = min(
                    candidates, key=lambda entry: abs(entry[0] - target_size)
                )
                self.slots[donor].remove((size, slot))
                self.n_bytes[donor] -= size
                self.add(smallest, size, slot)
                return True
        return False

    def assignment(self) -> list[int]:
        pairs = [
            (slot, shard) for shard, slots in enumerate(self.slots) for _, slot in slots
        ]
        return [shard for _, shard in sorted(pairs)]
