"""Sharding through fixed virtual slots.

Rows hash into a few thousand slots that never change. A small map says which
shard holds each slot; balancing the shards edits the map, so only rows of
the slots that it moves go elsewhere. Each edit is stored as a new version.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots; many times the number of shards, so that one slot is a small part of a shard.
N_SLOTS = 4096


class SlotMap(NamedTuple):
    """Version and, for each slot, its shard."""

    version: int
    shards: tuple[int, ...]

    @classmethod
    def first(cls, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
        return cls(1, tuple(slot % n_shards for slot in range(n_slots)))

    def balanced(self, loads: dict[int, int], n_shards: int) -> SlotMap:
        """The next version: slots move from the fullest to the emptiest shard while that evens them out.

        ``loads`` has the bytes of each slot. A step moves one slot, or swaps
        two, so that the two shards come as close as they can.
        """
        held: list[list[tuple[int, int]]] = [[(0, -1)] for _ in range(n_shards)]  # size 0: nothing comes back
        for slot, shard in enumerate(self.shards):
            held[shard].append((loads.get(slot, 0), slot))
        for slots in held:
            slots.sort()
        total = [sum(size for size, _ in slots) for slots in held]
        for _ in range(4 * len(self.shards)):
            full, spare = total.index(max(total)), total.index(min(total))
            gap = total[full] - total[spare]
            best, pair = gap, None
            for back in held[spare]:
                at = bisect_left(held[full], (back[0] + gap / 2, -1))
                for give in held[full][max(at - 1, 0) : at + 1]:
                    left = abs(gap - 2 * (give[0] - back[0]))
                    if left < best and give[1] >= 0:
                        best, pair = left, (give, back)
            if pair is None:
                break
            give, back = pair
            for source, target, moved in ((full, spare, give), (spare, full, back)):
                if moved[1] >= 0:
                    held[source].remove(moved)
                    held[target].insert(bisect_left(held[target], moved), moved)
                    total[source] -= moved[0]
                    total[target] += moved[0]
        shards = list(self.shards)
        for shard, slots in enumerate(held):
            for _, slot in slots:
                if slot >= 0:
                    shards[slot] = shard
        return SlotMap(self.version + 1, tuple(shards))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version beside the earlier ones."""
        rows = spark.range(len(self.shards)).select(F.col("id").alias("slot"), _lookup(self.shards, F.col("id")).alias("shard"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SlotMap:
        """The newest version under the path."""
        rows = spark.read.parquet(path)
        newest = rows.agg(F.max("version")).first()[0]
        shards = rows.where(F.col("version") == newest).orderBy("slot").collect()  # one small row a slot
        return cls(int(newest), tuple(r["shard"] for r in shards))


def _lookup(values: tuple[int, ...], at: Column) -> Column:
    """The value at a position of a small table held as one constant."""
    table = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return F.get(table, at.cast("int"))


def put_in_shards(
    rows: DataFrame,
    n_shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    slot_map: SlotMap | None = None,
    map_path: str | None = None,
) -> DataFrame:
    """Give every row a shard, all shards nearly equal in bytes, and a place in it from 0 without gaps.

    Returns the id, ``size`` (UTF-8 bytes of the text and 1 for the row; a
    null text has none), ``text_crc32`` (0 for null), ``shard``, ``place``
    and ``map_version``. Equal texts may lie in different shards, so a text
    that fills a third of the rows is spread like any other. A null id hashes
    by its text. Rows equal in id and text share a slot. With ``map_path``,
    the map in use is stored there. An empty table gives an empty result.
    """
    slot_map = slot_map or SlotMap.first(n_shards)
    n_slots = len(slot_map.shards)
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    sized = rows.select(
        F.col(id_col),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("_slot", F.pmod(F.xxhash64(F.col(id_col), F.col("text_crc32")), F.lit(n_slots)))
    # One row a slot comes to the driver: bounded by the number of slots.
    found = sized.groupBy("_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    slot_map = slot_map.balanced({r["_slot"]: r["bytes"] for r in found}, n_shards)
    if map_path:
        slot_map.save(rows.sparkSession, map_path)
    counts = {r["_slot"]: r["rows"] for r in found}
    filled, before = [0] * n_shards, []
    for slot, shard in enumerate(slot_map.shards):
        before.append(filled[shard])
        filled[shard] += counts.get(slot, 0)
    in_slot = F.row_number().over(Window.partitionBy("_slot").orderBy(id_col, "text_crc32"))
    return sized.select(
        F.col(id_col),
        "size",
        "text_crc32",
        _lookup(slot_map.shards, F.col("_slot")).cast("int").alias("shard"),
        (_lookup(tuple(before), F.col("_slot")) + in_slot - 1).alias("place"),
        F.lit(slot_map.version).alias("map_version"),
    )
