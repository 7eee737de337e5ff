"""Sharding through a fixed set of virtual slots.

A record's id decides its slot for good; a map says which shard holds a slot.
Shards are evened out, or added, by editing the map: only the records of moved
slots change their shard. Maps are versioned rows, so a reader can follow any
of them. Planning needs only the bytes per slot, so the driver sees as many rows
as there are slots, however large the data.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.rows import own_names
from tripmart.sources.tables import shared_folder

SLOTS = 4096

MAP_COLUMNS = "version int, slot int, shard int"


def with_slots(docs: DataFrame, row_id: str = "doc_id", slots: int = SLOTS, name: str = "slot") -> DataFrame:
    """Add each record's virtual slot, a hash of its id; records without an id are dealt out by their place in the input."""
    place = F.when(F.col(row_id).isNull(), F.xxhash64(F.monotonically_increasing_id()))
    return docs.withColumn(name, F.pmod(F.coalesce(place, F.xxhash64(F.col(row_id))), F.lit(slots)).cast("int"))


def even_out(shard_of: dict[int, int], load: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot map so that the shards' loads come close, moving few slots.

    The fullest shard gives the emptiest the slot that best halves their
    difference, until no move helps.
    """
    edited = dict(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in edited.items():
        held[shard].add(slot)
    total = [sum(load.get(s, 0) for s in slots) for slots in held]
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        slot = min((s for s in held[full] if 0 < load.get(s, 0) < gap), key=lambda s: (abs(gap - 2 * load[s]), s), default=None)
        if slot is None:
            return edited
        held[full].remove(slot)
        held[empty].add(slot)
        edited[slot] = empty
        total[full] -= load[slot]
        total[empty] += load[slot]


def slot_map(spark: SparkSession, version: int, shard_of: dict[int, int]) -> DataFrame:
    """A map as rows, to be appended to the table of all versions."""
    return spark.createDataFrame([(version, s, n) for s, n in sorted(shard_of.items())], MAP_COLUMNS)


def latest(maps: DataFrame) -> tuple[int, dict[int, int]]:
    """The newest version in a table of maps, and its map."""
    newest = maps.agg(F.max("version")).first()[0]
    return newest, {r.slot: r.shard for r in maps.where(F.col("version") == newest).collect()}


def rebalance(maps: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map, for any number of shards at or above the present one.

    ``slot_bytes`` has ``slot`` and ``bytes``, one row per slot.
    """
    version, shard_of = latest(maps)
    load = {r.slot: r.bytes for r in slot_bytes.collect()}
    return slot_map(maps.sparkSession, version + 1, even_out(shard_of, load, shards))


def stored_map(spark: SparkSession, path: str, loads: DataFrame, shards: int, slots: int) -> DataFrame:
    """The next version of the map kept at ``path``, added to the versions there.

    Its first version deals the slots out in turn; each later one edits the one before.
    """
    try:
        maps = spark.read.schema(MAP_COLUMNS).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        maps = slot_map(spark, 1, {s: s % shards for s in range(slots)})
        maps.write.parquet(path)
    current = rebalance(maps, loads, shards)
    current.write.mode("append").parquet(path)
    return current


def shard_by_bytes(docs: DataFrame, shards: int, row_id: str = "doc_id", size: str = "size", slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    The first map deals slots out in turn, and its second version evens out the
    bytes. With a path for ``maps``, all versions are stored there, and another
    run edits the last, so that few records move. Places follow the virtual
    slots, then ids and sizes, so each slot is numbered by itself. Input columns
    with the names of the new ones give way. An empty table stays empty.
    """
    docs, (row_id, size), named = own_names(docs.drop(*({"virtual_slot", "shard", "slot"} - {row_id, size})), row_id, size)
    placed = with_slots(docs, row_id, slots, "virtual_slot").checkpoint()
    loads = placed.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).checkpoint()
    if maps is None:
        maps = f"{shared_folder(docs.sparkSession)}/slot-maps-{uuid.uuid4().hex}"
    current = stored_map(docs.sparkSession, maps, loads, shards, slots)

    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = current.join(loads, "slot").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(row_id, size))
    # One row per virtual slot at most.
    numbered = placed.withColumn("_place", place).join(F.broadcast(offsets), "virtual_slot").withColumn("slot", F.col("before") + F.col("_place") - 1)
    return named(numbered.drop("_place", "before"))
