"""Sharding by a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own.  The
shards take turns, each claiming its best free slot, until the table is full.
All shards so hold equally many slots, give or take one, and adding or removing
a shard moves few of the others' slots.  A document's shard is one lookup.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its index) of each slot.  ``slots`` must be prime and not below the number of shards."""
    def order(name):
        digest = hashlib.sha256(name.encode()).digest()
        return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1

    table, free = [-1] * slots, slots
    starts, steps = zip(*map(order, shards), strict=True)
    at = list(starts)
    while True:
        for shard, step in enumerate(steps):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def with_shard(documents: DataFrame, shards: list[str] | int = SHARDS, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Adds ``shard``, the index of each row's shard by its ``key``.

    The table has one small row for each slot, so its broadcast is bounded by
    ``slots``, and no document is shuffled.  Rows of equal keys share a shard;
    null is a key like any other.  A column ``shard`` in the input is replaced.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else shards
    table = pa.table({"slot": pa.array(range(slots), pa.int64()), "shard": pa.array(lookup_table(names, slots), pa.int32())})
    given = F.struct(*[c for c in documents.columns if c != "shard"])
    placed = documents.select(given.alias("given"), F.pmod(F.xxhash64(key), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(documents.sparkSession.createDataFrame(table)), "slot").select("given.*", "shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return with_shard(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id"))
