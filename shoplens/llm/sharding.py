"""Even, stable placement of rows in shards by a permutation-filled table.

Every shard has its own preference order over the slots of a prime-sized
table, and shards take turns claiming their next free slot.  A row's key hashes
to a slot, so placement takes one look-up, shards get equal shares, and adding
or removing a shard moves few rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime far above the number of shards: shares differ by about shards / SLOTS.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.  ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be different names, at least one and at most one a slot")
    orders = []
    for name in shards:
        seed = hashlib.sha256(name.encode()).digest()
        orders.append((int.from_bytes(seed[:8]) % slots, int.from_bytes(seed[8:16]) % (slots - 1) + 1))
    owner, asked, free = [-1] * slots, [0] * len(shards), slots
    while free:
        for i, (start, skip) in enumerate(orders):
            while owner[slot := (start + asked[i] * skip) % slots] >= 0:
                asked[i] += 1
            owner[slot] = i
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` for every slot."""
    rows = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))]
    return spark.createDataFrame(rows, "_slot int, shard string")


def assign_shards(rows: DataFrame, shards: list[str], key: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the column ``shard``, one of the names in ``shards``.

    Equal keys share a shard, so ``key`` should name columns that few rows
    share.  Nulls in a key hash like any value.  A column of ``rows`` that is
    already called ``shard`` is replaced.  Only the table of ``slots`` rows is
    broadcast, and ``rows`` are not shuffled.
    """
    table = F.broadcast(slot_table(rows.sparkSession, shards, slots))
    # nulls leave a hash unchanged, so their positions go into it as well
    hashed = F.xxhash64(*(F.col(c).isNull() for c in key), *key)
    placed = rows.drop("shard").withColumn("_slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(table, "_slot").drop("_slot")
