"""Sharding by a lookup table that permutations fill.

Every shard prefers the slots of a prime-sized table in an order of its own.  The
shards take turns, each claiming the first slot on its list that is still free,
until the table is full.  A row goes to the shard that owns the slot of its key's
hash.  All shards own almost equally many slots, and adding or removing one shard
moves few keys beyond its own.

The table has a fixed, small number of entries whatever the data size, so it is
broadcast, and placing a row costs one hash and one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import free_names, read_corpus_table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def claim_slots(shards: tuple[str, ...] | list[str], slots: int = SLOTS) -> list[int]:
    """The owner (index into ``shards``) of each slot; ``slots`` is a prime above the shard count.

    A shard's preference is ``offset + i * step`` modulo ``slots``; as ``slots`` is prime,
    that visits every slot once.  Depends on the shard names only, not on Python's hash seed.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number, not below the number of shards")
    at, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1)
    owner = [-1] * slots
    free = slots
    while free:
        for shard, step in enumerate(steps):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: tuple[str, ...] | list[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)``: one row for each of the ``slots`` slots."""
    owners = F.split(F.lit(",".join(shards[i] for i in claim_slots(shards, slots))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "shard"))


def assign_shards(df: DataFrame, keys: list[str], shards: tuple[str, ...] | list[str] = SHARDS,
                  slots: int = SLOTS) -> DataFrame:
    """Every row of ``df`` with a column ``shard``; equal keys share a shard.

    Shard names hold no comma.  Null keys are keys like any other: a null hashes as
    absent, so rows whose keys are all null share one shard; give a second key column
    (such as the text) to spread them.  Repeated rows stay.  An existing column
    ``shard`` is kept, and the new one is then called ``_shard``.
    """
    slot, shard = free_names(df, "slot", "shard")
    table = slot_table(df.sparkSession, shards, slots).toDF(slot, shard)
    placed = df.withColumn(slot, F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), slot, "left").drop(slot)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard, by id and text: ``doc_id, shard, n_bytes``, for even training shards."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return assign_shards(docs, ["doc_id", "text"]).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
