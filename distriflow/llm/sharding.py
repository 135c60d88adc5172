"""Placement of documents on shards by a permutation-filled lookup table."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table
from distriflow.session import run_folder

#: Slots of the table, a prime well above a hundred times the number of shards.
TABLE_SLOTS = 65_537
SHARDS = [f"shard-{k:03d}" for k in range(64)]


def lookup_table(shards: list[str], slots: int = TABLE_SLOTS) -> np.ndarray:
    """For every slot the index of the shard that owns it.

    Each shard ranks all slots by an offset and a step of its own. The shards take turns, each claiming the first free
    slot in its order, until none is free. Shards own equal shares within one slot, and when a shard is added or
    removed few slots of the others change hands.
    """
    if not 0 < len(shards) <= slots:
        raise ValueError("the table needs a slot for each shard")
    offset = [xxhash.xxh3_64_intdigest(name, seed=1) % slots for name in shards]
    step = [xxhash.xxh3_64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    table, at, free = [-1] * slots, list(offset), slots
    while free:
        for shard in range(min(len(shards), free) if free < len(shards) else len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
    return np.array(table, np.int32)


def place_documents(docs: DataFrame, shards: list[str] = SHARDS, slots: int = TABLE_SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (index into ``shards``), which replace any of that name.

    A hash of ``doc_id`` picks the slot, so a source or group with very many rows spreads evenly. The table has a fixed
    number of slots and is broadcast. A null ``doc_id`` has a slot like any other value; repeated ids go together.
    """
    table = [(slot, int(shard)) for slot, shard in enumerate(lookup_table(shards, slots))]
    placement = F.broadcast(docs.sparkSession.createDataFrame(table, "slot int, shard int"))
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(placement, "slot")


def write_shards(docs: DataFrame, path: str, shards: list[str] = SHARDS, slots: int = TABLE_SLOTS) -> None:
    """Write all columns of ``docs`` to one folder for each shard, ``<path>/shard=<index>``.

    A large shard is written by several tasks, each to a file of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``;
    small shards share a task.
    """
    placed = place_documents(docs, shards, slots).hint("rebalance", "shard")
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents to 64 shards and reports where each document lies, with the size of its text there."""
    path = run_folder(spark, "shards")
    write_shards(read_table(spark, base_dir, "documents"), path)
    stored = spark.read.schema("doc_id long, text string, slot int, shard int").parquet(path)
    return stored.select("doc_id", "shard", "slot", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
