"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.  The
shards take turns, each claiming the first slot of its order that is still free, until the
table is full.  All shards then own nearly the same number of slots, and when a shard is
added or removed most slots keep their owner.  A document's key is hashed to a slot, so
placing it is one lookup.
"""

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

#: A prime, well over 100 times the number of shards so that their shares differ by under 1%.
SLOTS = 65_537
SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The owner (position in ``shards``) of each slot; ``slots`` must be prime and at least
    the number of shards, which must be distinct names."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if len(shards) > slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be a prime of at least {len(shards)}, not {slots}")
    # With a prime size, any step visits every slot once.
    at = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place(docs: DataFrame, shards: list[str], key: Column, spread_nulls_by: Column, slots: int = SLOTS) -> DataFrame:
    """The rows of ``docs`` with the columns ``slot`` and ``shard`` (a name), replacing
    columns of those names.

    Equal keys always go to the same shard.  Rows whose key is null are placed by
    ``spread_nulls_by`` instead, so that they do not all meet in one shard.  The table has
    ``slots`` rows, whatever the number of documents, and is broadcast.
    """
    owners = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "slot int, shard string"
    )
    hashed = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spread_nulls_by))
    placed = docs.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int")).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, tables: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document of the ``documents`` table, with its size in bytes."""
    docs = read_table(spark, tables, "documents")
    names = [f"shard-{i:05d}" for i in range(shards)]
    placed = place(docs, names, F.col("doc_id"), F.col("text"))
    return placed.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "slot", "shard")
