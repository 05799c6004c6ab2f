"""Assign rows to shards using Maglev consistent hashing.

Each shard's name determines a preference order over the slots of a prime-sized lookup table, and shards claim
their preferred free slot in round-robin order. Slot counts therefore differ by at most one, and adding or
removing a shard moves few rows between the others. See Eisenbud et al., "Maglev: A Fast and Reliable Software
Network Load Balancer", 2016.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.lookups import with_lookup

DEFAULT_NUM_SLOTS = 65_537
# Caps the size of the broadcast lookup table, which depends only on the shards and never on the input rows.
MAX_SLOTS = 1 << 20


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def assign_slots(shards: Iterable[str], slots: int = DEFAULT_NUM_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. Shards claim slots round-robin in name order, and the first claim wins."""
    names = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime below {MAX_SLOTS}.")
    if not 0 < len(names) <= slots:
        raise ValueError(f"There must be from 1 to {slots} shards.")

    shard_by_slot: dict[int, str] = {}
    for name, preferences in islice(
        cycle([(name, _preferences(name, slots)) for name in names]), slots
    ):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def with_shard(
    df: DataFrame,
    shards: Iterable[str],
    key: str = "doc_id",
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that ``key`` hashes to and its assigned ``shard``, without a shuffle.

    Assignment depends only on the key, so text may be null, empty or any length. Rows with equal keys, including
    duplicates, share a shard, as do all rows with a null key. Keys are hashed as strings, so 7 and "7" are equal.
    """
    shard_by_slot = assign_slots(shards, slots)
    shard_ids = {
        name: str(index) for index, name in enumerate(sorted(set(shard_by_slot)))
    }
    shard_id_array = F.split(
        F.lit(",".join(shard_ids[shard] for shard in shard_by_slot)), ","
    ).cast("array<int>")
    slots_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_id_array).alias("slot", "number")
    )
    lookup_df = slots_df.select(
        "slot", "slot", F.lit(list(shard_ids))[F.col("number")].alias("shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return with_lookup(df, slot, F.broadcast(lookup_df))


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[str],
    key: str = "doc_id",
    slots: int = DEFAULT_NUM_SLOTS,
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across tasks and files."""
    with_shard(df, shards, key, slots).hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard"
    )


def _preferences(name: str, slots: int) -> Iterator[int]:
    """Return a slot permutation with start and step hashed from ``name``. ``slots`` is prime, so any step visits every slot."""
    step, start = divmod(
        int.from_bytes(hashlib.sha256(name.encode()).digest(), "big"), slots
    )
    step = step % (slots - 1) + 1
    return ((start + i * step) % slots for i in range(slots))
