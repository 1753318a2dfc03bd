"""Training order: every sequence gets a pseudo-random slot in fixed-stride shards.

The order is a keyed permutation of 0..n-1, so no shuffled list is ever stored:
a slot is computed from a sequence's number, and the number from a slot.  Every
slot takes the same number of bytes, so a reader seeks straight to any position
and resumes there.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import fix_partitions, open_path

ROUNDS = 4
HEADER = struct.Struct("<H")
SLOTS_AT_ONCE = 2_000
# Shards next to each other that one task writes.
SHARDS_TOGETHER = 4


def scramble(half: np.ndarray, key: int, turn: int) -> np.ndarray:
    """A keyed 64-bit hash of one half (the finalizer of SplitMix64)."""
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int, backwards: bool = False) -> np.ndarray:
    """Map 0..size-1 one-to-one onto itself with a Feistel network.

    The network permutes the next power of four; numbers that leave the range
    walk on along their cycle until they are back in it, which takes fewer than
    four steps on average.  ``backwards`` gives the inverse.
    """
    bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(bits)) - 1)
    x = numbers.astype(np.uint64)
    walking = np.ones(len(x), dtype=bool)
    while walking.any():
        left, right = x[walking] >> bits, x[walking] & mask
        for turn in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
            if backwards:
                left, right = right ^ (scramble(left, key, turn) & mask), left
            else:
                left, right = right, left ^ (scramble(right, key, turn) & mask)
        x[walking] = (left << bits) | right
        walking = x >= np.uint64(size)
    return x.astype(np.int64)


def assign_slots(sequences: DataFrame, key: int = 0) -> DataFrame:
    """Add ``slot``, a place of its own for every row.

    ``sequences`` is a stored table or made from one row by row.  It is computed
    twice, once to count the rows of each partition and once to number them, so
    no copy of it is kept.  ``key`` and the order of the rows fix the slots.
    Repeated rows get a slot each; an empty table gives an empty result.
    """
    fix_partitions(sequences.sparkSession)
    counted = sequences.groupBy(F.spark_partition_id().alias("part")).count().toPandas()
    rows = np.zeros(counted["part"].max() + 1 if len(counted) else 0, dtype=np.int64)
    rows[counted["part"]] = counted["count"]
    starts, size = np.cumsum(rows) - rows, int(rows.sum())

    @F.pandas_udf("long")
    def slot(places: pd.Series) -> pd.Series:
        # Spark's increasing ids hold the partition above 33 bits that count its rows.
        part, row = np.divmod(places.to_numpy(), 1 << 33)
        if (part >= len(rows)).any() or (row >= rows[part]).any():
            raise ValueError("the sequences' partitions changed after their rows were counted")
        return pd.Series(permute(starts[part] + row, size, key))

    return sequences.withColumn("_place", F.monotonically_increasing_id()).withColumn("slot", slot("_place")).drop("_place")


def write_shards(slotted: DataFrame, folder: str, most: int, per_shard: int = 8_192) -> DataFrame:
    """Write ``ids`` (16-bit token ids, ``length`` up to ``most``) to shards in slot order.

    Shard ``s`` holds slots ``s * per_shard`` on.  Each slot takes
    ``2 + 2 * most`` bytes: the length, the ids, zeros.  A shard's content
    depends on the rows only and it appears under its name once complete, so a
    repeated task does no harm.  Returns the columns without ``ids``, plus
    ``shard`` and ``byte_offset``.
    """
    stride = slot_size(most)
    kept = [c for c in slotted.columns if c != "ids"]
    # Slots are evenly filled, so fixed ranges of them are equally large tasks.
    parts = int(slotted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        slotted.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("long"))
        .repartitionById(parts, (F.floor(F.col("shard") / SHARDS_TOGETHER) % parts).cast("int"))
        .sortWithinPartitions("slot")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, SLOTS_AT_ONCE):
                batch = whole.slice(at, SLOTS_AT_ONCE)
                offsets = []
                for number, slot, ids in zip(*(batch[c].to_pylist() for c in ("shard", "slot", "ids"))):
                    if number != shard:
                        close(out)
                        shard, out = number, ShardFile(f"{folder}/shard-{number:08d}.bin")
                    offsets.append(slot % per_shard * stride)
                    out.stream.write(slot_bytes(ids, stride))
                columns = [*(batch[c] for c in kept), batch["shard"], pa.array(offsets, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "shard", "byte_offset"])
        close(out)

    schema = dealt.select(*kept, "shard").withColumn("byte_offset", F.lit(0).cast("long")).schema
    return dealt.mapInArrow(write, schema)


def slot_size(most: int) -> int:
    return HEADER.size + 2 * most


def slot_bytes(ids: bytes, stride: int) -> bytes:
    return (HEADER.pack(len(ids) // 2) + ids).ljust(stride, b"\0")


class ShardFile:
    """A shard under a name of its own until it is complete."""

    def __init__(self, name: str):
        self.files, self.path = open_path(name)
        self.files.create_dir(self.path.rpartition("/")[0])
        self.partial = f"{self.path}.{TaskContext.get().taskAttemptId()}"
        self.stream = self.files.open_output_stream(self.partial, buffer_size=1 << 20)


def close(shard: ShardFile | None) -> None:
    if shard:
        shard.stream.close()
        shard.files.move(shard.partial, shard.path)


def read_slots(folder: str, start: int, count: int, most: int, per_shard: int = 8_192) -> Iterator[np.ndarray]:
    """The token ids of ``count`` slots from ``start`` on, as a training run reads or resumes them."""
    stride = slot_size(most)
    while count > 0:
        shard, within = divmod(start, per_shard)
        taken = min(count, per_shard - within)
        files, path = open_path(f"{folder}/shard-{shard:08d}.bin")
        with files.open_input_file(path) as file:
            file.seek(within * stride)
            for _ in range(taken):
                record = file.read(stride)
                yield np.frombuffer(record, "<u2", HEADER.unpack_from(record)[0], HEADER.size)
        start, count = start + taken, count - taken
