"""Deterministic shuffling and sharding, where each row's position is computed without a lookup table.

Rows are numbered in key order. A Feistel network permutes the integers below the next power of four, and is reapplied
until the result is a valid row number (cycle walking); see Black and Rogaway, "Ciphers with arbitrary finite domains"
(2002). The shuffled positions are assigned to shards round-robin.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, call_function, col, lit, struct, xxhash64

from casesift.operators.ranking import with_rank
from casesift.tasks import ship_module_to_executors

NETWORK_DEPTH = 8


@dataclass(frozen=True)
class SeededPermutation:
    """A seeded permutation of the integers from 0 to `size` - 1."""

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions. With `n` shards, position `p` is slot `p // n` of shard `p % n`."""
        return self._walk(row_numbers, self._keys())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers, so that a reader can resume in the middle of a shard."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * NETWORK_DEPTH), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"expected numbers from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (_mix64(right + round_key) & mask)
            # Undo the last swap so that the same network with reversed round keys is the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` columns. Shard sizes differ by at most one row, and slots are contiguous from 0.

    The result depends on the data and the seed, not on row order or partitioning. Null keys are numbered first,
    and ties on the key are broken by a content hash; each duplicate row gets its own slot. Existing `shard` and
    `slot` columns are overwritten and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permutation = SeededPermutation(df.count(), seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    keyed_df = df.select(col(key).alias("key"), struct("*").alias("row"))
    hashed_df = keyed_df.withColumn("content", xxhash64(col("row").cast("string")))
    ranked_df = with_rank(hashed_df, ["key", "content"], "n")
    position = arrow_udf(permute, "long")(col("n") - 1)
    shard = (position % num_shards).cast("int")
    slot = call_function("div", position, lit(num_shards))
    return ranked_df.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard with files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, in which every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


ship_module_to_executors(__name__)
