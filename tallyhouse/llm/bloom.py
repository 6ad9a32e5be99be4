"""A Bloom filter cascade: exact set membership for every key of a known universe.

The first level stores the members. The second stores the first level's false positives, the third
stores the members that pass the second, and so on until a level has no false positives. See
Larisch et al., "CRLite" (IEEE S&P 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.workers import prepare_workers
from tallyhouse.runtime.scratch import stage

FALSE_POSITIVE_RATE = 1 / 16
# The first level takes 1.44 * log2(universe / members) bits per member, under 12 bytes for any
# universe whose size fits in 64 bits. All later levels together take under 1 byte.
MAX_BYTES_PER_MEMBER = 16


@dataclass(frozen=True)
class HashScheme:
    """Hash parameters for one level: each key maps to ``probes`` bits in ``words`` 64-bit words."""

    seed: int
    words: int
    probes: int

    @classmethod
    def sized(cls, seed: int, key_count: int, error_rate: float) -> HashScheme:
        probes = math.ceil(-math.log2(error_rate))
        return cls(
            seed, max(1, math.ceil(key_count * probes / math.log(2) / 64)), probes
        )

    def places(self, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask of each probe, with one row per key."""
        digests = b"".join(xxh3_128_digest(key.encode(), self.seed) for key in keys)
        start, stride = (
            np.frombuffer(digests, ">u8").reshape(-1, 2, 1).transpose(1, 0, 2)
        )
        bits = (start + (stride | 1) * np.arange(self.probes, dtype=np.uint64)) % (
            self.words * 64
        )
        return (bits // 64).astype(np.int64), (np.uint64(1) << bits % 64).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    hashing: HashScheme
    bits: np.ndarray

    @classmethod
    def build(cls, keys: DataFrame, hashing: HashScheme) -> BloomFilter:
        """Hash the keys and merge their bits on the executors, collecting only the final words."""

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, masks = hashing.places(batch["key"].to_pylist())
                yield pa.record_batch({"word": words.ravel(), "mask": masks.ravel()})

        probes = keys.select("key").mapInArrow(hash_batches, "word bigint, mask bigint")
        merged = probes.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
        bits = np.zeros(hashing.words, np.int64)
        bits[merged["word"].to_numpy()] = merged["mask"].to_numpy()
        return cls(hashing, bits)

    def admits(self, keys: Sequence[str]) -> np.ndarray:
        words, masks = self.hashing.places(keys)
        return (self.bits[words] & masks).all(axis=1)

    def admitted_rows(self, keys: DataFrame) -> DataFrame:
        broadcast_filter = keys.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("boolean")
        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(broadcast_filter.value.admits(batch.to_pylist()))

        return keys.filter(might_contain("key"))


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership test that is exact only for the members and universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomFilterCascade:
        """Build from two tables with a non-null ``key``; the universe is scanned once, unshuffled.

        The universe may contain duplicate keys, and ``universe_size`` need only be an upper bound.
        The first level is sized to yield about as many false positives as there are members, so
        the cascade grows linearly with the members and only logarithmically with the universe.
        """
        prepare_workers(members.sparkSession)
        member_count = members.count()
        if not member_count:
            return cls(())
        error_rate = min(FALSE_POSITIVE_RATE, member_count / max(universe_size, 1))
        levels = [
            BloomFilter.build(members, HashScheme.sized(0, member_count, error_rate))
        ]
        candidates = (
            levels[0]
            .admitted_rows(universe)
            .select("key", F.lit(False).alias("is_member"))
        )
        remaining_keys = (
            candidates.union(members.select("key", F.lit(True)))
            .groupBy("key")
            .agg(F.bool_or("is_member").alias("is_member"))
        )
        while True:
            is_false_positive = F.col("is_member") == (len(levels) % 2 == 0)
            staged = stage(remaining_keys, mistakes=F.count_if(is_false_positive))
            if not staged.metrics["mistakes"]:
                return cls(tuple(levels))
            hashing = HashScheme.sized(
                len(levels), staged.metrics["mistakes"], FALSE_POSITIVE_RATE
            )
            levels.append(
                BloomFilter.build(staged.rows.filter(is_false_positive), hashing)
            )
            remaining_keys = levels[-1].admitted_rows(staged.rows)

    @property
    def size_in_bytes(self) -> int:
        return sum(level.bits.nbytes for level in self.levels)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask; members pass an odd number of levels before any rejection."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.admits(keys[active_indices])]
            is_member[active_indices] ^= True
        return is_member

    def members_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter a column of key arrays down to the members, without a join."""
        broadcast_cascade = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<string>")
        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            is_member = broadcast_cascade.value.contains(
                flat_keys.to_numpy(zero_copy_only=False)
            )
            parent_indices = pc.list_parent_indices(arrays).to_numpy()[is_member]
            offsets = np.searchsorted(
                parent_indices, np.arange(len(arrays) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_member))

        return filter_members(keys)
