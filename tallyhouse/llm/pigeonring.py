"""Link 64-bit fingerprints within a small Hamming distance, using pigeonring filtering.

Split the bits into a ring of m segments. If two fingerprints differ in at most t bits, then from
some starting segment, every chain of l consecutive segments differs in at most l * t / m bits. See
Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (VLDB 2018).

With m = t + 1, a chain's first segment must match exactly, so it serves as the bucket key. The
rest of the chain prunes candidate pairs before the full Hamming check. Oversized buckets are split
recursively, with a new ring over the remaining free bits. This loses no edges and bounds the work
per fingerprint regardless of corpus or cluster size.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.workers import batch_by_size, prepare_workers
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.runtime import settings
from tallyhouse.runtime.scratch import StagedTable, stage

FINGERPRINT_BITS = 64
BUCKET_ROWS = 2048
# Buckets are searched in bundles of roughly this many rows.
BUNDLE_ROWS = 100_000


def find_spanning_edges(
    fingerprints: StagedTable, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each connected component of distinct fingerprints.

    Each bucket emits one edge per linked fingerprint rather than every matching pair, so the
    output stays linear in the cluster size.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_bucket_rows < 1:
        raise ValueError(
            "The distance must be 0 to 63 bits, and a bucket must hold a row."
        )
    prepare_workers(fingerprints.rows.sparkSession)
    # Any bucket above this limit has more than max_distance free bits, at least one per segment.
    max_bucket_rows = max(max_bucket_rows, min(2**max_distance, fingerprints.row_count))
    pending = fingerprints.rows.select(
        "fingerprint", F.lit(0).cast("bigint").alias("settled")
    )
    pending_count = fingerprints.row_count
    edge_dfs = []
    while True:
        bucketed = _assign_buckets(pending, max_distance)
        row_count = pending_count * (max_distance + 1)
        bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("crowd"))
        oversized = stage(
            bucket_sizes.where(F.col("crowd") > max_bucket_rows), members=F.sum("crowd")
        )
        if not oversized.row_count:
            return union_all(
                [*edge_dfs, _search_buckets(bucketed, row_count, max_distance)]
            )
        bucketed = balanced_join(bucketed, oversized, on="bucket")
        edge_dfs.append(
            _search_buckets(bucketed.where("crowd IS NULL"), row_count, max_distance)
        )
        deferred = bucketed.where("crowd IS NOT NULL")
        pending = stage(
            deferred.selectExpr("fingerprint", "settled | first AS settled")
        ).rows
        pending_count = oversized.metrics["members"]


@lru_cache(maxsize=65_536)
def ring(settled: int, max_distance: int) -> tuple[int, ...]:
    """Split the bits outside the ``settled`` mask into segments, returned as signed 64-bit masks."""
    all_bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    free_bits = all_bits[all_bits & settled == 0]
    return tuple(
        int(segment.sum()) for segment in np.array_split(free_bits, max_distance + 1)
    )


def within_distance(
    xors: np.ndarray, chain: tuple[int, ...], threshold: int
) -> np.ndarray:
    """Return the indices of the XORed pairs that pass the chain filter and the full Hamming check.

    Assumes the chain's first segment already matches.
    """
    candidates, prefix_mask = np.arange(len(xors)), 0
    for length, segment in enumerate(chain[1:-1], start=2):
        prefix_mask |= segment
        candidates = candidates[
            _bit_count(xors[candidates] & prefix_mask)
            <= length * threshold // len(chain)
        ]
    return candidates[_bit_count(xors[candidates]) <= threshold]


def _assign_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per starting segment, bucketed by that segment's bits and the ``settled`` bits."""

    @F.arrow_udf("array<bigint>")
    def get_segment_masks(settled: pa.Array) -> pa.Array:
        masks = settled.dictionary_encode()
        rings = [ring(mask, max_distance) for mask in masks.dictionary.to_pylist()]
        return pa.array(rings, pa.list_(pa.int64())).take(masks.indices)

    bucket_key = F.expr("xxhash64(settled, first, fingerprint & (settled | first))")
    return df.withColumn("first", F.explode(get_segment_masks("settled"))).withColumn(
        "bucket", bucket_key
    )


def _search_buckets(df: DataFrame, row_count: int, max_distance: int) -> DataFrame:
    def iter_matching_pairs(bundle: pd.DataFrame) -> Iterator[np.ndarray]:
        fingerprints = bundle["fingerprint"].to_numpy()
        for (settled, first_mask), indices in bundle.groupby(
            ["settled", "first"]
        ).indices.items():
            segments = ring(int(settled), max_distance)
            start = segments.index(first_mask)
            chain = segments[start:] + segments[:start]
            for left, right in _candidate_pairs(
                indices, fingerprints[indices] & (settled | first_mask)
            ):
                matches = within_distance(
                    fingerprints[left] ^ fingerprints[right], chain, max_distance
                )
                yield np.array([left[matches], right[matches]])

    def build_edges(bundle: pd.DataFrame) -> pd.DataFrame:
        fingerprints, nodes = np.unique(
            bundle["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for batch in batch_by_size(
            iter_matching_pairs(bundle), lambda pairs: pairs.nbytes
        ):
            roots = _union_components(roots, *nodes[np.hstack(batch)])
        is_non_root = fingerprints[roots] != fingerprints
        return pd.DataFrame(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )

    bundle_count = max(
        2 * settings.get_shuffle_partitions(df.sparkSession), row_count // BUNDLE_ROWS
    )
    bundled = df.select(
        "fingerprint",
        "settled",
        "first",
        F.pmod("bucket", F.lit(bundle_count)).alias("bundle"),
    )
    return bundled.groupBy("bundle").applyInPandas(
        build_edges, "one bigint, other bigint"
    )


def _candidate_pairs(
    nodes: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of nodes with equal keys, in batches smaller than the number of nodes."""
    order = np.argsort(keys)
    nodes, keys = nodes[order], keys[order]
    remaining_in_group = (
        np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    )
    active = np.arange(len(keys))
    for step in range(1, remaining_in_group.max() + 1):
        active = active[remaining_in_group[active] >= step]
        yield nodes[active], nodes[active + step]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union linked components and compress paths so each node points to its component's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        roots[np.maximum(roots[left], roots[right])] = np.minimum(
            roots[left], roots[right]
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
