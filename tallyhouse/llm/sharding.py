"""Shuffle a corpus into shards with equal row counts using a two-pass external shuffle.

The first pass assigns records to buckets by a seeded hash. The second loads and permutes one
bucket at a time. Concatenating the buckets gives a uniformly random permutation of the corpus,
and each shard is a contiguous range of that permutation.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.numbering import add_running_total
from tallyhouse.runtime.scratch import StagedTable, stage

ID_BYTES = 8
# A bucket that exceeds twice the mean by this many rows is skewed by duplicate ids, not by chance.
ROW_SKEW_ALLOWANCE = 50


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("bigint") + ID_BYTES


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based index in that shard.

    Shard sizes differ by at most one row. All rows and columns are preserved, except that existing
    ``shard`` and ``slot`` columns are replaced. Each task holds one bucket of about
    ``bucket_bytes`` in memory at a time.

    The order is determined by the rows, ``seed`` and ``bucket_bytes``, regardless of input
    partitioning. The exception is when a duplicate or null id is frequent enough to skew its
    bucket: rows are then bucketed by a generated, partition-dependent row id and staged.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    prepare_workers(documents.sparkSession)
    row_count, total_bytes = documents.agg(F.count("*"), F.sum(record_size())).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    hashable_columns = [
        F.col("record")[name] for name, dtype in documents.dtypes if "map<" not in dtype
    ]

    def hash_to_bucket(key: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets))

    records = documents.select(F.struct("*").alias("record"))
    bucketed = records.withColumn("bucket", hash_to_bucket(F.col("record.doc_id")))
    bucket_counts = _count_bucket_rows(bucketed)
    if (
        bucket_counts.metrics["fullest"] or 0
    ) > 2 * row_count / num_buckets + ROW_SKEW_ALLOWANCE:
        bucketed = stage(
            bucketed.withColumn(
                "bucket", hash_to_bucket(F.monotonically_increasing_id())
            )
        ).rows
        bucket_counts = _count_bucket_rows(bucketed)

    shuffled = _permute_buckets(
        bucketed.withColumn("content", F.xxhash64(*hashable_columns)),
        bucket_counts,
        seed,
    )
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in ("shard", "slot")
    ]
    shard_expr = f"position * {num_shards} DIV {max(row_count, 1)}"
    shard_start_expr = (
        f"(({shard_expr}) * {row_count} + {num_shards - 1}) DIV {num_shards}"
    )
    return shuffled.select(
        *(F.col("record")[name].alias(name) for name in passthrough_columns),
        F.expr(shard_expr).cast("int").alias("shard"),
        F.expr(f"position - {shard_start_expr}").alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, with files sorted by slot; read it back."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    return written.to(
        StructType([StructField(f.name, f.dataType) for f in sharded.schema])
    )


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _count_bucket_rows(bucketed: DataFrame) -> StagedTable:
    return stage(bucketed.groupBy("bucket").count(), fullest=F.max("count"))


def _permute_buckets(
    bucketed: DataFrame, bucket_counts: StagedTable, seed: int
) -> DataFrame:
    """Return each ``record`` with its global ``position`` in the shuffled corpus.

    Each bucket is sorted by content hash first, so task retries produce the same permutation
    regardless of input row order.
    """

    def permute(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed % 2**64, bucket_offset["bucket"][0].as_py()])
        order = np.argsort(bucket["content"].to_numpy())[fisher_yates(len(bucket), rng)]
        positions = bucket_offset["first"][0].as_py() + np.arange(len(bucket))
        return pa.table({"record": bucket["record"].take(order), "position": positions})

    offsets = add_running_total(bucket_counts.rows, ["bucket"], "count").select(
        "bucket", (F.col("running_total") - F.col("count")).alias("first")
    )
    schema = StructType(
        [bucketed.schema["record"], StructField("position", LongType())]
    )
    return (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(permute, schema)
    )
