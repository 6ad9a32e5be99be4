"""Table size estimation and hot key detection.

Size estimates and samples only affect partitioning, never query results.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.runtime import settings
from tallyhouse.runtime.filesystem import Location, count_input_files
from tallyhouse.runtime.scratch import StagedTable, stage

IS_HOT_COL = "_hot"
JOIN_SIDE_COL = "_side"
WEIGHT_COL = "_weight"
SAMPLED_ROWS_PER_HOT_KEY = 100
TYPICAL_COMPRESSION_RATIO = 8
MAX_SMALL_FILES = 64


def is_broadcastable(table: DataFrame | StagedTable) -> bool:
    """Check if a table fits the broadcast threshold, by measured size if staged, else file size."""
    if isinstance(table, StagedTable):
        return table.size_in_bytes < settings.get_broadcast_threshold(
            table.rows.sparkSession
        )
    spark = table.sparkSession
    has_few_files = 0 < count_input_files(table) <= MAX_SMALL_FILES
    if not (has_few_files and settings.is_auto_broadcast_enabled(spark)):
        return False
    bytes_on_disk = sum(
        Location.from_uri(spark, uri).size() for uri in table.inputFiles()
    )
    return bytes_on_disk * TYPICAL_COMPRESSION_RATIO < settings.get_broadcast_threshold(
        spark
    )


def hot_keys(
    dfs: Sequence[DataFrame], key: str, threshold: int | None = None
) -> StagedTable:
    """Find non-null ``key`` values with an estimated ``threshold`` rows or more in any of ``dfs``.

    ``JOIN_SIDE_COL`` is the index of the input where the key is most frequent, and ``WEIGHT_COL``
    is its estimated row count there. The ``weight`` metric is the sum of those estimates, and
    ``last_side`` is the highest of those indexes.
    """
    threshold = threshold or settings.get_hot_key_threshold(dfs[0].sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_df = union_all(
        df.select(key)
        .sample(fraction, seed=0)
        .dropna()
        .withColumn(JOIN_SIDE_COL, F.lit(position))
        for position, df in enumerate(dfs)
    )
    hot_keys_df = (
        sample_df.groupBy(key, JOIN_SIDE_COL)
        .agg((F.count("*") / fraction).alias(WEIGHT_COL))
        .filter(F.col(WEIGHT_COL) >= threshold)
        .groupBy(key)
        .agg(
            F.max_by(JOIN_SIDE_COL, WEIGHT_COL).alias(JOIN_SIDE_COL),
            F.max(WEIGHT_COL).alias(WEIGHT_COL),
        )
    )
    return stage(hot_keys_df, weight=F.sum(WEIGHT_COL), last_side=F.max(JOIN_SIDE_COL))


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Check if any value of ``key``, including null, has too many rows for one task."""
    hashed_df = df.select(F.xxhash64(key).alias(key))
    return not is_broadcastable(df) and hot_keys([hashed_df], key).row_count > 0


def flag_hot_keys(df: DataFrame, key: str, key_source: DataFrame) -> DataFrame:
    """Add ``IS_HOT_COL``, a per-key flag for whether ``key`` may be hot in ``key_source``."""
    hot_key_table = (
        None
        if is_broadcastable(key_source)
        else hot_keys([key_source], key).select(key)
    )
    if hot_key_table is None or not hot_key_table.row_count:
        return df.withColumn(IS_HOT_COL, F.lit(False))
    if not is_broadcastable(hot_key_table):
        return df.withColumn(IS_HOT_COL, F.lit(True))
    flags_df = F.broadcast(hot_key_table.rows.withColumn(IS_HOT_COL, F.lit(True)))
    return df.join(flags_df, key, "left").withColumn(
        IS_HOT_COL, F.isnotnull(IS_HOT_COL)
    )


def estimate_task_count(table: DataFrame | StagedTable) -> int | None:
    """Estimate the tasks needed to fit a table in memory, or return None if one is enough."""
    if isinstance(table, StagedTable):
        spark = table.rows.sparkSession
        row_count = table.row_count
    else:
        spark = table.sparkSession
        row_count = 0 if is_broadcastable(table) else table.count()
    num_tasks = ceil(row_count / settings.get_rows_per_task(spark))
    return (
        max(num_tasks, settings.get_shuffle_partitions(spark))
        if num_tasks > 1
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys``, so that grouping or joining on them needs no further shuffle."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def compute_salt(num_salts: Column | int, *columns: str) -> Column:
    """Hash ``columns`` and the input partition id to a salt in ``[0, num_salts)``.

    Including the partition id lets identical rows get different salts. The salt does not depend
    on row order, so it is deterministic across task retries.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *columns), F.lit(num_salts))
