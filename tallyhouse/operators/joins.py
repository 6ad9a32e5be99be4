"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import (
    JOIN_SIDE_COL,
    WEIGHT_COL,
    repartition_by_keys,
    hot_keys,
    is_broadcastable,
    compute_salt,
    estimate_task_count,
)
from tallyhouse.runtime import settings
from tallyhouse.runtime.scratch import StagedTable, stage

SALTED_HASH_COL = "_slot"
SALT_COUNT_COL = "_salts"
NULL_KEY_SALT_COUNT = 2**30
# Limit on the number of salt buckets per task, across all hot keys.
SALTS_PER_TASK = 32
# Bitmaps are broadcast as one 64-bit word per row. At MAX_KEYS_PER_WORD, they reject 60% of non-matches.
BITMAP_ROW_BYTES = 24
MAX_KEYS_PER_WORD = 32

Lookup = DataFrame | StagedTable


def balanced_join(
    rows: DataFrame,
    *tables: Lookup,
    on: str,
    also_on: Sequence[str] = (),
    how: str = "left",
    key_source: DataFrame | None = None,
    sized_by: Lookup | None = None,
) -> DataFrame:
    """Left or inner join ``rows`` to each of ``tables``, handling skewed join keys.

    The tables are broadcast if they all pass ``is_broadcastable``. Otherwise all sides are
    shuffled, with the hot values of ``on`` salted. ``also_on`` names additional join keys, and
    the tables should then have few rows for each value of ``on``.

    The salt is a hash of the whole row, so pass only the columns that are needed.
    ``key_source`` is sampled instead of ``rows`` when it has the same keys and is cheaper to read.
    ``sized_by`` is a table with a similar row count to ``rows``, used to size the shuffle.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"Only left and inner joins can be balanced, not {how!r}.")
    if all(is_broadcastable(table) for table in tables):
        for table in tables:
            # Only hint staged tables; Spark checks the size of the others before broadcasting them.
            lookup_df = (
                F.broadcast(table.rows) if isinstance(table, StagedTable) else table
            )
            rows = rows.join(lookup_df, [on, *also_on], how)
        return rows
    lookup_dfs = [get_lookup_df(table) for table in tables]
    dfs_to_sample = [
        rows if key_source is None else key_source,
        *([] if also_on else lookup_dfs),
    ]
    salts_df = _plan_salts(hot_keys(dfs_to_sample, on), rows, on)
    tasks = None if sized_by is None else estimate_task_count(sized_by)
    return _salted_join([rows, *lookup_dfs], salts_df, [on, *also_on], how, tasks)


def sparse_join(
    rows: DataFrame,
    table: StagedTable,
    on: str,
    also_on: Sequence[str] = (),
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run ``balanced_join`` against a table that few rows match, shuffling only possible matches.

    A table too large to broadcast may still have few enough keys to pre-filter with a bitmap of key
    hashes, sized to fit the broadcast threshold. Rejected rows bypass the join in a separate scan.
    """
    join = partial(
        balanced_join, on=on, also_on=also_on, how=how, key_source=key_source
    )
    num_words = min(
        table.row_count,
        settings.get_broadcast_threshold(rows.sparkSession) // BITMAP_ROW_BYTES,
    )
    if is_broadcastable(table) or table.row_count >= num_words * MAX_KEYS_PER_WORD:
        return join(rows, table)
    word_index = F.pmod(F.shiftright(F.xxhash64(on), 6), F.lit(num_words)).alias(
        "_word"
    )
    bitmask = F.expr(f"shiftleft(1L, int(xxhash64(`{on}`) & 63))")
    bitmap_df = table.rows.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed_df = rows.select("*", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(bitmask) != 0
    joined_df = join(probed_df.filter(may_match).drop("_word", "_bits"), table)
    if how == "inner":
        return joined_df
    return union_all([joined_df, probed_df.filter(~may_match).drop("_word", "_bits")])


def null_safe_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``balanced_join`` with null-safe equality. ``table`` must be unique on ``join_keys``."""
    key_exprs = {"_hash": F.xxhash64(*join_keys), "_values": F.struct(*join_keys)}
    lookup = prepare_lookup(table.withColumns(key_exprs).drop(*join_keys))
    keyed_df = rows.withColumns(key_exprs)
    joined_df = balanced_join(
        keyed_df, lookup, on="_hash", also_on=["_values"], how=how
    )
    return joined_df.drop(*key_exprs)


def prepare_lookup(table: DataFrame) -> Lookup:
    """Stage a table unless it is broadcastable, so that it is measured and computed only once."""
    return table if is_broadcastable(table) else stage(table)


def get_lookup_df(table: Lookup) -> DataFrame:
    return table.rows if isinstance(table, StagedTable) else table


def prune_lookup(table: Lookup, rows: DataFrame, on: str) -> Lookup:
    """Filter a large lookup to the keys in a small set of ``rows``, avoiding a full shuffle."""
    if is_broadcastable(table):
        return table
    distinct_keys = stage(rows.select(on).distinct())
    return stage(sparse_join(get_lookup_df(table), distinct_keys, on=on, how="inner"))


def _plan_salts(
    hot_key_stats: StagedTable, left_df: DataFrame, on: str
) -> DataFrame | None:
    """Return each hot key's side to salt (``JOIN_SIDE_COL``) and salt count (``SALT_COUNT_COL``).

    A key gets one salt per bucket of rows, or none if it is missing from the left side. Each listed
    key fills a bucket, so there are at most ``SALTS_PER_TASK`` per task, few enough to broadcast.
    """
    if not hot_key_stats.row_count:
        return None
    spark = left_df.sparkSession
    min_rows_per_salt = hot_key_stats.metrics["weight"] / (
        SALTS_PER_TASK * settings.get_shuffle_partitions(spark)
    )
    rows_per_salt = max(min_rows_per_salt, settings.get_hot_key_threshold(spark) / 4, 1)
    salts_df = hot_key_stats.rows.filter(F.col(WEIGHT_COL) >= rows_per_salt).select(
        on,
        JOIN_SIDE_COL,
        F.ceil(F.col(WEIGHT_COL) / rows_per_salt).cast("int").alias(SALT_COUNT_COL),
    )
    if not hot_key_stats.metrics["last_side"]:
        return salts_df
    left_keys_df = (
        left_df.join(F.broadcast(salts_df), on, "left_semi").groupBy(on).count()
    )
    salt_count = F.when(F.isnull("count"), 0).otherwise(F.col(SALT_COUNT_COL))
    return stage(
        salts_df.join(left_keys_df, on, "left").select(
            on, JOIN_SIDE_COL, salt_count.alias(SALT_COUNT_COL)
        )
    ).rows


def _salted_join(
    dfs: Sequence[DataFrame],
    salts_df: DataFrame | None,
    join_keys: Sequence[str],
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join the first DataFrame to the others, salting the hot values of the first join key.

    A hot key's rows are distributed across its salts on one side and replicated for every salt on
    the other sides. Null keys never match, so they are salted but not replicated.
    """
    on = join_keys[0]

    def apply_salt(df: DataFrame, position: int) -> DataFrame:
        df = _with_salted_hash(df, on, salts_df, position)
        return (
            repartition_by_keys(df, [SALTED_HASH_COL, *join_keys], tasks)
            if tasks
            else df
        )

    joined_df = apply_salt(dfs[0], 0)
    for position, df in enumerate(dfs[1:], start=1):
        right_df = apply_salt(df.dropna(subset=on), position).drop(JOIN_SIDE_COL)
        joined_df = joined_df.join(
            right_df.withColumn("_matched", F.lit(True)),
            [SALTED_HASH_COL, *join_keys],
            how,
        )
        if salts_df is not None:
            # A key salted on this side is known to have matches, so drop its unmatched replicas.
            joined_df = joined_df.filter(
                f"_matched OR NOT {JOIN_SIDE_COL} <=> {position}"
            )
        joined_df = joined_df.drop("_matched")
    return joined_df.drop(SALTED_HASH_COL, JOIN_SIDE_COL)


def _with_salted_hash(
    rows: DataFrame, on: str, salts_df: DataFrame | None, position: int
) -> DataFrame:
    """Add a salted hash of the join key. Sorting on it first also avoids most string comparisons."""
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = F.when(
        F.isnull(on), compute_salt(NULL_KEY_SALT_COUNT, *hashable_cols)
    ).otherwise(0)
    if salts_df is not None:
        is_skewed_side = F.col(JOIN_SIDE_COL) == position
        num_replicas = F.when(~is_skewed_side, F.col(SALT_COUNT_COL)).otherwise(1)
        rows = (
            rows.join(F.broadcast(salts_df), on, "left")
            .filter(f"NOT {SALT_COUNT_COL} <=> 0")
            .withColumn(
                SALTED_HASH_COL, F.explode(F.sequence(F.lit(0), num_replicas - 1))
            )
        )
        salt = F.when(
            is_skewed_side, compute_salt(F.col(SALT_COUNT_COL), *hashable_cols)
        ).otherwise(salt + F.col(SALTED_HASH_COL))
    return rows.withColumn(SALTED_HASH_COL, F.hash(on).cast("bigint") + salt).drop(
        SALT_COUNT_COL
    )
