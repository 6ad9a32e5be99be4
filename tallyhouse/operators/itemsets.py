"""Exact, level-wise frequent itemset mining.

Two frequent itemsets that differ in their last item form a candidate, which is counted only in the
baskets that contain both (Zaki, "Scalable Algorithms for Association Mining", TKDE 2000). Every
step is a distributed aggregate or join, so the item catalogue need not fit on one machine.

Large baskets are split into blocks and each block pair is processed separately, so no task collects
or explodes a whole basket. The largest are held out of candidate generation: if their number is
below the minimum support, every frequent itemset still occurs in another basket. The low bits of an
item's code mark the held-out baskets that contain it, and the bits shared by all items in an
itemset are added to its support count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import repeat_rows, union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.skew import WEIGHT_COL, hot_keys
from tallyhouse.runtime import settings
from tallyhouse.runtime.scratch import StagedTable, stage

HELD_OUT_BITS = 10
ITEMS_PER_BLOCK = 500


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` baskets.

    Returns the sorted ``items`` and their exact support count, ``baskets``. Rows with a null are
    ignored and duplicates count once. ``block_size`` only affects how the work is partitioned.
    """
    basket_items_df = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    large_baskets_df = hot_keys([basket_items_df], "basket", block_size).rows.orderBy(
        F.desc(WEIGHT_COL)
    )
    held_out = [
        row.basket for row in large_baskets_df.take(min(min_support - 1, HELD_OUT_BITS))
    ]
    codes = _encode_items(basket_items_df, held_out, min_support)
    remaining_df = basket_items_df.filter(~F.col("basket").isin(held_out))
    occurrences_df = balanced_join(remaining_df, codes, on="item", how="inner").select(
        "basket", F.col("code").alias("item_1")
    )

    item_cols, level_dfs = ["item_1"], []
    while True:
        item_cols = [*item_cols, f"item_{len(item_cols) + 1}"]
        candidates_df = generate_candidate_itemsets(
            occurrences_df, item_cols, block_size
        )
        frequent = _filter_by_support(candidates_df, item_cols, min_support)
        level_dfs.append(
            frequent.rows.select(F.array(*item_cols).alias("codes"), "baskets")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.row_count <= len(item_cols):
            return _decode_items(union_all(level_dfs), codes)
        # Support counts already identify the hot keys, so the candidates need not be sampled.
        hot_itemsets_df = frequent.rows.filter(
            F.col("baskets") >= settings.get_hot_key_threshold(df.sparkSession)
        )
        occurrences_df = balanced_join(
            candidates_df,
            frequent.select("set_hash", *item_cols),
            on="set_hash",
            also_on=item_cols,
            how="inner",
            key_source=repeat_rows(
                hot_itemsets_df.select("set_hash", "baskets"), "baskets"
            ),
        )


def generate_candidate_itemsets(
    occurrences_df: DataFrame, item_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Build ``item_cols`` candidates per ``basket`` by pairing itemsets that share a prefix."""
    *prefix_cols, suffix_col, new_item_col = item_cols
    group_cols = ["basket", *prefix_cols]
    blocks = _build_suffix_blocks(
        occurrences_df.select(*group_cols, suffix_col),
        group_cols,
        suffix_col,
        block_size,
    )
    candidates_df = blocks.rows.select(
        "*", F.posexplode("endings").alias("position", suffix_col)
    ).select(
        *group_cols,
        suffix_col,
        F.expr("explode(slice(endings, position + 2, size(endings)))").alias(
            new_item_col
        ),
    )
    if blocks.metrics["has_several"]:
        candidates_df = candidates_df.union(
            _generate_cross_block_pairs(blocks.rows, group_cols)
        )
    return candidates_df.select(
        "basket", F.xxhash64(*item_cols).alias("set_hash"), *item_cols
    )


def _encode_items(
    basket_items_df: DataFrame, held_out: Sequence, min_support: int
) -> StagedTable:
    """Encode each item with enough rows to be frequent as an id plus a held-out basket bitmask."""
    bits = [
        F.when(F.col("basket") == basket, 1 << bit)
        for bit, basket in enumerate(held_out)
    ]
    code = F.shiftleft(F.monotonically_increasing_id(), HELD_OUT_BITS) + F.col(
        "held_by"
    )
    return stage(
        basket_items_df.groupBy("item")
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(F.coalesce(*bits, F.lit(0))).alias("held_by"),
        )
        .filter(F.col("rows") >= min_support)
        .select("item", code.alias("code"))
    )


def _build_suffix_blocks(
    occurrences_df: DataFrame,
    group_cols: Sequence[str],
    suffix_col: str,
    block_size: int,
) -> StagedTable:
    """Hash each group's distinct suffixes into ``endings`` blocks of about ``block_size`` items."""
    staged = stage(occurrences_df)
    hashed_df = staged.rows.withColumn("family", F.xxhash64(*group_cols))
    large_groups = hot_keys([hashed_df], "family", block_size).select(
        "family", WEIGHT_COL
    )
    blocks = stage(
        balanced_join(hashed_df, large_groups, on="family")
        .withColumn(
            "blocks", F.coalesce(F.ceil(F.col(WEIGHT_COL) / block_size), F.lit(1))
        )
        .groupBy(
            *group_cols,
            "blocks",
            F.pmod(F.xxhash64(suffix_col), "blocks").alias("block"),
        )
        .agg(F.sort_array(F.collect_set(suffix_col)).alias("endings"))
        .filter("size(endings) > 1 OR blocks > 1"),
        has_several=F.bool_or(F.col("blocks") > 1),
    )
    staged.release()
    return blocks


def _generate_cross_block_pairs(
    blocks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pair suffixes from different blocks of a group, using one join key per block pair."""
    lower_df = blocks_df.filter("block < blocks - 1").selectExpr(
        *group_cols,
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "endings",
    )
    upper_df = blocks_df.filter("block > 0").selectExpr(
        *group_cols,
        "explode(sequence(0, block - 1)) AS low",
        "block AS high",
        "endings AS others",
    )
    join_keys = [*group_cols, "low", "high"]
    # An explicit partition count stops Spark from coalescing partitions because the input is small.
    num_partitions = settings.get_shuffle_partitions(blocks_df.sparkSession)
    return (
        lower_df.repartition(num_partitions, *join_keys)
        .join(upper_df.repartition(num_partitions, *join_keys), join_keys)
        .withColumn("one", F.explode("endings"))
        .withColumn("other", F.explode("others"))
        .select(*group_cols, F.least("one", "other"), F.greatest("one", "other"))
    )


def _filter_by_support(
    candidates_df: DataFrame, item_cols: Sequence[str], min_support: int
) -> StagedTable:
    shared_bits = " & ".join([*item_cols, str(2**HELD_OUT_BITS - 1)])
    return stage(
        candidates_df.groupBy(*item_cols)
        .agg(F.expr(f"count(*) + bit_count({shared_bits})").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
        .withColumn("set_hash", F.xxhash64(*item_cols))
    )


def _decode_items(itemsets_df: DataFrame, codes: StagedTable) -> DataFrame:
    exploded_df = itemsets_df.withColumn("code", F.explode("codes"))
    return (
        balanced_join(exploded_df, codes, on="code", how="inner")
        .groupBy("codes", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "baskets")
    )
