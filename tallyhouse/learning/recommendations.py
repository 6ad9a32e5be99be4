"""Recommend current products that each customer has not purchased yet.

The model mixes global popularity with subcategory affinity: customers mostly buy popular products
and occasionally buy best sellers from a subcategory they prefer. Affinity is the number of products
purchased from a subcategory beyond what chance explains. Both are learned from all purchases.

Under this model, a customer's top recommendations come from the top of a few *candidate pools*
sorted by popularity: all products, and each preferred subcategory. Scanning each pool just deep
enough to skip the customer's purchases gives the exact top N without a customer-product cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_key
from tallyhouse.model.star import Star
from tallyhouse.operators.frames import repeat_rows, union_all
from tallyhouse.operators.joins import balanced_join, prune_lookup
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.ranking import rank_top_n
from tallyhouse.operators.skew import repartition_by_keys, estimate_task_count
from tallyhouse.runtime.scratch import StagedTable, stage

ALL_PRODUCTS = "all"
SUBCATEGORY_POOL_KEY = "to_json(array(subcategory))"
# Weight of the global popularity prior against a customer's affinities, in number of purchases.
POPULARITY_WEIGHT = 20.0
# Pools are scanned in blocks of this many positions to reduce skew from high-volume customers.
SECTION_PLACES = 256


def product_recommendations(star: Star, n: int = 5) -> DataFrame:
    """Return the top ``n`` products per customer; customers with no purchases get best sellers.

    ``score`` is the predicted probability that this is the customer's next new product.
    """
    purchases = stage(
        star.sales("customer_key", "product_key", "subcategory")
        .dropna(subset=["customer_key", "product_key"])
        .distinct()
    )
    candidates = _score_candidates(star, purchases, n)
    scores = candidates.groupBy("customer_key", "product_key").agg(
        F.max("score").alias("score")
    )
    top_n = rank_top_n(
        scores, [F.desc("score"), "product_key"], n, "rank", per=["customer_key"]
    )
    return top_n.select("customer_key", "rank", "product_key", "score")


def _score_candidates(star: Star, purchases: StagedTable, n: int) -> DataFrame:
    """Score the top unpurchased products in each customer's pools, partitioned by customer."""
    pools = _build_candidate_pools(star, purchases.rows)
    pool_stats = _compute_pool_stats(pools)
    customer_pools = _select_customer_pools(star, purchases, pool_stats).selectExpr(
        "customer_key",
        "front",
        "chance / shelf_popularity AS rate",
        f"least(bought + {n}, length) AS depth",
    )
    blocks = _split_pools_into_blocks(customer_pools)
    purchased = _purchased_positions(purchases, pools, pool_stats, blocks)
    candidates = stage(_unpurchased_positions(blocks, purchased, n))
    return balanced_join(
        repartition_by_keys(
            candidates.rows, ["customer_key"], estimate_task_count(candidates)
        ),
        prune_lookup(
            pools.select("place", "product_key", "popularity"), candidates.rows, "place"
        ),
        on="place",
        key_source=candidates.rows,
        sized_by=candidates,
    ).selectExpr("customer_key", "product_key", "rate * popularity AS score")


def _split_pools_into_blocks(customer_pools: DataFrame) -> StagedTable:
    """Return the blocks to scan, numbered from 0 per pool, with their first and last positions."""
    with_block_counts = customer_pools.withColumn(
        "sections", F.ceil(F.col("depth") / SECTION_PLACES)
    )
    return stage(
        repeat_rows(with_block_counts, "sections").selectExpr(
            "customer_key",
            "rate",
            "copy - 1 AS section",
            f"front + (copy - 1) * {SECTION_PLACES} AS first_place",
            f"front + least(copy * {SECTION_PLACES}, depth) - 1 AS last_place",
        )
    )


def _purchased_positions(
    purchases: StagedTable,
    pools: StagedTable,
    pool_stats: StagedTable,
    blocks: StagedTable,
) -> StagedTable:
    """Return the pool positions of each customer's purchases, up to their deepest scanned block."""
    block_index = F.expr(f"(place - front) div {SECTION_PLACES}").alias("section")
    with_offsets = balanced_join(
        pools.rows, pool_stats.select("shelf", "front"), on="shelf"
    )
    positions = stage(with_offsets.select("product_key", block_index, "place"))
    pairs = purchases.rows.drop("subcategory")
    purchased = balanced_join(
        pairs, positions, on="product_key", how="inner", sized_by=purchases
    )
    # Few customers need more than the first block.
    later_blocks = blocks.rows.filter("section > 0")
    max_blocks = stage(
        later_blocks.groupBy("customer_key").agg(F.max("section").alias("deepest"))
    )
    return stage(
        balanced_join(
            purchased,
            max_blocks,
            on="customer_key",
            key_source=pairs,
            sized_by=purchases,
        )
        .filter("section <= coalesce(deepest, 0)")
        .select("customer_key", "section", "place")
    )


def _unpurchased_positions(
    blocks: StagedTable, purchased: StagedTable, n: int
) -> DataFrame:
    """Return the first ``n`` positions per block whose products the customer has not purchased."""
    join_keys = ["customer_key", "section"]
    num_tasks = estimate_task_count(
        max(blocks, purchased, key=lambda table: table.row_count)
    )
    grouped = repartition_by_keys(purchased.rows, join_keys, num_tasks).groupBy(
        *join_keys
    )
    purchased_by_block = grouped.agg(F.collect_list("place").alias("taken"))
    unpurchased = F.array_except(
        F.sequence("first_place", "last_place"), F.coalesce("taken", F.array())
    )
    return (
        repartition_by_keys(blocks.rows, join_keys, num_tasks)
        .join(purchased_by_block, join_keys, "left")
        .select(
            "customer_key", "rate", F.explode(F.slice(unpurchased, 1, n)).alias("place")
        )
    )


def _build_candidate_pools(star: Star, purchases: DataFrame) -> StagedTable:
    """Assign each product a position (``place``) in two pools; a pool's positions are consecutive.

    Products are deduplicated by product number. Popularity is the buyer count with add-one
    smoothing, so that unsold products can also be recommended.
    """
    products = star.products.select("product_key", "product_number", "subcategory")
    orderable = products.withColumn("number", normalise_key("product_number")).dropna(
        subset="number"
    )
    catalogue = rank_top_n(orderable, ["product_key"], 1, "rank", per=["number"])
    buyer_counts = purchases.groupBy("product_key").count()
    pool_entries = catalogue.join(buyer_counts, "product_key", "left").selectExpr(
        "product_key",
        "coalesce(count, 0) + 1 AS popularity",
        f"explode(array('{ALL_PRODUCTS}', {SUBCATEGORY_POOL_KEY})) AS shelf",
    )
    return add_row_numbers(
        pool_entries, ["shelf", F.desc("popularity"), "product_key"], "place"
    )


def _compute_pool_stats(pools: StagedTable) -> StagedTable:
    """Compute the first position, size and share of total popularity per pool (subcategory)."""
    pool_stats = pools.rows.groupBy("shelf").agg(
        F.min("place").alias("front"),
        F.count("*").alias("length"),
        F.sum("popularity").alias("shelf_popularity"),
    )
    share = F.col("shelf_popularity") / F.max("shelf_popularity").over(
        Window.partitionBy()
    )
    return stage(pool_stats.withColumn("shelf_share", share))


def _select_customer_pools(
    star: Star, purchases: StagedTable, pool_stats: StagedTable
) -> DataFrame:
    """Select the pools to scan for each customer, with the number of products purchased from each.

    ``chance`` is the probability that the next purchase comes from the pool, through either
    popularity or affinity (``taste``).
    """
    num_tasks = estimate_task_count(purchases)
    group_keys = ["customer_key", "subcategory"]
    by_subcategory = (
        repartition_by_keys(purchases.rows, group_keys, num_tasks)
        .groupBy(*group_keys)
        .count()
    )
    counts = union_all(
        [
            by_subcategory.selectExpr(
                "customer_key", f"{SUBCATEGORY_POOL_KEY} AS shelf", "count"
            ),
            star.customers.select("customer_key").withColumn(
                "shelf", F.lit(ALL_PRODUCTS)
            ),
        ]
    )
    customer_window = Window.partitionBy("customer_key")
    total_purchases = F.zeroifnull(F.sum("count").over(customer_window))
    baseline_count = total_purchases * F.col("shelf_share") + 1
    weight = POPULARITY_WEIGHT * F.col("shelf_share") + F.col("taste")
    return (
        balanced_join(
            repartition_by_keys(counts, ["customer_key"], num_tasks),
            pool_stats,
            on="shelf",
            how="inner",
        )
        .withColumn("bought", F.coalesce("count", total_purchases))
        .withColumn("taste", F.greatest(F.col("count") - baseline_count, F.lit(0.0)))
        .withColumn(
            "chance",
            weight / (POPULARITY_WEIGHT + F.sum("taste").over(customer_window)),
        )
        .filter((F.col("shelf") == ALL_PRODUCTS) | (F.col("taste") > 0))
    )
