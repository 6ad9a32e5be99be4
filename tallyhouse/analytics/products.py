"""Product analytics: margins at historical cost and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_key
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.ranking import rank_top_n
from tallyhouse.operators.versions import as_of_join


def margin_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute yearly margin per category code, using product costs as of each order date.

    Takes the cleaned tables because the star schema has only current costs. Lines are aggregated
    by product and day before the join, which limits skew from best-selling products.
    """
    daily_sales = (
        sales.dropna(subset=["sls_order_dt", "sls_sales", "sls_quantity"])
        .groupBy(
            normalise_key("sls_prd_key").alias("product"),
            F.col("sls_order_dt").alias("day"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum("sls_sales").alias("sales"),
            F.sum(F.abs(F.col("sls_quantity").cast("bigint"))).alias("units"),
        )
    )
    return (
        as_of_join(daily_sales, _cost_changes(products), "product", "day")
        .groupBy(F.year("day").alias("order_year"), "cat_id")
        .agg(
            F.sum("lines").alias("order_lines"),
            F.sum("sales").alias("total_sales"),
            F.sum(F.col("units") * F.col("prd_cost")).alias("total_cost"),
        )
        .withColumn("margin", F.col("total_sales") - F.col("total_cost"))
    )


def frequent_product_sets(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Find product itemsets present in at least ``min_orders`` orders, for bundles and offers."""
    lines = sales.select("sls_ord_num", normalise_key("sls_prd_key").alias("product"))
    return find_frequent_itemsets(lines, "sls_ord_num", "product", min_orders).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("total_orders"),
    )


def _cost_changes(products: DataFrame) -> DataFrame:
    """Return one product version per product number and effective date.

    Cleaned versions are contiguous, so the latest start date alone identifies the valid version.
    If a product starts under two categories on the same date, the higher-cost version is kept.
    """
    valid_versions = products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    ).select(
        normalise_key("prd_key").alias("product"),
        F.col("prd_start_dt").alias("day"),
        "cat_id",
        "prd_cost",
    )
    deduplicated = rank_top_n(
        valid_versions,
        [F.desc("prd_cost"), "cat_id"],
        1,
        "rank",
        per=["product", "day"],
    )
    return deduplicated.drop("rank")
