"""Top-n and bottom-n rankings. Ties are broken by ascending name or key for determinism."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.magnitudes import revenue_by
from tallyhouse.model.star import REVENUE, Star
from tallyhouse.operators.ranking import rank_top_n
from tallyhouse.runtime.scratch import stage


def top_by_revenue(star: Star, attribute: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` values of a customer or product attribute by revenue."""
    return revenue_by(star, attribute).limit(n)


def bottom_by_revenue(star: Star, attribute: str, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` attribute values by revenue, excluding those with no sales."""
    totals = star.totals(attribute, total_revenue=REVENUE)
    return totals.orderBy("total_revenue", attribute).limit(n)


def ranked_products(star: Star, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue, with their ranks."""
    totals = star.totals("product_name", total_revenue=REVENUE)
    return rank_top_n(
        totals, [F.desc("total_revenue"), "product_name"], n, "rank_products"
    )


def top_products_by_country(star: Star, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue for each country and year."""
    group_cols = ("country", "order_year")
    totals = star.dated().totals(*group_cols, "product_name", total_revenue=REVENUE)
    ranked = rank_top_n(
        totals,
        [F.desc("total_revenue"), "product_name"],
        n,
        "rank_products",
        group_cols,
    )
    return ranked.select(*group_cols, "rank_products", "product_name", "total_revenue")


def ranked_customers(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue. Unmatched sales are ranked as one customer."""
    totals = star.totals("customer_key", total_revenue=REVENUE)
    ranked = rank_top_n(
        totals, [F.desc("total_revenue"), "customer_key"], n, "rank_customers"
    )
    return _join_names(ranked, star, "first_name").orderBy("rank_customers")


def least_active_customers(star: Star, n: int = 3) -> DataFrame:
    """Return the ``n`` customers with the fewest orders, excluding those with no sales."""
    orders_by_customer = star.sales("customer_key", "order_number").groupBy(
        "customer_key"
    )
    order_counts = orders_by_customer.agg(
        F.count_distinct("order_number").alias("total_orders")
    )
    sort_cols = ("total_orders", "customer_key")
    bottom_n = order_counts.orderBy(*sort_cols).limit(n)
    return _join_names(bottom_n, star, "first_name", "last_name").orderBy(*sort_cols)


def _join_names(top_n: DataFrame, star: Star, *name_cols: str) -> DataFrame:
    """Add customer names to a top-n result, using broadcasts to avoid shuffling the dimension."""
    staged = stage(top_n).rows
    keys = F.broadcast(staged.select("customer_key"))
    names = star.customers.select("customer_key", *name_cols).join(
        keys, "customer_key", "left_semi"
    )
    return staged.join(F.broadcast(names), "customer_key", "left").select(
        "customer_key", *name_cols, *staged.columns[1:]
    )
