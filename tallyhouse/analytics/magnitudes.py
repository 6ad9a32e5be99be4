"""Measures grouped by attribute and sorted in descending order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import format_percentage, whole_average
from tallyhouse.functions.labels import band_by_upper_bound
from tallyhouse.model.star import REVENUE, UNITS, Star

# Cost band labels keyed by inclusive upper bound.
COST_BANDS = {99: "BELOW 100", 500: "100 - 500", 1000: "500 - 1000"}
TOP_COST_BAND = "Above 1000"


def customers_by(star: Star, attribute: str) -> DataFrame:
    """Count customers by a customer attribute, including those with no orders."""
    return _count_by(star.customers.select(attribute), attribute, "total_customers")


def products_by(star: Star, attribute: str) -> DataFrame:
    """Count current products by a product attribute, including those with no sales."""
    return _count_by(star.products.select(attribute), attribute, "total_products")


def average_cost_by(star: Star, attribute: str) -> DataFrame:
    """Compute the mean cost of current products by a product attribute, truncated to an integer."""
    costs = star.products.select(attribute, "cost")
    averages = costs.groupBy(attribute).agg(whole_average("cost").alias("average_cost"))
    return averages.orderBy(F.desc("average_cost"), attribute)


def product_cost_bands(star: Star) -> DataFrame:
    """Count current products in each cost band."""
    band = band_by_upper_bound(F.col("cost"), COST_BANDS, TOP_COST_BAND).alias(
        "cost_range"
    )
    return _count_by(
        star.products.select("cost").select(band), "cost_range", "total_products"
    )


def revenue_by(star: Star, *attributes: str) -> DataFrame:
    """Sum revenue for each combination of customer or product attributes that has sales."""
    totals = star.totals(*attributes, total_revenue=REVENUE)
    return totals.orderBy(F.desc("total_revenue"), *attributes)


def revenue_by_customer(star: Star) -> DataFrame:
    """Sum revenue per customer with orders. Names are joined after aggregation, not per line."""
    totals = star.totals("customer_key", total_revenue=REVENUE)
    customer_names = star.customers.select("customer_key", "first_name", "last_name")
    return (
        totals.join(customer_names, "customer_key", "left")
        .select(*customer_names.columns, "total_revenue")
        .orderBy(F.desc("total_revenue"), "customer_key")
    )


def items_sold_by(star: Star, attribute: str) -> DataFrame:
    """Sum units sold, net of returns, by a customer or product attribute."""
    totals = star.totals(attribute, total_sold_items=UNITS)
    return totals.orderBy(F.desc("total_sold_items"), attribute)


def category_share(star: Star) -> DataFrame:
    """Compute each category's share of total sales, sorted by ascending sales.

    The unpartitioned window processes only one row per category.
    """
    share = format_percentage(F.col("total_sales"), F.col("overall_sales"))
    return (
        star.totals("category", total_sales=REVENUE)
        .withColumn("overall_sales", F.sum("total_sales").over(Window.partitionBy()))
        .withColumn("percentage_of_total", share)
        .orderBy("total_sales", "category")
    )


def _count_by(df: DataFrame, attribute: str, alias: str) -> DataFrame:
    return (
        df.groupBy(attribute)
        .agg(F.count("*").alias(alias))
        .orderBy(F.desc(alias), attribute)
    )
