"""Exploratory star schema queries: columns, dimension members, date ranges and key metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import exploration
from tallyhouse.plans.inputs import REPORTING_DATE, open_star


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, type and null count of every column in the star schema."""
    return exploration.column_profile(open_star(spark, folder))


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer countries."""
    return exploration.distinct_countries(open_star(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct categories of current products."""
    return exploration.distinct_categories(open_star(spark, folder))


def distinct_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct category and subcategory pairs of current products."""
    return exploration.distinct_subcategories(open_star(spark, folder))


def dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return countries, categories and subcategories in one list, e.g. for a filter menu."""
    return exploration.dimension_members(open_star(spark, folder))


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product hierarchy: category, subcategory and product name."""
    return exploration.product_hierarchy(open_star(spark, folder))


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last order dates and the time span between them."""
    return exploration.order_date_range(open_star(spark, folder))


def customer_age_range(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the birthdate and age of the oldest and youngest customers."""
    return exploration.customer_age_range(open_star(spark, folder, as_of), as_of)


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total sales amount."""
    return exploration.measures(open_star(spark, folder), ["total_sales"])


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of units sold, net of returns."""
    return exploration.measures(open_star(spark, folder), ["total_quantity"])


def average_selling_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order line amount, truncated rather than rounded."""
    return exploration.measures(open_star(spark, folder), ["average_selling_price"])


def order_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows with a non-null order number."""
    return exploration.measures(open_star(spark, folder), ["order_lines"])


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders."""
    return exploration.measures(open_star(spark, folder), ["total_orders"])


def product_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows in the product dimension."""
    return exploration.measures(open_star(spark, folder), ["total_products"])


def product_name_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct names among current products."""
    return exploration.measures(open_star(spark, folder), ["product_names"])


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows in the customer dimension."""
    return exploration.measures(open_star(spark, folder), ["total_customers"])


def ordering_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers who have placed an order."""
    return exploration.measures(open_star(spark, folder), ["ordering_customers"])


def order_and_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count order lines, distinct orders, products and distinct product names."""
    measure_names = ["order_lines", "total_orders", "total_products", "product_names"]
    return exploration.measures(open_star(spark, folder), measure_names)


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The seven headline measures of the business."""
    return exploration.key_metrics(open_star(spark, folder))
