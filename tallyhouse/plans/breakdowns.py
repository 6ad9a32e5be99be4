"""Measures by customer and product attributes, and top-n and bottom-n rankings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import cube, magnitudes, rankings
from tallyhouse.plans.inputs import open_star


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by country."""
    return magnitudes.customers_by(open_star(spark, folder), "country")


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by gender."""
    return magnitudes.customers_by(open_star(spark, folder), "gender")


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products by category."""
    return magnitudes.products_by(open_star(spark, folder), "category")


def average_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average cost of the current products in each category."""
    return magnitudes.average_cost_by(open_star(spark, folder), "category")


def product_cost_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products by cost band."""
    return magnitudes.product_cost_bands(open_star(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue for each product category."""
    return magnitudes.revenue_by(open_star(spark, folder), "category")


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue for each customer with a purchase."""
    return magnitudes.revenue_by_customer(open_star(spark, folder))


def items_sold_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units sold by country."""
    return magnitudes.items_sold_by(open_star(spark, folder), "country")


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's share of total sales."""
    return magnitudes.category_share(open_star(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, units, orders and customers by year, country and category, with subtotals."""
    return cube.sales_cube(open_star(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue."""
    return rankings.top_by_revenue(open_star(spark, folder), "product_name", n)


def top_subcategories(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` subcategories by revenue."""
    return rankings.top_by_revenue(open_star(spark, folder), "subcategory", n)


def bottom_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` product names by revenue, excluding those with no sales."""
    return rankings.bottom_by_revenue(open_star(spark, folder), "product_name", n)


def ranked_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue, with their ranks."""
    return rankings.ranked_products(open_star(spark, folder), n)


def top_products_by_country(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the ``n`` best-selling product names for each country and year."""
    return rankings.top_products_by_country(open_star(spark, folder), n)


def ranked_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue, with their ranks."""
    return rankings.ranked_customers(open_star(spark, folder), n)


def least_active_customers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return the ``n`` customers with the fewest orders, excluding those with no purchases."""
    return rankings.least_active_customers(open_star(spark, folder), n)
