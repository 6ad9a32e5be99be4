"""Customer and product behaviour: segments, cohorts, identity resolution, margins and baskets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, identity, products
from tallyhouse.plans.inputs import REPORTING_DATE, open_bronze, open_silver, open_star
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, SALES


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each buyer as VIP, Regular or NEW by spend and length of order history."""
    return customers.customer_segments(open_star(spark, folder))


def customer_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each segment."""
    return customers.customer_segment_counts(open_star(spark, folder))


def segment_migration(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return segment transitions for each of the five years that ended before ``as_of``."""
    return customers.segment_migration(
        open_star(spark, folder), as_of.year - 5, as_of.year - 1
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the returning customers per month for each monthly first-purchase cohort."""
    return customers.cohort_retention(open_star(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all buyers by revenue and compute their cumulative revenue share."""
    return customers.customer_revenue_concentration(open_star(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the CRM ids that resolve to the same customer through shared customer numbers."""
    return identity.customer_identity_groups(open_bronze(spark, folder)[CUSTOMERS])


def margin_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly margin per category code, using the cost in effect on each order date."""
    silver = open_silver(spark, folder)
    return products.margin_at_order_date(silver[SALES], silver[PRODUCTS])


def frequent_product_sets(
    spark: SparkSession, folder: str, min_orders: int = 10
) -> DataFrame:
    """Find all sets of products bought together in at least ``min_orders`` orders."""
    return products.frequent_product_sets(open_bronze(spark, folder)[SALES], min_orders)
