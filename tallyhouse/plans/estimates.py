"""Approximate and machine learning queries, which have no exact SQL equivalent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import approximate
from tallyhouse.learning import clusters, forecast, recommendations, repeat_purchase
from tallyhouse.model.reports import customer_activity
from tallyhouse.plans.inputs import REPORTING_DATE, open_bronze, open_silver, open_star
from tallyhouse.runtime.scratch import create_scratch_folder
from tallyhouse.schemas import SALES
from tallyhouse.sources.tables import VersionedTable


def approx_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches and estimate distinct buyers and orders by month, year and overall."""
    sketches = VersionedTable(
        create_scratch_folder(spark), approximate.MONTHLY_SKETCH_SCHEMA
    )
    sketches.replace(
        approximate.build_monthly_sketches(open_silver(spark, folder)[SALES])
    )
    return approximate.roll_up_sketches(sketches.read())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of order value for each year."""
    return approximate.order_value_quantiles(open_silver(spark, folder)[SALES])


def approx_heavy_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent customers and products in order lines, with approximate counts."""
    return approximate.find_heavy_hitters(open_bronze(spark, folder)[SALES])


def customer_clusters(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return four behavioural customer clusters alongside the rule-based segments."""
    return clusters.customer_clusters(
        customer_activity(open_star(spark, folder, as_of), as_of)
    )


def repeat_purchase_scores(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each prior buyer's repeat purchase probability and outcome for the last full year."""
    return repeat_purchase.repeat_purchase_scores(
        open_star(spark, folder, as_of), as_of.year - 1
    )


def subcategory_sales_forecast(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return forecast and actual monthly sales per subcategory for the last full year."""
    return forecast.subcategory_sales_forecast(
        open_star(spark, folder, as_of), as_of.year - 1
    )


def product_recommendations(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Recommend the top ``n`` current products that each customer has not yet bought."""
    return recommendations.product_recommendations(open_star(spark, folder), n)
