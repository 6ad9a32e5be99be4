"""Dry runs of the streaming jobs. Each processes a full extract and writes to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.plans.inputs import open_star
from tallyhouse.runtime.scratch import create_scratch_folder
from tallyhouse.sources.deliveries import LINE_TABLE
from tallyhouse.sources.layer import get_extract_path
from tallyhouse.streaming.base import Arrivals
from tallyhouse.streaming.customers import CustomerSegments, LatestCustomers
from tallyhouse.streaming.sales import DailyCategorySales, SalesFact, SalesIngest


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, clean and append incoming sales lines and return a summary per file."""
    job = SalesIngest(spark, create_scratch_folder(spark).path)
    job.catch_up(
        Arrivals(spark, get_extract_path(folder, LINE_TABLE), schemas.FEED_LINES)
    )
    return job.file_summary()


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Look up surrogate keys for incoming order lines and return the stored fact table."""
    job = SalesFact(spark, create_scratch_folder(spark).path, open_star(spark, folder))
    return job.catch_up(_open_stream_source(spark, folder, schemas.SALES))


def stream_daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate sales by day and category and return the stored summary."""
    job = DailyCategorySales(
        spark, create_scratch_folder(spark).path, open_star(spark, folder)
    )
    return job.catch_up(_open_stream_source(spark, folder, schemas.SALES))


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest record for each customer and return the stored silver table."""
    job = LatestCustomers(spark, create_scratch_folder(spark).path)
    return job.catch_up(_open_stream_source(spark, folder, schemas.CUSTOMERS))


def stream_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each buyer's spend, lifespan and segment and return the stored table."""
    job = CustomerSegments(spark, create_scratch_folder(spark).path)
    return job.catch_up(_open_stream_source(spark, folder, schemas.SALES))


def _open_stream_source(spark: SparkSession, folder: str, feed: str) -> Arrivals:
    return Arrivals(spark, get_extract_path(folder, feed), schemas.BRONZE[feed])
