"""Named queries that apply one cleansing rule to its bronze table to isolate its effect."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import cleansing
from tallyhouse.plans.inputs import REPORTING_DATE, open_bronze
from tallyhouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw record for each customer ID."""
    return cleansing.deduplicate_customers(open_bronze(spark, folder)[CUSTOMERS])


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces from customer names."""
    return cleansing.trim_text(open_bronze(spark, folder)[CUSTOMERS])


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map customer marital status codes to labels."""
    return cleansing.decode_marital_status(open_bronze(spark, folder)[CUSTOMERS])


def decode_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Map CRM customer gender codes to labels."""
    return cleansing.decode_crm_gender(open_bronze(spark, folder)[CUSTOMERS])


def split_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Split the composite product key into product number and category code."""
    return cleansing.split_product_key(open_bronze(spark, folder)[PRODUCTS])


def default_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null product costs with 0."""
    return cleansing.default_cost(open_bronze(spark, folder)[PRODUCTS])


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Map product line codes to labels."""
    return cleansing.decode_product_line(open_bronze(spark, folder)[PRODUCTS])


def derive_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Set each product version's end date to the day before the next version starts."""
    return cleansing.rebuild_product_validity(open_bronze(spark, folder)[PRODUCTS])


def convert_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the integer date columns of order lines to dates."""
    return cleansing.convert_int_dates(open_bronze(spark, folder)[SALES])


def repair_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate invalid order line amounts from quantity and price."""
    return cleansing.repair_amounts(open_bronze(spark, folder)[SALES], ["sls_sales"])


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate invalid order line prices from amount and quantity."""
    return cleansing.repair_amounts(open_bronze(spark, folder)[SALES], ["sls_price"])


def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the ERP prefix from customer numbers in the demographics table."""
    return cleansing.strip_id_prefix(open_bronze(spark, folder)[DEMOGRAPHICS])


def null_future_dates(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Set birthdates after ``as_of`` to null in the demographics table."""
    return cleansing.null_future_dates(open_bronze(spark, folder)[DEMOGRAPHICS], as_of)


def decode_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise gender values in the demographics table."""
    return cleansing.decode_erp_gender(open_bronze(spark, folder)[DEMOGRAPHICS])


def strip_id_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Remove hyphens from customer numbers in the locations table."""
    return cleansing.strip_id_separators(open_bronze(spark, folder)[LOCATIONS])


def normalise_country(spark: SparkSession, folder: str) -> DataFrame:
    """Map country codes to full names in the locations table."""
    return cleansing.normalise_country(open_bronze(spark, folder)[LOCATIONS])


def stamp_load_time(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Add a load timestamp to order lines, set to the start of the ``as_of`` date."""
    loaded_at = datetime.combine(as_of, time.min)
    return cleansing.add_load_timestamp(open_bronze(spark, folder)[SALES], loaded_at)
