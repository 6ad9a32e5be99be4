"""Named queries that return the silver and gold tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import dimensions, reports
from tallyhouse.plans.inputs import REPORTING_DATE, open_silver, open_star
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per CRM customer, with names trimmed and codes mapped to labels."""
    return open_silver(spark, folder)[CUSTOMERS]


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return all product versions with split keys, decoded lines and rebuilt validity periods."""
    return open_silver(spark, folder)[PRODUCTS]


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amounts and prices."""
    return open_silver(spark, folder)[SALES]


def silver_erp_cust_az12(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return cleaned ERP demographics, ready to join to CRM customers."""
    return open_silver(spark, folder, as_of)[DEMOGRAPHICS]


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned ERP locations, ready to join to CRM customers."""
    return open_silver(spark, folder)[LOCATIONS]


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ERP category lookup table, unchanged from the source."""
    return open_silver(spark, folder)[CATEGORIES]


def resolve_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each customer's gender from the CRM, falling back to the ERP when it is missing."""
    return dimensions.resolve_gender(open_silver(spark, folder))


def assign_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping between customer surrogate keys and CRM IDs for use by other systems."""
    return open_star(spark, folder).customers.select("customer_key", "customer_id")


def dim_customers(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the customer dimension: CRM customers with ERP birthdate and country, keyed from 1."""
    return open_star(spark, folder, as_of).customers.select()


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension: current versions with their category, keyed from 1."""
    return open_star(spark, folder).products.select()


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table: all cleaned order lines with product and customer keys."""
    return open_star(spark, folder).sales()


def report_customers(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return orders, spend, age group, segment and recency for each customer with a purchase."""
    return reports.report_customers(open_star(spark, folder, as_of), as_of)


def report_products(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers, orders, revenue, tier and recency for each sold product and price."""
    return reports.report_products(open_star(spark, folder, as_of), as_of)
