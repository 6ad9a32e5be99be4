"""Named queries for the individual data quality checks and reconciliations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.inputs import (
    REPORTING_DATE,
    open_bronze,
    open_checks,
    open_silver,
    open_star,
)
from tallyhouse.quality import impact, reconciliation
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate customer and product IDs, before and after cleansing."""
    return open_checks(spark, folder).primary_keys()


def check_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate customer IDs in silver."""
    return open_checks(spark, folder).customer_key()


def check_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate product version IDs in silver."""
    return open_checks(spark, folder).product_key()


def check_unwanted_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find untrimmed customer numbers, product names and category labels."""
    return open_checks(spark, folder).unwanted_spaces()


def check_customer_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose customer number has a leading space."""
    return open_checks(spark, folder).customer_spaces()


def check_product_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions whose name has a leading space."""
    return open_checks(spark, folder).product_spaces()


def check_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find category rows with a leading space in any label."""
    return open_checks(spark, folder).category_spaces()


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions with a negative or null cost."""
    return open_checks(spark, folder).product_cost()


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions whose end date is before their start date."""
    return open_checks(spark, folder).product_date_order()


def check_raw_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order lines with a malformed or out-of-range due date."""
    return open_checks(spark, folder).raw_due_date()


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose order date is after their ship date or due date."""
    return open_checks(spark, folder).sales_date_order()


def check_sales_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts, quantities and prices that are still inconsistent after repair."""
    return open_checks(spark, folder).sales_arithmetic()


def check_birthdate_range(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find birthdates that are still out of range after cleansing."""
    return open_checks(spark, folder, as_of).birthdate_range()


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the five standardised columns."""
    return open_checks(spark, folder).value_domains()


def domain_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct marital statuses in silver."""
    return open_checks(spark, folder).domain(CUSTOMERS)


def domain_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product lines in silver."""
    return open_checks(spark, folder).domain(PRODUCTS)


def domain_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ERP gender values in silver."""
    return open_checks(spark, folder).domain(DEMOGRAPHICS)


def domain_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct country values in silver."""
    return open_checks(spark, folder).domain(LOCATIONS)


def domain_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct maintenance flag values in silver."""
    return open_checks(spark, folder).domain(CATEGORIES)


def check_star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate business keys, orphaned sales, join fan-out and unused dimension members."""
    star = open_star(spark, folder)
    return reconciliation.count_integrity_violations(
        star, open_bronze(spark, folder)[SALES]
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly line counts and sales totals across bronze, silver and gold."""
    star = open_star(spark, folder)
    return reconciliation.reconcile_layers(open_bronze(spark, folder)[SALES], star)


def source_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer numbers that are missing or duplicated in any of the three customer feeds."""
    return reconciliation.find_customer_mismatches(open_silver(spark, folder))


def cleansing_impact(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the values that cleansing fills, nulls or changes in each column."""
    return impact.measure_cleansing_impact(open_bronze(spark, folder), as_of)
