"""Build the silver tables by applying cleansing rules to each bronze table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.model import cleansing
from tallyhouse.model.cleansing import SOURCE_CODES, CodeMappings
from tallyhouse.sources.layer import Layer


def clean_layer(
    bronze: Layer, as_of: date, codes: CodeMappings = SOURCE_CODES
) -> Layer:
    """Build the silver layer from all six bronze tables. Each is cleaned lazily on access."""
    cleaners = {
        schemas.CUSTOMERS: partial(clean_customers, codes=codes),
        schemas.PRODUCTS: partial(clean_products, codes=codes),
        schemas.SALES: clean_sales,
        schemas.DEMOGRAPHICS: partial(clean_demographics, as_of=as_of, codes=codes),
        schemas.LOCATIONS: partial(clean_locations, codes=codes),
        schemas.CATEGORIES: clean_categories,
    }
    return Layer(bronze.spark, lambda feed: cleaners[feed](bronze[feed]), origin=bronze)


def clean_customers(
    customers: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Keep the latest record for each customer, trim names and map codes to labels."""
    return tidy_customer_fields(cleansing.deduplicate_customers(customers), codes)


def tidy_customer_fields(
    customers: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Apply the row-level customer cleansing rules."""
    return (
        customers.transform(cleansing.trim_text)
        .transform(cleansing.decode_marital_status, codes)
        .transform(cleansing.decode_crm_gender, codes)
    )


def clean_products(
    products: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Rebuild validity dates, split keys and map codes to labels for all product versions."""
    return (
        products.transform(cleansing.rebuild_product_validity)
        .transform(tidy_product_fields, codes)
        .select(*schemas.CLEANED[schemas.PRODUCTS].names)
    )


def tidy_product_fields(
    products: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Apply the row-level product cleansing rules."""
    return (
        products.transform(cleansing.split_product_key)
        .transform(cleansing.default_cost)
        .transform(cleansing.decode_product_line, codes)
        .withColumn("prd_start_dt", F.to_date("prd_start_dt"))
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Parse dates and repair amounts for all order lines. Needs no shuffle; supports streaming."""
    return sales.transform(cleansing.convert_int_dates).transform(
        cleansing.repair_amounts
    )


def clean_demographics(
    demographics: DataFrame, as_of: date, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Convert customer numbers to CRM format, null out future birthdates and standardise gender."""
    return (
        demographics.transform(cleansing.strip_id_prefix)
        .transform(cleansing.null_future_dates, as_of)
        .transform(cleansing.decode_erp_gender, codes)
    )


def clean_locations(
    locations: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Convert customer numbers to CRM format and standardise country names."""
    return cleansing.normalise_country(cleansing.strip_id_separators(locations), codes)


def clean_categories(categories: DataFrame) -> DataFrame:
    """Select the category lookup columns, leaving their values unchanged."""
    return categories.select(*schemas.CLEANED[schemas.CATEGORIES].names)
