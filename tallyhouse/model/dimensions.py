"""Build the customer and product dimension rows by joining the silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.text import normalise_key
from tallyhouse.model.cleansing import UNKNOWN
from tallyhouse.operators.joins import balanced_join, prepare_lookup
from tallyhouse.sources.layer import Layer

CUSTOMER_JOIN_KEY = "_number"

# Sort orders for assigning surrogate keys. Each set of columns uniquely identifies a row.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "birthdate", "gender")
PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def enrich_customers(silver: Layer, erp_gender_fallback: bool = False) -> DataFrame:
    """Enrich CRM customers with ERP birthdate and country, without assigning surrogate keys.

    Duplicate ERP records produce duplicate customer rows. The CRM gender is used even when
    unknown, unless ``erp_gender_fallback`` is set.
    """
    joined_df = _join_crm_to_erp(silver, schemas.DEMOGRAPHICS, schemas.LOCATIONS)
    gender = _resolved_gender() if erp_gender_fallback else F.col("cst_gndr")
    return joined_df.withColumn("gender", gender).selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cntry AS country",
        "cst_marital_status AS marital_status",
        "gender",
        "bdate AS birthdate",
        "cst_create_date AS create_date",
    )


def resolve_gender(silver: Layer) -> DataFrame:
    """Return each customer's CRM, ERP and resolved gender, with a flag for conflicting values."""
    crm_gender = F.col("cst_gndr")
    erp_gender = F.col("gen")
    both_known = (
        (crm_gender != UNKNOWN) & erp_gender.isNotNull() & (erp_gender != UNKNOWN)
    )
    return _join_crm_to_erp(silver, schemas.DEMOGRAPHICS).select(
        F.col("cst_id").alias("customer_id"),
        crm_gender.alias("crm_gender"),
        erp_gender.alias("erp_gender"),
        _resolved_gender().alias("gender"),
        (both_known & (crm_gender != erp_gender)).alias("conflict"),
    )


def enrich_current_products(silver: Layer) -> DataFrame:
    """Enrich current product versions with their category, without assigning surrogate keys.

    Duplicate keys in the category lookup produce duplicate product rows.
    """
    current_df = silver[schemas.PRODUCTS].filter(F.isnull("prd_end_dt"))
    categories = prepare_lookup(
        silver[schemas.CATEGORIES].withColumn(CUSTOMER_JOIN_KEY, normalise_key("id"))
    )
    joined_df = balanced_join(
        current_df.withColumn(CUSTOMER_JOIN_KEY, normalise_key("cat_id")),
        categories,
        on=CUSTOMER_JOIN_KEY,
    )
    return joined_df.selectExpr(
        "prd_id AS product_id",
        "prd_key AS product_number",
        "prd_nm AS product_name",
        "cat_id AS category_id",
        "cat AS category",
        "subcat AS subcategory",
        "maintenance",
        "prd_cost AS cost",
        "prd_line AS product_line",
        "prd_start_dt AS start_date",
    )


def _join_crm_to_erp(silver: Layer, *erp_feeds: str) -> DataFrame:
    """Left join the CRM customers to ERP tables on the customer number."""

    def add_join_key(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(CUSTOMER_JOIN_KEY, normalise_key(column))

    return balanced_join(
        add_join_key(silver[schemas.CUSTOMERS], "cst_key"),
        *(add_join_key(silver[feed], "cid") for feed in erp_feeds),
        on=CUSTOMER_JOIN_KEY,
        key_source=add_join_key(silver.origin[schemas.CUSTOMERS], "cst_key"),
    )


def _resolved_gender() -> Column:
    """Use the CRM as the system of record for gender, falling back to the ERP when unknown."""
    return F.coalesce(F.nullif("cst_gndr", F.lit(UNKNOWN)), "gen", F.lit(UNKNOWN))
