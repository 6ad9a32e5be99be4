"""Validate each order line against all quality rules so that failing lines can be quarantined."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.text import normalise_key
from tallyhouse.model.silver import clean_sales
from tallyhouse.operators.joins import balanced_join
from tallyhouse.quality import silver_checks
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import StagedTable, stage
from tallyhouse.sources.layer import Layer

STATUSES = ACCEPTED, QUARANTINED = ("accepted", "quarantined")


def validate_sales(bronze_sales: DataFrame, silver: Layer) -> DataFrame:
    """Return one cleaned row per bronze order line, with its validation ``status``.

    ``reasons`` lists the names of the failed rules. The lines are cleaned here because one rule
    needs the raw due date, and silver lines have no key to join back to bronze.
    """
    current_products = silver[schemas.PRODUCTS].filter(F.isnull("prd_end_dt"))
    customer_keys, product_keys = run_concurrently(
        bronze_sales.sparkSession,
        partial(
            _known,
            silver[schemas.CUSTOMERS],
            F.col("cst_id"),
            "sls_cust_id",
            "has_customer",
        ),
        partial(
            _known, current_products, normalise_key("prd_key"), "product", "has_product"
        ),
    )
    flagged_df = bronze_sales.withColumn(
        "bad_due_date", silver_checks.has_bad_raw_due_date()
    )
    cleaned_df = clean_sales(flagged_df).withColumn(
        "product", normalise_key("sls_prd_key")
    )
    joined_df = balanced_join(cleaned_df, customer_keys, on="sls_cust_id")
    joined_df = balanced_join(
        joined_df, product_keys, on="product", key_source=cleaned_df
    )
    rules = {
        "raw_due_date": F.col("bad_due_date"),
        "sales_date_order": silver_checks.has_dates_out_of_order(),
        "sales_arithmetic": silver_checks.has_bad_arithmetic(),
        "sale_without_customer": F.isnull("has_customer"),
        "sale_without_product": F.isnull("has_product"),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )
    return joined_df.withColumn("broken", failed_rules).select(
        *schemas.CLEANED[schemas.SALES].names,
        F.when(F.col("broken") == "", ACCEPTED).otherwise(QUARANTINED).alias("status"),
        F.nullif("broken", F.lit("")).alias("reasons"),
    )


def _known(table: DataFrame, key: Column, name: str, flag: str) -> StagedTable:
    return stage(table.select(key.alias(name)).distinct().withColumn(flag, F.lit(True)))
