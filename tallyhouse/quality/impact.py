"""Measure how much data cleansing changes. A spike between deliveries suggests a source problem."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.model import cleansing, silver
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.layer import Layer


def measure_cleansing_impact(bronze: Layer, as_of: date) -> DataFrame:
    """Count the total rows and the filled, nulled and changed values for each cleansed column.

    All bronze rows are counted, including superseded customer records. Each table is read once.
    """
    cleansing_specs = {
        schemas.CUSTOMERS: (
            silver.tidy_customer_fields,
            (*cleansing.CUSTOMER_NAME_COLUMNS, "cst_marital_status", "cst_gndr"),
        ),
        schemas.PRODUCTS: (silver.tidy_product_fields, ("prd_cost", "prd_line")),
        schemas.SALES: (
            silver.clean_sales,
            (*cleansing.SALES_DATE_COLUMNS, "sls_sales", "sls_price"),
        ),
        schemas.DEMOGRAPHICS: (
            partial(silver.clean_demographics, as_of=as_of),
            ("cid", "bdate", "gen"),
        ),
        schemas.LOCATIONS: (silver.clean_locations, ("cid", "cntry")),
    }
    return union_all(
        _count_changes(bronze[table], clean, columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, (clean, columns) in cleansing_specs.items()
    )


def _count_changes(
    df: DataFrame, clean: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    comparison_df = clean(
        df.withColumns({f"raw_{name}": F.col(name) for name in columns})
    )
    column_stats = []
    for name in columns:
        before, after = F.col(f"raw_{name}"), F.col(name)
        # Integer-to-date conversion only changes the type, so it does not count as a value change.
        is_altered = (
            F.lit(False) if name in cleansing.SALES_DATE_COLUMNS else before != after
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
                F.count_if(before.isNotNull() & after.isNull()).alias("blanked"),
                F.count_if(is_altered).alias("altered"),
            )
        )
    return comparison_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
