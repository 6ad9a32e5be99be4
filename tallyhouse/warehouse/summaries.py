"""Control totals computed from the tables written by the load jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.analytics.exploration import key_metrics
from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.profiling import count_null_fields, sum_text_length
from tallyhouse.quality.silver_checks import summarise_findings
from tallyhouse.sources.layer import Layer
from tallyhouse.warehouse.store import REPORTS, Warehouse

SALES_COLUMNS = {
    "fact_sales": "sales_amount",
    "report_customers": "total_sales",
    "report_products": "total_sales",
}


def summarise_bronze(warehouse: Warehouse) -> DataFrame:
    """Return loaded and rejected row counts, null count and total text length for each feed."""
    bronze = warehouse.bronze()
    loaded_stats = [
        bronze[feed].agg(
            F.lit(feed).alias("table_name"),
            F.count("*").alias("loaded_rows"),
            count_null_fields(bronze[feed]).alias("null_values"),
            sum_text_length(bronze[feed]).alias("text_length"),
        )
        for feed in schemas.BRONZE
    ]
    rejected_df = warehouse.quarantine().selectExpr(
        "feed AS table_name", "1 AS rejected_rows"
    )
    metric_cols = ("loaded_rows", "rejected_rows", "null_values", "text_length")
    by_feed = union_all([*loaded_stats, rejected_df]).groupBy("table_name")
    return by_feed.agg(*(sum_or_zero(name).alias(name) for name in metric_cols))


def summarise_silver(warehouse: Warehouse, bronze: Layer | None = None) -> DataFrame:
    """Return row counts before and after cleansing, remaining nulls and load time per table."""
    bronze = bronze or warehouse.bronze()
    silver = warehouse.silver()
    stats = []
    for feed in schemas.SILVER:
        table_name = F.lit(feed).alias("table_name")
        stats.append(bronze[feed].agg(table_name, F.count("*").alias("rows_in")))
        stats.append(
            silver[feed].agg(
                table_name,
                F.count("*").alias("rows_out"),
                count_null_fields(silver[feed]).alias("null_values"),
                F.max(schemas.LOAD_TIME_COL).alias(schemas.LOAD_TIME_COL),
            )
        )
    df = union_all(stats)
    return df.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in df.columns[1:])
    )


def summarise_gold(warehouse: Warehouse) -> DataFrame:
    """Return row count, null count and total sales for each gold table, read via the catalog."""

    def summarise_table(name: str) -> DataFrame:
        df = warehouse.catalog.table("gold", name)
        total_sales = (
            F.sum(SALES_COLUMNS[name]) if name in SALES_COLUMNS else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("relation_name"),
            F.count("*").alias("row_count"),
            count_null_fields(df).alias("null_values"),
            total_sales.cast("bigint").alias("total_sales"),
        )

    return union_all(map(summarise_table, schemas.GOLD))


def read_report_ages(warehouse: Warehouse) -> DataFrame:
    """Read all rows of both reports via the catalog, with their date-dependent columns."""
    reports_df = union_all(
        warehouse.catalog.table("gold", name).withColumn("report_name", F.lit(name))
        for name in REPORTS
    )
    key_cols = ("report_name", "customer_key", "product_id", "price")
    age_cols = ("age", "age_group", "product_age", "last_order_date", "recency")
    return reports_df.select(*key_cols, *age_cols, "total_sales")


def status_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts, findings per check and key metrics for the whole warehouse."""
    inventory_df = warehouse.catalog.inventory()
    checks_df = summarise_findings(warehouse.quality("findings"))
    sections = [
        inventory_df.selectExpr(
            "'rows'", "concat(layer, '.', table_name)", "row_count"
        ),
        checks_df.selectExpr("'check'", "check_name", "findings"),
        key_metrics(warehouse.star()).selectExpr(
            "'metric'", "measure_name", "measure_value"
        ),
    ]
    return union_all(section.toDF("section", "name", "value") for section in sections)
