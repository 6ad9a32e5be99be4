"""Dry runs of the load jobs.

Each query runs the real job against a scratch warehouse and returns its output, to preview a
delivery before loading it into the production warehouse. The bronze loads and the full refresh
take a delivery folder; the others take a warehouse or typed extracts.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.inputs import (
    REPORTING_DATE,
    get_bronze_folders,
    open_bronze,
    open_silver,
    create_scratch_warehouse,
)
from tallyhouse.quality.gate import STATUSES
from tallyhouse.warehouse import jobs, summaries

LATER_REPORTING_DATE = date(2026, 7, 15)


def warehouse_refresh(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Refresh all layers from a delivery and return row counts, findings and key metrics."""
    warehouse = create_scratch_warehouse(spark)
    jobs.refresh(folder, warehouse, as_of)
    return summaries.status_report(warehouse)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six feeds of a delivery and return control totals per feed."""
    warehouse = create_scratch_warehouse(spark)
    jobs.load_bronze(folder, warehouse)
    return summaries.summarise_bronze(warehouse)


def bronze_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six feeds of a delivery and return quarantined lines with location and reason."""
    warehouse = create_scratch_warehouse(spark)
    jobs.load_bronze(folder, warehouse)
    return warehouse.quarantine()


def bronze_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM customer feed and return its typed rows."""
    return _load_feed(spark, folder, schemas.CUSTOMERS)


def bronze_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM product version feed and return its typed rows."""
    return _load_feed(spark, folder, schemas.PRODUCTS)


def bronze_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM order line feed and return its typed rows."""
    return _load_feed(spark, folder, schemas.SALES)


def bronze_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP demographics feed and return its typed rows."""
    return _load_feed(spark, folder, schemas.DEMOGRAPHICS)


def bronze_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP location feed and return its typed rows."""
    return _load_feed(spark, folder, schemas.LOCATIONS)


def bronze_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP category feed and return its typed rows."""
    return _load_feed(spark, folder, schemas.CATEGORIES)


def load_silver(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load the six silver tables with ``as_of`` as the load timestamp and return control totals."""
    warehouse = create_scratch_warehouse(spark)
    bronze = open_bronze(spark, folder)
    jobs.load_silver(warehouse, as_of, datetime.combine(as_of, time.min), bronze)
    return summaries.summarise_silver(warehouse, bronze)


def load_audit(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load the six silver tables and return the audit log without its timing columns."""
    warehouse = create_scratch_warehouse(spark)
    jobs.load_silver(warehouse, as_of, bronze=open_bronze(spark, folder))
    return warehouse.audit().drop("started_at", "seconds")


def quality_checks_silver(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run all eleven checks, write the failing rows and return the findings per check."""
    bronze = open_bronze(spark, folder)
    silver = open_silver(spark, folder, as_of)
    return jobs.check_silver(create_scratch_warehouse(spark), as_of, bronze, silver)


def sales_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and quarantined lines separately and return both with status and reasons."""
    warehouse = create_scratch_warehouse(spark)
    jobs.gate_sales(warehouse, open_bronze(spark, folder), open_silver(spark, folder))
    columns = schemas.CLEANED[schemas.SALES].names
    return union_all(
        warehouse.gated_sales(status).select(
            *columns, F.lit(status).alias("status"), "reasons"
        )
        for status in STATUSES
    )


def publish_gold(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the star schema and both reports, then read control totals through the catalog."""
    warehouse = create_scratch_warehouse(spark)
    jobs.publish_gold(warehouse, as_of, open_silver(spark, folder, as_of))
    return summaries.summarise_gold(warehouse)


def report_refresh(
    spark: SparkSession, folder: str, as_of: date = LATER_REPORTING_DATE
) -> DataFrame:
    """Publish gold, refresh both reports for ``as_of`` and return their age and recency values."""
    warehouse = create_scratch_warehouse(spark)
    jobs.publish_gold(warehouse, REPORTING_DATE, open_silver(spark, folder))
    jobs.refresh_reports(warehouse, as_of)
    return summaries.read_report_ages(warehouse)


def scan_gold(
    spark: SparkSession, folder: str, relation: str = "fact_sales"
) -> DataFrame:
    """Publish the gold layer and read all rows of ``relation`` through the catalog."""
    warehouse = create_scratch_warehouse(spark)
    jobs.publish_gold(warehouse, REPORTING_DATE, open_silver(spark, folder))
    return warehouse.catalog.table("gold", relation)


def table_inventory(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build silver and gold from bronze and list every relation with its size."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.catalog.expose("bronze", get_bronze_folders(spark, folder))
    jobs.load_silver(warehouse, as_of, bronze=open_bronze(spark, folder))
    jobs.publish_gold(warehouse, as_of)
    return warehouse.catalog.inventory()


def _load_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    jobs.load_bronze(folder, warehouse, [feed])
    return warehouse.bronze()[feed]
