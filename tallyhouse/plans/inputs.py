"""Open the input layers for named queries from a warehouse or extract folder."""

import uuid
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.model.silver import clean_layer
from tallyhouse.model.star import Star
from tallyhouse.quality.silver_checks import SilverChecks
from tallyhouse.runtime.filesystem import Location
from tallyhouse.runtime.scratch import create_scratch_folder
from tallyhouse.schemas import BRONZE, LOAD_TIME_COL
from tallyhouse.sources.layer import Layer, get_extract_path, read_extracts
from tallyhouse.warehouse.store import Warehouse

# Default reporting date for the named queries. It is fixed so that results are reproducible for
# the same input data.
REPORTING_DATE = date(2025, 1, 1)


def open_bronze(spark: SparkSession, folder: str) -> Layer:
    warehouse = Warehouse(spark, folder)
    return (
        warehouse.bronze()
        if warehouse.holds("bronze")
        else read_extracts(spark, folder)
    )


def get_bronze_folders(spark: SparkSession, folder: str) -> dict[str, Location]:
    """Return the location that ``open_bronze`` reads for each table."""
    warehouse = Warehouse(spark, folder)
    if warehouse.holds("bronze"):
        return {feed: warehouse.folder("bronze", feed) for feed in BRONZE}
    return {feed: Location(spark, get_extract_path(folder, feed)) for feed in BRONZE}


def open_silver(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> Layer:
    warehouse = Warehouse(spark, folder)
    if warehouse.holds("silver"):
        stored_silver = warehouse.silver()
        return Layer(spark, lambda feed: stored_silver[feed].drop(LOAD_TIME_COL))
    return clean_layer(open_bronze(spark, folder), as_of)


def open_star(spark: SparkSession, folder: str, as_of: date = REPORTING_DATE) -> Star:
    warehouse = Warehouse(spark, folder)
    if warehouse.holds("gold"):
        return warehouse.star()
    return Star.from_silver(open_silver(spark, folder, as_of))


def open_checks(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> SilverChecks:
    return SilverChecks(
        open_bronze(spark, folder), open_silver(spark, folder, as_of), as_of
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse with a unique catalog prefix to avoid name collisions.

    Its files are deleted on application exit. A persistent metastore retains the ``trial_`` names.
    """
    return Warehouse(
        spark, create_scratch_folder(spark).path, f"trial_{uuid.uuid4().hex[:12]}_"
    )
