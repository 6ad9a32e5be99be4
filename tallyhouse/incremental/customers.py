"""Incremental upserts into the silver customer table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.labels import case_when
from tallyhouse.model.cleansing import deduplicate_customers
from tallyhouse.model.silver import tidy_customer_fields
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.tables import KeyedTable

CUSTOMER_SCHEMA = schemas.CLEANED[schemas.CUSTOMERS]
# The raw source record is also stored, because deduplication breaks ties on raw values.
STORED_CUSTOMER_SCHEMA = schemas.build_schema(
    CUSTOMER_SCHEMA,
    dwh_source=schemas.BRONZE[schemas.CUSTOMERS],
    dwh_first_delivery=schemas.INT,
    dwh_last_delivery=schemas.INT,
)


class CustomerTable:
    """Silver customer table. Merging batches in any order gives the same result as a full load."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            Location(spark, folder), STORED_CUSTOMER_SCHEMA, ["cst_id"]
        )

    def merge(self, batch_df: DataFrame, delivery: int) -> None:
        """Upsert the raw records of batch ``delivery``, deduplicating against stored rows by ID."""
        batch_id = F.lit(delivery)
        incoming_df = deduplicate_customers(
            batch_df.select(*CUSTOMER_SCHEMA.names)
        ).withColumns({"dwh_first_delivery": batch_id, "dwh_last_delivery": batch_id})
        existing_df = (
            self.table.read()
            .join(batch_df.select("cst_id").distinct(), "cst_id", "left_semi")
            .select("dwh_source.*", "dwh_first_delivery", "dwh_last_delivery")
        )
        customer_window = Window.partitionBy("cst_id")
        combined_df = incoming_df.unionByName(existing_df).withColumns(
            {
                "dwh_first_delivery": F.min("dwh_first_delivery").over(customer_window),
                "dwh_last_delivery": F.max("dwh_last_delivery").over(customer_window),
            }
        )
        deduplicated_df = deduplicate_customers(combined_df)
        upserts_df = deduplicated_df.withColumn(
            "dwh_source", F.struct(*CUSTOMER_SCHEMA.names)
        )
        self.table.patch(tidy_customer_fields(upserts_df))

    def read(self) -> DataFrame:
        return self.table.read().select(*CUSTOMER_SCHEMA.names)

    def changes(self, delivery: int) -> DataFrame:
        """Label each customer as inserted, updated or kept by the latest batch, ``delivery``."""
        action = case_when(
            [
                (F.col("dwh_first_delivery") == delivery, "inserted"),
                (F.col("dwh_last_delivery") == delivery, "updated"),
            ],
            "kept",
        )
        return self.table.read().select(*CUSTOMER_SCHEMA.names, action.alias("action"))
