"""Register warehouse tables in the Spark catalog so that analysts can query them with SQL."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.runtime.filesystem import Location

LAYERS = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}
INVENTORY_SCHEMA = schemas.build_schema(
    layer=schemas.TEXT,
    table_name=schemas.TEXT,
    kind=schemas.TEXT,
    column_count=schemas.INT,
    row_count=schemas.BIGINT,
)


class Catalog:
    """Manages the ``bronze``, ``silver`` and ``gold`` SQL schemas, with an optional name prefix."""

    def __init__(self, root: Location, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A schema prefix has only letters, digits and '_', not {prefix!r}."
            )
        self.spark = root.spark
        self._root = root
        self._prefix = prefix

    def schema(self, layer: str) -> str:
        return f"{self._prefix}{layer}"

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a table or view by its catalog name."""
        return self.spark.table(f"{self.schema(layer)}.{name}")

    def expose(self, layer: str, locations: Mapping[str, Location]) -> None:
        """Register the given Parquet locations as external tables in the layer's schema.

        All tables being replaced are dropped before any is recreated, so a concurrent query fails
        rather than joining a new fact table to a stale dimension.
        """
        database = self.schema(layer)
        escaped_path = (
            (self._root / layer).path.replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {database} LOCATION '{escaped_path}'"
        )
        for name in locations:
            self._withdraw(f"{database}.{name}")
        for name, location in locations.items():
            schema = LAYERS[layer][name]
            self.spark.catalog.createTable(
                f"{database}.{name}", location.path, "parquet", schema
            )

    def inventory(self) -> DataFrame:
        """List every table and view in the three schemas with its column and row counts."""
        relations = [
            (layer, relation)
            for layer in LAYERS
            if self.spark.catalog.databaseExists(self.schema(layer))
            for relation in self.spark.catalog.listTables(self.schema(layer))
            if not relation.isTemporary
        ]
        stats = [
            self._size(
                layer,
                relation.name,
                "view" if relation.tableType == "VIEW" else "table",
            )
            for layer, relation in relations
        ]
        return (
            union_all(stats)
            if stats
            else create_literal_df(self.spark, [], INVENTORY_SCHEMA)
        )

    def _size(self, layer: str, name: str, table_type: str) -> DataFrame:
        df = self.table(layer, name)
        metadata_cols = map(F.lit, (layer, name, table_type, len(df.columns)))
        return df.agg(*metadata_cols, F.count("*")).toDF(*INVENTORY_SCHEMA.names)

    def _withdraw(self, table: str) -> None:
        """Drop an external table from the catalog, leaving its data files in place."""
        if not self.spark.catalog.tableExists(table):
            return
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise RuntimeError(
                f"{table} belongs to something else; choose another schema prefix."
            )
        self.spark.sql(f"DROP TABLE {table}")
