"""Warehouse storage layout, relative to the root directory.

::

    bronze/<feed>/version=N/outcome=loaded      typed, uncleaned source rows
    bronze/<feed>/version=N/outcome=rejected    lines quarantined by that load
    silver/<feed>/version=N                     cleaned rows
    quality/version=N/<table>                   findings and value domains
    gate/version=N/status=<status>              accepted and quarantined order lines
    gold/version=N/<relation>                   star schema and reports, committed atomically
    gold/version=N/reports/version=M/<report>   reports refreshed for another as-of date
    audit/<layer>/version=N                     audit records for the layer's Nth load
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.model.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.deliveries import SPLIT_START_COL, renumber_lines_within_files
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.tables import VersionedTable, Versions, read_rows
from tallyhouse.sources.validation import LOADED, OUTCOME_COL, REJECTED
from tallyhouse.warehouse.catalog import LAYERS, Catalog

AUDITED_JOBS = ("bronze", "silver", "quality", "gate", "gold", "reports")
REPORTS = ("report_customers", "report_products")
# Marks a bronze load in which some rejected lines are numbered relative to a split, not the file.
SPLIT_NUMBERS = "_SPLIT_NUMBERS"


class Warehouse:
    """Provides read access to a warehouse and serves as the target of the load jobs."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = "") -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.catalog = Catalog(self.root, schema_prefix)

    def versions(self, *parts: str) -> Versions:
        return Versions(self.root / "/".join(parts))

    def holds(self, layer: str) -> bool:
        """Return whether a layer has been loaded.

        Bronze needs at least one committed table, silver all of them, and gold a committed version.
        """
        if not (self.root / layer).exists():
            return False
        if layer == "gold":
            return self.versions(layer).newest() is not None
        quantifier = any if layer == "bronze" else all
        return quantifier(
            self.versions(layer, feed).newest() for feed in schemas.BRONZE
        )

    def bronze(self) -> Layer:
        return Layer(self.spark, lambda feed: self._read("bronze", feed))

    def silver(self) -> Layer:
        return Layer(self.spark, lambda feed: self._read("silver", feed))

    def gold(self) -> dict[str, DataFrame]:
        """Read all five gold tables from the same published version."""
        return {
            name: read_rows(path, schemas.GOLD[name])
            for name, path in self.gold_folders().items()
        }

    def gold_folders(self) -> dict[str, Location]:
        """Return the table locations of the current gold version, using its latest reports."""
        gold_dir = self.versions("gold").current()
        reports_dir = Versions(gold_dir / "reports").newest() or gold_dir
        return {
            name: (reports_dir if name in REPORTS else gold_dir) / name
            for name in schemas.GOLD
        }

    def star(self) -> Star:
        gold = self.gold()
        return Star.from_tables(
            gold["dim_customers"], gold["dim_products"], gold["fact_sales"]
        )

    def quarantine(self) -> DataFrame:
        """Read the lines rejected while loading the current bronze tables."""
        loads = [
            load
            for feed in schemas.BRONZE
            for load in self.versions("bronze", feed).live()
        ]
        if not loads:
            raise FileNotFoundError(
                f"No feed has been loaded into {self.root.path} yet."
            )
        return union_all(map(_read_rejected_lines, loads))

    def quality(self, table: str) -> DataFrame:
        """Read ``findings`` or ``value_domains`` from the latest quality check run."""
        return read_rows(
            self.versions("quality").current() / table, schemas.QUALITY[table]
        )

    def gated_sales(self, status: str) -> DataFrame:
        """Read the ``accepted`` or ``quarantined`` order lines from the latest quality gate run."""
        partition_dir = get_status_folder(self.versions("gate").current(), status)
        return read_rows(partition_dir, schemas.GATED_SALES)

    def audit_table(self, job: str) -> VersionedTable:
        return VersionedTable(self.root / f"audit/{job}", schemas.AUDIT)

    def audit(self) -> DataFrame:
        """Read the audit log of all runs: one row per table, plus a summary with no table name."""
        return union_all(self.audit_table(job).read() for job in AUDITED_JOBS)

    def register(self) -> None:
        """Register all stored tables in the session catalog, for sessions without a metastore."""
        for layer in ("bronze", "silver"):
            loaded_feeds = [
                feed for feed in schemas.BRONZE if self.versions(layer, feed).live()
            ]
            self.catalog.expose(
                layer, {feed: self.folder(layer, feed) for feed in loaded_feeds}
            )
        if self.holds("gold"):
            self.catalog.expose("gold", self.gold_folders())

    def superseded(self) -> list[str]:
        """List superseded version paths, which can be deleted once no running query uses them."""
        tables = [
            (layer, feed) for layer in ("bronze", "silver") for feed in schemas.BRONZE
        ]
        stores = [
            self.versions(*parts)
            for parts in (*tables, ["quality"], ["gate"], ["gold"])
        ]
        stores += [
            Versions(current / "reports") for current in self.versions("gold").live()
        ]
        return [version.path for store in stores for version in store.superseded()]

    def folder(self, layer: str, feed: str) -> Location:
        """Return the current data location of a bronze or silver table."""
        version = self.versions(layer, feed).current()
        return get_outcome_folder(version, LOADED) if layer == "bronze" else version

    def _read(self, layer: str, feed: str) -> DataFrame:
        return read_rows(self.folder(layer, feed), LAYERS[layer][feed])


def get_outcome_folder(version: Location, outcome: str) -> Location:
    """Return the loaded or rejected partition directory of a bronze table version."""
    return version / f"{OUTCOME_COL}={outcome}"


def get_status_folder(version: Location, status: str) -> Location:
    """Return the accepted or quarantined partition directory of a sales quality gate run."""
    return version / f"status={status}"


def _read_rejected_lines(load: Location) -> DataFrame:
    """Read rejected lines, renumbering them only if any lie beyond their CSV file's first split."""
    read_schema = schemas.build_schema(
        schemas.QUARANTINE, **{SPLIT_START_COL: schemas.BIGINT}
    )
    rejected_df = read_rows(get_outcome_folder(load, REJECTED), read_schema)
    if (load / SPLIT_NUMBERS).exists():
        rejected_df = renumber_lines_within_files(
            rejected_df, read_rows(load, read_schema)
        )
    return rejected_df.select(*schemas.QUARANTINE.names)
