"""Warehouse load jobs. Each fully refreshes its layer, so an interrupted job is safe to rerun."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.model import reports
from tallyhouse.model.cleansing import SOURCE_CODES, CodeMappings, add_load_timestamp
from tallyhouse.model.silver import clean_layer
from tallyhouse.model.star import Star
from tallyhouse.quality.gate import STATUSES, validate_sales
from tallyhouse.quality.silver_checks import SilverChecks, summarise_findings
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.deliveries import SPLIT_START_COL, Delivery, open_delivery
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.tables import Versions, read_rows, write_rows
from tallyhouse.sources.validation import LOADED, OUTCOME_COL, REJECTED, validate_lines
from tallyhouse.warehouse.audit import LayerLoad
from tallyhouse.warehouse.store import (
    REPORTS,
    SPLIT_NUMBERS,
    Warehouse,
    get_outcome_folder,
    get_status_folder,
)

FEEDS = tuple(schemas.BRONZE)


def refresh(source: str | Delivery, warehouse: Warehouse, as_of: date) -> None:
    """Run the full pipeline, from source files to published reports.

    Rejected lines and quality findings are stored but do not stop the run; a ``LoadError`` does.
    """
    load_bronze(source, warehouse)
    load_silver(warehouse, as_of)
    check_silver(warehouse, as_of)
    publish_gold(warehouse, as_of)


def load_bronze(
    source: str | Delivery, warehouse: Warehouse, feeds: Sequence[str] = FEEDS
) -> None:
    """Reload the bronze tables from the source feeds and quarantine invalid lines.

    Each feed is read and validated once; its valid and rejected rows are committed atomically.
    """
    delivery = source if callable(source) else open_delivery(warehouse.spark, source)
    drafts = {feed: warehouse.versions("bronze", feed).begin() for feed in feeds}

    def write_feed(feed: str) -> int:
        observation = Observation()
        lines_df = validate_lines(delivery(feed), schemas.BRONZE[feed])
        in_later_split = (
            F.col(SPLIT_START_COL) > 0
            if SPLIT_START_COL in lines_df.columns
            else F.lit(False)
        )
        observed_df = lines_df.observe(
            observation,
            F.count_if(F.col(OUTCOME_COL) == LOADED).alias("rows"),
            F.bool_or((F.col(OUTCOME_COL) == REJECTED) & in_later_split).alias(
                "split_numbers"
            ),
        )
        observed_df.write.partitionBy(OUTCOME_COL).parquet(drafts[feed].path)
        if observation.get["split_numbers"]:
            (drafts[feed] / SPLIT_NUMBERS).make_marker()
        for outcome in (LOADED, REJECTED):
            get_outcome_folder(drafts[feed], outcome).make_folder()
        return observation.get["rows"]

    def commit_feed(feed: str) -> None:
        Versions.commit(drafts[feed])
        warehouse.catalog.expose(
            "bronze", {feed: get_outcome_folder(drafts[feed], LOADED)}
        )

    with LayerLoad(warehouse, "bronze", feeds) as layer_load:
        layer_load.load(
            {feed: partial(write_feed, feed) for feed in feeds}, commit_feed
        )


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    loaded_at: datetime | None = None,
    bronze: Layer | None = None,
    codes: CodeMappings = SOURCE_CODES,
) -> None:
    """Rebuild the silver tables from cleaned bronze data, with ``loaded_at`` as the load timestamp.

    The timestamp defaults to the current UTC time, and ``bronze`` to the warehouse's own layer.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    cleaned_layer = clean_layer(bronze or warehouse.bronze(), as_of, codes)
    drafts = {feed: warehouse.versions("silver", feed).begin() for feed in FEEDS}

    def write_feed(feed: str) -> int:
        timestamped_df = add_load_timestamp(cleaned_layer[feed], loaded_at)
        return write_rows(timestamped_df, schemas.SILVER[feed], drafts[feed])

    def commit_feed(feed: str) -> None:
        Versions.commit(drafts[feed])
        warehouse.catalog.expose("silver", {feed: drafts[feed]})

    with LayerLoad(warehouse, "silver", FEEDS) as layer_load:
        layer_load.load(
            {feed: partial(write_feed, feed) for feed in FEEDS}, commit_feed
        )


def check_silver(
    warehouse: Warehouse,
    as_of: date,
    bronze: Layer | None = None,
    silver: Layer | None = None,
) -> DataFrame:
    """Run all quality checks, store the findings and value domains, and return a findings summary.

    The layers default to the warehouse's own. Use ``Warehouse.quality`` to read the results.
    """
    checks = SilverChecks(
        bronze or warehouse.bronze(), silver or warehouse.silver(), as_of
    )
    draft = warehouse.versions("quality").begin()
    make_writers = partial(_build_writers, draft, schemas.QUALITY)
    with LayerLoad(warehouse, "quality", schemas.QUALITY) as layer_load:
        layer_load.load(
            make_writers(findings=checks.findings, value_domains=checks.value_domains)
        )
        layer_load.commit_together(draft)
    return summarise_findings(warehouse.quality("findings"))


def gate_sales(
    warehouse: Warehouse, bronze: Layer | None = None, silver: Layer | None = None
) -> None:
    """Rebuild the accepted and quarantined order lines, recording the rules each line violates.

    Both tables are written in one pass and committed atomically. The input layers are not modified
    and default to the warehouse's own. Use ``Warehouse.gated_sales`` to read the results.
    """
    draft = warehouse.versions("gate").begin()

    def write_sales() -> int:
        observation = Observation()
        raw_sales_df = (bronze or warehouse.bronze())[schemas.SALES]
        validated_df = validate_sales(raw_sales_df, silver or warehouse.silver())
        observed_df = validated_df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy("status").parquet(draft.path)
        for status in STATUSES:
            get_status_folder(draft, status).make_folder()
        return observation.get["rows"]

    with LayerLoad(warehouse, "gate", [schemas.SALES]) as layer_load:
        layer_load.load({schemas.SALES: write_sales})
        layer_load.commit_together(draft)


def publish_gold(
    warehouse: Warehouse,
    as_of: date,
    silver: Layer | None = None,
    erp_gender_fallback: bool = False,
) -> None:
    """Rebuild the star schema and both reports, and register them in the catalog.

    Surrogate keys change between loads, so all five tables are committed atomically.
    ``silver`` defaults to the warehouse's own layer.
    """
    draft = warehouse.versions("gold").begin()
    make_writers = partial(_build_writers, draft, schemas.GOLD)

    def read_draft(name: str) -> DataFrame:
        return read_rows(draft / name, schemas.GOLD[name])

    with LayerLoad(warehouse, "gold", schemas.GOLD) as layer_load:
        star = Star.from_silver(silver or warehouse.silver(), erp_gender_fallback)
        layer_load.load(
            make_writers(
                dim_customers=star.customers.select, dim_products=star.products.select
            )
        )
        # Sort each file by date so that date range filters can skip data using Parquet statistics.
        layer_load.load(
            make_writers(
                fact_sales=lambda: star.sales().sortWithinPartitions("order_date")
            )
        )
        draft_star = Star.from_tables(
            *map(read_draft, ("dim_customers", "dim_products", "fact_sales"))
        )
        layer_load.load(
            make_writers(
                report_customers=partial(reports.report_customers, draft_star, as_of),
                report_products=partial(reports.report_products, draft_star, as_of),
            )
        )
        layer_load.commit_together(draft)
        warehouse.catalog.expose("gold", {name: draft / name for name in schemas.GOLD})


def refresh_reports(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Recompute ages and recency in both published reports for ``as_of``, which defaults to today.

    Only the reports and the customers' birthdates are read, and only the reports are written.
    """
    as_of = as_of or date.today()
    gold, star = warehouse.gold(), warehouse.star()
    draft = Versions(warehouse.versions("gold").current() / "reports").begin()
    writers = _build_writers(
        draft,
        schemas.GOLD,
        report_customers=partial(
            reports.redate_customers, gold["report_customers"], star, as_of
        ),
        report_products=partial(
            reports.redate_products, gold["report_products"], as_of
        ),
    )
    with LayerLoad(warehouse, "reports", REPORTS) as layer_load:
        layer_load.load(writers)
        layer_load.commit_together(draft)
        warehouse.catalog.expose("gold", {name: draft / name for name in REPORTS})


def _build_writers(
    draft: Location,
    declared: Mapping[str, StructType],
    **builders: Callable[[], DataFrame]
) -> dict[str, Callable[[], int]]:
    """Return a callable for each table that builds it and writes it to the shared draft version."""

    def write_table(name: str) -> int:
        return write_rows(builders[name](), declared[name], draft / name)

    return {name: partial(write_table, name) for name in builders}
