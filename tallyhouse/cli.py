"""The command line: load the warehouse, look into it, and run merges, streams and queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.incremental.customers import CustomerTable
from tallyhouse.incremental.fact import IncrementalFact
from tallyhouse.incremental.keys import CustomerKeys
from tallyhouse.incremental.products import ProductHistory
from tallyhouse.incremental.sales import MonthlySales
from tallyhouse.plans.index import get_named_queries
from tallyhouse.plans.inputs import open_star
from tallyhouse.quality.gate import QUARANTINED
from tallyhouse.quality.silver_checks import CHECK_NAMES
from tallyhouse.runtime.filesystem import Location
from tallyhouse.session import build_session
from tallyhouse.sources.deliveries import read_csv_folder
from tallyhouse.sources.layer import read_extracts
from tallyhouse.sources.tables import Versions
from tallyhouse.streaming.base import Arrivals
from tallyhouse.streaming.customers import CustomerSegments, LatestCustomers
from tallyhouse.streaming.sales import DailyCategorySales, SalesFact, SalesIngest
from tallyhouse.warehouse import jobs, summaries
from tallyhouse.warehouse.store import Warehouse

Command = Callable[[SparkSession, Namespace], DataFrame | None]

LISTINGS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "status": summaries.status_report,
    "inventory": lambda warehouse: warehouse.catalog.inventory(),
    "audit": lambda warehouse: warehouse.audit().orderBy("started_at", "load_order"),
    "quarantine": Warehouse.quarantine,
    "quarantined-sales": lambda warehouse: warehouse.gated_sales(QUARANTINED),
    "findings": lambda warehouse: warehouse.quality("findings"),
    "value-domains": lambda warehouse: warehouse.quality("value_domains"),
}
# Each stream and the schema of its arriving files. The second group also needs the dimensions.
STREAMS = {
    "ingest": (SalesIngest, schemas.FEED_LINES),
    "customers": (LatestCustomers, schemas.BRONZE[schemas.CUSTOMERS]),
    "segments": (CustomerSegments, schemas.BRONZE[schemas.SALES]),
}
STAR_STREAMS = {
    "fact": (SalesFact, schemas.BRONZE[schemas.SALES]),
    "daily-categories": (DailyCategorySales, schemas.BRONZE[schemas.SALES]),
}

OPTIONS = {
    "--source": {"required": True, "help": "folder of the delivered or arriving files"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--schema-prefix": {"default": "", "help": "put before the SQL schemas' names"},
    "--target": {"required": True, "help": "folder of the maintained table"},
    "--number": {"required": True, "type": int, "help": "the delivery's own number"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
}
WAREHOUSE_OPTIONS = ("--warehouse", "--schema-prefix")


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every layer, from a delivery to the published reports."""
    warehouse = _warehouse(spark, args)
    jobs.refresh(args.source, warehouse, args.as_of)
    return summaries.status_report(warehouse)


def load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Replace the bronze tables by a delivery."""
    jobs.load_bronze(args.source, _warehouse(spark, args))


def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Replace the silver tables by the cleaned bronze tables."""
    jobs.load_silver(_warehouse(spark, args), args.as_of)


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality checks on the silver tables and store their findings."""
    summary = jobs.check_silver(_warehouse(spark, args), args.as_of)
    failed = {row.check_name for row in summary.filter("NOT passed").collect()}
    if blocking := sorted(failed.intersection(args.fail_on)):
        raise SystemExit(f"Checks with findings: {', '.join(blocking)}")
    return summary


def gate(spark: SparkSession, args: Namespace) -> None:
    """Store the order lines that break no rule apart from those that do."""
    jobs.gate_sales(_warehouse(spark, args))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the star and the reports."""
    warehouse = _warehouse(spark, args)
    jobs.publish_gold(
        warehouse, args.as_of, erp_gender_fallback=args.erp_gender_fallback
    )


def refresh_reports(spark: SparkSession, args: Namespace) -> None:
    """Move the published reports to another day, without rebuilding the star."""
    jobs.refresh_reports(_warehouse(spark, args), args.as_of)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the warehouse's status, audit, rejected lines or findings."""
    warehouse = _warehouse(spark, args)
    warehouse.register()
    return LISTINGS[args.listing](warehouse)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on the warehouse's tables and its ``audit``."""
    warehouse = _warehouse(spark, args)
    warehouse.register()
    warehouse.audit().createOrReplaceTempView("audit")
    return spark.sql(args.statement)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of earlier loads, for a retention job."""
    if args.warehouse:
        folders = Warehouse(spark, args.warehouse).superseded()
    else:
        target = Location(spark, args.target)
        tables = (Versions(target), Versions(target / "table"))
        folders = [version.path for table in tables for version in table.superseded()]
    for folder in folders:
        print(folder)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a warehouse or a folder of extracts."""
    run = get_named_queries()[args.name]
    dated = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(run).parameters else {}
    )
    return run(spark, args.data, **dated)


def merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge typed customer records into a maintained silver table."""
    records = _read_feed(spark, args.source, schemas.CUSTOMERS)
    CustomerTable(spark, args.target).merge(records, args.number)


def assign_keys(spark: SparkSession, args: Namespace) -> None:
    """Give the new customers among typed records their lasting surrogate keys."""
    records = _read_feed(spark, args.source, schemas.CUSTOMERS)
    CustomerKeys(spark, args.target).assign(records, args.number)


def merge_products(spark: SparkSession, args: Namespace) -> None:
    """Merge typed product versions into a maintained history."""
    versions = _read_feed(spark, args.source, schemas.PRODUCTS)
    ProductHistory(spark, args.target).merge(versions, args.number)


def load_months(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Store typed order lines by month: all months, or only those that have a late line."""
    table = MonthlySales(spark, args.target)
    lines = _read_feed(spark, args.source, schemas.SALES)
    if args.late:
        return table.reload_months(lines, _read_feed(spark, args.late, schemas.SALES))
    table.load(lines)
    return None


def load_fact(spark: SparkSession, args: Namespace) -> None:
    """Extend a fact on stable keys by a folder of typed customers, products and order lines."""
    IncrementalFact(spark, args.target).load(
        read_extracts(spark, args.source), args.number
    )


def lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a feed's CSV files as numbered lines, to inspect them or land them for a stream."""
    return read_csv_folder(spark, args.source)(args.feed)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from Parquet files that arrive in a folder."""
    job_type, schema = {**STREAMS, **STAR_STREAMS}[args.job]
    if args.job in STREAMS:
        job = job_type(spark, args.target)
    elif args.dimensions:
        job = job_type(
            spark, args.target, open_star(spark, args.dimensions, args.as_of)
        )
    else:
        raise SystemExit(f"The {args.job} stream needs --dimensions.")
    job.start(Arrivals(spark, args.source, schema), args.every).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Command, *options: str) -> ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        command.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.set_defaults(run=run)
        return command

    add(refresh, "--source", *WAREHOUSE_OPTIONS, "--as-of")
    add(load_bronze, "--source", *WAREHOUSE_OPTIONS)
    add(load_silver, *WAREHOUSE_OPTIONS, "--as-of")
    add(check, *WAREHOUSE_OPTIONS, "--as-of").add_argument(
        "--fail-on",
        nargs="+",
        default=(),
        choices=CHECK_NAMES,
        help="checks that must pass",
    )
    add(publish, *WAREHOUSE_OPTIONS, "--as-of").add_argument(
        "--erp-gender-fallback",
        action="store_true",
        help="let the ERP fill unknown genders",
    )
    add(gate, *WAREHOUSE_OPTIONS)
    add(refresh_reports, *WAREHOUSE_OPTIONS, "--as-of")
    add(show, *WAREHOUSE_OPTIONS).add_argument("listing", choices=LISTINGS)
    add(sql, *WAREHOUSE_OPTIONS).add_argument("statement")
    owner = add(superseded).add_mutually_exclusive_group(required=True)
    for option in ("--warehouse", "--target"):
        owner.add_argument(option, help=OPTIONS[option]["help"])

    commands.add_parser("queries", help="List the ready-made queries.")
    querying = add(query, "--as-of")
    querying.add_argument("name", choices=get_named_queries(), metavar="name")
    querying.add_argument(
        "--data", required=True, help="a warehouse or a folder of extracts"
    )

    for merge in (merge_customers, assign_keys, merge_products, load_fact):
        add(merge, "--source", "--target", "--number")
    add(load_months, "--source", "--target").add_argument(
        "--late", help="the late lines alone"
    )

    add(lines, "--source").add_argument("feed", choices=schemas.BRONZE)
    streaming = add(stream, "--source", "--target", "--as-of")
    streaming.add_argument("job", choices=[*STREAMS, *STAR_STREAMS])
    streaming.add_argument("--dimensions", help="a warehouse or a folder of extracts")
    streaming.add_argument(
        "--every", help='such as "1 minute"; default: catch up and stop'
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.command == "queries":
        for name, run in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(run).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix)


def _read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE[feed]).parquet(path)
