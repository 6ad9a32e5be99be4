"""Data cleansing rules, one function per rule, composed to build the silver tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.arithmetic import integer_divide
from tallyhouse.functions.dates import parse_yyyymmdd
from tallyhouse.functions.labels import decode
from tallyhouse.functions.text import strip_prefix
from tallyhouse.operators.versions import derive_validity, keep_latest


@dataclass(frozen=True)
class CodeMappings:
    """Mappings from upper-case source system codes to report labels."""

    marital_statuses: Mapping[str, str]
    crm_genders: Mapping[str, str]
    erp_genders: Mapping[str, str]
    product_lines: Mapping[str, str]
    countries: Mapping[str, str]


# Default mappings from source system codes to report labels.
SOURCE_CODES = CodeMappings(
    marital_statuses={"M": "Married", "S": "Single"},
    crm_genders={"F": "Female", "M": "Male"},
    erp_genders={"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"},
    product_lines={"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"},
    countries={"DE": "Germany", "US": "United States", "USA": "United States"},
)
UNKNOWN = "n/a"
UNKNOWN_PRODUCT_LINE = "na"
ERP_ID_PREFIX = "NAS"

CUSTOMER_NAME_COLUMNS = ("cst_firstname", "cst_lastname")
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
VERSION_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the latest record for each customer id and drop records with a null id."""
    return keep_latest(customers, "cst_id", "cst_create_date")


def trim_text(
    rows: DataFrame, columns: Sequence[str] = CUSTOMER_NAME_COLUMNS
) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return rows.withColumns({name: F.trim(name) for name in columns})


def decode_marital_status(
    customers: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Map CRM marital status codes to labels."""
    status = decode("cst_marital_status", codes.marital_statuses, UNKNOWN)
    return customers.withColumn("cst_marital_status", status)


def decode_crm_gender(
    customers: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Map CRM gender codes to labels. The CRM sends letters, so full words map to ``UNKNOWN``."""
    return customers.withColumn(
        "cst_gndr", decode("cst_gndr", codes.crm_genders, UNKNOWN)
    )


def rebuild_product_validity(
    products: DataFrame, last_ties: Sequence[Column] = ()
) -> DataFrame:
    """Replace the unreliable source end dates with ones derived from the start dates.

    Versions are partitioned by the composite key, so this must run before ``split_product_key``.
    ``last_ties`` supplies final tiebreakers for versions that match on every source field.
    """
    tiebreakers = (*VERSION_TIEBREAKERS, *last_ties)
    return derive_validity(
        products, "prd_key", "prd_start_dt", tiebreakers, "prd_end_dt"
    )


def split_product_key(products: DataFrame) -> DataFrame:
    """Split a key such as ``SH-TE-TE-12-M`` into category ``SH_TE`` and product ``TE-12-M``."""
    return products.withColumns(
        {
            "cat_id": F.translate(F.substring("prd_key", 1, 5), "-", "_"),
            "prd_key": F.substr("prd_key", F.lit(7)),
        }
    )


def default_cost(products: DataFrame) -> DataFrame:
    """Fill null costs with 0. Negative costs are left for the data quality checks to flag."""
    return products.fillna({"prd_cost": 0})


def decode_product_line(
    products: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Map product line codes to labels."""
    product_line = decode("prd_line", codes.product_lines, UNKNOWN_PRODUCT_LINE)
    return products.withColumn("prd_line", product_line)


def convert_int_dates(
    rows: DataFrame, columns: Sequence[str] = SALES_DATE_COLUMNS, strict: bool = False
) -> DataFrame:
    """Parse ``yyyymmdd`` integers as dates. Invalid dates become null, or raise if ``strict``."""
    return rows.withColumns({name: parse_yyyymmdd(name, strict) for name in columns})


def repair_amounts(
    sales: DataFrame, columns: Sequence[str] = ("sls_sales", "sls_price")
) -> DataFrame:
    """Recompute invalid sales amounts from the price, and invalid prices from the amount.

    The amount is ``abs(quantity * price)``; if either is null, a positive source amount is kept.
    Both repairs read the source values, so they must be applied in the same step. The results can
    be inconsistent; the arithmetic check reports those order lines.
    """
    amount, quantity, price = (
        F.col(name).cast("bigint")
        for name in ("sls_sales", "sls_quantity", "sls_price")
    )
    repairs = {
        "sls_sales": F.coalesce(F.abs(quantity * price), F.when(amount > 0, amount)),
        "sls_price": F.when(price > 0, price).otherwise(
            F.abs(integer_divide(amount, quantity))
        ),
    }
    return sales.withColumns({name: repairs[name] for name in columns})


def strip_id_prefix(demographics: DataFrame, prefix: str = ERP_ID_PREFIX) -> DataFrame:
    """Strip the ERP prefix from the customer number to match the CRM format."""
    return demographics.withColumn("cid", strip_prefix("cid", prefix))


def null_future_dates(rows: DataFrame, as_of: date, column: str = "bdate") -> DataFrame:
    """Set dates after ``as_of`` to null. Implausibly old dates are left for the quality checks."""
    return rows.withColumn(column, F.when(F.col(column) <= as_of, F.col(column)))


def decode_erp_gender(
    demographics: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Standardise ERP gender values, which can be single letters or full words."""
    return demographics.withColumn("gen", decode("gen", codes.erp_genders, UNKNOWN))


def strip_id_separators(locations: DataFrame) -> DataFrame:
    """Remove hyphens from the customer number to match the CRM format."""
    return locations.withColumn("cid", F.replace("cid", F.lit("-")))


def normalise_country(
    locations: DataFrame, codes: CodeMappings = SOURCE_CODES
) -> DataFrame:
    """Map known country codes to names, trim other values and default blanks to ``UNKNOWN``."""
    fallback = F.coalesce(F.nullif(F.trim("cntry"), F.lit("")), F.lit(UNKNOWN))
    return locations.withColumn("cntry", decode("cntry", codes.countries, fallback))


def add_load_timestamp(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Append the load timestamp column, as wall-clock time without a time zone."""
    return rows.withColumn(schemas.LOAD_TIME_COL, _timestamp_ntz_literal(loaded_at))


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast(schemas.TIMESTAMP)
