"""Data quality checks run after a silver load. Each returns its failing rows; empty means pass."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.checks import (
    find_invalid_keys,
    find_untrimmed_rows,
    padded_value_counts,
    value_counts,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.layer import Layer

# Bounds for plausible due dates (yyyymmdd) and birthdates.
DUE_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTHDATE = date(1924, 1, 1)

AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
PRIMARY_KEYS = {schemas.CUSTOMERS: "cst_id", schemas.PRODUCTS: "prd_id"}
UNTRIMMED_COLUMNS = {
    schemas.CUSTOMERS: ("cst_key",),
    schemas.PRODUCTS: ("prd_nm",),
    schemas.CATEGORIES: ("cat", "subcat", "maintenance"),
}
STANDARDISED_COLUMNS = {
    schemas.CUSTOMERS: ("cst_marital_status",),
    schemas.PRODUCTS: ("prd_line",),
    schemas.DEMOGRAPHICS: ("gen",),
    schemas.LOCATIONS: ("cntry",),
    schemas.CATEGORIES: ("maintenance",),
}

CHECK_NAMES = (
    "customer_key",
    "customer_spaces",
    "product_key",
    "product_spaces",
    "product_cost",
    "product_date_order",
    "raw_due_date",
    "sales_date_order",
    "sales_arithmetic",
    "birthdate_range",
    "category_spaces",
)


def has_bad_raw_due_date() -> Column:
    """Flag bronze order lines whose due date is malformed or out of range."""
    return ~F.col("sls_due_dt").between(*DUE_DATE_RANGE)


def has_dates_out_of_order() -> Column:
    """Flag cleaned order lines whose order date is after the ship date or due date."""
    return F.col("sls_order_dt") > F.least("sls_ship_dt", "sls_due_dt")


def has_bad_arithmetic() -> Column:
    """Flag cleaned order lines whose amount is not a positive quantity times a positive price."""
    amount, quantity, price = map(F.col, AMOUNT_COLUMNS)
    return ~((quantity > 0) & (price > 0) & (amount == quantity * price)).eqNullSafe(
        True
    )


class SilverChecks:
    """One method per check in ``CHECK_NAMES``, plus profiling reports for manual review."""

    def __init__(self, bronze: Layer, silver: Layer, as_of: date) -> None:
        self.bronze = bronze
        self.silver = silver
        self.as_of = as_of

    def customer_key(self) -> DataFrame:
        """Return null or duplicate customer IDs."""
        return find_invalid_keys(self.silver[schemas.CUSTOMERS], "cst_id")

    def customer_spaces(self) -> DataFrame:
        """Return customer numbers with leading spaces, which break joins to the ERP tables."""
        return self._padded(schemas.CUSTOMERS).select("cst_id", "cst_key")

    def product_key(self) -> DataFrame:
        """Return null or duplicate product version IDs."""
        return find_invalid_keys(self.silver[schemas.PRODUCTS], "prd_id")

    def product_spaces(self) -> DataFrame:
        """Return product names with leading spaces."""
        return self._padded(schemas.PRODUCTS).select("prd_id", "prd_nm")

    def product_cost(self) -> DataFrame:
        """Return product versions with a negative or null cost."""
        invalid_df = self.silver[schemas.PRODUCTS].filter("(prd_cost >= 0) IS NOT TRUE")
        return invalid_df.select("prd_id", "prd_key", "prd_cost")

    def product_date_order(self) -> DataFrame:
        """Return product versions that end before they start, as the next starts the same day."""
        return self._table(schemas.PRODUCTS).filter(
            F.col("prd_start_dt") > F.col("prd_end_dt")
        )

    def raw_due_date(self) -> DataFrame:
        """Return bronze lines with malformed or out-of-range due dates that cleansing would hide."""
        invalid_df = self.bronze[schemas.SALES].filter(has_bad_raw_due_date())
        due_date = F.nullifzero("sls_due_dt").alias("sls_due_dt")
        return invalid_df.select("sls_ord_num", "sls_prd_key", due_date)

    def sales_date_order(self) -> DataFrame:
        """Return order lines whose order date is after the ship date or due date."""
        return self._table(schemas.SALES).filter(has_dates_out_of_order())

    def sales_arithmetic(self) -> DataFrame:
        """Return distinct amount, quantity and price combinations still invalid after cleansing."""
        invalid_df = self.silver[schemas.SALES].filter(has_bad_arithmetic())
        return invalid_df.select(*AMOUNT_COLUMNS).distinct().orderBy(*AMOUNT_COLUMNS)

    def birthdate_range(self) -> DataFrame:
        """Return distinct birthdates before ``EARLIEST_BIRTHDATE`` or after ``as_of``."""
        birthdates = self.silver[schemas.DEMOGRAPHICS].select("bdate")
        return birthdates.filter(
            ~F.col("bdate").between(EARLIEST_BIRTHDATE, self.as_of)
        ).distinct()

    def category_spaces(self) -> DataFrame:
        """Return category rows with leading spaces in any label column."""
        return self._padded(schemas.CATEGORIES)

    def findings(self) -> DataFrame:
        """Union the failing rows of all checks, serialised as JSON and tagged by ``check_name``."""
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
            "offending_row"
        )
        return union_all(
            getattr(self, name)().select(F.lit(name).alias("check_name"), row_json)
            for name in CHECK_NAMES
        )

    def primary_keys(self) -> DataFrame:
        """Return null and duplicate keys in bronze and silver, to show what cleansing resolved."""
        return union_all(
            find_invalid_keys(layer[table], key).select(
                F.lit(layer_name).alias("layer"),
                F.lit(table).alias("table_name"),
                F.col(key).alias("key_value"),
                "row_count",
            )
            for layer_name, layer in (("bronze", self.bronze), ("silver", self.silver))
            for table, key in PRIMARY_KEYS.items()
        )

    def unwanted_spaces(self) -> DataFrame:
        """Return counts of values with leading or trailing spaces in the untrimmed columns."""
        return self._per_table(padded_value_counts, UNTRIMMED_COLUMNS)

    def value_domains(self) -> DataFrame:
        """Return value counts for all standardised columns."""
        return self._per_table(value_counts, STANDARDISED_COLUMNS)

    def domain(self, table: str) -> DataFrame:
        """Return the sorted distinct values of a table's standardised column."""
        columns = STANDARDISED_COLUMNS[table]
        return self.silver[table].select(*columns).distinct().orderBy(*columns)

    def _table(self, name: str) -> DataFrame:
        return self.silver[name].drop(schemas.LOAD_TIME_COL)

    def _padded(self, table: str) -> DataFrame:
        return find_untrimmed_rows(self._table(table), UNTRIMMED_COLUMNS[table])

    def _per_table(
        self,
        profile_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        return union_all(
            profile_fn(self.silver[table], columns).select(
                F.lit(table).alias("table_name"), "*"
            )
            for table, columns in columns_by_table.items()
        )


def summarise_findings(findings: DataFrame) -> DataFrame:
    """Return one row per check with its finding count and pass/fail status."""
    counts = (
        F.count_if(F.col("check_name") == name).alias(name) for name in CHECK_NAMES
    )
    summary = findings.agg(*counts).unpivot([], None, "check_name", "findings")
    return summary.withColumn("passed", F.col("findings") == 0)
