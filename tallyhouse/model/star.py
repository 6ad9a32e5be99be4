"""Query interface for the star schema, either published or derived from silver on demand.

Callers request columns from the fact table or either dimension, and only the required work runs:
a published star joins only the requested dimensions, and a derived star sorts a dimension to
assign surrogate keys only when a key is requested.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.text import normalise_key
from tallyhouse.model import dimensions
from tallyhouse.operators.aggregation import Measure, aggregate_measures
from tallyhouse.operators.frames import repeat_rows
from tallyhouse.operators.joins import (
    Lookup,
    balanced_join,
    null_safe_join,
    prepare_lookup,
    sparse_join,
)
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.skew import is_broadcastable
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import StagedTable, stage
from tallyhouse.sources.layer import Layer

FACT_COLUMNS = tuple(schemas.GOLD["fact_sales"].names)
CUSTOMER_JOIN_KEY = "_customer_link"
PRODUCT_JOIN_KEY = "_product_link"
FIRST_DUPLICATE_COLUMN = "first_twin"

REVENUE: Measure = (F.sum, "sales_amount")
UNITS: Measure = (F.sum, "quantity")
FIRST_ORDER: Measure = (F.min, "order_date")
LAST_ORDER: Measure = (F.max, "order_date")


class Dimension(ABC):
    """Base class for the customer and product dimensions.

    Besides its own columns, a dimension exposes ``customer_ref`` or ``product_ref`` to order
    lines: a row id that is unique within a single result. It is sufficient for grouping and
    counting and, unlike the surrogate key, does not require a sort.
    """

    def __init__(self, entity: str) -> None:
        self.entity = entity
        self.columns = tuple(schemas.GOLD[f"dim_{entity}s"].names)
        self.key = f"{entity}_key"
        self.ref = f"{entity}_ref"
        self.link = f"_{entity}_link"
        self._expected: list[str] = []

    def expect(self, *columns: str) -> None:
        """Register columns for a ``select`` after a join, so the dimension is computed once."""
        self._expected += columns

    def among(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` provided by this dimension."""
        return [name for name in columns if name in self.columns or name == self.ref]

    @abstractmethod
    def select(self, *columns: str) -> DataFrame:
        """Select the given dimension columns, or all columns by default."""

    @abstractmethod
    def lookup(self, columns: Sequence[str]) -> Lookup | None:
        """Return the lookup to left join on ``link`` for ``columns``, or None if none is needed."""


class PublishedDimension(Dimension):
    """A persisted dimension whose surrogate keys are already in the fact table."""

    def __init__(self, entity: str, table: DataFrame) -> None:
        super().__init__(entity)
        self._table = table.withColumns(
            {self.ref: F.col(self.key), self.link: F.col(self.key)}
        )

    def select(self, *columns: str) -> DataFrame:
        return self._table.select(*columns or self.columns)

    def lookup(self, columns: Sequence[str]) -> Lookup | None:
        attributes = [name for name in columns if name not in (self.key, self.ref)]
        if not attributes:
            return None
        return prepare_lookup(self._table.select(self.link, *attributes))


class LinkedDimension(Dimension):
    """A dimension derived from silver and joined to order lines on a business key."""

    def __init__(
        self, entity: str, build_rows: Callable[[], DataFrame], key_order: Sequence[str]
    ) -> None:
        super().__init__(entity)
        self._build_rows = build_rows
        self._key_order = key_order
        self._staged: list[StagedTable] = []

    @cached_property
    def _rows(self) -> DataFrame:
        return self._build_rows().withColumn(self.ref, F.monotonically_increasing_id())

    def select(self, *columns: str) -> DataFrame:
        columns = columns or self.columns
        staged = self._staged_with(columns)
        return (staged.rows if staged else self._rows).select(*columns)

    def lookup(self, columns: Sequence[str]) -> Lookup:
        required_columns = list(dict.fromkeys([self.link, *columns, *self._expected]))
        if len(required_columns) > 1 and not self._staged_with(required_columns):
            self._staged.append(stage(self._rows.select(*required_columns)))
        if columns:
            return self._staged_with(required_columns).select(self.link, *columns)
        # With no columns requested, only duplicate business keys matter: they cause join fan-out.
        duplicate_keys = (
            self.select(self.link)
            .groupBy(self.link)
            .count()
            .filter("count > 1")
            .dropna()
        )
        return stage(repeat_rows(duplicate_keys, "count").select(self.link))

    def _staged_with(self, columns: Sequence[str]) -> StagedTable | None:
        """Return a staged table containing all of ``columns``, or None.

        Surrogate keys exist only in a staged table, which is created when they are first requested.
        """
        for staged in self._staged:
            if set(columns) <= set(staged.rows.columns):
                return staged
        if self.key not in columns:
            return None
        keyed = add_row_numbers(self._rows.drop(self.ref), self._key_order, self.key)
        self._staged.append(
            replace(keyed, rows=keyed.rows.withColumn(self.ref, F.col(self.key)))
        )
        return self._staged[-1]


class DimensionKeyLookup(Dimension):
    """A view of a dimension that exposes its surrogate key and ``FIRST_DUPLICATE_COLUMN``.

    That column holds the lowest key among rows with identical attributes, or null for a row with
    no duplicates. It is added by the same join that resolves an order line's surrogate key. A fact
    table that already has keys is joined only to the duplicate rows.
    """

    def __init__(self, plain: Dimension, attributes: Sequence[str]) -> None:
        super().__init__(plain.entity)
        self.columns = (self.key, FIRST_DUPLICATE_COLUMN)
        self._plain = plain
        self._attributes = attributes

    def select(self, *columns: str) -> DataFrame:
        return self._with_first_twin("left").select(*columns or self.columns)

    def lookup(self, columns: Sequence[str]) -> Lookup:
        if self._plain.lookup([self.key]) is None:
            return stage(
                self._with_first_twin("inner").select(self.link, FIRST_DUPLICATE_COLUMN)
            )
        return stage(self.select(self.link, *columns))

    def _with_first_twin(self, how: str) -> DataFrame:
        df = self._plain.select(self.link, self.key, *self._attributes)
        groups = df.groupBy(*self._attributes).agg(
            F.min(self.key).alias(FIRST_DUPLICATE_COLUMN), F.count("*").alias("rows")
        )
        return null_safe_join(df, groups.filter("rows > 1"), self._attributes, how)


@dataclass(frozen=True)
class Star:
    """A star schema of order lines with customer and product dimensions."""

    lines: DataFrame
    customers: Dimension
    products: Dimension

    @classmethod
    def from_silver(cls, silver: Layer, erp_gender_fallback: bool = False) -> Star:
        """Derive the star schema from the six silver tables."""
        customers = LinkedDimension(
            "customer",
            lambda: add_customer_join_key(
                dimensions.enrich_customers(silver, erp_gender_fallback)
            ),
            dimensions.CUSTOMER_KEY_ORDER,
        )
        products = LinkedDimension(
            "product",
            lambda: add_product_join_key(dimensions.enrich_current_products(silver)),
            dimensions.PRODUCT_KEY_ORDER,
        )
        return cls(build_order_lines(silver[schemas.SALES]), customers, products)

    @classmethod
    def from_tables(
        cls, dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame
    ) -> Star:
        """Build the star schema from the published dimension and fact tables."""
        customers = PublishedDimension("customer", dim_customers)
        products = PublishedDimension("product", dim_products)
        aliases = {
            name: F.col(dimension.key)
            for dimension in (customers, products)
            for name in (dimension.link, dimension.ref)
        }
        return cls(_with_periods(fact_sales.withColumns(aliases)), customers, products)

    def dated(self) -> Star:
        """Return a copy that excludes order lines with a null order date."""
        return replace(self, lines=self.lines.filter("order_date IS NOT NULL"))

    def sales(self, *columns: str) -> DataFrame:
        """Return the fact rows with the given columns, defaulting to those of ``fact_sales``.

        Accepts any fact or dimension column, plus ``customer_ref``, ``product_ref``,
        ``order_year`` and ``order_month`` (the first day of the month). Unmatched order lines have
        null dimension columns.
        """
        columns = columns or FACT_COLUMNS
        return self._enrich(columns, self._lookups(columns)).select(*columns)

    def totals(self, *group_by: str, **measures: Measure) -> DataFrame:
        """Group the fact rows by any columns ``sales`` accepts and compute the named measures.

        If the last dimension to be joined is too large to broadcast, order lines are pre-aggregated
        on its join key. This reduces the shuffle and leaves even the hottest key with only one row
        per period or other grouping value, so no skew sampling is needed.
        """
        measure_columns = [column for _, column in measures.values()]
        lookups = self._lookups(group_by)
        if not lookups or is_broadcastable(lookups[-1][1]):
            return aggregate_measures(
                self._enrich([*group_by, *measure_columns], lookups), group_by, measures
            )

        *earlier_lookups, (dimension, table) = lookups
        pre_agg_keys = [
            dimension.link,
            *(name for name in group_by if name not in dimension.among(group_by)),
        ]
        partial_totals = aggregate_measures(
            self._enrich([*pre_agg_keys, *measure_columns], earlier_lookups),
            pre_agg_keys,
            measures,
        )
        joined_df = balanced_join(
            partial_totals, table, on=dimension.link, key_source=partial_totals.limit(0)
        )
        final_measures = {
            name: (agg_fn, name) for name, (agg_fn, _) in measures.items()
        }
        return aggregate_measures(joined_df, group_by, final_measures)

    def _lookups(self, columns: Sequence[str]) -> list[tuple[Dimension, Lookup]]:
        """Prepare the lookups required for ``columns``, listing those that add no columns first."""
        ordered_dimensions = sorted(
            (self.customers, self.products), key=lambda d: bool(d.among(columns))
        )
        tables = run_concurrently(
            self.lines.sparkSession,
            *(
                partial(dimension.lookup, dimension.among(columns))
                for dimension in ordered_dimensions
            ),
        )
        return [pair for pair in zip(ordered_dimensions, tables) if pair[1] is not None]

    def _enrich(
        self, columns: Sequence[str], lookups: Sequence[tuple[Dimension, Lookup]]
    ) -> DataFrame:
        """Prune the order lines to the required columns and join them to the prepared lookups."""

        def get_join_priority(lookup: tuple[Dimension, Lookup]) -> tuple[bool, bool]:
            """Order key-only broadcast joins early, as they narrow rows for any later shuffle."""
            dimension, table = lookup
            added_columns = set(dimension.among(columns))
            return bool(added_columns), not (
                added_columns <= {dimension.key, dimension.ref}
                and is_broadcastable(table)
            )

        sized_join = partial(balanced_join, sized_by=self.lines)
        required_columns = {*columns, *(dimension.link for dimension, _ in lookups)}
        df = self.lines.select(
            *(name for name in self.lines.columns if name in required_columns)
        )
        for dimension, table in sorted(lookups, key=get_join_priority):
            # A lookup that adds no columns holds only duplicate keys, which match few order lines.
            join_fn = sized_join if dimension.among(columns) else sparse_join
            df = join_fn(df, table, on=dimension.link, key_source=self.lines)
        return df


def add_customer_join_key(customers: DataFrame) -> DataFrame:
    """Add the business key that joins customers to the output of ``build_order_lines``."""
    return customers.withColumn(CUSTOMER_JOIN_KEY, F.col("customer_id"))


def add_product_join_key(products: DataFrame) -> DataFrame:
    """Add the business key that joins products to the output of ``build_order_lines``."""
    return products.withColumn(PRODUCT_JOIN_KEY, normalise_key("product_number"))


def build_order_lines(cleaned_sales: DataFrame) -> DataFrame:
    """Map cleaned sales to the fact table columns, with business keys instead of surrogate keys."""
    order_lines = cleaned_sales.withColumn(
        PRODUCT_JOIN_KEY, normalise_key("sls_prd_key")
    ).selectExpr(
        "sls_ord_num AS order_number",
        PRODUCT_JOIN_KEY,
        f"sls_cust_id AS {CUSTOMER_JOIN_KEY}",
        "sls_order_dt AS order_date",
        "sls_ship_dt AS shipping_date",
        "sls_due_dt AS due_date",
        "sls_sales AS sales_amount",
        "sls_quantity AS quantity",
        "sls_price AS price",
    )
    return _with_periods(order_lines)


def _with_periods(order_lines: DataFrame) -> DataFrame:
    return order_lines.selectExpr(
        "*",
        "year(order_date) AS order_year",
        "trunc(order_date, 'month') AS order_month",
    )
