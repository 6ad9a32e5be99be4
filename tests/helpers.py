"""Helpers for building test data and comparing results."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.model.silver import clean_layer
from tallyhouse.model.star import Star
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.layer import Layer
from tests.odd_tables import EXTRACT_SCHEMAS

AS_OF = date(2025, 1, 1)


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(spark, rows, struct_type)


def make_record(feed: str, **values) -> tuple:
    """Build a bronze row from the given column values, defaulting the rest to null."""
    names = schemas.BRONZE[feed].names
    assert set(values) <= set(names)
    return tuple(values.get(name) for name in names)


def make_sale(customer=None, product=None, day=None, amount=None, order="SO1") -> tuple:
    """Build an internally consistent bronze order line with a quantity of one."""
    return (order, product, customer, day, day, day, amount, 1, amount)


def make_bronze(spark: SparkSession, **tables: Sequence[tuple]) -> Layer:
    """Build a bronze layer from rows keyed by feed name. Omitted feeds are empty."""
    return Layer(
        spark, lambda feed: make_df(spark, tables.get(feed, []), schemas.BRONZE[feed])
    )


def make_star(spark: SparkSession, **tables: Sequence[tuple]) -> Star:
    return Star.from_silver(clean_layer(make_bronze(spark, **tables), AS_OF))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order and rounding doubles to nine decimals."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def bag_of(result: DataFrame | pa.Table) -> Counter:
    return Counter(rows_of(result))


def collect_column(result: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(result.select(column))]


def count_shuffled_rows(executed_df: DataFrame) -> int:
    """Count the shuffle records written by a plan. It must already have run with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(executed_df._jdf.queryExecution().executedPlan())


def get_last_plan(spark: SparkSession) -> str:
    """Return the physical plan of the most recent query or write."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet extracts in a directory."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in EXTRACT_SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(statement).to_arrow_table()


def assert_same_result(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, column types and rows match, including duplicate counts."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    normalize = rows_of if ordered else bag_of
    assert normalize(table) == normalize(expected)
