"""End-of-day snapshots of the order backlog: lines ordered but not yet shipped."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.frames import union_all

DELTA_COLUMNS = ("ordered_lines", "shipped_lines", "orders", "sales")


def daily_order_backlog(sales: DataFrame, as_of: date) -> DataFrame:
    """Return daily ordered and shipped line counts and the open backlog, through ``as_of``.

    Takes cleaned order lines. A line is open from its order date until its ship date, or
    indefinitely if it has none. Lines shipped before their order date are excluded. Uses running
    sums of open and close deltas to avoid exploding each line into one row per open day.
    """
    end_exclusive = F.lit(as_of + timedelta(1))
    lines = sales.filter(
        F.col("sls_order_dt") <= F.least("sls_ship_dt", F.lit(as_of))
    ).select(
        "sls_ord_num",
        "sls_sales",
        F.col("sls_order_dt").alias("opens"),
        F.least("sls_ship_dt", end_exclusive).alias("closes"),
    )
    line_deltas = (
        lines.groupBy("opens", "closes")
        .agg(F.count("*").alias("lines"), F.sum("sls_sales").alias("sales"))
        .selectExpr(
            "stack(2, opens, lines, NULL, sales, closes, NULL, lines, -sales)"
            " AS (day, ordered_lines, shipped_lines, sales)"
        )
    )
    daily_deltas = (
        union_all([line_deltas, _open_order_deltas(lines)])
        .filter(F.col("day") <= as_of)
        .groupBy("day")
        .agg(*(sum_or_zero(name).alias(name) for name in DELTA_COLUMNS))
    )
    day_window = Window.orderBy("day")
    running_totals = {
        "open_lines": F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(
            day_window
        ),
        "open_orders": F.sum("orders").over(day_window),
        "open_sales": F.sum("sales").over(day_window),
    }
    valid_until = F.date_sub(
        F.coalesce(F.lead("day").over(day_window), end_exclusive), 1
    )
    return (
        daily_deltas.withColumns({**running_totals, "until": valid_until})
        .withColumn("snapshot_date", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "snapshot_date",
            "if(snapshot_date = day, ordered_lines, 0) AS ordered_lines",
            "if(snapshot_date = day, shipped_lines, 0) AS shipped_lines",
            *running_totals,
        )
    )


def _open_order_deltas(lines: DataFrame) -> DataFrame:
    """Return order open (+1) and close (-1) deltas, trimming overlaps to avoid double counting.

    Each order is first aggregated to one row per order date, which bounds its window partition.
    """
    order_window = Window.partitionBy("sls_ord_num").orderBy("opens")
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        lines.dropna(subset="sls_ord_num")
        .groupBy("sls_ord_num", "opens")
        .agg(F.max("closes").alias("closes"))
        .withColumn(
            "opens", F.greatest("opens", F.max("closes").over(preceding_window))
        )
        .filter("opens < closes")
        .selectExpr("stack(2, opens, 1, closes, -1) AS (day, orders)")
    )
