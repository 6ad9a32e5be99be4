"""Test the physical plan properties that determine whether a job scales to large data."""

import re
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.analytics import magnitudes, trends
from tallyhouse.incremental.sales import clean_sales_for_months
from tallyhouse.model.reports import report_products
from tallyhouse.model.star import Star
from tallyhouse.operators import joins
from tallyhouse.operators.skew import hot_keys
from tallyhouse.plans import checks, tables
from tallyhouse.plans.index import get_named_queries
from tallyhouse.plans.inputs import open_bronze, open_star
from tallyhouse.runtime.scratch import stage
from tests.helpers import AS_OF

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staged_tables(spark, monkeypatch):
    """Capture intermediate DataFrames by spying on `observe`, which staging calls for each write."""
    staged_dfs, df_class = [], type(spark.range(0))
    original_observe = df_class.observe

    def observe_spy(df, *metrics):
        staged_dfs.append(df)
        return original_observe(df, *metrics)

    monkeypatch.setattr(df_class, "observe", observe_spy)
    return staged_dfs


@pytest.fixture
def static_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "report_customers",
        "report_products",
        "check_sales_date_order",
        "customer_revenue_concentration",
        "product_yearly_performance",
        "segment_migration",
        "shipping_times_by_month",
        "margin_at_order_date",
    ],
)
def test_large_queries_stay_distributed_and_within_jit_limit(
    name, static_spark, sample_data, plan_of, staged_tables
):
    result = get_named_queries()[name](static_spark, sample_data)
    for df in (*staged_tables, result):
        assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan_of(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_cleaning_sales_needs_no_shuffle(spark, sample_data, plan_of):
    assert "Exchange" not in plan_of(
        tables.silver_crm_sales_details(spark, sample_data)
    )


def test_customers_are_partially_deduplicated_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(tables.silver_crm_cust_info(spark, sample_data), "simple")
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(
    spread_spark, sample_data, plan_of
):
    check_plan = plan_of(checks.check_raw_due_date(spread_spark, sample_data))
    assert "LessThan(sls_due_dt,19000101)" in check_plan
    revenue_plan = plan_of(
        magnitudes.revenue_by(open_star(spread_spark, sample_data), "category")
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(sls_.*)>", revenue_plan)
    assert not re.search("sls_ord_num|_dt", read_schema)
    broadcast_exchanges = re.findall(r"\) BroadcastExchange\nInput .*", revenue_plan)
    assert all(joins.SALT_COUNT_COL in exchange for exchange in broadcast_exchanges)


def test_published_star_skips_joins_to_unused_dimensions(spark, sample_data, plan_of):
    derived_star = open_star(spark, sample_data)
    fact_df = stage(derived_star.sales().to(schemas.GOLD["fact_sales"])).rows
    published_star = Star.from_tables(
        derived_star.customers.select(), derived_star.products.select(), fact_df
    )
    assert "Join" not in plan_of(trends.sales_by_month(published_star))


@pytest.mark.parametrize("is_published", [False, True])
def test_product_report_joins_fact_at_most_twice_and_samples_it_before_joining(
    is_published, wide_spark, sample_data, plan_of, monkeypatch
):
    star = open_star(wide_spark, sample_data)
    sampled_plans = []
    if is_published:
        fact_df = stage(star.sales()).rows
        star = Star.from_tables(
            star.customers.select(), star.products.select(), fact_df
        )

    def hot_keys_spy(dfs, key):
        sampled_plans.extend(plan_of(df, "simple") for df in dfs)
        return hot_keys(dfs, key)

    monkeypatch.setattr(joins, "hot_keys", hot_keys_spy)
    report_plan = plan_of(report_products(star, AS_OF), "simple")
    assert len(re.findall(r"Join \[_slot", report_plan)) == (1 if is_published else 2)
    fact_plans = [
        plan for plan in sampled_plans if re.search("sls_|order_number", plan)
    ]
    assert fact_plans
    assert not any("Join" in plan for plan in fact_plans)


def test_monthly_reload_pushes_down_date_range_filters(spark, sample_data, plan_of):
    sales_df = open_bronze(spark, sample_data)[schemas.SALES]
    plan = plan_of(
        clean_sales_for_months(sales_df, [date(2021, 2, 1), date(2024, 7, 1)])
    )
    for month in ("202102", "202407"):
        bounds = f"(sls_order_dt,{month}01),LessThanOrEqual(sls_order_dt,{month}31)"
        assert f"GreaterThanOrEqual{bounds}" in plan
