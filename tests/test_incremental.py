"""Tests that incremental merges are idempotent and match a full load regardless of batch order."""

import re
from datetime import date, datetime

import pytest

from tallyhouse.incremental.customers import CustomerTable
from tallyhouse.incremental.fact import IncrementalFact
from tallyhouse.incremental.keys import CustomerKeys
from tallyhouse.incremental.products import ProductHistory
from tallyhouse.incremental.sales import MonthlySales
from tallyhouse.model.silver import clean_customers, clean_products, clean_sales
from tallyhouse.schemas import BRONZE, CUSTOMERS, PRODUCTS, SALES
from tests.helpers import (
    bag_of,
    make_bronze,
    make_df,
    get_last_plan,
    make_record,
    rows_of,
    make_sale,
)
from tests.odd_tables import generate_edge_case_rows

OUT_OF_ORDER_WITH_DUPLICATES = (2, 0, 2, 1, 0)


def test_customer_merges_match_full_load(spread_spark, tmp_path):
    records = generate_edge_case_rows()[CUSTOMERS]
    table = CustomerTable(spread_spark, str(tmp_path))
    for batch_id in OUT_OF_ORDER_WITH_DUPLICATES:
        table.merge(
            make_df(spread_spark, records[batch_id::3], BRONZE[CUSTOMERS]), batch_id
        )
    full_load_df = clean_customers(make_df(spread_spark, records, BRONZE[CUSTOMERS]))
    assert bag_of(table.read()) == bag_of(full_load_df)


def test_customer_merge_upserts_only_ids_in_batch(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    for batch_id, customer_ids in ((1, (1, 2)), (2, (2, 3, None))):
        records = [make_record(CUSTOMERS, cst_id=value) for value in customer_ids]
        table.merge(make_df(spark, records, BRONZE[CUSTOMERS]), batch_id)
    actions = dict(rows_of(table.changes(2).select("cst_id", "action")))
    assert actions == {1: "kept", 2: "updated", 3: "inserted"}
    assert spark.read.parquet(table.table.versions.current().path).count() == 2


def test_surrogate_keys_are_stable_and_consecutive(spread_spark, tmp_path):
    keys = CustomerKeys(spread_spark, str(tmp_path))
    for batch_id, customer_ids in (
        (1, (30, 20, 20, None)),
        (2, (40, 10, 30)),
        (2, (40, 10, 30)),
        (3, (5,)),
    ):
        keys.assign(
            make_df(
                spread_spark, [(value,) for value in customer_ids], "cst_id bigint"
            ),
            batch_id,
        )
    assert rows_of(keys.read().orderBy("customer_key")) == [
        (20, 1, 1),
        (30, 2, 1),
        (10, 3, 2),
        (40, 4, 2),
        (5, 5, 3),
    ]


def test_product_merges_match_full_load(spread_spark, tmp_path):
    versions = generate_edge_case_rows()[PRODUCTS]
    history = ProductHistory(spread_spark, str(tmp_path))
    for batch_id in OUT_OF_ORDER_WITH_DUPLICATES:
        history.merge(
            make_df(spread_spark, versions[batch_id::3], BRONZE[PRODUCTS]), batch_id
        )
    full_load_df = clean_products(make_df(spread_spark, versions, BRONZE[PRODUCTS]))
    assert bag_of(history.read()) == bag_of(full_load_df)


def test_late_arriving_version_updates_only_predecessor_end_date(spark, tmp_path):
    def make_versions_df(*start_years):
        start_dates = [year and datetime(year, 1, 1) for year in start_years]
        versions = [
            make_record(PRODUCTS, prd_key="AA-BB-P1", prd_start_dt=start)
            for start in start_dates
        ]
        return make_df(spark, versions, BRONZE[PRODUCTS])

    history = ProductHistory(spark, str(tmp_path))
    history.merge(make_versions_df(None, None, 2020, 2020, 2023), 1)
    for _ in range(2):
        history.merge(make_versions_df(2022), 2)
        assert bag_of(
            history.changes(2).select("prd_start_dt", "prd_end_dt", "action")
        ) == {
            (None, None, "kept"): 1,
            (None, date(2019, 12, 31), "kept"): 1,
            (date(2020, 1, 1), date(2019, 12, 31), "kept"): 1,
            (date(2020, 1, 1), date(2021, 12, 31), "updated"): 1,
            (date(2022, 1, 1), date(2022, 12, 31), "inserted"): 1,
            (date(2023, 1, 1), None, "kept"): 1,
        }


def test_late_arriving_sales_rewrite_only_affected_month_partitions(spark, tmp_path):
    def make_sales_df(*days):
        return make_df(
            spark, [make_sale(day=day, amount=5) for day in days], BRONZE[SALES]
        )

    def get_january_files():
        return {path for path in table.read().inputFiles() if "2024-01-01" in path}

    on_time = (20240110, 20240210, 0)
    late = (20240210, 20240310, None)
    table = MonthlySales(spark, str(tmp_path))
    table.load(make_sales_df(*on_time))
    january_files_before = get_january_files()

    summary_df = table.reload_months(
        make_sales_df(*on_time, *late), make_sales_df(*late)
    )
    assert rows_of(summary_df.orderBy("order_month")) == [
        (None, "replaced", 1, 2, 10),
        (date(2024, 1, 1), "kept", 1, 1, 5),
        (date(2024, 2, 1), "replaced", 1, 2, 10),
        (date(2024, 3, 1), "added", 0, 1, 5),
    ]
    table.reload_months(make_sales_df(*on_time, *late), make_sales_df(*late))
    table.reload_months(make_sales_df(*on_time, *late), make_sales_df())
    assert bag_of(table.read().drop("order_month")) == bag_of(
        clean_sales(make_sales_df(*on_time, *late))
    )
    assert get_january_files() == january_files_before != set()


def test_fact_load_preserves_keys_and_resolves_late_arriving_dimensions(
    spread_spark, tmp_path, monkeypatch
):
    def make_batch(customer_ids, product_numbers, *sales):
        return make_bronze(
            spread_spark,
            crm_cust_info=[
                make_record(CUSTOMERS, cst_id=customer_id)
                for customer_id in customer_ids
            ],
            crm_prd_info=[
                make_record(PRODUCTS, prd_key=f"AA-BB-{number}")
                for number in product_numbers
            ],
            crm_sales_details=sales,
        )

    def get_changes(batch_id):
        return bag_of(
            fact.changes(batch_id).select("customer_key", "product_key", "action")
        )

    def simulate_write_failure(*_):
        raise OSError("stopped after the keys were stored")

    first_batch = make_batch(
        [20],
        ["q "],
        make_sale(20, "Q"),
        make_sale(20, "Q"),
        make_sale(10, "P"),
        make_sale(None, "Q"),
    )
    second_batch = make_batch([10, 20], ["Q"], make_sale(10, "q"))
    fact = IncrementalFact(spread_spark, str(tmp_path))
    fact.load(first_batch, 1)
    resolved_files = {
        file for file in fact.read().inputFiles() if "is_waiting=false" in file
    }
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(fact.table, "patch", simulate_write_failure)
        fact.load(second_batch, 2)
    for replayed_batch, batch_id in (
        (second_batch, 2),
        (second_batch, 2),
        (first_batch, 1),
    ):
        fact.load(replayed_batch, batch_id)
    unchanged_rows = {(1, 1, "kept"): 2, (None, 1, "kept"): 1}
    assert get_changes(2) == unchanged_rows | {
        (2, None, "updated"): 1,
        (2, 1, "inserted"): 1,
    }

    fact.load(make_batch([], ["p"]), 3)
    assert get_changes(3) == unchanged_rows | {(2, 2, "updated"): 1, (2, 1, "kept"): 1}
    assert set() < resolved_files < set(fact.read().inputFiles())


def test_fact_write_plan_has_no_sort(spark, tmp_path):
    sales = [make_sale(1, None), make_sale(2, None), make_sale(1, None)]
    customers = [make_record(CUSTOMERS, cst_id=1)]
    fact = IncrementalFact(spark, str(tmp_path))
    conf_before = spark.conf.getAll
    fact.load(make_bronze(spark, crm_cust_info=customers, crm_sales_details=sales), 1)
    write_plan = get_last_plan(spark)
    assert "is_waiting" in write_plan
    assert not re.search(r"\) Sort\b", write_plan)
    assert bag_of(fact.read().select("customer_key")) == {(1,): 2, (None,): 1}
    assert spark.conf.getAll == conf_before
