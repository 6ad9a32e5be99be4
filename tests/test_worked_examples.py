"""Tests for analytics and quality checks on small datasets with hand-calculated results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyhouse.analytics import customers, rankings, trends
from tallyhouse.analytics.backlog import daily_order_backlog
from tallyhouse.analytics.bridge import revenue_bridge
from tallyhouse.model.cleansing import SOURCE_CODES
from tallyhouse.model.reports import Bands, report_customers, report_products
from tallyhouse.model.silver import clean_layer, clean_sales
from tallyhouse.quality import reconciliation
from tallyhouse.quality.impact import measure_cleansing_impact
from tallyhouse.quality.silver_checks import SilverChecks
from tallyhouse.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from tests.helpers import (
    AS_OF,
    make_bronze,
    make_record,
    rows_of,
    make_sale,
    make_star,
    collect_column,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def shop(spark, *order_lines):
    """Build a star schema with customers 1 to 4, tent products A to D and the given order lines."""
    return make_star(
        spark,
        crm_cust_info=[
            make_record(CUSTOMERS, cst_id=customer_id) for customer_id in range(1, 5)
        ],
        crm_prd_info=[
            make_record(PRODUCTS, prd_key=f"SH-TE-{name}", prd_nm=name)
            for name in "ABCD"
        ],
        erp_px_cat_g1v2=[("SH_TE", "Shelter", "Tents", "No")],
        crm_sales_details=order_lines,
    )


def make_silver_checks(spark, **tables):
    bronze = make_bronze(spark, **tables)
    return SilverChecks(bronze, clean_layer(bronze, AS_OF), AS_OF)


def make_order_line(order_date, ship_date, due=None, order="SO1", amount=1):
    return (order, "A", 1, order_date, ship_date, due, amount, 1, amount)


@pytest.fixture
def flawed():
    """Customer 1 has two locations, customer 2 has no sales, and product B has two categories."""
    return {
        CUSTOMERS: [make_record(CUSTOMERS, cst_id=n, cst_key=f"CN{n}") for n in (1, 2)],
        LOCATIONS: [("CN-1", "DE"), ("CN-1", "US")],
        PRODUCTS: [
            make_record(PRODUCTS, prd_key=key)
            for key in ("SH-TE-A", "SH-TE-B", "XX-XX-B")
        ],
        "erp_px_cat_g1v2": [("SH_TE", "Shelter", "Tents", "No")],
        SALES: [
            make_sale(1, "A", 20240105, 10),
            make_sale(9, "A", 20240106, 20),
            ("SO2", "Z", None, 20240230, None, None, None, 2, 7),
        ],
    }


def test_cohort_retention(spark):
    star = shop(
        spark,
        *(make_sale(1, "A", day, 10) for day in (20240105, 20240131, 20240301)),
        make_sale(2, "A", 20240110, 5),
        make_sale(3, "A", 20240201, 7),
        make_sale(9, "A", 20240101, 99),
        make_sale(4, "A", None, 99),
    )
    assert sorted(rows_of(customers.cohort_retention(star))) == [
        (JANUARY, 0, 2, 2, 1.0, 25),
        (JANUARY, 2, 2, 1, 0.5, 10),
        (FEBRUARY, 0, 1, 1, 1.0, 7),
    ]


def test_segment_migration_at_spend_and_lifespan_thresholds(spark):
    star = shop(
        spark,
        make_sale(1, "A", 20220601, 5000),
        make_sale(1, "A", 20230601, 1),
        make_sale(2, "A", 20220601, 1),
        make_sale(2, "A", 20230701, 1),
        make_sale(3, "A", 20230101, 5001),
    )
    assert set(rows_of(customers.segment_migration(star, 2022, 2023))) == {
        (2022, customers.NO_SEGMENT, "Regular", 2),
        (2023, "Regular", "VIP", 1),
        (2023, "Regular", "NEW", 1),
        (2023, customers.NO_SEGMENT, "NEW", 1),
    }


def test_layer_reconciliation(spark, flawed):
    raw_sales_df = make_bronze(spark, **flawed)[SALES]
    assert rows_of(
        reconciliation.reconcile_layers(raw_sales_df, make_star(spark, **flawed))
    ) == [
        (None, 1, 0, 1, 14, 1, 14, 14),
        (JANUARY, 2, 30, 0, 30, 3, 40, 20),
    ]


def test_star_integrity(spark, flawed):
    raw_sales_df = make_bronze(spark, **flawed)[SALES]
    assert dict(
        rows_of(
            reconciliation.count_integrity_violations(
                make_star(spark, **flawed), raw_sales_df
            )
        )
    ) == {
        "repeated_customer_id": 1,
        "repeated_product_number": 1,
        "product_without_category": 1,
        "sale_without_customer": 2,
        "sale_without_product": 1,
        "multiplied_sales": 1,
        "customer_without_sale": 1,
        "product_without_sale": 2,
    }


def test_source_match_coverage(spark):
    bronze = make_bronze(
        spark,
        crm_cust_info=[
            make_record(CUSTOMERS, cst_id=n, cst_key=f"cn{n} ") for n in (1, 2)
        ],
        erp_cust_az12=[("NASCN1", None, None), ("CN3", None, None), (None, None, None)],
        erp_loc_a101=[("CN-1", "DE"), ("CN-2", "DE"), ("CN-2", "US")],
    )
    mismatches_df = reconciliation.find_customer_mismatches(clean_layer(bronze, AS_OF))
    assert sorted(rows_of(mismatches_df)) == [("CN2", 1, 0, 2), ("CN3", 0, 1, 0)]


def test_cleansing_impact(spark):
    erp_customers = [
        ("NASCN1", date(2025, 1, 2), None),
        ("CN2", AS_OF, "f"),
        (None, None, "Male"),
    ]
    impact_df = measure_cleansing_impact(
        make_bronze(spark, erp_cust_az12=erp_customers), AS_OF
    )
    assert sorted(rows_of(impact_df.filter("row_count > 0").drop("table_name"))) == [
        ("bdate", 3, 0, 1, 0),
        ("cid", 3, 0, 0, 1),
        ("gen", 3, 1, 0, 1),
    ]


def test_shipping_times(spark):
    ship_dates = (20240110, 20240112, 20240122, 20240109, None)
    star = shop(
        spark, *(make_order_line(20240110, day, due=20240112) for day in ship_dates)
    )
    assert rows_of(trends.shipping_times_by_month(star)) == [(JANUARY, 3, 2.0, 11.0, 1)]


def test_rankings_break_ties_by_ascending_name_or_key(spark):
    tied_sales = (
        make_sale(customer, product, amount=5)
        for customer, product in zip((3, 2, 1), "CBA")
    )
    star = shop(spark, make_sale(4, "D", amount=9), *tied_sales)
    ranked_df = rankings.ranked_products(star, 3).select(
        "rank_products", "product_name"
    )
    assert rows_of(ranked_df) == [(1, "D"), (2, "A"), (3, "B")]
    assert rows_of(rankings.top_by_revenue(star, "product_name", 2)) == [
        ("D", 9),
        ("A", 5),
    ]
    assert rows_of(rankings.bottom_by_revenue(star, "product_name", 2)) == [
        ("A", 5),
        ("B", 5),
    ]
    assert collect_column(rankings.ranked_customers(star, 3), "customer_key") == [
        4,
        1,
        2,
    ]
    assert collect_column(rankings.least_active_customers(star, 2), "customer_key") == [
        1,
        2,
    ]


def test_cost_due_date_and_birthdate_checks_at_boundary_values(spark):
    due_dates = (None, 0, 19000100, 19000101, 20221301, 20500101, 20500102)
    checks = make_silver_checks(
        spark,
        crm_prd_info=[make_record(PRODUCTS, prd_cost=cost) for cost in (-1, 0, None)],
        crm_sales_details=[make_record(SALES, sls_due_dt=due) for due in due_dates],
        erp_cust_az12=[
            (None, day, None) for day in (date(1923, 12, 31), date(1924, 1, 1), AS_OF)
        ],
    )
    assert collect_column(checks.product_cost(), "prd_cost") == [-1]
    assert collect_column(checks.raw_due_date(), "sls_due_dt") == [
        None,
        19000100,
        20500102,
    ]
    assert collect_column(checks.birthdate_range(), "bdate") == [date(1923, 12, 31)]


def test_date_order_checks_at_boundary_values(spark):
    start_times = {
        1: datetime(2024, 1, 1),
        2: datetime(2024, 1, 1, 9),
        3: datetime(2024, 1, 2),
    }
    checks = make_silver_checks(
        spark,
        crm_prd_info=[
            make_record(PRODUCTS, prd_id=n, prd_start_dt=ts)
            for n, ts in start_times.items()
        ],
        crm_sales_details=[
            make_order_line(20240110, 20240110, 20240110, "same day"),
            make_order_line(20240110, None, 20240109, "due early"),
            make_order_line(20240110, 20240109, 20240111, "shipped early"),
            make_order_line(None, 20240109, 20240101, "undated"),
        ],
    )
    assert collect_column(checks.product_date_order(), "prd_id") == [1]
    assert collect_column(checks.sales_date_order(), "sls_ord_num") == [
        "due early",
        "shipped early",
    ]


def test_sales_arithmetic_flags_amounts_still_inconsistent_after_cleansing(spark):
    reconcilable = [(6, 2, 3), (7, 2, 3), (6, 2, None)]
    amounts = [*reconcilable, (7, 2, None), (7, 2, 0), (6, -2, 3), (6, None, 3)]
    checks = make_silver_checks(
        spark, crm_sales_details=[(None,) * 6 + measures for measures in amounts]
    )
    assert rows_of(checks.sales_arithmetic()) == [
        (0, 2, 3),
        (6, None, 3),
        (6, -2, 3),
        (7, 2, 3),
    ]


def test_revenue_bridge(spark):
    def make_line(product, year, quantity, price):
        return (
            "SO1",
            product,
            1,
            year * 10000 + 101,
            None,
            None,
            None,
            quantity,
            price,
        )

    star = shop(
        spark,
        *(
            make_line("A", 2021, 2, 10),
            make_line("A", 2021, 1, 5),
            make_line("B", 2021, 1, 7),
        ),
        *(
            make_line("A", 2022, -4, 11),
            make_line("C", 2022, 1, 3),
            make_line("D", 2022, 0, 9),
        ),
        make_line("A", 2024, 1, 8),
    )
    assert sorted(rows_of(revenue_bridge(star))) == [
        (2022, "Shelter", 32, 3, 7, 8, 11, 47),
        (2023, "Shelter", 47, 0, 47, 0, 0, 0),
        (2024, "Shelter", 0, 8, 0, 0, 0, 8),
    ]


def test_backlog_counts_distinct_orders_per_day_and_fills_date_gaps(spark):
    order_lines = [
        make_order_line(20240101, 20240103, amount=10),
        make_order_line(20240102, 20240104, amount=20),
        make_order_line(20240106, None, amount=30),
        make_order_line(20240102, 20240102, order="SO2", amount=40),
        make_order_line(20240106, 20240120, order=None, amount=None),
        make_order_line(20240102, 20240101, order="shipped early"),
        make_order_line(20240108, None, order="not yet ordered"),
    ]
    cleaned_df = clean_sales(make_bronze(spark, crm_sales_details=order_lines)[SALES])
    backlog = sorted(rows_of(daily_order_backlog(cleaned_df, date(2024, 1, 7))))
    assert [(day.day, *metrics) for day, *metrics in backlog] == [
        (1, 1, 0, 1, 1, 10),
        (2, 2, 1, 2, 1, 30),
        (3, 0, 1, 1, 1, 20),
        (4, 0, 1, 0, 0, 0),
        (5, 0, 0, 0, 0, 0),
        (6, 2, 0, 2, 1, 30),
        (7, 0, 0, 2, 1, 30),
    ]


def test_code_mappings_and_bands_can_be_overridden(spark):
    bronze = make_bronze(spark, erp_loc_a101=[("1", "fr"), ("2", "DE")])
    silver = clean_layer(
        bronze, AS_OF, replace(SOURCE_CODES, countries={"FR": "France"})
    )
    assert collect_column(silver[LOCATIONS], "cntry") == ["France", "DE"]
    star = shop(spark, make_sale(1, "A", 20240101, 9))
    bands = Bands({64: "working"}, "other", {9: "top"}, "rest")
    assert collect_column(report_customers(star, AS_OF, bands=bands), "age_group") == [
        "other"
    ]
    assert collect_column(
        report_products(star, AS_OF, bands), "product_performance"
    ) == ["top"]
