"""Test the business rules against small handcrafted datasets with known results."""

from datetime import date, datetime

from tallyhouse import schemas
from tallyhouse.analytics import customers, magnitudes, products, trends
from tallyhouse.model import silver
from tallyhouse.model.reports import report_customers, report_products
from tallyhouse.model.star import Star
from tallyhouse.operators.checks import find_untrimmed_rows
from tallyhouse.quality.silver_checks import SilverChecks
from tallyhouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from tests.helpers import (
    AS_OF,
    bag_of,
    make_bronze,
    make_df,
    make_record,
    rows_of,
    make_sale,
    make_star,
    collect_column,
)


def clean_feed(spark, feed, rows):
    return silver.clean_layer(make_bronze(spark, **{feed: rows}), AS_OF)[feed]


def customer(number, **values):
    return make_record(CUSTOMERS, cst_id=number, cst_key=f"CN{number}", **values)


def make_product(number, category="AA-BB", **values):
    return make_record(
        PRODUCTS, **{"prd_key": f"{category}-{number}", "prd_nm": number, **values}
    )


def test_amount_and_price_corrections_both_use_raw_values(spark):
    expected_by_input = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (0, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (20, 2, None): (20, 10),
        (20, 2, -10): (20, 10),
        (25, 2, None): (25, 12),
        (50, 2, -10): (20, 25),
        (20, 2, 0): (0, 10),
        (-20, 2, None): (None, 10),
        (None, 2, None): (None, None),
        (20, 0, None): (20, None),
        (20, -2, 10): (20, 10),
        (1, -(2**31), -(2**31)): (2**62, 0),
        (-(2**31), -1, None): (None, 2**31),
    }
    sales = [
        make_record(SALES, sls_sales=s, sls_quantity=q, sls_price=p)
        for s, q, p in expected_by_input
    ]
    result = clean_feed(spark, SALES, sales).select("sls_sales", "sls_price")
    assert rows_of(result) == list(expected_by_input.values())


def test_deduplication_keeps_latest_record_and_breaks_ties_on_raw_text(spark):
    latest_date = date(2024, 2, 1)
    records = [
        customer(1, cst_firstname="Old", cst_create_date=date(2024, 1, 1)),
        customer(1, cst_firstname="Ada", cst_create_date=latest_date),
        customer(
            1, cst_firstname=" Zoe ", cst_gndr="Female", cst_create_date=latest_date
        ),
        customer(1, cst_firstname="Undated"),
        customer(2, cst_marital_status=" m", cst_gndr="f "),
        make_record(CUSTOMERS, cst_firstname="Nobody"),
    ]
    assert rows_of(clean_feed(spark, CUSTOMERS, records).orderBy("cst_id")) == [
        (1, "CN1", "Zoe", None, "n/a", "n/a", latest_date),
        (2, "CN2", None, None, "Married", "Female", None),
    ]


def test_product_version_ends_day_before_next_version_of_same_compound_key(spark):
    versions = [
        make_product("X-1", prd_id=1, prd_line="S ", prd_start_dt=datetime(2023, 3, 1)),
        make_product("X-1", prd_id=2, prd_cost=-5, prd_start_dt=datetime(2024, 3, 1)),
        make_product("X-1", prd_id=3, prd_start_dt=datetime(2024, 3, 1, 12)),
        make_product("X-1", "CC-DD", prd_id=4, prd_start_dt=datetime(2020, 1, 1)),
    ]
    assert rows_of(
        clean_feed(spark, PRODUCTS, versions).drop("prd_nm").orderBy("prd_id")
    ) == [
        (1, "AA_BB", "X-1", 0, "Other sales", date(2023, 3, 1), date(2024, 2, 29)),
        (2, "AA_BB", "X-1", -5, "na", date(2024, 3, 1), date(2024, 2, 29)),
        (3, "AA_BB", "X-1", 0, "na", date(2024, 3, 1), None),
        (4, "CC_DD", "X-1", 0, "na", date(2020, 1, 1), None),
    ]


def test_erp_records_are_normalized_to_crm_format(spark):
    demographics = [("nasNAS1", AS_OF, " male"), (" NAS1", date(2025, 1, 2), "")]
    locations = [("C-N-1", " usa"), (None, " "), ("CN_1", "france ")]
    assert rows_of(clean_feed(spark, DEMOGRAPHICS, demographics)) == [
        ("NAS1", AS_OF, "Male"),
        (" NAS1", None, "n/a"),
    ]
    assert rows_of(clean_feed(spark, LOCATIONS, locations)) == [
        ("CN1", "United States"),
        (None, "n/a"),
        ("CN_1", "france"),
    ]


def test_missing_gender_falls_back_to_erp_only_when_enabled(spark):
    bronze = make_bronze(
        spark,
        crm_cust_info=[customer(1), customer(2, cst_gndr="M"), customer(3)],
        erp_cust_az12=[("CN1", None, "F"), ("CN2", None, "F")],
    )

    def collect_genders(fallback):
        star = Star.from_silver(
            silver.clean_layer(bronze, AS_OF), erp_gender_fallback=fallback
        )
        return collect_column(star.customers.select().orderBy("customer_key"), "gender")

    assert collect_genders(fallback=False) == ["n/a", "Male", "n/a"]
    assert collect_genders(fallback=True) == ["Female", "Male", "n/a"]


def test_duplicate_dimension_keys_fan_out_and_unmatched_sales_are_kept(spark):
    star = make_star(
        spark,
        crm_cust_info=[customer(1)],
        erp_loc_a101=[("CN-1", "US"), ("cn-1 ", "DE")],
        crm_prd_info=[make_product("P1")],
        crm_sales_details=[
            make_sale(1, "p1 ", amount=10),
            make_sale(404, " P1", amount=7),
        ],
    )
    fact_df = star.sales("customer_key", "country", "product_key", "sales_amount")
    assert bag_of(fact_df) == {
        (1, "Germany", 1, 10): 1,
        (2, "United States", 1, 10): 1,
        (None, None, None, 7): 1,
    }
    assert bag_of(star.sales("sales_amount")) == {(10,): 2, (7,): 1}


def test_customer_segment_boundaries(spark):
    last_order_date_by_lifespan = {
        0: 20230131,
        11: 20231231,
        12: 20240101,
        13: 20240201,
    }
    expected = [
        (5001, 12, "VIP", "VIP"),
        (5000, 12, "Regular", "Regular"),
        (10, 0, "Regular", "NEW"),
        (5000, 13, "NEW", "Regular"),
        (5001, 11, "NEW", "NEW"),
    ]
    sales = [
        make_sale(customer_id, None, order_date, amount)
        for customer_id, (spend, months, *_) in enumerate(expected)
        for order_date, amount in (
            (20230131, 1),
            (last_order_date_by_lifespan[months], spend - 1),
        )
    ]
    star = make_star(
        spark, crm_cust_info=[*map(customer, range(5))], crm_sales_details=sales
    )
    segments_df = (
        customers.customer_segments(star).orderBy("customer_key").drop("customer_key")
    )
    assert rows_of(segments_df) == expected


def test_customer_report(spark):
    star = make_star(
        spark,
        crm_cust_info=[customer(1, cst_lastname="Lund"), customer(2)],
        erp_cust_az12=[("NASCN1", date(2005, 12, 31), None)],
        crm_prd_info=[make_product("P1")],
        crm_sales_details=[
            make_sale(1, "P1", 20240131, 10, "SO1"),
            make_sale(1, "P1", 20240301, 15, "SO2"),
            make_sale(2, "P1", 0, 99),
            make_sale(404, "P9", 20241231, 5, None),
        ],
    )
    report_df = report_customers(star, AS_OF)
    assert (
        report_df.dtypes == make_df(spark, [], schemas.GOLD["report_customers"]).dtypes
    )
    assert rows_of(report_df.orderBy("customer_key")) == [
        (None, None, " ", None, "50 and above", "Regular", date(2024, 12, 31))
        + (1, 0, 5, 1, 0, 0, None, 5),
        (1, "CN1", " Lund", 20, "20 - 29", "Regular", date(2024, 3, 1))
        + (10, 2, 25, 2, 1, 2, 12, 12),
    ]


def test_product_report_assigns_tier_per_price_and_merges_duplicate_products(spark):
    star = make_star(
        spark,
        crm_prd_info=[make_product("P1"), make_product("P2", "CC-DD")],
        erp_px_cat_g1v2=[
            ("CC_DD", "Sleep", "Mats", "No"),
            ("CC_DD", "Rest", "Mats", "No"),
        ],
        crm_sales_details=[
            *(
                make_sale(product="P1", amount=price)
                for price in (199_999, 200_000, 500_000)
            ),
            make_sale(product="P2", amount=10),
        ],
    )
    report_df = report_products(star, AS_OF).orderBy("product_name", "price")
    columns = ("product_name", "total_orders", "total_sales", "product_performance")
    assert rows_of(report_df.select(*columns)) == [
        ("P1", 1, 199_999, "low-performer"),
        ("P1", 1, 200_000, "Mid-RAGE"),
        ("P1", 1, 500_000, "High-performer"),
        ("P2", 1, 20, "low-performer"),
    ]


def test_cost_bands_include_upper_bound(spark):
    costs = (None, 99, 100, 500, 501, 1000, 1001)
    star = make_star(
        spark, crm_prd_info=[make_product(f"P{cost}", prd_cost=cost) for cost in costs]
    )
    assert dict(rows_of(magnitudes.product_cost_bands(star))) == {
        "BELOW 100": 2,
        "100 - 500": 2,
        "500 - 1000": 2,
        "Above 1000": 1,
    }


def test_yearly_metrics_truncate_averages_and_skip_years_without_sales(spark):
    sales = [
        make_sale(1, "P1", 20200101, 1),
        make_sale(1, "P1", 20200102, 2),
        make_sale(1, "P1", 20220101, 4),
    ]
    star = make_star(spark, crm_prd_info=[make_product("P1")], crm_sales_details=sales)
    assert collect_column(trends.running_sales_yearly(star), "moving_average") == [1, 2]
    assert rows_of(trends.product_yearly_performance(star)) == [
        (2020, "P1", 3, 3, 0, "Avg", None, None, "No Change"),
        (2022, "P1", 4, 3, 1, "Above Avg", 3, 1, "Increase"),
    ]


def test_rolling_sales_fill_missing_dates_and_count_only_customers_in_window(spark):
    sales = [
        make_sale(1, None, 20240101, 6),
        make_sale(2, None, 20240102, 3),
        make_sale(1, None, 20240105, None),
    ]
    star = make_star(
        spark, crm_cust_info=[customer(1), customer(2)], crm_sales_details=sales
    )
    daily_df = (
        trends.rolling_daily_sales(star, days=2)
        .orderBy("order_date")
        .drop("order_date")
    )
    assert rows_of(daily_df) == [
        (6, 6, 6.0, 1),
        (3, 9, 4.5, 2),
        (0, 3, 1.5, 1),
        (0, 0, 0.0, 0),
        (0, 0, 0.0, 1),
    ]


def test_margin_uses_cost_as_of_order_date(spark):
    versions = [
        make_product("P1", prd_cost=4, prd_start_dt=datetime(2023, 1, 1)),
        make_product("P1", prd_cost=9, prd_start_dt=datetime(2024, 1, 1)),
        make_product("P1", prd_cost=6, prd_start_dt=datetime(2024, 1, 1, 8)),
    ]
    sales = [
        make_sale(1, "P1", order_date, 10)
        for order_date in (20221231, 20231231, 20240101)
    ]
    margins_df = products.margin_at_order_date(
        clean_feed(spark, SALES, sales), clean_feed(spark, PRODUCTS, versions)
    )
    assert collect_column(margins_df.orderBy("order_year"), "margin") == [None, 6, 4]


def test_key_and_whitespace_checks_flag_uncleaned_records(spark):
    bronze = make_bronze(
        spark,
        crm_cust_info=[
            make_record(CUSTOMERS, cst_id=1, cst_key=" a"),
            make_record(CUSTOMERS, cst_id=1, cst_key="a "),
            make_record(CUSTOMERS, cst_key="b"),
        ],
    )
    checks = SilverChecks(bronze, bronze, AS_OF)
    assert bag_of(checks.customer_key()) == {(1, 2): 1, (None, 1): 1}
    assert rows_of(checks.customer_spaces()) == [(1, " a")]
    assert (
        find_untrimmed_rows(bronze[CUSTOMERS], ["cst_key"], trailing=True).count() == 2
    )
