"""Tests for the warehouse load jobs, from CSV to catalog tables, including reruns and failures."""

import json
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.analytics import magnitudes, trends
from tallyhouse.incremental.customers import CustomerTable
from tallyhouse.model import reports
from tallyhouse.model.silver import clean_layer
from tallyhouse.plans.index import get_named_queries, get_sql_statements
from tallyhouse.plans.inputs import open_bronze, open_silver
from tallyhouse.runtime.filesystem import Location
from tallyhouse.sources.tables import Versions, write_rows
from tallyhouse.sources.validation import LOADED
from tallyhouse.warehouse import jobs, summaries
from tallyhouse.warehouse.audit import LoadError
from tallyhouse.warehouse.store import REPORTS, Warehouse, get_outcome_folder
from tests.deliveries import FILES, SALES_FILE, write_delivery
from tests.helpers import (
    AS_OF,
    assert_same_result,
    bag_of,
    make_bronze,
    make_df,
    make_record,
    rows_of,
    run_sql,
    make_sale,
    collect_column,
)


def get_latest_statuses(warehouse, layer):
    """Return the latest attempt's table statuses in load order, followed by the layer status."""
    audit_df = warehouse.audit_table(layer).read()
    latest_df = audit_df.filter(f"attempt = {max(collect_column(audit_df, 'attempt'))}")
    return collect_column(
        latest_df.orderBy(latest_df.load_order.asc_nulls_last()), "status"
    )


def make_unreadable_df(df):
    """Return a DataFrame with the same schema that fails when a task evaluates it."""
    return df.filter("assert_true(spark_partition_id() < 0) IS NULL")


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a warehouse refreshed with an older delivery and then with the current one."""
    base_dir = tmp_path_factory.mktemp("refresh")
    older_files = {**FILES, SALES_FILE: ["SO0,T-1,1,20230101,0,0,7,1,7"] * 5}
    warehouse = Warehouse(spark, str(base_dir / "the team's warehouse"), "refreshed_")
    jobs.refresh(write_delivery(base_dir / "older", older_files), warehouse, AS_OF)
    assert spark.table("refreshed_gold.fact_sales").count() == 5
    jobs.refresh(write_delivery(base_dir / "current"), warehouse, AS_OF)
    return warehouse


def test_catalog_tables_contain_only_current_delivery(spark, refreshed):
    revenue_df = spark.sql("""
        SELECT first_name, country, category, sum(sales_amount)
        FROM refreshed_gold.fact_sales
        JOIN refreshed_gold.dim_customers USING (customer_key)
        JOIN refreshed_gold.dim_products USING (product_key)
        GROUP BY ALL ORDER BY ALL
        """)
    assert rows_of(revenue_df) == [
        ("Ada", "Germany", "Shelter", 200),
        ("Bo", "United States", "Shelter", 100),
    ]


def test_status_report_includes_row_counts_checks_and_metrics(refreshed):
    report = {
        name: value for _, name, value in rows_of(summaries.status_report(refreshed))
    }
    assert len(report) == 35
    assert report["bronze.crm_sales_details"] == report["gold.fact_sales"] == 2
    assert (report["sales_date_order"], report["raw_due_date"]) == (1, 0)
    assert report["Total Sales"] == 300


def test_rejected_lines_and_quality_findings_are_stored(refreshed):
    assert rows_of(refreshed.quarantine()) == [
        (SALES_FILE, 4, schemas.SALES, "bad_number", FILES[SALES_FILE][2])
    ]
    [(check, row_json)] = rows_of(refreshed.quality("findings"))
    assert (check, json.loads(row_json)["sls_ord_num"]) == ("sales_date_order", "SO2")
    domains = rows_of(refreshed.quality("value_domains"))
    assert (schemas.CATEGORIES, "maintenance", "Yes", 1) in domains


def test_audit_records_duration_for_every_table_and_layer(refreshed):
    second_attempt_df = refreshed.audit().filter(
        "attempt = 2 AND status = 'loaded' AND seconds > 0"
    )
    assert dict(rows_of(second_attempt_df.groupBy("layer").count())) == {
        "bronze": 7,
        "silver": 7,
        "quality": 3,
        "gold": 6,
    }


def test_superseded_folders_belong_to_older_delivery(refreshed):
    folders = refreshed.superseded()
    assert len(folders) == 14
    assert all(folder.endswith("version=1") for folder in folders)


def test_failed_publish_preserves_previous_gold_version(refreshed):
    before = {name: bag_of(df) for name, df in refreshed.gold().items()}
    silver = refreshed.silver()
    broken = silver.with_table(
        schemas.SALES, make_unreadable_df(silver[schemas.SALES])
    ).with_table(schemas.CUSTOMERS, silver[schemas.CUSTOMERS].filter("cst_id = 2"))
    with pytest.raises(LoadError, match="gold.fact_sales"):
        jobs.publish_gold(refreshed, AS_OF, broken)
    expected_statuses = [
        "discarded",
        "discarded",
        "failed",
        "skipped",
        "skipped",
        "failed",
    ]
    assert get_latest_statuses(refreshed, "gold") == expected_statuses
    assert {name: bag_of(df) for name, df in refreshed.gold().items()} == before
    assert (
        bag_of(refreshed.catalog.table("gold", "dim_customers"))
        == before["dim_customers"]
    )


def test_stored_tables_can_be_registered_under_new_schema_prefix(spark, refreshed):
    reopened = Warehouse(spark, refreshed.root.path, "reopened_")
    assert reopened.catalog.inventory().count() == 0
    reopened.register()
    assert bag_of(reopened.catalog.inventory()) == bag_of(refreshed.catalog.inventory())


def test_loads_stop_at_first_failure_and_complete_on_rerun(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "restarted_")
    failed_run_statuses = [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
        "failed",
    ]

    without_sales = {name: lines for name, lines in FILES.items() if name != SALES_FILE}
    with pytest.raises(LoadError, match="bronze.crm_sales_details"):
        jobs.load_bronze(write_delivery(tmp_path / "source", without_sales), warehouse)
    assert get_latest_statuses(warehouse, "bronze") == failed_run_statuses
    assert warehouse.bronze()[schemas.CUSTOMERS].count() == 2
    with pytest.raises(FileNotFoundError):
        warehouse.bronze()[schemas.LOCATIONS]

    jobs.load_bronze(write_delivery(tmp_path / "source"), warehouse)
    assert [warehouse.bronze()[feed].count() for feed in schemas.BRONZE] == [
        2,
        1,
        2,
        1,
        2,
        1,
    ]

    bronze = warehouse.bronze()
    broken = bronze.with_table(schemas.SALES, make_unreadable_df(bronze[schemas.SALES]))
    with pytest.raises(LoadError, match="silver.crm_sales_details"):
        jobs.load_silver(warehouse, AS_OF, bronze=broken)
    assert get_latest_statuses(warehouse, "silver") == failed_run_statuses

    jobs.load_silver(warehouse, AS_OF)
    assert get_latest_statuses(warehouse, "silver") == ["loaded"] * 7
    assert [warehouse.silver()[feed].count() for feed in schemas.BRONZE] == [
        2,
        1,
        2,
        1,
        2,
        1,
    ]


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA taken_gold LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("taken_gold.fact_sales")
    catalog = Warehouse(spark, str(tmp_path), "taken_").catalog
    with pytest.raises(RuntimeError, match="another schema prefix"):
        catalog.expose("gold", {"fact_sales": Location(spark, str(tmp_path / "ours"))})
    assert spark.table("taken_gold.fact_sales").count() == 3


@pytest.fixture(scope="module")
def published(spark, odd_data, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("published")), "published_"
    )
    jobs.publish_gold(warehouse, AS_OF, open_silver(spark, odd_data))
    return warehouse.root.path


def test_incremental_table_can_replace_silver_table(spark, refreshed, tmp_path):
    customers = CustomerTable(spark, str(tmp_path / "customers"))
    customers.merge(refreshed.bronze()[schemas.CUSTOMERS], delivery=1)
    renamed = make_record(
        schemas.CUSTOMERS, cst_id=2, cst_firstname="Bob", cst_create_date=AS_OF
    )
    customers.merge(
        make_df(spark, [renamed], schemas.BRONZE[schemas.CUSTOMERS]), delivery=2
    )

    target = Warehouse(spark, str(tmp_path / "warehouse"), "maintained_")
    silver = refreshed.silver().with_table(schemas.CUSTOMERS, customers.read())
    jobs.publish_gold(target, AS_OF, silver)
    assert rows_of(
        magnitudes.revenue_by(target.star(), "first_name", "product_line")
    ) == [
        ("Ada", "Mountain", 200),
        ("Bob", "Mountain", 100),
    ]
    running_sales_df = trends.running_sales(target.star(), quarter_to_date="quarter")
    assert collect_column(running_sales_df, "quarter_to_date") == [200, 300]


def test_fact_sales_files_are_sorted_by_order_date(spark, published):
    for file in Warehouse(spark, published).gold()["fact_sales"].inputFiles():
        dates = collect_column(
            spark.read.parquet(file).dropna(subset="order_date"), "order_date"
        )
        assert dates == sorted(dates)


@pytest.fixture(scope="module")
def loaded(spark, odd_data, tmp_path_factory):
    """Return a warehouse with all three layers, using the `odd_data` extracts as bronze."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")), "loaded_")
    for feed, columns in schemas.BRONZE.items():
        version = warehouse.versions("bronze", feed).begin()
        write_rows(
            open_bronze(spark, odd_data)[feed],
            columns,
            get_outcome_folder(version, LOADED),
        )
        Versions.commit(version)
    jobs.load_silver(warehouse, AS_OF)
    jobs.publish_gold(warehouse, AS_OF)
    return warehouse


@pytest.mark.parametrize(
    "name",
    [
        "key_metrics",
        "revenue_by_customer",
        "top_products_by_country",
        "cohort_retention",
        "sales_cube",
        "report_products",
    ],
)
def test_query_results_match_for_published_and_derived_star(
    name, spread_spark, odd_data, published
):
    expected = run_sql(get_sql_statements()[name], odd_data)
    assert_same_result(get_named_queries()[name](spread_spark, published), expected)


def test_queries_fall_back_to_derived_star_when_first_publish_fails(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "unpublished_")
    jobs.load_bronze(write_delivery(tmp_path / "source"), warehouse)
    silver = open_silver(spark, warehouse.root.path)
    broken = silver.with_table(schemas.SALES, make_unreadable_df(silver[schemas.SALES]))
    with pytest.raises(LoadError):
        jobs.publish_gold(warehouse, AS_OF, broken)
    assert rows_of(get_named_queries()["total_sales"](spark, warehouse.root.path)) == [
        (300,)
    ]


def test_refresh_reports_applies_as_of_date_without_rewriting_star(loaded):
    def collect_reports():
        return [bag_of(loaded.catalog.table("gold", name)) for name in REPORTS]

    later_date = date(2031, 7, 15)
    star = loaded.star()
    initial_reports = collect_reports()
    expected = [bag_of(getattr(reports, name)(star, later_date)) for name in REPORTS]
    for _ in range(2):
        jobs.refresh_reports(loaded, later_date)
        assert collect_reports() == expected != initial_reports
    loaded.register()
    assert collect_reports() == expected
    jobs.refresh_reports(loaded, AS_OF)
    assert collect_reports() == initial_reports
    assert loaded.star().lines.inputFiles() == star.lines.inputFiles()
    assert sum("/reports/" in folder for folder in loaded.superseded()) == 2


def test_gate_sales_lists_all_violations_and_overwrites_both_tables_on_rerun(
    spark, tmp_path
):
    valid = make_sale(1, "p1 ", 20240101, 5)
    invalid = ("SO2", "P9", 9, 20240102, 20240101, 0, 5, 0, 5)
    lookup_tables = {
        schemas.CUSTOMERS: [make_record(schemas.CUSTOMERS, cst_id=1)],
        schemas.PRODUCTS: [
            make_record(schemas.PRODUCTS, prd_key=f"{c}A-BB-P1") for c in "XY"
        ],
    }
    warehouse = Warehouse(spark, str(tmp_path), "gated_")
    all_reasons = "raw_due_date,sales_date_order,sales_arithmetic,sale_without_customer,sale_without_product"
    for lines, expected_reasons in (
        ([valid, valid, invalid], [all_reasons]),
        ([valid, valid], []),
    ):
        bronze = make_bronze(spark, crm_sales_details=lines, **lookup_tables)
        jobs.gate_sales(warehouse, bronze, clean_layer(bronze, AS_OF))
        assert collect_column(warehouse.gated_sales("accepted"), "reasons") == [
            None,
            None,
        ]
        assert (
            collect_column(warehouse.gated_sales("quarantined"), "reasons")
            == expected_reasons
        )


def test_csv_load_avoids_scratch_copy_and_preserves_rejected_line_numbers(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    # Synthetic input with deliberately malformed lines.
    lines = [
        "" if n % 5 == 0 else "a,b,c" if n % 7 == 0 else f"CN-{n},Perú"
        for n in range(150)
    ]
    files = {
        "source_erp/loc_a101 a+b.csv": lines,
        "source_erp/LOC_A101.csv": lines[::-1],
    }
    source = write_delivery(tmp_path / "source", files | {SALES_FILE: []})
    warehouse = Warehouse(session, str(tmp_path / "warehouse"), "split_")
    scratch = Location(spark, str(tmp_path / "scratch"))
    monkeypatch.setattr(
        "tallyhouse.runtime.scratch.shared_folder", lambda _: scratch.path
    )
    jobs.load_bronze(source, warehouse, [schemas.SALES, schemas.LOCATIONS])
    assert not scratch.names()

    assert warehouse.bronze()[schemas.SALES].count() == 0
    valid_rows = [tuple(line.split(",")) for line in lines if "CN" in line]
    assert bag_of(warehouse.bronze()[schemas.LOCATIONS]) == dict.fromkeys(valid_rows, 2)
    assert sorted(
        rows_of(warehouse.quarantine().select("file_name", "line_no"))
    ) == sorted(
        (file_name, line_no)
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 2)
        if line == "a,b,c"
    )
