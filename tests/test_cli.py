"""End-to-end CLI tests, from source file ingestion to query output."""

import pytest

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.incremental.keys import CustomerKeys
from tallyhouse.streaming.customers import LatestCustomers
from tallyhouse.streaming.sales import SalesIngest
from tests.deliveries import SALES_FILE, write_delivery
from tests.helpers import rows_of


def test_layers_load_individually_and_can_be_queried(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse_args = ["--warehouse", warehouse_dir, "--schema-prefix", "cli_"]
    main(
        [
            "load-bronze",
            "--source",
            write_delivery(tmp_path / "source"),
            *warehouse_args,
        ]
    )
    main(["show", "inventory", *warehouse_args])
    main(["query", "silver_erp_loc_a101", "--data", warehouse_dir])
    assert "Germany" in capsys.readouterr().out
    main(["load-silver", *warehouse_args])
    main(["gate", *warehouse_args])
    main(["show", "quarantined-sales", *warehouse_args])
    assert "|sales_date_order|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="findings: sales_date_order$"):
        main(
            ["check", *warehouse_args, "--fail-on", "customer_key", "sales_date_order"]
        )
    main(["publish", *warehouse_args, "--as-of", "2030-01-01"])

    main(["sql", "SELECT max(age) FROM cli_gold.report_customers", *warehouse_args])
    main(["sql", "SELECT DISTINCT status FROM audit", *warehouse_args])
    main(["show", "quarantine", *warehouse_args])
    stdout = capsys.readouterr().out
    assert "|40 " in stdout
    assert "|loaded|" in stdout
    assert "bad_number" in stdout

    main(["refresh-reports", *warehouse_args, "--as-of", "2033-01-01"])
    main(["sql", "SELECT max(age) FROM cli_gold.report_customers", *warehouse_args])
    assert "|43 " in capsys.readouterr().out

    main(
        [
            "query",
            "revenue_by_category",
            "--data",
            warehouse_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [("Shelter", 300)]


def test_key_assignment_and_streaming_customer_counts_match(spark, odd_data, tmp_path):
    source_args = ["--source", f"{odd_data}/{schemas.CUSTOMERS}.parquet"]
    keys_dir = str(tmp_path / "keys")
    latest_dir = str(tmp_path / "latest")
    main(["assign-keys", *source_args, "--target", keys_dir, "--number", "1"])
    main(["stream", "customers", *source_args, "--target", latest_dir])
    customer_count = LatestCustomers(spark, latest_dir).read().count()
    assert CustomerKeys(spark, keys_dir).read().count() == customer_count > 0


def test_csv_files_are_landed_and_ingested_incrementally(spark, tmp_path):
    source_dir = write_delivery(tmp_path / "source")
    target_dir = str(tmp_path / "sales")
    for day in ("monday", "tuesday"):
        main(
            [
                "lines",
                schemas.SALES,
                "--source",
                source_dir,
                "--output",
                f"{tmp_path}/inbox/{day}",
            ]
        )
        main(
            [
                "stream",
                "ingest",
                "--source",
                f"{tmp_path}/inbox",
                "--target",
                target_dir,
            ]
        )
    assert rows_of(SalesIngest(spark, target_dir).file_summary()) == [
        (SALES_FILE, 4, 2, 0, 600)
    ]


def test_lists_superseded_streaming_table_versions(spark, tmp_path, capsys):
    table = LatestCustomers(spark, str(tmp_path)).table
    for _ in range(2):
        table.replace(table.read())
    main(["superseded", "--target", str(tmp_path)])
    assert capsys.readouterr().out.split() == [f"file:{tmp_path}/table/version=1"]


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "The seven headline measures" in capsys.readouterr().out


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
