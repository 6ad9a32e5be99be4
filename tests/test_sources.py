"""Test CSV ingestion, line validation and atomic writes to versioned tables."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.runtime.filesystem import Location
from tallyhouse.runtime.scratch import scratch_scope, shared_folder, stage
from tallyhouse.sources.deliveries import read_csv_folder
from tallyhouse.sources.tables import KeyedTable, VersionedTable, parse_version_number
from tallyhouse.sources.validation import validate_lines
from tests.helpers import bag_of, make_df, rows_of, collect_column

KEY_VALUE_SCHEMA = schemas.build_schema(k=schemas.TEXT, v=schemas.INT)


def validate_feed_lines(spark, feed, lines):
    rows = [
        ("f.csv", line_number, feed, text)
        for line_number, text in enumerate(["header", *lines], 1)
    ]
    return validate_lines(
        make_df(spark, rows, schemas.FEED_LINES), schemas.BRONZE[feed]
    )


def test_csv_reader_preserves_lines_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    files = {
        "source_erp/LOC_A101.csv": [
            "CID,CNTRY\r",
            *(f"CN-{n},Perú\r" for n in range(120)),
            "end",
        ],
        "source_erp/loc_a101 b+c.csv": [
            "",
            "",
            "a\rb,c",
            '"x,y" , ',
            "x" * 900,
            "CN-1,",
        ],
    }
    source_dir = tmp_path / "in box"
    (source_dir / "source_erp/archive").mkdir(parents=True)
    (source_dir / "source_erp/archive/loc_a101.csv").write_text("not,delivered")
    for name, lines in files.items():
        (source_dir / name).write_bytes("\n".join(lines).encode())
    assert sorted(
        rows_of(read_csv_folder(session, str(source_dir))(schemas.LOCATIONS))
    ) == [
        (name, line_number, schemas.LOCATIONS, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def test_validation_reports_first_applicable_rejection_reason(spark):
    # Synthetic lines, deliberately malformed for this test.
    expected_reasons = {
        "1,k,n,5,M,2024-02-29,2024-02-29 23:59:59\r": None,
        "+1,,,-0,,,": None,
        f"1,{'😀' * 50},,,,,": None,
        "1,k,n,5,M,2024-01-01": "field_count",
        '1,k,"a,b",5,M,,': "field_count",
        "\r\r": "field_count",
        f"one,{'x' * 51},,,,never,": "bad_number",
        "1,,,2147483648,,,": "bad_number",
        "1,,, 5,,,": "bad_number",
        f"1,{'x' * 51},,,,2023-02-29,": "bad_date",
        "1,,,,,,2024-01-01 23:59:60": "bad_date",
        "1,,,,,,2024-01-01\r\r": "bad_date",
        f"1,{' ' * 51},,,,,": "too_long",
    }
    result = validate_feed_lines(spark, schemas.PRODUCTS, ["", "\r", *expected_reasons])
    assert collect_column(result, "reason") == list(expected_reasons.values())


def test_fields_are_cast_but_not_cleaned(spread_spark):
    lines = ['007, "k" ,  ,,,0001-01-01,2024-09-29 02:30:00\r']
    result = validate_feed_lines(spread_spark, schemas.PRODUCTS, lines)
    staged_df = stage(result.select(*schemas.BRONZE[schemas.PRODUCTS].names)).rows
    assert rows_of(staged_df) == [
        (7, ' "k" ', "  ", None, None, datetime(1, 1, 1), datetime(2024, 9, 29, 2, 30))
    ]
    demographics_df = validate_feed_lines(
        spread_spark, schemas.DEMOGRAPHICS, [",1582-10-10,"]
    )
    assert collect_column(demographics_df, "bdate") == [date(1582, 10, 10)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA)
    assert rows_of(table.read()) == []
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()

    failing_df = spark.range(9).select(
        F.lit("b").alias("k"), F.expr("int(1 div (id - 5))").alias("v")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert rows_of(table.read()) == [("a", 1)]

    table.replace(make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA))
    assert rows_of(table.read()) == [("c", 3)]
    assert rows_of(snapshot_df) == [("a", 1)]
    assert Path(table.versions.superseded()[0].path).name == "version=1"


def test_patches_replace_all_rows_per_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA, ["k"], max_patches=3
    )
    steps = [
        ([("a", 1), ("a", 2), (None, 3)], [("a", 1), ("a", 2), (None, 3)]),
        ([("a", 4), ("b", 5)], [("a", 4), ("b", 5), (None, 3)]),
        ([(None, 6), ("b", 7)], [("a", 4), ("b", 7), (None, 6)]),
        ([("c", 8)], [("a", 4), ("b", 7), (None, 6), ("c", 8)]),
    ]
    for updates, expected in steps:
        table.patch(make_df(spark, updates, KEY_VALUE_SCHEMA))
        assert bag_of(table.read()) == dict.fromkeys(expected, 1)
    assert len(table.versions.live()) == 1


def test_small_patches_are_merged_without_rewriting_table(spark, tmp_path):
    table = KeyedTable(
        Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA, ["k"], max_patches=2
    )
    table.replace(spark.range(20_000).selectExpr("string(id) AS k", "0 AS v"))
    for load_id, key in enumerate("121", 1):
        table.patch(make_df(spark, [(key, load_id)], KEY_VALUE_SCHEMA), load_id)
    reopened = KeyedTable(table.versions.folder, KEY_VALUE_SCHEMA, ["k"])
    assert bag_of(reopened.read().select("v")) == {(0,): 19_998, (2,): 1, (3,): 1}
    assert [
        parse_version_number(version.path) for version in reopened.versions.live()
    ] == [1, 6]
    assert [
        parse_version_number(version.path) for version in reopened.versions.superseded()
    ] == [2, 3, 4, 5]
    assert reopened.has_load(3)
    assert not reopened.has_load(4)


def test_reader_finds_versions_after_gap_left_by_retention(spark, tmp_path):
    reader = VersionedTable(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA)
    reader.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert len(reader.versions.live()) == 1
    (tmp_path / "version=6").mkdir()
    (tmp_path / "version=6/_BASE").write_text("1")
    (tmp_path / "version=6/_MERGED").touch()
    assert [
        parse_version_number(version.path) for version in reader.versions.live()
    ] == [1, 6]


def test_patch_filesystem_calls_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    def record_filesystem_calls(num_versions):
        table_dir = tmp_path / str(num_versions)
        for version in range(1, num_versions + 1):
            (table_dir / f"version={version}").mkdir(parents=True)
            (table_dir / f"version={version}/_FULL").touch()
        table = KeyedTable(Location(spark, str(table_dir)), KEY_VALUE_SCHEMA, ["k"])
        call_recorder = Mock()
        for _ in range(2):
            table.patch(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
        with monkeypatch.context() as patcher:
            for name in ("names", "exists"):
                spy = create_autospec(
                    getattr(Location, name), side_effect=getattr(Location, name)
                )
                call_recorder.attach_mock(spy, name)
                patcher.setattr(Location, name, spy)
            table.patch(make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
        return [name for name, *_ in call_recorder.mock_calls]

    short_history_calls = record_filesystem_calls(2)
    long_history_calls = record_filesystem_calls(500)
    assert short_history_calls == long_history_calls
    assert set(long_history_calls) == {"exists"}


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_table = stage(spark.range(3))
    with scratch_scope():
        inner_table = stage(outer_table.rows)
        assert inner_table.folder.exists()
    assert not inner_table.folder.exists()
    assert outer_table.rows.count() == 3


def test_scratch_space_requires_configured_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
