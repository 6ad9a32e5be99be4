"""Test the built-in reports and the pipeline on sample, edge-case and empty datasets."""

import re
import zlib
from collections import Counter
from functools import partial

import duckdb
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.license_templates import MAIN_LICENSE_NAMES
from tallyhouse.llm.packing import assemble
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import stage
from tests.helpers import assert_same_result, bag_of, rows_of, collect_column
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words
from tests.odd_tables import write_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id + 100, 30 + 4 * doc_id)) for doc_id in range(60)
]
# Synthetic documents that are deliberately corrupted, duplicated or contaminated.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 9 * n - 500).upper().replace(" ", "!! "))
    for n in range(60, 80)
]
DUPLICATE_DOCS = [
    (80, CLEAN_DOCS[5][1]),
    (81, CLEAN_DOCS[6][1].replace(", ", ",\n")),
    CLEAN_DOCS[7],
]
BENCHMARK_ITEMS = [(9, generate_text(1, 25)), (10, generate_text(1, 25)), (11, None)]
CONTAMINATED_DOCS = [
    (
        82,
        f"{generate_text(2, 70)} {BENCHMARK_ITEMS[0][1]} {generate_text(3, 70)} Under the MIT License.",
    )
]
CORPUS_TABLES = {
    "documents": CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    "labels": [(doc_id, int(doc_id < 60)) for doc_id in range(80)],
    "benchmark": BENCHMARK_ITEMS,
    "pages": [
        (1, None, None),
        *((n, "http://a.NET/fr/", "x" * 100) for n in (None, 2, 2, 3)),
    ],
}


def write_corpus(folder, **tables):
    for name, ddl in TABLE_SCHEMAS.items():
        write_parquet(
            folder / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(ddl)
        )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("planted"), **CORPUS_TABLES)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    tables = CORPUS_TABLES | {"documents": CORPUS_TABLES["documents"] + EDGE_CASE_ROWS}
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **tables)


@pytest.mark.parametrize(
    "name", ["url_verdicts", "archive_round_trip", "benchmark_contamination"]
)
def test_query_matches_reference_sql(name, spark, sample_data, odd):
    def assert_matches_sql(folder):
        with duckdb.connect(config={"threads": 2}) as conn:
            for table in TABLE_SCHEMAS:
                conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
            expected = conn.sql(queries.sql_statement(name)).to_arrow_table()
        assert_same_result(getattr(queries, name)(spark, folder), expected)

    run_concurrently(
        spark,
        partial(assert_matches_sql, sample_data),
        partial(assert_matches_sql, odd),
    )


def test_license_mentions_match_brute_force(spark, larger_data):
    def summarize_mentions(doc_id, text):
        doc_words = words(text)
        label_by_pos = {
            pos: label
            for phrase, label in MAIN_LICENSE_NAMES.items()
            for pos, word in enumerate(doc_words)
            if phrase.startswith(word)
            and " ".join(doc_words[pos : pos + len(phrase.split())]) == phrase
        }
        bounds = (min(label_by_pos, default=None), max(label_by_pos, default=None))
        return (
            doc_id,
            len(doc_words),
            len(label_by_pos),
            *bounds,
            ",".join(sorted(set(label_by_pos.values()))),
        )

    docs_df = queries.read_table(spark, larger_data, "documents").select(
        "doc_id", "text"
    )
    actual = rows_of(queries.license_mentions(spark, larger_data))
    assert Counter(row[:6] for row in actual) == Counter(
        summarize_mentions(*row) for row in rows_of(docs_df)
    )
    assert all(
        set(main_labels.split(",")) - {""} <= set(all_labels.split(","))
        for *_, main_labels, all_labels, _ in actual
    )
    assert all(bool(labels) == (0 < score <= 1) for *_, labels, score in actual)


def test_held_out_labels_do_not_affect_scores(spark, planted, tmp_path):
    flipped_labels = [
        (n, label ^ (zlib.crc32(b"%d" % n) % 5 == 0))
        for n, label in CORPUS_TABLES["labels"]
    ]
    flipped_dir = write_corpus(tmp_path, **CORPUS_TABLES | {"labels": flipped_labels})
    scores_df = queries.quality_scores(spark, planted)
    assert bag_of(queries.quality_scores(spark, flipped_dir)) == bag_of(scores_df)
    changed_ids = {n for n, _ in set(flipped_labels) - set(CORPUS_TABLES["labels"])}
    assert (
        set(collect_column(scores_df.where("held_out AND doc_id < 80"), "doc_id"))
        == changed_ids
        != set()
    )


def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer_dir):
    reports = (*queries.REPORTS, corpus_pipeline.run)
    folder = write_corpus(tmp_path)
    tasks = (lambda report=report: rows_of(report(spark, folder)) for report in reports)
    assert run_concurrently(spark, *tasks) == [[]] * len(reports)


def test_each_stage_drops_expected_documents(spark, planted, tokenizer_dir):
    docs_df = make_documents(spark, CORPUS_TABLES["documents"])
    expected_by_stage = (
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    )
    for (_, apply_stage), expected_rows in zip(
        corpus_pipeline.STAGES, expected_by_stage
    ):
        docs_df = stage(apply_stage(spark, docs_df, planted)).rows
        assert bag_of(docs_df) == bag_of(make_documents(spark, expected_rows))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted)
    assert sorted(collect_column(packed_df, "doc_id")) == list(range(60))
    sequences = collect_column(assemble(packed_df), "ids")
    assert sum(map(len, sequences)) == 4 * sum(collect_column(packed_df, "length"))


def test_cli_writes_report(spark, planted, tmp_path):
    main(["url_verdicts", "--data", planted, "--output", str(tmp_path / "out")])
    verdicts = collect_column(spark.read.parquet(str(tmp_path / "out")), "verdict")
    assert Counter(verdicts) == {"allow": 1, "block": 4}


def test_pipeline_handles_edge_case_rows(spark, odd, tokenizer_dir):
    ids = collect_column(corpus_pipeline.run(spark, odd).where("piece = 0"), "doc_id")
    assert sorted(n for n in ids if n in range(100)) == list(range(60))
    assert (ids.count(-10), ids.count(-11), ids.count(None)) == (1, 2, 2)


@pytest.mark.parametrize(
    ("name", "unwanted"),
    [
        ("url_verdicts", "Join|Exchange"),
        ("quality_scores", "Join|Exchange"),
        ("token_counts", "Join|Exchange"),
        (
            "license_mentions",
            "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        ),
    ],
)
def test_physical_plan_avoids_expensive_operators(
    name, unwanted, spark, planted, tokenizer_dir, capsys
):
    getattr(queries, name)(spark, planted).explain()
    assert not re.search(unwanted, capsys.readouterr().out)
