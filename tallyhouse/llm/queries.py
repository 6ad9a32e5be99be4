"""Predefined reports that each run a corpus operator over a full table in an input folder.

The folder contains the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm import warc
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.discriminant import Discriminant
from tallyhouse.llm.expressions import to_hex, utf8_bytes
from tallyhouse.llm.license_templates import MAIN_LICENSE_NAMES, standard_templates
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import pack
from tallyhouse.llm.pieces import CACHED_WORDS, tokenize_into_pieces
from tallyhouse.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from tallyhouse.llm.sharding import record_size, shuffle_into_shards, write_shards
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.urls import ALLOW, BLOCK, classify_urls
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.runtime.scratch import create_scratch_folder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
FOLDS = 5
SHARDS = 24
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the matching rule, and whether the page is allowed."""
    rules = create_literal_df(
        spark, URL_RULES, StructType.fromDDL("verdict string, host string, path string")
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag (null for a null id)."""
    scored = score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shuffled shards in scratch space and list the shard contents."""
    documents = read_table(spark, folder, "documents")
    output_dir = create_scratch_folder(spark) / "shards"
    return write_shards(shuffle_into_shards(documents, SHARDS), output_dir.path).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in scratch space and read them back, failing on corrupt data."""
    pages = read_table(spark, folder, "pages")
    manifest = warc.write_archives(
        pages, create_scratch_folder(spark).path, datetime.now(UTC)
    )
    error_message = F.format_string("%s at byte %d of %s", "reason", "offset", "file")
    validated_type = F.nvl2("reason", F.raise_error(error_message), "record_type")
    entries = warc.read_archives(manifest).withColumn("record_type", validated_type)
    return warc.extract_pages(entries).drop("url", "payload")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_table(spark, folder, "documents")
    counts = count_tokens(documents, _tokenizer_path(tokenizer_dir, COUNTING_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = training_pieces(read_table(spark, folder, "documents"), tokenizer_dir)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and with which items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_listed(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main license match positions, license labels and maximum coverage."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents"), standard_templates(spark)
    )
    main_matches = F.filter(
        "matches", lambda match: match["template"].isin(*MAIN_LICENSE_NAMES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.array_size(main_matches).cast("bigint").alias("n_base"),
        F.array_min(main_matches["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(main_matches["first_word"]).cast("bigint").alias("last_word"),
        _listed(main_matches["label"]).alias("base_labels"),
        _listed(F.col("matches.label")).alias("labels"),
        F.zeroifnull(F.array_max("matches.coverage")).alias("score"),
    )


REPORTS = (
    url_verdicts,
    quality_scores,
    shuffled_shards,
    archive_round_trip,
    near_duplicate_groups,
    token_counts,
    packed_pieces,
    benchmark_contamination,
    license_mentions,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_model(spark: SparkSession, folder: str) -> Discriminant:
    """Train the quality model on a folder's labelled documents, holding out one fold for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def training_pieces(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Tokenize documents into pieces no longer than a training sequence."""
    tokenizer_file = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return tokenize_into_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_ID, cached_words
    )


def sql_statement(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. Not every query has one."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def _listed(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
