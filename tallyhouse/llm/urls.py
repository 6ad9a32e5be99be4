"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of a join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import MAX_BYTES_PER_MEMBER, BloomFilterCascade
from tallyhouse.llm.expressions import long_array, lower_ascii, text_or_empty
from tallyhouse.runtime.scratch import stage

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    cascade_bytes: int = 64 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins, and block takes
    precedence on ties. Rules with no host, an unknown verdict or a non-empty path without a
    leading slash are ignored.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. All rows are preserved, and input columns with any of the
    four output names are replaced.

    Each broadcast cascade is limited to ``cascade_bytes``; larger rule sets take multiple passes.
    """
    staged_rules = stage(_rule_keys(rules))
    num_passes = max(
        1, math.ceil(staged_rules.row_count * MAX_BYTES_PER_MEMBER / cascade_bytes)
    )
    page_count = pages.count()
    urls = pages.select(
        F.struct("*").alias("page"),
        lower_ascii(
            F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(None)
        .cast("struct<length: int, blocks: boolean, rule: string>")
        .alias("best"),
    )
    for pass_index in range(num_passes):
        rule_batch = staged_rules.rows.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        urls = _apply_rules(
            stage(urls).rows if pass_index else urls, rule_batch, page_count
        )

    is_blocked = F.col("best.blocks")
    added_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": F.when(is_blocked, BLOCK)
        .when(~is_blocked, ALLOW)
        .otherwise(default),
    }
    passthrough_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_columns
    }
    return urls.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules into ``key``, ``domain``, label count, path length and ``blocks``."""
    host = lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    return (
        rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            F.concat(host, path).alias("key"),
            host.alias("domain"),
            F.array_size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )


def _apply_rules(urls: DataFrame, rules: DataFrame, row_count: int) -> DataFrame:
    """Update each row's ``best`` match, using the rows' lookup keys as the cascades' universe.

    Each URL is first checked for domains that have rules, and path prefixes are only looked up
    under those domains. Most URLs therefore need just a few lookups, regardless of how many
    distinct path lengths the rules have.
    """
    spark = urls.sparkSession
    labels, path_lengths = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    domains = F.array_distinct(F.transform(long_array(labels), _domain))
    rule_domains = rules.select(F.col("domain").alias("key")).distinct()
    domain_filter = BloomFilterCascade.build(
        rule_domains, _explode_lookup_keys(urls, domains), row_count * len(labels)
    )
    urls = urls.withColumn("domains", domain_filter.members_among(spark, domains))

    keys = _domain_path_keys(path_lengths)
    rule_filter = BloomFilterCascade.build(
        rules,
        _explode_lookup_keys(urls, keys),
        row_count * len(labels) * len(path_lengths),
    )
    block_filter = BloomFilterCascade.build(
        rules.filter("blocks"), rules, rules.count()
    )
    urls = urls.withColumn("fitting", rule_filter.members_among(spark, keys))
    urls = urls.withColumn(
        "blocking", block_filter.members_among(spark, F.col("fitting"))
    )
    best_match = F.greatest(
        "best", _longest_match("fitting", False), _longest_match("blocking", True)
    )
    return urls.withColumn("best", best_match).drop("domains", "fitting", "blocking")


def _explode_lookup_keys(urls: DataFrame, keys: Column) -> DataFrame:
    return urls.select(F.explode(keys).alias("key"))


def _domain(labels: Column) -> Column:
    return F.call_function(
        "substring_index", F.col("host"), F.lit("."), -labels.cast("int")
    )


def _domain_path_keys(path_lengths: list[int]) -> Column:
    """Build a lookup key for each combination of ``domains`` entry and path prefix.

    Uses a single flat transform because a UDF cannot take nested lambdas.
    """

    def build_key(length: Column, index: Column) -> Column:
        domain = F.get("domains", (index / len(path_lengths)).cast("int"))
        return F.concat(domain, F.left("path", length.cast("int")))

    lengths = F.flatten(
        F.array_repeat(long_array(path_lengths), F.array_size("domains"))
    )
    return F.array_distinct(F.transform(lengths, build_key))


def _longest_match(keys_column: str, is_blocked: bool) -> Column:
    def build_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.lit(is_blocked).alias("blocks"),
            key.alias("rule"),
        )

    return F.array_max(F.transform(keys_column, build_match))
