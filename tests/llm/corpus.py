"""A small test corpus with edge-case rows. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "or", "ñi", "bel", "the", "in")
COMMON_WORDS = ("the", "of", "a", "to", "and", "it")
# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_hash position term size hash bucket record shard slot fingerprint leader document score"
    " label length offset piece n_words keep_once count digest host rule _slot a.b 0"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else word
        separator = rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        parts.append(
            (word.capitalize() if not i or "." in parts[-1] else word) + separator
        )
    return "".join(parts).strip()


def words(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-5, "İSTANBUL ÉCOLE \u212a \U0001f600 中文\u00a0x\x00y <|endoftext|> <s>"),
    (-6, "a" * 40_000),
    (-7, generate_text(7, 12_000)),
    (None, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (None, None),
    (-10, generate_text(10, 40)),
    (-10, generate_text(10, 40)),
    (-11, generate_text(11, 40)),
    (-11, generate_text(12, 40)),
    (2**63 - 1, generate_text(13, 40)),
]


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, adding conflicting column names."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)
